"""Small helpers for building feed-shaped rows and comparing results."""

from __future__ import annotations

import math
from datetime import date, datetime

from marketlens.sources.tables import PRICE_FEED_SCHEMA

FEED_DEFAULTS = {
    "fnid": "F", "market": "M", "admin_1": "A1", "admin_2": "A2", "country_code": "XA",
    "latitude": 18.5, "longitude": -72.3, "product": "Rice (Milled)", "product_source": "Local",
    "cpcv2": "c", "cpcv2_description": "cd", "is_staple_food": True, "unit": "6_lb", "unit_type": "Weight",
    "common_unit": "kg", "datasourceorganization": 1, "source_organization": "org", "source_document": "doc",
    "period_date": date(2025, 1, 31), "start_date": date(2025, 1, 1), "price_type": "Retail",
    "currency": "HTG", "value": 1.0, "exchange_rate": 0.0077, "common_unit_price": 1.0,
    "common_currency_price": 0.0077, "collection_status": "Published", "dataseries": 1,
    "modified": "2025-01-02T00:00:00", "batch_id": 1, "row_in_batch": 0,
    "fetched_at": datetime(2025, 2, 1, 8, 0, 0),
}


def feed_rows(spark, rows: list[dict]):
    """A price_feed-shaped DataFrame; each dict overrides the defaults, row positions are assigned in order."""
    out = []
    for i, r in enumerate(rows):
        full = dict(FEED_DEFAULTS)
        full["row_in_batch"] = i
        full.update(r)
        out.append(tuple(full[f.name] for f in PRICE_FEED_SCHEMA.fields))
    return spark.createDataFrame(out, PRICE_FEED_SCHEMA)


def normalize(value, digits: int = 6):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, digits)
    return value


def row_set(rows, columns, digits: int = 6):
    return sorted((tuple(normalize(r[c], digits) for c in columns) for r in rows), key=repr)


def _sort_key(row):
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    approx = tuple((1, 0.0) if math.isnan(v) else (0, float(f"{v:.6g}")) for v in row if isinstance(v, float))
    return exact, approx


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def rows_match(got, expected, rel: float = 1e-9) -> bool:
    """Equal as multisets of rows, doubles within a relative tolerance, NaN equal to NaN."""
    a, b = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_same(u, v, rel) for u, v in zip(x, y)) for x, y in zip(a, b))


def stages(spark) -> dict:
    """What Spark has measured of each stage so far, by stage and attempt."""
    jvm = spark.sparkContext._jvm
    found = spark.sparkContext._jsc.sc().statusStore().stageList(
        None, False, False, spark.sparkContext._gateway.new_array(jvm.double, 0), jvm.java.util.ArrayList())
    return {(x.stageId(), x.attemptId()): x for x in (found.apply(k) for k in range(found.size()))}


def shuffled_rows(spark, run) -> int:
    """How many rows ``run`` writes to shuffles."""
    before = stages(spark)
    run()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return sum(x.shuffleWriteRecords() for key, x in stages(spark).items() if key not in before)


def shuffled_bytes(spark, run) -> int:
    """How many bytes ``run`` writes to shuffles."""
    before = stages(spark)
    run()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return sum(x.shuffleWriteBytes() for key, x in stages(spark).items() if key not in before)


def most_rows_in_a_task(spark, run) -> int:
    """The most rows that one task of ``run`` reads from shuffles."""
    before = stages(spark)
    run()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    store, most = spark.sparkContext._jsc.sc().statusStore(), 0
    for stage, attempt in stages(spark).keys() - before.keys():
        tasks = store.taskList(stage, attempt, 10_000)
        most = max([most, *(tasks.apply(k).taskMetrics().get().shuffleReadMetrics().recordsRead() for k in range(tasks.size()) if tasks.apply(k).taskMetrics().isDefined())])
    return most
