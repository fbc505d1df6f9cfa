"""Event jobs of ``(spark, data_dir)``: loading, rollups, exposure, statistics and exports."""

from __future__ import annotations

import logging
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import is_finite
from marketlens.operators import events as E
from marketlens.operators import linkage as L
from marketlens.plans import price_jobs
from marketlens.plans import warehouse_store as store
from marketlens.plans.price_jobs import PriceWarehouse
from marketlens.session import new_work_dir
from marketlens.sources import sinks, tables

log = logging.getLogger(__name__)

EVENT_START = "2018-01-01"

#: One row per pull that the incremental sync has loaded and exported.
EVENT_EXPORTS_SCHEMA = T.StructType([T.StructField("pull_id", T.IntegerType()), T.StructField("path", T.StringType())])


def report_failed_pulls(pages: DataFrame) -> list[tuple]:
    """Log each pull that holds a failed page, with its error; returns (pull_id, page, error)."""
    failed = [(r["pull_id"], r["page"], r["error"]) for r in E.failed_pulls(pages).collect()]
    for pull_id, page, error in failed:
        log.warning("event pull %s not loaded: page %s failed: %s", pull_id, page, error)
    return failed


def loaded_events(spark, data_dir) -> DataFrame:
    return E.load_events(tables.event_pages(spark, data_dir))


def rebuild_features(spark: SparkSession, events: DataFrame, markets: DataFrame, root: str,
                     radius_km: float = E.DEFAULT_RADIUS_KM) -> dict:
    """Replace both rollup tables and report their row counts."""
    nat = store.overwrite_table(E.national_features(events), store.table_dir(root, "event_features_national"))
    pairs = E.events_near_markets(events, markets, radius_km)
    mkt = store.overwrite_table(E.market_features(pairs, radius_km), store.table_dir(root, "event_features_market"))
    return {"national": nat, "market": mkt, "national_rows": store.count_of(nat), "market_rows": store.count_of(mkt)}


def load_event_pages(spark: SparkSession, pages: DataFrame, markets: DataFrame, root: str,
                     radius_km: float = E.DEFAULT_RADIUS_KM) -> dict:
    """Upsert every loadable pull into the event table at ``root`` and rebuild the rollups."""
    failed = report_failed_pulls(pages)
    staged = E.loadable_events(E.flatten_pages(E.loadable_pages(pages)))
    ev_dir = store.table_dir(root, "events")
    stored = store.latest_snapshot(spark, ev_dir)
    before = store.count_of(stored) if stored is not None else 0
    events = store.write_snapshot(E.merge_events(stored, staged), ev_dir)
    after = store.count_of(events)
    staged_n = store.count_of(staged)
    out = rebuild_features(spark, events, markets, root, radius_km)
    out.update(events=events, failed=failed, inserted=after - before, updated=staged_n - (after - before))
    return out


def event_feed_load(spark, data_dir):
    root = new_work_dir(spark, "event-warehouse")
    out = load_event_pages(spark, tables.event_pages(spark, data_dir), tables.market_catalog(spark, data_dir), root)
    return out["events"].select(*E.EVENT_COLUMNS)


def incremental_event_sync(spark: SparkSession, pages: DataFrame, markets: DataFrame, root: str,
                           lookback_days: int = 7, start: str = EVENT_START,
                           radius_km: float = E.DEFAULT_RADIUS_KM) -> DataFrame:
    """Load pulls in order, each re-read from the newest stored event date minus ``lookback_days``.

    After every pull both rollups are rebuilt and exported as CSV, into a new
    folder, and the pull is recorded with it. A later run on the same store
    skips recorded pulls and repeats one that was interrupted. A pull
    holding a failed page is reported and skipped. A correction for an event
    dated before the start of its pull's window is not applied.
    """
    failed = {p for p, _, _ in report_failed_pulls(pages)}
    pull_ids = [r[0] for r in pages.select("pull_id").distinct().orderBy("pull_id").collect()]
    ev_dir, log_dir = store.table_dir(root, "events"), store.table_dir(root, "event_exports")
    done = {r.pull_id for r in store.read_appended(spark, log_dir, EVENT_EXPORTS_SCHEMA).collect()}
    start_d = store.as_date(start)
    for pull_id in pull_ids:
        if pull_id in failed or pull_id in done:
            continue
        stored = store.latest_snapshot(spark, ev_dir)
        latest = stored.select(F.max("event_date")).first()[0] if stored is not None else None
        lo = start_d if latest is None else latest - timedelta(days=lookback_days)
        pull = pages.filter(F.col("pull_id") == pull_id)
        staged = E.loadable_events(E.flatten_pages(pull)).filter(F.col("event_date") >= F.lit(lo))
        events = store.write_snapshot(E.merge_events(stored, staged), ev_dir)
        out = rebuild_features(spark, events, markets, root, radius_km)
        exports = f"{root}/exports/pull-{pull_id:05d}-{uuid.uuid4().hex[:8]}"
        export_national_csv(out["national"], f"{exports}/national")
        export_by_market_csv(out["market"], markets, f"{exports}/by_market")
        store.append_rows(spark.createDataFrame([(pull_id, exports)], EVENT_EXPORTS_SCHEMA), log_dir)
    final = store.latest_snapshot(spark, ev_dir)
    return final if final is not None else store.empty_table(spark, "events")


def event_incremental_sync(spark, data_dir, lookback_days: int = 7):
    root = new_work_dir(spark, "event-incremental")
    ev = incremental_event_sync(spark, tables.event_pages(spark, data_dir), tables.market_catalog(spark, data_dir),
                                root, lookback_days)
    return ev.select("event_id_cnty", "event_date", "event_type", "sub_event_type", "latitude", "longitude",
                     "fatalities")


def event_features_rebuild(spark, data_dir, radius_km: float = E.DEFAULT_RADIUS_KM):
    root = new_work_dir(spark, "event-warehouse")
    out = load_event_pages(spark, tables.event_pages(spark, data_dir), tables.market_catalog(spark, data_dir),
                           root, radius_km)
    log.info("rollups rebuilt: %s national rows, %s market rows", out["national_rows"], out["market_rows"])
    nat = out["national"].select(
        F.lit("national").alias("scope"), F.lit(None).cast("long").alias("market_id"), "period_date",
        F.lit(None).cast("double").alias("radius_km"), *E.MEASURES)
    mkt = out["market"].select(F.lit("market").alias("scope"), "market_id", "period_date", "radius_km", *E.MEASURES)
    return nat.unionByName(mkt)


def national_event_features(spark, data_dir):
    return E.national_features(loaded_events(spark, data_dir))


def market_event_features(spark, data_dir, radius_km: float = E.DEFAULT_RADIUS_KM):
    pairs = E.events_near_markets(loaded_events(spark, data_dir), tables.market_catalog(spark, data_dir), radius_km)
    return E.market_features(pairs, radius_km)


def events_near_markets(spark, data_dir, radius_km: float = E.DEFAULT_RADIUS_KM):
    pairs = E.events_near_markets(loaded_events(spark, data_dir), tables.market_catalog(spark, data_dir), radius_km)
    return pairs.select("market_id", "event_id_cnty", "event_date", "distance_km")


def classify_events(spark, data_dir):
    return E.classify_events(loaded_events(spark, data_dir))


def normalize_events(spark, data_dir):
    return E.normalize_events(E.flatten_pages(tables.event_pages(spark, data_dir)))


def scan_event_pages(spark, data_dir, start_date="2018-01-01", end_date="2025-06-30"):
    pages = tables.event_pages(spark, data_dir)
    report_failed_pulls(pages)
    return E.scan_event_pages(pages, start_date, end_date)


def event_type_counts(spark, data_dir):
    return E.event_type_counts(loaded_events(spark, data_dir))


def event_stats(spark, data_dir):
    events = loaded_events(spark, data_dir)
    markets = tables.market_catalog(spark, data_dir)
    nat = E.national_features(events)
    mkt = E.market_features(E.events_near_markets(events, markets, 25.0), 25.0)
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.min("event_date").alias("date_min"),
        F.max("event_date").alias("date_max"),
    ).select("total_events", "date_min", "date_max",
             nat.select(F.count(F.lit(1))).scalar().alias("national_rows"),
             mkt.select(F.count(F.lit(1))).scalar().alias("market_rows"))


def conflict_price_panel(spark, data_dir, radius_km: float = E.DEFAULT_RADIUS_KM):
    """Finite survey prices beside the same market-month's nearby event counts (0 when none)."""
    wh = PriceWarehouse.from_dir(spark, data_dir)
    prices = wh.panel.filter(is_finite("common_unit_price"))
    mkt = market_event_features(spark, data_dir, radius_km).drop("radius_km")
    joined = prices.join(mkt, ["market_id", "period_date"], "left")
    return joined.select(
        "market_id", "product", "product_source", "unit", "price_type", "period_date",
        "common_unit_price", "common_currency_price",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in E.MEASURES])


def country_price_conflict_panel(spark, data_dir, radius_km: float = E.DEFAULT_RADIUS_KM):
    """Per country, product and month: the mean USD price beside the events near the country's markets (0 when none)."""
    markets = tables.market_catalog(spark, data_dir)
    prices = PriceWarehouse.from_dir(spark, data_dir).panel.filter(is_finite("common_currency_price"))
    means = prices.join(markets.select("market_id", "country_code"), "market_id").groupBy("country_code", "product", "period_date").agg(
        F.avg("common_currency_price").alias("mean_price_usd"), F.count_distinct("market_id").alias("num_markets"))
    conflict = E.country_features(E.events_near_markets(loaded_events(spark, data_dir), markets, radius_km), markets)
    return means.join(conflict, ["country_code", "period_date"], "left").select(
        "country_code", "product", "period_date", "mean_price_usd", "num_markets", *[F.coalesce(m, F.lit(0)).alias(m) for m in E.MEASURES])


def conflict_price_lags(spark, data_dir, radius_km: float = E.DEFAULT_RADIUS_KM):
    """Whether conflict near markets precedes price changes: their correlation per product, measure and lag."""
    events, markets = loaded_events(spark, data_dir), tables.market_catalog(spark, data_dir)
    features = E.market_features(E.events_near_markets(events, markets, radius_km), radius_km)
    returns = L.monthly_returns(PriceWarehouse.from_dir(spark, data_dir).panel)
    return L.conflict_price_lags(returns, L.monthly_conflict(events, features, markets))


# ---------------------------------------------------------------- exports

NATIONAL_CSV_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("violent_events", T.LongType()),
    T.StructField("fatalities", T.LongType()), T.StructField("protest_blockade", T.LongType()),
    T.StructField("event_total", T.LongType()),
])

BY_MARKET_CSV_SCHEMA = T.StructType([
    T.StructField("market_name", T.StringType()), T.StructField("admin_1", T.StringType()),
    T.StructField("month", T.DateType()), T.StructField("radius_km", T.DoubleType()),
    T.StructField("violent_events", T.LongType()), T.StructField("fatalities", T.LongType()),
    T.StructField("protest_blockade", T.LongType()), T.StructField("event_total", T.LongType()),
])


def export_national_csv(national: DataFrame, path: str) -> str:
    rows = national.select(F.col("period_date").alias("month"), *E.MEASURES)
    return sinks.write_single_csv(rows, path, ["month"])


def export_by_market_csv(market_rows: DataFrame, catalog: DataFrame, path: str) -> str:
    names = catalog.select("market_id", F.col("name").alias("market_name"), "admin_1")
    rows = market_rows.join(names, "market_id").select(
        "market_name", "admin_1", F.col("period_date").alias("month"), "radius_km", *E.MEASURES, "market_id")
    sinks.csv_writer(sinks.in_one_file(rows, ["market_name", "month", "market_id"]).drop("market_id")).csv(path)
    return path


def export_national(spark, data_dir):
    path = new_work_dir(spark, "export-national")
    export_national_csv(E.national_features(loaded_events(spark, data_dir)), path)
    return sinks.read_csv_lines(spark, path, NATIONAL_CSV_SCHEMA)


def export_by_market(spark, data_dir):
    path = new_work_dir(spark, "export-by-market")
    export_by_market_csv(market_event_features(spark, data_dir), tables.market_catalog(spark, data_dir), path)
    return sinks.read_csv_lines(spark, path, BY_MARKET_CSV_SCHEMA)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables stating what the event queries return.

# Typed columns of one raw event element ``e`` of a flattened page.
TYPED_EVENT_COLUMNS = """
    pull_id, page, position, e.event_id_cnty AS event_id_cnty,
    CASE WHEN regexp_full_match(e.event_date, '\\d{4}-\\d{2}-\\d{2}')
         THEN CAST(try_strptime(e.event_date, '%Y-%m-%d') AS DATE) END AS event_date,
    e.event_type AS event_type, e.sub_event_type AS sub_event_type, e.admin1 AS admin1, e.admin2 AS admin2,
    CASE WHEN isfinite(TRY_CAST(e.latitude AS DOUBLE)) THEN TRY_CAST(e.latitude AS DOUBLE) END AS latitude,
    CASE WHEN isfinite(TRY_CAST(e.longitude AS DOUBLE)) THEN TRY_CAST(e.longitude AS DOUBLE) END AS longitude,
    COALESCE(CASE WHEN isfinite(TRY_CAST(e.fatalities AS DOUBLE))
                  THEN CAST(trunc(TRY_CAST(e.fatalities AS DOUBLE)) AS BIGINT) END, 0) AS fatalities
"""

# The loaded event table as common table expressions (without the leading WITH).
LOADED_EVENTS_CTES = """
failed AS (SELECT DISTINCT pull_id FROM event_pages WHERE NOT success),
raw AS (
    SELECT pull_id, page, generate_subscripts(data, 1) AS position, unnest(data) AS e
    FROM event_pages WHERE pull_id NOT IN (SELECT pull_id FROM failed)
),
typed AS (SELECT """ + TYPED_EVENT_COLUMNS + """ FROM raw),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id_cnty
        ORDER BY pull_id DESC, page DESC, position DESC, event_date DESC NULLS LAST, event_type DESC NULLS LAST,
                 sub_event_type DESC NULLS LAST, admin1 DESC NULLS LAST, admin2 DESC NULLS LAST,
                 latitude DESC NULLS LAST, longitude DESC NULLS LAST, fatalities DESC NULLS LAST) AS rn
    FROM typed WHERE event_id_cnty IS NOT NULL AND event_date IS NOT NULL
),
events AS (
    SELECT *,
           COALESCE(event_type IN ('Battles', 'Violence against civilians', 'Explosions/Remote violence'), false)
               AS violent,
           COALESCE(event_type IN ('Protests', 'Riots'), false)
               OR COALESCE(regexp_matches(sub_event_type, '(?i)(blockade|roadblock)'), false) AS protest_blockade
    FROM ranked WHERE rn = 1
)
"""

LOADED_EVENTS_SQL = "WITH " + LOADED_EVENTS_CTES

NORMALIZE_EVENTS_SQL = """
WITH raw AS (SELECT pull_id, page, generate_subscripts(data, 1) AS position, unnest(data) AS e FROM event_pages)
SELECT * FROM (SELECT """ + TYPED_EVENT_COLUMNS + """ FROM raw)
WHERE event_id_cnty IS NOT NULL AND event_id_cnty <> '' AND event_date IS NOT NULL
"""

NATIONAL_EVENT_FEATURES_SQL = LOADED_EVENTS_SQL + """
SELECT last_day(event_date) AS period_date, CAST(count(*) FILTER (WHERE violent) AS BIGINT) AS violent_events,
       CAST(sum(fatalities) AS BIGINT) AS fatalities,
       CAST(count(*) FILTER (WHERE protest_blockade) AS BIGINT) AS protest_blockade,
       CAST(count(*) AS BIGINT) AS event_total
FROM events GROUP BY 1
"""

CLASSIFY_EVENTS_SQL = LOADED_EVENTS_SQL + """
SELECT event_id_cnty, event_date, violent, protest_blockade FROM events
"""

EVENT_TYPE_COUNTS_SQL = LOADED_EVENTS_SQL + """
SELECT event_type, false AS is_total, count(*) AS events, CAST(sum(fatalities) AS BIGINT) AS fatalities,
       CAST(row_number() OVER (ORDER BY count(*) DESC, event_type ASC NULLS FIRST) AS INTEGER) AS rank
FROM events GROUP BY event_type
UNION ALL
SELECT NULL, true, count(*), CAST(sum(fatalities) AS BIGINT), 0 FROM events
"""

EVENT_FEED_LOAD_SQL = LOADED_EVENTS_SQL + """
SELECT event_id_cnty, event_date, event_type, sub_event_type, admin1, admin2, latitude, longitude, fatalities
FROM events
"""

SCAN_EVENT_PAGES_SQL = """
WITH failed AS (SELECT DISTINCT pull_id FROM event_pages WHERE NOT success),
raw AS (
    SELECT pull_id, page, CAST(generate_subscripts(data, 1) AS INTEGER) AS position, unnest(data) AS e
    FROM event_pages WHERE pull_id NOT IN (SELECT pull_id FROM failed)
)
SELECT pull_id, page, position, e.event_id_cnty, e.event_date, e.event_type, e.sub_event_type, e.admin1,
       e.admin2, e.latitude, e.longitude, e.fatalities
FROM raw
WHERE regexp_full_match(e.event_date, '\\d{4}-\\d{2}-\\d{2}')
  AND CAST(try_strptime(e.event_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2025-06-30'
"""

# The exported files read back: rank is the line order of the sorted file.
EXPORT_NATIONAL_SQL = LOADED_EVENTS_SQL + """
, national AS (
    SELECT last_day(event_date) AS month, CAST(count(*) FILTER (WHERE violent) AS BIGINT) AS violent_events,
           CAST(sum(fatalities) AS BIGINT) AS fatalities,
           CAST(count(*) FILTER (WHERE protest_blockade) AS BIGINT) AS protest_blockade,
           CAST(count(*) AS BIGINT) AS event_total
    FROM events GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS rank, * FROM national
"""
