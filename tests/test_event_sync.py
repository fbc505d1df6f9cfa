"""Incremental event sync against a plain-Python replay of the same pulls."""

from __future__ import annotations

import math
import os
import re
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from marketlens.plans import event_jobs
from marketlens.sources.tables import EVENT_PAGES_SCHEMA, MARKET_CATALOG_SCHEMA

START = date(2018, 1, 1)


def _number(text):
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    return v if math.isfinite(v) else None


def _clean(e):
    d = e["event_date"]
    if e["event_id_cnty"] in (None, "") or d is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", d):
        return None
    try:
        day = datetime.strptime(d, "%Y-%m-%d").date()
    except ValueError:
        return None
    f = _number(e["fatalities"])
    return {"event_id_cnty": e["event_id_cnty"], "event_date": day, "event_type": e["event_type"],
            "sub_event_type": e["sub_event_type"], "latitude": _number(e["latitude"]),
            "longitude": _number(e["longitude"]), "fatalities": 0 if f is None else int(math.trunc(f))}


def replay(pages: list[dict], lookback_days: int = 7) -> dict:
    """Pull by pull: skip failed pulls, keep events from the newest stored date minus the lookback."""
    failed = {p["pull_id"] for p in pages if not p["success"]}
    store: dict = {}
    for pull in sorted({p["pull_id"] for p in pages}):
        if pull in failed:
            continue
        latest = max((v["event_date"] for v in store.values()), default=None)
        lo = START if latest is None else latest - timedelta(days=lookback_days)
        for page in sorted((p for p in pages if p["pull_id"] == pull), key=lambda p: p["page"]):
            for raw in page["data"] if page["data"] is not None else []:
                event = _clean(raw)
                if event is not None and event["event_date"] >= lo:
                    store[event["event_id_cnty"]] = event
    return store


def _rows(store):
    cols = ["event_id_cnty", "event_date", "event_type", "sub_event_type", "latitude", "longitude", "fatalities"]
    return sorted((tuple(v[c] for c in cols) for v in store.values()), key=repr)


def _spark_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _event(i, day, fatalities="1", event_type="Battles", lat="18.5", lon="-72.3"):
    return {"event_id_cnty": i, "event_date": day, "event_type": event_type, "sub_event_type": None,
            "admin1": "A", "admin2": None, "latitude": lat, "longitude": lon, "fatalities": fatalities}


def _page(page_id, pull, page, data, success=True, error=None):
    return {"page_id": page_id, "pull_id": pull, "page": page, "success": success, "error": error,
            "fetched_at": datetime(2025, pull, 1), "data": data}


# Made-up event pages for the test: a backfill, then pulls re-sending recent days.
PAGES = [
    _page(1, 1, 1, [_event("E1", "2024-05-01"), _event("E2", "2024-05-20", "3.7"), _event("E3", "2017-12-31"),
                    _event(None, "2024-05-02"), _event("E4", "31/12/2023"), _event("E5", "2024-13-02")]),
    _page(2, 1, 2, [_event("E6", "2024-05-28", "unknown", lat="", lon=None), _event("E7", "2024-05-30", "")]),
    # The newest stored date is 2024-05-30, so this pull keeps events from 2024-05-23: E1's correction
    # is too old to apply, E2 moves into June, E8 is new and E9 repeats within the pull.
    _page(3, 2, 1, [_event("E1", "2024-05-01", "9"), _event("E2", "2024-06-02", "4"), _event("E8", "2024-06-01"),
                    _event("E9", "2024-06-03", "1"), _event("E9", "2024-06-03", "2")]),
    # A failed pull changes nothing, whatever its other pages hold.
    _page(4, 3, 1, [_event("E7", "2024-06-05", "50")]),
    _page(5, 3, 2, None, success=False, error="rate limit"),
    _page(6, 4, 1, [_event("E10", "2024-06-01", "-2.9"), _event("E6", "2024-06-04", "1", event_type="Protests")]),
]


def test_sync_matches_replay_on_built_pages(spark, scratch):
    pages = spark.createDataFrame([tuple(p[f.name] for f in EVENT_PAGES_SCHEMA.fields) for p in PAGES],
                                  EVENT_PAGES_SCHEMA)
    markets = spark.createDataFrame([(1, "F1", "M1", "A", None, "XA", 18.5, -72.3)], MARKET_CATALOG_SCHEMA)
    got = event_jobs.incremental_event_sync(spark, pages, markets, scratch).select(
        "event_id_cnty", "event_date", "event_type", "sub_event_type", "latitude", "longitude", "fatalities")
    expected = replay(PAGES)
    assert _spark_rows(got) == _rows(expected)
    assert expected["E1"]["fatalities"] == 1 and expected["E2"]["event_date"] == date(2024, 6, 2)
    assert expected["E9"]["fatalities"] == 2 and "E7" in expected and expected["E7"]["fatalities"] == 0


def test_second_run_loads_only_new_pulls(spark, scratch):
    rows = [tuple(p[f.name] for f in EVENT_PAGES_SCHEMA.fields) for p in PAGES]
    markets = spark.createDataFrame([(1, "F1", "M1", "A", None, "XA", 18.5, -72.3)], MARKET_CATALOG_SCHEMA)
    for last_pull in (2, 4, 4):
        pages = spark.createDataFrame([r for r in rows if r[1] <= last_pull], EVENT_PAGES_SCHEMA)
        got = event_jobs.incremental_event_sync(spark, pages, markets, scratch)
    assert _spark_rows(got.select("event_id_cnty", "event_date", "event_type", "sub_event_type", "latitude",
                                  "longitude", "fatalities")) == _rows(replay(PAGES))
    assert sorted(name[:10] for name in os.listdir(f"{scratch}/exports")) == ["pull-00001", "pull-00002", "pull-00004"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sync_matches_replay_on_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    frame = pd.read_parquet(os.path.join(path, "event_pages.parquet"))
    pages = [{**row, "data": None if row["data"] is None else list(row["data"])}
             for row in frame.to_dict("records")]
    got = event_jobs.event_incremental_sync(spark, path)
    assert _spark_rows(got) == _rows(replay(pages))
