"""The streaming rollup equals the batch rollup, across micro-batch groupings and a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import events as E
from marketlens.sources import tables
from marketlens.streaming.event_stream import run_event_stream

from helpers import row_set

COLS = ["market_id", "period_date", "radius_km", "violent_events", "fatalities", "protest_blockade", "event_total"]


def _batch(spark, data_dir):
    events = E.load_events(tables.event_pages(spark, data_dir))
    return E.market_features(E.events_near_markets(events, tables.market_catalog(spark, data_dir)))


def test_stream_equals_batch_across_restart(spark, sf001, scratch):
    pages = tables.event_pages(spark, sf001)
    landing = f"{scratch}/landing"
    root = f"{scratch}/stream"
    markets = tables.market_catalog(spark, sf001)
    # Land the later pulls first, then the earlier ones after a restart.
    pages.filter(F.col("pull_id") >= 4).repartition(3).write.parquet(f"{landing}/part-a")
    run_event_stream(spark, f"{landing}", markets, root, max_files_per_trigger=1)
    pages.filter(F.col("pull_id") < 4).repartition(3).write.parquet(f"{landing}/part-b")
    streamed = run_event_stream(spark, f"{landing}", markets, root, max_files_per_trigger=2)
    assert row_set(streamed.collect(), COLS) == row_set(_batch(spark, sf001).collect(), COLS)
    again = run_event_stream(spark, f"{landing}", markets, root)
    assert row_set(again.collect(), COLS) == row_set(streamed.collect(), COLS)
