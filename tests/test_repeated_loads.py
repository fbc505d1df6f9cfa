"""Price loads into a warehouse that already holds data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens.plans import price_jobs, warehouse_store as store
from marketlens.sources import tables

TABLES = ("price_observations", "markets", "products", "units", "data_sources")


def _rows(spark, root, name):
    return sorted(map(str, store.read_table(spark, root, name).collect()))


def _values(spark, root):
    return {name: _rows(spark, root, name) for name in TABLES}


def test_pull_by_pull_equals_one_load_and_replays_change_nothing(spark, sf001, scratch):
    feed = tables.price_feed(spark, sf001).where("batch_id <= 3")
    price_jobs.load_price_feed(spark, feed, f"{scratch}/whole")
    for pull in (1, 2, 3):
        price_jobs.load_price_feed(spark, feed.where(F.col("batch_id") == pull), f"{scratch}/steps")
    assert _values(spark, f"{scratch}/steps") == _values(spark, f"{scratch}/whole")
    before = _values(spark, f"{scratch}/steps")
    price_jobs.load_price_feed(spark, feed.where("batch_id = 1"), f"{scratch}/steps")
    assert _values(spark, f"{scratch}/steps") == before
    log = store.read_table(spark, f"{scratch}/steps", "import_log").where("batch_id = 1").collect()
    assert sorted(r.records_inserted > 0 for r in log) == [False, True]


def test_increment_after_full_load_is_read_and_survives_the_next_load(spark, sf001, scratch):
    feed = tables.price_feed(spark, sf001)
    price_jobs.load_price_feed(spark, feed.where("batch_id <= 2"), scratch)
    top = store.read_table(spark, scratch, "price_observations").agg(F.max("period_date")).first()[0]
    after = price_jobs.incremental_price_sync(spark, feed.where("batch_id <= 3"), scratch)
    added = after.where(F.col("period_date") > F.lit(top)).count()
    assert added > 0
    price_jobs.load_price_feed(spark, feed.where("batch_id = 1"), scratch)
    assert store.read_table(spark, scratch, "price_observations").where(F.col("period_date") > F.lit(top)).count() == added


def test_write_after_an_interrupted_one(spark, scratch):
    path = f"{scratch}/table"
    store.write_snapshot(spark.range(1), path)
    os.makedirs(f"{path}/v00002")  # as a write leaves it that ended before its marker
    assert store.write_snapshot(spark.range(3), path).count() == 3
    assert store.latest_snapshot(spark, path).count() == 3
