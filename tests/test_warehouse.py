"""Merge rules of the price warehouse: first arrival kept, revisions applied, replays harmless."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from marketlens.operators import warehouse as W
from marketlens.plans import price_jobs
from marketlens.plans.price_jobs import PriceWarehouse

from helpers import feed_rows, row_set

JAN, FEB = date(2025, 1, 31), date(2025, 2, 28)


def _feed(spark):
    return feed_rows(spark, [
        {"batch_id": 1, "market_id": 1, "market": "Alpha", "value": 100.0, "currency": "HTG"},
        {"batch_id": 1, "market_id": 1, "market": "Alpha", "value": 100.0, "currency": "HTG"},
        {"batch_id": 1, "market_id": 2, "market": "Beta", "period_date": JAN, "value": float("nan")},
        {"batch_id": 1, "market_id": 3, "product_source": None},
        {"batch_id": 2, "market_id": 1, "market": "Alpha renamed", "value": 120.0, "currency": "USD",
         "collection_status": "Revised", "modified": "2025-03-01T10:00:00+02:00"},
        {"batch_id": 2, "market_id": 1, "period_date": FEB, "value": 130.0},
        {"batch_id": 2, "market_id": 4, "price_type": None},
    ])


def test_revision_updates_only_revisable_columns(spark):
    panel = PriceWarehouse(_feed(spark)).panel
    row = panel.filter((F.col("market_id") == 1) & (F.col("period_date") == JAN)).collect()
    assert len(row) == 1
    r = row[0]
    assert r["value"] == 120.0 and r["collection_status"] == "Revised"
    assert r["currency"] == "HTG"
    assert str(r["api_modified_at"]) == "2025-03-01 08:00:00"


def test_rejected_rows_leave_no_dimension_rows(spark):
    wh = PriceWarehouse(_feed(spark))
    assert {r["market_id"] for r in wh.markets.collect()} == {1, 2}
    assert wh.products.filter(F.col("product_source").isNull()).count() == 0
    q = W.quarantine(wh.feed).collect()
    assert sorted(r["reason"] for r in q) == ["null_price_type", "null_product_source"]


def test_first_seen_market_name_is_kept(spark):
    names = {r["market_id"]: r["name"] for r in PriceWarehouse(_feed(spark)).markets.collect()}
    assert names[1] == "Alpha"


def test_nan_prices_are_stored(spark):
    panel = PriceWarehouse(_feed(spark)).panel
    assert panel.filter(F.col("market_id") == 2).count() == 1


def test_pull_by_pull_equals_one_batch(spark):
    feed = _feed(spark)
    one = W.panel_view(W.price_panel(feed))
    stored = None
    for b in (1, 2):
        stored = W.merge_facts(stored, W.staged_facts(feed.filter(F.col("batch_id") == b)))
    cols = W.PANEL_COLUMNS
    assert row_set(W.panel_view(stored).collect(), cols) == row_set(one.collect(), cols)


def test_replaying_a_pull_changes_nothing(spark):
    feed = _feed(spark)
    once = W.price_panel(feed)
    again = W.merge_facts(once, W.staged_facts(feed.filter(F.col("batch_id") == 2)))
    cols = W.PANEL_COLUMNS
    assert row_set(W.panel_view(again).collect(), cols) == row_set(W.panel_view(once).collect(), cols)


def test_import_log_counts(spark, scratch):
    out = price_jobs.load_price_feed(spark, _feed(spark), scratch)
    log = {r["batch_id"]: r for r in out["import_log"].collect()}
    assert (log[1]["records_fetched"], log[1]["records_inserted"], log[1]["records_updated"], log[1]["errors"]) \
        == (4, 2, 1, 1)
    assert (log[2]["records_fetched"], log[2]["records_inserted"], log[2]["records_updated"], log[2]["errors"]) \
        == (3, 1, 1, 1)
    for r in log.values():
        assert r["records_fetched"] == r["records_inserted"] + r["records_updated"] + r["errors"]


def test_incremental_sync_skips_old_periods_and_resumes(spark, scratch):
    feed = _feed(spark)
    first = price_jobs.incremental_price_sync(spark, feed, scratch, as_of="2025-07-31")
    jan = first.filter((F.col("market_id") == 1) & (F.col("period_date") == JAN)).first()
    assert jan["value"] == 100.0
    assert first.filter(F.col("period_date") == FEB).count() == 1
    again = price_jobs.incremental_price_sync(spark, feed, scratch, as_of="2025-07-31")
    cols = W.PANEL_COLUMNS
    assert row_set(W.panel_view(again).collect(), cols) == row_set(W.panel_view(first).collect(), cols)
    log = spark.read.parquet(f"{scratch}/import_log")
    assert log.count() == 2
