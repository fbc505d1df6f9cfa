"""The monthly price store: the same history however pulls arrive, and only touched months are written."""

from __future__ import annotations

from datetime import date

import pytest

from marketlens.plans import price_store as PS
from marketlens.sources import tables

import helpers
from helpers import rows_match


def feed_rows(spark, rows):
    return helpers.feed_rows(spark, [{"market_id": 1, **row} for row in rows])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_is_the_same_however_pulls_arrive(spark, data_root, scratch, folder):
    feed = tables.price_feed(spark, f"{data_root}/{folder}")
    pulls = PS.feed_pulls(feed)
    for pull in pulls.values():
        PS.add_prices(spark, pull, f"{scratch}/one-by-one")
    PS.add_prices(spark, feed, f"{scratch}/together")
    one_by_one, together = (PS.price_history(spark, f"{scratch}/{name}").collect() for name in ("one-by-one", "together"))
    assert len(one_by_one) > 1_000 and rows_match(one_by_one, together)
    PS.add_prices(spark, pulls[2], f"{scratch}/one-by-one")
    assert rows_match(PS.price_history(spark, f"{scratch}/one-by-one").collect(), together)


def test_a_load_writes_only_the_months_it_touches(spark, scratch):
    months = [date(2024, 11, 30), date(2024, 12, 31), date(2025, 1, 31)]
    PS.add_prices(spark, feed_rows(spark, [{"period_date": day, "value": 10.0 + k} for k, day in enumerate(months)]), scratch)
    before = PS.month_paths(spark, scratch)
    PS.add_prices(spark, feed_rows(spark, [
        {"batch_id": 2, "period_date": months[1], "value": 21.0}, {"batch_id": 2, "period_date": date(2025, 2, 28), "value": 42.0},
        {"batch_id": 2, "period_date": months[0], "product_source": None}]), scratch)
    after = PS.month_paths(spark, scratch)
    assert {month for month in after if after[month] != before.get(month)} == {"2024-12", "2025-02"}
    history = PS.price_history(spark, scratch)
    assert all(scratch in path for path in history.inputFiles())
    found = [(row.period_date, row.price, row.price_1m_ago, row.pct_change_1m, row.moving_avg_12m, row.market) for row in history.orderBy("period_date").collect()]
    assert found == [
        (months[0], 10.0, None, None, 10.0, "M"), (months[1], 21.0, 10.0, pytest.approx(110.0), 15.5, "M"),
        (months[2], 12.0, 21.0, pytest.approx(-100 * 9 / 21), pytest.approx(43 / 3), "M"), (date(2025, 2, 28), 42.0, 12.0, 250.0, 21.25, "M")]


def test_empty_pulls_and_stores(spark, scratch):
    assert PS.price_history(spark, scratch).count() == 0
    PS.add_prices(spark, feed_rows(spark, []), scratch)
    PS.add_prices(spark, feed_rows(spark, [{"price_type": None}]), scratch)
    assert PS.price_history(spark, scratch).count() == 0
