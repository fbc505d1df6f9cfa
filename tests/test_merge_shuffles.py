"""Merges by key shuffle each value of a row once."""

from __future__ import annotations

import random
from datetime import date

from marketlens.operators import releases, warehouse

import helpers

#: A made-up text that is too long and too random for a second copy of it to be compressed away.
TEXT = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=300_000))


def test_price_merge(spark):
    feed = helpers.feed_rows(spark, [{"market_id": 1, "collection_status": TEXT, "currency": TEXT}])
    found = []
    shuffled = helpers.shuffled_bytes(spark, lambda: found.extend(warehouse.price_panel(feed).collect()))
    assert [(r.collection_status, r.currency) for r in found] == [(TEXT, TEXT)]
    assert len(TEXT) < shuffled < 3 * len(TEXT)


def test_release_merge(spark):
    schema = ("iso3 string, mkt_name string, cm_name string, price_date date, country string, adm1_name string, adm2_name string, lat double, lon double, "
              "currency string, price double, o_price double, h_price double, l_price double, release_date date")
    rows = spark.createDataFrame([("XAA", "A", "rice", date(2024, 1, 1), TEXT, None, None, None, None, "HTG", 1.0, None, None, None, date(2024, 2, 1))], schema)
    found = []
    shuffled = helpers.shuffled_bytes(spark, lambda: found.extend(releases.merge_releases(None, rows).collect()))
    assert [(r.country, r.release_date) for r in found] == [(TEXT, date(2024, 2, 1))]
    assert len(TEXT) / 2 < shuffled < 1.5 * len(TEXT)
