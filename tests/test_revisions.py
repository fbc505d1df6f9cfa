"""Release revisions and the market crosswalk against plain computations."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import pytest

from marketlens.operators.compare import market_crosswalk
from marketlens.operators.releases import RELEASE_KEY, release_revisions
from marketlens.plans import compare_jobs
from marketlens.sources.tables import MARKET_CATALOG_SCHEMA

SCHEMA = "release_date date, iso3 string, mkt_name string, cm_name string, price_date date, price double"
OLD, MIDDLE, NEW = date(2024, 1, 29), date(2024, 4, 29), date(2024, 7, 29)


def expected_revisions(rows):
    releases = defaultdict(dict)
    for release, *key, price in rows:
        if math.isfinite(price):
            releases[release][tuple(key)] = max(price, releases[release].get(tuple(key), -math.inf))
    out = defaultdict(list)
    dates = sorted(releases)
    for before, now in zip(dates, dates[1:]):
        for key in releases[before].keys() & releases[now].keys():
            age = 12 * (now.year - key[3].year) + now.month - key[3].month
            out[now, key[2], age, before].append((releases[before][key], releases[now][key]))
    for key, pairs in out.items():
        changes = [abs(now - before) / abs(before) * 100 for before, now in pairs if before]
        yield (*key, len(pairs), sum(before != now for before, now in pairs), pytest.approx(sum(changes) / len(changes)) if changes else None)


def check(conformed):
    rows = conformed.select("release_date", *RELEASE_KEY, "price").collect()
    expected = {row[:4]: row[4:] for row in expected_revisions([tuple(row) for row in rows])}
    found = release_revisions(conformed).collect()
    assert {(row.release_date, row.cm_name, row.age_months, row.previous_release): (row.compared, row.revised, row.mean_abs_pct) for row in found} == expected
    assert len(found) == len(expected)
    return expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_of_the_release_table(spark, data_root, folder):
    assert len(check(compare_jobs.conform_release(spark, f"{data_root}/{folder}"))) > 100


def test_repeated_releases_and_keys_on_one_side(spark):
    month, nan = date(2023, 12, 1), float("nan")
    rows = [(OLD, "XA", "Here", "rice", month, 10.0), (OLD, "XA", "There", "rice", month, 0.0), (OLD, "XA", "Gone", "rice", month, 5.0),
            (MIDDLE, "XA", "Here", "rice", month, 12.0), (MIDDLE, "XA", "Here", "rice", month, 11.0), (MIDDLE, "XA", "There", "rice", month, 3.0),
            (NEW, "XA", "Here", "rice", month, 12.0), (NEW, "XA", "There", "rice", month, nan), (NEW, "XA", "Gone", "rice", month, 6.0)]
    expected = check(spark.createDataFrame(rows + rows[3:6], SCHEMA))
    assert expected == {(MIDDLE, "rice", 4, OLD): (2, 2, pytest.approx(20.0)), (NEW, "rice", 7, MIDDLE): (1, 0, 0.0)}
    check(spark.createDataFrame([], SCHEMA))


def test_crosswalk_candidates(spark):
    catalog = spark.createDataFrame([
        (1, "F1", "Port-au Sel", "A", None, "XA", 10.0, 20.0), (2, "F2", "portausel", "A", None, "XB", 12.0, 20.0),
        (3, "F3", "Pórt", "A", None, "XA", None, None), (4, "F4", "Port", "A", None, "XA", None, 3.0)], MARKET_CATALOG_SCHEMA)
    table = spark.createDataFrame([
        ("XAA", "PORT AU\xa0SEL", 50.0, 50.0), ("XAA", "PORT AU\xa0SEL", 10.1, 20.1), ("XAA", "PORT AU\xa0SEL", None, 20.0),
        ("XAA", "Port", 1.0, 1.0), ("XBB", "port", None, None), ("XBB", "Elsewhere", 1.0, 1.0)], "iso3 string, mkt_name string, lat double, lon double")
    mapped = spark.createDataFrame([("PORT AU\xa0SEL", "portausel"), ("port", "Port "), ("Elsewhere", "Port")], "modelled_market string, survey_market string")
    found = {(row.iso3, row.mkt_name, row.market_id): (row.survey_market, row.country_code, row.near, row.in_map) for row in market_crosswalk(table, catalog, mapped).collect()}
    assert found == {
        ("XAA", "PORT AU\xa0SEL", 1): ("Port-au Sel", "XA", True, False), ("XAA", "PORT AU\xa0SEL", 2): ("portausel", "XB", False, True),
        ("XAA", "Port", 4): ("Port", "XA", None, False), ("XBB", "port", 4): ("Port", "XA", None, False),
        ("XBB", "Elsewhere", None): (None, None, None, False)}
