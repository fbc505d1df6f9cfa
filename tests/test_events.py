"""Event loading and the grid-cell radius join."""

from __future__ import annotations

import calendar
import math
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from marketlens.functions.columns import haversine_km
from marketlens.operators import events as E
from marketlens.plans import event_jobs, price_jobs
from marketlens.sources.tables import EVENT_PAGES_SCHEMA, MARKET_CATALOG_SCHEMA

import helpers


def _markets(spark, rows):
    full = [(i, f"F{i}", f"M{i}", "A", None, "XA", lat, lon) for i, lat, lon in rows]
    return spark.createDataFrame(full, MARKET_CATALOG_SCHEMA)


def _events(spark, rows):
    data = [(f"E{i}", "2024-05-0" + str(1 + i % 9), "Battles", None, None, None, lat, lon, "1")
            for i, (lat, lon) in enumerate(rows)]
    pages = [(0, 1, 1, True, None, datetime(2024, 6, 1), data)]
    return E.load_events(spark.createDataFrame(pages, EVENT_PAGES_SCHEMA))


def _brute_force(events, markets, radius):
    m = markets.filter("latitude is not null and longitude is not null").select(
        "market_id", F.col("latitude").alias("mlat"), F.col("longitude").alias("mlon"))
    e = events.filter("latitude is not null and longitude is not null")
    return {(r[0], r[1]) for r in e.crossJoin(m).filter(
        haversine_km("mlat", "mlon", "latitude", "longitude") <= radius).select("market_id", "event_id_cnty").collect()}


EDGE_EVENTS = [
    (18.5, -72.3), (18.72, -72.3), (18.73, -72.3), (18.5, -72.06), (10.0, 179.95), (10.0, -179.95),
    (10.1, -179.8), (89.9, 0.0), (89.9, 120.0), (89.95, -100.0), (-89.9, 45.0), (0.0, 0.0), (None, 5.0),
    (60.0, 10.0), (60.2, 10.4),
]
EDGE_MARKETS = [(1, 18.5, -72.3), (2, 10.0, 179.99), (3, 89.8, 60.0), (4, -89.95, -170.0), (5, 60.1, 10.2),
                (6, None, None), (7, 0.1, 0.1)]


@pytest.mark.parametrize("radius", [25.0, 5.0, 60.0])
@pytest.mark.parametrize("cell", [0.25, 1.0])
def test_grid_join_equals_cross_join(spark, radius, cell):
    events = _events(spark, EDGE_EVENTS)
    markets = _markets(spark, EDGE_MARKETS)
    grid = E.events_near_markets(events, markets, radius, cell).select("market_id", "event_id_cnty")
    pairs = [(r[0], r[1]) for r in grid.collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == _brute_force(events, markets, radius)


def test_grid_join_across_meridian_and_pole(spark):
    events = _events(spark, EDGE_EVENTS)
    markets = _markets(spark, EDGE_MARKETS)
    pairs = {(r[0], r[1]) for r in E.events_near_markets(events, markets, 25.0).select("market_id", "event_id_cnty").collect()}
    assert (2, "E5") in pairs and (2, "E4") in pairs
    assert (3, "E7") in pairs and (3, "E8") in pairs


def test_grid_join_by_shuffle_equals_cross_join(spark):
    events = _events(spark, EDGE_EVENTS)
    markets = _markets(spark, EDGE_MARKETS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = E.events_near_markets(events, markets, 60.0).select("market_id", "event_id_cnty").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {(r[0], r[1]) for r in pairs} == _brute_force(events, markets, 60.0)


def _page(pull, page, rows, success=True, error=None):
    return (pull * 100 + page, pull, page, success, error, datetime(2024, 6, pull), rows)


def test_last_arrival_wins_and_failed_pulls_are_skipped(spark):
    # Made-up event records for the test.
    v1 = ("X1", "2024-05-01", "Protests", None, "a", "b", "18.5", "-72.3", "0")
    v2 = ("X1", "2024-06-03", "Battles", "Armed clash", "a", "b", "18.6", "-72.3", "3.7")
    v3 = ("X1", "2024-07-09", "Riots", None, "a", "b", "18.6", "-72.3", "9")
    bad = ("X2", "31/12/2023", "Battles", None, None, None, "", "", "unknown")
    pages = spark.createDataFrame([
        _page(1, 1, [v1, bad]), _page(2, 1, [v2]), _page(3, 1, [v3]), _page(3, 2, [], False, "rate limit"),
    ], EVENT_PAGES_SCHEMA)
    rows = E.load_events(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["event_type"], r["fatalities"], str(r["event_date"])) == ("Battles", 3, "2024-06-03")
    shuffled = E.merge_events(E.merge_events(None, E.normalize_events(E.flatten_pages(pages.filter("pull_id = 2")))),
                              E.normalize_events(E.flatten_pages(pages.filter("pull_id = 1"))))
    assert shuffled.first()["event_type"] == "Battles"


def test_national_features_count_events_without_coordinates(spark):
    events = _events(spark, [(None, None), (18.5, -72.3)])
    row = E.national_features(events).first()
    assert (row["event_total"], row["violent_events"], row["fatalities"]) == (2, 2, 2)


VIOLENT = {"Battles", "Explosions/Remote violence", "Violence against civilians"}


def _month_end(day):
    return date(day.year, day.month, calendar.monthrange(day.year, day.month)[1])


def _kilometres(a, b):
    """Great-circle distance of two (latitude, longitude) from the angle between their vectors."""
    (x, u), (y, v) = (tuple(map(math.radians, place)) for place in (a, b))
    one, two = ((math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)) for lat, lon in ((x, u), (y, v)))
    return 6371 * 2 * math.asin(min(1.0, math.dist(one, two) / 2))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def exposure(spark, data_root, request):
    """The folder, its events, markets and every pair of them within 25 km."""
    path = f"{data_root}/{request.param}"
    events = [(event, (event.latitude, event.longitude)) for event in event_jobs.loaded_events(spark, path).collect()]
    markets = [(row, (row.latitude, row.longitude)) for row in spark.read.parquet(f"{path}/market_catalog.parquet").collect()]
    pairs = [(market, event, _kilometres(here, there)) for market, here in markets for event, there in events if None not in here + there]
    return path, [event for event, _ in events], [market for market, _ in markets], [pair for pair in pairs if pair[2] <= 25.0]


def _counts(rows):
    """Violent events, deaths, protests or blockades, and all events, by the first two fields."""
    out = defaultdict(lambda: [0, 0, 0, 0])
    for key, event in rows:
        kind, sub = (event.event_type or "").strip(), (event.sub_event_type or "").lower()
        counts = out[key, _month_end(event.event_date)]
        for k, add in enumerate((kind in VIOLENT, event.fatalities, kind in ("Protests", "Riots") or "blockade" in sub or "roadblock" in sub, 1)):
            counts[k] += int(add)
    return {key: tuple(counts) for key, counts in out.items()}


def test_exposure_jobs_equal_brute_force(spark, exposure):
    path, events, markets, pairs = exposure
    found = {(row.market_id, row.event_id_cnty): (row.event_date, row.distance_km) for row in event_jobs.events_near_markets(spark, path).collect()}
    assert found == {(market.market_id, event.event_id_cnty): (event.event_date, pytest.approx(km, abs=1e-6)) for market, event, km in pairs}
    by_market, national = _counts((market.market_id, event) for market, event, _ in pairs), _counts((None, event) for event in events)
    measures = lambda row: tuple(row[name] for name in E.MEASURES)
    assert {(row.market_id, row.period_date): measures(row) for row in event_jobs.market_event_features(spark, path).collect()} == by_market
    rebuilt = event_jobs.event_features_rebuild(spark, path).collect()
    assert {(row.market_id, row.period_date): measures(row) for row in rebuilt} == {**by_market, **national}
    assert {(row.scope, row.market_id is None, row.radius_km) for row in rebuilt} == {("national", True, None), ("market", False, 25.0)}
    stats = event_jobs.event_stats(spark, path).first()
    days = [event.event_date for event in events]
    assert tuple(stats) == (len(events), min(days), max(days), len(national), len(by_market))

    catalog = {market.market_id: market for market in markets}
    lines = sorted((catalog[market].name, month, market, catalog[market].admin_1, counts) for (market, month), counts in by_market.items())
    exported = sorted(event_jobs.export_by_market(spark, path).collect(), key=lambda row: row["rank"])
    assert [(row["rank"], row.market_name, row.admin_1, row.month, measures(row)) for row in exported] == [
        (k, name, admin, month, counts) for k, (name, month, _, admin, counts) in enumerate(lines, 1)]

    prices = [row for row in price_jobs.price_feed_load(spark, path).collect() if row.common_unit_price is not None and math.isfinite(row.common_unit_price)]
    panel = event_jobs.conflict_price_panel(spark, path).collect()
    key = lambda row: (row.market_id, row.product, row.product_source, row.unit, row.price_type, row.period_date, row.common_unit_price)
    assert {key(row): measures(row) for row in panel} == {key(row): by_market.get((row.market_id, row.period_date), (0, 0, 0, 0)) for row in prices}
    assert len(panel) == len(prices)


def test_countries_count_each_event_once(spark, exposure):
    path, _, markets, pairs = exposure
    countries = {market.market_id: market.country_code for market in markets}
    near = {(market.country_code, event.event_id_cnty): event for market, event, _ in pairs}
    conflict = _counts((country, event) for (country, _), event in near.items())
    prices = defaultdict(list)
    for row in price_jobs.price_feed_load(spark, path).collect():
        if row.market_id in countries and row.common_currency_price is not None and math.isfinite(row.common_currency_price):
            prices[countries[row.market_id], row.product, row.period_date].append(row)
    found = event_jobs.country_price_conflict_panel(spark, path).collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in found} == {
        key: (pytest.approx(sum(row.common_currency_price for row in rows) / len(rows)), len({row.market_id for row in rows}),
              *conflict.get((key[0], key[2]), (0, 0, 0, 0))) for key, rows in prices.items()}
    assert len(near) < len(pairs) or len(countries) == len(set(countries.values()))


def test_an_event_near_a_border_counts_for_both_countries(spark):
    rows = [(1, "F1", "A", "A", None, "XA", 10.0, 20.0), (2, "F2", "B", "A", None, "XA", 10.05, 20.0), (3, "F3", "C", "A", None, "XB", 10.1, 20.0)]
    markets, events = spark.createDataFrame(rows, MARKET_CATALOG_SCHEMA), _events(spark, [(10.05, 20.0), (9.8, 20.0), (None, None)])
    found = {row.country_code: row.event_total for row in E.country_features(E.events_near_markets(events, markets), markets).collect()}
    assert found == {"XA": 2, "XB": 1}


def test_pages_are_not_shuffled_to_find_failed_pulls(spark):
    # Made-up pages: pull 2 has a failed page, and one page has no pull.
    pages = [(k, k % 4 or None, k, k != 6, "timeout" if k == 6 else None, datetime(2024, 6, 1), [(f"E{k}", "2024-05-01", *[None] * 7)]) for k in range(1, 61)]
    pages = spark.createDataFrame(pages, EVENT_PAGES_SCHEMA)
    found = []
    shuffled = helpers.shuffled_rows(spark, lambda: found.extend(E.loadable_pages(pages).collect()))
    assert sorted(r.page_id for r in found) == [k for k in range(1, 61) if k % 4 != 2]
    assert shuffled < 10
