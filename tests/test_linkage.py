"""Market integration, conflict lags, backfilled prices and commodity candidates against plain computations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date
from datetime import date
from itertools import combinations
from statistics import fmean, median

import pytest

from marketlens.operators import compare, linkage
from marketlens.plans import compare_jobs, event_jobs, price_jobs
from marketlens.sources import tables

import helpers

close = lambda x: x if x is None else pytest.approx(x, rel=1e-6, abs=1e-7)
folders = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def pearson(pairs):
    if len(pairs) < 2:
        return None
    a, b = fmean(x for x, _ in pairs), fmean(y for _, y in pairs)
    den = math.sqrt(sum((x - a) ** 2 for x, _ in pairs) * sum((y - b) ** 2 for _, y in pairs))
    return sum((x - a) * (y - b) for x, y in pairs) / den if den > 1e-12 else None


def month(day):
    return 12 * day.year + day.month - 1


def distance(a, b):
    if None in (*a, *b):
        return None
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_market_integration(spark):
    # Made-up prices: markets of two countries, one without a country's list entry, one without coordinates; gaps, odd values and a constant price.
    pick = random.Random(2)
    places = {k: (k, "XA" if k < 5 else "XB", None if k == 3 else 10.0 + k, 20.0 - k) for k in range(1, 8)}
    rows, prices = [], defaultdict(dict)
    for market in range(1, 9):
        for product in ("rice", "Rice"):
            for m in range(40):
                day = date(2020 + m // 12, m % 12 + 1, 28)
                price = 5.0 if market == 4 else pick.choice([*[pick.uniform(1, 9)] * 12, 0.0, -1.0, math.nan, math.inf, None])
                rows.append((market, product, "Local", "kg", "Retail", day, price))
                if price is not None and 0 < price < math.inf and market in places:
                    prices[market, product][day] = price
    expected = {}
    for product in ("rice", "Rice"):
        for a, b in combinations(places, 2):
            one, two = prices[a, product], prices[b, product]
            pairs = [(one[d], two[d]) for d in sorted(one.keys() & two.keys())]
            if places[a][1] == places[b][1] and len(pairs) >= 12:
                returns = [(math.log(y[0] / x[0]), math.log(y[1] / x[1])) for x, y in zip(pairs, pairs[1:])]
                expected[product, a, b] = (places[a][1], len(pairs), close(fmean(y for _, y in pairs) / fmean(x for x, _ in pairs)), close(pearson(pairs)),
                                           close(pearson(returns) if len(returns) >= 12 else None), close(distance(places[a][2:], places[b][2:])))
    panel = spark.createDataFrame(rows, "market_id long, product string, product_source string, unit string, price_type string, period_date date, common_unit_price double")
    found = linkage.market_integration(panel, spark.createDataFrame(list(places.values()), "market_id long, country_code string, latitude double, longitude double")).collect()
    assert {(r["product"], r.market_a, r.market_b): tuple(r)[6:] for r in found} == expected
    assert len(found) == len(expected) > 10


def made_up_prices(spark, markets, months):
    pick = random.Random(5)
    rows = [(k, "rice", "Local", "kg", "Retail", date(2020 + m // 12, m % 12 + 1, 28), pick.uniform(1, 9)) for k in range(markets) for m in range(months)]
    panel = spark.createDataFrame(rows, "market_id long, product string, product_source string, unit string, price_type string, period_date date, common_unit_price double")
    return panel, spark.createDataFrame([(k, "XA", 10.0, 20.0 + k) for k in range(markets)], "market_id long, country_code string, latitude double, longitude double")


def test_market_integration_shuffles_prices_not_pairs(spark):
    panel, markets = made_up_prices(spark, 40, 14)
    found = []
    shuffled = helpers.shuffled_rows(spark, lambda: found.extend(linkage.market_integration(panel, markets).collect()))
    assert len(found) == 40 * 39 / 2 and 0 < shuffled < 3 * 40 * 14


def test_market_integration_is_the_same_in_groups(spark, monkeypatch):
    panel, markets = made_up_prices(spark, 9, 20)
    whole = linkage.market_integration(panel, markets).collect()
    monkeypatch.setattr(linkage, "MARKETS_AT_ONCE", 2)
    assert helpers.rows_match(linkage.market_integration(panel, markets).collect(), whole) and len(whole) == 36


def without_season(values):
    if len(values) < 12:
        return {}
    means = {k: fmean(v for m, v in values.items() if m % 12 == k) for k in {m % 12 for m in values}}
    return {m: v - means[m % 12] for m, v in values.items()}


@folders
def test_conflict_price_lags(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    prices, conflict = defaultdict(dict), defaultdict(dict)
    for r in price_jobs.price_feed_load(spark, path).collect():
        if r.common_unit_price is not None and 0 < r.common_unit_price < math.inf:
            prices[r.market_id, r.product, r.product_source, r.unit, r.price_type][month(r.period_date)] = math.log(r.common_unit_price)
    months = [month(r.event_date) for r in event_jobs.event_feed_load(spark, path).collect()]
    for r in event_jobs.market_event_features(spark, path).collect():
        for m in linkage.MEASURES:
            conflict[r.market_id, m][month(r.period_date)] = r[m]
    placed = {r.market_id for r in tables.market_catalog(spark, path).collect() if None not in (r.latitude, r.longitude)}
    x = {(k, m): without_season({t: conflict[k, m].get(t, 0) for t in range(min(months), max(months) + 1)}) for k in placed for m in linkage.MEASURES}
    pairs = defaultdict(list)
    for (market, product, *_), logs in prices.items():
        y = without_season({t: v - logs[t - 1] for t, v in logs.items() if t - 1 in logs})
        for m in linkage.MEASURES:
            for lag in linkage.SCAN_LAGS:
                pairs[product, m, lag] += [(x[market, m][t - lag], v) for t, v in y.items() if t - lag in x.get((market, m), {})]
    expected = {k: (len(v), close(pearson(v) if len(v) > 3 else None)) for k, v in pairs.items() if v}
    found = event_jobs.conflict_price_lags(spark, path).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected
    assert len(found) == len(expected) > 10


@folders
def test_backfilled_prices(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    coverage = {(r.modelled_market, r.cm_name): r for r in compare_jobs.series_coverage(spark, path).collect()}
    ratios = {(r.modelled_market, r.cm_name): r.ratio_modelled_over_survey for r in compare_jobs.source_agreement(spark, path).collect()}
    modelled = defaultdict(list)
    for r in compare_jobs.modelled_prices(spark, path).collect():
        if r.price is not None and math.isfinite(r.price):
            modelled[r.modelled_market, r.cm_name, r.price_date.replace(day=1)].append(r.price)
    rows, origins = compare_jobs.backfilled_price_panel(spark, path).collect(), defaultdict(list)
    for r in rows:
        key = r.modelled_market, r.cm_name
        assert r.ratio == close(ratios.get(key)) and r.modelled_price == close(fmean(modelled[(*key, r.month)]) if modelled[(*key, r.month)] else None)
        filled = r.modelled_price / r.ratio if r.modelled_price is not None and r.ratio else None
        assert (r.price, r.origin) == ((r.survey_price, "survey") if r.survey_price is not None else (close(filled), "missing" if filled is None else "modelled"))
        origins[key].append(r.origin)
    assert {k: (len(v), v.count("survey")) for k, v in origins.items()} == {k: (r.expected_months, r.survey_obs) for k, r in coverage.items()}


def test_commodity_candidates_equal_the_agreement_of_each_entry(spark, data_root):
    path = f"{data_root}/odd"
    c = compare_jobs.Comparison(spark, path)
    native, modelled, market_map = (spark.createDataFrame(x.collect(), x.schema) for x in (c.native, c.modelled, c.market_map))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in compare.commodity_candidates(native, modelled, market_map, c.commodity_map).collect()}
    mapped = {(r.cm_name, r["product"], r.product_source, r.unit) for r in c.commodity_map.collect()}
    assert {k for k, v in found.items() if v[-1]} <= mapped and all(v[-1] == (k in mapped) for k, v in found.items())
    middle = lambda values: close(median(x) if (x := [v for v in values if v is not None]) else None)
    for key in [*sorted(found)[:3], *sorted(found.keys() & mapped)[:2]]:
        entry = spark.createDataFrame([key], "cm_name string, product string, product_source string, unit string")
        rows = compare.source_agreement(compare.source_pairs(native, modelled, market_map, entry)).collect()
        columns = ("n_months", "ratio_modelled_over_survey", "r_levels", "r_logreturns")
        assert found[key] == (len(rows), *(middle([r[c] for r in rows]) for c in columns), key in mapped)


def test_commodity_candidates_shuffle_survey_prices_once(spark):
    # Made-up prices of one market: two series, one of them without a product name, beside ten commodities, of which one has two prices a month.
    days = [date(2020 + m // 12, m % 12 + 1, 28) for m in range(20)]
    native = spark.createDataFrame(
        [("M", product, "Local", "kg", "Retail", day, 1.0 + k) for product in ("rice", None) for k, day in enumerate(days)],
        "survey_market string, product string, product_source string, unit string, price_type string, period_date date, price_local double")
    modelled = spark.createDataFrame(
        [("M", f"c{c}", day, 2.0 + k) for c in [*range(10), 0] for k, day in enumerate(days)], "modelled_market string, cm_name string, price_date date, price double")
    market_map = spark.createDataFrame([("M", "M")], "modelled_market string, survey_market string")
    commodity_map = spark.createDataFrame([("c1", "rice", "Local", "kg")], "cm_name string, product string, product_source string, unit string")
    found = []
    shuffled = helpers.shuffled_rows(spark, lambda: found.extend(compare.commodity_candidates(native, modelled, market_map, commodity_map).collect()))
    assert {(r.cm_name, r["product"]): (r.n_markets, r.median_n_months, r.in_map) for r in found} == {
        (f"c{c}", product): (1, 20.0 if c else 40.0, (c, product) == (1, "rice")) for c in range(10) for product in ("rice", None)}
    assert len(found) == 20 and 0 < shuffled < 2 * 10 * 20


def test_monthly_returns_take_the_last_date_of_a_month(spark):
    # Made-up prices: two dates in each month, a month that ends without a usable price, and a price without a date.
    rows = [(1, None, "Local", "kg", "Retail", date(2020 + m // 12, m % 12 + 1, day), 2.0 ** (m * m % 7) if day == 28 else 100.0) for m in range(30) for day in (5, 28)]
    rows = [(*r[:-1], math.nan) if r[5] == date(2021, 3, 28) else r for r in rows] + [(1, None, "Local", "kg", "Retail", None, 7.0)]
    panel = spark.createDataFrame(rows, "market_id long, product string, product_source string, unit string, price_type string, period_date date, common_unit_price double")
    logs = {month(r[5]): math.log(r[6]) for r in rows if r[5] and r[5].day == 28 and r[6] > 0}
    expected = without_season({t: v - logs[t - 1] for t, v in logs.items() if t - 1 in logs})
    assert {r.month: r.price_return for r in linkage.monthly_returns(panel).collect()} == {t: close(v) for t, v in expected.items()}
    assert len(expected) == 27


def test_conflict_price_lags_shuffle_each_price_once_more(spark):
    # Made-up returns of thirty products in one market.
    returns = spark.createDataFrame([(1, f"p{p}", m, float(m * p % 5)) for p in range(30) for m in range(40)], "market_id long, product string, month int, price_return double")
    conflict = spark.createDataFrame([(1, m, *[float(m % 3)] * 4) for m in range(40)], "market_id long, month int, " + ", ".join(f"{m} double" for m in linkage.MEASURES))
    found = []
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        shuffled = helpers.shuffled_rows(spark, lambda: found.extend(linkage.conflict_price_lags(returns, conflict).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {(r.measure, r.lag, r.n) for r in found} == {(m, lag, 40 - abs(lag)) for m in linkage.MEASURES for lag in linkage.SCAN_LAGS}
    assert 30 * 40 < shuffled < 4 * 30 * 40


def test_linkage_of_empty_tables(spark):
    panel = spark.createDataFrame([], "market_id long, product string, product_source string, unit string, price_type string, period_date date, common_unit_price double")
    markets = spark.createDataFrame([(1, "XA", 1.0, 1.0)], "market_id long, country_code string, latitude double, longitude double")
    events = spark.createDataFrame([], "event_date date")
    features = spark.createDataFrame([], "market_id long, period_date date, " + ", ".join(f"{m} long" for m in linkage.MEASURES))
    assert linkage.market_integration(panel, markets).count() == 0
    assert linkage.conflict_price_lags(linkage.monthly_returns(panel), linkage.monthly_conflict(events, features, markets)).count() == 0
