"""Prices per common unit: which rows count, their means and bounds, and the series taken from them.

All markets and prices are made up. Lentils are sold by the half kilogram and
by the kilogram, lamp oil by the half litre, and brooms by the piece, which has
no common unit.
"""

from __future__ import annotations

import math
from datetime import date

import pytest

from marketlens.operators import prices as P
from marketlens.plans.price_jobs import PriceWarehouse

from helpers import feed_rows

MAY, JUNE = date(2023, 5, 31), date(2023, 6, 30)
NAN = float("nan")
SIZES = {"half_kg": ("kg", 0.5), "kg": ("kg", 1.0), "half_l": ("L", 0.5), "piece": (None, None)}
#: market, product, unit, month, price in local currency, local currency per dollar
SALES = [
    (7, "Lentils", "half_kg", MAY, 30.0, 50.0), (7, "Lentils", "kg", MAY, 90.0, 50.0), (8, "Lentils", "kg", MAY, 75.0, 50.0),
    (9, "Lentils", "kg", MAY, NAN, 50.0), (7, "Lentils", "kg", JUNE, 100.0, 40.0), (8, "Lentils", "kg", JUNE, 80.0, None),
    (8, "Lamp oil", "half_l", MAY, 12.0, 50.0), (9, "Lamp oil", "half_l", JUNE, NAN, 40.0),
    (7, "Brooms", "piece", MAY, 55.0, 50.0), (9, "Brooms", "piece", JUNE, 60.0, 40.0),
]


@pytest.fixture(scope="module")
def stored(spark):
    rows = []
    for market, product, unit, month, value, rate in SALES:
        common, size = SIZES[unit]
        local = value / size if size else None
        rows.append({"market_id": market, "market": f"Square {market}", "product": product, "unit": unit, "common_unit": common, "period_date": month,
                     "value": value, "common_unit_price": local, "common_currency_price": None if local is None or rate is None else local / rate})
    return PriceWarehouse(feed_rows(spark, rows))


def standard(product=None, month=None, dollars=True):
    """(market, local, dollars) of the sales that have a price per common unit, worked out from the list."""
    return [(market, value / SIZES[unit][1], value / SIZES[unit][1] / rate if rate else None)
            for market, name, unit, day, value, rate in SALES
            if SIZES[unit][1] and not math.isnan(value) and (rate or not dollars) and product in (None, name) and month in (None, day)]


def test_means_and_bounds_over_both_sizes(stored):
    found = {(row.product, row.period_date): row for row in stored.mean_prices().collect()}
    assert set(found) == {("Lentils", MAY), ("Lentils", JUNE), ("Lamp oil", MAY)}
    for (product, month), row in found.items():
        sales = standard(product, month)
        local, dollars = [sale[1] for sale in sales], [sale[2] for sale in sales]
        assert (row.mean_price_htg, row.min_price_htg, row.max_price_htg) == (pytest.approx(sum(local) / len(local)), min(local), max(local))
        assert (row.mean_price_usd, row.min_price_usd, row.max_price_usd) == tuple(map(pytest.approx, (sum(dollars) / len(dollars), min(dollars), max(dollars))))
        assert row.num_markets == len({sale[0] for sale in sales})
    assert found["Lentils", MAY].mean_price_htg == 75.0


def test_market_prices_keep_rows_without_a_dollar_price(stored):
    for product in ("Lentils", "Lamp oil", "Brooms"):
        rows = P.market_prices(stored.panel, stored.markets, product).collect()
        assert sorted((row.market_id, row.price_htg) for row in rows) == sorted(sale[:2] for sale in standard(product, dollars=False))
        assert {row.market for row in rows} == {f"Square {row.market_id}" for row in rows}


def test_common_units_default_to_kilograms(spark, stored):
    unsold = spark.createDataFrame([("Candles", "Local", None, None, False)], stored.products.schema)
    found = {row.product: row.common_unit for row in P.common_unit(stored.finite(), stored.units, stored.products.unionByName(unsold)).collect()}
    assert found == {"Lentils": "kg", "Lamp oil": "L", "Brooms": "kg", "Candles": "kg"}


@pytest.mark.parametrize("currency", ["HTG", "USD"])
def test_forecasts_start_from_prices_per_common_unit(stored, currency):
    rows = P.forecast_input(stored.panel, stored.markets, currency, "Lentils").collect()
    sales = standard("Lentils", dollars=currency == "USD")
    assert sorted((row.market, row.price) for row in rows) == [
        (market, pytest.approx(price)) for market, price in sorted((sale[0], sale[2 if currency == "USD" else 1]) for sale in sales)]
    assert P.forecast_input(stored.panel, stored.markets, currency, "Brooms").count() == 0
