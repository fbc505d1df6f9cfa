"""How prices move with each other and with conflict near their markets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import SCAN_LAGS, haversine_km, is_finite, month_index, pearson_r
from marketlens.operators.events import MEASURES

SERIES = ["product", "product_source", "unit", "price_type"]
#: Dates that two markets share, differences between them, and values of a series, from which a result counts.
MIN_VALUES = 12
#: About how many markets of a country make a group; the prices of one series in two groups are in memory together.
MARKETS_AT_ONCE = 250
PAIR_SCHEMA = ("product string, product_source string, unit string, price_type string, country_code string, "
               "market_a long, market_b long, n_months long, price_ratio double, r_levels double, r_returns double")


def _positive(panel: DataFrame) -> DataFrame:
    return panel.filter(is_finite("common_unit_price") & (F.col("common_unit_price") > 0))


def _pearson(x: np.ndarray, y: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pearson r of every stretch of ``x`` and ``y``; NaN where one side has no variance."""
    total = lambda v: np.add.reduceat(v, starts)

    def centred(v: np.ndarray) -> np.ndarray:
        v = v - np.repeat(v[starts], counts)  # equal values become exactly 0
        return v - np.repeat(total(v) / counts, counts)

    x, y = centred(x), centred(y)
    scale = np.sqrt(total(x * x)) * np.sqrt(total(y * y))
    return np.divide(total(x * y), scale, out=np.full(len(starts), np.nan), where=scale > 0)


def _compare_markets(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compare the markets of one series, within a group or between two groups: each with all later ones at once."""
    *names, low, high = key
    markets, row = np.unique(rows["market_id"].to_numpy(), return_inverse=True)
    dates, column = np.unique(rows["period_date"].to_numpy(), return_inverse=True)
    prices, group = np.full((len(markets), len(dates)), np.nan), np.empty(len(markets), int)
    prices[row, column], group[row] = rows["price"].to_numpy(), rows["group"].to_numpy()
    known, found = ~np.isnan(prices), []
    for a in range(len(markets) - 1):
        counts = (known[a + 1:] & known[a]).sum(axis=1)
        others = a + 1 + np.flatnonzero((counts >= MIN_VALUES) & ((group[a + 1:] != group[a]) | (low == high)))
        if not len(others):
            continue
        b, date = np.nonzero(known[others] & known[a])  # shared dates in order, market after market
        x, y, counts = prices[a, date], prices[others[b], date], counts[others - a - 1]
        starts = np.cumsum(counts) - counts
        returns = (np.delete(np.diff(np.log(v)), starts[1:] - 1) for v in (x, y))
        found.append((np.full(len(others), markets[a]), markets[others], counts, np.add.reduceat(y, starts) / np.add.reduceat(x, starts), _pearson(x, y, starts, counts),
                      np.where(counts > MIN_VALUES, _pearson(*returns, starts - np.arange(len(starts)), counts - 1), np.nan)))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0)] * 6
    kinds = [pa.int64()] * 3 + [pa.float64()] * 3
    return pa.table([*(pa.repeat(name, len(columns[0])) for name in names), *(pa.array(c, kind, from_pandas=True) for c, kind in zip(columns, kinds))],
                    [*SERIES, "country_code", "market_a", "market_b", "n_months", "price_ratio", "r_levels", "r_returns"])


def market_integration(panel: DataFrame, markets: DataFrame) -> DataFrame:
    """Per price series and pair of markets in one country: correlations, price ratio and distance.

    ``panel`` has one price per market, series and date. ``markets`` gives the
    countries and coordinates; markets that it doesn't list take no part. Only
    dates that both markets have count, and at least 12 of them; returns are
    differences between one shared date and the next.

    What is shuffled are prices, not pairs of prices: a task gets a series'
    markets of one country and compares them there. Countries with many markets
    are split into groups, and every two groups are compared by themselves.
    """
    places = markets.select("market_id", "country_code", "latitude", "longitude").dropDuplicates(["market_id"])
    groups = places.groupBy("country_code").agg(F.ceil(F.count(F.lit(1)) / MARKETS_AT_ONCE).alias("groups"))
    grouped = places.join(groups, "country_code").withColumn("group", F.pmod(F.xxhash64("market_id"), "groups"))
    met = grouped.select("market_id", "country_code", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("other"))
    prices = _positive(panel).dropna(subset=[*SERIES, "period_date"]).join(met, "market_id").select(
        *SERIES, "country_code", F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"),
        "group", "market_id", "period_date", F.col("common_unit_price").alias("price"))
    found = prices.groupBy(*SERIES, "country_code", "low", "high").applyInArrow(_compare_markets, PAIR_SCHEMA)
    for m in "ab":
        found = found.join(places.select(F.col("market_id").alias(f"market_{m}"), F.col("latitude").alias(f"lat_{m}"), F.col("longitude").alias(f"lon_{m}")), f"market_{m}")
    return found.select(*SERIES, "market_a", "market_b", "country_code", "n_months", "price_ratio", "r_levels", "r_returns",
                        haversine_km("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_km"))


def _deseasonalized(values: DataFrame, series: list[str], columns: list[str]) -> DataFrame:
    """Each value minus its series' mean for the calendar month; series of fewer than 12 values are left out."""
    count = F.count(F.lit(1)).over(Window.partitionBy(*series))
    season = Window.partitionBy(*series, F.col("month") % 12)
    return values.withColumn("values", count).select(*series, "month", "values", *((F.col(c) - F.avg(c).over(season)).alias(c) for c in columns)).filter(
        F.col("values") >= MIN_VALUES).drop("values")


def monthly_returns(panel: DataFrame) -> DataFrame:
    """Deseasonalized log returns of every series that has a positive price in a month and in the one before.

    ``month`` counts months since year 0. Of several dates in a month the last counts.
    """
    series = ["market_id", *SERIES]
    order = Window.partitionBy(*series).orderBy("period_date")  # the same for both steps, so prices are shuffled and sorted once
    dated = panel.filter("period_date is not null").select(*series, "period_date", month_index("period_date").alias("month"), "common_unit_price")
    monthly = dated.withColumn("next_month", F.lead("month").over(order)).filter("next_month is null or next_month > month")
    returns = _positive(monthly).select(*series, "month", F.when(
        F.col("month") - F.lag("month").over(order) == 1, F.log("common_unit_price") - F.lag(F.log("common_unit_price")).over(order)).alias("price_return"))
    return _deseasonalized(returns.filter("price_return is not null"), series, ["price_return"])


def monthly_conflict(events: DataFrame, features: DataFrame, markets: DataFrame) -> DataFrame:
    """Deseasonalized conflict measures of every market with coordinates, for all months between the first and the last event."""
    month = month_index("event_date")
    span = F.sequence(events.select(F.min(month)).scalar(), events.select(F.max(month)).scalar())
    placed = markets.filter("latitude is not null and longitude is not null").select("market_id").distinct()
    counts = features.select("market_id", month_index("period_date").alias("month"), *MEASURES)
    every = placed.select("market_id", F.explode(span).alias("month")).join(counts, ["market_id", "month"], "left").fillna(0, MEASURES)
    return _deseasonalized(every, ["market_id"], list(MEASURES))


def conflict_price_lags(returns: DataFrame, conflict: DataFrame, lags: list[int] = SCAN_LAGS) -> DataFrame:
    """Per product, conflict measure and lag, how price returns correlate with conflict ``lag`` months earlier, over all markets.

    Conflict is repeated for every lag, and not the returns: a market has one
    row of conflict a month, but returns of each of its price series.
    """
    shifted = conflict.select("market_id", "month", *MEASURES, F.explode(F.array(*map(F.lit, lags))).alias("lag"))
    pairs = returns.select("market_id", "product", "price_return", "month").join(
        shifted.withColumn("month", F.col("month") + F.col("lag")), ["market_id", "month"])
    found = pairs.groupBy("product", "lag").agg(F.count(F.lit(1)).alias("n"), *(pearson_r(m, "price_return").alias(m) for m in MEASURES))
    rows = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("r")) for m in MEASURES)))
    return found.select("product", "lag", "n", rows.alias("x")).select("product", "x.measure", "lag", "n", F.when(F.col("n") > 3, F.col("x.r")).alias("r"))
