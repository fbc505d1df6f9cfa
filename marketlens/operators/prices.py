"""Price analytics over the loaded panel.

Inputs are the panel of the warehouse (one row per natural key) and its
dimensions. Dimension joins are plain equi-joins: the dimensions come out of
an aggregation, so adaptive execution sees their real size at runtime and
turns the join into a broadcast when they are small, keeping a shuffle join
when a very large market list would not fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import FUEL_PRODUCTS, is_finite

# Native units with a known size in the common unit (kg or L).
UNIT_FACTORS = {
    "6_lb": 2.72155,
    "lb": 0.45359237,
    "kg": 1.0,
    "100_kg": 100.0,
    "gal": 3.785412,
    "L": 1.0,
    "350_ml": 0.35,
}


def finite_prices(panel: DataFrame) -> DataFrame:
    """Panel rows whose local and USD standardized prices are both finite."""
    return panel.filter(is_finite("common_unit_price") & is_finite("common_currency_price")).select(
        "market_id", "product", "product_source", "unit", "period_date", "price_type",
        "common_unit_price", "common_currency_price",
    )


def mean_prices(finite: DataFrame) -> DataFrame:
    """Per product name and month-end: unweighted mean, min and max in both currencies,
    and the number of distinct markets. Sources, units and price types are merged."""
    return finite.groupBy("product", "period_date").agg(
        F.avg("common_unit_price").alias("mean_price_htg"),
        F.avg("common_currency_price").alias("mean_price_usd"),
        F.min("common_unit_price").alias("min_price_htg"),
        F.max("common_unit_price").alias("max_price_htg"),
        F.min("common_currency_price").alias("min_price_usd"),
        F.max("common_currency_price").alias("max_price_usd"),
        F.count_distinct("market_id").alias("num_markets"),
    )


def common_unit(finite: DataFrame, units: DataFrame, products: DataFrame, default: str = "kg") -> DataFrame:
    """Per product name, the most frequent non-null common unit among finite rows.

    Products without such a row get ``default``. Ties go to the unit that sorts first.
    """
    counts = (
        finite.join(units.select(F.col("name").alias("unit"), "common_unit"), "unit")
        .filter(F.col("common_unit").isNotNull())
        .groupBy("product", "common_unit")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Deterministic tie-break: the highest count, then the alphabetically first unit.
    ranked = counts.withColumn(
        "rk", F.row_number().over(Window.partitionBy("product").orderBy(F.desc("n"), F.asc("common_unit")))
    ).filter("rk = 1").select("product", F.col("common_unit").alias("best"))
    names = products.select(F.col("name").alias("product")).distinct()
    return names.join(ranked, "product", "left").select(
        "product", F.coalesce("best", F.lit(default)).alias("common_unit"))


def market_names(markets: DataFrame) -> DataFrame:
    return markets.select("market_id", F.col("name").alias("market"))


def market_prices(panel: DataFrame, markets: DataFrame, product: str | None = None) -> DataFrame:
    """Each market's standardized price by date, for rows with a finite local price."""
    rows = panel.filter(is_finite("common_unit_price"))
    if product is not None:
        rows = rows.filter(F.col("product") == F.lit(product))
    return rows.join(market_names(markets), "market_id").select(
        "product", "market_id", "market", "product_source", "unit", "price_type", "period_date",
        F.col("common_unit_price").alias("price_htg"),
        F.col("common_currency_price").alias("price_usd"),
    )


def forecast_input(panel: DataFrame, markets: DataFrame, currency: str = "HTG",
                   product: str | None = None) -> DataFrame:
    """The series fed to forecasting: local price for HTG, USD for anything else; finite only."""
    price_col = "common_unit_price" if currency == "HTG" else "common_currency_price"
    rows = panel.filter(is_finite(price_col))
    if product is not None:
        rows = rows.filter(F.col("product") == F.lit(product))
    return rows.join(market_names(markets), "market_id").select(
        "product",
        F.col("period_date").alias("date"),
        F.col("market_id").alias("market"),
        F.col("market").alias("market_name"),
        "product_source", "unit", "price_type",
        F.col(price_col).alias("price"),
    )


def price_slice(prices: DataFrame, start_date=None, end_date=None, markets: list | None = None) -> DataFrame:
    """Rows within an inclusive date range and market list, filtered before any window work."""
    out = prices
    if start_date is not None:
        out = out.filter(F.col("period_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        out = out.filter(F.col("period_date") <= F.lit(end_date).cast("date"))
    if markets is not None:
        out = out.filter(F.col("market_id").isin(list(markets)))
    return out


def price_star(panel: DataFrame, markets: DataFrame, products: DataFrame, units: DataFrame) -> DataFrame:
    """Panel rows joined to their market, product and unit dimensions."""
    m = markets.select("market_id", F.col("name").alias("market"), "admin_1")
    p = products.select(F.col("name").alias("product"), "product_source")
    u = units.select(F.col("name").alias("unit"), "common_unit")
    return (
        panel.join(m, "market_id")
        .join(p, ["product", "product_source"])
        .join(u, "unit")
        .select("market_id", "market", "admin_1", "product", "product_source", "unit", "common_unit",
                "price_type", "period_date", "value", "common_unit_price", "common_currency_price")
    )


def observed_markets(panel: DataFrame, markets: DataFrame) -> DataFrame:
    """Distinct names of markets with any panel row (NaN rows included), ranked by binary order."""
    seen = markets.join(panel.select("market_id"), "market_id", "left_semi").select(
        F.col("name").alias("market")).distinct()
    return seen.select(F.row_number().over(Window.orderBy("market")).cast("int").alias("rank"), "market")


def latest_prices(panel: DataFrame, markets: DataFrame) -> DataFrame:
    """All panel rows at the single greatest period_date (NaN rows count towards it)."""
    latest = panel.select(F.max("period_date")).scalar()
    m = markets.select("market_id", F.col("name").alias("market"), F.col("admin_1").alias("department"))
    return panel.filter(F.col("period_date") == latest).join(m, "market_id").select(
        "market_id", "market", "department", "product", "product_source", "unit", "price_type",
        "period_date",
        F.col("value").alias("price_htg"),
        F.col("common_currency_price").alias("price_usd"),
        "exchange_rate",
    )


def price_stats(panel: DataFrame, markets: DataFrame, products: DataFrame) -> DataFrame:
    return panel.agg(
        F.count(F.lit(1)).alias("total_observations"),
        F.min("period_date").alias("date_min"),
        F.max("period_date").alias("date_max"),
    ).select(
        "total_observations",
        markets.select(F.count(F.lit(1))).scalar().alias("total_markets"),
        products.select(F.count(F.lit(1))).scalar().alias("total_products"),
        "date_min", "date_max",
    )


def feed_profile(feed: DataFrame) -> DataFrame:
    """Row counts, distinct counts and date span per product, per market and overall, in one pass."""
    g = feed.groupingSets([["product"], ["market"], []], "product", "market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product").alias("distinct_products"),
        F.count_distinct("market").alias("distinct_markets"),
        F.min("period_date").alias("date_min"),
        F.max("period_date").alias("date_max"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits: product is the high bit, market the low bit (1 = aggregated away).
    level = F.when(F.col("gid") == 1, "product").when(F.col("gid") == 2, "market").otherwise("all")
    name = F.when(F.col("gid") == 1, F.col("product")).when(F.col("gid") == 2, F.col("market"))
    return g.select(level.alias("level"), name.alias("name"), "rows", "distinct_products",
                    "distinct_markets", "date_min", "date_max")


def commodity_list(panel: DataFrame, products: DataFrame) -> DataFrame:
    """Observed product names, alphabetical, with the fuels after all others."""
    names = products.select(F.col("name").alias("product")).join(
        panel.select("product"), "product", "left_semi").distinct()
    order = Window.orderBy(F.col("product").isin(FUEL_PRODUCTS), F.col("product"))
    return names.select(F.row_number().over(order).cast("int").alias("rank"), "product")


def catalog_listing(feed: DataFrame) -> DataFrame:
    """Distinct product names, and distinct (market, department) pairs, each ranked."""
    products = feed.select(F.lit("product").alias("kind"), F.col("product").alias("name"),
                           F.lit(None).cast("string").alias("department")).distinct()
    markets = feed.select(F.lit("market").alias("kind"), F.col("market").alias("name"),
                          F.col("admin_1").alias("department")).distinct()
    both = products.unionByName(markets)
    w = Window.partitionBy("kind").orderBy(F.col("name"), F.col("department").asc_nulls_first())
    return both.select("kind", F.row_number().over(w).cast("int").alias("rank"), "name", "department")


def unit_factor(unit_col) -> F.Column:
    """Size of a native unit in its common unit, null when unknown."""
    expr = None
    for unit, factor in UNIT_FACTORS.items():
        cond = F.col(unit_col) == F.lit(unit)
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr


def convert_units(panel: DataFrame) -> DataFrame:
    """Prices per kg or L recomputed from native units, in local currency and USD."""
    per_common = F.try_divide(F.col("value"), unit_factor("unit"))
    return panel.select(
        "market_id", "product", "product_source", "unit", "price_type", "period_date",
        per_common.alias("price_per_common"),
        (per_common * F.col("exchange_rate")).alias("usd_per_common"),
    )


def latest_market_ranking(prices: DataFrame, markets: list | None = None) -> DataFrame:
    """Selected markets' prices at the latest date of that selection, highest first."""
    rows = prices if markets is None else prices.filter(F.col("market_id").isin(list(markets)))
    latest = rows.select(F.max("period_date")).scalar()
    at = rows.filter(F.col("period_date") == latest)
    order = Window.orderBy(F.desc("price_htg"), "market_id", "unit", "product_source", "price_type")
    return at.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "market_id", "market", "product_source", "unit", "price_type", "period_date",
        "price_htg", "price_usd",
    )


def approx_quantiles(finite: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of standardized price per product and month.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy) and merges sketches map-side, so one large group never
    has to be sorted in a single task.
    """
    q = F.percentile_approx("common_unit_price", [0.25, 0.5, 0.75], accuracy)
    return finite.groupBy("product", "period_date").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    ).select("product", "period_date", "rows",
             F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"))


def pivot_markets(prices: DataFrame, product: str) -> DataFrame:
    """Date by market matrix of one product's standardized price; repeated cells averaged."""
    rows = prices.filter(F.col("product") == F.lit(product))
    return rows.groupBy("period_date").pivot("market").agg(F.avg("price_htg")).orderBy("period_date")


def scan_price_feed(feed: DataFrame, country_code: str = "XA", start_date=None, end_date=None,
                    product: str | None = None, market: str | None = None) -> DataFrame:
    """Feed rows of a country with optional inclusive date bounds, product and market."""
    out = feed.filter(F.col("country_code") == F.lit(country_code))
    if start_date is not None:
        out = out.filter(F.col("period_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        out = out.filter(F.col("period_date") <= F.lit(end_date).cast("date"))
    if product is not None:
        out = out.filter(F.col("product") == F.lit(product))
    if market is not None:
        out = out.filter(F.col("market") == F.lit(market))
    return out.select("market_id", "market", "product", "product_source", "unit", "period_date",
                      "price_type", "value", "common_unit_price", "batch_id", "row_in_batch")


def scan_market_catalog(catalog: DataFrame, country_code: str = "XA") -> DataFrame:
    return catalog.filter(F.col("country_code") == F.lit(country_code)).select(
        "market_id", "fnid", "name", "admin_1", "admin_2", "latitude", "longitude")
