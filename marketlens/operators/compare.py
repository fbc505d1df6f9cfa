"""Survey versus modelled prices: pairing, agreement, coverage and release lag.

Both crosswalks (commodity and market) are small lookup tables; the pairing
is one equi-join on (commodity, modelled market, month) after mapping each
side, so no per-commodity or per-market loop is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import haversine_km, inclusive_months, is_finite, month_start, pearson_r

MIN_PAIR_ROWS = 12
MIN_RETURN_PAIRS = 12
LONG_OVERLAP_MONTHS = 24


def native_prices(panel: DataFrame, markets: DataFrame) -> DataFrame:
    """Survey prices per native unit in local currency, NaN rows kept."""
    names = markets.select("market_id", F.col("name").alias("survey_market"))
    return panel.filter(F.col("currency").isNotNull()).join(names, "market_id").select(
        "market_id", "survey_market", "product", "product_source", "unit", "price_type", "period_date",
        "currency", F.col("value").alias("price_local"))


def _mapped_survey(native: DataFrame, market_map: DataFrame, commodity_map: DataFrame) -> DataFrame:
    return native.join(commodity_map, ["product", "product_source", "unit"]).join(market_map, "survey_market")


def _mapped_modelled(modelled: DataFrame, market_map: DataFrame, commodity_map: DataFrame) -> DataFrame:
    return modelled.join(market_map, "modelled_market").join(commodity_map.select("cm_name"), "cm_name")


def source_pairs(native: DataFrame, modelled: DataFrame, market_map: DataFrame,
                 commodity_map: DataFrame) -> DataFrame:
    s = _mapped_survey(native, market_map, commodity_map).select(
        "modelled_market", "survey_market", "cm_name", month_start("period_date").alias("month"),
        "price_type", F.col("price_local").alias("survey_price"))
    m = modelled.select("modelled_market", "cm_name", month_start("price_date").alias("month"),
                        F.col("price").alias("modelled_price"))
    return s.join(m, ["modelled_market", "cm_name", "month"]).select(
        "modelled_market", "survey_market", "cm_name", "month", "price_type", "modelled_price", "survey_price")


def _log_positive(c):
    return F.when(F.col(c) > 0, F.log(F.col(c)))


def source_agreement(pairs: DataFrame, *more: str) -> DataFrame:
    """Per (modelled market, commodity) and columns in ``more``: counts, means, ratio, level r and log-return r."""
    complete = pairs.filter(is_finite("survey_price") & is_finite("modelled_price"))
    g = ["modelled_market", "cm_name", *more]
    # Month then price type; the prices break remaining ties (a market matched
    # by two modelled rows in one month), so returns never depend on row order.
    w = Window.partitionBy(*g).orderBy("month", "price_type", "survey_price", "modelled_price")
    rets = complete.select(
        *g, "month", "survey_price", "modelled_price",
        (_log_positive("modelled_price") - F.lag(_log_positive("modelled_price")).over(w)).alias("dm"),
        (_log_positive("survey_price") - F.lag(_log_positive("survey_price")).over(w)).alias("ds"),
    )
    both = is_finite("dm") & is_finite("ds")
    dm, ds = F.when(both, F.col("dm")), F.when(both, F.col("ds"))
    agg = rets.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg("survey_price").alias("survey_mean"),
        F.avg("modelled_price").alias("modelled_mean"),
        pearson_r("survey_price", "modelled_price").alias("r_levels"),
        F.count_if(both).alias("n_returns"),
        pearson_r(ds, dm).alias("r_ret"),
    ).filter(F.col("n_months") >= MIN_PAIR_ROWS)
    return agg.select(
        *g, "n_months", "survey_mean", "modelled_mean",
        F.when(F.col("survey_mean") != 0, F.col("modelled_mean") / F.col("survey_mean"))
        .alias("ratio_modelled_over_survey"),
        "r_levels",
        F.when(F.col("n_returns") >= MIN_RETURN_PAIRS, F.col("r_ret")).alias("r_logreturns"),
    )


def commodity_candidates(native: DataFrame, modelled: DataFrame, market_map: DataFrame, commodity_map: DataFrame) -> DataFrame:
    """Every modelled commodity beside every survey product, source and unit that it can be compared with.

    Both meet in the months of a mapped market; a candidate counts from one
    market with enough common months. Per candidate: the number of such markets,
    medians of their agreement, and whether the crosswalk has the entry.
    """
    item = ["product", "product_source", "unit"]
    survey = native.filter(is_finite("price_local")).join(market_map, "survey_market").select(
        "modelled_market", month_start("period_date").alias("month"), *item, "price_type", F.col("price_local").alias("survey_price"))
    model = modelled.filter(is_finite("price")).groupBy("modelled_market", month_start("price_date").alias("month")).agg(
        F.collect_list(F.struct("cm_name", F.col("price").alias("modelled_price"))).alias("modelled"))
    # Survey series are dealt out before each price is repeated for every commodity. The number is
    # given, as Spark would otherwise choose fewer partitions by the size before the repeats.
    parts = int(native.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months = survey.join(model, ["modelled_market", "month"]).repartition(parts, "modelled_market", *item)
    agreement = source_agreement(months.select("modelled_market", "month", *item, "price_type", "survey_price", F.inline("modelled")), *item)
    medians = {"n_months": "median_n_months", "ratio_modelled_over_survey": "median_ratio", "r_levels": "median_r_levels", "r_logreturns": "median_r_returns"}
    found = agreement.groupBy("cm_name", *item).agg(
        F.count(F.lit(1)).alias("n_markets"), *(F.median(c).cast("double").alias(name) for c, name in medians.items()))
    known = commodity_map.select("cm_name", *item, F.lit(True).alias("in_map")).distinct()
    return found.join(known, ["cm_name", *item], "left").withColumn("in_map", F.coalesce("in_map", F.lit(False)))


def backfilled_prices(native: DataFrame, modelled: DataFrame, market_map: DataFrame, commodity_map: DataFrame) -> DataFrame:
    """A monthly price for every month that a mapped market and commodity spans, and where it comes from.

    A month's survey price is the mean over all price types. Where there is
    none, the modelled price is brought to the survey's level by the ratio of
    both sources' means; without a ratio the month is missing.
    """
    key = ["modelled_market", "cm_name"]
    spans = series_coverage(observed_months(native, modelled, market_map, commodity_map))
    months = spans.select(*key, "survey_market", F.explode(F.expr("sequence(span_start, span_end, interval 1 month)")).alias("month"))
    survey = _mapped_survey(native.filter(is_finite("price_local")), market_map, commodity_map).groupBy(
        *key, month_start("period_date").alias("month")).agg(F.avg("price_local").alias("survey_price"))
    model = modelled.filter(is_finite("price")).groupBy(*key, month_start("price_date").alias("month")).agg(F.avg("price").alias("modelled_price"))
    ratios = source_agreement(source_pairs(native, modelled, market_map, commodity_map)).select(*key, F.col("ratio_modelled_over_survey").alias("ratio"))
    usable = F.col("modelled_price").isNotNull() & (F.col("ratio") != 0)
    return months.join(survey, [*key, "month"], "left").join(model, [*key, "month"], "left").join(ratios, key, "left").select(
        "modelled_market", "survey_market", "cm_name", "month", "survey_price", "modelled_price", "ratio",
        F.coalesce("survey_price", F.when(usable, F.try_divide("modelled_price", "ratio"))).alias("price"),
        F.when(F.col("survey_price").isNotNull(), "survey").when(usable, "modelled").otherwise("missing").alias("origin"))


def agreement_headline(agreement: DataFrame) -> DataFrame:
    """Per commodity: pairs, exact medians across markets, and the mean ratio."""
    h = agreement.groupBy("cm_name").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.median("r_levels").alias("median_r_levels"),
        F.median("r_logreturns").alias("median_r_returns"),
        F.median("n_months").cast("double").alias("median_n_months"),
        F.avg("ratio_modelled_over_survey").alias("mean_ratio"),
    )
    w = Window.orderBy(F.desc_nulls_last("median_r_levels"), "cm_name")
    return h.withColumn("rank", F.row_number().over(w).cast("int"))


def crosswalk_counts(native: DataFrame, modelled: DataFrame, commodity_map: DataFrame) -> DataFrame:
    s = native.groupBy("product", "product_source", "unit").agg(F.count(F.lit(1)).alias("survey_rows"))
    m = modelled.groupBy("cm_name").agg(F.count(F.lit(1)).alias("modelled_rows"))
    return (
        commodity_map.join(s, ["product", "product_source", "unit"], "left").join(m, "cm_name", "left")
        .select("cm_name", F.coalesce("survey_rows", F.lit(0)).cast("long").alias("survey_rows"),
                F.coalesce("modelled_rows", F.lit(0)).cast("long").alias("modelled_rows"))
    )


def observed_months(native: DataFrame, modelled: DataFrame, market_map: DataFrame,
                    commodity_map: DataFrame) -> DataFrame:
    """Distinct months with a finite price in each source per mapped (market, commodity), tagged."""
    s = _mapped_survey(native.filter(is_finite("price_local")), market_map, commodity_map).select(
        "modelled_market", "survey_market", "cm_name", month_start("period_date").alias("month"),
        F.lit(True).alias("in_survey"), F.lit(False).alias("in_modelled"))
    m = _mapped_modelled(modelled.filter(is_finite("price")), market_map, commodity_map).select(
        "modelled_market", "survey_market", "cm_name", month_start("price_date").alias("month"),
        F.lit(False).alias("in_survey"), F.lit(True).alias("in_modelled"))
    return s.unionByName(m).groupBy("modelled_market", "survey_market", "cm_name", "month").agg(
        F.max("in_survey").alias("in_survey"), F.max("in_modelled").alias("in_modelled"))


def series_coverage(months: DataFrame) -> DataFrame:
    g = ["modelled_market", "survey_market", "cm_name"]
    c = months.groupBy(*g).agg(
        F.min("month").alias("span_start"), F.max("month").alias("span_end"),
        F.count_if("in_survey").cast("long").alias("survey_obs"),
        F.count_if("in_modelled").cast("long").alias("modelled_obs"),
    )
    expected = inclusive_months("span_start", "span_end").cast("long")
    c = c.withColumn("expected_months", expected)
    return c.select(
        *g, "span_start", "span_end", "expected_months", "survey_obs", "modelled_obs",
        (F.col("expected_months") - F.col("survey_obs")).alias("survey_missing"),
        (F.col("expected_months") - F.col("modelled_obs")).alias("modelled_missing"),
        ((F.col("expected_months") - F.col("survey_obs")) / F.col("expected_months") * 100).alias("survey_pct_missing"),
        ((F.col("expected_months") - F.col("modelled_obs")) / F.col("expected_months") * 100)
        .alias("modelled_pct_missing"),
    )


def coverage_rollup(coverage: DataFrame) -> DataFrame:
    sums = ["expected_months", "survey_obs", "modelled_obs", "survey_missing", "modelled_missing"]
    r = coverage.rollup("cm_name").agg(*[F.sum(c).cast("long").alias(c) for c in sums],
                                       F.grouping("cm_name").alias("g"))
    return r.select(
        "cm_name", (F.col("g") == 1).alias("is_total"), *sums,
        (F.col("survey_missing") / F.col("expected_months") * 100).alias("survey_pct_missing"),
        (F.col("modelled_missing") / F.col("expected_months") * 100).alias("modelled_pct_missing"),
    )


def last_dates_by_series(panel: DataFrame, release_table: DataFrame, commodity_map: DataFrame) -> DataFrame:
    s = panel.groupBy("product", "product_source", "unit").agg(F.max("period_date").alias("survey_last"))
    m = release_table.groupBy("cm_name").agg(F.max("price_date").alias("modelled_last"))
    return commodity_map.join(s, ["product", "product_source", "unit"], "left").join(m, "cm_name", "left") \
        .select("cm_name", "survey_last", "modelled_last")


def unmatched_markets(native: DataFrame, modelled: DataFrame, market_map: DataFrame) -> DataFrame:
    s = native.select(F.col("survey_market").alias("market")).distinct().join(
        market_map.select(F.col("survey_market").alias("market")), "market", "left_anti")
    m = modelled.select(F.col("modelled_market").alias("market")).distinct().join(
        market_map.select(F.col("modelled_market").alias("market")), "market", "left_anti")
    return s.select(F.lit("survey").alias("source"), "market").unionByName(
        m.select(F.lit("modelled").alias("source"), "market"))


def long_overlap_pairs(agreement: DataFrame, min_months: int = LONG_OVERLAP_MONTHS) -> DataFrame:
    rows = agreement.filter(F.col("n_months") >= min_months)
    w = Window.orderBy("cm_name", "modelled_market")
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "modelled_market", "cm_name",
                       "n_months", "r_levels", "r_logreturns")


def pivot_correlations(agreement: DataFrame, measure: str = "r_levels") -> DataFrame:
    """Commodity by market matrix of one correlation measure."""
    return agreement.groupBy("cm_name").pivot("modelled_market").agg(F.first(measure)).orderBy("cm_name")


def release_lag(panel: DataFrame, feed: DataFrame, release_table: DataFrame, release_log: DataFrame,
                as_of) -> DataFrame:
    """Per source: newest data and its age; for modelled data also release lag and age."""
    as_of_d = F.lit(as_of).cast("date")
    survey = panel.agg(F.max("period_date").alias("latest_data")).select(
        F.lit("survey").alias("source"), "latest_data",
        F.datediff(as_of_d, "latest_data").cast("int").alias("data_age_days"),
        feed.select(F.max("fetched_at")).scalar().alias("last_import"),
        F.lit(None).cast("date").alias("release_date"),
        F.lit(None).cast("int").alias("lag_months"),
        F.lit(None).cast("int").alias("days_since_release"),
    )
    modelled = release_table.agg(F.max("price_date").alias("latest_data")).select(
        F.lit("modelled").alias("source"), "latest_data",
        F.datediff(as_of_d, "latest_data").cast("int").alias("data_age_days"),
        F.lit(None).cast("timestamp").alias("last_import"),
        release_log.select(F.max("release_date")).scalar().alias("release_date"),
    )
    modelled = modelled.select(
        "source", "latest_data", "data_age_days", "last_import", "release_date",
        (inclusive_months("latest_data", "release_date") - 1).cast("int").alias("lag_months"),
        F.datediff(as_of_d, "release_date").cast("int").alias("days_since_release"),
    )
    return survey.unionByName(modelled)


def market_crosswalk(table: DataFrame, catalog: DataFrame, market_map: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Each modelled market beside every catalog market whose name is the same but for letter case, hyphens and white space.

    ``near`` says whether the two lie within ``radius_km`` of each other, by any
    of the modelled market's positions; it is null if a side has none. A market
    without candidates has one row.
    """
    plain = lambda name: F.regexp_replace(F.lower(name), r"[-\p{IsWhite_Space}]", "")
    modelled = table.select("iso3", "mkt_name").distinct()
    places = table.select("iso3", "mkt_name", "lat", "lon").filter("lat is not null and lon is not null").distinct()
    known = catalog.select("market_id", F.col("name").alias("survey_market"), "country_code", "latitude", "longitude", plain("name").alias("plain"))
    candidates = modelled.withColumn("plain", plain("mkt_name")).join(known, "plain", "left").drop("plain")
    placed = F.col("lat").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    near = F.max(F.when(placed, haversine_km("lat", "lon", "latitude", "longitude") <= radius_km))
    found = candidates.join(places, ["iso3", "mkt_name"], "left").groupBy(
        "iso3", "mkt_name", "market_id", "survey_market", "country_code").agg(near.alias("near"))
    mapped = market_map.select(F.col("modelled_market").alias("mkt_name"), "survey_market", F.lit(True).alias("in_map")).distinct()
    return found.join(mapped, ["mkt_name", "survey_market"], "left").select(
        "iso3", "mkt_name", "market_id", "survey_market", "country_code", "near", F.coalesce("in_map", F.lit(False)).alias("in_map"))
