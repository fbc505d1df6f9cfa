"""Monthly series operators: lags, changes, moving averages, gap filling and cleaning.

Every window is partitioned by its series key, so each task sees whole series
(bounded by the number of months) and series spread over all tasks.
Lags count rows, not calendar months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import month_index

PANEL_SERIES = ["market_id", "product", "product_source", "unit"]
PRICE_SERIES = ["market_id", "product", "product_source", "unit", "price_type"]
MEAN_PRICE_COLUMNS = ["mean_price_htg", "mean_price_usd", "min_price_htg", "max_price_htg",
                      "min_price_usd", "max_price_usd"]


def _pct_change(cur, base) -> F.Column:
    return F.when(base.isNotNull() & (base != 0), (cur - base) / base * 100)


def price_timeseries(panel: DataFrame, *more: str) -> DataFrame:
    """Per series (market, product, source, unit) by date then price type: lags, changes, 12-row mean; ``more`` columns are kept."""
    w = Window.partitionBy(*PANEL_SERIES).orderBy("period_date", "price_type")
    frame = w.rowsBetween(-11, Window.currentRow)
    v = F.col("value")
    p1, p12 = F.lag(v, 1).over(w), F.lag(v, 12).over(w)
    return panel.select(
        *PANEL_SERIES, "price_type", "period_date", "value",
        p1.alias("price_1m_ago"), p12.alias("price_1y_ago"),
        _pct_change(v, p1).alias("pct_change_1m"), _pct_change(v, p12).alias("pct_change_1y"),
        F.avg(v).over(frame).alias("moving_avg_12m"), *more,
    )


def price_summary(mean: DataFrame, price_col: str = "mean_price_htg") -> DataFrame:
    """Per product, the latest value with month-on-month, year-on-year change and a 12-row mean."""
    w = Window.partitionBy("product").orderBy("period_date")
    last12 = w.rowsBetween(-11, Window.currentRow)
    p = F.col(price_col)
    b1, b12 = F.lag(p, 1).over(w), F.lag(p, 12).over(w)
    ranked = mean.select(
        "product", "period_date", p.alias("current_price"),
        F.when(b1 > 0, (p / b1 - 1) * 100).alias("mom_change"),
        F.when(b12 > 0, (p / b12 - 1) * 100).alias("yoy_change"),
        F.when(F.count(p).over(last12) >= 12, F.avg(p).over(last12)).alias("moving_avg_12m"),
        F.row_number().over(Window.partitionBy("product").orderBy(F.desc("period_date"))).alias("rn"),
    )
    return ranked.filter("rn = 1").select(
        "product", F.col("period_date").alias("current_date"), "current_price", "mom_change", "yoy_change",
        "moving_avg_12m")


def fill_monthly_gaps(mean: DataFrame) -> DataFrame:
    """Month-end spine per product from its first to last month, gaps filled linearly by month position.

    Each real row expands to itself plus the months up to the next real row,
    so the spine is generated inside the series' own task.
    """
    w = Window.partitionBy("product").orderBy("period_date")
    cur_m = month_index("period_date")
    nxt = {c: F.lead(c).over(w) for c in MEAN_PRICE_COLUMNS}
    rows = mean.select(
        "product", "period_date", "num_markets", *MEAN_PRICE_COLUMNS,
        cur_m.alias("m0"), F.lead(cur_m).over(w).alias("m1"),
        *[nxt[c].alias("next_" + c) for c in MEAN_PRICE_COLUMNS],
    )
    gap = F.coalesce(F.col("m1") - F.col("m0") - 1, F.lit(0))
    expanded = rows.select("*", F.explode(F.sequence(F.lit(0), gap)).alias("k"))
    frac = F.col("k") / (F.col("m1") - F.col("m0"))
    interp = F.col("k") > 0
    return expanded.select(
        "product",
        F.last_day(F.add_months(F.trunc("period_date", "month"), F.col("k"))).alias("period_date"),
        interp.alias("is_interpolated"),
        *[F.when(interp, F.col(c) + (F.col("next_" + c) - F.col(c)) * frac).otherwise(F.col(c)).alias(c)
          for c in MEAN_PRICE_COLUMNS],
        F.when(~interp, F.col("num_markets")).alias("num_markets"),
    )


def gap_segments(filled: DataFrame) -> DataFrame:
    """Runs of interpolated months, each widened by the real month on either side."""
    w = Window.partitionBy("product").orderBy("period_date").rowsBetween(Window.unboundedPreceding, 0)
    tagged = filled.select("product", "period_date", "is_interpolated",
                           F.sum(F.when(~F.col("is_interpolated"), 1).otherwise(0)).over(w).alias("seg"))
    runs = tagged.filter("is_interpolated").groupBy("product", "seg").agg(
        F.min("period_date").alias("first"), F.max("period_date").alias("last"),
        F.count(F.lit(1)).alias("months"))
    return runs.select(
        "product", F.col("seg").cast("long").alias("segment_id"),
        F.last_day(F.add_months(F.trunc("first", "month"), -1)).alias("start_date"),
        F.last_day(F.add_months(F.trunc("last", "month"), 1)).alias("end_date"),
        "months")


def log_returns(finite: DataFrame) -> DataFrame:
    w = Window.partitionBy(*PRICE_SERIES).orderBy("period_date")
    lp = F.when(F.col("common_unit_price") > 0, F.log("common_unit_price"))
    return finite.select(*PRICE_SERIES, "period_date", (lp - F.lag(lp).over(w)).alias("log_return"))


def deseasonalize(finite: DataFrame, min_values: int = 12) -> DataFrame:
    """Price minus its series' mean for the same calendar month; null for series under ``min_values`` rows."""
    s = Window.partitionBy(*PRICE_SERIES)
    sm = Window.partitionBy(*PRICE_SERIES, F.month("period_date"))
    y = F.col("common_unit_price")
    return finite.select(
        *PRICE_SERIES, "period_date",
        F.when(F.count(y).over(s) >= min_values, y - F.avg(y).over(sm)).alias("resid"))


def dedupe_series(series: DataFrame) -> DataFrame:
    """One price per (product, market, date): the row with the greatest (source, unit, price type)."""
    pick = F.max_by("price", F.struct("product_source", "unit", "price_type"))
    return series.groupBy("product", "market", F.col("date").alias("ds")).agg(pick.alias("y"))


def series_tail(mean: DataFrame, n: int = 24) -> DataFrame:
    w = Window.partitionBy("product").orderBy(F.desc("period_date"))
    return mean.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n).select(
        "product", "period_date", "mean_price_htg", "mean_price_usd", "num_markets")
