"""Time-series and lead/lag jobs of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.operators import leadlag as L
from marketlens.operators import prices as P
from marketlens.operators import timeseries as S
from marketlens.plans import price_jobs
from marketlens.plans.price_jobs import PriceWarehouse
from marketlens.sources import tables


def price_timeseries(spark, data_dir):
    return S.price_timeseries(PriceWarehouse.from_dir(spark, data_dir).panel)


def price_summary(spark, data_dir, price_col: str = "mean_price_htg"):
    return S.price_summary(PriceWarehouse.from_dir(spark, data_dir).mean_prices(), price_col)


def fill_monthly_gaps(spark, data_dir):
    return S.fill_monthly_gaps(PriceWarehouse.from_dir(spark, data_dir).mean_prices())


def gap_segments(spark, data_dir):
    return S.gap_segments(S.fill_monthly_gaps(PriceWarehouse.from_dir(spark, data_dir).mean_prices()))


def log_returns(spark, data_dir):
    return S.log_returns(PriceWarehouse.from_dir(spark, data_dir).finite())


def deseasonalize(spark, data_dir):
    return S.deseasonalize(PriceWarehouse.from_dir(spark, data_dir).finite())


def dedupe_series(spark, data_dir):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return S.dedupe_series(P.forecast_input(wh.panel, wh.markets, "HTG"))


def series_tail(spark, data_dir, n: int = 24):
    return S.series_tail(PriceWarehouse.from_dir(spark, data_dir).mean_prices(), n)


def scan_producer_feed(spark, data_dir):
    return L.scan_producer_feed(tables.producer_feed(spark, data_dir))


def tidy_producer_prices(spark, data_dir):
    return L.tidy_producer_prices(L.scan_producer_feed(tables.producer_feed(spark, data_dir)))


def aligned_frame(spark, data_dir, product: str = "Beans (Black)"):
    panel = PriceWarehouse.from_dir(spark, data_dir).panel
    return L.align_series(panel, tidy_producer_prices(spark, data_dir), product)


def align_series(spark, data_dir, product: str = "Beans (Black)"):
    return aligned_frame(spark, data_dir, product)


def overlap_window(spark, data_dir):
    return L.overlap_window(aligned_frame(spark, data_dir))


def shift_series(spark, data_dir):
    return L.shift_series(aligned_frame(spark, data_dir))


def lag_correlation_scan(spark, data_dir):
    return L.lag_correlation_scan(aligned_frame(spark, data_dir))


def correlation_report(spark, data_dir):
    """The lag scan laid out as the study's report tables."""
    return L.correlation_report(L.lag_correlation_scan(aligned_frame(spark, data_dir)))


def best_lag_verdict(spark, data_dir):
    return L.best_lag_verdict(L.lag_correlation_scan(aligned_frame(spark, data_dir)))


def best_lag_regression(spark, data_dir):
    aligned = aligned_frame(spark, data_dir)
    verdict = L.best_lag_verdict(L.lag_correlation_scan(aligned)).select("lag").first()
    if verdict is None:
        return L.best_lag_regression(aligned, 0).filter(F.lit(False))
    return L.best_lag_regression(aligned, int(verdict["lag"]))


def rescale_overlay(spark, data_dir, start: str = "2015-01-01"):
    return L.rescale_overlay(aligned_frame(spark, data_dir), start)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables stating what the series queries return.

PRICE_TIMESERIES_SQL = price_jobs.PRICE_PANEL_SQL + """
, lagged AS (
    SELECT market_id, product, product_source, unit, price_type, period_date, value,
           lag(value, 1) OVER w AS price_1m_ago, lag(value, 12) OVER w AS price_1y_ago,
           avg(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS moving_avg_12m
    FROM panel
    WINDOW w AS (PARTITION BY market_id, product, product_source, unit ORDER BY period_date, price_type)
)
SELECT market_id, product, product_source, unit, price_type, period_date, value, price_1m_ago, price_1y_ago,
       CASE WHEN price_1m_ago <> 0 THEN (value - price_1m_ago) / price_1m_ago * 100 END AS pct_change_1m,
       CASE WHEN price_1y_ago <> 0 THEN (value - price_1y_ago) / price_1y_ago * 100 END AS pct_change_1y,
       moving_avg_12m
FROM lagged
"""

LOG_RETURNS_SQL = price_jobs.PRICE_PANEL_SQL + """
, logs AS (
    SELECT *, CASE WHEN common_unit_price > 0 THEN ln(common_unit_price) END AS lp FROM finite
)
SELECT market_id, product, product_source, unit, price_type, period_date,
       lp - lag(lp) OVER (PARTITION BY market_id, product, product_source, unit, price_type
                          ORDER BY period_date) AS log_return
FROM logs
"""

DESEASONALIZE_SQL = price_jobs.PRICE_PANEL_SQL + """
SELECT market_id, product, product_source, unit, price_type, period_date,
       CASE WHEN count(*) OVER (PARTITION BY market_id, product, product_source, unit, price_type) >= 12
            THEN common_unit_price - avg(common_unit_price) OVER (
                PARTITION BY market_id, product, product_source, unit, price_type, month(period_date))
       END AS resid
FROM finite
"""

# Real months keep their row; each gap month blends its real neighbours by month position.
FILL_MONTHLY_GAPS_SQL = price_jobs.PRICE_PANEL_SQL + price_jobs.MEAN_PRICES_CTE + """
, spans AS (
    SELECT *, year(period_date) * 12 + month(period_date) AS m0,
           lead(year(period_date) * 12 + month(period_date)) OVER w AS m1,
           lead(mean_price_htg) OVER w AS n_mean_htg, lead(mean_price_usd) OVER w AS n_mean_usd,
           lead(min_price_htg) OVER w AS n_min_htg, lead(max_price_htg) OVER w AS n_max_htg,
           lead(min_price_usd) OVER w AS n_min_usd, lead(max_price_usd) OVER w AS n_max_usd
    FROM mean WINDOW w AS (PARTITION BY product ORDER BY period_date)
),
months AS (
    SELECT s.*, k FROM spans s, range(0, COALESCE(m1 - m0 - 1, 0) + 1) AS r(k)
)
SELECT product, last_day(CAST(date_trunc('month', period_date) + to_months(CAST(k AS INTEGER)) AS DATE))
           AS period_date,
       k > 0 AS is_interpolated,
       CASE WHEN k > 0 THEN mean_price_htg + (n_mean_htg - mean_price_htg) * k / (m1 - m0)
            ELSE mean_price_htg END AS mean_price_htg,
       CASE WHEN k > 0 THEN mean_price_usd + (n_mean_usd - mean_price_usd) * k / (m1 - m0)
            ELSE mean_price_usd END AS mean_price_usd,
       CASE WHEN k > 0 THEN min_price_htg + (n_min_htg - min_price_htg) * k / (m1 - m0)
            ELSE min_price_htg END AS min_price_htg,
       CASE WHEN k > 0 THEN max_price_htg + (n_max_htg - max_price_htg) * k / (m1 - m0)
            ELSE max_price_htg END AS max_price_htg,
       CASE WHEN k > 0 THEN min_price_usd + (n_min_usd - min_price_usd) * k / (m1 - m0)
            ELSE min_price_usd END AS min_price_usd,
       CASE WHEN k > 0 THEN max_price_usd + (n_max_usd - max_price_usd) * k / (m1 - m0)
            ELSE max_price_usd END AS max_price_usd,
       CASE WHEN k = 0 THEN num_markets END AS num_markets
FROM months
"""

# Selected producer rows as monthly USD per kg (common table expressions, no leading WITH).
PRODUCER_CTES = """
selected AS (
    SELECT * FROM producer_feed
    WHERE commodity_desc = 'BEANS' AND class_desc = 'DRY EDIBLE, (EXCL CHICKPEAS)'
      AND statisticcat_desc = 'PRICE RECEIVED' AND agg_level_desc = 'NATIONAL'
      AND short_desc = 'BEANS, DRY EDIBLE, (EXCL CHICKPEAS) - PRICE RECEIVED, MEASURED IN $ / CWT'
),
months AS (SELECT * FROM (VALUES ('JAN', 1), ('FEB', 2), ('MAR', 3), ('APR', 4), ('MAY', 5), ('JUN', 6),
                                 ('JUL', 7), ('AUG', 8), ('SEP', 9), ('OCT', 10), ('NOV', 11), ('DEC', 12))
                     AS t(name, num)),
by_reference AS (
    SELECT s.*, m.num FROM selected s JOIN months m ON upper(s.reference_period_desc) = m.name
),
by_period AS (
    SELECT s.*, m.num FROM selected s JOIN months m ON upper(s.period_desc) = m.name
),
chosen AS (
    SELECT * FROM by_reference
    UNION ALL
    SELECT * FROM by_period WHERE NOT EXISTS (SELECT 1 FROM by_reference)
),
tidy AS (
SELECT record_id, make_date(CAST(year AS INTEGER), num, 1) AS month,
       'USDA NASS Dry Edible Beans (excl chickpeas) Price Received' AS source,
       'USD/Kg (converted from $/CWT)' AS unit,
       TRY_CAST(replace(Value, ',', '') AS DOUBLE) / 45.359237 AS price_usd_kg
FROM chosen WHERE isfinite(TRY_CAST(replace(Value, ',', '') AS DOUBLE))
)
"""

TIDY_PRODUCER_PRICES_SQL = "WITH " + PRODUCER_CTES + "SELECT * FROM tidy"

PRICE_SUMMARY_SQL = price_jobs.PRICE_PANEL_SQL + price_jobs.MEAN_PRICES_CTE + """
, ranked AS (
    SELECT product, period_date, mean_price_htg AS p,
           lag(mean_price_htg, 1) OVER w AS b1, lag(mean_price_htg, 12) OVER w AS b12,
           CASE WHEN count(mean_price_htg) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) >= 12
                THEN avg(mean_price_htg) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS moving_avg_12m,
           row_number() OVER (PARTITION BY product ORDER BY period_date DESC) AS rn
    FROM mean WINDOW w AS (PARTITION BY product ORDER BY period_date)
)
SELECT product, period_date AS current_date, p AS current_price,
       CASE WHEN b1 > 0 THEN (p / b1 - 1) * 100 END AS mom_change,
       CASE WHEN b12 > 0 THEN (p / b12 - 1) * 100 END AS yoy_change,
       moving_avg_12m
FROM ranked WHERE rn = 1
"""

SERIES_TAIL_SQL = price_jobs.PRICE_PANEL_SQL + price_jobs.MEAN_PRICES_CTE + """
SELECT product, period_date, mean_price_htg, mean_price_usd, num_markets
FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY period_date DESC) AS rn FROM mean)
WHERE rn <= 24
"""

GAP_SEGMENTS_SQL = """
WITH filled AS (""" + FILL_MONTHLY_GAPS_SQL + """),
tagged AS (
    SELECT product, period_date, is_interpolated,
           sum(CASE WHEN is_interpolated THEN 0 ELSE 1 END) OVER (
               PARTITION BY product ORDER BY period_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
    FROM filled
)
SELECT product, CAST(seg AS BIGINT) AS segment_id,
       last_day(CAST(date_trunc('month', min(period_date)) - INTERVAL 1 MONTH AS DATE)) AS start_date,
       last_day(CAST(date_trunc('month', max(period_date)) + INTERVAL 1 MONTH AS DATE)) AS end_date,
       count(*) AS months
FROM tagged WHERE is_interpolated GROUP BY product, seg
"""

# The forecasting input in local currency: finite prices with their market.
FORECAST_INPUT_CTE = """
, forecast_input AS (
    SELECT p.product, p.period_date AS date, p.market_id AS market, m.name AS market_name, p.product_source,
           p.unit, p.price_type, p.common_unit_price AS price
    FROM panel p JOIN dim_markets m ON p.market_id = m.market_id
    WHERE isfinite(p.common_unit_price)
)
"""

SERIES_AVAILABILITY_SQL = price_jobs.PRICE_PANEL_SQL + price_jobs.DIMENSIONS_CTES + FORECAST_INPUT_CTE + """
, spans AS (
    SELECT product, market, count(*) AS n, datediff('day', min(date), max(date)) / 30.44 AS span
    FROM forecast_input GROUP BY 1, 2
)
SELECT product, market, n AS n_observations, round_even(span, 1) AS months_span,
       n >= 24 AND span >= 24 AS sufficient,
       CASE WHEN NOT (n >= 24 AND span >= 24) THEN printf('Only %d observations (%.1f months)', n, span) END
           AS reason
FROM spans
"""

MARKET_AVERAGE_SERIES_SQL = price_jobs.PRICE_PANEL_SQL + price_jobs.DIMENSIONS_CTES + FORECAST_INPUT_CTE + """
SELECT product, date, avg(price) AS price FROM forecast_input GROUP BY 1, 2
"""

DEDUPE_SERIES_SQL = price_jobs.PRICE_PANEL_SQL + price_jobs.DIMENSIONS_CTES + FORECAST_INPUT_CTE + """
SELECT product, market, date AS ds, price AS y
FROM (SELECT *, row_number() OVER (PARTITION BY product, market, date
                                   ORDER BY product_source DESC, unit DESC, price_type DESC) AS rn
      FROM forecast_input)
WHERE rn = 1
"""

# The survey target (monthly median of finite values across markets) beside the producer indicator.
ALIGNED_CTES = ", " + PRODUCER_CTES + """
, target AS (
    SELECT CAST(date_trunc('month', period_date) AS DATE) AS month, median(value) AS target
    FROM panel WHERE product = 'Beans (Black)' AND isfinite(value) GROUP BY 1
),
indicator AS (SELECT month, avg(price_usd_kg) AS indicator FROM tidy GROUP BY 1),
aligned AS (
    SELECT COALESCE(t.month, i.month) AS month, t.target, i.indicator
    FROM target t FULL OUTER JOIN indicator i ON t.month = i.month
)
"""

ALIGN_SERIES_SQL = price_jobs.PRICE_PANEL_SQL + ALIGNED_CTES + "SELECT * FROM aligned"

OVERLAP_WINDOW_SQL = price_jobs.PRICE_PANEL_SQL + ALIGNED_CTES + """
SELECT min(month) AS first_month, max(month) AS last_month, count(*) AS n_months
FROM aligned WHERE target IS NOT NULL AND indicator IS NOT NULL
"""

SHIFT_SERIES_SQL = price_jobs.PRICE_PANEL_SQL + ALIGNED_CTES + """
, lags AS (SELECT * FROM (VALUES (-6), (-3), (0), (1), (3), (6), (9), (12), (15), (18)) AS t(lag)),
numbered AS (SELECT *, row_number() OVER (ORDER BY month) AS i FROM aligned)
SELECT a.month, CAST(l.lag AS INTEGER) AS lag, a.target, b.indicator AS shifted
FROM numbered a CROSS JOIN lags l LEFT JOIN numbered b ON b.i = a.i - l.lag
"""

RESCALE_OVERLAY_SQL = price_jobs.PRICE_PANEL_SQL + ALIGNED_CTES + """
, recent AS (SELECT * FROM aligned WHERE month >= DATE '2015-01-01')
SELECT month, target, indicator * (SELECT max(target) / max(indicator) FROM recent) AS indicator_scaled
FROM recent
"""

SCAN_PRODUCER_FEED_SQL = "WITH " + PRODUCER_CTES + """
SELECT record_id, year, reference_period_desc, period_desc, Value FROM selected
"""
