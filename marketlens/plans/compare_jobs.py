"""Modelled-price release loading and survey/modelled comparison jobs of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import compare as C
from marketlens.operators import releases as R
from marketlens.plans import price_jobs
from marketlens.plans import warehouse_store as store
from marketlens.plans.price_jobs import PriceWarehouse
from marketlens.session import new_work_dir
from marketlens.sources import tables


class EmptyReleaseError(RuntimeError):
    """A release produced no loadable rows."""


def load_releases(spark: SparkSession, rows: DataFrame, root: str, force: bool = False) -> dict:
    """Load every release of ``rows`` newer than the last logged one into the warehouse at ``root``.

    Releases not after the last logged release date are skipped unless
    ``force``. The rows are melted, conformed and upserted in one keyed merge
    (a later release wins, in release-date order); each loaded release gets
    a log row with the rows it contributed, merged by release date so a
    re-run overwrites it. A release yielding no rows fails the load.
    """
    log_dir = store.table_dir(root, "release_log")
    table_dir = store.table_dir(root, "modelled_prices")
    log = store.latest_snapshot(spark, log_dir)
    last = log.select(F.max("release_date")).first()[0] if log is not None else None
    gated = rows if (force or last is None) else rows.filter(F.col("release_date") > F.lit(last))
    conformed = R.conform_release(R.melt_release(gated))
    counts = R.release_counts(conformed)
    offered = gated.select("release_date").distinct()
    empty = [r[0] for r in offered.join(counts, "release_date", "left_anti").collect()]
    if empty:
        raise EmptyReleaseError(f"releases without loadable rows: {sorted(empty)}")
    stored = store.latest_snapshot(spark, table_dir)
    table = store.write_snapshot(R.merge_releases(stored, conformed), table_dir)
    new_log = counts.withColumn("ingested_at", F.current_timestamp())
    if log is not None:
        new_log = log.join(new_log.select("release_date"), "release_date", "left_anti").unionByName(new_log)
    log = store.write_snapshot(new_log, log_dir)
    return {"table": table, "log": log}


def _loaded(spark, data_dir) -> dict:
    root = new_work_dir(spark, "release-warehouse")
    return load_releases(spark, tables.release_rows(spark, data_dir), root)


def release_table(spark, data_dir) -> DataFrame:
    """The release table as a pure DataFrame (no writes): all releases merged at once."""
    return R.merge_releases(None, R.conform_release(R.melt_release(tables.release_rows(spark, data_dir))))


def release_log_frame(spark, data_dir) -> DataFrame:
    return R.release_counts(R.conform_release(R.melt_release(tables.release_rows(spark, data_dir))))


def release_load(spark, data_dir):
    return _loaded(spark, data_dir)["table"].select(*R.RELEASE_KEY[:3], "price_date", "country", "adm1_name",
                                                    "adm2_name", "lat", "lon", "currency", "price", "o_price",
                                                    "h_price", "l_price", "release_date")


def release_log(spark, data_dir):
    return _loaded(spark, data_dir)["log"].select("release_date", "rows_ingested")


def release_stats(spark, data_dir):
    return R.release_stats(release_table(spark, data_dir), release_log_frame(spark, data_dir))


def melt_release(spark, data_dir):
    return R.melt_release(tables.release_rows(spark, data_dir)).select(
        "release_date", "ISO3", "mkt_name", "price_date", "currency", "cm_name",
        "price", "o_price", "h_price", "l_price")


def conform_release(spark, data_dir):
    return R.conform_release(R.melt_release(tables.release_rows(spark, data_dir))).select(
        "iso3", "country", "mkt_name", "cm_name", "price_date", "currency",
        "price", "o_price", "h_price", "l_price", "release_date")


def modelled_prices(spark, data_dir):
    return R.modelled_prices(release_table(spark, data_dir))


def native_prices(spark, data_dir):
    wh = PriceWarehouse.from_dir(spark, data_dir)
    return C.native_prices(wh.panel, wh.markets)


class Comparison:
    """Both sources and both crosswalks of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.wh = PriceWarehouse.from_dir(spark, data_dir)
        self.native = C.native_prices(self.wh.panel, self.wh.markets)
        self.releases = release_table(spark, data_dir)
        self.release_log = release_log_frame(spark, data_dir)
        self.modelled = R.modelled_prices(self.releases)
        self.market_map = tables.market_map(spark, data_dir)
        self.commodity_map = tables.commodity_map(spark, data_dir)

    def pairs(self) -> DataFrame:
        return C.source_pairs(self.native, self.modelled, self.market_map, self.commodity_map)

    def agreement(self) -> DataFrame:
        return C.source_agreement(self.pairs())

    def months(self) -> DataFrame:
        return C.observed_months(self.native, self.modelled, self.market_map, self.commodity_map)

    def coverage(self) -> DataFrame:
        return C.series_coverage(self.months())


def source_pairs(spark, data_dir):
    return Comparison(spark, data_dir).pairs()


def source_agreement(spark, data_dir):
    return Comparison(spark, data_dir).agreement()


def agreement_headline(spark, data_dir):
    return C.agreement_headline(Comparison(spark, data_dir).agreement())


def crosswalk_counts(spark, data_dir):
    c = Comparison(spark, data_dir)
    return C.crosswalk_counts(c.native, c.modelled, c.commodity_map)


def series_coverage(spark, data_dir):
    return Comparison(spark, data_dir).coverage()


def coverage_rollup(spark, data_dir):
    return C.coverage_rollup(Comparison(spark, data_dir).coverage())


def observed_months_union(spark, data_dir):
    return Comparison(spark, data_dir).months().select("modelled_market", "cm_name", "month", "in_survey",
                                                        "in_modelled")


def last_dates_by_series(spark, data_dir):
    c = Comparison(spark, data_dir)
    return C.last_dates_by_series(c.wh.panel, c.releases, c.commodity_map)


def unmatched_markets(spark, data_dir):
    c = Comparison(spark, data_dir)
    return C.unmatched_markets(c.native, c.modelled, c.market_map)


def long_overlap_pairs(spark, data_dir):
    return C.long_overlap_pairs(Comparison(spark, data_dir).agreement())


def pivot_correlations(spark, data_dir, measure: str = "r_levels"):
    return C.pivot_correlations(Comparison(spark, data_dir).agreement(), measure)


def commodity_crosswalk_build(spark, data_dir):
    c = Comparison(spark, data_dir)
    return C.commodity_candidates(c.native, c.modelled, c.market_map, c.commodity_map).select(
        "cm_name", "product", "product_source", "unit", "n_markets", "median_n_months", "median_ratio", "median_r_levels", "median_r_returns", "in_map")


def backfilled_price_panel(spark, data_dir):
    c = Comparison(spark, data_dir)
    return C.backfilled_prices(c.native, c.modelled, c.market_map, c.commodity_map)


def release_revisions(spark, data_dir):
    return R.release_revisions(R.conform_release(R.melt_release(tables.release_rows(spark, data_dir))))


def market_crosswalk_build(spark, data_dir):
    """Candidates for extending the crosswalk of modelled and surveyed markets."""
    return C.market_crosswalk(release_table(spark, data_dir), tables.market_catalog(spark, data_dir), tables.market_map(spark, data_dir))


def release_lag(spark, data_dir, as_of="2025-07-31"):
    c = Comparison(spark, data_dir)
    return C.release_lag(c.wh.panel, c.wh.feed, c.releases, c.release_log, as_of)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw tables stating what the comparison queries return.

def _melt_branch(cm: str) -> str:
    ranged = cm not in tables.COMMODITIES_WITHOUT_RANGE
    sibling = (lambda p: f"{p}_{cm}") if ranged else (lambda p: "NULL")
    return (f"SELECT release_date, ISO3, country, adm1_name, adm2_name, mkt_name, lat, lon, price_date, currency, "
            f"'{cm}' AS cm_name, {cm} AS price, {sibling('o')} AS o_price, {sibling('h')} AS h_price, "
            f"{sibling('l')} AS l_price FROM release_rows")


# Every release conformed and merged by key: the latest release wins, and rows
# of one release sharing a key resolve to the greatest attributes.
RELEASE_TABLE_CTES = """
, melted AS (
    SELECT * FROM (""" + "\n    UNION ALL ".join(_melt_branch(cm) for cm in tables.RELEASE_COMMODITIES) + """)
    WHERE price IS NOT NULL AND mkt_name IS NOT NULL AND price_date IS NOT NULL AND trim(price_date) <> ''
),
conformed AS (
    SELECT * FROM (
        SELECT upper(trim(ISO3)) AS iso3, mkt_name, cm_name,
               CASE WHEN regexp_full_match(price_date, '\\d{4}-\\d{2}-\\d{2}')
                    THEN CAST(try_strptime(price_date, '%Y-%m-%d') AS DATE) END AS price_date,
               country, adm1_name, adm2_name,
               CASE WHEN isfinite(lat) THEN lat END AS lat, CASE WHEN isfinite(lon) THEN lon END AS lon,
               currency,
               CASE WHEN isfinite(price) THEN price END AS price,
               CASE WHEN isfinite(o_price) THEN o_price END AS o_price,
               CASE WHEN isfinite(h_price) THEN h_price END AS h_price,
               CASE WHEN isfinite(l_price) THEN l_price END AS l_price,
               release_date
        FROM melted)
    WHERE iso3 IS NOT NULL AND iso3 <> '' AND price_date IS NOT NULL AND price IS NOT NULL
),
release_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY iso3, mkt_name, cm_name, price_date
        ORDER BY release_date DESC, country DESC NULLS LAST, adm1_name DESC NULLS LAST,
                 adm2_name DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, currency DESC NULLS LAST,
                 price DESC NULLS LAST, o_price DESC NULLS LAST, h_price DESC NULLS LAST,
                 l_price DESC NULLS LAST) AS rn
    FROM conformed
),
release_table AS (SELECT * EXCLUDE (rn) FROM release_ranked WHERE rn = 1),
modelled AS (
    SELECT iso3, mkt_name AS modelled_market, cm_name, price_date, currency, price
    FROM release_table WHERE currency IS NOT NULL
),
native AS (
    SELECT l.market_id, m.name AS survey_market, l.product, l.product_source, l.unit, l.price_type,
           l.period_date, l.currency, l.value AS price_local
    FROM loaded l JOIN dim_markets m ON l.market_id = m.market_id
    WHERE l.currency IS NOT NULL
),
pairs AS (
    SELECT mm.modelled_market, s.survey_market, c.cm_name,
           CAST(date_trunc('month', s.period_date) AS DATE) AS month, s.price_type,
           mo.price AS modelled_price, s.price_local AS survey_price
    FROM native s
    JOIN commodity_map c ON s.product = c.product AND s.product_source = c.product_source AND s.unit = c.unit
    JOIN market_map mm ON s.survey_market = mm.survey_market
    JOIN modelled mo ON mo.modelled_market = mm.modelled_market AND mo.cm_name = c.cm_name
     AND CAST(date_trunc('month', mo.price_date) AS DATE) = CAST(date_trunc('month', s.period_date) AS DATE)
)
"""

COMPARISON_PREFIX = (price_jobs.PRICE_PANEL_SQL + price_jobs.DIMENSIONS_CTES + price_jobs.LOADED_PANEL_CTES
                     + RELEASE_TABLE_CTES)

RELEASE_LOAD_SQL = COMPARISON_PREFIX + """
SELECT iso3, mkt_name, cm_name, price_date, country, adm1_name, adm2_name, lat, lon, currency, price,
       o_price, h_price, l_price, release_date
FROM release_table
"""

MODELLED_PRICES_SQL = COMPARISON_PREFIX + "SELECT * FROM modelled"

NATIVE_PRICES_SQL = COMPARISON_PREFIX + "SELECT * FROM native"

SOURCE_PAIRS_SQL = COMPARISON_PREFIX + "SELECT * FROM pairs"

# Pearson r as co-moment over the square root of both second moments; null at zero variance.
AGREEMENT_CTES = """
, complete AS (
    SELECT * FROM pairs WHERE isfinite(survey_price) AND isfinite(modelled_price)
),
returns AS (
    SELECT *,
           CASE WHEN modelled_price > 0 THEN ln(modelled_price) END
             - lag(CASE WHEN modelled_price > 0 THEN ln(modelled_price) END) OVER w AS dm,
           CASE WHEN survey_price > 0 THEN ln(survey_price) END
             - lag(CASE WHEN survey_price > 0 THEN ln(survey_price) END) OVER w AS ds
    FROM complete
    WINDOW w AS (PARTITION BY modelled_market, cm_name ORDER BY month, price_type, survey_price, modelled_price)
),
both_finite AS (
    SELECT *, CASE WHEN isfinite(dm) AND isfinite(ds) THEN dm END AS dm_ok,
              CASE WHEN isfinite(dm) AND isfinite(ds) THEN ds END AS ds_ok
    FROM returns
),
grouped AS (
    SELECT modelled_market, cm_name, count(*) AS n_months,
           avg(survey_price) AS survey_mean, avg(modelled_price) AS modelled_mean,
           regr_sxy(modelled_price, survey_price) AS l_sxy, regr_sxx(modelled_price, survey_price) AS l_sxx,
           regr_syy(modelled_price, survey_price) AS l_syy,
           count(dm_ok) AS n_returns,
           regr_sxy(dm_ok, ds_ok) AS r_sxy, regr_sxx(dm_ok, ds_ok) AS r_sxx, regr_syy(dm_ok, ds_ok) AS r_syy
    FROM both_finite GROUP BY 1, 2
),
agreement AS (
    SELECT modelled_market, cm_name, n_months, survey_mean, modelled_mean,
           CASE WHEN survey_mean <> 0 THEN modelled_mean / survey_mean END AS ratio_modelled_over_survey,
           CASE WHEN l_sxx * l_syy > 0 THEN l_sxy / sqrt(l_sxx * l_syy) END AS r_levels,
           CASE WHEN n_returns >= 12 AND r_sxx * r_syy > 0 THEN r_sxy / sqrt(r_sxx * r_syy) END AS r_logreturns
    FROM grouped WHERE n_months >= 12
)
"""

SOURCE_AGREEMENT_SQL = COMPARISON_PREFIX + AGREEMENT_CTES + "SELECT * FROM agreement"

LONG_OVERLAP_PAIRS_SQL = COMPARISON_PREFIX + AGREEMENT_CTES + """
SELECT CAST(row_number() OVER (ORDER BY cm_name, modelled_market) AS INTEGER) AS rank,
       modelled_market, cm_name, n_months, r_levels, r_logreturns
FROM agreement WHERE n_months >= 24
"""

CROSSWALK_COUNTS_SQL = COMPARISON_PREFIX + """
SELECT c.cm_name,
       (SELECT count(*) FROM native n
        WHERE n.product = c.product AND n.product_source = c.product_source AND n.unit = c.unit) AS survey_rows,
       (SELECT count(*) FROM modelled m WHERE m.cm_name = c.cm_name) AS modelled_rows
FROM commodity_map c
"""

COVERAGE_CTES = """
, survey_months AS (
    SELECT DISTINCT mm.modelled_market, mm.survey_market, c.cm_name,
           CAST(date_trunc('month', n.period_date) AS DATE) AS month
    FROM native n
    JOIN commodity_map c ON n.product = c.product AND n.product_source = c.product_source AND n.unit = c.unit
    JOIN market_map mm ON n.survey_market = mm.survey_market
    WHERE isfinite(n.price_local)
),
modelled_months AS (
    SELECT DISTINCT mm.modelled_market, mm.survey_market, m.cm_name,
           CAST(date_trunc('month', m.price_date) AS DATE) AS month
    FROM modelled m
    JOIN market_map mm ON m.modelled_market = mm.modelled_market
    JOIN commodity_map c ON m.cm_name = c.cm_name
    WHERE isfinite(m.price)
),
spans AS (
    SELECT modelled_market, survey_market, cm_name, min(month) AS span_start, max(month) AS span_end
    FROM (SELECT * FROM survey_months UNION ALL SELECT * FROM modelled_months)
    GROUP BY 1, 2, 3
),
counted AS (
    SELECT s.*,
           CAST(12 * (year(span_end) - year(span_start)) + month(span_end) - month(span_start) + 1 AS BIGINT)
               AS expected_months,
           (SELECT count(*) FROM survey_months x WHERE x.modelled_market = s.modelled_market
              AND x.survey_market = s.survey_market AND x.cm_name = s.cm_name) AS survey_obs,
           (SELECT count(*) FROM modelled_months x WHERE x.modelled_market = s.modelled_market
              AND x.survey_market = s.survey_market AND x.cm_name = s.cm_name) AS modelled_obs
    FROM spans s
),
coverage AS (
    SELECT modelled_market, survey_market, cm_name, span_start, span_end, expected_months, survey_obs,
           modelled_obs, expected_months - survey_obs AS survey_missing,
           expected_months - modelled_obs AS modelled_missing,
           (expected_months - survey_obs) / expected_months * 100 AS survey_pct_missing,
           (expected_months - modelled_obs) / expected_months * 100 AS modelled_pct_missing
    FROM counted
)
"""

SERIES_COVERAGE_SQL = COMPARISON_PREFIX + COVERAGE_CTES + "SELECT * FROM coverage"

COVERAGE_ROLLUP_SQL = COMPARISON_PREFIX + COVERAGE_CTES + """
, sums AS (
    SELECT cm_name, grouping(cm_name) = 1 AS is_total,
           CAST(sum(expected_months) AS BIGINT) AS expected_months, CAST(sum(survey_obs) AS BIGINT) AS survey_obs,
           CAST(sum(modelled_obs) AS BIGINT) AS modelled_obs,
           CAST(sum(survey_missing) AS BIGINT) AS survey_missing,
           CAST(sum(modelled_missing) AS BIGINT) AS modelled_missing
    FROM coverage GROUP BY ROLLUP (cm_name)
)
SELECT *, survey_missing / expected_months * 100 AS survey_pct_missing,
       modelled_missing / expected_months * 100 AS modelled_pct_missing
FROM sums
"""

OBSERVED_MONTHS_UNION_SQL = COMPARISON_PREFIX + COVERAGE_CTES + """
SELECT modelled_market, cm_name, month, bool_or(in_survey) AS in_survey, bool_or(in_modelled) AS in_modelled
FROM (SELECT modelled_market, cm_name, month, true AS in_survey, false AS in_modelled FROM survey_months
      UNION ALL
      SELECT modelled_market, cm_name, month, false, true FROM modelled_months)
GROUP BY 1, 2, 3
"""

MELT_RELEASE_SQL = COMPARISON_PREFIX + """
SELECT release_date, ISO3, mkt_name, price_date, currency, cm_name, price, o_price, h_price, l_price FROM melted
"""

CONFORM_RELEASE_SQL = COMPARISON_PREFIX + """
SELECT iso3, country, mkt_name, cm_name, price_date, currency, price, o_price, h_price, l_price, release_date
FROM conformed
"""

UNMATCHED_MARKETS_SQL = COMPARISON_PREFIX + """
SELECT DISTINCT 'survey' AS source, survey_market AS market FROM native
WHERE survey_market NOT IN (SELECT survey_market FROM market_map)
UNION ALL
SELECT DISTINCT 'modelled', modelled_market FROM modelled
WHERE modelled_market NOT IN (SELECT modelled_market FROM market_map)
"""

LAST_DATES_BY_SERIES_SQL = COMPARISON_PREFIX + """
SELECT c.cm_name,
       (SELECT max(period_date) FROM panel p
        WHERE p.product = c.product AND p.product_source = c.product_source AND p.unit = c.unit) AS survey_last,
       (SELECT max(price_date) FROM release_table r WHERE r.cm_name = c.cm_name) AS modelled_last
FROM commodity_map c
"""

RELEASE_STATS_SQL = COMPARISON_PREFIX + """
SELECT count(*) AS total_rows, min(price_date) AS date_min, max(price_date) AS date_max,
       count(DISTINCT mkt_name) AS markets, count(DISTINCT cm_name) AS commodities,
       (SELECT max(release_date) FROM conformed) AS last_release
FROM release_table
"""

# Rows each release contributed after melt and conform; identical rows count once,
# so a release delivered twice counts once.
RELEASE_LOG_SQL = COMPARISON_PREFIX + """
SELECT release_date, count(*) AS rows_ingested FROM (SELECT DISTINCT * FROM conformed) GROUP BY release_date
"""

AGREEMENT_HEADLINE_SQL = COMPARISON_PREFIX + AGREEMENT_CTES + """
, headline AS (
    SELECT cm_name, count(*) AS n_pairs, median(r_levels) AS median_r_levels,
           median(r_logreturns) AS median_r_returns, CAST(median(n_months) AS DOUBLE) AS median_n_months,
           avg(ratio_modelled_over_survey) AS mean_ratio
    FROM agreement GROUP BY cm_name
)
SELECT *, CAST(row_number() OVER (ORDER BY median_r_levels DESC NULLS LAST, cm_name) AS INTEGER) AS rank
FROM headline
"""

# Ages as of 2025-07-31; the lag counts calendar months between data and release.
RELEASE_LAG_SQL = COMPARISON_PREFIX + """
, survey AS (SELECT max(period_date) AS latest_data FROM panel),
model AS (
    SELECT (SELECT max(price_date) FROM release_table) AS latest_data,
           (SELECT max(release_date) FROM conformed) AS release_date
)
SELECT 'survey' AS source, latest_data, CAST(DATE '2025-07-31' - latest_data AS INTEGER) AS data_age_days,
       (SELECT timezone('UTC', max(fetched_at)) FROM price_feed) AS last_import,
       NULL::DATE AS release_date, NULL::INTEGER AS lag_months, NULL::INTEGER AS days_since_release
FROM survey
UNION ALL
SELECT 'modelled', latest_data, CAST(DATE '2025-07-31' - latest_data AS INTEGER), NULL::TIMESTAMP, release_date,
       CAST(12 * (year(release_date) - year(latest_data)) + month(release_date) - month(latest_data) AS INTEGER),
       CAST(DATE '2025-07-31' - release_date AS INTEGER)
FROM model
"""
