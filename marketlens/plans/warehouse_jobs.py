"""SQL over one warehouse that holds all feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from marketlens.plans import compare_jobs, event_jobs, price_jobs
from marketlens.session import new_work_dir
from marketlens.sources import tables

#: Per market and month since a date: survey prices, nearby events and modelled prices of the market of that name.
MARKET_MONTHS_SQL = """
WITH surveyed AS (
    SELECT market_id, period_date, count(*) AS observations, avg(common_currency_price) AS mean_price_usd
    FROM price_observations
    WHERE period_date >= :since AND common_currency_price IS NOT NULL AND NOT isnan(common_currency_price)
    GROUP BY market_id, period_date
), modelled AS (
    SELECT lower(mkt_name) AS name, last_day(price_date) AS period_date, count(*) AS modelled_prices
    FROM modelled_prices
    GROUP BY 1, 2
)
SELECT m.name AS market, s.period_date, s.observations, s.mean_price_usd,
       coalesce(e.event_total, 0) AS events_nearby, coalesce(r.modelled_prices, 0) AS modelled_prices
FROM surveyed s
JOIN markets m USING (market_id)
LEFT JOIN event_features_market e ON e.market_id = s.market_id AND e.period_date = s.period_date
LEFT JOIN modelled r ON r.name = lower(m.name) AND r.period_date = s.period_date
"""


def load_warehouse(spark: SparkSession, data_dir: str, root: str) -> list[str]:
    """Load the price, event and release feeds into the warehouse at ``root`` and register its tables and views."""
    price_jobs.load_price_feed(spark, tables.price_feed(spark, data_dir), root)
    event_jobs.load_event_pages(spark, tables.event_pages(spark, data_dir), tables.market_catalog(spark, data_dir), root)
    compare_jobs.load_releases(spark, tables.release_rows(spark, data_dir), root)
    return price_jobs.register_warehouse(spark, root)


def warehouse_sql(spark, data_dir, sql: str = MARKET_MONTHS_SQL, args: dict | None = None):
    """Run parameterized SQL over the tables and views of a warehouse loaded from all feeds."""
    load_warehouse(spark, data_dir, new_work_dir(spark, "warehouse"))
    return spark.sql(sql, args=args if args is not None else {"since": date(2005, 1, 1)})
