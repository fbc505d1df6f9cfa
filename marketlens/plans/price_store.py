"""A price warehouse kept by month, to which pulls are added one by one.

Observations lie in one folder per load and month. A load merges its rows with
the stored ones of the months it touches and writes those months anew; all
others stay where they are. A small index says where each month lies now. It is
written last, so a load that breaks off changes nothing, and readers never see
half of one. Old folders stay until someone removes them. One writer at a time
is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import events as E
from marketlens.operators import timeseries as S
from marketlens.operators import warehouse as W
from marketlens.plans import warehouse_store as store
from marketlens.plans.price_jobs import dimension_snapshots
from marketlens.session import new_work_dir
from marketlens.sources import tables

INDEX_SCHEMA = "month string, path string"
AUDIT_SCHEMA = (
    "feed string, pull_id int, status string, records_fetched bigint, records_inserted bigint, records_updated bigint, "
    "errors bigint, date_range_start date, date_range_end date, error_message string")


def month_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each stored month lies; one entry per month of the history."""
    index = store.latest_snapshot(spark, store.table_dir(root, "price_months"))
    return {} if index is None else {row.month: row.path for row in index.collect()}


def stored_observations(spark: SparkSession, root: str, months: set[str] | None = None) -> DataFrame:
    """The stored observations, or only those of some months; no other month's files are opened."""
    paths = [path for month, path in sorted(month_paths(spark, root).items()) if months is None or month in months]
    schema = store.WAREHOUSE_SCHEMAS["price_observations"]
    return spark.read.schema(schema).parquet(*paths) if paths else store.empty_table(spark, "price_observations")


def add_prices(spark: SparkSession, feed: DataFrame, root: str) -> dict:
    """Merge feed rows, of one pull or several, into the store at ``root``; returns what was read.

    Pulls may come one by one, together or again: the result is the same.
    """
    month = F.date_format("period_date", "yyyy-MM")
    rejected = W.rejection_reason().isNotNull()
    read = feed.agg(
        F.count("*").alias("fetched"), F.count_if(rejected).alias("errors"), F.min("period_date").alias("start"), F.max("period_date").alias("end"),
        F.collect_set(F.when(~rejected, month)).alias("months")).first().asDict()
    touched = set(read["months"])
    if not touched:
        return read
    merged = W.merge_facts(stored_observations(spark, root, touched), W.staged_facts(feed))
    folder = f"{store.table_dir(root, 'price_observations_by_month')}/{uuid.uuid4().hex}"
    # Months are balanced by size, so that a large one gets several files and a small one a single file.
    merged.withColumn("month", month).hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    store.write_snapshots(dimension_snapshots(spark, feed, root))
    paths = {**month_paths(spark, root), **{name: f"{folder}/month={name}" for name in touched}}
    store.write_snapshot(spark.createDataFrame(sorted(paths.items()), INDEX_SCHEMA).coalesce(1), store.table_dir(root, "price_months"))
    return read


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored observation beside its series' earlier prices, changes and moving average."""
    markets = store.read_table(spark, root, "markets").select("market_id", F.col("name").alias("market"))
    rows = S.price_timeseries(stored_observations(spark, root), "common_currency_price")
    return rows.join(markets, "market_id", "left").select(
        "market_id", "market", "product", "product_source", "unit", "price_type", "period_date", F.col("value").alias("price"),
        F.col("common_currency_price").alias("price_usd"), "price_1m_ago", "price_1y_ago", "pct_change_1m", "pct_change_1y", "moving_avg_12m")


def feed_pulls(feed: DataFrame) -> dict[int, DataFrame]:
    """The rows of each pull, in order; a feed has few pulls."""
    return {row[0]: feed.where(F.col("batch_id") == row[0]) for row in feed.select("batch_id").distinct().orderBy("batch_id").collect()}


def stored_price_history(spark, data_dir):
    """Load each pull of the feed into a new store and read the history from there."""
    root = new_work_dir(spark, "price-store")
    for pull in feed_pulls(tables.price_feed(spark, data_dir)).values():
        add_prices(spark, pull, root)
    return price_history(spark, root)


# ---------------------------------------------------------------- audit

AUDIT_COLUMNS = ["feed", "pull_id", "status", "records_fetched", "records_inserted", "records_updated", "errors",
                 "date_range_start", "date_range_end", "error_message"]


def write_audit(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Record pulls; a pull recorded again replaces its earlier row when the audit is read."""
    store.append_rows(rows.select(*AUDIT_COLUMNS, F.lit(datetime.now(timezone.utc)).alias("audited_at")), store.table_dir(root, "pull_audit"))


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """The last recorded row of each pull."""
    rows = store.read_appended(spark, store.table_dir(root, "pull_audit"), spark.createDataFrame([], f"{AUDIT_SCHEMA}, audited_at timestamp").schema)
    last = rows.groupBy("feed", "pull_id").agg(F.max_by(F.struct(*AUDIT_COLUMNS[2:]), "audited_at").alias("row"))
    return last.select("feed", "pull_id", "row.*")


def add_price_pulls(spark: SparkSession, pulls: Mapping[int, Callable[[], DataFrame]], root: str) -> None:
    """Add pulls in ascending order and record each one.

    A pull that can't be read stores nothing, is recorded with its error, and
    doesn't stop later ones. Inserted records are the keys no earlier pull
    brought, so a pull that is added again is recorded as the first time.
    """
    for pull_id, read in sorted(pulls.items()):
        try:
            found = add_prices(spark, read(), root)
            inserted = stored_observations(spark, root, set(found["months"])).where(F.col("first_batch") == pull_id).count()
            row = ("success", found["fetched"], inserted, found["fetched"] - found["errors"] - inserted, found["errors"], found["start"], found["end"], None)
        except Exception as error:  # whatever a pull's source raises is its own failure
            row = ("failed", 0, 0, 0, 0, None, None, str(error).strip().partition("\n")[0] or type(error).__name__)
        write_audit(spark, spark.createDataFrame([("price", pull_id, *row)], AUDIT_SCHEMA), root)


def pull_audit(spark, data_dir):
    """Load all pulls of the price feed, check those of the event feed, and return the audit of both."""
    root = new_work_dir(spark, "pull-audit")
    add_price_pulls(spark, {pull_id: lambda pull=pull: pull for pull_id, pull in feed_pulls(tables.price_feed(spark, data_dir)).items()}, root)
    write_audit(spark, E.audit_pulls(tables.event_pages(spark, data_dir)), root)
    return read_audit(spark, root)
