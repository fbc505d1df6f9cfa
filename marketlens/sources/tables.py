"""Typed readers for the raw feed tables.

Every table is read with an explicit schema, so a drifting file fails loudly
instead of silently re-typing a column, and Parquet column pruning and filter
pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_FEED_SCHEMA = T.StructType([
    T.StructField("market_id", T.LongType()),
    T.StructField("fnid", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("admin_1", T.StringType()),
    T.StructField("admin_2", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("product", T.StringType()),
    T.StructField("product_source", T.StringType()),
    T.StructField("cpcv2", T.StringType()),
    T.StructField("cpcv2_description", T.StringType()),
    T.StructField("is_staple_food", T.BooleanType()),
    T.StructField("unit", T.StringType()),
    T.StructField("unit_type", T.StringType()),
    T.StructField("common_unit", T.StringType()),
    T.StructField("datasourceorganization", T.LongType()),
    T.StructField("source_organization", T.StringType()),
    T.StructField("source_document", T.StringType()),
    T.StructField("period_date", T.DateType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("price_type", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("exchange_rate", T.DoubleType()),
    T.StructField("common_unit_price", T.DoubleType()),
    T.StructField("common_currency_price", T.DoubleType()),
    T.StructField("collection_status", T.StringType()),
    T.StructField("dataseries", T.LongType()),
    T.StructField("modified", T.StringType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("row_in_batch", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

MARKET_CATALOG_SCHEMA = T.StructType([
    T.StructField("market_id", T.LongType()),
    T.StructField("fnid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("admin_1", T.StringType()),
    T.StructField("admin_2", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

RAW_EVENT_FIELDS = [
    "event_id_cnty", "event_date", "event_type", "sub_event_type",
    "admin1", "admin2", "latitude", "longitude", "fatalities",
]

RAW_EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_EVENT_FIELDS])

EVENT_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pull_id", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("data", T.ArrayType(RAW_EVENT_SCHEMA)),
])

# Commodity columns of a modelled-price release, in file order. Those in
# COMMODITIES_WITH_RANGE also carry o_, h_ and l_ (open, high, low) siblings.
RELEASE_COMMODITIES = [
    "beans_black", "beans_red", "maize_meal", "oil", "pasta",
    "rice", "rice_imported", "sorghum", "sugar", "wheat_flour",
]
COMMODITIES_WITHOUT_RANGE = ["beans_red", "sorghum"]

RELEASE_ID_FIELDS = [
    ("release_date", T.DateType()),
    ("ISO3", T.StringType()),
    ("country", T.StringType()),
    ("adm1_name", T.StringType()),
    ("adm2_name", T.StringType()),
    ("mkt_name", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("price_date", T.StringType()),
    ("currency", T.StringType()),
]


def _release_schema() -> T.StructType:
    fields = [T.StructField(n, t) for n, t in RELEASE_ID_FIELDS]
    for cm in RELEASE_COMMODITIES:
        fields.append(T.StructField(cm, T.DoubleType()))
        if cm not in COMMODITIES_WITHOUT_RANGE:
            for p in ("o_", "h_", "l_"):
                fields.append(T.StructField(p + cm, T.DoubleType()))
    return T.StructType(fields)


RELEASE_ROWS_SCHEMA = _release_schema()

MARKET_MAP_SCHEMA = T.StructType([
    T.StructField("modelled_market", T.StringType()),
    T.StructField("survey_market", T.StringType()),
])

COMMODITY_MAP_SCHEMA = T.StructType([
    T.StructField("cm_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("product_source", T.StringType()),
    T.StructField("unit", T.StringType()),
])

PRODUCER_FEED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("commodity_desc", T.StringType()),
    T.StructField("class_desc", T.StringType()),
    T.StructField("statisticcat_desc", T.StringType()),
    T.StructField("agg_level_desc", T.StringType()),
    T.StructField("short_desc", T.StringType()),
    T.StructField("unit_desc", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("reference_period_desc", T.StringType()),
    T.StructField("period_desc", T.StringType()),
    T.StructField("Value", T.StringType()),
])

FEED_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("xml", T.StringType()),
])

CATALOG_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS = {
    "price_feed": PRICE_FEED_SCHEMA,
    "market_catalog": MARKET_CATALOG_SCHEMA,
    "event_pages": EVENT_PAGES_SCHEMA,
    "release_rows": RELEASE_ROWS_SCHEMA,
    "market_map": MARKET_MAP_SCHEMA,
    "commodity_map": COMMODITY_MAP_SCHEMA,
    "producer_feed": PRODUCER_FEED_SCHEMA,
    "feed_docs": FEED_DOCS_SCHEMA,
    "catalog_pages": CATALOG_PAGES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def price_feed(spark, data_dir):
    return read_table(spark, data_dir, "price_feed")


def market_catalog(spark, data_dir):
    return read_table(spark, data_dir, "market_catalog")


def event_pages(spark, data_dir):
    return read_table(spark, data_dir, "event_pages")


def release_rows(spark, data_dir):
    return read_table(spark, data_dir, "release_rows")


def market_map(spark, data_dir):
    return read_table(spark, data_dir, "market_map")


def commodity_map(spark, data_dir):
    return read_table(spark, data_dir, "commodity_map")


def producer_feed(spark, data_dir):
    return read_table(spark, data_dir, "producer_feed")


def feed_docs(spark, data_dir):
    return read_table(spark, data_dir, "feed_docs")


def catalog_pages(spark, data_dir):
    return read_table(spark, data_dir, "catalog_pages")
