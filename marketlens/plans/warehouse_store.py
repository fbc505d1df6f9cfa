"""Storage layout of the warehouse and its write paths.

Parquet tables cannot be merged in place, so every load writes a new
snapshot directory and readers take the newest complete one (the one holding
Spark's ``_SUCCESS`` marker). Append-only loads instead write one part
directory per pull, and a part counts only once the pull's audit row records
success. A single writer per warehouse is assumed.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven warehouse tables and their stored schemas.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "markets": T.StructType([
        T.StructField("market_id", T.LongType(), False), T.StructField("fnid", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("admin_1", T.StringType()),
        T.StructField("admin_2", T.StringType()), T.StructField("country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    ]),
    "products": T.StructType([
        T.StructField("name", T.StringType(), False), T.StructField("product_source", T.StringType(), False),
        T.StructField("cpcv2", T.StringType()), T.StructField("cpcv2_description", T.StringType()),
        T.StructField("is_staple_food", T.BooleanType()),
    ]),
    "units": T.StructType([
        T.StructField("name", T.StringType(), False), T.StructField("unit_type", T.StringType()),
        T.StructField("common_unit", T.StringType()), T.StructField("conversion_factor", T.DoubleType()),
    ]),
    "data_sources": T.StructType([
        T.StructField("org_id", T.LongType(), False), T.StructField("name", T.StringType()),
        T.StructField("document_name", T.StringType()),
    ]),
    "price_observations": T.StructType([
        T.StructField("market_id", T.LongType(), False), T.StructField("product", T.StringType(), False),
        T.StructField("product_source", T.StringType(), False), T.StructField("unit", T.StringType(), False),
        T.StructField("period_date", T.DateType(), False), T.StructField("price_type", T.StringType(), False),
        T.StructField("start_date", T.DateType()), T.StructField("currency", T.StringType()),
        T.StructField("dataseries", T.LongType()), T.StructField("datasourceorganization", T.LongType()),
        T.StructField("value", T.DoubleType()), T.StructField("exchange_rate", T.DoubleType()),
        T.StructField("common_unit_price", T.DoubleType()), T.StructField("common_currency_price", T.DoubleType()),
        T.StructField("collection_status", T.StringType()), T.StructField("api_modified_at", T.TimestampType()),
        T.StructField("first_batch", T.IntegerType()), T.StructField("last_batch", T.IntegerType()),
        T.StructField("last_row", T.LongType()),
    ]),
    "import_log": T.StructType([
        T.StructField("batch_id", T.IntegerType()), T.StructField("import_date", T.TimestampType()),
        T.StructField("records_fetched", T.LongType()), T.StructField("records_inserted", T.LongType()),
        T.StructField("records_updated", T.LongType()), T.StructField("records_skipped", T.LongType()),
        T.StructField("errors", T.LongType()), T.StructField("date_range_start", T.DateType()),
        T.StructField("date_range_end", T.DateType()), T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id_cnty", T.StringType(), False), T.StructField("event_date", T.DateType(), False),
        T.StructField("event_type", T.StringType()), T.StructField("sub_event_type", T.StringType()),
        T.StructField("admin1", T.StringType()), T.StructField("admin2", T.StringType()),
        T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
        T.StructField("fatalities", T.LongType()), T.StructField("pull_id", T.IntegerType()),
        T.StructField("page", T.IntegerType()), T.StructField("position", T.IntegerType()),
    ]),
    "event_features_national": T.StructType([
        T.StructField("period_date", T.DateType(), False), T.StructField("violent_events", T.LongType()),
        T.StructField("fatalities", T.LongType()), T.StructField("protest_blockade", T.LongType()),
        T.StructField("event_total", T.LongType()),
    ]),
    "event_features_market": T.StructType([
        T.StructField("market_id", T.LongType(), False), T.StructField("period_date", T.DateType(), False),
        T.StructField("radius_km", T.DoubleType(), False), T.StructField("violent_events", T.LongType()),
        T.StructField("fatalities", T.LongType()), T.StructField("protest_blockade", T.LongType()),
        T.StructField("event_total", T.LongType()),
    ]),
    "modelled_prices": T.StructType([
        T.StructField("iso3", T.StringType(), False), T.StructField("mkt_name", T.StringType(), False),
        T.StructField("cm_name", T.StringType(), False), T.StructField("price_date", T.DateType(), False),
        T.StructField("country", T.StringType()), T.StructField("adm1_name", T.StringType()),
        T.StructField("adm2_name", T.StringType()), T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()), T.StructField("currency", T.StringType()),
        T.StructField("price", T.DoubleType()), T.StructField("o_price", T.DoubleType()),
        T.StructField("h_price", T.DoubleType()), T.StructField("l_price", T.DoubleType()),
        T.StructField("release_date", T.DateType()),
    ]),
    "release_log": T.StructType([
        T.StructField("release_date", T.DateType(), False), T.StructField("rows_ingested", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
}


def _fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path``, so listing works on any cluster store."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def snapshot_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete snapshot directories of a table, oldest first."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    names = sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory())
    jvm = spark.sparkContext._jvm
    out = []
    for name in names:
        if name.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{name}/_SUCCESS")):
            out.append(f"{table_dir}/{name}")
    return out


def latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = snapshot_versions(spark, table_dir)
    return spark.read.parquet(versions[-1]) if versions else None


def write_snapshot(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the next snapshot of a table and return it read back."""
    # Numbered after every folder there is, so that one left by an interrupted write isn't in the way.
    fs, root = _fs(df.sparkSession, table_dir)
    names = [st.getPath().getName() for st in fs.listStatus(root)] if fs.exists(root) else []
    nxt = max((int(name[1:]) for name in names if name[:1] == "v" and name[1:].isdigit()), default=0) + 1
    path = f"{table_dir}/v{nxt:05d}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_part(df: DataFrame, table_dir: str, label: str) -> str:
    """Write ``df`` as a new part directory of an append-only table; returns its path.

    Every attempt gets a fresh directory named ``<label>-<time>-<token>``, so a
    retried load never writes over an earlier attempt.
    """
    path = f"{table_dir}/{label}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _completed_at(spark: SparkSession, path: str) -> int:
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    return int(fs.getFileStatus(marker).getModificationTime())


def committed_parts(spark: SparkSession, table_dir: str, labels: set[str], after: int = -1) -> list[str]:
    """The newest complete part directory of each label in ``labels``, if completed later than ``after``."""
    fs, root = _fs(spark, table_dir)
    if not labels or not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    newest: dict[str, str] = {}
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        label = name.split("-", 1)[0]
        if not st.isDirectory() or label not in labels:
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{name}/_SUCCESS")):
            continue
        if name > newest.get(label, ""):
            newest[label] = name
    paths = [f"{table_dir}/{newest[k]}" for k in sorted(newest)]
    return [path for path in paths if _completed_at(spark, path) > after]


def pull_label(batch_id: int) -> str:
    return f"b{int(batch_id):05d}"


def write_snapshots(tables_by_dir: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs; returns each table read back.

    Small tables then run beside a large one instead of after it, using cores
    the large job's last stages leave idle.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables_by_dir))) as pool:
        pending = {path: pool.submit(write_snapshot, df, path) for path, df in tables_by_dir.items()}
        return {path: job.result() for path, job in pending.items()}


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a rebuilt table (rollups, dimensions) with ``df``; never reads ``path`` while writing."""
    return write_snapshot(df, path)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])


def as_date(v) -> date | None:
    if v is None or isinstance(v, date):
        return v
    return datetime.strptime(str(v), "%Y-%m-%d").date()


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def successful_pulls(spark: SparkSession, root: str) -> set[int]:
    """Pulls whose audit row records success; one small row per pull."""
    log = read_appended(spark, table_dir(root, "import_log"), WAREHOUSE_SCHEMAS["import_log"])
    return {r[0] for r in log.filter(F.col("status") == "success").select("batch_id").distinct().collect()}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A warehouse table as it stands, or an empty typed one.

    Observations are the newest snapshot and the parts committed since: a
    snapshot takes in all earlier parts, and a part only holds later periods.
    """
    path = table_dir(root, name)
    if name == "import_log":
        return read_appended(spark, path, WAREHOUSE_SCHEMAS[name])
    versions = snapshot_versions(spark, path)
    df = spark.read.parquet(versions[-1]) if versions else None
    if name == "price_observations":
        labels = {pull_label(b) for b in successful_pulls(spark, root)}
        parts = committed_parts(spark, path, labels, _completed_at(spark, versions[-1]) if versions else -1)
        if parts:
            added = spark.read.parquet(*parts)
            df = df.unionByName(added) if df is not None else added
    return df if df is not None else empty_table(spark, name)


def count_of(df: DataFrame) -> int:
    return int(df.select(F.count(F.lit(1))).first()[0])
