"""Structured Streaming job: event pages landing as files keep the event table and rollups current.

Pages are read as a file stream. Each micro-batch is merged into the event
table in ``foreachBatch``; all state lives in tables below the warehouse root,
not in a streaming state store, because corrections must replace earlier
versions of an event rather than be dropped as duplicates or as late data.

Every write of a micro-batch is keyed by its epoch id, so a micro-batch that
is replayed after a restart finds its output already present and changes
nothing; the stream's checkpoint records which epochs are committed.

A pull that holds a failed page is never loaded. Its pages may land in
different micro-batches, so cleaned events are staged per epoch together with
their pull id; when a failure arrives for a pull that already contributed,
the event table is rebuilt from the staged events of loadable pulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import events as E
from marketlens.plans import warehouse_store as store
from marketlens.sources.tables import EVENT_PAGES_SCHEMA


def _epoch_dir(root: str, table: str, epoch: int) -> str:
    return f"{root}/{table}/epoch={epoch:08d}"


def _done(spark: SparkSession, path: str) -> bool:
    return store.path_exists(spark, f"{path}/_SUCCESS")


def _write_once(df: DataFrame, path: str) -> None:
    if not _done(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)


def merge_micro_batch(pages: DataFrame, epoch: int, root: str, markets: DataFrame,
                      radius_km: float = E.DEFAULT_RADIUS_KM) -> None:
    """Stage one micro-batch of pages, merge it into the event table and refresh the market rollup."""
    spark = pages.sparkSession
    staged_dir = _epoch_dir(root, "staged", epoch)
    failed_dir = _epoch_dir(root, "failed", epoch)
    _write_once(E.loadable_events(E.flatten_pages(pages)), staged_dir)
    _write_once(E.failed_pulls(pages).select("pull_id", "error"), failed_dir)

    events_dir = f"{root}/events"
    out_dir = f"{events_dir}/v{epoch + 1:08d}"
    if not _done(spark, out_dir):
        failed_all = spark.read.parquet(f"{root}/failed")
        new_failed = spark.read.parquet(failed_dir).select("pull_id")
        staged_new = spark.read.parquet(staged_dir).join(failed_all.select("pull_id"), "pull_id", "left_anti")
        previous = [v for v in store.snapshot_versions(spark, events_dir) if v < out_dir]
        stored = spark.read.parquet(previous[-1]) if previous else None
        earlier = spark.read.parquet(f"{root}/staged").filter(F.col("epoch") < epoch)
        retract = earlier.join(new_failed, "pull_id", "left_semi").limit(1).count() > 0
        if stored is None or retract:
            all_staged = spark.read.parquet(f"{root}/staged").filter(F.col("epoch") <= epoch).drop("epoch")
            merged = E.merge_events(None, all_staged.join(failed_all.select("pull_id"), "pull_id", "left_anti"))
        else:
            merged = E.merge_events(stored, staged_new)
        merged.write.mode("overwrite").parquet(out_dir)

    rollup_dir = f"{root}/event_features_market/v{epoch + 1:08d}"
    if not _done(spark, rollup_dir):
        events = spark.read.parquet(out_dir)
        rollup = E.market_features(E.events_near_markets(events, markets, radius_km), radius_km)
        rollup.write.mode("overwrite").parquet(rollup_dir)


def run_event_stream(spark: SparkSession, landing_dir: str, markets: DataFrame, root: str,
                     max_files_per_trigger: int | None = None, radius_km: float = E.DEFAULT_RADIUS_KM) -> DataFrame:
    """Process every page file under ``landing_dir`` and return the resulting market rollup.

    Uses ``trigger(availableNow=True)``, so the query stops once all landed
    files are processed; a later call with the same ``root`` resumes from the
    checkpoint and processes only new files.
    """
    # Deliveries may land in sub-folders of the landing folder; list them all.
    reader = spark.readStream.schema(EVENT_PAGES_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_micro_batch(batch, int(epoch), root, markets, radius_km)

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    versions = store.snapshot_versions(spark, f"{root}/event_features_market")
    if not versions:
        return store.empty_table(spark, "event_features_market")
    return spark.read.parquet(versions[-1])
