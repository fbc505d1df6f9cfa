"""CSV sinks, and reading their files back in line order.

Rollups and small result tables are published as one CSV file with a header
(sorted within a single partition). Extracts of the raw feed are written per split value
with ``partitionBy``, one folder per value, in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


TEXT_AS_STORED = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd",
                  "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def csv_writer(df: DataFrame, date_format: str = "yyyy-MM-dd"):
    """A headed CSV writer that keeps text exactly as stored.

    Spark's CSV writer trims leading and trailing white space by default,
    which would turn a product named with a trailing space into another
    product; both trims are switched off.
    """
    return df.write.mode("errorifexists").option("header", True).options(**{**TEXT_AS_STORED, "dateFormat": date_format})


def write_single_csv(df: DataFrame, path: str, order: list, date_format: str = "yyyy-MM-dd") -> str:
    """Write ``df`` sorted by ``order`` as one headed CSV file under ``path``."""
    csv_writer(in_one_file(df, order), date_format).csv(path)
    return path


def in_one_file(df: DataFrame, order: list) -> DataFrame:
    """The rows in a single partition, sorted there, so that the file's lines keep the order."""
    return df.repartition(1).sortWithinPartitions(*order)


def read_csv_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV back with ``schema`` and a 1-based ``rank`` in file line order."""
    df = spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    df = df.withColumn("_line", F.monotonically_increasing_id())
    return df.select(F.row_number().over(Window.orderBy("_line")).cast("int").alias("rank"),
                     *[F.col(f.name) for f in schema.fields])


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV back with every column as text, ranked in line order."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv_lines(spark, path, schema)


def write_partitioned_csv(df: DataFrame, path: str, split_col: str | None) -> str:
    """Write a headed CSV folder, one sub-folder per value of ``split_col`` when given."""
    w = csv_writer(df)
    if split_col is not None:
        w = w.partitionBy(split_col)
    w.csv(path)
    return path


def write_named_csv(rows: DataFrame, folder: str, files_col: str = "files") -> DataFrame:
    """Write each row to every CSV file that its ``files_col`` names, below ``folder``, each file with a header.

    ``files_col`` is an array of structs of a ``path`` and the number of
    ``parts`` in which tasks write that file, so that a large file is not the
    work of one task. Every part has its place in the file, known from the sizes
    of all parts. Stores that can't write within a file, unlike local and
    mounted folders, get each file from one task.

    Returns ``path`` and the file's number of ``rows``, and does the writing
    when it is computed. Lines are written one by one, so memory doesn't follow
    a file's size. Parts are sorted, so a repeated task writes the same bytes, and
    a file gets its name once it is whole.
    """
    columns = [name for name in rows.columns if name != files_col]
    header = f"{','.join(columns)}\n".encode()
    uri = folder if "://" in folder else f"file://{folder}"
    in_place = uri.startswith("file://")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(uri)
        part, out, count = None, None, 0

        def finish() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [part[0]], "rows": [count]})

        for batch in batches:
            for *place, line in zip(*(column.to_pylist() for column in batch.columns)):
                if place != part:
                    if out is not None:
                        yield finish()
                    part, count = place, 0
                    name, start = f"{base}/{place[0]}", place[1]
                    if store.get_file_info(name).type == fs.FileType.NotFound:  # else this is repeated after the file was named
                        name += ".part"
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    if in_place:
                        out = os.fdopen(os.open(name, os.O_CREAT | os.O_WRONLY, 0o666), "wb", 1 << 20)
                        out.seek(start)
                    else:
                        out = store.open_output_stream(name)
                    if start == 0:
                        out.write(header)
                out.write(f"{line}\n".encode())
                count += 1
        if out is not None:
            yield finish()

    def name_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = f"{base}/{path}"
                if store.get_file_info(name).type == fs.FileType.NotFound:  # else an earlier attempt of this task has named it
                    store.move(f"{name}.part", name)
            yield batch

    text = F.to_csv(F.struct(*columns), {**TEXT_AS_STORED, "escape": '"'})
    lines = rows.select(text.alias("line"), files_col).select("line", F.inline(files_col)).select(
        "path", "line", F.pmod(F.xxhash64("line"), F.col("parts") if in_place else F.lit(1)).alias("part"))
    before = F.sum("size").over(Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = lines.groupBy("path", "part").agg(F.sum(F.octet_length("line") + 1).alias("size")).select(
        "path", "part", F.coalesce(before + len(header), F.lit(0)).alias("start"))
    placed = lines.join(F.broadcast(starts), ["path", "part"]).select("path", "start", "line")
    written = placed.repartition("path", "start").sortWithinPartitions("path", "start", "line").mapInArrow(write, "path string, rows long")
    return written.groupBy("path").agg(F.sum("rows").alias("rows")).mapInArrow(name_whole_files, "path string, rows long")
