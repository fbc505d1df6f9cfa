"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.decontaminate import benchmark_overlaps
from marketlens.llm.jobs import tokenizer_path
from marketlens.llm.line_dedup import without_boilerplate
from marketlens.llm.ngram_join import similar_components
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality import passes, quality_ledger
from marketlens.session import cut_lineage, new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy, which is applied to the stored ledger."""
    ledger = cut_lineage(quality_ledger(docs), new_work_dir(spark, "quality-ledger"))
    rejected = ledger.where(~passes("web-1")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many sites share; every document stays."""
    return without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of similar ones."""
    copies = similar_components(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = benchmark_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where(F.size("spans") > 0).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into sequences of 2,048."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each one's result is a stored table."""
    work, docs = new_work_dir(spark, "pipeline"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = cut_lineage(stage(spark, docs, data_dir), f"{work}/{number}")
    return docs
