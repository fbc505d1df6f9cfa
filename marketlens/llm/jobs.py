"""The corpus jobs: each reads whole tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.llm.alignment import align_tokens, link_counts, rate_links
from marketlens.llm.decontaminate import benchmark_overlaps
from marketlens.llm.html_text import main_text
from marketlens.llm.licenses import license_notices
from marketlens.llm.line_dedup import without_boilerplate
from marketlens.llm.ngram_join import similar_components
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality import passes, quality_ledger
from marketlens.llm.token_archive import read_token_files, write_token_files
from marketlens.llm.toxicity import fit_toxicity, score_toxicity
from marketlens.llm.url_filter import judge_urls
from marketlens.llm.web_archive import read_packages, write_packages
from marketlens.session import cut_lineage, new_work_dir

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_components(_table(spark, data_dir, "documents"), words=3, percent=90)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' token ids, written to compressed files and read back."""
    index, table = write_token_files(_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), new_work_dir(spark, "token-files"), end_id=1)
    return read_token_files(index, table)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's URL judged by the allow and block rules."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(_table(spark, data_dir, "pages"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measurements, failed rules and verdict."""
    return quality_ledger(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~passes("base-1")).alias("base_failed"), passes("web-1").alias("kept"), "failed")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of 2,048."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the boilerplate lines that sites share."""
    return without_boilerplate(_table(spark, data_dir, "documents"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words and benchmark items in passages of ten words."""
    found = benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as archive records in ZIP packages, read back."""
    return read_packages(write_packages(_table(spark, data_dir, "pages"), new_work_dir(spark, "web-archives")))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens in a byte-level and a piece vocabulary, aligned, with the corpus-wide counts of its linked ids."""
    aligned = align_tokens(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.select("doc_id", "n_a", "n_b", F.size("pairs").cast("long").alias("n_groups"), digest.alias("groups_sha256"), "pairs")
    aligned = cut_lineage(aligned, new_work_dir(spark, "token-alignment"))
    return rate_links(aligned, link_counts(aligned))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; every fifth document, by a hash of its id, is held out from the fit."""
    docs, held_out = _table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
