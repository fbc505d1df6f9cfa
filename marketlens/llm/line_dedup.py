"""Removing boilerplate lines that many sites share.

Lines that enough sites have are candidates, but copies of one article also
spread over sites, with all their lines. Each text therefore belongs to a family
of copies, known by what the text has besides candidates, and a candidate is
boilerplate only if enough sites have it in texts of different families.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, StringType

from marketlens.llm.text import LINES, SPACED, joined_hashes, run_hashes, runs, slices, word_hashes
from marketlens.session import cut_lineage, new_work_dir

_SHINGLE = 5
#: Smallest hashes kept per line, each by another order of the shingles. Edited copies share some of them.
_ORDERS = np.random.default_rng(8).integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)
_LEAST = [f"least{k}" for k in range(len(_ORDERS))]
#: A text with a smaller part of its words outside candidates, in percent, is taken for a copy.
_OWN_PERCENT = 20


def _line_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the lines that have a word, and each text's first one."""
    starts, ends, _ = runs(data, offsets, LINES)
    inked = np.concatenate([[0], np.cumsum(SPACED[data])])
    some = inked[ends] > inked[starts]
    starts, ends = starts[some], ends[some]
    return starts, ends, run_hashes(data, starts, ends).view(np.int64), np.searchsorted(starts, offsets)


def _least_shingles(data: np.ndarray, starts: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per line, its number of words and, for each order, the smallest hash of its shingles; a line of fewer words is one, with its hash in ``lines``."""
    words, first = word_hashes(data, np.append(starts, len(data)), SPACED)
    sizes = np.diff(first)
    left = np.repeat(first[1:], sizes) - np.arange(len(words))
    joined = words.copy()
    joined[: max(0, len(words) - _SHINGLE + 1)] = joined_hashes(words, _SHINGLE)
    short = np.repeat(sizes < _SHINGLE, sizes)
    joined[short] = np.repeat(lines.view(np.uint64), sizes)[short]
    across = (left < _SHINGLE) & ~short  # these would reach into the next line
    least = []
    for order in _ORDERS:
        ranks = (joined * order) >> np.uint64(33)
        ranks[across] = 2**31 - 1
        least.append(np.minimum.reduceat(ranks, first[:-1]).astype(np.int32))
    return sizes.astype(np.int32), least


def _lines(docs: DataFrame) -> DataFrame:
    """Each row's distinct lines, with its id and site, and each line's number of words and smallest shingle hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, data, offsets in slices(batch.column(2)):
                starts, _, hashes, first = _line_runs(data, offsets)
                if len(starts):
                    words, least = _least_shingles(data, starts, hashes)
                    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                    order = np.lexsort((hashes, owner))
                    new = np.ones(len(order), bool)
                    new[1:] = (np.diff(owner[order]) != 0) | (np.diff(hashes[order]) != 0)
                    kept = order[new]
                    rows.append(row + owner[kept])
                    found.append([x[kept] for x in (hashes, words, *least)])
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), batch.column(3).take(at), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                                                 ["doc", "site", "row", "line", "words", *_LEAST])

    return docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(read, "doc string, site string, row long, line long, words int, " + ", ".join(f"{c} int" for c in _LEAST))


@pandas_udf(StringType())
def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    """The text without the listed lines."""
    out = text.copy()
    for k, (body, drop) in enumerate(zip(text, lines)):
        if body is not None and drop is not None and len(drop):
            data = np.frombuffer(body.encode(), np.uint8)
            starts, ends, hashes, _ = _line_runs(data, np.array([0, len(data)]))
            keep = np.ones(len(data), bool)
            for a, b in zip(starts[np.isin(hashes, drop)].tolist(), ends[np.isin(hashes, drop)].tolist()):
                keep[a : b + 1] = False  # with its line feed
            left = data[keep].tobytes().decode()
            # A last line without a line feed of its own takes the one before it along.
            out.iloc[k] = left[:-1] if left.endswith("\n") and not keep[-1] and not body.endswith("\n") else left
    return out


def _candidates(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines that at least ``min_sites`` sites have, with their number of texts."""
    spread = lines.groupBy("line").agg(F.count("*").alias("texts"), F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(10))).alias("sites"))
    # The sketches' standard error is 3 %; lines within five times that of the threshold are counted exactly later.
    return spread.where((F.col("texts") >= min_sites) & (F.col("sites") >= 0.85 * min_sites)).select("line", "texts")


def _families(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """The family of every row that has a candidate.

    Texts that share one of their smallest shingle hashes outside candidates
    are copies, edited or not. Where hardly anything is outside, as in an
    article whose copies alone make its lines candidates, the family is that of
    the rarest candidate: boilerplate that the article's copies have in common
    with other texts is less rare.
    """
    own = F.col("texts").isNull()
    rarity = F.shiftleft(F.least("texts", F.lit(2**31 - 1)), 32).bitwiseOR(F.col("line").bitwiseAND(F.lit(2**32 - 1)))
    rows = lines.join(candidates, "line", "left").groupBy("row").agg(
        F.min(rarity).alias("rarest"), F.sum(F.when(own, F.col("words")).otherwise(0)).alias("own_words"), F.sum("words").alias("words"),
        *(F.min(F.when(own, F.col(c))).alias(c) for c in _LEAST)).where("rarest is not null")
    work = new_work_dir(lines.sparkSession, "line-families")
    rows = cut_lineage(rows.withColumn("copied", 100 * F.col("own_words") < _OWN_PERCENT * F.col("words")), f"{work}/rows")
    marks = rows.where("not copied").select("row", F.explode(F.array(*(F.col(c).cast("long") * len(_LEAST) + k for k, c in enumerate(_LEAST)))).alias("mark"))
    common = marks.groupBy("mark").agg(F.count("*").alias("texts")).where("texts > 1")
    marks = cut_lineage(marks.join(common, "mark"), f"{work}/marks")
    # A text takes its commonest mark, and then the commonest that a text sharing any mark with it took.
    taken = marks.groupBy("row").agg(F.max(F.shiftleft(F.least("texts", F.lit(2**29 - 1)), 34).bitwiseOR(F.col("mark"))).alias("taken"))
    passed = marks.join(taken, "row").groupBy("mark").agg(F.max("taken").alias("taken"))
    families = marks.join(passed, "mark").groupBy("row").agg(F.max("taken").alias("taken"))
    # Negative numbers are texts without copies.
    return rows.join(families, "row", "left").select("row", F.when(F.col("copied"), F.col("rarest")).otherwise(F.coalesce("taken", -1 - F.col("row"))).alias("family"))


def _pairs_off(sites: list[int], families: list[int], count: int) -> bool:
    """Whether ``count`` of the (site, family) pairs differ from each other in both."""
    choices: dict[int, list[int]] = {}
    for site, family in zip(sites, families):
        choices.setdefault(site, []).append(family)
    taken: dict[int, int] = {}

    def place(site: int, tried: set[int]) -> bool:
        for family in choices[site]:
            if family not in tried:
                tried.add(family)
                if family not in taken or place(taken[family], tried):
                    taken[family] = site
                    return True
        return False

    return sum(place(site, set()) for site in choices) >= count


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines that ``min_sites`` texts have which are all of different sites and different families."""
    candidates = cut_lineage(_candidates(lines, min_sites), new_work_dir(lines.sparkSession, "line-candidates"))
    pairs = lines.where("site is not null").join(candidates, "line").join(_families(lines, candidates), "row").select("line", F.xxhash64("site").alias("site"), "family").distinct()
    # A site or family with min_sites partners finds a free one whatever the others take, so more aren't needed.
    # Of pairs with so few partners each, 2 * min_sites ** 2 always hold enough that differ.
    for keys, order, most in ((["line", "site"], ["family"], min_sites), (["line", "family"], ["site"], min_sites), (["line"], ["site", "family"], 2 * min_sites**2)):
        pairs = pairs.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("place") <= most).drop("place")

    @pandas_udf(BooleanType())
    def enough(sites: pd.Series, families: pd.Series) -> pd.Series:
        return pd.Series([_pairs_off(s.tolist(), f.tolist(), min_sites) for s, f in zip(sites, families)], dtype=bool)

    # Both lists are of one struct list, so that their places agree.
    return pairs.groupBy("line").agg(F.collect_list(F.struct("site", "family")).alias("pairs")).where(F.size("pairs") >= min_sites).where(enough("pairs.site", "pairs.family")).select("line")


def without_boilerplate(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with lines that are boilerplate across sites removed from the text.

    A line is boilerplate when ``min_sites`` unrelated texts of as many sites
    have it, however many copies of them there are. Lines are compared whole
    and exactly; blank lines stay. No row is dropped: a text of
    boilerplate alone becomes empty, null stays null. Null sites aren't counted.
    """
    work = new_work_dir(docs.sparkSession, "line-dedup")
    lines = cut_lineage(_lines(docs.select(F.col(id_col).cast("string"), F.col(site_col).cast("string"), F.col(text_col).cast("string"))), f"{work}/lines")
    shared = cut_lineage(boilerplate_lines(lines, min_sites), f"{work}/boilerplate")
    # Whether a line is boilerplate doesn't depend on the document, so rows that share an id can share the list.
    drops = lines.join(shared, "line").groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("line").alias("__drop"))
    joined = docs.join(drops, F.col(id_col).cast("string").eqNullSafe(F.col("__doc")), "left")
    return joined.select(*(_without(F.col(text_col), F.col("__drop")).alias(c) if c == text_col else docs[c] for c in docs.columns))
