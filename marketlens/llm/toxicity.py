"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of a text's terms. Some texts are toxic only
through a combination, such as an insult together with the group it is aimed
at, while each term alone is harmless. A factorization machine also gives each
term a short vector, and each pair of terms in a text adds their product. Sums
over a text's terms give all pairs at once, so scoring takes one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.text import ALNUM, U64, slices, word_hashes
from marketlens.session import cut_lineage, new_work_dir

#: Hash buckets of terms.
BUCKETS = 1 << 20
#: Buckets that tell toxic from other texts best and that the model knows.
TERMS = 1 << 10
#: Length of a term's vector.
FACTORS = 8


def text_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(texts, row, bucket) for runs of whole texts: a row for each different term of each text."""
    for _, data, offsets in slices(column):
        words, first = word_hashes(data, offsets, ALNUM)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        both = np.unique(rows * BUCKETS + (words & U64(BUCKETS - 1)).astype(np.int64))
        yield len(offsets) - 1, both // BUCKETS, both % BUCKETS


@dataclass
class FactorizationMachine:
    """``places`` leads from a bucket to the term's weight and vector; the last place, for unknown terms, has zeros."""

    places: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, texts: int, rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each of ``texts`` texts."""
        places = self.places[buckets]
        known = places < len(self.weights) - 1
        return _sigmoid(_margins(texts, rows[known], places[known], self.bias, self.weights, self.vectors)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(count: int, groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` by ``groups``, which are in order."""
    out = np.zeros((count, *values.shape[1:]))
    if len(groups):
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        out[groups[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def _margins(texts: int, rows: np.ndarray, places: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text, and the sum of its terms' vectors."""
    v = vectors[places]
    total = _sums(texts, rows, v)
    pairs = ((total**2).sum(1) - _sums(texts, rows, (v**2).sum(1))) / 2
    return bias + _sums(texts, rows, weights[places]) + pairs, total


def train(labels: np.ndarray, rows: np.ndarray, places: np.ndarray, terms: int, steps: int = 200, rate: float = 0.05, prior: float = 0.03,
          seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors with the least penalized log loss, by Adam steps over all examples.

    ``rows`` (in order) and ``places`` say which terms each example has. The
    penalty stands for one prior belief, so it weighs less among more examples.
    Without examples, every text gets the same score, below one half.
    """
    count = max(len(labels), 1)
    decay = prior / count
    vectors = np.random.default_rng(seed).normal(0, 0.1, (terms, FACTORS))
    share = (labels.sum() + 0.5) / (len(labels) + 2)
    x = [np.array([np.log(share / (1 - share))]), np.zeros(terms), vectors]
    means, squares = [np.zeros_like(p) for p in x], [np.zeros_like(p) for p in x]
    order = np.argsort(places, kind="stable")
    by_term, their_rows = places[order], rows[order]
    for step in range(1, steps + 1):
        margin, total = _margins(len(labels), rows, places, x[0][0], x[1], x[2])
        off = (_sigmoid(margin) - labels) / count
        part = off[their_rows]
        slopes = [np.array([off.sum()]), _sums(terms, by_term, part) + decay * x[1],
                  _sums(terms, by_term, part[:, None] * (total[their_rows] - x[2][by_term])) + decay * x[2]]
        for p, slope, mean, square in zip(x, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(x[0][0]), x[1], x[2]


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> FactorizationMachine:
    """Learn from at most ``fit_rows`` rows of ``labels``, chosen by a hash of their id, and the texts with their ids.

    Rows without an id or with a label other than 0 and 1 are left out. Terms are chosen by how
    unevenly they are spread over both labels (the chi-square statistic).
    """
    spark = docs.sparkSession
    sample = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    sample = sample.orderBy(F.xxhash64("id"), "id", "label").limit(fit_rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts, rows, buckets in text_terms(batch.column(1)):
                ends = np.searchsorted(rows, np.arange(texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, texts), pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.astype(np.int32)))], ["label", "terms"])
                done += texts

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "id")
    examples = texts.select("label", "text").mapInArrow(read, "label int, terms array<int>").withColumn("example", F.monotonically_increasing_id())
    examples = cut_lineage(examples, new_work_dir(spark, "toxicity-examples"))

    labelled = examples.select("example", "label").toArrow().sort_by("example")
    labels_of, names = labelled.column("label").to_numpy().astype(float), labelled.column("example").to_numpy()
    toxic, clean = float(labels_of.sum()), float((1 - labels_of).sum())
    uneven = F.pow(F.col("toxic") * clean - F.col("clean") * toxic, 2) / (F.col("all") * (toxic + clean + 1 - F.col("all")))
    spread = examples.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"), F.count("*").alias("all"))
    chosen = spread.orderBy(uneven.desc(), "term").limit(TERMS).select("term").toArrow().column("term").to_numpy()
    places = np.full(BUCKETS, TERMS, np.int16)
    places[chosen] = np.arange(len(chosen))

    found = examples.select("example", F.explode("terms").alias("term")).where(F.col("term").isin(chosen.tolist())).toArrow().sort_by("example")
    bias, weights, vectors = train(labels_of, np.searchsorted(names, found.column("example").to_numpy()), places[found.column("term").to_numpy()], TERMS)
    return FactorizationMachine(places, bias, np.append(weights, 0), np.vstack([vectors, np.zeros(FACTORS)]))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``score``, from 0 to 1; null and empty texts get the score of a text without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(*part) for part in text_terms(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.empty(0), *scores]))], ["doc_id", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(score, "doc_id long, score double")
