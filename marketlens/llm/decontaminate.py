"""Finding benchmark passages in documents by multi-pattern search.

Every window of consecutive benchmark words is a pattern. As in Wu and
Manber's search, a table of the word pairs that patterns contain tells how far
the text can be skipped: one pair is looked up per stretch in which a pattern
would have to show, and all other positions are passed over. Where a pair is
known, its distances within the patterns give the possible beginnings, a hash
of the window's words selects the patterns, and they are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.text import ALNUM, U64, mix, slices, utf8, word_hashes

#: Benchmark characters searched for in one pass over a text. Larger benchmarks take several passes.
PASS_CHARS = 20_000_000


class _Patterns:
    """Search tables for all patterns of one length."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        self.stride = self.length - self.block + 1
        keys = self.hash(windows)
        order = np.argsort(keys, kind="stable")
        self.windows, self.items, self.keys = windows[order], items[order], keys[order]
        pairs = np.unique(np.stack([np.concatenate([self.hash(windows[:, k : k + self.block]) for k in range(self.stride)]),
                                    np.repeat(np.arange(self.stride, dtype=U64), len(windows))]), axis=1)
        self.pairs, self.distance = pairs[0], pairs[1].astype(np.int64)

    @staticmethod
    def hash(rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), rows.shape[1], U64)
        for k in range(rows.shape[1]):
            out = mix(out * U64(3) + rows[:, k])
        return out

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Beginnings of all occurrences, and the item each belongs to."""
        at = np.arange(0, len(words) - self.block + 1, self.stride)
        at, which = _matches(self.pairs, self.hash(words[at[:, None] + np.arange(self.block)]), at)
        start = np.unique(at - self.distance[which])
        start = start[(start >= 0) & (start + self.length <= len(words))]
        text = words[start[:, None] + np.arange(self.length)]
        row, which = _matches(self.keys, self.hash(text), np.arange(len(start)))
        same = (text[row] == self.windows[which]).all(axis=1)
        return start[row[same]], self.items[which[same]]


def _matches(table: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry of the sorted ``table`` equal to a key: the key's value and the entry's index."""
    low = np.searchsorted(table, keys, "left")
    count = np.searchsorted(table, keys, "right") - low
    ends = np.cumsum(count)
    return np.repeat(values, count), np.repeat(low - ends + count, count) + np.arange(int(ends[-1]) if len(ends) else 0)


def _tables(texts: list[str], window: int) -> list[_Patterns]:
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    data, offsets = utf8(pa.array(texts, pa.string()))
    for item, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        words, _ = word_hashes(data[a:b], np.array([0, b - a]), ALNUM)
        length = min(window, len(words))
        if length:
            rows = np.lib.stride_tricks.sliding_window_view(words, length)
            by_length.setdefault(length, []).append((rows, np.full(len(rows), item)))
    return [_Patterns(np.concatenate([r for r, _ in found]), np.concatenate([i for _, i in found])) for found in by_length.values()]


def _passes(benchmark: DataFrame) -> Iterator[tuple[list[str | None], list[str]]]:
    ids, texts, size = [], [], 0
    for item, text in benchmark.where("text is not null").distinct().toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size > PASS_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` of words in benchmark windows, and the ``items`` found.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A window is ``window`` consecutive words of an item; a shorter
    item is one window. Spans are ``[start, end)`` in words, merged and in
    order; items are distinct ids as sorted strings. Null texts have no words.
    An item with a null id marks spans but isn't named.
    """
    spark = docs.sparkSession
    schema = "doc_id long, text string, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    out = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                      F.array().cast("array<struct<start:long,end:long>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    for ids, texts in _passes(rows):
        tables = spark.sparkContext.broadcast((ids, _tables(texts, window)))

        def search(batches: Iterator[pa.RecordBatch], tables=tables) -> Iterator[pa.RecordBatch]:
            names, patterns = tables.value
            for batch in batches:
                counts, spans, items = [], batch.column(3).to_pylist(), batch.column(4).to_pylist()
                for row, data, offsets in slices(batch.column(1)):
                    words, first = word_hashes(data, offsets, ALNUM)
                    counts += np.diff(first).tolist()
                    opened, closed = np.zeros(len(words) + 1, np.int64), np.zeros(len(words) + 1, np.int64)
                    hit = set()
                    for p in patterns:
                        start, item = p.find(words)
                        doc = np.searchsorted(first, start, "right") - 1
                        inside = start + p.length <= first[doc + 1]  # windows don't reach into the next text
                        np.add.at(opened, start[inside], 1)
                        np.add.at(closed, start[inside] + p.length, 1)
                        hit.update(zip(doc[inside].tolist(), item[inside].tolist()))
                    for doc, item in hit:
                        if names[item] is not None:
                            items[row + doc].append(names[item])
                    for doc in {d for d, _ in hit}:
                        a, b = int(first[doc]), int(first[doc + 1])
                        covered = np.cumsum(opened[a:b]) - np.cumsum(np.concatenate([[0], closed[a + 1 : b]])) > 0  # all that opens in a text closes in it
                        for span in spans[row + doc]:
                            covered[span["start"] : span["end"]] = True
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
                        spans[row + doc] = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted(set(x)) for x in items], pa.list_(pa.string()))], ["doc_id", "text", "n_words", "spans", "items"])

        out = out.mapInArrow(search, schema)
    return out.drop("text")
