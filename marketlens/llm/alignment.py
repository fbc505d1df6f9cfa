"""Aligning the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. Two dictionaries lead from the byte
offset where a token ends to its place in its sequence; the offsets found in
both cut the sequences into the smallest groups that cover the same bytes. The
last tokens of a group end together: they are linked.

Of two linked tokens, the shorter one's bytes end the longer one's. So no corpus
can link more pairs of ids than the two vocabularies have bytes (some hundred
thousand), and a table of all pairs' counts may be sent to every task.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: How byte-level vocabularies of this kind part a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded at once. Neither tokenizer joins characters over the single spaces where texts are cut.
BLOCK = 1 << 14
_CUT = re.compile(r"(?<=\S)(?= \S)")


def common_ends(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each sequence lie before each offset where both have an end."""
    a_places, b_places = (dict(zip(ends, range(1, len(ends) + 1))) for ends in (a_ends, b_ends))
    both = sorted(a_places.keys() & b_places.keys())
    return tuple(np.fromiter(map(places.__getitem__, both), np.int64, len(both)) for places in (a_places, b_places))


class TokenAligner:
    """Aligns a byte-level tokenizer (A) with a piece tokenizer that puts a space before each text (B)."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken

        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_lengths[list(ranks.values())] = list(map(len, ranks))
        names = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_lengths = np.array([1 if self.b.is_byte(k) else len(name.replace("\u2581", " ").encode()) for k, name in enumerate(names)])
        # Each id as text, before another one of its group and at the end of its side: first A's, then B's.
        self.written = np.array([f"{k}{mark}" for size, end in ((len(self.a_lengths), "|"), (len(self.b_lengths), ";")) for k in range(size) for mark in (",", end)], object)

    def _block(self, text: str) -> tuple[int, int, str, np.ndarray] | None:
        """Numbers of tokens, groups and linked pairs of a stretch that starts with a space; None if B changes its bytes."""
        a, b = self.a.encode_to_numpy(text, disallowed_special=()).astype(np.int64), np.array(self.b.encode(text[1:]))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        if a_ends[-1] != b_ends[-1]:  # B reads U+2581, which has three bytes, as a space
            return None
        i, j = common_ends(a_ends.tolist(), b_ends.tolist())
        a_written, b_written = 2 * a, 2 * (b + len(self.a_lengths))
        a_written[i - 1] += 1
        b_written[j - 1] += 1
        # A group's A tokens come after the B tokens of earlier groups, its B tokens after all A tokens up to its own.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(np.append(0, j[:-1]), np.diff(i, prepend=0))] = a_written
        order[np.arange(len(b)) + np.repeat(i, np.diff(j, prepend=0))] = b_written
        return len(a), len(b), "".join(self.written[order].tolist()), a[i - 1] << 32 | b[j - 1]

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """Numbers of tokens, groups as text, and linked pairs of a space and the whole text."""
        text, start, blocks = f" {text}" if text else "", 0, []
        while start < len(text):
            cut = _CUT.search(text, start + BLOCK)
            end = cut.start() if cut else len(text)
            blocks.append(self._block(text[start:end]))
            start = end
        if not blocks or any(block is None for block in blocks):
            return 0, 0, "", np.empty(0, np.int64)
        a, b, groups, pairs = zip(*blocks)
        return sum(a), sum(b), "".join(groups)[:-1], np.concatenate(pairs)


@functools.cache
def token_aligner(ranks_path: str, pieces_path: str) -> TokenAligner:
    """This process's aligner, which a Python worker keeps from task to task."""
    return TokenAligner(ranks_path, pieces_path)


def _lists(lengths: list[int], values: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int64()), pa.array(values)).cast(pa.list_(pa.int64()))


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_a``, ``n_b``, ``groups`` and ``pairs``.

    A group is written as the ids of both sides, ``a1,a2|b1``, and groups are
    joined by ``;``. ``pairs`` holds one number per link, the A id in its upper
    and the B id in its lower 32 bits.
    Null and empty texts, and those whose bytes a tokenizer changes, have no
    tokens. Strings of special tokens are ordinary text. Repeated rows and null
    ids are kept as they are, and other columns have no effect.

    ``ranks_path`` is a byte-level vocabulary as ranks, ``pieces_path`` a
    sentence-piece model.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(ranks_path, pieces_path)
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                a, b, groups, pairs = zip(*map(aligner.align, part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(groups, pa.string()), _lists(list(map(len, pairs)), np.concatenate(pairs))],
                    ["doc_id", "n_a", "n_b", "groups", "pairs"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(align, "doc_id long, n_a long, n_b long, groups string, pairs array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per linked pair of ids: ``pair``, its ``links`` in the whole corpus, and whether no other pair of its B id has more (``best``)."""
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("links"))
    most = counts.groupBy(b_id.alias("b")).agg(F.max("links").alias("most"))
    return counts.join(most, b_id == F.col("b")).select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without ``pairs``, but with ``n_links``, ``n_best`` and ``count_sum`` of each row's links.

    ``counts`` comes from :func:`link_counts`; the vocabularies bound its size.
    """
    table = counts.toArrow().sort_by("pair")
    known = aligned.sparkSession.sparkContext.broadcast(tuple(
        table.column(name).to_numpy() for name in ("pair", "links", "best")))
    kept = [field for field in aligned.schema.fields if field.name != "pairs"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = known.value
        for batch in batches:
            lists = batch.column(len(kept))
            ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            found = np.searchsorted(pairs, lists.flatten().to_numpy(zero_copy_only=False))
            totals = [np.concatenate([[0], np.cumsum(x[found], dtype=np.int64)]) for x in (best, links)] if len(found) else [np.zeros(1, np.int64)] * 2
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(np.diff(ends)), *(pa.array(total[ends[1:]] - total[ends[:-1]]) for total in totals)],
                [*(field.name for field in kept), "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return aligned.select(*[field.name for field in kept], "pairs").mapInArrow(rate, f"{schema}, n_links long, n_best long, count_sum long")
