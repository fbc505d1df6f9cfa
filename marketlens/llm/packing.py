"""Packing token sequences of fixed length with as little padding as possible.

Linear grouping. Pieces of more than an eighth of a sequence are ranked by
length and dealt into groups of equal size; each counts as long as its group's
longest. Few sizes are left, so the ways to combine them can be optimised once
for the whole corpus. The actual pieces then take their group's places, and
short pieces go best-fit into the room that remains.

Both plans work on counts per length, whose number the sequence length bounds.
Pieces are assigned from their ranks, without gathering them anywhere.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from marketlens.llm.tokens import encoded_texts, piece_tokenizer
from marketlens.session import cut_lineage, new_work_dir

GROUPS = 128


def _numbered(by: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds the task's number and each row's place among the task's rows with the same ``by``."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            before = batch[by].map(lambda x: seen.get(x, 0)).astype("int64")
            batch = batch.assign(task=np.int32(task), at=before + batch.groupby(by).cumcount())
            for value, count in batch[by].value_counts().items():
                seen[value] = seen.get(value, 0) + count
            yield batch

    return number


def _pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """One numbered row per piece; longer documents are cut so that only their first piece may be short."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        tokenizer = piece_tokenizer(tokenizer_file)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoded_texts(tokenizer, batch.column(1), end_id)):
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].astype("<u4").tobytes())))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"piece": "int32"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Both steps share one Python worker, which halves the memory that a task holds.
        for pieces in _numbered("length")(cut(batches)):
            yield pa.RecordBatch.from_pandas(pieces, preserve_index=False)

    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, at long")


def _ranked(numbered: DataFrame, by: str, path: str) -> DataFrame:
    """Turn the places within tasks into ``rank``: a number from 0 among all rows with the same ``by``.

    Only the tasks' totals are summed up, so a value that most rows share isn't
    sorted in one place.
    """
    rows = cut_lineage(numbered, path)
    totals = rows.groupBy(by, "task").agg(F.count("*").alias("rows")).withColumn(
        "before", F.sum("rows").over(Window.partitionBy(by).orderBy("task")) - F.col("rows")).drop("rows")
    return rows.join(totals, [by, "task"]).withColumn("rank", F.col("at") + F.col("before")).drop("task", "at", "before")


def _fullest(room: int, sizes: list[int], left: list[int]) -> dict[int, int]:
    """How many of each remaining size fill ``room`` best, longer pieces first."""
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    by, copies = np.zeros(room + 1, np.int32), np.zeros(room + 1, np.int32)
    for g, size in enumerate(sizes):
        if not left[g] or size > room:
            continue
        before = reached.copy()
        for k in range(1, min(left[g], room // size) + 1):
            new = np.flatnonzero(before[: room + 1 - k * size]) + k * size
            new = new[~reached[new]]
            reached[new], by[new], copies[new] = True, g, k
        if reached[room]:
            break
    at, used = int(np.flatnonzero(reached)[-1]), {}
    while at:
        used[int(by[at])] = int(copies[at])
        at -= int(copies[at]) * sizes[by[at]]
    return used


def plan_groups(sizes: list[int], counts: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """Places for all pieces of few sizes: (group, first rank, pieces per sequence, first sequence), and the number of sequences.

    The longest remaining size opens a sequence, the others fill it as well as
    they can, and the combination is repeated for as long as pieces last.
    """
    left, places, sequences = list(counts), [], 0
    for g, size in enumerate(sizes):
        while left[g]:
            left[g] -= 1
            use = _fullest(capacity - size, sizes, left)
            left[g] += 1
            use[g] = use.get(g, 0) + 1
            times = min(left[k] // n for k, n in use.items())
            for k, n in use.items():
                places.append((k, counts[k] - left[k], n, sequences))
                left[k] -= n * times
            sequences += times
    return places, sequences


def plan_short(short: dict[int, int], room: dict[int, int], capacity: int, sequences: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """Best-fit places for short pieces: (length, first rank, room, first sequence's rank in it).

    ``room`` counts the sequences by free tokens. New sequences have the room
    ``capacity`` and are numbered on from ``sequences``, returned in the end.
    """
    free = {r: [(r, 0, n)] for r, n in room.items() if r and n}
    opened, places = 0, []
    for length in sorted(short, reverse=True):
        rank, left = 0, short[length]
        while left:
            fits = [r for r in free if r >= length]
            if not fits:
                new = -(-left // (capacity // length))
                free[capacity] = [(capacity, opened, new)]
                opened += new
                continue
            best = min(fits)
            origin, first, count = free[best].pop()
            if not free[best]:
                del free[best]
            take = min(count, left)
            places.append((length, rank, origin, first))
            if take < count:
                free.setdefault(best, []).append((origin, first + take, count - take))
            if best > length:
                free.setdefault(best - length, []).append((origin, first, take))
            rank, left = rank + take, left - take
    return places, sequences + opened


def _places(rows: list[tuple[int, int, int, int]]) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]:
    """A lookup of the place that holds a key's rank."""
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    keys = table[:, 0] * (1 << 48) + table[:, 1]

    def find(key: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
        found = table[np.searchsorted(keys, key.astype(np.int64) * (1 << 48) + rank, "right") - 1]
        return rank - found[:, 1], found[:, 2], found[:, 3]

    return find


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's tokens, and ``end_id``, into sequences of at most ``capacity`` tokens.

    Per piece: ``doc_id``, ``piece`` from 0, ``start`` within its document,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence,
    which has no gaps. Only documents longer than a sequence are cut. Null text
    counts as empty and still gets its end id. Repeated rows are packed as often
    as they occur; an empty table gives no rows.
    """
    work = new_work_dir(docs.sparkSession, "packing")
    pieces = _ranked(_pieces(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")), tokenizer_file, end_id, capacity), "length", f"{work}/pieces")
    counts = {r.length: r.rows for r in pieces.groupBy("length").agg(F.count("*").alias("rows")).collect()}  # at most one row per length
    short_limit = capacity // 8
    long_lengths = sorted((x for x in counts if x > short_limit), reverse=True)
    above = dict(zip(long_lengths, itertools.accumulate([0, *(counts[x] for x in long_lengths)])))
    total = sum(counts[x] for x in long_lengths)
    bounds = sorted({total * g // GROUPS for g in range(GROUPS + 1)}) if total else [0]
    firsts = [above[x] for x in long_lengths]
    sizes = [long_lengths[int(np.searchsorted(firsts, b, "right")) - 1] for b in bounds[:-1]]
    places, sequences = plan_groups(sizes, [b - a for a, b in zip(bounds, bounds[1:])], capacity)

    def seat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, edges = _places(places), np.array(bounds)
        for batch in batches:
            rank = (batch["rank"] + batch["length"].map(above)).to_numpy(np.int64)
            group = np.searchsorted(edges, rank, "right") - 1
            at, per, first = find(group, rank - edges[group])
            yield batch.drop(columns="rank").assign(sequence_id=first + at // per)

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    order = ["doc_id", "piece", "start", "length", "ids_crc32"]
    seated = cut_lineage(pieces.where(F.col("length") > short_limit).select(*order, "rank").mapInPandas(seat, f"{columns}, sequence_id long"), f"{work}/long")
    rooms = seated.groupBy("sequence_id").agg((capacity - F.sum("length")).alias("room")).where("room > 0")
    rooms = _ranked(rooms.mapInPandas(_numbered("room"), "sequence_id long, room long, task int, at long"), "room", f"{work}/rooms")
    room = {r.room: r.rows for r in rooms.groupBy("room").agg(F.count("*").alias("rows")).collect()}
    short_places, _ = plan_short({x: n for x, n in counts.items() if x <= short_limit}, room, capacity, sequences)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = _places(short_places)
        for batch in batches:
            at, origin, first = find(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield batch.drop(columns="rank").assign(room=origin, place=first + at)

    fitted = pieces.where(F.col("length") <= short_limit).select(*order, "rank").mapInPandas(fit, f"{columns}, room long, place long")
    fitted = fitted.join(rooms.withColumnRenamed("rank", "place"), ["room", "place"], "left").select(
        *order, F.coalesce("sequence_id", F.col("place") + sequences).alias("sequence_id"))
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece", "start", F.monotonically_increasing_id())
    packed = seated.unionByName(fitted)
    return packed.withColumn("offset", F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
