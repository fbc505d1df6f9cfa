"""Token ids in files coded with a range asymmetric numeral system (rANS).

One table of symbol frequencies, counted over the whole corpus, serves all
files. A file is a row of blocks of whole documents. A block's ids are dealt
over interleaved lanes, each with a state of its own, that share one stream of
32-bit words. Every block is a checkpoint: its place, first token, documents and
checksum are in the index, so blocks are decoded in parallel and alone.

File layout, all little-endian: the blocks, one after another; each has the
lanes' final states (uint64) and the words (uint32) in the order of decoding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from marketlens.llm.storage import new_file, read_range
from marketlens.llm.tokens import encoded_texts, piece_tokenizer
from marketlens.session import cut_lineage, new_work_dir

SCALE, LOW = 20, 1 << 31
LANES, BLOCK_TOKENS = 1024, 1 << 18
U64 = np.uint64


class Frequencies:
    """Symbol shares that add up to ``2 ** SCALE``; every id of the vocabulary has one at least."""

    def __init__(self, counts: np.ndarray):
        room = (1 << SCALE) - len(counts)
        share = np.floor(counts / max(1, counts.sum()) * room).astype(np.int64) + 1
        share[int(np.argmax(share))] += (1 << SCALE) - int(share.sum())
        self.share, self.first = share.astype(U64), (np.cumsum(share) - share).astype(U64)

    def symbols(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.share), dtype=np.int32), self.share.astype(np.int64))


def encode_block(ids: np.ndarray, table: Frequencies) -> bytes:
    state, words = np.full(LANES, LOW, U64), []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES) if len(ids) else ():
        part = ids[at : at + LANES]
        x, share = state[: len(part)], table.share[part]
        full = x >= share * U64((LOW >> SCALE) << 32)
        words.append((x[full] & U64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> U64(32), x)
        state[: len(part)] = ((x // share) << U64(SCALE)) + x % share + table.first[part]
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, count: int, table: Frequencies, symbols: np.ndarray) -> np.ndarray:
    state, words = np.frombuffer(data, "<u8", LANES).copy(), np.frombuffer(data, "<u4", offset=8 * LANES)
    out, read = np.empty(count, np.int32), 0
    for at in range(0, count, LANES):
        x = state[: min(LANES, count - at)]
        slot = x & U64((1 << SCALE) - 1)
        found = symbols[slot.astype(np.int64)]
        out[at : at + LANES] = found
        x = table.share[found] * (x >> U64(SCALE)) + slot - table.first[found]
        short = np.flatnonzero(x < LOW)
        x[short] = (x[short] << U64(32)) | words[read : read + len(short)]
        read += len(short)
        state[: len(x)] = x
    return out


def _counts(rows: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs. Tasks return one array each, which are added up in parts of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for k in range(0, len(batch), 500):
                total += np.bincount(np.frombuffer(b"".join(batch.column(0)[k : k + 500].to_pylist()), _stored(vocabulary)), minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "count"])

    out = np.zeros(vocabulary, np.int64)
    for row in rows.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).toLocalIterator():
        out[row.id] = row["count"]
    return out


def _stored(vocabulary: int) -> str:
    """The smallest type for ids between the steps."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, Frequencies]:
    """Encode all texts, in ascending order of ids, into files in ``folder``.

    Returns the index, one row per block, and the frequency table. Null texts
    are empty; each document ends with ``end_id``.
    """
    work = new_work_dir(docs.sparkSession, "tokens")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_file)
        for batch in batches:
            packed, sizes = [], []
            for ids in encoded_texts(tokenizer, batch.column(1), end_id):
                packed.append(ids.astype(stored).tobytes())
                sizes.append(len(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "size", "ids"])

    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    stored = _stored(vocabulary)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # Finding the ranges reads the rows once more, so texts are encoded only after it.
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Range partitions are kept apart by their number: a file never holds rows of two.
    rows = cut_lineage(ordered.mapInArrow(encode, "doc_id long, size long, ids binary").withColumn("part", F.spark_partition_id()), f"{work}/encoded")
    table = Frequencies(_counts(rows, vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        file, part, place, index, docs_, sizes, ids = None, None, 0, [], [], [], []

        def flush() -> None:
            nonlocal place
            if docs_:
                data = encode_block(np.concatenate(ids), shared.value)
                file.write(data)
                index.append((address, part, place, len(data), zlib.crc32(data), docs_[0], list(docs_), list(sizes), sum(sizes)))
                place += len(data)
                for x in (docs_, sizes, ids):
                    x.clear()

        for batch in batches:
            for doc, size, packed, own in zip(*(c.to_pylist() for c in batch.columns)):
                if own != part or file is None:
                    flush()
                    if file:
                        file.close()
                    store, path, address = new_file(folder, ".rans")
                    file, part, place = store.open_output_stream(path), own, 0
                docs_.append(doc)
                sizes.append(size)
                ids.append(np.frombuffer(packed, stored))
                if sum(sizes) >= BLOCK_TOKENS:
                    flush()
        flush()
        if file:
            file.close()
        names = ["file", "part", "place", "bytes", "crc32", "first_id", "docs", "sizes", "tokens"]
        if index:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in index], schema=pa.schema(
                [("file", pa.string()), ("part", pa.int32()), ("place", pa.int64()), ("bytes", pa.int64()), ("crc32", pa.int64()), ("first_id", pa.int64()),
                 ("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("tokens", pa.int64())]))

    index = cut_lineage(rows.mapInArrow(write, "file string, part int, place long, bytes long, crc32 long, first_id long, docs array<long>, sizes array<long>, tokens long"), f"{work}/index")
    return index, table


def read_token_files(index: DataFrame, table: Frequencies) -> DataFrame:
    """Decode all blocks: per document ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    shared = index.sparkSession.sparkContext.broadcast(table)
    # Few rows: one per block, ordered by ranges that don't overlap. The totals of files come first.
    order = Window.orderBy("part", F.asc_nulls_first("first_id"), "file")
    files = index.groupBy("part", "file").agg(F.sum("tokens").alias("all"), F.min(F.coalesce("first_id", F.lit(-(1 << 63)))).alias("first_id"))
    files = files.select("file", (F.sum("all").over(order) - F.col("all")).alias("before"))
    within = Window.partitionBy("file").orderBy("place")
    blocks = index.join(files, "file").select("file", "place", "bytes", "crc32", "docs", "sizes", (F.col("before") + F.sum("tokens").over(within) - F.col("tokens")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = shared.value.symbols()
        for batch in batches:
            for file, place, size, crc, docs, sizes, start in zip(*(c.to_pylist() for c in batch.columns)):
                data = read_range(file, place, size)
                if zlib.crc32(data) != crc:
                    raise ValueError(f"damaged block at {place} of {file}")
                ends = np.cumsum(sizes)
                ids = decode_block(data, int(ends[-1]), shared.value, symbols).astype("<u4")
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(start + ends - sizes, pa.int64()), pa.array(sizes, pa.int64()),
                                                  pa.array([zlib.crc32(ids[b - n : b].tobytes()) for n, b in zip(sizes, ends.tolist())], pa.int64())],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = index.sparkSession.sparkContext.defaultParallelism * 4
    return blocks.repartition(tasks, "file", "place").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
