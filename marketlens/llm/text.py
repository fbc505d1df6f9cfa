"""Vectorized reading of words from Arrow text columns.

A batch's texts are handled as one UTF-8 byte buffer: a table tells which
bytes belong to words, and running sums give every word a 64-bit hash without
making Python strings. Slices of a few megabytes bound the memory; only a
single text larger than a slice is handled alone, and whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1

_bytes = np.arange(256, dtype=np.uint8)
#: A-Z to a-z; all other bytes stay.
LOWER = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint8)
#: Words parted by ASCII white space only.
SPACED = ~np.isin(_bytes, [0x20, *range(0x09, 0x0E)])
#: Words of ASCII letters, digits and all characters beyond ASCII.
ALNUM = ((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x41) & (_bytes <= 0x5A)) | ((_bytes >= 0x61) & (_bytes <= 0x7A)) | (_bytes >= 0x80)
#: Everything but the line feed.
LINES = _bytes != 0x0A
_BYTE_VALUES = np.random.default_rng(20240917).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_BASE, SLICE_BYTES + 1), _powers(pow(_BASE, -1, 1 << 64), SLICE_BYTES + 1)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets within them) for runs of whole texts of about a slice each."""
    data, offsets = utf8(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside`` bytes, and each text's first run (texts end runs)."""
    member = inside[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = member[:-1], member[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run."""
    powers, inverse = _POWERS if len(data) <= SLICE_BYTES else (_powers(_BASE, len(data) + 1), _powers(pow(_BASE, -1, 1 << 64), len(data) + 1))
    total = np.zeros(len(data) + 1, U64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(U64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and each text's first word."""
    data = LOWER[data]
    starts, ends, first = runs(data, offsets, inside)
    return run_hashes(data, starts, ends), first


def joined_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive words, in order."""
    count = max(0, len(words) - length + 1)
    out = np.full(count, length, U64)
    for k in range(length):
        out = mix(out * U64(3) + words[k : k + count])
    return out


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles of ``length`` words.

    A text with fewer words has its whole word sequence as one shingle; one
    without words (or null) has an empty set.
    """
    for _, data, offsets in slices(column):
        words, first = word_hashes(data, offsets, SPACED)
        joined = joined_hashes(words, length)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= length:
                yield np.unique(joined[a : b - length + 1])
            else:
                yield joined_hashes(words[a:b], b - a) if b > a else np.empty(0, U64)
