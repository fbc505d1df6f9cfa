"""Encoding texts with a public tokenizer, each distinct word once.

Tokenizers that part text at white space and between letters and punctuation
give a piece between such places the same ids wherever it stands. Texts are cut
there, every new piece is encoded once, and texts are put together from the ids
of their pieces. Pieces are told apart by 64-bit hashes. A text with longer
runs of white space, which could join across a cut, or with the string of an
added token, such as an end mark, is encoded as a whole.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marketlens.llm.text import run_hashes, slices

#: Pieces kept per worker, some 40 MB; beyond it the cache starts anew, results stay the same.
CACHED_PIECES = 1_000_000
#: Pieces in one call of the tokenizer, whose results are much larger than the ids.
ENCODED_AT_ONCE = 2_000

_bytes = np.arange(256)
_BREAK = np.isin(_bytes, [0x20, 0x0A])
_SPACE = np.isin(_bytes, [0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)])
_LETTER = ((_bytes | 0x20) >= 0x61) & ((_bytes | 0x20) <= 0x7A) & (_bytes < 0x80)
_MARK = (_bytes > 0x20) & (_bytes < 0x7F) & ~_LETTER & ~((_bytes >= 0x30) & (_bytes <= 0x39)) & (_bytes != 0x27)
#: First two bytes of the white space characters beyond ASCII (and of a few others).
_WIDE_SPACE = {0xC2: (0x85, 0xA0), 0xE1: (0x9A,), 0xE2: (0x80, 0x81), 0xE3: (0x80,)}


def _joined_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, whether a run of white space may reach over a cut and matter there."""
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    space = _SPACE[padded]
    before = np.zeros(len(data), bool)
    before[1:] = space[: len(data) - 1] | (data[:-1] >= 0x80)
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    at = np.flatnonzero(space[: len(data)])
    last = np.zeros(len(data) + 1, bool)
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    follow, after = padded[at + 1], padded[at + 2]
    wide = np.zeros(len(at), bool)
    for first, seconds in _WIDE_SPACE.items():
        wide |= (follow == first) & np.isin(after, seconds)
    bad = at[((space[at + 1] & before[at]) | wide) & ~last[at] | (last[at] & before[at] & (space[at - 1] | (padded[at - 1] >= 0x80)))]
    out = np.zeros(len(offsets) - 1, bool)
    out[np.searchsorted(offsets, bad, "right") - 1] = True
    return out


class PieceTokenizer:
    """Same ids as the tokenizer's own ``encode_batch(texts, add_special_tokens=False)``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Pieces in the order of their hashes, with the place of their ids in ``flat``.
        self.pieces, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.flat = np.empty(0, np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: np.ndarray, at: np.ndarray, texts: list[str]) -> None:
        """Add new pieces, which belong before the known ones at ``at``."""
        sizes, flat = [], [self.flat]
        for k in range(0, len(texts), ENCODED_AT_ONCE):
            ids = self._encode(texts[k : k + ENCODED_AT_ONCE])
            sizes += map(len, ids)
            flat.append(np.fromiter(itertools.chain.from_iterable(ids), np.int32))
        ends = len(self.flat) + np.cumsum(sizes)
        self.pieces, self.sizes = np.insert(self.pieces, at, pieces), np.insert(self.sizes, at, sizes)
        self.starts, self.flat = np.insert(self.starts, at, ends - sizes), np.concatenate(flat)

    def _holds_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text, whether the string of an added token is in it."""
        out = np.zeros(len(offsets) - 1, bool)
        if self.added:
            at = [match.start() for match in re.finditer(b"|".join(self.added), data.tobytes())]
            out[np.searchsorted(offsets, at, "right") - 1] = True
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text of a UTF-8 buffer."""
        if not len(data):
            return [np.empty(0, np.int32)] * (len(offsets) - 1)
        if len(self.pieces) > CACHED_PIECES:
            self._forget()
        cut = _BREAK[data]
        cut[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        pieces, first, inverse = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        found = np.searchsorted(self.pieces, pieces)
        new = np.ones(len(pieces), bool)
        inside = found < len(self.pieces)
        new[inside] = self.pieces[found[inside]] != pieces[inside]
        if new.any():
            raw, at = data.tobytes(), first[new]
            self._learn(pieces[new], found[new], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        found = (found + np.cumsum(new) - new)[inverse]  # new pieces moved the later ones on
        sizes = self.sizes[found]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(self.starts[found] - total[:-1], sizes) + np.arange(total[-1])]
        bounds = total[np.searchsorted(starts, offsets)]
        out = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        odd = np.flatnonzero(_joined_spaces(data, offsets) | self._holds_added(data, offsets)).tolist()
        for i, whole in zip(odd, self._encode([data[offsets[i] : offsets[i + 1]].tobytes().decode() for i in odd])):
            out[i] = np.array(whole, np.int32)
        return out


@functools.cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """This process's tokenizer, which a Python worker keeps from task to task, with the pieces it knows."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return PieceTokenizer(path)


def encoded_texts(tokenizer: PieceTokenizer, column: pa.Array, end_id: int) -> Iterator[np.ndarray]:
    """Per text its ids and ``end_id``; null reads as empty."""
    for _, data, offsets in slices(column):
        for ids in tokenizer.encode(data, offsets):
            yield np.append(ids, np.int32(end_id))
