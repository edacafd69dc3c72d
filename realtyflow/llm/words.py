"""Words of Arrow text columns as NumPy arrays: positions, 64-bit hashes, n-gram hashes.

A word is a run of bytes other than space and the control characters 9 to 13.
All of these are single UTF-8 bytes, so words are found on the encoded text
without decoding it. Work goes through the texts in slices of about a megabyte,
which bounds the memory of a task whatever its batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# Texts whose n-grams a task gathers before it passes them on.
GATHERED_TEXTS = 2_500

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Hash parameters: one random 64-bit value per byte, an odd base and its inverse modulo 2**64.
_BYTE_VALUE = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts small enough to gather the n-grams of."""
    for batch in batches:
        for at in range(0, batch.num_rows, GATHERED_TEXTS):
            yield batch.slice(at, GATHERED_TEXTS)


@dataclass
class Words:
    """Words of a slice of texts.

    first: index of the slice's first text in its batch. data: the encoded
    texts end to end. doc_at: byte offsets of the texts (one more than texts).
    start, end: byte range of each word. word_at: for each text the index of
    its first word (one more than texts).
    """

    first: int
    data: np.ndarray
    doc_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word_at: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_at)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        n = len(self.data)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _power_table(_BASE, n), out=total[1:])
        return mix((total[self.end] - total[self.start]) * _power_table(_INVERSE, n)[self.start])

    def gram_hashes(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the k-word sequences, and for each text the index of its first one."""
        h = self.hashes()
        counts = np.maximum(self.counts - k + 1, 0)
        at = np.concatenate([[0], np.cumsum(counts)])
        if len(h) < k:
            return np.zeros(0, dtype=np.uint64), at
        total = np.full(len(h) - k + 1, k, dtype=np.uint64)
        for j in range(k):
            total = total * np.uint64(_BASE) + h[j:len(h) - k + 1 + j]
        inside = np.repeat(self.word_at[:-1] - at[:-1], counts) + np.arange(at[-1])
        return mix(total[inside]), at


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The encoded texts end to end and their offsets; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    return data, offsets


def slices(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[Words]:
    """The words of a text column, about a megabyte of whole texts at a time.

    lower: fold A-Z (and no other letters) to a-z first.
    """
    if not len(column):
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        part = data[offsets[first]:offsets[last]]
        if lower:
            part = _LOWER[part]
        doc_at = offsets[first:last + 1] - offsets[first]
        word = np.concatenate([[False], _IS_WORD[part], [False]])
        cut = np.zeros(len(part) + 1, dtype=bool)
        cut[doc_at] = True
        start = np.flatnonzero(word[1:-1] & (~word[:-2] | cut[:-1]))
        end = np.flatnonzero(word[1:-1] & (~word[2:] | cut[1:])) + 1
        yield Words(first, part, doc_at, start, end, np.searchsorted(start, doc_at))
        first = last
