"""Binary fuse filters: static approximate membership of 64-bit keys at about 9 bits a key.

Each key has one slot in each of three consecutive segments; the exclusive or of
the three slots equals the key's fingerprint. A key that was not put in passes
with a chance of 1 in 256. (Graf and Lemire, "Binary Fuse Filters", 2022.)
"""

from __future__ import annotations

import math
import struct

import numpy as np

from realtyflow.llm.words import mix

_HEADER = struct.Struct("<QII")


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots (as rows) and the fingerprint of each key."""
    h = mix(keys + np.uint64(seed))
    inside = np.uint64(length - 1)
    base = ((h >> np.uint64(32)) * np.uint64(length * segments)) >> np.uint64(32)
    other = mix(h)
    slots = np.stack([base, (base + np.uint64(length)) ^ (other & inside), (base + np.uint64(2 * length)) ^ ((other >> np.uint64(20)) & inside)])
    return slots.astype(np.int64), (other >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of 64-bit keys (repeats are ignored)."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    length = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(wanted / length) - 2)
    for seed in range(1, 1000):
        slots, prints = _slots(keys, seed, length, segments)
        order = _peel(slots, length * (segments + 2))
        if order is not None:
            table = np.zeros(length * (segments + 2), dtype=np.uint8)
            for key, slot in reversed(order):
                # Slots set in one round belong to no other key of that round.
                table[slot] = 0
                table[slot] = prints[key] ^ table[slots[0, key]] ^ table[slots[1, key]] ^ table[slots[2, key]]
            return _HEADER.pack(seed, length, segments) + table.tobytes()
    raise RuntimeError("no seed gives a filter for these keys")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slot that only this key still uses), or None if some keys can't be freed."""
    left = slots.shape[1]
    uses = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, dtype=np.int64)
    for row in slots:
        np.bitwise_xor.at(owner, row, np.arange(left))
    order, touched = [], np.flatnonzero(uses == 1)
    while len(touched):
        single = touched[uses[touched] == 1]
        key, at = np.unique(owner[single], return_index=True)
        if not len(key):
            break
        order.append((key, single[at]))
        left -= len(key)
        for row in slots[:, key]:
            np.subtract.at(uses, row, 1)
            np.bitwise_xor.at(owner, row, key)
        touched = np.unique(slots[:, key])
    return order if not left else None


def contains(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter; never False for a key that is."""
    seed, length, segments = _HEADER.unpack_from(data)
    table = np.frombuffer(data, dtype=np.uint8, offset=_HEADER.size)
    slots, prints = _slots(keys, seed, length, segments)
    return table[slots[0]] ^ table[slots[1]] ^ table[slots[2]] == prints
