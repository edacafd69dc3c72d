"""N-grams that occur in more than one document, found without shuffling each n-gram as a row.

The range of 64-bit n-gram hashes is cut into fragments. Every task packs its
n-grams by fragment into a few binary blocks; one task per fragment then sorts
whole arrays. N-grams that a fixed share of all documents contains would make
some fragments much larger than others, so they are found first. As documents
have a bounded average length, their number is bounded too, whatever the size of
the corpus: at most average length / share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.llm import words

# N-grams in at least this share of the documents count as frequent.
FREQUENT_SHARE = 1 / 2000
# Most n-grams called frequent; with very long texts, these are the most common ones.
MAX_FREQUENT = 1 << 20

Grams = Callable[[words.Words], tuple[np.ndarray, np.ndarray]]


def distinct_per_text(grams: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's n-grams and drop repeats; returns them with the new offsets."""
    if not len(grams):
        return grams, at
    grams = grams.copy()
    for i in np.flatnonzero(np.diff(at) > 1):
        grams[at[i]:at[i + 1]].sort()
    keep = np.ones(len(grams), dtype=bool)
    keep[1:] = grams[1:] != grams[:-1]
    keep[at[:-1][np.diff(at) > 0]] = True
    return grams[keep], np.concatenate([[0], np.cumsum(keep)])[at]


def frequent_grams(docs: DataFrame, grams: Grams, lower: bool, share: float = FREQUENT_SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and document counts of the n-grams that at least a share of all texts contain.

    A task reports only n-grams that several texts of a batch share, so counts
    near the threshold may come out low; callers must give the same results
    whichever n-grams are called frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.gathered(batches):
            h = np.concatenate([np.zeros(0, np.uint64), *(distinct_per_text(*grams(s))[0] for s in words.slices(batch.column(0), lower))])
            h.sort()
            least = max(2, int(batch.num_rows * share / 4))
            # Sorted, an n-gram of that many texts equals the one that many places further on.
            starts = h[:max(0, len(h) - least + 1)]
            shared, n = np.unique(starts[starts == h[least - 1:]], return_counts=True)
            yield pa.record_batch({"gram": shared.view(np.int64), "texts": n.astype(np.int64) + least - 1})

    total = docs.count()
    rows = (docs.select("text").mapInArrow(count, "gram long, texts long")
            .groupBy("gram").agg(F.sum("texts").alias("texts"))
            .filter(F.col("texts") >= max(3, total * share)).orderBy(F.desc("texts"), "gram").limit(MAX_FREQUENT).toArrow())
    h = rows["gram"].to_numpy().view(np.uint64)
    order = np.argsort(h)
    return h[order], rows["texts"].to_numpy()[order]


def is_frequent(frequent: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each n-gram is among the sorted frequent ones, and its index there."""
    if not len(frequent):
        return np.zeros(len(grams), dtype=bool), np.zeros(len(grams), dtype=np.int64)
    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
    return frequent[at] == grams, at


def planes(values: np.ndarray) -> bytes:
    """64-bit values with equal bytes put side by side, which the shuffle's compression shrinks well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def pack(grams: np.ndarray, payloads: dict[str, np.ndarray], fragments: int) -> pa.RecordBatch:
    """One row per fragment: its n-grams in sorted order as differences, and their payloads."""
    order = np.argsort(grams)
    h = grams[order]
    fragment = ((h >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
    cuts = np.searchsorted(fragment, np.arange(fragments + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    values = {name: v[order] for name, v in payloads.items()}
    return pa.record_batch({
        "fragment": pa.array(full.astype(np.int32)),
        "grams": pa.array([planes(np.diff(h[cuts[i]:cuts[i + 1]], prepend=np.uint64(0))) for i in full], pa.binary()),
        **{name: pa.array([planes(v[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()) for name, v in values.items()},
    })


def unpack(table: pa.Table, *payloads: str) -> list[np.ndarray]:
    """The n-grams and payloads of all blocks of a fragment, sorted by n-gram."""
    none = np.zeros(0, np.uint64)
    grams = np.concatenate([none, *(np.cumsum(unplanes(b.as_py()), dtype=np.uint64) for b in table["grams"])])
    order = np.argsort(grams, kind="stable")
    return [grams[order], *(np.concatenate([none, *(unplanes(b.as_py()) for b in table[p])])[order] for p in payloads)]
