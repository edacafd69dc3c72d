"""Keep only the rows that may have a wanted id, before their texts are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids are marked in this many slots by a hash, so what is broadcast never exceeds 512 KB.
SLOTS = 1 << 22


Batches = Iterator[pa.RecordBatch]


def likely_members(docs: DataFrame, ids: DataFrame, then: Callable[[Batches], Batches] = iter, schema: str = "doc_id long, text string") -> DataFrame:
    """Rows of docs (doc_id, text) whose doc_id is in ids, and few others.

    The more ids there are, the more other rows pass: callers still join with
    the ids, this only spares the texts of most other rows the shuffle. ``then``
    turns the batches that are left into others of the given schema.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot")
    marks = np.zeros(SLOTS, dtype=bool)
    marks[ids.select(slot).distinct().toArrow()["slot"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def keep(batches: Batches) -> Batches:
        marks = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            yield batch.filter(pa.array(marks[batch.column(2).to_numpy()])).select(["doc_id", "text"])

    return docs.filter("doc_id is not null").select("doc_id", "text", slot).mapInArrow(lambda batches: then(keep(batches)), schema)
