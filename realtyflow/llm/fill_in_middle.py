"""Fill-in-middle training documents: a text is cut in three and its middle moved to the end.

A document is a list of pieces, each a range of an immutable buffer: the text
itself or the sentinels. Cutting splits a piece, arranging permutes the parts,
and the inverse permutation restores the text. No step copies text; hashes and
outputs read the pieces one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Part numbers of prefix, middle and suffix in the order in which each form has them.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"
# Bytes of text that a task turns into one batch of results, unless one text is longer.
BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class Piece:
    """Bytes start to end of a buffer."""

    buffer: memoryview
    start: int
    end: int

    def data(self) -> memoryview:
        return self.buffer[self.start:self.end]


Pieces = list[Piece]


@dataclass(frozen=True)
class Layout:
    """How documents are rearranged.

    prefix, middle, suffix: the sentinel before each part. Texts that contain
    one stay plain. So that outputs can be taken apart again, no sentinel may
    have the first character of any of them further on. seed: changes all draws.
    percent: share of texts that are rearranged; spm_percent: share of those
    that start with the suffix.
    """

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"
    seed: int = 7
    percent: int = 100
    spm_percent: int = 50

    def __post_init__(self) -> None:
        marks = (self.prefix, self.middle, self.suffix)
        if not all(marks) or len(set(marks)) < 3 or any(m[0] in other[1:] for m in marks for other in marks):
            raise ValueError("sentinels must differ, and their first characters must not recur in them")

    def sentinels(self) -> tuple[bytes, bytes, bytes]:
        """In the order of the part numbers."""
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()


def whole(data: bytes) -> Pieces:
    return [Piece(memoryview(data), 0, len(data))]


def size(pieces: Iterable[Piece]) -> int:
    return sum(p.end - p.start for p in pieces)


def split(pieces: Pieces, at: int) -> tuple[Pieces, Pieces]:
    """The pieces before and after that many bytes."""
    left: Pieces = []
    for i, p in enumerate(pieces):
        if at < p.end - p.start:
            return left + [Piece(p.buffer, p.start, p.start + at)], [Piece(p.buffer, p.start + at, p.end), *pieces[i + 1:]]
        left.append(p)
        at -= p.end - p.start
    return left, []


def arrange(parts: list[Pieces], form: str, sentinels: tuple[bytes, bytes, bytes]) -> Pieces:
    """The parts in the order of the form, each after its sentinel."""
    return [piece for k in ORDERS[form] for piece in whole(sentinels[k]) + parts[k]]


def restore(output: bytes, form: str, sentinels: tuple[bytes, bytes, bytes]) -> Pieces:
    """The text that was rearranged, as pieces of the output."""
    if form == PLAIN:
        return whole(output)
    parts: list[Pieces] = [[], [], []]
    rest, at = whole(output), 0
    order = ORDERS[form]
    for k, following in zip(order, (*order[1:], None)):
        _, rest = split(rest, len(sentinels[k]))
        at += len(sentinels[k])
        to = len(output) if following is None else output.index(sentinels[following], at)
        parts[k], rest = split(rest, to - at)
        at = to
    return parts[0] + parts[1] + parts[2]


def sha256(pieces: Iterable[Piece]) -> str:
    digest = hashlib.sha256()
    for p in pieces:
        digest.update(p.data())
    return digest.hexdigest()


def characters(pieces: Iterable[Piece]) -> int:
    """Code points: all bytes but those that continue one."""
    return sum(int(np.count_nonzero(np.frombuffer(p.data(), np.int8) >= -64)) for p in pieces)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on seed and document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[4 * i:4 * i + 4], "big") for i in range(4)]


def rearranged(text: bytes, doc_id: int | None, layout: Layout) -> tuple[int, str, list[Pieces], Pieces]:
    """(lines, form, parts, output) of one text; a plain one has no parts."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    ends = np.concatenate([[0], breaks, [len(text)] if text and not text.endswith(b"\n") else []]).astype(np.int64)
    n = len(ends) - 1
    first, second, chance, kind = draws(layout.seed, doc_id)
    sentinels = layout.sentinels()
    if not text or any(s in text for s in sentinels) or chance % 100 >= layout.percent:
        return n, PLAIN, [], whole(text)
    a, b = sorted((int(ends[first % (n + 1)]), int(ends[second % (n + 1)])))
    prefix, rest = split(whole(text), a)
    middle, suffix = split(rest, b - a)
    form = "spm" if kind % 100 < layout.spm_percent else "psm"
    return n, form, [prefix, middle, suffix], arrange([prefix, middle, suffix], form, sentinels)


def _bounded(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about BATCH_BYTES of that text column."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
        group = np.cumsum(lengths) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def rearrange_documents(docs: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output, output_sha256) for every row of docs (doc_id, text, ...).

    n: lines of the text, the last one with or without a line break; cuts fall
    between lines. form: psm, spm or plain (not rearranged, output is the text).
    The characters of prefix and middle are null for plain rows.

    A null text is empty, and an empty one is plain. Rows that repeat a doc_id, and those
    without one, are cut by the same draws. Other columns are ignored; an empty
    table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _bounded(batches, 1):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n, form, parts, output = rearranged(text or b"", doc_id, layout)
                chars = [characters(p) for p in parts[:2]] or [None, None]
                rows.append((doc_id, n, form, *chars, b"".join(p.data() for p in output), sha256(output)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string")
            .withColumn("output", F.col("output").cast("string")))


def restore_documents(outputs: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """outputs (output, form, ...) with the text each was made from and its hash, text_sha256.

    A null output gives an empty text. Columns named text or text_sha256 are replaced.
    """
    rest = [c for c in outputs.columns if c not in ("text", "text_sha256")]
    source = outputs.select(*rest, F.col("output").cast("binary").alias("text"), F.lit("").alias("text_sha256"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _bounded(batches, len(rest)):
            found = [restore(o or b"", f, layout.sentinels()) for o, f in zip(batch.column(len(rest)).to_pylist(), batch.column(rest.index("form")).to_pylist())]
            texts = pa.array([b"".join(p.data() for p in pieces) for pieces in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], texts, pa.array(map(sha256, found), pa.string())], batch.schema.names)

    return source.mapInArrow(run, source.schema).withColumn("text", F.col("text").cast("string"))


def fill_in_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form, cuts and hashes of every rearranged document, and of the text rebuilt from it."""
    done = restore_documents(rearrange_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.col("text_sha256").alias("restored_sha256"))
