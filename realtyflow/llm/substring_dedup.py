"""Removal of passages that an earlier document already has.

Windows of k words that occur in several documents are found per fragment of
their hash range, by sorting. Consecutive repeated windows that run alongside the
same earlier document are merged to one row with the coordinates of both
occurrences, from which the spans are compared again before words go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.llm import repeats, words
from realtyflow.llm.marks import likely_members
from realtyflow.session import shared_dir

WINDOW_WORDS = 13
# Characters of text whose windows one fragment holds, about 24 bytes for each word, however large the corpus is.
FRAGMENT_CHARACTERS = 50_000_000

_PATHS = "doc_id long, start int, words int, source_id long, source_start int"
_COORDINATES = ("docs", "starts", "sources", "source_starts")


def _first_of_run(values: np.ndarray) -> np.ndarray:
    """For each position of a sorted array, the position where its run of equal values starts."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)[np.cumsum(new) - 1] if len(values) else np.zeros(0, dtype=np.int64)


def _earlier(grams: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorts edges by hash, document and start; tells which have the same edge in an earlier document, and where."""
    order = np.lexsort((starts, docs.view(np.int64), grams))
    grams, docs, starts = grams[order], docs[order], starts[order]
    first = _first_of_run(grams)
    return grams, docs, starts, docs != docs[first], docs[first], starts[first]


def _by_document(fragments: int, docs: np.ndarray, *rest: np.ndarray) -> pa.RecordBatch:
    """Repeated edges packed by the fragment that handles their document."""
    to = words.mix(docs) % np.uint64(fragments)
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(fragments + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    columns = {name: [repeats.planes(v[order][cuts[i]:cuts[i + 1]]) for i in full] for name, v in zip(_COORDINATES, (docs, *rest))}
    return pa.record_batch({"fragment": pa.array(full.astype(np.int32)), **{n: pa.array(v, pa.binary()) for n, v in columns.items()}})


def repeated_paths(docs: DataFrame, k: int = WINDOW_WORDS, fragment_characters: int = FRAGMENT_CHARACTERS) -> DataFrame:
    """Paths of repeated edges: where they run in a document and in the earlier one that has them.

    One row (doc_id, start, words, source_id, source_start) per path, in word
    positions. The number of fragments grows with the texts, so that none needs
    more memory on a larger corpus.
    """
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fragments = max(tasks, -(-characters // fragment_characters))

    def by_fragment(packed: DataFrame):
        """Fragments dealt in turn: hashed, several of them would meet in one task while others have none."""
        return packed.repartitionById(tasks, F.col("fragment")).groupBy("fragment")

    def edges(batches: Iterator[pa.RecordBatch], repeated: bool) -> Iterator[pa.RecordBatch]:
        """Within a slice of texts only the earliest document with an edge needs to look further."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for s in words.slices(batch.column(1)):
                grams, at = s.gram_hashes(k)
                counts = np.diff(at)
                doc = np.repeat(ids[s.first:s.first + len(counts)], counts).view(np.uint64)
                start = (np.arange(len(grams)) - np.repeat(at[:-1], counts)).astype(np.uint64)
                grams, doc, start, later, source, source_start = _earlier(grams, doc, start)
                if repeated:
                    yield _by_document(fragments, doc[later], start[later], source[later], source_start[later])
                else:
                    yield repeats.pack(grams[~later], {"docs": doc[~later], "starts": start[~later]}, fragments)

    def across(table: pa.Table) -> pa.Table:
        _, doc, start, later, source, source_start = _earlier(*repeats.unpack(table, "docs", "starts"))
        return pa.Table.from_batches([_by_document(fragments, doc[later], start[later], source[later], source_start[later])])

    def compact(table: pa.Table) -> pa.Table:
        doc, start, source, source_start = (np.concatenate([repeats.unplanes(b.as_py()) for b in table[c]]).view(np.int64) for c in _COORDINATES)
        order = np.lexsort((start, doc))
        doc, start, source, source_start = doc[order], start[order], source[order], source_start[order]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = ((doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | (source[1:] != source[:-1]) | (source_start[1:] != source_start[:-1] + 1))
        at = np.flatnonzero(new)
        length = np.diff(np.append(at, len(doc))) + k - 1
        return pa.table({"doc_id": doc[at], "start": start[at].astype(np.int32), "words": length.astype(np.int32),
                         "source_id": source[at], "source_start": source_start[at].astype(np.int32)})

    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    packed = "fragment int, " + ", ".join(f"{c} binary" for c in _COORDINATES)
    within = texts.mapInArrow(lambda batches: edges(batches, repeated=True), packed)
    between = by_fragment(texts.mapInArrow(lambda batches: edges(batches, repeated=False), "fragment int, grams binary, docs binary, starts binary")).applyInArrow(across, packed)
    return by_fragment(within.unionByName(between)).applyInArrow(compact, _PATHS)


def _kept(parts: list[bytes], spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Number of words, how many the spans cover, and the hash of the others joined by spaces."""
    keep = np.ones(len(parts), dtype=bool)
    for start, length in spans:
        keep[start:start + length] = False
    left = parts if keep.all() else [w for w, k in zip(parts, keep) if k]
    return len(parts), len(parts) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()


def _read_again(docs: DataFrame, paths: DataFrame) -> DataFrame:
    """The texts that paths run through, read once.

    Per document: what is left of it without its own paths, and a digest of
    every span that is a path or the source of one. Only these texts are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                parts = (r["text"] or "").encode().split()
                n, removed, kept = _kept(parts, [(s["start"], s["words"]) for s in r["spans"] if s["own"]])
                digests = [{"start": s["start"], "words": s["words"],
                            "digest": hashlib.blake2b(b" ".join(parts[s["start"]:s["start"] + s["words"]]), digest_size=16).digest()} for s in r["spans"]]
                yield pa.RecordBatch.from_pylist([{"doc_id": r["doc_id"], "n_words": n, "n_removed": removed, "kept_sha256": kept, "spans": digests}], _READ)

    own = paths.select("doc_id", "start", "words", F.lit(True).alias("own"))
    source = paths.select(F.col("source_id").alias("doc_id"), F.col("source_start").alias("start"), "words", F.lit(False).alias("own"))
    # A source that very many documents copy lists each of its spans once.
    spans = (own.unionByName(source).groupBy("doc_id", "start", "words").agg(F.max("own").alias("own"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "words", "own")).alias("spans")))
    return likely_members(docs, spans).join(spans, "doc_id").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept_sha256 string, spans array<struct<start:int,words:int,digest:binary>>")


_READ = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()),
                   ("spans", pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("digest", pa.binary())])))])


def _differing(paths: DataFrame, read: DataFrame) -> DataFrame:
    """Paths whose words are not the same at both coordinates."""
    digests = read.select("doc_id", F.explode("spans").alias("s")).select("doc_id", "s.start", "s.words", "s.digest").distinct()
    source = digests.toDF("source_id", "source_start", "words", "source_digest")
    return (paths.join(digests, ["doc_id", "start", "words"]).join(source, ["source_id", "source_start", "words"])
            .filter("digest <> source_digest").select(*paths.columns))


def remove_repeated_passages(docs: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every row of docs (doc_id, text, ...).

    A word is removed when a window of k words covering it also starts in a
    document with a smaller doc_id; all windows are judged on the input texts.
    kept_sha256: of the remaining words joined by one space.

    Null, blank and short texts have no window and lose nothing. Rows without
    doc_id neither lose words nor make others lose any. Rows that repeat a
    doc_id are taken as one document; if their texts differ and lose words, all
    report the text whose kept_sha256 is least. An empty table gives an empty result; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    paths = repeated_paths(docs, k).checkpoint()
    read = _read_again(docs, paths).checkpoint()
    wrong = _differing(paths, read).checkpoint()
    if not wrong.isEmpty():
        read = _read_again(docs, paths.join(wrong, paths.columns, "left_anti"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, _, digests = zip(*[_kept((t.as_py() or "").encode().split(), []) for t in batch.column(1)]) if batch.num_rows else ([], [], [])
            yield pa.record_batch({"doc_id": batch.column(0), "all_words": pa.array(n, pa.int64()), "whole": pa.array(digests, pa.string())})

    return (docs.mapInArrow(whole, "doc_id long, all_words long, whole string")
            .join(read.groupBy("doc_id").agg(F.min(F.struct("kept_sha256", "n_removed")).alias("left")), "doc_id", "left")
            .select("doc_id", F.col("all_words").alias("n_words"), F.coalesce("left.n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("left.kept_sha256", "whole").alias("kept_sha256")))


def repeated_passage_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages removed from the whole documents table."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
