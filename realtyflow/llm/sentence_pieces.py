"""SentencePiece encoding by the best, or the N best, segmentations; and decoding.

A text is cut where no piece can reach across: between a word and the spaces
after it, and around line breaks. Each part's lattice of pieces is searched once: a forward Viterbi pass
gives every position the best score from the start, which is the exact
remaining cost for an A* search from the end, so segmentations come out best
first without exploring others.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Segmentations per part: the best and the runner-up.
NBEST = 2
# Parts whose segmentations a Python worker remembers, at least; it keeps at most twice as many.
REMEMBERED_PARTS = 300_000

_PART = re.compile(r"▁*[^▁\n]+|▁+|\n")
# The same, cut between letters and other signs too.
_WORD_PART = re.compile(r"▁*[^\W\d_¹²³]+|▁*(?:[^\w▁\n]|[\d_¹²³])+|▁+|\n")


@dataclass
class Pieces:
    """A model's pieces.

    found: finds all pieces in a part, each as (letters, score, ids). letters:
    the pieces of one letter. part: matches the parts of a text that no piece
    reaches out of. byte_ids: the ids of the 256 byte pieces, each with
    byte_score. raw: the bytes of every id.
    """

    found: ahocorasick.Automaton
    letters: frozenset[str]
    part: re.Pattern
    byte_ids: list[int]
    byte_score: float
    raw: list[bytes]
    searched: Searched | None = None


class Searched(dict):
    """Segmentations of parts: (ids, score, loss of the runner-up, whether the ids give the part back), searched when first asked for.

    Of two halves the older one is forgotten whenever the newer one is full, so
    parts that keep coming stay.
    """

    def __init__(self, pieces: Pieces, n: int):
        super().__init__()
        self.pieces, self.n, self.older = pieces, n, {}

    def __missing__(self, part: str) -> tuple:
        if len(self) >= REMEMBERED_PARTS:
            self.older = dict(self)
            self.clear()
        entry = self.older.get(part)
        if entry is None:
            options = segmentations(part, self.pieces, self.n)
            (ids, score), loss = options[0], options[0][1] - options[1][1] if len(options) > 1 else math.inf
            entry = (ids, score, loss, b"".join([self.pieces.raw[i] for i in ids]) == part.replace(SPACE, " ").encode())
        self[part] = entry
        return entry


def load_pieces(model_file: str) -> Pieces:
    """Pieces of a SentencePiece model file.

    A model of merges stores each piece's rank, not its log probability; there
    the probability is taken as inversely proportional to the rank. So its best
    segmentation here can differ from the one that merging gives, and a model
    trained on these ids needs this encoder. Bytes score as the rarest piece does.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids, raw = {}, {}, [0] * 256, []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            raw.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            raw.append(b"")
        else:
            raw.append(piece.replace(SPACE, " ").encode())
            # Spaces come first in a piece, as the cuts between parts ask for.
            if SPACE not in piece.lstrip(SPACE):
                ids[piece], scores[piece] = i, model.get_score(i)
    if all(score == round(score) for score in scores.values()):
        ranked = sorted(scores, key=lambda piece: (-scores[piece], ids[piece]))
        total = sum(1 / (rank + 1) for rank in range(len(ranked)))
        scores = {piece: -math.log((rank + 1) * total) for rank, piece in enumerate(ranked)}
    found = ahocorasick.Automaton()
    for piece, i in ids.items():
        found.add_word(piece, (len(piece), scores[piece], (i,)))
    found.make_automaton()
    whole = all(len(_WORD_PART.findall(piece)) == 1 for piece in ids)
    return Pieces(found, frozenset(piece for piece in ids if len(piece) == 1), _WORD_PART if whole else _PART, byte_ids, min(scores.values(), default=0.0), raw)


def segmentations(part: str, pieces: Pieces, n: int) -> list[tuple[tuple[int, ...], float]]:
    """The n best segmentations (ids, score) of a part, best first; ties in a fixed order.

    Characters that are no piece are spelt in bytes. SPACE stands for a space.
    """
    size = len(part)
    matches = pieces.found.iter(part)
    if not pieces.letters.issuperset(part):
        spelt = [(at, [pieces.byte_ids[b] for b in letter.encode()]) for at, letter in enumerate(part) if letter not in pieces.letters]
        matches = sorted([*matches, *((at, (1, pieces.byte_score * len(ids), tuple(ids))) for at, ids in spelt)])
    # arcs[end]: (best score from the start to end by way of this piece, start, ids) of the pieces that end there.
    arcs: list[list[tuple[float, int, tuple[int, ...]]]] = [[] for _ in range(size + 1)]
    best = [0.0] + [-math.inf] * size
    for last, (length, score, ids) in matches:
        end = last + 1
        start = end - length
        reached = best[start] + score
        arcs[end].append((reached, start, ids))
        if reached > best[end]:
            best[end] = reached
    out: list[tuple[tuple[int, ...], float]] = []
    # Entries: minus the best total any completion reaches, a number that settles ties, position, pieces from there on.
    queue = [(-best[size], 0, size, None)]
    pushed = 0
    while queue and len(out) < n:
        total, _, end, path = heapq.heappop(queue)
        while end:
            # The best piece keeps the total, so it is followed at once; of the others no more than are still wanted can matter.
            (most, start, ids), *others = sorted(arcs[end], reverse=True)[:n - len(out)]
            for reached, other_start, other_ids in others:
                pushed += 1
                heapq.heappush(queue, (total + most - reached, pushed, other_start, (other_ids, path)))
            end, path = start, (ids, path)
        found: list[int] = []
        while path:
            found += path[0]
            path = path[1]
        out.append((tuple(found), -total))
    return out


def encode(text: str, searched: Searched) -> list[tuple[list[int], float]]:
    """The n best segmentations (ids, score) of a whole text, best first.

    As usual for SentencePiece a space is put before the text. The sign that
    stands for spaces is itself spelt in bytes, so that decoding is exact.
    """
    return encode_checked(text, searched)[0]


def encode_checked(text: str, searched: Searched) -> tuple[list[tuple[list[int], float]], bool]:
    """What ``encode`` returns, and whether decoding the best one gives the text back."""
    if not text:
        return [([], 0.0)], True
    pieces, n = searched.pieces, searched.n
    if SPACE in text:
        sign = tuple(pieces.byte_ids[b] for b in SPACE.encode())
        literal = (sign, len(sign) * pieces.byte_score, math.inf, True)
        chunks = [pieces.part.findall(c.replace(" ", SPACE)) for c in (" " + text).split(SPACE)]
        parts = chunks[0] + [p for c in chunks[1:] for p in (None, *c)]
        entries = [literal if p is None else searched[p] for p in parts]
    else:
        parts = pieces.part.findall((" " + text).replace(" ", SPACE))
        entries = [searched[p] for p in parts]
    found, scores, losses, exact = zip(*entries)
    score = sum(scores)
    # Only the n - 1 parts whose runner-up costs least can differ in the n best: others are dearer than each of these alone.
    swaps = heapq.nsmallest(n - 1, range(len(entries)), key=losses.__getitem__) if n > 2 else [losses.index(min(losses))] if n > 1 else []
    choices: list[tuple[float, dict[int, tuple]]] = [(0.0, {})]
    for at in swaps:
        others = segmentations(parts[at], pieces, n)[1:] if parts[at] else []
        more = [(loss + scores[at] - s, {**chosen, at: ids}) for loss, chosen in choices for ids, s in others]
        choices = heapq.nsmallest(n, choices + more, key=lambda c: c[0])
    best = list(chain.from_iterable(found))
    results = []
    for loss, chosen in choices:
        ids, shift = (best.copy(), 0) if chosen else (best, 0)
        for at in sorted(chosen):
            start = sum(map(len, found[:at])) + shift
            ids[start:start + len(found[at])] = chosen[at]
            shift += len(chosen[at]) - len(found[at])
        results.append((ids, score - loss))
    return results, all(exact)


def decode(ids: list[int], pieces: Pieces) -> str:
    """The text of a list of ids, without the space put before it."""
    return b"".join([pieces.raw[i] for i in ids])[1:].decode("utf-8", "replace")


def _id_lists(lists: list[list[int] | None]) -> pa.ListArray:
    at = np.cumsum([0, *(len(ids or ()) for ids in lists)])
    offsets = pa.array(at, pa.int32(), mask=np.array([*(ids is None for ids in lists), False]))
    return pa.ListArray.from_arrays(offsets, pa.array(np.fromiter(chain.from_iterable(filter(None, lists)), np.int32, int(at[-1]))))


def encode_documents(docs: DataFrame, model_file: str, n: int = NBEST) -> DataFrame:
    """(doc_id, ids, score, others, n_pieces, exact) for every row of docs (doc_id, text, ...).

    ids: the best segmentation of the whole text. others: the next n - 1 as
    (ids, score), best first, fewer where a text has fewer. exact: whether
    decoding the ids gives the text back.

    A null text has null ids, an empty one none. Repeated rows each get a row;
    an empty table gives an empty result; other columns are ignored. Only the
    driver reads the model file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        searched = pieces.searched = pieces.searched or Searched(pieces, n)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [([(None, None)], None) if text is None else encode_checked(text, searched) for text in part.column(1).to_pylist()]
                more = [other for options, _ in found for other in options[1:]]
                others = pa.StructArray.from_arrays([_id_lists([ids for ids, _ in more]), pa.array([score for _, score in more], pa.float64())], ["ids", "score"])
                ends = pa.array(np.cumsum([0, *(len(options) - 1 for options, _ in found)]), pa.int32())
                yield pa.record_batch({"doc_id": part.column(0), "ids": _id_lists([options[0][0] for options, _ in found]), "score": pa.array([options[0][1] for options, _ in found], pa.float64()),
                                       "others": pa.ListArray.from_arrays(ends, others), "exact": pa.array([exact for _, exact in found], pa.bool_())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, ids array<int>, score double, others array<struct<ids:array<int>,score:double>>, exact boolean")
            .select("doc_id", "ids", "score", "others", F.when(F.col("ids").isNotNull(), F.size("ids")).cast("long").alias("n_pieces"), "exact"))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids, ...); null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else decode(ids, shared.value) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of every row of the documents table, with the model in the folder TOKENIZER_DIR names."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
