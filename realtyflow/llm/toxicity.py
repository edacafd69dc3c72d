"""Toxicity by a weighted lexicon of word beginnings, matched in one pass over disguise-proof text.

The lexicon is learned from labelled documents: word beginnings far more common
in toxic texts than in others, weighted by their log odds. Look-alike letters of
other scripts and digits standing for letters are folded before matching.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.llm import logistic
from realtyflow.llm.splits import held_out, sample_per_class

# Labelled documents of each class that the lexicon and the scale of the scores are learned from.
SAMPLE_TEXTS = 6_000
TOXIC_SCORE = 0.7
# Letters of a word beginning, and the least log odds and toxic texts of one that counts, however large the sample is.
BEGINNING_LETTERS = range(3, 11)
MIN_WEIGHT = 2.0
MIN_TOXIC_TEXTS = 3

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ї": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "ӏ": "l",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Digits and signs written for letters, inside or before letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Harmless phrases that begin like an insult.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof", "sore loser", "pond scum")

_FOLD = str.maketrans(LOOKALIKES)
_LOOKALIKE = re.compile(f"[{''.join(LOOKALIKES)}]")
_DISGUISE = re.compile(r"[013457@$]+")
_LETTERS = str.maketrans(SUBSTITUTES)
_BREAK = re.compile(r"[^\w\s]+|_+")


def _undisguised(run: re.Match) -> str:
    """A run of substitutes as letters: all of it before a letter, its leading digits after one."""
    signs, text = run[0], run.string
    if text[run.end():run.end() + 1].isalpha():
        return signs.translate(_LETTERS)
    if text[run.start() - 1:run.start()].isalpha():
        rest = signs.lstrip("013457")
        return signs[:len(signs) - len(rest)].translate(_LETTERS) + rest
    return signs


def fold(text: str | None) -> str:
    """Lower-cased words with one space before each, look-alikes and substitutes as the letters they stand for."""
    text = (text or "").lower()
    if not text.isascii() and _LOOKALIKE.search(text):
        text = text.translate(_FOLD)
    return " " + " ".join(_BREAK.sub(" ", _DISGUISE.sub(_undisguised, text)).split())


def beginnings(text: str) -> set[str]:
    """The distinct word beginnings of a folded text, whole words included."""
    return {w[:k] for w in set(text.split()) for k in BEGINNING_LETTERS if len(w) >= k}


def learn_lexicons(sample: DataFrame) -> list[dict[str, float]]:
    """Word beginning -> log odds, learned from half 0, from half 1 and from both.

    sample: a bounded sample (folded, toxic 0 or 1, half 0 or 1).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [Counter() for _ in range(4)]
        for batch in batches:
            for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns)):
                seen[2 * half + toxic].update(beginnings(text))
        words = list(set().union(*seen))
        yield pa.record_batch([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in seen)],
                              ["beginning", "clean0", "toxic0", "clean1", "toxic1"])

    texts = {(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    rows = (sample.select("folded", "toxic", "half").mapInArrow(count, "beginning string, clean0 long, toxic0 long, clean1 long, toxic1 long")
            .groupBy("beginning").agg(*(F.sum(c).alias(c) for c in ("clean0", "toxic0", "clean1", "toxic1"))))
    weights = []
    for halves in ((0,), (1,), (0, 1)):
        clean, toxic = (sum(texts.get((h, t), 0) for h in halves) for t in (0, 1))
        with_clean, with_toxic = (sum((F.col(f"{c}{h}") for h in halves), F.lit(0)) for c in ("clean", "toxic"))
        weight = F.log((with_toxic + 0.5) / (toxic + 1)) - F.log((with_clean + 0.5) / (clean + 1))
        weights.append(F.when((with_toxic >= MIN_TOXIC_TEXTS) & (weight >= MIN_WEIGHT), weight))
    found = rows.select("beginning", F.array(*weights).alias("weights")).filter(F.exists("weights", lambda w: w.isNotNull())).collect()
    return [{r["beginning"]: r["weights"][i] for r in found if r["weights"][i] is not None} for i in range(3)]


def automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton | None:
    """Finds word beginnings and exceptions; None for an empty lexicon."""
    if not lexicon:
        return None
    found = ahocorasick.Automaton()
    for word, weight in lexicon.items():
        found.add_word(f" {word}", (len(word), weight))
    for phrase in EXCEPTIONS:
        found.add_word(f" {phrase}", (len(phrase), None))
    found.make_automaton()
    return found


def matched(found: ahocorasick.Automaton | None, text: str) -> tuple[float, float, int]:
    """Summed and largest weight of the matches of a folded text, and its number of words.

    A word counts once, with its heaviest beginning, and not at all where an exception starts.
    """
    words: dict[int, float] = {}
    for end, (length, weight) in found.iter(text) if found else ():
        at = end - length
        words[at] = -1.0 if weight is None or words.get(at, 0.0) < 0 else max(words.get(at, 0.0), weight)
    weights = [w for w in words.values() if w > 0]
    return sum(weights), max(weights, default=0.0), text.count(" ")


def _features(total: np.ndarray, most: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weight per word, on a scale that neither very short nor very long texts dominate, and the largest weight."""
    return np.column_stack([np.log1p(100 * total / (n + 20)), most])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of docs (doc_id, text, ...).

    labels: (doc_id, toxic). The lexicon is learned from a bounded sample of the
    labelled documents outside the held-out third; the scale of the scores from
    each half of it, matched with a lexicon of the other half. score: 0 to 1. predicted: 1 from a score of 0.7.

    Null and empty texts have no match and get the score of a text without any.
    Without labels of both classes every score is 0. Labels that are null are
    ignored; a document labelled more than once counts once per label. Repeated
    rows each get a row; an empty table gives an empty result; other columns
    are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = sample_per_class(labels.filter("toxic in (0, 1)").filter(~held_out()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")), "toxic", SAMPLE_TEXTS)
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int")

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([fold(t) for t in batch.column(0).to_pylist()], pa.string()), *batch.columns[1:]], ["folded", "toxic", "half"])

    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic", half.alias("half")).mapInArrow(folded, "folded string, toxic int, half int").persist()
    *halves, lexicon = learn_lexicons(sample)

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The scale is learned from texts that the lexicon they are matched with has not seen.
        others = [automaton(halves[1]), automaton(halves[0])]
        for batch in batches:
            rows = [(*matched(others[half], text), toxic) for text, toxic, half in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.record_batch([pa.array(c, pa.float64()) for c in (zip(*rows) if rows else [[]] * 4)], ["total", "most", "n", "toxic"])

    scale = sample.mapInArrow(unseen, "total double, most double, n double, toxic double").collect()
    sample.unpersist()
    total, most, n, toxic = (np.array(v, dtype=float) for v in (zip(*scale) if scale else [[]] * 4))
    weights = logistic.fit(_features(total, most, n), toxic) if 0 < toxic.sum() < len(toxic) else None
    shared = spark.sparkContext.broadcast((lexicon, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = shared.value
        found = automaton(lexicon)
        for batch in batches:
            score = np.zeros(batch.num_rows)
            if weights is not None and batch.num_rows:
                total, most, n = (np.array(v, dtype=float) for v in zip(*(matched(found, fold(t.as_py())) for t in batch.column(1))))
                score = logistic.probability(weights[0] + _features(total, most, n) @ weights[1:])
            yield pa.record_batch({"doc_id": batch.column(0), "score": score})

    return docs.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every row of the documents table."""
    return score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
