"""Spelling variants: rare words that are one letter away from a much more frequent one.

Two words one edit apart have the same first or the same last half, so words meet
in blocks of equal halves. A block is indexed by bit sets, one per position and
letter, with one bit per word. A word is then compared with the whole block at
once: while its letters are read, one set holds the words without a difference
so far, and others those with one replaced, extra or missing letter, whose later
positions are shifted by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.operators.joins import bounded_broadcast
from realtyflow.session import shared_dir

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LETTERS = 6
MIN_COUNT = 5
# How many times as frequent as a word its form must be.
MIN_RATIO = 5
# Words of one index; larger blocks have several.
INDEX_WORDS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class BlockIndex:
    """Bit sets over words of two lengths, ``short`` and one more; bit i stands for words[i]."""

    def __init__(self, words: Sequence[str], short: int):
        self.short = short
        self.has: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length = [0, 0]
        for i, word in enumerate(words):
            bit = 1 << i
            self.of_length[len(word) - short] |= bit
            for place, letter in enumerate(word):
                self.has[place, letter] |= bit

    def near(self, word: str, after: int = 0) -> int:
        """The words exactly one edit from a word; not two longer ones.

        after: leave out words that have the same first ``after`` letters.
        """
        has = self.has.get
        short, longer = self.of_length
        if len(word) > self.short:
            # One letter of the word is missing in the others: their later letters come one place earlier.
            same, missing, head = short, 0, 0
            for place, letter in enumerate(word):
                missing = missing & has((place - 1, letter), 0) | same
                same &= has((place, letter), 0)
                if place + 1 == after:
                    head = same
            return missing & ~head
        # Either one letter is replaced, or others have one more and their later letters come one place further on.
        same, replaced, extra, head = short | longer, 0, longer, 0
        for place, letter in enumerate(word):
            here = has((place, letter), 0)
            replaced = replaced & here | same & ~here
            same &= here
            extra = extra & has((place + 1, letter), 0) | same & longer
            if place + 1 == after:
                head = same
        return (replaced & short | extra) & ~head


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters in the texts, A-Z lowered, that are long and frequent enough."""
    runs = F.expr(f"regexp_extract_all(text, '{WORD}', 0)")
    return (docs.select(F.explode(runs).alias("word")).filter(F.length("word") >= min_letters)
            .groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word in its blocks: (short, tail, half, word, n).

    short: the smaller length of the pairs that the block compares. half: the
    first or, with tail, the last letters that all its words share.
    """
    length = F.length("word")
    return (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short"))
            .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("tail"))
            .withColumn("half", F.expr("if(tail, right(word, short div 2), left(word, short div 2))")))


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """(word, n_near, near, near_n) for the words (word, n) that have others one edit away.

    n_near: how many. near: the most frequent of them, the smallest in code
    point order on a tie; near_n: its count.
    """
    key = ["short", "tail", "half"]
    blocks = _blocks(words)
    sizes = blocks.groupBy(key).agg(F.count("*").alias("size")).filter("size > 1").withColumn("parts", F.ceil(F.col("size") / index_words).cast("int")).checkpoint()
    # Blocks of more than one part are few: at most four times the words by the size of an index.
    large = sizes.filter("parts > 1").select(*key, "parts")
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    rows = (blocks.join(bounded_broadcast(large), key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("own", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select(*key, "part", (F.col("part") == F.col("own")).alias("indexed"), "word", "n"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for (short, tail, _, _), block in groupby(read(batches), key=lambda r: r[:4]):
            block = list(block)
            if len(block) < 2:
                continue
            members = [(word, n) for *_, indexed, word, n in block if indexed]
            index = BlockIndex([word for word, _ in members], short)
            for *_, word, _ in block:
                near = index.near(word, short // 2 if tail else 0)
                if near:
                    # Members are sorted, so the lowest bit is the best.
                    best = members[(near & -near).bit_length() - 1]
                    found.append((word, near.bit_count(), *best))
            if len(found) > 10_000:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "n_near", "near", "near_n"])

    compared = rows.repartition(*key, "part").sortWithinPartitions(*key, "part", F.desc("n"), "word").mapInArrow(compare, "word string, n_near long, near string, near_n long")
    return (compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where each word of forms (word, form) ends up when forms are followed.

    Each round doubles the steps taken. Counts rise along a chain by a fixed
    factor, so chains are short.
    """
    at = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = at.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        at = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return at


def group_spellings(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of docs (text, ...) that is long and frequent enough.

    n: occurrences in all texts. n_near: other such words that differ in exactly
    one inserted, deleted or replaced letter. form: the most frequent of those,
    ties by code points, if it is at least ``min_ratio`` times as frequent as
    the word, else null; form_n: its count. root: the last form when forms are
    followed from the word, the word itself without one.

    Null and empty texts have no words, repeated rows count again, other
    columns are ignored and an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    words = word_counts(docs.select(F.col("text").cast("string").alias("text")), min_letters, min_count).checkpoint()
    near = words.join(near_words(words), "word", "left").select("*", (F.col("near_n") >= min_ratio * F.col("n")).alias("is_form")).checkpoint()
    roots = follow(near.filter("is_form").select("word", F.col("near").alias("form")))
    return near.join(roots, "word", "left").select("word", F.expr("if(is_form, near, null)").alias("form"), F.coalesce("root", "word").alias("root"),
                                                   "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("if(is_form, near_n, null)").alias("form_n"))
