"""Quality rules as a cascade: the rule that rejects most per unit of cost comes first.

Every rule is a DataFrame expression over the text. A sample tells how often
each one rejects and how long it takes; the rules are then tried in the order of
rejections per cost, and a document that one rule rejects is spared the others.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Documents on which cost and selectivity are estimated, drawn by a hash of doc_id.
SAMPLE_TEXTS = 2_000


@dataclass(frozen=True)
class Rule:
    """Rejects a document where the condition holds; null counts as false."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules beyond the fixed limits on length and repetition; each needs text and n_words."""
    text, words = F.col("text"), F.col("n_words")
    return [
        Rule("symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")) * 5 > words),
        Rule("capitals", F.regexp_count(text, F.lit(r"\b\p{Lu}{2,}\b")) * 2 > words),
        Rule("stutter", F.regexp_count(text, F.lit(r"(?<![^\s])(\S+)\s\1(?![^\s])")) * 4 > words),
        Rule("long_words", F.length(text) > 40 * words),
        Rule("no_letters", ~text.rlike(r"\p{L}")),
    ]


def let(value: Column, body) -> Column:
    """body(value) with value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in an array of words."""

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal windows stand side by side.
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            last = F.size(s) - 1
            twice = F.filter(F.transform(s, lambda x, i: F.when(
                ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | ((i < last) & (F.get(s, i + 1)["h"] == x["h"])), x["i"])), lambda x: x.isNotNull())
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, starts))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, covered)).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text) with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return docs.select(
        "doc_id", "text",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(words, repeated_words).alias("n_repeat_words"))


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[tuple[Rule, float, float]]:
    """Rules with the share of the sample each rejects and its seconds, most rejections per second first.

    sample: a small table with what the rules need, held in memory.
    """
    found = []
    for rule in rules:
        start = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("double"))).first()[0] or 0.0
        found.append((rule, share, time.perf_counter() - start))
    return sorted(found, key=lambda r: -r[1] / max(r[2], 1e-9))


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, rejected_by) for every row of docs (doc_id, text, ...).

    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words:
    words in three-word windows found at least twice in the text. base_failed:
    fewer than 50 words, or more than half of them repeated; those documents
    skip the cascade. rejected_by names the first rule that rejected a document.
    The order of the rules affects only that name and the time taken, never
    which documents are kept.

    A null text counts as empty. Repeated rows each get a row; an empty table
    gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rules = default_rules() if rules is None else rules
    sample = (docs.filter(F.pmod(F.xxhash64(F.lit("rules"), "doc_id"), F.lit(1000)) < F.lit(1000.0 * SAMPLE_TEXTS) / F.greatest(F.lit(docs.count()), F.lit(1)))
              .withColumn("n_words", F.regexp_count("text", F.lit(WORD))).limit(2 * SAMPLE_TEXTS).persist())
    sample.count()
    cascade = F.lit(None).cast("string")
    for rule, _, _ in reversed(order_rules(sample, rules)):
        cascade = F.when(rule.rejects, F.lit(rule.name)).otherwise(cascade)
    sample.unpersist()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measures(docs).withColumn("base_failed", failed)
            .withColumn("rejected_by", F.when(F.col("base_failed"), F.lit("base")).otherwise(cascade))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.col("rejected_by").isNull().alias("kept"), "rejected_by"))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality rules over every row of the documents table."""
    return apply_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
