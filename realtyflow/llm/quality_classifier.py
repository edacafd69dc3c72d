"""Document quality from the text and from where it was found.

A classifier of the text gives each document a first probability. Means of the
other documents' per host and per path within a host are shrunk towards the level above, the more
so the fewer documents a site has, with a strength learned from how much the
sites differ. The site's log odds against the global mean are then added to the
document's own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.llm import logistic
from realtyflow.llm.splits import held_out, sample_per_class
from realtyflow.session import shared_dir

# Labelled documents of each class that the text classifier is fitted on.
SAMPLE_TEXTS = 5_000
MIN_QUALITY = 0.5
# Documents' worth of evidence that a prior may count for at least and at most.
PRIOR_STRENGTH = (5.0, 10_000.0)

_SYMBOLS = str.maketrans("", "", "#*$%&|<>!{}[]\\^~=_")


def text_features(text: str | None) -> list[float]:
    """Shares that tell running text from markup debris, shouting, lists and repetition."""
    text = text or ""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    seen = Counter(words)
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    upper = sum(w.isupper() and len(w) > 1 for w in words)
    symbols = chars - len(text.translate(_SYMBOLS)) if text else 0
    return [min(1.0, 10 * symbols / chars), upper / n, repeated / n, 1 - len(seen) / n, max(seen.values(), default=0) / n, np.log1p(n) / 10, sum(w == "|" for w in words) / n, float(not words)]


def fit_text_classifier(docs: DataFrame, labels: DataFrame) -> np.ndarray | None:
    """Weights from a bounded sample of labelled documents outside the held-out third; None without both classes."""
    known = labels.filter("quality in (0, 1)").filter(~held_out()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    chosen = sample_per_class(known, "quality", SAMPLE_TEXTS)
    rows = [(text_features(r["text"]), r["quality"]) for r in docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").toLocalIterator()]
    y = np.array([r[1] for r in rows], dtype=float)
    if not 0 < y.sum() < len(y):
        return None
    return logistic.fit(np.array([r[0] for r in rows]), y, ridge=0.1)


def _strength(groups: DataFrame) -> float:
    """Prior strength of groups (good, n): that of a beta distribution with the same spread of group means."""
    r = groups.agg(F.sum("good").alias("good"), F.sum("n").alias("n"), F.sum(F.col("good") * F.col("good") / F.col("n")).alias("squares"), F.count("*").alias("groups")).first()
    if not r["n"] or r["groups"] < 2:
        return PRIOR_STRENGTH[1]
    mean = r["good"] / r["n"]
    # Spread between groups beyond what drawing n documents from one site type explains.
    spread = (r["squares"] / r["n"] - mean * mean) - mean * (1 - mean) * r["groups"] / r["n"]
    return float(np.clip(mean * (1 - mean) / spread - 1, *PRIOR_STRENGTH)) if spread > 0 else PRIOR_STRENGTH[1]


def _log_odds(p: str) -> F.Column:
    kept = F.least(F.greatest(F.col(p), F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(kept / (1 - kept))


def with_site_quality(evidence: DataFrame) -> DataFrame:
    """Documents (host, path, text_quality, ...) with host_quality, path_quality and quality.

    A site's means are those of its other documents, so that no text counts
    twice. One row per path is joined back, never a site's documents.
    """
    paths = evidence.groupBy("host", "path").agg(F.sum("text_quality").alias("good"), F.count("*").alias("n")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = float(hosts.agg((F.sum("good") / F.sum("n")).alias("mean")).first()["mean"] or 0.5)
    by_host, by_path = _strength(hosts), _strength(paths)
    sites = (paths.select(F.col("host").alias("__host"), F.col("path").alias("__path"), F.struct("good", "n").alias("__in_path"))
             .join(hosts.select(F.col("host").alias("__same"), F.struct("good", "n").alias("__in_host")), F.col("__host").eqNullSafe(F.col("__same"))))

    def shrunken(site: str, strength: float, prior: F.Column) -> F.Column:
        return (F.col(f"{site}.good") - F.col("text_quality") + strength * prior) / (F.col(f"{site}.n") - 1 + strength)

    return (evidence.join(sites, F.col("host").eqNullSafe(F.col("__host")) & F.col("path").eqNullSafe(F.col("__path")))
            .withColumn("host_quality", shrunken("__in_host", by_host, F.lit(total)))
            .withColumn("path_quality", shrunken("__in_path", by_path, F.col("host_quality")))
            .withColumn("global_quality", F.lit(total))
            .withColumn("quality", 1 / (1 + F.exp(-(_log_odds("text_quality") + _log_odds("path_quality") - _log_odds("global_quality")))))
            .select(*evidence.columns, "host_quality", "path_quality", "quality"))


def classify_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", row: str | None = None) -> DataFrame:
    """(doc_id, held_out, text_quality, host_quality, path_quality, quality, keep) for every row of docs.

    docs: (doc_id, text, host column, path column, ...); labels: (doc_id, quality
    0 or 1). quality is the probability, 0 to 1, that the document is good, from
    its text and its site together; keep: at least 0.5. row: a column of whole
    numbers to return as well, which tells rows apart that doc_id does not.

    A null text counts as empty. Null hosts form one site, null paths one path
    of their host. Without labels of both classes every text gets 0.5 and is
    kept. Null labels are ignored. Repeated rows each get a row; an empty table
    gives an empty result; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), F.col(row or "doc_id").cast("long").alias("row"))
    weights = fit_text_classifier(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = np.full(batch.num_rows, 0.5)
            if weights is not None and batch.num_rows:
                quality = logistic.probability(weights[0] + np.array([text_features(t.as_py()) for t in batch.column(1)]) @ weights[1:])
            yield pa.record_batch({"doc_id": batch.column(0), "host": batch.column(2), "path": batch.column(3), "row": batch.column(4), "text_quality": quality})

    evidence = docs.mapInArrow(run, "doc_id long, host string, path string, row long, text_quality double").checkpoint()
    return (with_site_quality(evidence)
            .select("doc_id", held_out().alias("held_out"), "text_quality", "host_quality", "path_quality", "quality", (F.col("quality") >= MIN_QUALITY).alias("keep"), *([F.col("row").alias(row)] if row else [])))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every row of the documents table, by text, source and language."""
    return classify_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
