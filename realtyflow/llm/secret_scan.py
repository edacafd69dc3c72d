"""Secrets in texts, told from copied examples by how many owners have them.

Patterns find the candidates. Over the whole corpus, each candidate value is
counted by the distinct repositories and owners that hold it: a value that
several owners share is a widely copied example, one that a single owner has and
that looks random may be live.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.session import shared_dir


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the secret value, and its least length.

    always: reported wherever it matches; other kinds only where the value looks live.
    """

    name: str
    pattern: str
    group: int
    least: int
    always: bool = True


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
    Kind("bearer", r"(?i:bearer)\x20+([A-Za-z0-9._~+/=-]{20,})", 1, 20, always=False),
    # Starts only where a scheme can, so that long runs of letters are not read again from each of them.
    Kind("url", r"(?<![a-z0-9+.-])[a-z][a-z0-9+.-]{0,30}://[^\s:/@]+:([^\s:/@]+)@", 1, 6, always=False),
)
# A value with fewer different characters is a placeholder.
MIN_DIFFERENT = 6


def _spans(text: Column, number: int, kind: Kind) -> Column:
    """Array of (start, kind, end, value, different) of a kind's matches, in code points."""
    pattern = F.lit(kind.pattern)
    # What stands between the matches gives their positions.
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint,different:int>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.xxhash64(x["value"]).alias("value"),
                        F.size(F.array_distinct(F.split(x["value"], ""))).alias("different"))
        kept = F.when(F.length(x["value"]) >= kind.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(kind.pattern), found).otherwise(empty)


def _listed(spans: Column) -> Column:
    """kind:start:end of each span by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "source") -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_shared) for every row of docs (doc_id, text, owner column, repository column, ...).

    spans lists kind:start:end of every secret by start, in code points.
    Assignments, access keys and long hexadecimal runs are always listed and
    counted; bearer tokens and passwords in addresses only where they look
    live. base_sha256: of the list of those always listed. n_live: values that
    one owner and one repository alone have and that are no placeholders;
    n_shared: values that several have.

    A null text has no secrets. Rows without owner count as one owner. Repeated
    rows each get a row; an empty table gives an empty result; other columns
    are ignored.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = (docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                         F.concat(*[_spans(text, i, kind) for i, kind in enumerate(KINDS)]).alias("found"))
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())

    spans = found.select("row", "owner", "repository", F.explode("found").alias("span"))
    # One row per value, owner and repository first, so that a value found very often stays small.
    places = spans.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.lit(1))
    spread = places.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories"))
    single = (F.col("owners") == 1) & (F.col("repositories") == 1)
    live = single & (F.col("span.different") >= MIN_DIFFERENT)
    always = F.array(*[F.lit(k.always) for k in KINDS])
    judged = (spans.select("row", "span", F.col("span.value").alias("value")).join(spread, "value").groupBy("row")
              .agg(F.count_if(live).alias("n_live"), F.count_if(~single).alias("n_shared"),
                   F.collect_list(F.when(live | F.get(always, F.col("span.kind")), F.col("span"))).alias("listed")))

    count = lambda i: F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long")
    base = F.filter("found", lambda s: F.get(always, s["kind"]))
    return (found.join(judged, "row", "left")
            .select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(_listed(base), 256).alias("base_sha256"),
                    F.coalesce(_listed(F.col("listed")), F.lit("")).alias("spans"), F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_shared", F.lit(0)).alias("n_shared")))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every row of the documents table, with its source as owner."""
    return scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
