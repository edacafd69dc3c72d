"""Exact deduplication of a batch of documents against an archive that no longer changes.

The archive keeps one static membership filter per bucket of text digests. Digests
of a new batch that no filter knows are new texts; only the others are looked up
in the archive's exact buckets. Copies within the batch are grouped on their own,
and whatever shares a digest is compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.llm import fuse_filter
from realtyflow.llm.marks import likely_members
from realtyflow.session import shared_dir

# Digests per bucket of the archive, on average.
BUCKET_DIGESTS = 50_000
# The most groups whose rows are joined without a shuffle.
LARGE_GROUPS = 10_000
# Hexadecimal digits of the SHA-256 that serve as digest; equal digests are checked against the texts.
DIGEST_DIGITS = 32


def normalized(text) -> F.Column:
    """Text with each run of white space (space and control characters 9 to 13) as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def archive_filters(archive: DataFrame) -> DataFrame:
    """(bucket, filter) of an archive's distinct digests (bucket, digest)."""

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"][:1], "filter": pa.array([fuse_filter.build(_keys(table["digest"]))], pa.binary())})

    return archive.groupBy("bucket").applyInArrow(build, "bucket int, filter binary")


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first 16 hexadecimal digits of each digest as an integer."""
    return np.array([int(d[:16], 16) for d in digests.to_pylist()], dtype=np.uint64)


def screen(incoming: DataFrame, filters: DataFrame) -> DataFrame:
    """The rows of incoming (bucket, digest, first_id, copies) that the archive's filters may know."""

    def known(rows: pa.Table, table: pa.Table) -> pa.Table:
        if not rows.num_rows or not table.num_rows:
            return rows.slice(0, 0)
        return rows.filter(pa.array(fuse_filter.contains(table["filter"][0].as_py(), _keys(rows["digest"]))))

    return (incoming.groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInArrow(known, incoming.schema))


def join_groups(rows: DataFrame, groups: DataFrame, on: F.Column, how: str, total: int) -> DataFrame:
    """rows joined with the groups (copies, ...) they are in, however large some groups are.

    Groups with at least a 10,000th of all rows, of which there are at most
    10,000, are broadcast, so that their rows are not gathered in one task.
    """
    least = max(2, total // LARGE_GROUPS + 1)
    large, others = F.broadcast(groups.filter(F.col("copies") >= least)), groups.filter(F.col("copies") < least)
    return rows.join(large, on).unionByName(rows.join(large, on, "left_anti").join(others, on, how))


def deduplicate(archive: DataFrame, batch: DataFrame, digest_digits: int = DIGEST_DIGITS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of archive and batch (doc_id, text, ...).

    Texts are equal when identical after turning each run of white space into
    one space. keep_id: the smallest doc_id with an equal text; that row is
    kept. Null texts count as empty ones and so are equal to each other. Of
    rows that repeat the smallest doc_id each is marked as kept. Rows without
    doc_id are counted, but kept only where their whole group has none. An
    empty archive or batch is fine; other columns are ignored.
    """
    spark = batch.sparkSession
    shared_dir(spark)

    def rows(docs: DataFrame) -> DataFrame:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    sides = rows(archive).withColumn("archived", F.lit(True)).unionByName(rows(batch).withColumn("archived", F.lit(False)))
    digests = (sides.select("doc_id", "archived", F.sha2(normalized(F.col("text")), 256).alias("text_sha256"))
               .withColumn("digest", F.substring("text_sha256", 1, digest_digits)).checkpoint())

    total = digests.count()
    buckets = max(1, total // BUCKET_DIGESTS)
    grouped = (digests.groupBy("archived", "digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
               .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")))
    old = grouped.filter("archived").drop("archived")
    new = grouped.filter("not archived").drop("archived")
    found = (screen(new, archive_filters(old.select("bucket", "digest"))).select("digest", "first_id", "copies")
             .join(old.select("digest", F.col("first_id").alias("old_id"), F.col("copies").alias("old_copies")), "digest")
             .select("digest", F.least("first_id", "old_id").alias("first_id"), (F.col("copies") + F.col("old_copies")).alias("copies")))
    alone = old.unionByName(new).select("digest", "first_id", "copies").join(found, "digest", "left_anti")
    groups = found.unionByName(alone).filter("copies > 1").withColumnRenamed("digest", "group_digest").checkpoint()
    same_digest = F.col("digest") == F.col("group_digest")

    # Equal digests are equal texts if the least and the greatest text of the group are the same.
    grouped_ids = join_groups(digests, groups, same_digest, "inner", total).select("doc_id", "digest").distinct().checkpoint()
    texts = (likely_members(sides.select("doc_id", "text"), grouped_ids).join(grouped_ids, "doc_id")
             .select("doc_id", "digest", normalized(F.col("text")).alias("text")))
    clashing = texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).filter("low <> high").select("digest").checkpoint()
    # Texts whose digests clash are grouped by their full hash instead.
    clash = digests.join(clashing, "digest").groupBy("digest", "text_sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    groups = (groups.withColumnRenamed("group_digest", "digest").join(clashing, "digest", "left_anti").select("digest", F.lit(None).cast("string").alias("sha"), "first_id", "copies")
              .unionByName(clash.select("digest", F.col("text_sha256").alias("sha"), "first_id", "copies")))
    groups = groups.withColumnRenamed("digest", "group_digest")
    same_text = same_digest & (F.col("sha").isNull() | (F.col("sha") == F.col("text_sha256")))
    return (join_groups(digests, groups, same_text, "left", total)
            .select("doc_id", F.coalesce("first_id", "doc_id").alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("first_id", "doc_id")).alias("kept"), "text_sha256"))


def deduplicate_table(docs: DataFrame) -> DataFrame:
    """``deduplicate`` with the lower half of the id range as archive and the rest as its next batch."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = F.lit(((low or 0) + (high or 0)) // 2)
    return deduplicate(docs.filter(F.col("doc_id") <= middle), docs.filter((F.col("doc_id") > middle) | F.col("doc_id").isNull()))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies in the whole documents table."""
    return deduplicate_table(spark.read.parquet(f"{sf_dir}/documents.parquet"))
