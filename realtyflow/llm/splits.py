"""Which documents a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1
# Hash buckets that a sample is drawn from in order.
DRAW_BUCKETS = 4_096


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that models never see; false for a row without doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """At most size rows of each label, drawn by a hash of doc_id, so reruns draw the same ones.

    The counts per label and hash bucket tell which buckets the sample ends in,
    so only rows of these are ranked, each bucket by itself, however common a label is.
    """
    rows = rows.withColumn("__draw", F.xxhash64(F.lit("sample"), "doc_id")).withColumn("__bucket", F.pmod("__draw", F.lit(DRAW_BUCKETS)))
    earlier = Window.partitionBy(label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    drawn = (rows.groupBy(label, "__bucket").count().withColumn("__before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
             .filter(F.col("__before") < size).drop("count"))
    rank = F.row_number().over(Window.partitionBy(label, "__bucket").orderBy("__draw", "doc_id"))
    return rows.join(drawn, [label, "__bucket"]).withColumn("__rank", rank).filter(F.col("__rank") + F.col("__before") <= size).drop("__draw", "__bucket", "__before", "__rank")
