"""Price revisions of a listing across the export files that carry it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.functions.coerce import parse_number
from realtyflow.functions.text import is_blank
from realtyflow.operators.metrics import with_exact_median
from realtyflow.schema import KEY


def price_revisions(rows: DataFrame) -> DataFrame:
    """One row per listing and export file, with the list price change since the previous file.

    ``rows`` are export rows with ``export_file``, ``line_no`` and the
    stripped key. Within a file the last line of a listing is its revision
    (a listing may appear twice in one file). Revisions are numbered from 1
    in file order; the first has no previous price. Rows without a key
    belong to no listing and are left out.

    The per-file pick is an aggregate, so it combines map-side: a key that
    holds a large share of the rows ships one row per file and input
    partition. The window over each listing then sees at most one row per
    file.
    """
    picked = (rows.filter(~is_blank(KEY))
              .groupBy(KEY, "export_file")
              .agg(F.max_by(F.struct(F.col("MlsStatus"), F.col("ListPrice")),
                            F.col("line_no")).alias("__last")))
    w = Window.partitionBy(KEY).orderBy("export_file")
    price = parse_number(F.col("__last.ListPrice"))
    revisions = picked.select(
        KEY, "export_file",
        F.col("__last.MlsStatus").alias("MlsStatus"),
        price.alias("ListPrice"),
    )
    previous = F.lag("ListPrice").over(w)
    return revisions.select(
        KEY, "export_file",
        F.row_number().over(w).cast("long").alias("revision"),
        "MlsStatus", "ListPrice",
        previous.alias("PreviousListPrice"),
        (F.col("ListPrice") - previous).alias("PriceChange"),
        F.coalesce(F.col("ListPrice") < previous, F.lit(False)).alias("price_cut"),
    )


def price_cut_summary(revisions: DataFrame) -> DataFrame:
    """Per export file: listings carried, those compared with a previous price, cuts and raises.

    A listing is compared when both its price in this file and in its
    previous file parse. ``share_cut`` is cuts over compared listings (null
    when none is compared); ``median_cut_pct`` is the exact median, over
    cuts from a positive previous price, of the cut as a fraction of that
    price. One export file holds at most its own rows, and the counts
    combine map-side; the median goes through the bounded exact quantiles.
    """
    compared = F.col("PriceChange").isNotNull()
    rows = revisions.select(
        "export_file", compared.alias("__compared"),
        F.coalesce(F.col("PriceChange") < 0, F.lit(False)).alias("__cut"),
        F.coalesce(F.col("PriceChange") > 0, F.lit(False)).alias("__raise"),
        F.when((F.col("PriceChange") < 0) & (F.col("PreviousListPrice") > 0),
               -F.col("PriceChange") / F.col("PreviousListPrice")).alias("__cut_pct"))
    summary = rows.groupBy("export_file").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.count_if("__compared").cast("long").alias("compared"),
        F.count_if("__cut").cast("long").alias("price_cuts"),
        F.count_if("__raise").cast("long").alias("price_raises"))
    summary = summary.withColumn(
        "share_cut", F.try_divide(F.col("price_cuts").cast("double"), F.col("compared")))
    return with_exact_median(summary, rows, ["export_file"], "__cut_pct", "median_cut_pct").select(
        "export_file", "listings", "compared", "price_cuts", "price_raises", "share_cut",
        "median_cut_pct")
