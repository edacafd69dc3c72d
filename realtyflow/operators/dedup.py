"""Keep the newest whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the last in the given arrival order, taken whole.

    A newer null replaces an older value, so this is not a per-column
    coalesce. ``row_number() == 1`` plans as a partial top-1 before the
    shuffle (``WindowGroupLimit``), so a key holding a large share of the
    rows ships at most one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*[(F.col(c) if isinstance(c, str) else c).desc()
                                            for c in order])
    return (df.withColumn("__rank", F.row_number().over(w))
              .filter(F.col("__rank") == 1)
              .drop("__rank"))
