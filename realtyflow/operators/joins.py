"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a side for broadcast only after checking it has at most max_rows rows.

    Past the limit the side is returned unmarked and the planner shuffles it.
    The check reads at most max_rows + 1 rows.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_semi_join(left: DataFrame, right: DataFrame, on: Sequence[str], rows: str = "rows",
                        max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of left whose values in ``on`` (nulls equal to nulls) occur in right.

    ``right`` holds distinct key tuples and, in column ``rows``, how many left
    rows each one matches. Within the broadcast bound right is broadcast and
    left is never shuffled. Beyond it, the keys matching at least
    (matched rows / max_rows) rows, of which there are at most max_rows, are
    broadcast; only rows of the other keys go through a shuffled join, where
    no key brings more than that many rows to one task. A bound of zero
    broadcasts nothing, so every key goes through the shuffled join.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in on], F.col(rows).alias("__rows"))

    def semi(lhs: DataFrame, rhs: DataFrame, how: str = "left_semi") -> DataFrame:
        cond = reduce(lambda a, b: a & b, [lhs[c].eqNullSafe(rhs[f"__r_{c}"]) for c in on])
        return lhs.join(rhs, cond, how)

    keys = renamed.select(*[f"__r_{c}" for c in on], "__rows")
    if max_rows <= 0:
        return semi(left, keys)
    if keys.limit(max_rows + 1).count() <= max_rows:
        return semi(left, F.broadcast(keys))
    total = keys.agg(F.sum("__rows")).first()[0] or 0
    threshold = max(1, -(-total // max_rows))
    hot = F.broadcast(keys.filter(F.col("__rows") >= threshold))
    cold = keys.filter(F.col("__rows") < threshold)
    return semi(left, hot).unionByName(semi(semi(left, hot, "left_anti"), cold))
