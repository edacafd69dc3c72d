"""Exact quantiles that interpolate linearly between order statistics.

The p quantile of n sorted values v0..v(n-1) sits at position p (n - 1).

Spark's ``percentile`` aggregate is exact but keeps, per group, a map from
each distinct value to its count, merged in one task. It is used when a
cheap ``approx_count_distinct`` shows every group's distinct values within
a limit. Beyond it the order statistics are selected from a range-partitioned
sort: a row id breaks ties, so one hot value (or a block of identical rows)
spreads over many partitions; per-partition counts (one row per partition
and group) locate each wanted rank; and only the rows at those ranks are
collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.operators.joins import BROADCAST_ROW_LIMIT

# Groups with at most this many distinct values use the percentile aggregate.
DISTINCT_LIMIT = 1_000_000
_INDEX_MASK = (1 << 33) - 1


def _positions(n: int, probs: Sequence[float]):
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo = math.floor(pos)
        out.append((lo, min(lo + 1, n - 1), pos - lo))
    return out


def exact_quantiles(values: DataFrame, group: Sequence[str], value: str,
                    probs: Sequence[float], distinct_limit: int = DISTINCT_LIMIT,
                    partitions: int | None = None, extra: dict | None = None) -> dict:
    """{group tuple: (n, [quantile per p], {extra name: value})} over the non-null values.

    ``extra`` maps names to aggregate expressions over the column ``__v``
    (the value), computed in the same pass that sizes the groups. Groups
    without values are absent.
    """
    group = list(group)
    extra = extra or {}
    v = values.select(*group, F.col(value).cast("double").alias("__v")).filter(
        F.col("__v").isNotNull())
    sizes = v.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                  F.approx_count_distinct("__v").alias("d"),
                                  *[e.alias(f"__x_{k}") for k, e in extra.items()]).collect()
    sizes = [r for r in sizes if r["n"]]
    if not sizes:
        return {}
    extras = {tuple(r[g] for g in group): {k: r[f"__x_{k}"] for k in extra} for r in sizes}
    if max(r["d"] for r in sizes) <= distinct_limit:
        rows = v.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile("__v", list(probs)).alias("q")).collect()
        found = {tuple(r[g] for g in group): (r["n"], [float(x) for x in r["q"]])
                 for r in rows if r["n"]}
    else:
        found = _select_ranks(v, group, probs, {tuple(r[g] for g in group): r["n"] for r in sizes},
                              partitions)
    return {k: (n, qs, extras[k]) for k, (n, qs) in found.items()}


def exact_medians(values: DataFrame, group: Sequence[str], value: str, name: str,
                  distinct_limit: int = DISTINCT_LIMIT, partitions: int | None = None) -> DataFrame:
    """(group columns, name): the exact median of each group's non-null values, as a table.

    For groups that grow with the data: they stay in Spark, except those with
    more than ``distinct_limit`` distinct values. Each of these holds at least
    that many rows, so they are few; their medians are selected by rank. Groups
    without values are absent; a null in a group column is a group of its own.
    """
    group = list(group)
    v = values.select(*group, F.col(value).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    wide = (v.groupBy(*group).agg(F.approx_count_distinct("__v").alias("__d"))
            .filter(F.col("__d") > distinct_limit).select(*group).collect())
    if not wide:
        return v.groupBy(*group).agg(F.median("__v").alias(name))
    types = dict(v.dtypes)
    keys = F.broadcast(v.sparkSession.createDataFrame(
        [tuple(r) for r in wide], ", ".join(f"`__w_{g}` {types[g]}" for g in group)))
    is_wide = reduce(lambda a, b: a & b, [v[g].eqNullSafe(keys[f"__w_{g}"]) for g in group])
    selected = exact_quantiles(v.join(keys, is_wide, "left_semi"), group, "__v", [0.5], 0, partitions)
    medians = v.sparkSession.createDataFrame(
        [(*k, qs[0]) for k, (_, qs, _) in selected.items()],
        ", ".join([f"`{g}` {types[g]}" for g in group] + [f"`{name}` double"]))
    return v.join(keys, is_wide, "left_anti").groupBy(*group).agg(F.median("__v").alias(name)).unionByName(medians)


def _select_ranks(v: DataFrame, group, probs, sizes: dict, partitions: int | None) -> dict:
    spark = v.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (v.withColumn("__tie", F.monotonically_increasing_id())
                .repartitionByRange(parts, *group, "__v", "__tie")
                .sortWithinPartitions(*group, "__v", "__tie")
                .withColumn("__pid", F.spark_partition_id())
                .withColumn("__idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_MASK))))
    ordered = ordered.persist()
    try:
        counts = (ordered.groupBy("__pid", *group)
                  .agg(F.count(F.lit(1)).alias("c"), F.min("__idx").alias("first")).collect())
        by_group: dict = {}
        for r in counts:
            by_group.setdefault(tuple(r[g] for g in group), []).append((r["__pid"], r["first"], r["c"]))
        wanted, plan = [], {}
        for key, n in sizes.items():
            blocks = sorted(by_group.get(key, []))
            positions = _positions(n, probs)
            plan[key] = positions
            ranks = sorted({r for lo, hi, _ in positions for r in (lo, hi)})
            start, b = 0, 0
            for rank in ranks:
                while rank >= start + blocks[b][2]:
                    start += blocks[b][2]
                    b += 1
                pid, first, _ = blocks[b]
                wanted.append((*key, pid, first + rank - start, rank))
        schema = ", ".join([f"`__t_{g}` {dict(v.dtypes)[g]}" for g in group]
                           + ["__t_pid int", "__t_idx long", "__rank long"])
        targets = spark.createDataFrame(wanted, schema)
        if len(wanted) <= BROADCAST_ROW_LIMIT:
            targets = F.broadcast(targets)
        # A null group column matches itself.
        same = reduce(lambda a, b: a & b, [ordered[g].eqNullSafe(targets[f"__t_{g}"]) for g in group],
                      (ordered["__pid"] == targets["__t_pid"]) & (ordered["__idx"] == targets["__t_idx"]))
        picked = ordered.join(targets, same).select(*group, "__rank", "__v").collect()
    finally:
        ordered.unpersist()
    at = {(tuple(r[g] for g in group), r["__rank"]): r["__v"] for r in picked}
    out = {}
    for key, positions in plan.items():
        qs = [at[(key, lo)] + frac * (at[(key, hi)] - at[(key, lo)]) for lo, hi, frac in positions]
        out[key] = (sizes[key], qs)
    return out
