"""Distribution statistics of typed numeric columns.

Quantiles are exact and interpolate linearly between order statistics (the
p quantile of n sorted values sits at position p (n - 1)); see
``realtyflow.operators.quantiles`` for how they stay bounded per task.
Approximate variants use ``percentile_approx``.

Every statistic is one aggregate pass; values that later passes need (fences,
ranges, bandwidths) are a few numbers per column read back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.operators import quantiles

QUANTILES = (0.5, 0.1, 0.25, 0.5, 0.75, 0.9)
STAT_COLUMNS = ("Min", "Max", "Mean", "Median", "P10", "P25", "P50", "P75", "P90")
APPROX_ACCURACY = 10_000


def long_values(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., Field, value) for the non-null values of each field."""
    stacked = F.inline(F.array(*[F.struct(F.lit(f).alias("Field"),
                                          F.col(f).cast("double").alias("value"))
                                 for f in fields]))
    return df.select(*keep, stacked).filter(F.col("value").isNotNull())


def distribution_stats(df: DataFrame, fields: Sequence[str], group: Sequence[str] = (),
                       approximate: bool = False,
                       accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Min, Max, Mean, Median and P10..P90 per field (and group), nulls dropped per field.

    A field (or group) without values gives a row of nulls when there is no
    grouping; grouped results only list groups that have values.
    """
    values = long_values(df, fields, group)
    keys = [*group, "Field"]
    names = ["Median", "P10", "P25", "P50", "P75", "P90"]
    spark = df.sparkSession
    if approximate:
        agg = values.groupBy(*keys).agg(
            F.min("value").alias("Min"), F.max("value").alias("Max"),
            F.avg("value").alias("Mean"),
            F.percentile_approx("value", list(QUANTILES), accuracy).alias("__q"))
        out = agg.select(*keys, "Min", "Max", "Mean",
                         *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])
    else:
        found = quantiles.exact_quantiles(
            values, keys, "value", QUANTILES,
            extra={"Min": F.min("__v"), "Max": F.max("__v"), "Mean": F.avg("__v")})
        schema = ", ".join([f"`{k}` string" for k in keys]
                           + [f"{c} double" for c in STAT_COLUMNS])
        rows = [(*k, x["Min"], x["Max"], x["Mean"], *qs) for k, (_, qs, x) in found.items()]
        out = spark.createDataFrame(rows, schema)
    if group:
        return out.select(*keys, *STAT_COLUMNS)
    fields_df = spark.createDataFrame([(f,) for f in fields], "Field string")
    return fields_df.join(out, "Field", "left").select("Field", *STAT_COLUMNS)


def field_ranges(df: DataFrame, fields: Sequence[str]) -> dict:
    """{field: (n, min, max, sample stddev)} over non-null values, one pass."""
    aggs = []
    for f in fields:
        c = F.col(f).cast("double")
        aggs += [F.count(c).alias(f"{f}__n"), F.min(c).alias(f"{f}__min"),
                 F.max(c).alias(f"{f}__max"), F.stddev_samp(c).alias(f"{f}__sd")]
    row = df.agg(*aggs).first()
    return {f: (row[f"{f}__n"], row[f"{f}__min"], row[f"{f}__max"], row[f"{f}__sd"])
            for f in fields}


def bin_index(value: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based equal-width bin of value over [lo, hi]; the maximum falls in the last bin."""
    if hi == lo:
        return F.lit(1)
    width = (hi - lo) / bins
    raw = F.floor((value - F.lit(lo)) / F.lit(width)).cast("int") + 1
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins))


def histograms(df: DataFrame, fields: Sequence[str], bins: int = 50) -> DataFrame:
    """(Field, bin, lower, upper, count) for all bins of each field with values."""
    ranges = field_ranges(df, fields)
    spark = df.sparkSession
    present = [f for f in fields if ranges[f][0]]
    if not present:
        return spark.createDataFrame([], "Field string, bin int, lower double, upper double, count long")
    counted = long_values(df, present).select(
        "Field",
        F.coalesce(*[F.when(F.col("Field") == f, bin_index(F.col("value"), ranges[f][1],
                                                          ranges[f][2], bins))
                     for f in present]).alias("bin"))
    counts = counted.groupBy("Field", "bin").agg(F.count(F.lit(1)).cast("long").alias("count"))
    grid = []
    for f in present:
        lo, hi = ranges[f][1], ranges[f][2]
        w = (hi - lo) / bins
        grid += [(f, i, lo + (i - 1) * w, lo + i * w) for i in range(1, bins + 1)]
    frame = spark.createDataFrame(grid, "Field string, bin int, lower double, upper double")
    return (frame.join(counts, ["Field", "bin"], "left")
                 .select("Field", "bin", "lower", "upper",
                         F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def exact_quantiles(df: DataFrame, fields: Sequence[str], probs: Sequence[float]) -> dict:
    """{field: [quantile for each p]} with linear interpolation; None for an empty field."""
    found = quantiles.exact_quantiles(long_values(df, fields), ["Field"], "value", probs)
    return {f: (found[(f,)][1] if (f,) in found else None) for f in fields}


def box_summary(df: DataFrame, field: str) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count of one field."""
    q = exact_quantiles(df, [field], [0.25, 0.5, 0.75])[field]
    spark = df.sparkSession
    schema = ("n long, q1 double, median double, q3 double, iqr double, lower_whisker double, "
              "upper_whisker double, outliers long")
    c = F.col(field).cast("double")
    if q is None:
        return spark.createDataFrame([(0, None, None, None, None, None, None, 0)], schema)
    q1, med, q3 = q
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    return df.agg(
        F.count(c).cast("long").alias("n"), F.lit(q1).alias("q1"), F.lit(med).alias("median"),
        F.lit(q3).alias("q3"), F.lit(iqr).alias("iqr"),
        F.min(F.when(c >= lo, c)).alias("lower_whisker"),
        F.max(F.when(c <= hi, c)).alias("upper_whisker"),
        F.count_if((c < lo) | (c > hi)).cast("long").alias("outliers"))


def iqr_flags(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Per row, whether each field's value lies outside its interquartile fences."""
    q = exact_quantiles(df, fields, [0.25, 0.75])
    cols = [F.col(key)]
    for f in fields:
        c = F.col(f).cast("double")
        if q[f] is None:
            flag = F.lit(False)
        else:
            q1, q3 = q[f]
            iqr = q3 - q1
            flag = F.coalesce((c < q1 - 1.5 * iqr) | (c > q3 + 1.5 * iqr), F.lit(False))
        cols.append(flag.alias(f"{f}_outlier"))
    return df.select(*cols)


def kernel_density(df: DataFrame, fields: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density of each field on an evenly spaced grid from min to max.

    Bandwidth is the sample standard deviation times n^(-1/5). Rows are first
    counted per distinct (field, value), a partial aggregate whose size is
    bounded by the value domain (prices, areas and day counts repeat
    heavily), so only distinct values are expanded over the grid, each
    weighted by its count, and summed by a partial aggregate into
    (field, grid point) sums. Grid parameters are one small row per field.
    """
    ranges = field_ranges(df, fields)
    spark = df.sparkSession
    usable = [f for f in fields if ranges[f][0] and ranges[f][1] < ranges[f][2]]
    if not usable:
        return spark.createDataFrame([], "Field string, j int, x double, density double")
    params = spark.createDataFrame(
        [(f, ranges[f][1], (ranges[f][2] - ranges[f][1]) / (points - 1),
          ranges[f][3] * ranges[f][0] ** (-0.2), float(ranges[f][0])) for f in usable],
        "Field string, lo double, step double, h double, n double")
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j")
    weighted = long_values(df, usable).groupBy("Field", "value").agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    expanded = (weighted.join(F.broadcast(params), "Field")
                .select("Field", "value", "w", "lo", "step", "h", "n", grid)
                .withColumn("x", F.col("lo") + F.col("j") * F.col("step")))
    z = (F.col("x") - F.col("value")) / F.col("h")
    sums = expanded.groupBy("Field", "j").agg(
        F.first("x").alias("x"), F.first("h").alias("h"), F.first("n").alias("n"),
        F.sum(F.col("w") * F.exp(F.lit(-0.5) * z * z)).alias("s"))
    return sums.select("Field", F.col("j").cast("int"), "x",
                       (F.col("s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))))
                       .alias("density"))


def correlations(df: DataFrame, group: str, variables: Sequence[str]) -> DataFrame:
    """(group, var_a, var_b, n, correlation) for unordered pairs, null when a side is constant."""
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    aggs = [F.count(F.lit(1)).cast("long").alias("__n")]
    for i, (a, b) in enumerate(pairs):
        # corr divides by zero under ANSI mode when a side is constant; this gives null.
        aggs.append(F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
                    .alias(f"__c{i}"))
    stacked = F.inline(F.array(*[F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                                          F.col(f"__c{i}").alias("correlation"))
                                 for i, (a, b) in enumerate(pairs)]))
    return (df.groupBy(group).agg(*aggs).select(group, F.col("__n").alias("n"), stacked)
              .select(group, "var_a", "var_b", "n", "correlation"))


def pair_bin_counts(df: DataFrame, group: str, variables: Sequence[str], bins: int = 20) -> DataFrame:
    """Joint (and marginal, var_a = var_b) bin counts of variable pairs within each group.

    Bins span each variable's range over the whole frame. Each row emits one
    entry per pair of variables (a fixed number), never pairs of rows.
    """
    ranges = field_ranges(df, variables)
    binned = df.select(group, *[
        (bin_index(F.col(v).cast("double"), ranges[v][1], ranges[v][2], bins)
         if ranges[v][0] else F.lit(None).cast("int")).alias(v) for v in variables])
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i:]]
    stacked = F.inline(F.array(*[F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                                          F.col(a).alias("bin_a"), F.col(b).alias("bin_b"))
                                 for a, b in pairs]))
    return (binned.select(group, stacked)
                  .filter(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
                  .groupBy(group, "var_a", "var_b", "bin_a", "bin_b")
                  .agg(F.count(F.lit(1)).cast("long").alias("count")))


def price_features(df: DataFrame, key: str) -> DataFrame:
    """Close-to-original, close-to-list and per-square-foot price; null unless the divisor is positive."""
    def ratio(num: str, den: str) -> Column:
        if num not in df.columns or den not in df.columns:
            return F.lit(None).cast("double")
        n, d = F.col(num).cast("double"), F.col(den).cast("double")
        return F.when(n.isNotNull() & (d > 0), n / d)
    return df.select(key, ratio("ClosePrice", "OriginalListPrice").alias("close_to_original"),
                     ratio("ClosePrice", "ListPrice").alias("close_to_list"),
                     ratio("ClosePrice", "LivingArea").alias("price_per_sqft"))


def city_price_quantiles(df: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of close price per city (exact count)."""
    from realtyflow.functions.text import fill_unknown
    prices = df.select(fill_unknown("City").alias("City"),
                       F.col("ClosePrice").cast("double").alias("p")).filter(F.col("p").isNotNull())
    return (prices.groupBy("City")
                  .agg(F.count(F.lit(1)).cast("long").alias("n"),
                       F.percentile_approx("p", [0.5, 0.9], accuracy).alias("__q"))
                  .select("City", "n", F.col("__q")[0].alias("median"),
                          F.col("__q")[1].alias("p90")))
