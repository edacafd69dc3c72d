"""What speeds up or slows down a sale: proportional hazards regression, one baseline per property type.

Listings that have not sold count for as long as they were watched. Every
step of the fit reads the listings once, adds them up per property type and
day, and returns one row of sums to the driver.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_STEPS = 60
# Relative to the measures' own spread: a step this small ends the fit, information this low per sale means none.
SMALL_STEP = 1e-9
LEAST_INFORMATION = 1e-9


class NoSingleMaximum(ValueError):
    """The sales don't determine the coefficients."""


def _sums(scaled: DataFrame, at: np.ndarray):
    """(log likelihood, its gradient, the negated second derivatives) at the given coefficients."""
    n = len(at)
    pairs = list(combinations_with_replacement(range(n), 2))
    z = [F.col(f"z{i}") for i in range(n)]
    weight = F.exp(sum((F.lit(float(b)) * x for b, x in zip(at, z)), F.lit(0.0)))
    weighted = {"s": F.lit(1.0)} | {f"s{i}": z[i] for i in range(n)} | {f"s{i}_{j}": z[i] * z[j] for i, j in pairs}
    daily = scaled.withColumn("w", weight).groupBy("PropertyType", "day").agg(
        *[F.sum(F.col("w") * value).alias(name) for name, value in weighted.items()],
        F.count_if("sold").alias("sales"), *[F.sum(F.when(F.col("sold"), x)).alias(f"sold{i}") for i, x in enumerate(z)])
    later = Window.partitionBy("PropertyType").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = daily.select("sales", *[f"sold{i}" for i in range(n)], *[F.sum(name).over(later).alias(name) for name in weighted]).filter("sales > 0")
    mean = [F.col(f"s{i}") / F.col("s") for i in range(n)]
    own = sum((F.lit(float(b)) * F.col(f"sold{i}") for i, b in enumerate(at)), F.lit(0.0))
    row = at_risk.agg(
        F.sum(own - F.col("sales") * F.ln("s")),
        *[F.sum(F.col(f"sold{i}") - F.col("sales") * mean[i]) for i in range(n)],
        *[F.sum(F.col("sales") * (F.col(f"s{i}_{j}") / F.col("s") - mean[i] * mean[j])) for i, j in pairs]).first()
    values = np.array([math.nan if v is None else v for v in row], dtype=float)
    information = np.zeros((n, n))
    for (i, j), value in zip(pairs, values[1 + n:]):
        information[i, j] = information[j, i] = value
    return values[0], values[1:1 + n], information


def sale_speed(timed: DataFrame, measures: list[str]) -> DataFrame:
    """(term, coefficient, std_error, z, p_value) per measure; above 0 means faster sales.

    ``timed`` has PropertyType, sold, day and the measures, without nulls; it
    is read once per step, so pass a written table. Sales of one day and type
    are compared with the same listings: all that were unsold until then.
    Fails with NoSingleMaximum if no finite coefficients fit best, or several do.
    """
    spread = timed.agg(F.count_if("sold").alias("sales"), *[F.avg(m).alias(f"mean{i}") for i, m in enumerate(measures)],
                       *[F.stddev_pop(m).alias(f"scale{i}") for i, m in enumerate(measures)]).first()
    scale = np.array([spread[f"scale{i}"] or 0.0 for i in range(len(measures))])
    if not spread["sales"] or not (scale > 0).all():
        raise NoSingleMaximum("no sale, or a measure that is the same for all listings")
    scaled = timed.select("PropertyType", "sold", "day", *[
        ((F.col(m) - spread[f"mean{i}"]) / float(scale[i])).alias(f"z{i}") for i, m in enumerate(measures)])

    at = np.zeros(len(measures))
    likelihood, gradient, information = _sums(scaled, at)
    for _ in range(MOST_STEPS):
        if not np.isfinite(information).all() or np.linalg.eigvalsh(information)[0] < LEAST_INFORMATION * spread["sales"]:
            raise NoSingleMaximum("the sales don't tell the measures' effects apart, or one measure alone decides which listing sells first")
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < SMALL_STEP:
            break
        # Far from the maximum a whole step can lead past it.
        tried = _sums(scaled, at + step)
        while not tried[0] >= likelihood - 1e-9 * abs(likelihood):
            step = step / 2
            tried = _sums(scaled, at + step)
        at = at + step
        likelihood, gradient, information = tried
    else:
        raise NoSingleMaximum(f"no maximum within {MOST_STEPS} steps")
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    rows = [(m, float(b / s), float(e / s), float(b / e), math.erfc(abs(b / e) / math.sqrt(2)))
            for m, b, e, s in zip(measures, at, errors, scale)]
    return timed.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double, z double, p_value double")
