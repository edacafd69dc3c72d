"""Student's t and F tail probabilities for regression reports.

Evaluated on the driver for a handful of coefficients, by the mathematics
library that Spark itself ships.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def _math3():
    return SparkSession.active()._jvm.org.apache.commons.math3


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with df degrees of freedom."""
    if math.isnan(t):
        return math.nan
    if math.isinf(t):
        return 0.0
    # The tail itself, not one minus the rest, so that tiny values survive.
    return _math3().special.Beta.regularizedBeta(df / (df + t * t), df / 2.0, 0.5)


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t."""
    return _math3().distribution.TDistribution(float(df)).inverseCumulativeProbability(float(p))


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if math.isnan(f):
        return math.nan
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return _math3().special.Beta.regularizedBeta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)
