"""Model input, regression diagnostics and market segments of sold rows.

Only matrices sized by the number of features (moments, coefficients) and
per-cluster profiles reach the driver; every pass over rows is a Spark
aggregate or an MLlib fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.functions.distributions import f_upper_tail, t_quantile, t_two_sided_p
from realtyflow.schema import KEY, RATE

MODEL_FEATURES = ("ClosePrice", "LivingArea", "DaysOnMarket", RATE, "BedroomsTotal",
                  "BathroomsTotal", "OriginalListPrice")
VIF_FEATURES = ("LivingArea", "BedroomsTotal", "BathroomsTotal", "OriginalListPrice")
OLS_TERMS = ("LivingArea", "BedroomsTotal", "OriginalListPrice", RATE,
             "LivingArea_x_BedroomsTotal", "OriginalListPrice_x_rate_30yr_fixed")
CLUSTER_FEATURES = ("ClosePrice", "LivingArea", "DaysOnMarket")

# Market segment names, from cheapest to dearest cluster.
ENTRY_LEVEL = "entry-level"
LUXURY = "luxury"
SLOW_MOVING = "slow-moving"
INVESTMENT = "investment"


class SampleTooSmall(ValueError):
    """Fewer complete rows than the requested sample size."""


def model_features(curated: DataFrame) -> DataFrame:
    """ListingKey and the seven model features as doubles; rows with a null or infinite one are left out."""
    bath = "BathroomsTotal" if "BathroomsTotal" in curated.columns else "BathroomsTotalInteger"
    source = {f: f for f in MODEL_FEATURES}
    source["BathroomsTotal"] = bath
    cols = [F.col(KEY)]
    for f in MODEL_FEATURES:
        src = source[f]
        c = F.col(src).cast("double") if src in curated.columns else F.lit(None).cast("double")
        cols.append(c.alias(f))
    complete = F.lit(True)
    for f in MODEL_FEATURES:
        c = F.col(f)
        complete = complete & c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return curated.select(*cols).filter(complete)


def fixed_size_sample(df: DataFrame, n: int, seed: int = 42, slack: float = 2.0) -> DataFrame:
    """Exactly n rows: those with the smallest md5 of 'seed:ListingKey', ties by key.

    The rank depends only on the key, so the sample does not depend on
    partitioning. md5 is uniform, so rows whose hash prefix falls below the
    share ``slack * n / rows`` of the prefix space are a candidate set of
    about ``slack * n`` rows; every row outside it hashes higher than every
    row inside, so if it holds at least n rows the n smallest are all in it
    and the final top-n merges only the candidates, not n rows from every
    partition. Otherwise the whole input is ranked.
    """
    total = df.count()
    if total < n:
        raise SampleTooSmall(f"fewer than {n} complete rows to sample ({total})")
    rank = F.md5(F.concat(F.lit(f"{seed}:"), F.col(KEY)))
    ranked = df.withColumn("__rank", rank)
    share = min(1.0, slack * n / total + 8.0 * math.sqrt(n) / total)
    if share < 1.0:
        prefix = F.conv(F.substring("__rank", 1, 8), 16, 10).cast("long")
        candidates = ranked.filter(prefix < F.lit(int(share * (1 << 32))))
        if candidates.count() >= n:
            ranked = candidates
    return ranked.orderBy("__rank", KEY).limit(n).drop("__rank")


def rate_band(sample: DataFrame) -> DataFrame:
    """Low rate at or below the sample's median rate (over rows), else high rate."""
    from realtyflow.operators.quantiles import exact_quantiles
    found = exact_quantiles(sample, [], RATE, [0.5])
    cutoff = found[()][1][0] if found else None
    return sample.select(KEY, RATE, F.lit(cutoff).cast("double").alias("cutoff"),
                         F.when(F.col(RATE) <= F.lit(cutoff), "Low rate").otherwise("High rate")
                          .alias("MortgageRateBand"))


def moments(df: DataFrame, columns: Sequence[str]):
    """(n, means, population covariance matrix) of columns in one pass."""
    k = len(columns)
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.avg(c).alias(f"__m{i}") for i, c in enumerate(columns)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(columns[i], columns[j]).alias(f"__c{i}_{j}"))
    row = df.agg(*aggs).first()
    means = np.array([row[f"__m{i}"] if row[f"__m{i}"] is not None else math.nan
                      for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"__c{i}_{j}"]
            cov[i, j] = cov[j, i] = math.nan if v is None else v
    return row["__n"], means, cov


def _r_squared_on_others(cov: np.ndarray, i: int) -> float:
    var = cov[i, i]
    if not var > 0:
        return 1.0
    others = [j for j in range(cov.shape[0]) if j != i]
    sub = cov[np.ix_(others, others)]
    c = cov[others, i]
    scale = np.sqrt(np.where(np.diag(sub) > 0, np.diag(sub), 1.0))
    beta = np.linalg.lstsq(sub / np.outer(scale, scale), c / scale, rcond=None)[0] / scale
    return float(min(1.0, max(0.0, beta @ c / var)))


def variance_inflation(df: DataFrame, features: Sequence[str] = VIF_FEATURES):
    """[(feature, VIF, assessment)]: 1 / (1 - R^2) on the other features with an intercept."""
    _, _, cov = moments(df, features)
    out = []
    for i, f in enumerate(features):
        r2 = _r_squared_on_others(cov, i)
        vif = math.inf if 1.0 - r2 <= 1e-12 else 1.0 / (1.0 - r2)
        out.append((f, vif, "Severe (VIF > 5)" if vif > 5 else "Acceptable"))
    return out


def with_interactions(df: DataFrame) -> DataFrame:
    """Area x bedrooms and original price x rate, on the raw scale."""
    return df.withColumns({
        "LivingArea_x_BedroomsTotal": F.col("LivingArea") * F.col("BedroomsTotal"),
        "OriginalListPrice_x_rate_30yr_fixed": F.col("OriginalListPrice") * F.col(RATE),
    })


class OlsFit:
    """Ordinary least squares of y on an intercept and terms, from two aggregate passes."""

    def __init__(self, df: DataFrame, y: str, terms: Sequence[str]):
        cols = list(terms) + [y]
        n, means, cov = moments(df, cols)
        k = len(terms)
        sxx, sxy = cov[:k, :k], cov[:k, k]
        scale = np.sqrt(np.where(np.diag(sxx) > 0, np.diag(sxx), 1.0))
        corr = sxx / np.outer(scale, scale)
        inv_corr = np.linalg.pinv(corr)
        beta = (inv_corr @ (sxy / scale)) / scale
        intercept = means[k] - beta @ means[:k]
        self.n, self.k = int(n), k
        self.terms = ["const", *terms]
        self.coef = np.concatenate([[intercept], beta])
        pred = F.lit(float(intercept))
        for t, b in zip(terms, beta):
            pred = pred + F.lit(float(b)) * F.col(t)
        resid = (F.col(y) - pred).alias("__r")
        r = df.select(resid).agg(F.sum(F.col("__r") * F.col("__r")).alias("ssr"),
                                 F.skewness("__r").alias("skew"),
                                 F.kurtosis("__r").alias("kurt")).first()
        self.ssr = float(r["ssr"])
        self.sst = float(n * cov[k, k])
        self.residual_skew = r["skew"]
        self.residual_kurtosis = None if r["kurt"] is None else r["kurt"] + 3.0
        self.df_resid = self.n - k - 1
        sigma2 = self.ssr / self.df_resid
        inv_sxx = inv_corr / np.outer(scale, scale) / n
        var_beta = sigma2 * np.diag(inv_sxx)
        var_b0 = sigma2 * (1.0 / n + means[:k] @ inv_sxx @ means[:k])
        self.std_error = np.sqrt(np.concatenate([[var_b0], var_beta]))

    def coefficients(self):
        tq = t_quantile(0.975, self.df_resid)
        rows = []
        for name, b, se in zip(self.terms, self.coef, self.std_error):
            t = b / se if se > 0 else math.inf
            rows.append((name, float(b), float(se), float(t),
                         float(t_two_sided_p(t, self.df_resid)),
                         float(b - tq * se), float(b + tq * se)))
        return rows

    def fit_statistics(self):
        n, k, dfr = self.n, self.k, self.df_resid
        r2 = 1.0 - self.ssr / self.sst if self.sst > 0 else math.nan
        adj = 1.0 - (1.0 - r2) * (n - 1) / dfr
        f = (r2 / k) / ((1.0 - r2) / dfr) if r2 < 1 else math.inf
        ll = -n / 2.0 * (math.log(2 * math.pi * self.ssr / n) + 1.0)
        p = k + 1
        return (n, k, dfr, r2, adj, f, f_upper_tail(f, k, dfr), ll, 2 * p - 2 * ll,
                p * math.log(n) - 2 * ll, self.residual_skew, self.residual_kurtosis)


def standardize(df: DataFrame, features: Sequence[str] = CLUSTER_FEATURES) -> DataFrame:
    """Z-scores with the mean and population deviation; a constant feature gives 0."""
    row = df.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                 *[F.stddev_pop(f).alias(f"s_{f}") for f in features]).first()
    cols = [F.col(KEY)]
    for f in features:
        m, s = row[f"m_{f}"], row[f"s_{f}"]
        if s is None or not s > 0:
            cols.append(F.lit(0.0).alias(f"{f}_z"))
        else:
            cols.append(((F.col(f) - F.lit(m)) / F.lit(s)).alias(f"{f}_z"))
    return df.select(*cols)


def kmeans_segments(zscores: DataFrame, k: int = 4, seed: int = 42, starts: int = 10,
                    max_iter: int = 300) -> DataFrame:
    """Best of several k-means fits (lowest cost) on the z-scores.

    Clusters are numbered 0..k-1 by ascending mean of the first feature's
    z-score (price), so numbering does not depend on the starts.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    zcols = [c for c in zscores.columns if c.endswith("_z")]
    data = VectorAssembler(inputCols=zcols, outputCol="features").transform(zscores).persist()
    try:
        def fit(start: int):
            model = KMeans(k=k, seed=seed + start, maxIter=max_iter, tol=1e-6,
                           featuresCol="features", predictionCol="raw_cluster").fit(data)
            return model.summary.trainingCost, start, model
        # The starts are independent Spark jobs; submitting them together keeps
        # the executors busy between the short iterations of each fit.
        with ThreadPoolExecutor(max_workers=min(starts, 4)) as pool:
            fits = list(pool.map(fit, range(starts)))
        best = min(fits, key=lambda f: (f[0], f[1]))
        best = (best[0], best[2])
        centers = best[1].clusterCenters()
        order = sorted(range(len(centers)), key=lambda c: (centers[c][0], c))
        renumber = {old: new for new, old in enumerate(order)}
        mapping = F.create_map(*[x for old, new in renumber.items()
                                 for x in (F.lit(old), F.lit(new))])
        return (best[1].transform(data)
                .select(KEY, mapping[F.col("raw_cluster")].alias("Cluster"), *zcols))
    finally:
        data.unpersist()


def cluster_profile(sample: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster: rows and mean price, area and days on market (raw scale)."""
    joined = sample.join(clusters.select(KEY, "Cluster"), KEY)
    return joined.groupBy("Cluster").agg(
        F.count(F.lit(1)).cast("long").alias("Records"),
        F.avg("ClosePrice").alias("MeanClosePrice"),
        F.avg("LivingArea").alias("MeanLivingArea"),
        F.avg("DaysOnMarket").alias("MeanDaysOnMarket"))


def label_segments(profile: DataFrame) -> DataFrame:
    """Cheapest cluster entry-level, dearest luxury; of the middle two, the slower (the
    cheaper on a tie) slow-moving and the other investment/upgrade."""
    by_price = Window.orderBy("MeanClosePrice", "Cluster")
    ranked = profile.withColumn("__p", F.row_number().over(by_price))
    total = F.max("__p").over(Window.partitionBy())
    ranked = ranked.withColumn("__k", total)
    middle = (F.col("__p") > 1) & (F.col("__p") < F.col("__k"))
    by_slowness = Window.partitionBy(middle).orderBy(F.col("MeanDaysOnMarket").desc(), "__p")
    ranked = ranked.withColumn("__s", F.row_number().over(by_slowness))
    label = (F.when(F.col("__p") == 1, ENTRY_LEVEL)
              .when(F.col("__p") == F.col("__k"), LUXURY)
              .when(F.col("__s") == 1, SLOW_MOVING)
              .otherwise(INVESTMENT))
    return ranked.select("Cluster", "Records", "MeanClosePrice", "MeanLivingArea",
                         "MeanDaysOnMarket", label.alias("MarketSegment")).orderBy("MeanClosePrice", "Cluster")
