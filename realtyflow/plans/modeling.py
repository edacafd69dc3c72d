"""Models of sold rows: a reproducible sample, rate bands, VIF, OLS and k-means segments.

The sample is drawn once per (n, seed) and published, so every model reads
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.operators import models, stats
from realtyflow.plans.curation import curated_ledger
from realtyflow.schema import KEY, RATE, SOLD
from realtyflow.sources.tables import Workspace

SAMPLE_SIZE = 10_000
SAMPLE_SEED = 42
BAND_FIELDS = ("ClosePrice", "LivingArea", "DaysOnMarket")
PAIR_VARIABLES = ("ClosePrice", "LivingArea", "DaysOnMarket", RATE)


def sample(ws: Workspace, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Published sample of n complete sold rows for these inputs."""
    return ws.materialize(
        f"model_sample_n={n}_seed={seed}",
        lambda: models.fixed_size_sample(models.model_features(curated_ledger(ws, SOLD)), n, seed))


def banded_sample(ws: Workspace, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    s = sample(ws, n, seed)
    return s.join(models.rate_band(s).select(KEY, "MortgageRateBand"), KEY)


def ols_fit(ws: Workspace, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> models.OlsFit:
    return models.OlsFit(models.with_interactions(sample(ws, n, seed)), "ClosePrice", models.OLS_TERMS)


def segments(ws: Workspace, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    return ws.materialize(f"kmeans_segments_n={n}_seed={seed}", lambda: models.kmeans_segments(
        models.standardize(sample(ws, n, seed))))


# Queries over a folder of input tables. Each takes the size and the seed of the sample too.

def model_input_sample(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly n complete sold rows of the seven model features."""
    return sample(Workspace(spark, source_dir), n, seed)


def median_rate_band(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                     seed: int = SAMPLE_SEED) -> DataFrame:
    """Each sampled sale labelled low- or high-rate against the sample's median rate."""
    return models.rate_band(sample(Workspace(spark, source_dir), n, seed))


def rate_band_distribution(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                           seed: int = SAMPLE_SEED) -> DataFrame:
    """Distribution statistics of price, area and days on market within each rate band."""
    ws = Workspace(spark, source_dir)
    return stats.distribution_stats(banded_sample(ws, n, seed), BAND_FIELDS, group=["MortgageRateBand"])


def pairwise_correlations(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """Pearson correlations of price, area, days on market and rate within each band."""
    ws = Workspace(spark, source_dir)
    return stats.correlations(banded_sample(ws, n, seed), "MortgageRateBand", PAIR_VARIABLES)


def pairwise_bin_counts(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    """Joint and marginal 20-bin counts of the four variables within each band."""
    ws = Workspace(spark, source_dir)
    return stats.pair_bin_counts(banded_sample(ws, n, seed), "MortgageRateBand", PAIR_VARIABLES, bins=20)


def variance_inflation(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    """VIF of area, bedrooms, bathrooms and original price, with a severity label."""
    rows = models.variance_inflation(sample(Workspace(spark, source_dir), n, seed))
    return spark.createDataFrame(rows, "Feature string, VIF double, Assessment string")


def ols_coefficients(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                     seed: int = SAMPLE_SEED) -> DataFrame:
    """Sale-price regression coefficients with errors, t, p-values and 95% intervals."""
    fit = ols_fit(Workspace(spark, source_dir), n, seed)
    return spark.createDataFrame(
        fit.coefficients(), "term string, coefficient double, std_error double, t double, "
                            "p_value double, ci_lower double, ci_upper double")


def ols_fit_statistics(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    """Goodness of fit of the sale-price regression."""
    fit = ols_fit(Workspace(spark, source_dir), n, seed)
    return spark.createDataFrame(
        [fit.fit_statistics()],
        "n long, df_model long, df_resid long, r_squared double, adj_r_squared double, "
        "f_statistic double, f_p_value double, log_likelihood double, aic double, bic double, "
        "residual_skew double, residual_kurtosis double")


def interaction_significance(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Coefficient, p-value and 5% significance of the two interaction terms."""
    coefs = ols_coefficients(spark, source_dir, n, seed)
    return (coefs.filter(F.col("term").isin("LivingArea_x_BedroomsTotal",
                                            "OriginalListPrice_x_rate_30yr_fixed"))
                 .select(F.col("term").alias("Interaction"), F.col("coefficient").alias("Coefficient"),
                         F.col("p_value").alias("PValue"),
                         (F.col("p_value") < 0.05).alias("SignificantAt5Pct")))


def standardized_features(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """Z-scores of sampled price, area and days on market."""
    return models.standardize(sample(Workspace(spark, source_dir), n, seed))


def kmeans_segments(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """Four k-means clusters of the sample's z-scores, best of ten starts."""
    return segments(Workspace(spark, source_dir), n, seed)


def cluster_profile(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """Size and mean price, area and days on market of each cluster."""
    ws = Workspace(spark, source_dir)
    return models.cluster_profile(sample(ws, n, seed), segments(ws, n, seed))


def market_segment_labels(spark: SparkSession, source_dir: str, n: int = SAMPLE_SIZE,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """Clusters named entry-level, luxury, slow-moving and investment."""
    ws = Workspace(spark, source_dir)
    return models.label_segments(models.cluster_profile(sample(ws, n, seed), segments(ws, n, seed)))
