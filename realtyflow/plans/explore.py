"""Exploration of curated sales: distributions, histograms, density, outliers, price ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from realtyflow.operators import stats
from realtyflow.plans.curation import curated_ledger
from realtyflow.schema import KEY, SOLD
from realtyflow.sources.tables import Workspace

SALE_FIELDS = ("ClosePrice", "LivingArea", "DaysOnMarket")


def curated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return curated_ledger(Workspace(spark, source_dir), SOLD)


def distribution_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact min, max, mean, median and percentiles of sale price, area and days on market."""
    return stats.distribution_stats(curated_sales(spark, source_dir), SALE_FIELDS)


def approx_distribution_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same statistics with approximate quantiles, for very large inputs."""
    return stats.distribution_stats(curated_sales(spark, source_dir), SALE_FIELDS,
                                    approximate=True)


def distribution_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifty equal-width bins with counts for each sale field."""
    return stats.histograms(curated_sales(spark, source_dir), SALE_FIELDS, bins=50)


def close_price_box_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of sale price."""
    return stats.box_summary(curated_sales(spark, source_dir), "ClosePrice")


def distribution_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density of each sale field on a 200-point grid."""
    return stats.kernel_density(curated_sales(spark, source_dir), SALE_FIELDS, points=200)


def iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale, whether price, area or days on market fall outside the IQR fences."""
    return stats.iqr_flags(curated_sales(spark, source_dir), KEY, SALE_FIELDS)


def price_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale: close-to-original, close-to-list and per-square-foot price."""
    return stats.price_features(curated_sales(spark, source_dir), KEY)


def approx_city_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of sale price per city."""
    return stats.city_price_quantiles(curated_sales(spark, source_dir))


# DuckDB statements of the exact distribution queries.

def _duckdb_sql():
    from realtyflow.plans import sql_text as q
    from realtyflow.schema import SOLD
    sales = (f"WITH {q.sold_cte()}, v AS (SELECT ListingKey, {q.num('ClosePrice')} AS ClosePrice, "
             f"{q.num('LivingArea')} AS LivingArea, {q.num('DaysOnMarket')} AS DaysOnMarket FROM sold) ")
    stats_sql = sales + " UNION ALL ".join(
        f"SELECT '{f}' AS Field, min({f}) AS Min, max({f}) AS Max, avg({f}) AS Mean, "
        f"quantile_cont({f}, 0.5) AS Median, quantile_cont({f}, 0.1) AS P10, "
        f"quantile_cont({f}, 0.25) AS P25, quantile_cont({f}, 0.5) AS P50, "
        f"quantile_cont({f}, 0.75) AS P75, quantile_cont({f}, 0.9) AS P90 FROM v" for f in SALE_FIELDS)
    box = sales + (
        ", q AS (SELECT quantile_cont(ClosePrice, 0.25) AS q1, quantile_cont(ClosePrice, 0.5) AS med, "
        "quantile_cont(ClosePrice, 0.75) AS q3 FROM v) "
        "SELECT count(ClosePrice)::BIGINT AS n, any_value(q1) AS q1, any_value(med) AS median, "
        "any_value(q3) AS q3, any_value(q3 - q1) AS iqr, "
        "min(ClosePrice) FILTER (WHERE ClosePrice >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, "
        "max(ClosePrice) FILTER (WHERE ClosePrice <= q3 + 1.5 * (q3 - q1)) AS upper_whisker, "
        "count(*) FILTER (WHERE ClosePrice < q1 - 1.5 * (q3 - q1) OR ClosePrice > q3 + 1.5 * (q3 - q1))::BIGINT "
        "AS outliers FROM v, q")
    return stats_sql, box


DISTRIBUTION_STATS_SQL, CLOSE_PRICE_BOX_SUMMARY_SQL = _duckdb_sql()


def _more_duckdb_sql():
    from realtyflow.plans import sql_text as q
    sales = (f"WITH {q.sold_cte()}, v AS (SELECT ListingKey, {q.num('ClosePrice')} AS ClosePrice, "
             f"{q.num('LivingArea')} AS LivingArea, {q.num('DaysOnMarket')} AS DaysOnMarket FROM sold)")
    fences = ", ".join(f"quantile_cont({f}, 0.25) AS {f}_q1, quantile_cont({f}, 0.75) AS {f}_q3"
                       for f in SALE_FIELDS)
    flags = ", ".join(
        f"coalesce({f} < {f}_q1 - 1.5 * ({f}_q3 - {f}_q1) OR {f} > {f}_q3 + 1.5 * ({f}_q3 - {f}_q1), "
        f"false) AS {f}_outlier" for f in SALE_FIELDS)
    iqr = f"{sales}, q AS (SELECT {fences} FROM v) SELECT ListingKey, {flags} FROM v, q"
    hist_parts = []
    for f in SALE_FIELDS:
        hist_parts.append(
            f"SELECT '{f}' AS Field, b.i::INT AS bin, r.lo + (b.i - 1) * r.w AS lower, "
            f"r.lo + b.i * r.w AS upper, count(v.{f})::BIGINT AS count "
            f"FROM (SELECT min({f}) AS lo, (max({f}) - min({f})) / 50 AS w FROM v) r "
            "CROSS JOIN range(1, 51) b(i) "
            f"LEFT JOIN v ON v.{f} IS NOT NULL AND (CASE WHEN r.w = 0 THEN 1 ELSE "
            f"least(greatest(floor((v.{f} - r.lo) / r.w)::INT + 1, 1), 50) END) = b.i "
            "WHERE r.lo IS NOT NULL GROUP BY ALL")
    hist = f"{sales} " + " UNION ALL ".join(hist_parts)
    return iqr, hist


IQR_OUTLIERS_SQL, DISTRIBUTION_HISTOGRAMS_SQL = _more_duckdb_sql()


def _price_features_sql():
    from realtyflow.plans import sql_text as q

    def ratio(num, den):
        n, d = q.num(num), q.num(den)
        return f"CASE WHEN {n} IS NOT NULL AND {d} > 0 THEN {n} / {d} END"
    return (f"WITH {q.sold_cte()} SELECT ListingKey, "
            f"{ratio('ClosePrice', 'OriginalListPrice')} AS close_to_original, "
            f"{ratio('ClosePrice', 'ListPrice')} AS close_to_list, "
            f"{ratio('ClosePrice', 'LivingArea')} AS price_per_sqft FROM sold")


PRICE_FEATURES_SQL = _price_features_sql()
