"""Sale price index adjusted for what was sold: a regression with an effect per city, type and month.

Cities can be many, so their effects are eliminated from the normal equations by
sums per city. What is left has one row and column per month, property type and
measure, and is solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.coerce import month_key

MEASURES = ("ln_area", "bedrooms", "bathrooms")
# Singular directions: eigenvalues below this share of the largest.
SINGULAR = 1e-10


def index_input(sales: DataFrame) -> DataFrame:
    """(City, kind, month, ln_price, measures) of the sales that have all of them."""
    kind = F.col("PropertyType") if "PropertyType" in sales.columns else F.lit(None).cast("string")
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    known = finite("ClosePrice") & finite("LivingArea") & finite("BedroomsTotal") & finite("BathroomsTotalInteger")
    return (sales.filter(known & F.col("CloseDate").isNotNull() & (F.col("ClosePrice") > 0) & (F.col("LivingArea") > 0))
            .select("City", kind.alias("kind"), month_key("CloseDate").alias("month"), F.log("ClosePrice").alias("ln_price"),
                    F.log("LivingArea").alias("ln_area"), F.col("BedroomsTotal").alias("bedrooms"), F.col("BathroomsTotalInteger").alias("bathrooms")))


def _normal_equations(rows: DataFrame) -> dict[tuple[str, str], float]:
    """Sums of products of all terms, less what the cities' means explain, by pair of terms."""
    means = rows.agg(*[F.avg(c).alias(c) for c in ("ln_price", *MEASURES)]).first()
    centred = rows.select("City", *[(F.col(c) - means[c]).alias(c) for c in ("ln_price", *MEASURES)],
                          F.concat(F.lit("month "), "month").alias("month"), F.coalesce(F.concat(F.lit("type "), "kind"), F.lit("no type")).alias("kind"))
    term = lambda name, value: F.struct(name.alias("term"), value.alias("value"))
    terms = F.array(term(F.col("month"), F.lit(1.0)), term(F.col("kind"), F.lit(1.0)), *[term(F.lit(c), F.col(c)) for c in ("ln_price", *MEASURES)])
    one = centred.select("City", terms.alias("terms"))
    total = (one.select(F.explode("terms").alias("a"), "terms").select("a", F.explode("terms").alias("b"))
             .groupBy(F.col("a.term").alias("a"), F.col("b.term").alias("b")).agg(F.sum(F.col("a.value") * F.col("b.value")).alias("v")))
    # A city has at most one sum per term, so joining its sums with each other stays small.
    sums = one.select("City", F.explode("terms").alias("t")).groupBy("City", F.col("t.term").alias("term")).agg(F.sum("t.value").alias("v"))
    size = centred.groupBy("City").agg(F.count(F.lit(1)).alias("n"))
    other = sums.select("City", F.col("term").alias("b"), F.col("v").alias("w"))
    explained = sums.join(size, "City").join(other, "City").groupBy(F.col("term").alias("a"), "b").agg((-F.sum(F.col("v") * F.col("w") / F.col("n"))).alias("v"))
    return {(r["a"], r["b"]): r["v"] for r in total.unionByName(explained).groupBy("a", "b").agg(F.sum("v").alias("v")).collect()}


def adjusted_price_index(sales: DataFrame) -> DataFrame:
    """(Month, sales, price_index) from curated sales whose City is already the city's name.

    Least squares of the logarithm of the price on that of the living area, on
    bedrooms and bathrooms, and on one effect per city, property type and
    month. The index is 100 in the month with most sales (the earliest on a
    tie) and null where the data leave a month's difference to it open, as when
    it shares no city with any other month.
    """
    spark = sales.sparkSession
    rows = index_input(sales)
    counts = {r["month"]: r["n"] for r in rows.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = "Month string, sales long, price_index double"
    if not counts:
        return spark.createDataFrame([], schema)
    products = _normal_equations(rows)
    terms = sorted({a for a, _ in products} - {"ln_price"})
    matrix = np.array([[products.get((a, b), 0.0) for b in terms] for a in terms])
    right = np.array([products.get((a, "ln_price"), 0.0) for a in terms])
    # Every term is scaled by its own spread before cities are taken out of account.
    spread = np.sqrt(np.maximum(np.diag(matrix), 0))
    spread[spread <= 1e-7 * max(1.0, spread.max())] = 1.0
    values, vectors = np.linalg.eigh(matrix / np.outer(spread, spread))
    kept = values > SINGULAR * max(values.max(), 1e-300)
    effects = vectors[:, kept] @ ((vectors[:, kept].T @ (right / spread)) / values[kept]) / spread
    base = min(counts, key=lambda m: (-counts[m], m))
    result = []
    for month in sorted(counts):
        difference = np.zeros(len(terms))
        difference[terms.index(f"month {month}")] += 1
        difference[terms.index(f"month {base}")] -= 1
        scaled = difference / spread
        is_open = np.linalg.norm(vectors[:, ~kept].T @ scaled) > 1e-6 * np.linalg.norm(scaled)
        result.append((month, counts[month], None if is_open and month != base else float(100 * np.exp(difference @ effects))))
    return spark.createDataFrame(result, schema)
