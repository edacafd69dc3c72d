"""What earlier sales say about a home's price, to learn how far such estimates can be trusted.

Every sale is estimated from the sales of earlier months alone. The baseline
is the usual rule of thumb, a median price per square foot. The estimate
multiplies a level of the property type, a power of the living area and an
effect of the city that all types share, so that a city with few sales of one
type still learns from the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.coerce import month_key
from realtyflow.operators.quantiles import exact_medians
from realtyflow.schema import KEY

# A city's effect counts as if this many more sales had been sold at the usual price of their type.
USUAL_SALES = 1
SUMS = ("n", "x", "y", "xx", "xy")


def _levels(earlier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(Month, kind, slope, level) and (Month, City, effect) from the sums of earlier sales' log areas x and log prices y."""
    def totals(df, *keys):
        return df.groupBy(*keys).agg(*[F.sum(s).alias(s) for s in SUMS])

    kinds = totals(earlier, "Month", "kind")
    slopes = kinds.groupBy("Month").agg(F.sum(F.col("xx") - F.col("x") * F.col("x") / F.col("n")).alias("spread"),
                                        F.sum(F.col("xy") - F.col("x") * F.col("y") / F.col("n")).alias("shared"))
    # Where all areas of a type are equal, rounding is all that is left; the price then goes with the area.
    slopes = slopes.select("Month", F.when(F.col("spread") > 1e-6, F.col("shared") / F.col("spread")).otherwise(1.0).alias("slope"))
    rest = F.col("y") - F.col("slope") * F.col("x")
    first = kinds.join(F.broadcast(slopes), "Month").select("Month", "kind", "slope", (rest / F.col("n")).alias("level"))
    leveled = earlier.join(first, ["Month", "kind"])
    effects = leveled.groupBy("Month", "City").agg(
        (F.sum(rest - F.col("level") * F.col("n")) / (F.sum("n") + USUAL_SALES)).alias("effect"))
    # Types are sold in different cities: their levels once more, with the cities known.
    levels = leveled.join(effects, ["Month", "City"]).groupBy("Month", "kind", "slope").agg(
        (F.sum(rest - F.col("effect") * F.col("n")) / F.sum("n")).alias("level"))
    return levels, effects


def estimate_sales(sold: DataFrame) -> DataFrame:
    """(ListingKey, Month, ClosePrice, baseline, estimate) of every sale whose type was sold in an earlier month.

    Sales need a CloseDate and a finite price and area above 0. A null
    PropertyType is a type of its own. Sales are added up per type, city and
    month, and only those sums are repeated for every later month. The exact
    medians of the baseline need each sale's value in every later month.
    """
    usable = " and ".join(f"{c} > 0 and {c} < double('infinity')" for c in ("ClosePrice", "LivingArea"))
    # With its mark, no text equals the type of sales without one.
    kind = F.coalesce(F.concat(F.lit("="), "PropertyType"), F.lit(""))
    sales = sold.filter(usable).filter("CloseDate is not null").select(
        KEY, month_key("CloseDate").alias("Month"), kind.alias("kind"), "City", "ClosePrice", "LivingArea")
    months = sorted(r[0] for r in sales.select("Month").distinct().collect())

    def for_later_months(df):
        later = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<string>"), lambda m: m > F.col("Month"))
        return df.withColumn("Month", F.explode(later))

    x, y = F.ln("LivingArea"), F.ln("ClosePrice")
    sums = dict(zip(SUMS, (F.count(F.lit(1)), F.sum(x), F.sum(y), F.sum(x * x), F.sum(x * y))))
    monthly = sales.groupBy("Month", "kind", "City").agg(*[s.alias(name) for name, s in sums.items()])
    earlier = for_later_months(monthly).groupBy("Month", "kind", "City").agg(*[F.sum(s).alias(s) for s in SUMS])
    levels, effects = _levels(earlier)

    per_area = for_later_months(sales.select("Month", "kind", "City", (F.col("ClosePrice") / F.col("LivingArea")).alias("per_area")))
    in_city = exact_medians(per_area, ["Month", "kind", "City"], "per_area", "in_city")
    anywhere = exact_medians(per_area, ["Month", "kind"], "per_area", "anywhere")
    known = (sales.join(anywhere.join(levels, ["Month", "kind"]), ["Month", "kind"])
             .join(in_city, ["Month", "kind", "City"], "left").join(effects, ["Month", "City"], "left"))
    price = F.exp(F.col("level") + F.col("slope") * x + F.coalesce("effect", F.lit(0.0)))
    return known.select(KEY, "Month", "ClosePrice", (F.col("LivingArea") * F.coalesce("in_city", "anywhere")).alias("baseline"),
                        # Whole cents, so that the order of sums doesn't show.
                        F.greatest(F.round(price, 2), F.lit(0.01)).alias("estimate"))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """(Month, sales, estimate_error, baseline_error): median relative errors per close month."""
    off = lambda c: F.abs(F.col(c) / F.col("ClosePrice") - 1).alias(c)
    errors = estimates.select("Month", off("estimate"), off("baseline"))
    report = errors.groupBy("Month").agg(F.count(F.lit(1)).alias("sales"))
    for side in ("estimate", "baseline"):
        report = report.join(exact_medians(errors, ["Month"], side, f"{side}_error"), "Month")
    return report
