"""One name per city for all the ways its name is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.text import strip_text
from realtyflow.operators.joins import bounded_broadcast

UNKNOWN = "Unknown"
# Some exports append this word to the city of a sale.
_SOLD_WORD = r"(?U)\s+[Ss][Oo][Ll][Dd]$"


def city_spelling(city: Column | str) -> Column:
    """City text without surrounding white space and without a final word 'Sold', unless that is all."""
    return F.regexp_replace(strip_text(city), _SOLD_WORD, "")


def city_names(cities: DataFrame) -> DataFrame:
    """(City, city_name, rows): every distinct text of column City with its city's name.

    Spellings that are equal in lower case are one city, and its most frequent
    spelling is its name (the smallest in binary order on a tie). Blank text is
    'Unknown'; nulls are left out.
    """
    texts = cities.filter(F.col("City").isNotNull()).groupBy("City").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    texts = texts.withColumn("__spelling", city_spelling("City")).withColumn("__city", F.lower("__spelling"))
    spellings = texts.groupBy("__city", "__spelling").agg(F.sum("rows").alias("__n"))
    names = (spellings.groupBy("__city")
             .agg(F.min(F.struct((-F.col("__n")).alias("n"), "__spelling")).alias("__best"))
             .select("__city", F.when(F.col("__city") == "", UNKNOWN)
                     .otherwise(F.col("__best.__spelling")).alias("city_name")))
    return texts.join(names, "__city").select("City", "city_name", "rows")


def with_city_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Column City replaced by the city's name; null is 'Unknown'."""
    known = bounded_broadcast(names.select("City", F.col("city_name").alias("__name")))
    if "City" not in df.columns:
        return df.withColumn("City", F.lit(UNKNOWN))
    return df.join(known, "City", "left").withColumn("City", F.coalesce("__name", F.lit(UNKNOWN))).drop("__name")
