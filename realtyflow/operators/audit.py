"""Quality reports over flagged rows: prevalence, rule counts and review lists.

Every report is one aggregate pass whose result is unpivoted into rows, so
adding a rule adds an expression, not a scan. Shares divide by all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.coerce import month_key, parse_number, parse_timestamp
from realtyflow.functions.text import is_missing_text
from realtyflow.operators.joins import null_safe_semi_join
from realtyflow.schema import (AUDIT_NUMBER_FIELDS, DATE_FIELDS, FLAG_COLUMNS, KEY,
                               LATITUDE_RANGE, LONGITUDE_RANGE)

def numeric_rules():
    """Named sanity rules over typed numbers; a null value never meets a rule."""
    return (
        ("ClosePrice <= 0", F.col("ClosePrice") <= 0),
        ("LivingArea <= 0", F.col("LivingArea") <= 0),
        ("DaysOnMarket < 0", F.col("DaysOnMarket") < 0),
        ("BedroomsTotal < 0", F.col("BedroomsTotal") < 0),
        ("BathroomsTotalInteger < 0", F.col("BathroomsTotalInteger") < 0),
    )


def geo_rules(lat_range=LATITUDE_RANGE, lon_range=LONGITUDE_RANGE):
    """The overlapping parts of the coordinate check; the envelope needs both coordinates."""
    lat, lon = F.col("Latitude"), F.col("Longitude")
    return (
        ("Missing latitude or longitude", lat.isNull() | lon.isNull()),
        ("Latitude or longitude equals zero", (lat == 0) | (lon == 0)),
        ("Longitude > 0", lon > 0),
        ("Outside approximate California envelope",
         lat.isNotNull() & lon.isNotNull()
         & (~lat.between(*lat_range) | ~lon.between(*lon_range))),
    )


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, Column]], name_col: str,
                group: Sequence[str] = ()) -> DataFrame:
    """Rows meeting each named rule (null counts as not met) and their share of all rows."""
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__r{i}")
          for i, (_, cond) in enumerate(rules)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias(name_col), F.col(f"__r{i}").cast("long").alias("TriggeredRows"))
        for i, (name, _) in enumerate(rules)]))
    return agg.select(*group, "__rows", stacked).select(
        *group, name_col, "TriggeredRows",
        (F.col("TriggeredRows") / F.col("__rows")).alias("Share"))


def flag_prevalence(audit: DataFrame) -> DataFrame:
    rules = [(f, F.col(f)) for f in FLAG_COLUMNS]
    return (rule_counts(audit, rules, "Flag", ["Dataset"])
            .withColumnRenamed("Share", "ShareOfDataset"))


def flag_trend(audit: DataFrame) -> DataFrame:
    """Share of rows with each flag by dataset and listing month (null month its own group)."""
    rules = [(f, F.col(f)) for f in FLAG_COLUMNS]
    monthly = audit.withColumn("Month", month_key("ListingContractDate"))
    agg = monthly.groupBy("Dataset", "Month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        *[F.count_if(c).alias(f"__r{i}") for i, (_, c) in enumerate(rules)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(n).alias("Flag"), F.col(f"__r{i}").cast("long").alias("triggered"))
        for i, (n, _) in enumerate(rules)]))
    return agg.select("Dataset", "Month", "rows", stacked).select(
        "Dataset", "Month", "Flag", "rows", "triggered",
        (F.col("triggered") / F.col("rows")).alias("share"))


def any_flag(df: DataFrame) -> Column:
    out = F.lit(False)
    for f in FLAG_COLUMNS:
        out = out | F.col(f)
    return out


def type_audit(ledger: DataFrame, dataset: str) -> DataFrame:
    """Per coerced field: resulting type, present raw values and values lost to coercion."""
    specs = [(f, "timestamp", parse_timestamp) for f in DATE_FIELDS]
    specs += [(f, "double", parse_number) for f in AUDIT_NUMBER_FIELDS]
    aggs = []
    for i, (f, _, parse) in enumerate(specs):
        if f in ledger.columns:
            present = ~is_missing_text(F.col(f))
            aggs += [F.count_if(present).alias(f"__p{i}"),
                     F.count_if(present & parse(f).isNull()).alias(f"__l{i}")]
        else:
            aggs += [F.lit(0).alias(f"__p{i}"), F.lit(0).alias(f"__l{i}")]
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f).alias("Field"), F.lit(kind).alias("ResultingType"),
                 F.col(f"__p{i}").cast("long").alias("present_values"),
                 F.col(f"__l{i}").cast("long").alias("lost_values"))
        for i, (f, kind, _) in enumerate(specs)]))
    return ledger.agg(*aggs).select(F.lit(dataset).alias("Dataset"), stacked)


def flag_differences(curated: DataFrame, audit: DataFrame) -> DataFrame:
    """(Dataset, ListingKey, Flag, curated_value, audit_value) where the two disagree."""
    c = curated.select("Dataset", KEY, *[F.col(f).alias(f"c_{f}") for f in FLAG_COLUMNS])
    a = audit.select("Dataset", KEY, *[F.col(f).alias(f"a_{f}") for f in FLAG_COLUMNS])
    joined = c.join(a, ["Dataset", KEY], "full_outer")
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f).alias("Flag"), F.col(f"c_{f}").alias("curated_value"),
                 F.col(f"a_{f}").alias("audit_value")) for f in FLAG_COLUMNS]))
    return (joined.select("Dataset", KEY, stacked)
                  .filter(~F.col("curated_value").eqNullSafe(F.col("audit_value"))))


def review_queue(audit: DataFrame) -> DataFrame:
    """Keys to send back: non-positive prices, and invalid coordinate pairs seen twice or more.

    Pairs are counted with a partial aggregate, so a pair shared by a large
    share of rows (such as two nulls) is pre-reduced before the shuffle; the
    repeated pairs are then matched back with a null-safe semi join that
    broadcasts them within a checked bound and never sends a hot pair's
    rows to one task beyond it.
    """
    price = (audit.filter(F.coalesce(F.col("ClosePrice") <= 0, F.lit(False))
                          | F.coalesce(F.col("OriginalListPrice") <= 0, F.lit(False)))
                  .select("Dataset", KEY, F.lit("non_positive_price").alias("reason")))
    flagged = audit.filter(F.col("invalid_coordinates_flag"))
    pair = ["Dataset", "Latitude", "Longitude"]
    repeated = (flagged.groupBy(*pair).agg(F.count(F.lit(1)).alias("rows"))
                       .filter(F.col("rows") >= 2))
    coords = (null_safe_semi_join(flagged, repeated, pair)
              .select("Dataset", KEY, F.lit("repeated_invalid_coordinates").alias("reason")))
    return price.unionByName(coords)
