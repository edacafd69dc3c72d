"""Quality flags and the typed quality projection. Flags never drop a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.coerce import parse_number, parse_timestamp
from realtyflow.schema import AUDIT_NUMBER_FIELDS, DATE_FIELDS, KEY, LATITUDE_RANGE, LONGITUDE_RANGE


def _typed(df: DataFrame, name: str, kind: str) -> Column:
    """A typed column, or typed null when the frame does not carry it."""
    if name not in df.columns:
        return F.lit(None).cast(kind)
    return F.col(name)


def _is_true(cond: Column) -> Column:
    """A comparison with a missing value is false, never null."""
    return F.coalesce(cond, F.lit(False))


def flag_columns(df: DataFrame, lat_range=LATITUDE_RANGE, lon_range=LONGITUDE_RANGE) -> dict:
    """The four never-null quality flags over typed date and number columns.

    listing_after_close: listing > close. purchase_after_close: purchase >
    close. negative_timeline: either, or listing > purchase, or
    DaysOnMarket < 0. invalid_coordinates: a coordinate null or zero,
    longitude positive, or (both present) outside the envelope; its edges
    are valid. Columns the frame lacks count as null.
    """
    listed = _typed(df, "ListingContractDate", "timestamp")
    purchase = _typed(df, "PurchaseContractDate", "timestamp")
    close = _typed(df, "CloseDate", "timestamp")
    dom = _typed(df, "DaysOnMarket", "double")
    lat = _typed(df, "Latitude", "double")
    lon = _typed(df, "Longitude", "double")
    listing_after_close = _is_true(listed > close)
    purchase_after_close = _is_true(purchase > close)
    negative = (listing_after_close | purchase_after_close
                | _is_true(listed > purchase) | _is_true(dom < 0))
    outside = _is_true(~lat.between(*lat_range) | ~lon.between(*lon_range))
    invalid = (lat.isNull() | lon.isNull() | _is_true(lat == 0) | _is_true(lon == 0)
               | _is_true(lon > 0) | outside)
    return {
        "listing_after_close_flag": listing_after_close,
        "purchase_after_close_flag": purchase_after_close,
        "negative_timeline_flag": negative,
        "invalid_coordinates_flag": invalid,
    }


def add_quality_flags(df: DataFrame) -> DataFrame:
    """Append the four flags to a typed frame, keeping every row."""
    return df.withColumns(flag_columns(df))


def quality_projection(ledger: DataFrame, dataset: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Typed quality projection of a raw ledger, tagged by dataset, with its flags.

    Four dates become UTC timestamps and eight numbers doubles; a field the
    ledger lacks is null. ``extra`` columns of the ledger are carried along.
    """
    cols = [F.lit(dataset).alias("Dataset"), F.col(KEY), *extra]
    for f in DATE_FIELDS:
        cols.append((parse_timestamp(f) if f in ledger.columns
                     else F.lit(None).cast("timestamp")).alias(f))
    for f in AUDIT_NUMBER_FIELDS:
        cols.append((parse_number(f) if f in ledger.columns
                     else F.lit(None).cast("double")).alias(f))
    return add_quality_flags(ledger.select(*cols))


def duration_view(flagged: DataFrame) -> DataFrame:
    """Rows fit for duration measures: impossible timelines left out, nothing else."""
    return flagged.filter(~F.col("negative_timeline_flag"))


def spatial_view(flagged: DataFrame) -> DataFrame:
    """Rows fit for spatial measures: invalid coordinates left out, nothing else."""
    return flagged.filter(~F.col("invalid_coordinates_flag"))
