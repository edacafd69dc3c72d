"""Values that a listing's latest export row lost or garbled, found again in its earlier rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.coerce import parse_number, parse_timestamp
from realtyflow.functions.text import is_blank, is_missing_text
from realtyflow.operators.quality import flag_columns
from realtyflow.schema import KEY

DATES = ("ListingContractDate",)
NUMBERS = ("OriginalListPrice", "LivingArea", "BedroomsTotal", "BathroomsTotalInteger")
# Numbers of which 0 says as little as a missing value.
ABOVE_ZERO = ("OriginalListPrice", "LivingArea")
TEXTS = ("City", "PostalCode", "PropertyType", "PropertySubType")
COORDINATES = ("Latitude", "Longitude")
FIELDS = (*DATES, *NUMBERS, *TEXTS, *COORDINATES)


def _good_number(name: str) -> Column:
    value = parse_number(name)
    return ((value > 0) if name in ABOVE_ZERO else (value >= 0)) & (value < float("inf"))


def lost_values(rows: DataFrame) -> DataFrame:
    """(ListingKey, lost) for keys whose last export row lacks a good value that an earlier row has.

    ``lost`` has a field per repaired field with the export_file, line_no and
    value (text as exported) of the latest row where it is good. It is null
    where the last row's value is good already or no row has a good one.
    Coordinates are good or bad as a pair and come from one row. Each input
    partition sends one row per key, however often that key was exported.
    """
    at = [F.col("export_file"), F.col("line_no")]
    placed = rows.select(KEY, *at, *DATES, *NUMBERS, *TEXTS, F.struct(*COORDINATES).alias("place"),
                         *[parse_number(c).alias(c) for c in COORDINATES])
    good = ({f: parse_timestamp(f).isNotNull() for f in DATES} | {f: _good_number(f) for f in NUMBERS}
            | {f: ~is_blank(f) & ~is_missing_text(f) for f in TEXTS}
            | {"place": ~flag_columns(placed)["invalid_coordinates_flag"]})
    latest = placed.groupBy(KEY).agg(
        F.max(F.struct(*at)).alias("last"),
        *[F.max(F.when(ok, F.struct(*at, F.col(f).alias("value")))).alias(f) for f, ok in good.items()])

    def lost(field: str, value: str) -> Column:
        found = F.struct(f"{field}.export_file", f"{field}.line_no")
        return F.when(found < F.col("last"), F.struct(f"{field}.export_file", f"{field}.line_no", F.col(value).alias("value")))

    fields = {f: lost(f, f"{f}.value") for f in (*DATES, *NUMBERS, *TEXTS)} | {c: lost("place", f"place.value.{c}") for c in COORDINATES}
    return (latest.select(KEY, F.struct(*[c.alias(f) for f, c in fields.items()]).alias("lost"))
            .filter(F.coalesce(*[F.col(f"lost.{f}.export_file") for f in fields]).isNotNull()))


def repaired_ledger(ledger: DataFrame, lost: DataFrame) -> DataFrame:
    """The ledger with its lost values put back; good values and all other fields stay as they are."""
    repaired = lost.schema["lost"].dataType.names
    return ledger.join(lost, KEY, "left").select(
        *[F.coalesce(f"lost.{c}.value", c).alias(c) if c in repaired else F.col(c) for c in ledger.columns])


def repairs(lost: DataFrame) -> DataFrame:
    """One row per key and lost field: its typed value and the export row that it comes from."""
    def entry(field: str) -> Column:
        value = F.col(f"lost.{field}.value")
        return F.struct(
            F.lit(field).alias("field"),
            (value if field in TEXTS else F.lit(None).cast("string")).alias("text_value"),
            (parse_number(value) if field in NUMBERS + COORDINATES else F.lit(None).cast("double")).alias("number_value"),
            (parse_timestamp(value) if field in DATES else F.lit(None).cast("timestamp")).alias("time_value"),
            F.col(f"lost.{field}.export_file").alias("export_file"), F.col(f"lost.{field}.line_no").alias("line_no"))
    entries = F.array(*[entry(f) for f in lost.schema["lost"].dataType.names])
    return lost.select(KEY, F.inline(entries)).filter("export_file is not null")
