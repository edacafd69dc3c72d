"""Curation: missing-value profile, sparse columns, dashboard columns and typing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.coerce import parse_number, parse_timestamp
from realtyflow.functions.text import is_missing_text
from realtyflow.operators.quality import add_quality_flags
from realtyflow.schema import (DASHBOARD_FIELDS, DATE_FIELDS, NUMBER_FIELDS, REQUIRED_FIELDS,
                               SPARSE_THRESHOLD)


def missing_rates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, missing_rate) for each column: missing values over rows.

    The columns are unpivoted into (column_name, value) and counted with one
    grouped aggregate, partially aggregated per partition, which plans far
    smaller than one aggregate expression per column. An empty table gives
    0.0.
    """
    columns = list(df.columns if columns is None else columns)
    values = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    counts = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(is_missing_text(F.col("value"))).alias("__missing"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce(F.try_divide(F.col("__missing").cast("double"), F.col("__rows")),
                   F.lit(0.0)).alias("missing_rate"))


def sparse_columns(rates: dict[str, float], threshold: float = SPARSE_THRESHOLD,
                   required: Sequence[str] = REQUIRED_FIELDS) -> dict[str, float]:
    """Columns, other than the required ones, missing in strictly more than the threshold."""
    return {c: r for c, r in rates.items() if c not in required and r > threshold}


def curated_columns(available: Sequence[str], dropped: Sequence[str]) -> list[str]:
    """The required columns first, then whitelisted ones present and not sparse."""
    cols = list(REQUIRED_FIELDS)
    for c in DASHBOARD_FIELDS:
        if c not in cols and c in available and c not in dropped:
            cols.append(c)
    return cols


def type_columns(df: DataFrame) -> DataFrame:
    """Dates to UTC timestamps, numbers to doubles; other columns stay text."""
    typed = {}
    for c in df.columns:
        if c in DATE_FIELDS:
            typed[c] = parse_timestamp(c)
        elif c in NUMBER_FIELDS:
            typed[c] = parse_number(c)
    return df.withColumns(typed)


def curate(ledger: DataFrame, dropped: Sequence[str]) -> DataFrame:
    """Dashboard columns of a raw ledger, typed, with the four quality flags.

    The required columns are always present (null if the ledger lacks them).
    Flags are computed after the sparse columns are dropped, so a dropped
    coordinate makes every row's coordinates invalid.
    """
    cols = curated_columns(ledger.columns, dropped)
    present = set(ledger.columns)
    narrow = ledger.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                             for c in cols])
    return add_quality_flags(type_columns(narrow))
