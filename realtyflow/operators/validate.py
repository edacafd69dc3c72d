"""Checks that fail a job before it publishes bad data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.text import is_blank


class DataValidationError(ValueError):
    """Input that a job must not publish."""


def require_columns(df: DataFrame, columns, source: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise DataValidationError(f"{source}: missing required column(s) {', '.join(missing)}")


def validate_keys(df: DataFrame, key: str, source: str) -> None:
    """Fail on an absent key column or a null or blank key; an empty input passes."""
    require_columns(df, [key], source)
    bad = df.select(key).filter(is_blank(key)).limit(1).count()
    if bad:
        raise DataValidationError(f"{source}: {key} is null or blank in at least one row")


def validate_unique(df: DataFrame, key: str, source: str) -> None:
    """Fail if a key that must be unique repeats."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise DataValidationError(f"{source}: {key} repeats")
