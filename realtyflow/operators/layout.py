"""Column layout: fixed field lists and long (key, field, value) views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_fields(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the given fields in order (absent ones null text), plus ``keep`` columns."""
    present = set(df.columns)
    cols = [F.col(f) if f in present else F.lit(None).cast("string").alias(f)
            for f in dict.fromkeys(fields)]
    cols += [F.col(k) for k in keep if k in present and k not in fields]
    return df.select(*cols)


def ledger_long(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One row per key and field other than the key: (key, field, value text)."""
    values = [f for f in fields if f != key]
    return df.select(key, *[F.col(f).cast("string") for f in values]).unpivot(
        [key], values, "field", "value")


def typed_long(df: DataFrame, key: str, name_col: str = "column") -> DataFrame:
    """One row per key and column with the value in the field of its type.

    Columns are text_value, number_value, time_value and flag_value; the
    three fields that do not match the column's type are null.
    """
    entries = []
    for field in df.schema.fields:
        if field.name == key:
            continue
        c = F.col(field.name)
        t = field.dataType
        text = number = time = flag = None
        if isinstance(t, T.BooleanType):
            flag = c
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            time = c.cast("timestamp")
        elif isinstance(t, T.NumericType):
            number = c.cast("double")
        else:
            text = c.cast("string")
        entries.append(F.struct(
            F.lit(field.name).alias(name_col),
            (text if text is not None else F.lit(None).cast("string")).alias("text_value"),
            (number if number is not None else F.lit(None).cast("double")).alias("number_value"),
            (time if time is not None else F.lit(None).cast("timestamp")).alias("time_value"),
            (flag if flag is not None else F.lit(None).cast("boolean")).alias("flag_value"),
        ))
    return df.select(key, F.inline(F.array(*entries)))
