"""Rows of monthly CSV exports, as landed in a table with file name and line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.text import strip_text
from realtyflow.schema import KEY, LedgerSpec

# Arrival order of an export row: file name (binary text order), then line.
EXPORT_ORDER = ("export_file", "line_no")


def export_rows(exports: DataFrame, spec: LedgerSpec, prefix: str | None = None) -> DataFrame:
    """Rows of files whose name starts with the prefix, projected to the ledger fields.

    Fields a file does not carry are null; other columns are dropped. The key
    is stripped of surrounding Unicode white space. The prefix filter is
    pushed to the Parquet scan.
    """
    prefix = spec.prefix if prefix is None else prefix
    present = set(exports.columns)
    cols = [F.col("export_file"), F.col("line_no")]
    for f in spec.fields:
        if f == KEY:
            cols.append(strip_text(F.col(KEY)).alias(KEY))
        elif f in present:
            cols.append(F.col(f).cast("string"))
        else:
            cols.append(F.lit(None).cast("string").alias(f))
    return exports.filter(F.col("export_file").startswith(prefix)).select(*cols)
