"""Curation from CSV to CSV, for ledgers that are kept as files.

The rules are those of the curated ledgers. Each output is a new version beside
the earlier ones, so a failed run leaves them readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.operators.curation import curate, missing_rates, sparse_columns
from realtyflow.operators.layout import typed_long
from realtyflow.operators.rates import enrich_with_rates, monthly_rates, require_valid_dates, weekly_rates
from realtyflow.schema import KEY, LEDGERS, RATE, REQUIRED_FIELDS
from realtyflow.session import use_utc
from realtyflow.sources.csv_exports import read_text_csv
from realtyflow.sources.store import VersionedTable

REPORT_SCHEMA = "ledger string, entry string, column_name string, missing_rate double, rows long"


def curate_csv_files(spark: SparkSession, ledgers: dict[str, str], rates: str, output: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Curate CSV ledgers with a CSV rate series; return the curated ledgers and the run's report.

    ledgers: path by ledger name. Written under ``output``: each curated ledger
    as CSV with a header, in ``curated_<name>``, and the report. The report has
    the sparse columns that were dropped, highest missing rate first, then by
    name, and the number of rows without a mortgage rate.
    """
    use_utc(spark)
    weekly = weekly_rates(read_text_csv(spark, rates))
    require_valid_dates(weekly)
    monthly = monthly_rates(weekly)
    raw = {name: read_text_csv(spark, path) for name, path in ledgers.items()}
    curated, report = {}, []
    for name, rows in raw.items():
        spec = LEDGERS[name]
        present = [c for c in spec.fields if c in rows.columns]
        dropped = sparse_columns({r["column_name"]: r["missing_rate"] for r in missing_rates(rows, present).collect()}, required=REQUIRED_FIELDS)
        report += [(name, "dropped column", c, rate, None) for c, rate in sorted(dropped.items(), key=lambda d: (-d[1], d[0]))]
        curated[name] = enrich_with_rates(curate(rows, list(dropped)), spec.date_column, monthly)
        report.append((name, "rows without rate", None, None, curated[name].filter(F.col(RATE).isNull()).count()))
        VersionedTable(spark, f"{output}/curated_{name}", "csv").publish(curated[name], quoteAll=True)
    saved = VersionedTable(spark, f"{output}/report")
    saved.publish(spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1))
    return curated, saved.read()


def curated_values(curated: dict[str, DataFrame]) -> DataFrame:
    """One row per ledger, key and column, with the value in the field of its type."""
    parts = [typed_long(rows, KEY).select(F.lit(name).alias("ledger"), "*") for name, rows in curated.items()]
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    return values
