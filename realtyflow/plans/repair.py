"""Repair: one bad export row must not erase what earlier exports knew about a listing.

The last export row of a key wins whole, so a field that it lost is lost in
the ledger. Repair finds the field's latest good value among the key's earlier
rows, puts it back and curates the result as a ledger of its own. The
unrepaired ledgers stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.operators import repair
from realtyflow.operators.curation import missing_rates
from realtyflow.plans import sql_text
from realtyflow.plans.curation import curate_frame
from realtyflow.plans.ledgers import ledger
from realtyflow.schema import KEY, LEDGERS, LedgerSpec
from realtyflow.sources.exports import export_rows
from realtyflow.sources.tables import Workspace


def lost_values(ws: Workspace, spec: LedgerSpec) -> DataFrame:
    """Published values that the ledger's keys lost with their last export row."""
    return ws.materialize(f"lost_values_{spec.name}", lambda: repair.lost_values(export_rows(ws.table(spec.export_table), spec)),
                          (spec.export_table,))


def repaired_profile(raw: DataFrame, lost: DataFrame) -> DataFrame:
    """Missing rate of every column after repair; only columns that repair can change are joined with the lost values."""
    changed = [c for c in raw.columns if c in repair.FIELDS]
    repaired = repair.repaired_ledger(raw.select(KEY, *changed), lost)
    return missing_rates(raw, [c for c in raw.columns if c not in changed]).unionByName(missing_rates(repaired, changed))


def repaired_curated_ledger(ws: Workspace, spec: LedgerSpec) -> DataFrame:
    """Published curated ledger after repair; flags, month and rate follow from the repaired values."""
    def build():
        raw, lost = ledger(ws, spec), lost_values(ws, spec)
        return curate_frame(ws, spec, repair.repaired_ledger(raw, lost), repaired_profile(raw, lost))
    return ws.materialize(f"repaired_{spec.name}", build)


# Query over a folder of input tables.

def repair_ledgers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value put back into either ledger, with the export row that it comes from."""
    ws = Workspace(spark, source_dir)
    found = []
    for spec in LEDGERS.values():
        repaired_curated_ledger(ws, spec)
        found.append(repair.repairs(lost_values(ws, spec)).select(F.lit(spec.name).alias("ledger"), "*"))
    return found[0].unionByName(found[1])


# DuckDB statement of the repairs: every good value by its age, the youngest one if it isn't in the last row.

def _repairs_sql() -> str:
    q, parts = sql_text, []
    for spec in LEDGERS.values():
        rows = (f"(SELECT {q.strip(KEY)} AS k, *, row_number() OVER (PARTITION BY {q.strip(KEY)} ORDER BY export_file DESC, line_no DESC) AS age "
                f"FROM {spec.export_table} WHERE starts_with(export_file, '{spec.prefix}'))")

        def values(field, good, text="NULL::VARCHAR", number="NULL::DOUBLE", time="NULL::TIMESTAMP"):
            parts.append(f"SELECT '{spec.name}' AS ledger, k, '{field}' AS field, {text} AS text_value, {number} AS number_value, "
                         f"{time} AS time_value, export_file, line_no, age FROM {rows} WHERE {good}")

        for f in repair.DATES:
            values(f, f"{q.ts(f)} IS NOT NULL", time=q.ts(f))
        for f in repair.NUMBERS:
            values(f, f"{q.num(f)} {'>' if f in repair.ABOVE_ZERO else '>='} 0 AND isfinite({q.num(f)})", number=q.num(f))
        for f in repair.TEXTS:
            values(f, f"NOT {q.missing(f)} AND {q.strip(f)} <> ''", text=f)
        for f in repair.COORDINATES:
            values(f, f"{q.num('Latitude')} BETWEEN 32 AND 42 AND {q.num('Longitude')} BETWEEN -125 AND -114", number=q.num(f))
    return (f"SELECT k AS {KEY}, * EXCLUDE (k, age) FROM ({' UNION ALL '.join(parts)}) "
            "QUALIFY row_number() OVER (PARTITION BY ledger, k, field ORDER BY age) = 1 AND age > 1")


REPAIR_LEDGERS_SQL = f"SELECT ledger, {KEY}, field, text_value, number_value, time_value, export_file, line_no FROM ({_repairs_sql()})"
