"""Backfill: rebuild a keyed ledger from monthly export rows.

The export rows of one ledger are read in parallel, the key is stripped,
and the last row per key in (file name, line) order wins whole. The ledger
keeps every field as exported text. It is published as a new version, with
a CSV export beside it, so a failed run leaves the previous version
readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.functions.text import is_blank
from realtyflow.operators.dedup import keep_last
from realtyflow.operators.layout import align_fields, ledger_long
from realtyflow.operators.revisions import price_cut_summary, price_revisions
from realtyflow.operators.validate import DataValidationError
from realtyflow.schema import KEY, LEDGERS, LISTINGS, SOLD, LedgerSpec
from realtyflow.sources.exports import EXPORT_ORDER, export_rows
from realtyflow.sources.tables import Workspace


def _ledger_name(spec: LedgerSpec, prefix: str | None) -> str:
    return f"ledger_{spec.name}_prefix={spec.prefix if prefix is None else prefix}"


def build_ledger(rows: DataFrame, spec: LedgerSpec) -> DataFrame:
    """The ledger of export rows: last row per key, exactly the ledger fields."""
    return align_fields(keep_last(rows, [KEY], EXPORT_ORDER), spec.fields)


def backfill_statistics(rows: DataFrame, spec: LedgerSpec) -> DataFrame:
    """One row of counts for a backfill from the given export rows.

    files_read counts distinct files with rows; rows_out is the number of
    distinct stripped keys, which is the size of the rebuilt ledger.
    """
    return rows.agg(
        F.lit(spec.name).alias("ledger"),
        F.count_distinct("export_file").cast("long").alias("files_read"),
        F.count(F.lit(1)).cast("long").alias("rows_in"),
        F.count_distinct(KEY).cast("long").alias("rows_out"),
    ).select(
        "ledger", "files_read", "rows_in", "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"),
        F.lit(len(spec.fields)).cast("long").alias("columns_out"),
    )


def _checked_rows(ws: Workspace, spec: LedgerSpec, prefix: str | None) -> DataFrame:
    rows = export_rows(ws.table(spec.export_table), spec, prefix)
    bad = rows.select(KEY).filter(is_blank(KEY)).limit(1).count()
    if bad:
        raise DataValidationError(f"{spec.export_table}: {KEY} is null or blank in at least one row")
    return rows


def backfill_with_statistics(ws: Workspace, spec: LedgerSpec,
                             prefix: str | None = None) -> tuple[DataFrame, dict]:
    """Rebuild and publish the ledger as a new version; return it with the run's statistics.

    Keys are validated before anything is written. Rows in and files read
    come from the same aggregate as the key check, and rows out from the
    published version (Parquet answers the count from its footers). Both are
    actions, so a stage re-run after a lost executor cannot count a task
    twice, as metrics gathered inside the write could. A CSV export with the
    header in field order is published next to it.
    """
    prefix = spec.prefix if prefix is None else prefix
    rows = export_rows(ws.table(spec.export_table), spec, prefix)
    check = rows.agg(F.count_if(is_blank(KEY)).alias("bad"),
                     F.count_distinct("export_file").alias("files"),
                     F.count(F.lit(1)).alias("rows_in")).first()
    if check["bad"]:
        raise DataValidationError(f"{spec.export_table}: {KEY} is null or blank in at least one row")
    name = _ledger_name(spec, prefix)
    out = ws.output(name, tables=(spec.export_table,))
    version = out.publish(build_ledger(rows, spec))
    ws.remember(f"ledger_{spec.name}", out.version_path(version))
    published = out.read()
    ws.output(name + "_csv", fmt="csv", tables=(spec.export_table,)).publish(published.select(*spec.fields))
    rows_in, rows_out = check["rows_in"], published.count()
    stats = {"ledger": spec.name, "files_read": check["files"], "rows_in": rows_in,
             "rows_out": rows_out, "duplicates_removed": rows_in - rows_out,
             "columns_out": len(spec.fields)}
    return published, stats


def last_ledger(ws: Workspace, spec: LedgerSpec) -> DataFrame | None:
    """The ledger of the last backfill that succeeded, even if the exports have changed since."""
    return ws.last_good(f"ledger_{spec.name}")


def backfill_ledger(ws: Workspace, spec: LedgerSpec, prefix: str | None = None) -> DataFrame:
    """Rebuild and publish the ledger as a new version; return the published version."""
    return backfill_with_statistics(ws, spec, prefix)[0]


def ledger(ws: Workspace, spec: LedgerSpec, prefix: str | None = None) -> DataFrame:
    """The newest published ledger for these inputs, backfilling it if there is none."""
    return ws.materialize(_ledger_name(spec, prefix),
                          lambda: build_ledger(_checked_rows(ws, spec, prefix), spec), (spec.export_table,))


def ledger_columns(ws: Workspace, spec: LedgerSpec, columns: Sequence[str]) -> DataFrame:
    """These columns of the newest published ledger; if there is none, of the export rows that make it up.

    The exports then go through the same key check and the same choice of rows,
    but no other columns are moved and no ledger is written.
    """
    published = ws.output(_ledger_name(spec, None), tables=(spec.export_table,)).read()
    if published is not None:
        return published.select(*columns)
    rows = _checked_rows(ws, spec, None).select(*EXPORT_ORDER, *dict.fromkeys([KEY, *columns]))
    return keep_last(rows, [KEY], EXPORT_ORDER).select(*columns)


# Queries over a folder of input tables.

def backfill_listings_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilt listings ledger as (ListingKey, field, value) rows."""
    ws = Workspace(spark, source_dir)
    return ledger_long(backfill_ledger(ws, LISTINGS), KEY, LISTINGS.fields)


def backfill_sold_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilt sold ledger as (ListingKey, field, value) rows."""
    ws = Workspace(spark, source_dir)
    return ledger_long(backfill_ledger(ws, SOLD), KEY, SOLD.fields)


def backfill_run_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files, rows, keys and columns of each ledger backfill."""
    ws = Workspace(spark, source_dir)
    parts = [backfill_statistics(export_rows(ws.table(s.export_table), s), s)
             for s in LEDGERS.values()]
    return parts[0].unionByName(parts[1])


def listing_revision_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each listing was exported: rows, files, first and last file, winning line."""
    ws = Workspace(spark, source_dir)
    rows = export_rows(ws.table(LISTINGS.export_table), LISTINGS)
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("export_file").cast("long").alias("files"),
        F.min("export_file").alias("first_file"),
        F.max("export_file").alias("last_file"),
        F.max(F.struct("export_file", "line_no")).getField("line_no").cast("long").alias("last_line"),
    )


def revision_history(ws: Workspace) -> DataFrame:
    """The published price revisions of every listing, building them if absent.

    Summaries make several passes over the revisions (counts, then exact
    medians); reading the published table keeps them from recomputing the
    two shuffles behind it.
    """
    return ws.materialize("price_revisions", lambda: price_revisions(
        export_rows(ws.table(LISTINGS.export_table), LISTINGS)))


def price_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing and export file: list price and status as exported, and the price change.

    Shows price cuts before a sale: each revision is the listing's last row in
    a file, compared with the listing's previous file.
    """
    return revision_history(Workspace(spark, source_dir))


def export_price_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing export file: how many listings it repriced down or up since their previous file."""
    return price_cut_summary(revision_history(Workspace(spark, source_dir)))


# DuckDB statements of what the backfill queries return.

def _duckdb_sql():
    from realtyflow.plans import sql_text as q
    listings = f"WITH {q.listings_cte()} {q.long_ledger('listings', LISTINGS.fields)}"
    sold = f"WITH {q.sold_cte()} {q.long_ledger('sold', SOLD.fields)}"

    def stats(table, prefix, name, width):
        return (f"SELECT '{name}' AS ledger, count(DISTINCT export_file)::BIGINT AS files_read, "
                f"count(*)::BIGINT AS rows_in, count(DISTINCT {q.strip(KEY)})::BIGINT AS rows_out, "
                f"(count(*) - count(DISTINCT {q.strip(KEY)}))::BIGINT AS duplicates_removed, "
                f"{width}::BIGINT AS columns_out FROM {table} WHERE starts_with(export_file, '{prefix}')")
    run_stats = (stats("listing_exports", LISTINGS.prefix, "listings", len(LISTINGS.fields))
                 + " UNION ALL " + stats("sold_exports", SOLD.prefix, "sold", len(SOLD.fields)))
    revisions = (f"SELECT {q.strip(KEY)} AS ListingKey, count(*)::BIGINT AS rows, "
                 "count(DISTINCT export_file)::BIGINT AS files, min(export_file) AS first_file, "
                 "max(export_file) AS last_file, "
                 "arg_max(line_no, (export_file, line_no))::BIGINT AS last_line "
                 f"FROM listing_exports WHERE starts_with(export_file, '{LISTINGS.prefix}') GROUP BY 1")
    price_history = (
        f"WITH p AS (SELECT ListingKey, export_file, MlsStatus, {q.num('ListPrice')} AS ListPrice "
        f"FROM (SELECT {q.strip(KEY)} AS ListingKey, export_file, MlsStatus, ListPrice, "
        f"row_number() OVER (PARTITION BY {q.strip(KEY)}, export_file ORDER BY line_no DESC) AS rn "
        f"FROM listing_exports WHERE starts_with(export_file, '{LISTINGS.prefix}')) "
        "WHERE rn = 1 AND ListingKey IS NOT NULL AND ListingKey <> '') "
        "SELECT ListingKey, export_file, (row_number() OVER w)::BIGINT AS revision, MlsStatus, "
        "ListPrice, lag(ListPrice) OVER w AS PreviousListPrice, "
        "ListPrice - lag(ListPrice) OVER w AS PriceChange, "
        "COALESCE(ListPrice < lag(ListPrice) OVER w, false) AS price_cut "
        "FROM p WINDOW w AS (PARTITION BY ListingKey ORDER BY export_file)")
    return listings, sold, run_stats, revisions, price_history


(BACKFILL_LISTINGS_LEDGER_SQL, BACKFILL_SOLD_LEDGER_SQL, BACKFILL_RUN_STATISTICS_SQL,
 LISTING_REVISION_SUMMARY_SQL, PRICE_REVISION_HISTORY_SQL) = _duckdb_sql()

EXPORT_PRICE_CUTS_SQL = (
    f"WITH h AS ({PRICE_REVISION_HISTORY_SQL}) "
    "SELECT export_file, count(*)::BIGINT AS listings, "
    "count(*) FILTER (WHERE PriceChange IS NOT NULL)::BIGINT AS compared, "
    "count(*) FILTER (WHERE PriceChange < 0)::BIGINT AS price_cuts, "
    "count(*) FILTER (WHERE PriceChange > 0)::BIGINT AS price_raises, "
    "(count(*) FILTER (WHERE PriceChange < 0))::DOUBLE "
    "/ NULLIF(count(*) FILTER (WHERE PriceChange IS NOT NULL), 0) AS share_cut, "
    "median(-PriceChange / PreviousListPrice) FILTER (WHERE PriceChange < 0 AND PreviousListPrice > 0) "
    "AS median_cut_pct FROM h GROUP BY export_file")


def backfill_from_csv(spark: SparkSession, csv_dir: str, spec: LedgerSpec,
                      prefix: str | None = None, root: str | None = None):
    """Rebuild a ledger from a folder of monthly CSV exports; return (ledger, statistics row).

    Files are matched by the prefix and read by header; the later file, then
    the later line, wins. The ledger is published as a new version with a
    CSV export beside it, under the workspace of the CSV folder.
    """
    from realtyflow.sources.csv_exports import list_files, monthly_export_rows
    prefix = spec.prefix if prefix is None else prefix
    ws = Workspace(spark, csv_dir, root, inputs=None)
    rows = export_rows(monthly_export_rows(spark, csv_dir, prefix), spec, prefix)
    bad = rows.select(KEY).filter(is_blank(KEY)).limit(1).count()
    if bad:
        raise DataValidationError(f"{csv_dir}: {KEY} is null or blank in at least one row")
    name = _ledger_name(spec, prefix)
    out = ws.output(name)
    version = out.publish(build_ledger(rows, spec))
    ws.remember(f"ledger_{spec.name}", out.version_path(version))
    published = out.read()
    ws.output(name + "_csv", fmt="csv").publish(published.select(*spec.fields))
    stats = backfill_statistics(rows, spec).withColumn(
        "files_read", F.lit(len(list_files(spark, csv_dir, prefix))).cast("long"))
    return published, stats
