"""Curation: monthly rates, curated ledgers and their reports.

A curated ledger keeps the dashboard columns of a backfilled ledger that are
not sparse, types dates and numbers, adds four quality flags and joins the
monthly mortgage rate of its business month. No row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.operators.curation import curate, missing_rates, sparse_columns
from realtyflow.operators.rates import (enrich_with_rates, monthly_rates, rate_gaps,
                                        require_valid_dates, weekly_rates)
from realtyflow.plans.ledgers import ledger
from realtyflow.schema import DASHBOARD_FIELDS, LEDGERS, LISTINGS, RATE, SOLD, LedgerSpec
from realtyflow.sources.tables import Workspace

RATE_TABLE = "rate_observations"


def monthly_rate_table(ws: Workspace) -> DataFrame:
    """Published monthly rates for these inputs (built once)."""
    def build():
        weekly = weekly_rates(ws.table(RATE_TABLE))
        require_valid_dates(weekly)
        return monthly_rates(weekly)
    return ws.materialize("monthly_rates", build, (RATE_TABLE,))


def ledger_missing_rates(ws: Workspace, spec: LedgerSpec) -> dict[str, float]:
    """Missing rate of every ledger field, measured on the raw text (one pass)."""
    rows = missing_rates(ledger(ws, spec), spec.fields).collect()
    return {r["column_name"]: r["missing_rate"] for r in rows}


class CurationReport:
    """What a curation run did: sizes, dropped sparse columns and rows without a rate."""

    def __init__(self, ledger_name, rows_in, columns_in, rows_out, columns_out, dropped,
                 rows_without_rate):
        self.ledger = ledger_name
        self.rows_in = rows_in
        self.columns_in = columns_in
        self.rows_out = rows_out
        self.columns_out = columns_out
        self.dropped = dropped
        self.rows_without_rate = rows_without_rate


def curate_frame(ws: Workspace, spec: LedgerSpec, raw: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Curate a given raw ledger: profile it, drop sparse columns, type, flag and add rates.

    Only dashboard columns are profiled, as no others are kept. ``profile`` are their
    missing rates, if the caller has a cheaper way to them.
    """
    profile = missing_rates(raw, [c for c in spec.fields if c in raw.columns and c in DASHBOARD_FIELDS]) if profile is None else profile
    rows = profile.collect()
    dropped = sparse_columns({r["column_name"]: r["missing_rate"] for r in rows})
    return enrich_with_rates(curate(raw, list(dropped)), spec.date_column, monthly_rate_table(ws))


def build_curated(ws: Workspace, spec: LedgerSpec) -> DataFrame:
    return curate_frame(ws, spec, ledger(ws, spec))


def curated_ledger(ws: Workspace, spec: LedgerSpec) -> DataFrame:
    """The newest published curated ledger for these inputs, curating if there is none."""
    return ws.materialize(f"curated_{spec.name}", lambda: build_curated(ws, spec))


def curate_ledger(ws: Workspace, spec: LedgerSpec) -> tuple[DataFrame, CurationReport]:
    """Curate and publish a new version; return it with the run's report."""
    raw = ledger(ws, spec)
    rates = ledger_missing_rates(ws, spec)
    dropped = sparse_columns(rates)
    curated = enrich_with_rates(curate(raw, list(dropped)), spec.date_column,
                                monthly_rate_table(ws))
    out = ws.output(f"curated_{spec.name}")
    out.publish(curated)
    published = out.read()
    counts = published.agg(F.count(F.lit(1)).alias("n"),
                           F.count_if(F.col(RATE).isNull()).alias("no_rate")).first()
    rows_in = raw.count()
    report = CurationReport(spec.name, rows_in, len(raw.columns), counts["n"],
                            len(published.columns), dropped, counts["no_rate"])
    return published, report


# Queries over a folder of input tables.

def monthly_mortgage_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean 30-year fixed rate per calendar month with at least one observed week."""
    ws = Workspace(spark, source_dir)
    weekly = weekly_rates(ws.table(RATE_TABLE))
    require_valid_dates(weekly)
    return monthly_rates(weekly)


def rate_series_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks observed and missing per month of the weekly rate series."""
    ws = Workspace(spark, source_dir)
    return rate_gaps(weekly_rates(ws.table(RATE_TABLE)))


def curate_listings_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated listings ledger, rate by listing month."""
    return curate_ledger(Workspace(spark, source_dir), LISTINGS)[0]


def curate_sold_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated sold ledger, rate by close month."""
    return curate_ledger(Workspace(spark, source_dir), SOLD)[0]


def _per_ledger(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_missing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of missing values in every column of each backfilled ledger."""
    ws = Workspace(spark, source_dir)
    return _per_ledger([
        missing_rates(ledger(ws, s), s.fields).select(F.lit(s.name).alias("ledger"), "*")
        for s in LEDGERS.values()])


def sparse_column_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns each curation drops as sparse, highest missing rate first, then by name."""
    rates = column_missing_rates(spark, source_dir)
    from realtyflow.schema import REQUIRED_FIELDS, SPARSE_THRESHOLD
    return rates.filter((F.col("missing_rate") > F.lit(SPARSE_THRESHOLD))
                        & ~F.col("column_name").isin(*REQUIRED_FIELDS)).orderBy("ledger", F.desc("missing_rate"), "column_name")


def rate_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each curated ledger left without a mortgage rate."""
    ws = Workspace(spark, source_dir)
    return _per_ledger([
        curated_ledger(ws, s).agg(
            F.lit(s.name).alias("ledger"),
            F.count(F.lit(1)).cast("long").alias("total_rows"),
            F.count_if(F.col(RATE).isNull()).cast("long").alias("rows_without_rate"))
        for s in LEDGERS.values()])


def curation_run_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns in and out of each curation, sparse columns dropped, rows without rate."""
    ws = Workspace(spark, source_dir)
    rows = []
    for s in LEDGERS.values():
        raw = ledger(ws, s)
        dropped = sparse_columns(ledger_missing_rates(ws, s))
        cur = curated_ledger(ws, s)
        c = cur.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col(RATE).isNull()).alias("no_rate")).first()
        rows.append((s.name, raw.count(), c["n"], len(s.fields), len(cur.columns),
                     len(dropped), c["no_rate"]))
    return spark.createDataFrame(
        rows, "ledger string, rows_in long, rows_out long, columns_in long, columns_out long, "
              "sparse_dropped long, rows_without_rate long")


# DuckDB statements of what the rate and profile queries return.

def _duckdb_sql():
    from realtyflow.plans import sql_text as q
    from realtyflow.schema import REQUIRED_FIELDS, SPARSE_THRESHOLD
    monthly = f"WITH {q.rates_cte()} SELECT year_month, rate_30yr_fixed FROM monthly"
    gaps = ("SELECT strftime(try_strptime(observation_date, '%Y-%m-%d'), '%Y-%m') AS year_month, "
            "count(*)::BIGINT AS weeks, count(*) FILTER (WHERE NOT coalesce(regexp_full_match("
            + q.strip("MORTGAGE30US") + r", '[+-]?(\d+(\.\d*)?|\.\d+)'), false))::BIGINT AS missing_weeks, "
            "count(*) FILTER (WHERE coalesce(regexp_full_match(" + q.strip("MORTGAGE30US")
            + r", '[+-]?(\d+(\.\d*)?|\.\d+)'), false)) > 0 AS has_rate "
            "FROM rate_observations WHERE try_strptime(observation_date, '%Y-%m-%d') IS NOT NULL "
            r"AND regexp_full_match(observation_date, '\d{4}-\d{2}-\d{2}') GROUP BY 1")

    def rates_of(cte, name, fields):
        parts = [f"SELECT '{name}' AS ledger, '{f}' AS column_name, "
                 f"coalesce(count(*) FILTER (WHERE {q.missing(f)}) / nullif(count(*), 0), 0.0)::DOUBLE "
                 f"AS missing_rate FROM {cte}" for f in fields]
        return " UNION ALL ".join(parts)
    missing = (f"WITH {q.listings_cte()}, {q.sold_cte()} "
               + rates_of("listings", "listings", LISTINGS.fields) + " UNION ALL "
               + rates_of("sold", "sold", SOLD.fields))
    required = ", ".join(f"'{c}'" for c in REQUIRED_FIELDS)
    sparse = (f"SELECT * FROM ({missing}) WHERE missing_rate > {SPARSE_THRESHOLD} "
              f"AND column_name NOT IN ({required})")
    return monthly, gaps, missing, sparse


(MONTHLY_MORTGAGE_RATES_SQL, RATE_SERIES_GAPS_SQL, COLUMN_MISSING_RATES_SQL,
 SPARSE_COLUMN_REPORT_SQL) = _duckdb_sql()


def _coverage_duckdb_sql():
    from realtyflow.plans import sql_text as q
    return (f"WITH {q.listings_cte()}, {q.sold_cte()}, {q.rates_cte()} "
            "SELECT 'listings' AS ledger, count(*)::BIGINT AS total_rows, "
            "count(*) FILTER (WHERE m.rate_30yr_fixed IS NULL)::BIGINT AS rows_without_rate "
            "FROM listings l LEFT JOIN monthly m ON m.year_month = strftime("
            + q.ts("l.ListingContractDate") + ", '%Y-%m') UNION ALL "
            "SELECT 'sold', count(*)::BIGINT, count(*) FILTER (WHERE m.rate_30yr_fixed IS NULL)::BIGINT "
            "FROM sold s LEFT JOIN monthly m ON m.year_month = strftime(" + q.ts("s.CloseDate")
            + ", '%Y-%m')")


RATE_COVERAGE_SQL = _coverage_duckdb_sql()


# DuckDB statements of the curated ledgers with every whitelisted column; the
# query leaves out those over the sparse threshold, which the tests check.

def _curated_duckdb_sql():
    from realtyflow.plans import sql_text as q
    return q.curated_sql(LISTINGS), q.curated_sql(SOLD)


CURATE_LISTINGS_LEDGER_SQL, CURATE_SOLD_LEDGER_SQL = _curated_duckdb_sql()


def _curation_statistics_sql():
    from realtyflow.plans import sql_text as q
    from realtyflow.schema import DASHBOARD_FIELDS, REQUIRED_FIELDS, SPARSE_THRESHOLD
    parts = []
    for spec, curated in ((LISTINGS, CURATE_LISTINGS_LEDGER_SQL), (SOLD, CURATE_SOLD_LEDGER_SQL)):
        optional = [f for f in DASHBOARD_FIELDS if f not in REQUIRED_FIELDS and f in spec.fields]
        names = ", ".join(f"'{f}'" for f in optional)
        required = ", ".join(f"'{f}'" for f in REQUIRED_FIELDS)
        width = len(REQUIRED_FIELDS) + len(optional) + 6
        parts.append(
            f"SELECT '{spec.name}' AS ledger, c.n::BIGINT AS rows_in, c.n::BIGINT AS rows_out, "
            f"{len(spec.fields)}::BIGINT AS columns_in, ({width} - d.whitelisted)::BIGINT AS columns_out, "
            "d.sparse::BIGINT AS sparse_dropped, c.no_rate::BIGINT AS rows_without_rate FROM "
            f"(SELECT count(*) AS n, count(*) FILTER (WHERE rate_30yr_fixed IS NULL) AS no_rate "
            f"FROM ({curated})) c, "
            "(SELECT count(*) AS sparse, count(*) FILTER (WHERE column_name IN "
            f"({names})) AS whitelisted FROM ({COLUMN_MISSING_RATES_SQL}) WHERE ledger = '{spec.name}' "
            f"AND column_name NOT IN ({required}) AND missing_rate > {SPARSE_THRESHOLD}) d")
    return " UNION ALL ".join(parts)


CURATION_RUN_STATISTICS_SQL = _curation_statistics_sql()
