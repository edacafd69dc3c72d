"""Quality audit of both backfilled ledgers.

The audit types a fixed projection of each ledger, flags every row without
dropping any, and reports flag prevalence, numeric and coordinate rules,
coercion losses, keys to review and rows the joins leave out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.functions.coerce import parse_number, parse_timestamp
from realtyflow.functions.text import is_blank
from realtyflow.operators import audit as ops
from realtyflow.operators.quality import quality_projection
from realtyflow.operators.validate import DataValidationError
from realtyflow.plans.curation import curated_ledger
from realtyflow.plans.ledgers import ledger
from realtyflow.schema import FLAG_COLUMNS, KEY, LEDGERS, LISTINGS, SOLD
from realtyflow.sources.tables import Workspace


def audit_rows(ws: Workspace) -> DataFrame:
    """Published quality projection of both ledgers, tagged by Dataset."""
    def build():
        parts = [quality_projection(ledger(ws, s), s.name) for s in LEDGERS.values()]
        return parts[0].unionByName(parts[1])
    return ws.materialize("quality_audit_rows", build)


# Queries over a folder of input tables.

def quality_audit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed quality projection of both ledgers with the four flags on every row."""
    return audit_rows(Workspace(spark, source_dir))


def flag_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of rows with each flag, per dataset."""
    return ops.flag_prevalence(audit_rows(Workspace(spark, source_dir)))


def flag_trend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of rows with each flag, by dataset and listing month."""
    return ops.flag_trend(audit_rows(Workspace(spark, source_dir)))


def numeric_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each numeric sanity rule, both ledgers together."""
    return ops.rule_counts(audit_rows(Workspace(spark, source_dir)), ops.numeric_rules(), "Rule")


def geo_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing each part of the coordinate check, both ledgers together."""
    return ops.rule_counts(audit_rows(Workspace(spark, source_dir)), ops.geo_rules(),
                           "GeographicCheck")


def row_preservation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after flagging per dataset; fails if any row was lost."""
    ws = Workspace(spark, source_dir)
    audit = audit_rows(ws)
    after = audit.groupBy("Dataset").agg(
        F.count(F.lit(1)).cast("long").alias("RowsAfter"),
        F.count_if(ops.any_flag(audit)).cast("long").alias("RowsWithAnyFlag"))
    before_parts = [ledger(ws, s).agg(F.lit(s.name).alias("Dataset"),
                                      F.count(F.lit(1)).cast("long").alias("RowsBefore"))
                    for s in LEDGERS.values()]
    before = before_parts[0].unionByName(before_parts[1])
    summary = (before.join(after, "Dataset", "left")
                     .select("Dataset", "RowsBefore",
                             F.coalesce("RowsAfter", F.lit(0)).cast("long").alias("RowsAfter"),
                             F.coalesce("RowsWithAnyFlag", F.lit(0)).cast("long")
                              .alias("RowsWithAnyFlag")))
    summary = summary.select(
        "Dataset", "RowsBefore", "RowsAfter",
        (F.col("RowsBefore") - F.col("RowsAfter")).alias("RowsRemoved"), "RowsWithAnyFlag",
        F.try_divide(F.col("RowsWithAnyFlag").cast("double"), F.col("RowsAfter"))
         .alias("FlaggedShare"))
    rows = summary.collect()
    lost = [r["Dataset"] for r in rows if r["RowsRemoved"] != 0]
    if lost:
        raise DataValidationError(f"flagging lost rows of {', '.join(lost)}")
    return spark.createDataFrame(rows, summary.schema)


def type_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resulting type of each coerced field and values coercion turned to null."""
    ws = Workspace(spark, source_dir)
    parts = [ops.type_audit(ledger(ws, s), s.name) for s in LEDGERS.values()]
    return parts[0].unionByName(parts[1])


def flag_parity_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed differences between the curated ledgers' flags and the audit's."""
    ws = Workspace(spark, source_dir)
    curated = [curated_ledger(ws, s).select(F.lit(s.name).alias("Dataset"), KEY, *FLAG_COLUMNS)
               for s in LEDGERS.values()]
    return ops.flag_differences(curated[0].unionByName(curated[1]), audit_rows(ws))


def review_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys with non-positive prices or repeated invalid coordinate pairs."""
    return ops.review_queue(audit_rows(Workspace(spark, source_dir)))


def unmatched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose key has no listing; the wide table leaves them out."""
    ws = Workspace(spark, source_dir)
    sold = ledger(ws, SOLD)
    listed = ledger(ws, LISTINGS).select(KEY)
    return (sold.join(listed, KEY, "left_anti")
                .select(KEY, parse_timestamp("CloseDate").alias("CloseDate"),
                        parse_number("ClosePrice").alias("ClosePrice"), "City"))


def unsold_with_close_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings with their own close date but no sale; the metrics count them as unsold."""
    ws = Workspace(spark, source_dir)
    listed = (ledger(ws, LISTINGS)
              .select(KEY, parse_timestamp("CloseDate").alias("CloseDate"), "MlsStatus")
              .filter(F.col("CloseDate").isNotNull()))
    return listed.join(ledger(ws, SOLD).select(KEY), KEY, "left_anti")


def export_key_violations(ws: Workspace) -> DataFrame:
    """(source, locator) of export rows whose key is null or blank, over all files."""
    parts = []
    for s in LEDGERS.values():
        raw = ws.table(s.export_table)
        bad = is_blank(KEY) if KEY in raw.columns else F.lit(True)
        parts.append(raw.filter(bad).select(
            F.lit(s.export_table).alias("source"),
            F.concat_ws(":", "export_file", F.col("line_no").cast("string")).alias("locator")))
    return parts[0].unionByName(parts[1])


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export rows and feed records whose listing key is missing or blank."""
    from realtyflow.plans.sync import feed_key_violations
    ws = Workspace(spark, source_dir)
    return export_key_violations(ws).unionByName(feed_key_violations(ws))


# DuckDB statements of what the audit queries return.

def _duckdb_sql():
    from realtyflow.plans import sql_text as q
    rows = f"WITH {q.audit_cte()} SELECT * FROM audit"
    prevalence = (f"WITH {q.audit_cte()} SELECT Dataset, Flag, TriggeredRows, "
                  "TriggeredRows / rows AS ShareOfDataset FROM (SELECT Dataset, count(*) AS rows, "
                  + ", ".join(f"count(*) FILTER (WHERE {f})::BIGINT AS {f}" for f in FLAG_COLUMNS)
                  + " FROM audit GROUP BY Dataset) UNPIVOT (TriggeredRows FOR Flag IN ("
                  + ", ".join(FLAG_COLUMNS) + "))")
    numeric_rules = [("ClosePrice <= 0", "ClosePrice <= 0"), ("LivingArea <= 0", "LivingArea <= 0"),
                     ("DaysOnMarket < 0", "DaysOnMarket < 0"), ("BedroomsTotal < 0", "BedroomsTotal < 0"),
                     ("BathroomsTotalInteger < 0", "BathroomsTotalInteger < 0")]
    geo = [("Missing latitude or longitude", "Latitude IS NULL OR Longitude IS NULL"),
           ("Latitude or longitude equals zero", "Latitude = 0 OR Longitude = 0"),
           ("Longitude > 0", "Longitude > 0"),
           ("Outside approximate California envelope",
            "Latitude IS NOT NULL AND Longitude IS NOT NULL AND (Latitude NOT BETWEEN 32 AND 42 "
            "OR Longitude NOT BETWEEN -125 AND -114)")]

    def rules(rs, name):
        return (f"WITH {q.audit_cte()} " + " UNION ALL ".join(
            f"SELECT '{n}' AS {name}, count(*) FILTER (WHERE {c})::BIGINT AS TriggeredRows, "
            f"count(*) FILTER (WHERE {c}) / count(*) AS Share FROM audit" for n, c in rs))
    any_flag = " OR ".join(FLAG_COLUMNS)
    preservation = (f"WITH {q.audit_cte()} SELECT Dataset, count(*)::BIGINT AS RowsBefore, "
                    "count(*)::BIGINT AS RowsAfter, 0::BIGINT AS RowsRemoved, "
                    f"count(*) FILTER (WHERE {any_flag})::BIGINT AS RowsWithAnyFlag, "
                    f"count(*) FILTER (WHERE {any_flag}) / count(*) AS FlaggedShare "
                    "FROM audit GROUP BY Dataset")
    from realtyflow.schema import AUDIT_NUMBER_FIELDS, DATE_FIELDS
    specs = [(f, "timestamp", q.ts) for f in DATE_FIELDS] + [(f, "double", q.num) for f in AUDIT_NUMBER_FIELDS]

    def types(cte, name):
        return " UNION ALL ".join(
            f"SELECT '{name}' AS Dataset, '{f}' AS Field, '{kind}' AS ResultingType, "
            f"count(*) FILTER (WHERE NOT {q.missing(f)})::BIGINT AS present_values, "
            f"count(*) FILTER (WHERE NOT {q.missing(f)} AND {parse(f)} IS NULL)::BIGINT AS lost_values "
            f"FROM {cte}" for f, kind, parse in specs)
    type_sql = (f"WITH {q.listings_cte()}, {q.sold_cte()} " + types("listings", "listings")
                + " UNION ALL " + types("sold", "sold"))
    unmatched = (f"WITH {q.listings_cte()}, {q.sold_cte()} SELECT s.ListingKey, {q.ts('s.CloseDate')} "
                 f"AS CloseDate, {q.num('s.ClosePrice')} AS ClosePrice, s.City FROM sold s "
                 "ANTI JOIN listings l ON s.ListingKey = l.ListingKey")
    unsold = (f"WITH {q.listings_cte()}, {q.sold_cte()} SELECT l.ListingKey, {q.ts('l.CloseDate')} "
              f"AS CloseDate, l.MlsStatus FROM listings l ANTI JOIN sold s ON s.ListingKey = l.ListingKey "
              f"WHERE {q.ts('l.CloseDate')} IS NOT NULL")
    return (rows, prevalence, rules(numeric_rules, "Rule"), rules(geo, "GeographicCheck"),
            preservation, type_sql, unmatched, unsold)


(QUALITY_AUDIT_ROWS_SQL, FLAG_PREVALENCE_SQL, NUMERIC_RULE_AUDIT_SQL, GEO_RULE_AUDIT_SQL,
 ROW_PRESERVATION_SUMMARY_SQL, TYPE_AUDIT_SQL, UNMATCHED_SALES_SQL,
 UNSOLD_WITH_CLOSE_DATE_SQL) = _duckdb_sql()


def _centroid_sql():
    from realtyflow.plans import sql_text as q
    city = {"City": q.unknown("City")}
    return (f"WITH {q.listings_cte()}, {q.sold_cte()}, a AS ("
            f"{q.audit_projection('listings', 'listings', city)} UNION ALL "
            f"{q.audit_projection('sold', 'sold', city)}) "
            "SELECT Dataset, City, count(*)::BIGINT AS rows_total, "
            "count(*) FILTER (WHERE NOT invalid_coordinates_flag)::BIGINT AS rows_located, "
            "avg(Latitude) FILTER (WHERE NOT invalid_coordinates_flag) AS mean_latitude, "
            "avg(Longitude) FILTER (WHERE NOT invalid_coordinates_flag) AS mean_longitude "
            "FROM a GROUP BY ALL")


CITY_COORDINATE_CENTROIDS_SQL = _centroid_sql()


def city_coordinate_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean position of each city's listings and sales with valid coordinates.

    Rows with invalid coordinates are left out of this spatial measure only;
    rows_total still counts every row of the city. The city rides along the
    quality projection, so each ledger is read once and summarized by one
    partial aggregate, with no join back by key.
    """
    from realtyflow.functions.text import fill_unknown
    ws = Workspace(spark, source_dir)
    parts = [quality_projection(ledger(ws, s), s.name, extra=[fill_unknown("City").alias("City")])
             for s in LEDGERS.values()]
    located = ~F.col("invalid_coordinates_flag")
    return parts[0].unionByName(parts[1]).groupBy("Dataset", "City").agg(
        F.count(F.lit(1)).cast("long").alias("rows_total"),
        F.count_if(located).cast("long").alias("rows_located"),
        F.avg(F.when(located, F.col("Latitude"))).alias("mean_latitude"),
        F.avg(F.when(located, F.col("Longitude"))).alias("mean_longitude"))


def _more_duckdb_sql():
    from realtyflow.plans import sql_text as q
    trend = (f"WITH {q.audit_cte()} SELECT Dataset, Month, Flag, rows, triggered, "
             "triggered / rows AS share FROM (SELECT Dataset, strftime(ListingContractDate, '%Y-%m') "
             "AS Month, count(*)::BIGINT AS rows, "
             + ", ".join(f"count(*) FILTER (WHERE {f})::BIGINT AS {f}" for f in FLAG_COLUMNS)
             + " FROM audit GROUP BY ALL) UNPIVOT (triggered FOR Flag IN ("
             + ", ".join(FLAG_COLUMNS) + "))")
    queue = (f"WITH {q.audit_cte()}, flagged AS (SELECT * FROM audit WHERE invalid_coordinates_flag), "
             "rep AS (SELECT Dataset, Latitude, Longitude FROM flagged GROUP BY ALL HAVING count(*) >= 2) "
             "SELECT Dataset, ListingKey, 'non_positive_price' AS reason FROM audit "
             "WHERE ClosePrice <= 0 OR OriginalListPrice <= 0 UNION "
             "SELECT f.Dataset, f.ListingKey, 'repeated_invalid_coordinates' FROM flagged f "
             "SEMI JOIN rep r ON f.Dataset = r.Dataset AND f.Latitude IS NOT DISTINCT FROM r.Latitude "
             "AND f.Longitude IS NOT DISTINCT FROM r.Longitude")
    key = q.strip(KEY)
    feed_key = q.strip("json_extract_string(body, '$.value[' || i || '].ListingKey')")
    violations = (
        f"SELECT 'listing_exports' AS source, export_file || ':' || line_no AS locator "
        f"FROM listing_exports WHERE {key} IS NULL OR {key} = '' UNION ALL "
        f"SELECT 'sold_exports', export_file || ':' || line_no FROM sold_exports "
        f"WHERE {key} IS NULL OR {key} = '' UNION ALL "
        "SELECT 'feed_pages', page_id || ':' || i FROM feed_pages, "
        "unnest(range(coalesce(json_array_length(body, '$.value'), 0)::BIGINT)) t(i) "
        f"WHERE {feed_key} IS NULL OR {feed_key} = ''")
    return trend, queue, violations


FLAG_TREND_BY_MONTH_SQL, REVIEW_QUEUE_SQL, KEY_VIOLATIONS_SQL = _more_duckdb_sql()
