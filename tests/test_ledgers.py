import pytest
from pyspark.sql import functions as F

from realtyflow.operators.validate import DataValidationError
from realtyflow.plans import ledgers
from realtyflow.schema import LISTING_FIELDS, LISTINGS, SOLD_FIELDS
from realtyflow.sources.tables import Workspace
from tests.helpers import wide_rows


def test_backfill_later_file_wins_and_aligns_columns(spark, tables):
    # Made-up export rows for the test.
    tables.exports("listing_exports", [
        {"export_file": "listings_202602.csv", "line_no": 2, "ListingKey": "a", "ListPrice": "100",
         "PublicRemarks": "stray"},
        {"export_file": "listings_202602.csv", "line_no": 3, "ListingKey": "b", "ListPrice": "200"},
        {"export_file": "listings_202603.csv", "line_no": 2, "ListingKey": "b", "ListPrice": "250"},
        {"export_file": "listings_202603.csv", "line_no": 3, "ListingKey": "c", "ListPrice": "300"},
        {"export_file": "other_202603.csv", "line_no": 2, "ListingKey": "d", "ListPrice": "1"},
    ], extra=["PublicRemarks"])
    tables.exports("sold_exports", [], ledger="sold")
    got = wide_rows(ledgers.backfill_listings_ledger(spark, tables.dir))
    assert set(got) == {"a", "b", "c"}
    assert got["b"]["ListPrice"] == "250"
    assert set(got["a"]) == set(LISTING_FIELDS) - {"ListingKey"}
    stats = {r["ledger"]: r.asDict()
             for r in ledgers.backfill_run_statistics(spark, tables.dir).collect()}
    assert stats["listings"]["files_read"] == 2
    assert stats["listings"]["rows_in"] == 4
    assert stats["listings"]["rows_out"] == 3
    assert stats["listings"]["columns_out"] == 70
    observed = ledgers.backfill_with_statistics(Workspace(spark, tables.dir), LISTINGS)[1]
    assert observed == {"ledger": "listings", "files_read": 2, "rows_in": 4, "rows_out": 3,
                        "duplicates_removed": 1, "columns_out": 70}


def test_backfill_sold_and_newer_null_wins(spark, tables):
    # Made-up sales for the test.
    tables.exports("sold_exports", [
        {"export_file": "sold_202601.csv", "line_no": 2, "ListingKey": "s1", "ClosePrice": "10"},
        {"export_file": "sold_202601.csv", "line_no": 3, "ListingKey": "s2", "ClosePrice": "20"},
        {"export_file": "sold_202602.csv", "line_no": 2, "ListingKey": " s2\t", "ClosePrice": "25"},
        {"export_file": "sold_202602.csv", "line_no": 3, "ListingKey": "s3", "ClosePrice": "30"},
        {"export_file": "sold_202602.csv", "line_no": 4, "ListingKey": "s3", "ClosePrice": None},
    ], ledger="sold")
    got = wide_rows(ledgers.backfill_sold_ledger(spark, tables.dir))
    assert set(got) == {"s1", "s2", "s3"}
    assert got["s2"]["ClosePrice"] == "25"
    assert got["s3"]["ClosePrice"] is None
    assert len(got["s1"]) == len(SOLD_FIELDS) - 1


def test_backfill_without_rows_is_empty_with_header(spark, tables):
    tables.exports("listing_exports", [
        {"export_file": "archive_listings_202601.csv", "line_no": 2, "ListingKey": "x"}])
    ws = Workspace(spark, tables.dir)
    ledger = ledgers.backfill_ledger(ws, LISTINGS)
    assert ledger.count() == 0
    csv = ws.output("ledger_listings_prefix=listings__csv", fmt="csv", tables=("listing_exports",))
    header = spark.read.text(csv.version_path(csv.latest_version())).collect()
    assert header[0][0].split(",") == list(LISTING_FIELDS)


def test_blank_key_fails_before_writing(spark, tables):
    tables.exports("listing_exports", [
        {"export_file": "listings_202601.csv", "line_no": 2, "ListingKey": "  "}])
    ws = Workspace(spark, tables.dir)
    with pytest.raises(DataValidationError, match="ListingKey"):
        ledgers.backfill_ledger(ws, LISTINGS)
    assert ws.output("ledger_listings_prefix=listings_", tables=("listing_exports",)).latest_version() is None


def test_failed_publish_keeps_previous_version(spark, tables):
    tables.exports("listing_exports", [
        {"export_file": "listings_202601.csv", "line_no": 2, "ListingKey": "old", "ListPrice": "100"}])
    ws = Workspace(spark, tables.dir)
    ledgers.backfill_ledger(ws, LISTINGS)
    out = ws.output("ledger_listings_prefix=listings_", tables=("listing_exports",))
    first = out.latest_version()
    # A write that fails while running: the division throws under ANSI mode.
    broken = spark.range(3).select((F.lit(1) / (F.col("id") - F.col("id"))).alias("x"))
    with pytest.raises(Exception):
        out.publish(broken)
    assert out.latest_version() == first
    assert [r["ListingKey"] for r in out.read().collect()] == ["old"]
    from realtyflow.sources.store import path_exists
    assert not path_exists(spark, out.version_path(first + 1))


def test_revision_summary(spark, tables):
    tables.exports("listing_exports", [
        {"export_file": "listings_202601.csv", "line_no": 5, "ListingKey": "a"},
        {"export_file": "listings_202602.csv", "line_no": 2, "ListingKey": "a"},
        {"export_file": "listings_202602.csv", "line_no": 9, "ListingKey": " a"},
        {"export_file": "archive_listings_202603.csv", "line_no": 2, "ListingKey": "a"},
    ])
    r = ledgers.listing_revision_summary(spark, tables.dir).collect()
    assert [x.asDict() for x in r] == [{"ListingKey": "a", "rows": 3, "files": 2,
                                        "first_file": "listings_202601.csv",
                                        "last_file": "listings_202602.csv", "last_line": 9}]


def test_ledger_does_not_depend_on_partitioning(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from realtyflow.sources.exports import export_rows

    row = st.tuples(st.sampled_from(["listings_1.csv", "listings_2.csv"]), st.integers(2, 6),
                    st.sampled_from(["a", " a", "b\t", "c"]), st.one_of(st.none(), st.text("0123", max_size=3)))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(row, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1])),
           st.integers(1, 6))
    def check(rows, parts):
        df = spark.createDataFrame(rows, "export_file string, line_no long, ListingKey string, "
                                         "ListPrice string")
        base = ledgers.build_ledger(export_rows(df, LISTINGS), LISTINGS)
        moved = ledgers.build_ledger(export_rows(df.repartition(parts), LISTINGS), LISTINGS)
        as_set = lambda d: {(r["ListingKey"], r["ListPrice"]) for r in d.collect()}
        expected = {}
        for f, line, key, price in sorted(rows):
            expected[key.strip()] = price
        assert as_set(base) == as_set(moved) == set(expected.items())

    check()
