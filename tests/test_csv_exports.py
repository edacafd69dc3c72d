import os
import tempfile

from realtyflow.plans.ledgers import backfill_from_csv
from realtyflow.schema import LISTING_FIELDS, LISTINGS
from realtyflow.sources.csv_exports import monthly_export_rows, read_ledger_csv


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_files_bind_columns_by_name_and_keep_line_order(spark):
    folder = tempfile.mkdtemp(prefix="realtyflow-csv-")
    # Made-up monthly exports for the test; the second file lists its columns in another order.
    _write(folder, "listings_202602.csv",
           'ListingKey,ListPrice,Stray\na,100,x\nb,200,"two\nlines"\n')
    _write(folder, "listings_202603.csv", "ListPrice,ListingKey\n250,b\n300,c\n260,b\n")
    _write(folder, "listings_202601.csv", "")
    _write(folder, "other_202603.csv", "ListingKey,ListPrice\nd,1\n")
    rows = {(r["export_file"], r["line_no"]): (r["ListingKey"], r["ListPrice"])
            for r in monthly_export_rows(spark, folder, "listings_").collect()}
    assert rows == {("listings_202602.csv", 2): ("a", "100"), ("listings_202602.csv", 3): ("b", "200"),
                    ("listings_202603.csv", 2): ("b", "250"), ("listings_202603.csv", 3): ("c", "300"),
                    ("listings_202603.csv", 4): ("b", "260")}
    ledger, stats = backfill_from_csv(spark, folder, LISTINGS)
    got = {r["ListingKey"]: r["ListPrice"] for r in ledger.collect()}
    assert got == {"a": "100", "b": "260", "c": "300"}
    assert ledger.columns == list(LISTING_FIELDS)
    s = stats.first()
    assert (s["files_read"], s["rows_in"], s["rows_out"]) == (3, 5, 3)


def test_missing_or_empty_ledger_csv_is_empty(spark):
    folder = tempfile.mkdtemp(prefix="realtyflow-csv-")
    assert read_ledger_csv(spark, os.path.join(folder, "absent.csv"), LISTING_FIELDS).count() == 0
    _write(folder, "empty.csv", "")
    assert read_ledger_csv(spark, os.path.join(folder, "empty.csv"), LISTING_FIELDS).count() == 0
    _write(folder, "ledger.csv", "ListPrice,ListingKey\n5,k\n")
    df = read_ledger_csv(spark, os.path.join(folder, "ledger.csv"), LISTING_FIELDS)
    assert df.columns == list(LISTING_FIELDS) and df.first()["ListPrice"] == "5"
