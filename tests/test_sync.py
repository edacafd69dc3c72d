import json

import pytest
from pyspark.sql import functions as F
from realtyflow.sources.tables import Workspace
from realtyflow.streaming import ledger_stream
from tests.helpers import utc, wide_rows


def page(records=None, link=None, **extra):
    body = dict(extra)
    if records is not None:
        body["value"] = records
    if link is not None:
        body["@odata.nextLink"] = link
    return json.dumps(body)


def _ledger(tables, rows):
    tables.exports("listing_exports", [
        {"export_file": "listings_202601.csv", "line_no": i + 2, **r} for i, r in enumerate(rows)])
    tables.exports("sold_exports", [], ledger="sold")


def _stream_input(tables):
    _ledger(tables, [{"ListingKey": "a", "ListPrice": "1", "ListingContractDate": "2026-03-01"},
                     {"ListingKey": "b", "ListPrice": "2", "ListingContractDate": "2026-03-01"}])
    tables.pages([
        (1, "listings", 1, 0, utc(2026, 5, 1), page([
            {"ListingKey": "a", "ListPrice": 30, "ListingContractDate": "2020-01-01"},
            {"ListingKey": "c", "ListPrice": 31}])),
        (2, "listings", 0, 0, utc(2026, 4, 1), page([
            {"ListingKey": "a", "ListPrice": 10}, {"ListingKey": "a", "ListPrice": 11},
            {"ListingKey": "b", "ListPrice": 12}])),
    ])


def test_stream_takes_late_records_in_arrival_order_and_restarts(spark, tables):
    # Made-up ledger and pages for the test.
    _stream_input(tables)
    first = wide_rows(ledger_stream.stream_listings_ledger(spark, tables.dir))
    assert {k: v["ListPrice"] for k, v in first.items()} == {"a": "30", "b": "12", "c": "31"}
    again = wide_rows(ledger_stream.stream_listings_ledger(spark, tables.dir))
    assert again == first


def test_merge_by_arrival_is_idempotent(spark):
    fields = ["ListingKey", "ListPrice"]
    arrival = ledger_stream.arrival
    current = spark.createDataFrame([("a", "1"), ("b", "2")], "ListingKey string, ListPrice string") \
        .withColumn("_arrival", arrival(F.lit(-1), F.lit(0), F.lit(0)))
    recs = spark.createDataFrame([(1, 0, 0, "a", "5"), (0, 0, 3, "a", "4")],
                                 "batch_id long, page_no int, position long, ListingKey string, "
                                 "ListPrice string")
    recs = recs.withColumn("_arrival", arrival(F.col("batch_id"), F.col("page_no"), F.col("position")))
    once = ledger_stream.merge_by_arrival(current, recs, fields)
    twice = ledger_stream.merge_by_arrival(once, recs, fields)
    as_dict = lambda df: {r["ListingKey"]: r["ListPrice"] for r in df.collect()}
    assert as_dict(once) == as_dict(twice) == {"a": "5", "b": "2"}


def test_stream_run_log_counts_each_micro_batch(spark, tables):
    # Made-up ledger and pages for the test.
    _stream_input(tables)
    log = [r.asDict() for r in ledger_stream.stream_run_log(spark, tables.dir).collect()
           if r["ledger"] == "listings"]
    assert len(log) == 1
    entry = log[0]
    assert (entry["records_read"], entry["records_taken"], entry["keys_added"],
            entry["rows_after"]) == (5, 5, 1, 3)
    again = [r.asDict() for r in ledger_stream.stream_run_log(spark, tables.dir).collect()
             if r["ledger"] == "listings"]
    assert again == log


def test_typed_long_puts_each_value_in_its_type(spark):
    from realtyflow.operators.layout import typed_long
    df = spark.createDataFrame([("k", "t", 1.5, utc(2026, 1, 1), True, None)],
                               "ListingKey string, a string, b double, c timestamp, d boolean, "
                               "e double")
    got = {r["column"]: tuple(r)[2:] for r in typed_long(df, "ListingKey").collect()}
    assert got == {"a": ("t", None, None, None), "b": (None, 1.5, None, None),
                   "c": (None, None, utc(2026, 1, 1), None), "d": (None, None, None, True),
                   "e": (None, None, None, None)}
