import os

import pytest

from realtyflow.functions.coerce import parse_number, parse_timestamp
from realtyflow.operators.curation import curate, missing_rates, sparse_columns
from realtyflow.operators.quality import add_quality_flags
from realtyflow.operators.rates import enrich_with_rates, monthly_rates, weekly_rates
from realtyflow.plans import curation
from realtyflow.schema import DASHBOARD_FIELDS, FLAG_COLUMNS, LISTINGS, REQUIRED_FIELDS
from tests.helpers import utc

WEEKLY = [("2026-01-01", "6.0"), ("2026-01-08", "6.2"), ("2026-02-05", "."), ("2026-02-12", "6.4"),
          ("2026-03-05", "."), ("bad-date", "7.0")]


def test_monthly_resample_skips_gaps(spark):
    raw = spark.createDataFrame(WEEKLY, "observation_date string, MORTGAGE30US string")
    got = {r["year_month"]: r["rate_30yr_fixed"] for r in monthly_rates(weekly_rates(raw)).collect()}
    assert got == pytest.approx({"2026-01": 6.1, "2026-02": 6.4})


def test_rate_join_leaves_null_month_unmatched(spark):
    raw = spark.createDataFrame(WEEKLY, "observation_date string, MORTGAGE30US string")
    rows = spark.createDataFrame([("a", "2026-01-10"), ("b", "2026-02-15"), ("c", "invalid"),
                                  ("d", "2026-03-20")], "ListingKey string, d string")
    typed = rows.withColumn("d", parse_timestamp("d"))
    got = {r["ListingKey"]: (r["year_month"], r["rate_30yr_fixed"])
           for r in enrich_with_rates(typed, "d", monthly_rates(weekly_rates(raw))).collect()}
    assert got["a"] == ("2026-01", pytest.approx(6.1))
    assert got["b"] == ("2026-02", pytest.approx(6.4))
    assert got["c"] == (None, None)
    assert got["d"] == ("2026-03", None)


def test_rate_series_without_valid_dates_fails(spark, tables):
    tables.rates([("x", "6.0")])
    with pytest.raises(ValueError):
        curation.monthly_mortgage_rates(spark, tables.dir)


def test_sparse_columns_and_required_order(spark):
    # Made-up rows for the test.
    rows = [(str(i), "2026-01-0%d" % (i + 1), None, "100", "110", "Irvine", "92602",
             None, "x" * 50, "5" if i == 0 else None) for i in range(5)]
    df = spark.createDataFrame(rows, "ListingKey string, ListingContractDate string, CloseDate string, "
                                     "OriginalListPrice string, ClosePrice string, City string, "
                                     "PostalCode string, SparseNoise string, HugeRemarks string, "
                                     "DaysOnMarket string")
    rates = {r["column_name"]: r["missing_rate"] for r in missing_rates(df).collect()}
    dropped = sparse_columns(rates)
    assert dropped == {"SparseNoise": 1.0}
    out = curate(df, list(dropped))
    assert out.columns[:7] == list(REQUIRED_FIELDS)
    assert "HugeRemarks" not in out.columns and "SparseNoise" not in out.columns
    assert "DaysOnMarket" in out.columns
    assert out.columns[-4:] == list(FLAG_COLUMNS)


def test_sparse_boundary_is_strict(spark):
    nine_of_ten = spark.createDataFrame([("v",)] + [(None,)] * 9, "c string")
    ten_of_eleven = spark.createDataFrame([("v",)] + [(None,)] * 10, "c string")
    assert sparse_columns({r[0]: r[1] for r in missing_rates(nine_of_ten).collect()}) == {}
    assert list(sparse_columns({r[0]: r[1] for r in missing_rates(ten_of_eleven).collect()})) == ["c"]


def test_empty_table_missing_rate_is_zero(spark):
    empty = spark.createDataFrame([], "c string")
    assert [tuple(r) for r in missing_rates(empty).collect()] == [("c", 0.0)]


FLAG_CASES = [
    # listed, purchase, close, dom, lat, lon, expected flags
    ("01-01", "01-10", "01-20", "10", "34", "-118", (False, False, False, False)),
    ("02-10", "02-05", "02-06", "5", "34", "-118", (True, False, True, False)),
    ("01-01", "02-20", "02-10", "5", "34", "-118", (False, True, True, False)),
    ("01-01", "01-10", "01-20", "-1", "34", "-118", (False, False, True, False)),
    ("01-01", "01-10", "01-20", "5", None, "-118", (False, False, False, True)),
    ("01-01", "01-10", "01-20", "5", "50", "-120", (False, False, False, True)),
    ("01-01", "01-10", "01-20", "5", "0", "-118", (False, False, False, True)),
    ("01-01", "01-10", "01-20", "5", "34", "118", (False, False, False, True)),
    (None, None, None, None, "32", "-125", (False, False, False, False)),
    (None, None, None, None, "42", "-114", (False, False, False, False)),
]


def test_quality_flags_never_null(spark):
    rows = [(f"2026-{a}" if a else None, f"2026-{b}" if b else None, f"2026-{c}" if c else None,
             d, lat, lon) for a, b, c, d, lat, lon, _ in FLAG_CASES]
    df = spark.createDataFrame(rows, "ListingContractDate string, PurchaseContractDate string, "
                                     "CloseDate string, DaysOnMarket string, Latitude string, "
                                     "Longitude string")
    typed = df.select(*[parse_timestamp(c).alias(c) for c in df.columns[:3]],
                      *[parse_number(c).alias(c) for c in df.columns[3:]])
    got = [tuple(r) for r in add_quality_flags(typed).select(*FLAG_COLUMNS).collect()]
    assert got == [case[-1] for case in FLAG_CASES]


def test_dropped_latitude_flags_every_row(spark):
    df = spark.createDataFrame([("a", "-118")], "ListingKey string, Longitude string")
    out = curate(df, ["Latitude"])
    assert out.select("invalid_coordinates_flag").first()[0] is True


def _typed_ledger(spark, rows):
    return spark.createDataFrame(rows, "ListingKey string, City string, ClosePrice double")


def test_curating_a_ledger_profiles_dashboard_columns_only(spark, tables, monkeypatch):
    # Made-up ledger and rates for the test.
    tables.exports("listing_exports", [{"export_file": "listings_202601.csv", "line_no": 2, "ListingKey": "a", "City": "X"}])
    tables.rates([("2026-01-01", "6.5")])
    profiled, measure = [], curation.missing_rates
    monkeypatch.setattr(curation, "missing_rates", lambda df, columns: profiled.extend(columns) or measure(df, columns))
    ws = curation.Workspace(spark, tables.dir)
    curated = curation.curate_frame(ws, LISTINGS, curation.ledger(ws, LISTINGS))
    assert set(profiled) == set(DASHBOARD_FIELDS) & set(LISTINGS.fields)
    assert curated.columns == [*REQUIRED_FIELDS, *FLAG_COLUMNS, "year_month", "rate_30yr_fixed"]


def test_city_centroids_leave_out_invalid_coordinates_only(spark, tables):
    from realtyflow.plans import audit
    # Made-up listings for the test; the third has a lost longitude sign.
    tables.exports("listing_exports", [
        {"export_file": "listings_202601.csv", "line_no": 2, "ListingKey": "a", "City": "Irvine ",
         "Latitude": "33.0", "Longitude": "-117.0"},
        {"export_file": "listings_202601.csv", "line_no": 3, "ListingKey": "b", "City": "Irvine",
         "Latitude": "35.0", "Longitude": "-119.0"},
        {"export_file": "listings_202601.csv", "line_no": 4, "ListingKey": "c", "City": "Irvine",
         "Latitude": "34.0", "Longitude": "118.0"}])
    tables.exports("sold_exports", [], ledger="sold")
    got = [r.asDict() for r in audit.city_coordinate_centroids(spark, tables.dir).collect()]
    assert got == [{"Dataset": "listings", "City": "Irvine", "rows_total": 3, "rows_located": 2,
                    "mean_latitude": 34.0, "mean_longitude": -118.0}]
