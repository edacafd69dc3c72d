"""Reports over a few rows written by hand, with expected results worked out from each report's rule."""

import json
from datetime import datetime

import pytest
from conftest import Tables

from realtyflow.plans import audit, curation, explore, modeling


def keyed(df, *keys):
    """{key values: the other values} of a small result."""
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: tuple(v for k, v in r.asDict().items() if k not in keys)
            for r in df.collect()}


def export_rows(prefix, rows):
    return [{"export_file": f"{prefix}_202401_p000.csv", "line_no": i + 2, **r} for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def ledgers(spark):
    """Six listings and three sales with one broken rule or edge value each."""
    listings = [
        {"ListingKey": "1", "ListingContractDate": "2024-01-10", "PurchaseContractDate": "2024-01-20", "CloseDate": "2024-02-01", "ClosePrice": "500000",
         "LivingArea": "1000", "DaysOnMarket": "10", "BedroomsTotal": "3", "Latitude": "34", "Longitude": "-118"},
        # Everything at the edge of what is valid, but for price and area of zero.
        {"ListingKey": "2", "ListingContractDate": "2024-01-31", "PurchaseContractDate": "2024-01-31", "CloseDate": "2024-01-31", "ClosePrice": "0",
         "LivingArea": "0", "DaysOnMarket": "0", "BedroomsTotal": "0", "Latitude": "32", "Longitude": "-125"},
        {"ListingKey": "3", "ListingContractDate": "2024-03-01", "CloseDate": "2024-02-01", "ClosePrice": "N/A", "DaysOnMarket": "-1", "BedroomsTotal": "-1",
         "Latitude": "0", "Longitude": "-118"},
        {"ListingKey": "4", "ListingContractDate": "TBD", "ClosePrice": "1,200"},
        {"ListingKey": "5", "ListingContractDate": "", "PurchaseContractDate": "2024-01-02", "CloseDate": "2024-01-01"},
        {"ListingKey": "6", "ListingContractDate": "2024-01-05", "Latitude": "34", "Longitude": "118"},
    ]
    sold = [
        {"ListingKey": "1", "ListingContractDate": "2024-01-10", "CloseDate": "2024-02-01", "ClosePrice": "500000", "OriginalListPrice": "400000", "ListPrice": "0",
         "LivingArea": "1000", "Latitude": "34", "Longitude": "-118"},
        {"ListingKey": "3", "ListingContractDate": "2024-01-01", "CloseDate": "2024-01-15", "ClosePrice": "500000", "OriginalListPrice": "-1", "ListPrice": "250000",
         "Latitude": "42", "Longitude": "-114"},
        {"ListingKey": " 9", "CloseDate": "02/03/2024", "ClosePrice": "1e5", "City": "Brea", "DaysOnMarket": "-5", "Latitude": "34", "Longitude": "-118"},
    ]
    return (Tables(spark).exports("listing_exports", export_rows("listings", listings)).exports("sold_exports", export_rows("sold", sold), "sold")
            .rates([("2024-01-04", "6.5"), ("2024-01-11", "."), ("2024-02-01", "."), ("soon", "6"), ("2024-03-07", "7.0")]).dir)


def test_flag_reports(spark, ledgers):
    got = keyed(audit.flag_prevalence(spark, ledgers), "Dataset", "Flag")
    names = ("listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag", "invalid_coordinates_flag")
    assert [got["listings", f][0] for f in names] == [1, 1, 2, 4] and [got["sold", f][0] for f in names] == [0, 0, 1, 0]
    assert got["listings", names[3]][1] == pytest.approx(4 / 6)

    trend = keyed(audit.flag_trend_by_month(spark, ledgers), "Dataset", "Month", "Flag")
    assert trend["listings", "2024-01", names[3]] == pytest.approx((3, 1, 1 / 3))
    assert trend["listings", None, names[3]] == (2, 2, 1.0) and trend["listings", "2024-03", names[0]] == (1, 1, 1.0)
    assert len(trend) == 4 * (3 + 2)

    preserved = keyed(audit.row_preservation_summary(spark, ledgers), "Dataset")
    assert preserved == {"listings": (6, 6, 0, 4, pytest.approx(4 / 6)), "sold": (3, 3, 0, 1, pytest.approx(1 / 3))}


def test_rule_reports(spark, ledgers):
    numeric = keyed(audit.numeric_rule_audit(spark, ledgers), "Rule")
    assert {k: v[0] for k, v in numeric.items()} == {"ClosePrice <= 0": 1, "LivingArea <= 0": 1, "DaysOnMarket < 0": 2, "BedroomsTotal < 0": 1, "BathroomsTotalInteger < 0": 0}
    assert numeric["DaysOnMarket < 0"][1] == pytest.approx(2 / 9)
    geo = keyed(audit.geo_rule_audit(spark, ledgers), "GeographicCheck")
    assert {k: v[0] for k, v in geo.items()} == {"Missing latitude or longitude": 2, "Latitude or longitude equals zero": 1, "Longitude > 0": 1,
                                                 "Outside approximate California envelope": 2}


def test_type_audit_counts_only_what_typing_lost(spark, ledgers):
    got = keyed(audit.type_audit(spark, ledgers), "Dataset", "Field")
    assert got["listings", "ListingContractDate"] == ("timestamp", 5, 1) and got["listings", "ClosePrice"] == ("double", 3, 1)
    assert got["sold", "CloseDate"] == ("timestamp", 3, 0) and got["sold", "ClosePrice"] == ("double", 3, 0) and len(got) == 24


def test_review_queue_and_unmatched_sales(spark, ledgers):
    queue = sorted(tuple(r) for r in audit.review_queue(spark, ledgers).collect())
    assert queue == [("listings", "2", "non_positive_price"), ("listings", "4", "repeated_invalid_coordinates"), ("listings", "5", "repeated_invalid_coordinates"),
                     ("sold", "3", "non_positive_price")]
    assert [tuple(r) for r in audit.unmatched_sales(spark, ledgers).collect()] == [("9", datetime(2024, 2, 3), 100000.0, "Brea")]


def test_rate_reports(spark, ledgers):
    assert keyed(curation.rate_series_gaps(spark, ledgers), "year_month") == {"2024-01": (2, 1, True), "2024-02": (1, 1, False), "2024-03": (1, 0, True)}
    # Listings 4 and 5 have no listing month; two sales closed in February, which has no rate.
    assert keyed(curation.rate_coverage(spark, ledgers), "ledger") == {"listings": (6, 2), "sold": (3, 2)}


def test_price_features_need_positive_divisors(spark, ledgers):
    assert keyed(explore.price_features(spark, ledgers), "ListingKey") == {"1": (1.25, None, 500.0), "3": (None, 2.0, None), "9": (None, None, None)}


def test_key_violations_name_every_bad_row(spark):
    page = json.dumps({"value": [{"ListingKey": "a"}, {"ListingKey": " "}, {"City": "Brea"}]})
    folder = (Tables(spark).exports("listing_exports", export_rows("listings", [{"ListingKey": "1"}, {"ListingKey": None}, {"ListingKey": " \t"}]))
              .exports("sold_exports", export_rows("sold", [{"ListingKey": "1"}]), "sold").rates([("2024-01-04", "6.5")])
              .pages([(7, "sold", 0, 0, datetime(2026, 4, 1), page)]).dir)
    assert sorted(tuple(r) for r in audit.key_violations(spark, folder).collect()) == [
        ("feed_pages", "7:1"), ("feed_pages", "7:2"), ("listing_exports", "listings_202401_p000.csv:3"), ("listing_exports", "listings_202401_p000.csv:4")]


@pytest.fixture(scope="module")
def sales(spark):
    """Five complete sales: two closed in a month of low rates, three in one of high rates."""
    place = {"City": "Irvine", "PostalCode": "92602", "ListingContractDate": "2024-01-01"}
    closed = ["2024-01-11", "2024-01-21", "2024-02-10", "2024-02-10", "2024-02-10"]
    # Quartiles 2 and 4 put the upper fence at 7.
    prices, areas, days = (1, 2, 3, 4, 7), (1, 2, 3, 4, 7.5), (4, 3, 2, 1, -1.5)
    sold = [{"ListingKey": k, **place, "CloseDate": c, "ClosePrice": str(p), "LivingArea": str(a), "DaysOnMarket": str(d), "BedroomsTotal": "2",
             "BathroomsTotalInteger": "1", "OriginalListPrice": "5"} for k, c, p, a, d in zip("abcde", closed, prices, areas, days)]
    # The listing of b has an impossible timeline; the sale of e has one; f was never sold.
    listings = [{"ListingKey": k, **place, "DaysOnMarket": "-1" if k == "b" else "1"} for k in "abcdef"]
    return (Tables(spark).exports("listing_exports", export_rows("listings", listings)).exports("sold_exports", export_rows("sold", sold), "sold")
            .rates([("2024-01-04", "6.0"), ("2024-02-01", "7.0")]).dir)


def test_outliers_lie_beyond_the_fences(spark, sales):
    got = keyed(explore.iqr_outliers(spark, sales), "ListingKey")
    assert got == {**{k: (False, False, False) for k in "abcd"}, "e": (False, True, False)}


def test_rate_bands_split_at_the_median_row(spark, sales):
    # Over all five rows the median rate is 7, so none is above it.
    assert {r["MortgageRateBand"] for r in modeling.median_rate_band(spark, sales, 5).collect()} == {"Low rate"}
    got = keyed(modeling.rate_band_distribution(spark, sales, 5), "MortgageRateBand", "Field")
    assert set(got) == {("Low rate", f) for f in ("ClosePrice", "LivingArea", "DaysOnMarket")}
    assert got["Low rate", "ClosePrice"] == pytest.approx((1.0, 7.0, 3.4, 3.0, 1.4, 2.0, 3.0, 4.0, 5.8))


def test_rate_band_distribution_is_taken_per_band(spark, sales):
    # This seed draws a, b, c and d, whose median rate lies between the two months.
    got = keyed(modeling.rate_band_distribution(spark, sales, 4, 5), "MortgageRateBand", "Field")
    assert len(got) == 6
    assert got["Low rate", "ClosePrice"] == pytest.approx((1.0, 2.0, 1.5, 1.5, 1.1, 1.25, 1.5, 1.75, 1.9))
    assert got["High rate", "DaysOnMarket"] == pytest.approx((1.0, 2.0, 1.5, 1.5, 1.1, 1.25, 1.5, 1.75, 1.9))
