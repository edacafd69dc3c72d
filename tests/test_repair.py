"""Repair of ledgers, on made-up export rows whose last one lost or garbled values."""

from realtyflow.operators.curation import missing_rates
from realtyflow.operators.repair import FIELDS, repaired_ledger, repairs
from realtyflow.plans import repair
from realtyflow.plans.curation import curated_ledger
from realtyflow.plans.ledgers import ledger
from realtyflow.schema import KEY, LISTINGS, RATE
from realtyflow.sources.tables import Workspace
from tests.helpers import utc


def test_lost_values_come_back_from_the_latest_good_row(spark, tables):
    def row(month, line, key, **values):
        return {"export_file": f"listings_2025{month:02}_p000.csv", "line_no": line, KEY: key} | values

    place = {"Latitude": "34.5", "Longitude": "-118.5"}
    tables.exports("listing_exports", [
        row(1, 2, "a", City="Old", LivingArea="900", ListingContractDate="2025-01-05", **place),
        row(2, 2, " a ", City=" New ", LivingArea="0", BedroomsTotal="0", ListingContractDate="02/03/2025", Latitude="35", Longitude="118"),
        row(3, 9, "a", City="N/A", LivingArea="junk", BedroomsTotal="", ListingContractDate="TBD", Latitude="36", OriginalListPrice="-1"),
        # Good in the last row, or never: nothing to repair.
        row(1, 3, "b", City="Old", PostalCode=" ", OriginalListPrice="0", **place),
        row(1, 4, "b", City="Kept", PostalCode=None, OriginalListPrice=None, Latitude="36.5", Longitude="-119"),
        # Rows of other files are not the ledger's.
        {"export_file": "archive_listings_202412_p000.csv", "line_no": 2, KEY: "b", "PostalCode": "90001"}])
    tables.exports("sold_exports", [{"export_file": "sold_202501_p000.csv", "line_no": 2, KEY: "a", "CloseDate": "2025-03-01"}], "sold")
    tables.rates([("2025-02-06", "6.5")])
    january, february = "listings_202501_p000.csv", "listings_202502_p000.csv"
    ws = Workspace(spark, tables.dir)
    got = {(r["ledger"], r[KEY], r["field"]): tuple(r)[3:] for r in repair.repair_ledgers(spark, tables.dir).collect()}
    assert got == {
        ("listings", "a", "City"): (" New ", None, None, february, 2),
        ("listings", "a", "LivingArea"): (None, 900.0, None, january, 2),
        ("listings", "a", "BedroomsTotal"): (None, 0.0, None, february, 2),
        ("listings", "a", "ListingContractDate"): (None, None, utc(2025, 2, 3), february, 2),
        ("listings", "a", "Latitude"): (None, 34.5, None, january, 2),
        ("listings", "a", "Longitude"): (None, -118.5, None, january, 2)}

    before, after = ({r[KEY]: r.asDict() for r in df.collect()} for df in (curated_ledger(ws, LISTINGS), repair.repaired_curated_ledger(ws, LISTINGS)))
    assert before["b"].items() <= after["b"].items() and before["a"]["City"] == "N/A" and before["a"][RATE] is None
    assert (after["a"]["City"], after["a"]["LivingArea"], after["a"][RATE], after["a"]["year_month"]) == (" New ", 900.0, 6.5, "2025-02")
    assert before["a"]["invalid_coordinates_flag"] and not after["a"]["invalid_coordinates_flag"]
    assert repairs(repair.lost_values(ws, LISTINGS).limit(0)).count() == 0


def test_profile_after_repair_joins_only_columns_that_repair_changes(spark, tables, monkeypatch):
    # Made-up exports: the last row of a lost its city and place.
    tables.exports("listing_exports", [
        {"export_file": "listings_202501.csv", "line_no": 2, KEY: "a", "City": "Old", "Latitude": "34.5", "Longitude": "-118.5"},
        {"export_file": "listings_202502.csv", "line_no": 2, KEY: "a", "ListPrice": "5"},
        {"export_file": "listings_202502.csv", "line_no": 3, KEY: "b", "Levels": "One"}])
    tables.rates([("2025-02-06", "6.5")])
    ws, joined = Workspace(spark, tables.dir), []
    monkeypatch.setattr(repair.repair, "repaired_ledger", lambda raw, lost: joined.append(set(raw.columns)) or repaired_ledger(raw, lost))
    repair.repaired_curated_ledger(ws, LISTINGS)
    assert sorted(map(len, joined)) == [len({KEY, *FIELDS}), len(set(LISTINGS.fields))]
    raw, lost = ledger(ws, LISTINGS), repair.lost_values(ws, LISTINGS)
    rates = lambda df: {r["column_name"]: r["missing_rate"] for r in df.collect()}
    got = rates(repair.repaired_profile(raw, lost))
    assert got == rates(missing_rates(repaired_ledger(raw, lost))) and got["City"] == got["Latitude"] == 0.5
