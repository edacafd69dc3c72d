"""Curation from CSV files with awkward text."""

import tempfile
from pathlib import Path

import pytest

from realtyflow.plans.csv_curation import curate_csv_files, curated_values
from realtyflow.sources.store import VersionedTable


@pytest.fixture
def files(spark):
    folder = Path(tempfile.mkdtemp(prefix="realtyflow-csv-"))
    (folder / "rates.csv").write_text("﻿MORTGAGE30US,observation_date\n6.0,2026-01-01\n7.0,2026-01-08\n.,2026-02-05\n")
    # Made-up rows: reordered columns, a byte-order mark, quotes, commas, line breaks and padding. OriginalListPrice is absent.
    (folder / "listings.csv").write_bytes('﻿City,ListingKey,PostalCode,ListingContractDate,MlsStatus\n'
                                          '" Los ""Á"", x ",007,01234,2026-01-05,"a\nb\r\nc"\n"",8, 9 ,2026-02-01,NA\n'.encode())
    (folder / "sold.csv").write_text("ListingKey,CloseDate,ClosePrice,LotSizeAcres\r\n1,2026-01-31,850e3,\r\n2,bad,NA,\r\n", newline="")
    return folder


def test_text_survives_and_missing_columns_are_null(spark, files):
    curated, report = curate_csv_files(spark, {n: str(files / f"{n}.csv") for n in ("listings", "sold")}, str(files / "rates.csv"), str(files / "out"))
    values = {(r["ledger"], r["ListingKey"], r["column"]): next((v for v in tuple(r)[3:] if v is not None), None) for r in curated_values(curated).collect()}
    want = {"City": ' Los "Á", x ', "PostalCode": "01234", "MlsStatus": "a\nb\r\nc", "OriginalListPrice": None, "rate_30yr_fixed": 6.5, "year_month": "2026-01"}
    assert {c: values["listings", "007", c] for c in want} == want
    assert (values["listings", "8", "City"], values["listings", "8", "PostalCode"], values["listings", "8", "rate_30yr_fixed"]) == (None, " 9 ", None)
    assert (values["sold", "1", "ClosePrice"], values["sold", "2", "ClosePrice"], values["sold", "2", "year_month"]) == (850000.0, None, None)
    assert {(r["ledger"], r["column_name"], r["rows"]) for r in report.collect()} == {
        ("listings", None, 1), ("sold", "LotSizeAcres", None), ("sold", None, 1)}
    written = VersionedTable(spark, str(files / "out/curated_listings"), "csv")
    assert written.latest_version() == 1 and "year_month" in written.read().columns

    with pytest.raises(FileNotFoundError):
        curate_csv_files(spark, {"listings": str(files / "absent.csv")}, str(files / "rates.csv"), str(files / "out"))
    assert written.latest_version() == 1 and written.read().count() >= 2
