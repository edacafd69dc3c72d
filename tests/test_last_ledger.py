"""A backfill that fails over changed exports leaves the last ledger readable by name."""

import pytest

from realtyflow.operators.validate import DataValidationError
from realtyflow.plans import ledgers
from realtyflow.schema import KEY, LISTINGS
from realtyflow.sources.tables import Workspace


def test_failed_backfill_over_changed_exports(spark, tables):
    row = {"export_file": "listings_202601_p000.csv", "line_no": 2, KEY: "a", "City": "X"}
    tables.exports("listing_exports", [row])
    assert ledgers.last_ledger(Workspace(spark, tables.dir), LISTINGS) is None
    ledgers.backfill_ledger(Workspace(spark, tables.dir), LISTINGS)

    path = f"{tables.dir}/listing_exports.parquet"
    blank = spark.read.parquet(path).selectExpr("*").replace("a", " ", KEY)
    blank.write.mode("append").parquet(path)
    changed = Workspace(spark, tables.dir)
    with pytest.raises(DataValidationError):
        ledgers.backfill_ledger(changed, LISTINGS)
    assert [(r[KEY], r["City"]) for r in ledgers.last_ledger(changed, LISTINGS).collect()] == [("a", "X")]
