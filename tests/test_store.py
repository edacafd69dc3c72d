import os
import tempfile

from realtyflow.functions.coerce import parse_timestamp
from realtyflow.sources.store import VersionedTable
from tests.helpers import utc


def test_write_killed_half_way_is_passed_over(spark):
    folder = tempfile.mkdtemp(prefix="realtyflow-store-")
    table = VersionedTable(spark, folder)
    table.publish(spark.range(2), version=1)
    # What a killed process leaves: a version folder without the mark of success.
    os.makedirs(f"{folder}/v=00000002/_temporary")
    assert table.latest_version() == 1 and not table.has_version(2)
    table.publish(spark.range(5), version=2)
    assert table.versions() == [1, 2] and table.read().count() == 5
    assert table.publish(spark.range(9), version=2) == 2 and table.read(2).count() == 5
    assert table.publish(spark.range(3)) == 3


def test_csv_keeps_padded_text(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="realtyflow-store-"), fmt="csv")
    rows = [("  Ridge ", 'say "so"'), ("\tx", None)]
    table.publish(spark.createDataFrame(rows, "a string, b string").coalesce(1))
    assert [tuple(r) for r in table.read().collect()] == rows


def test_dates_with_offsets_and_two_digit_months(spark):
    texts = ["2024-01-01T10:00Z", "2024-01-01 10:00-08:00", "01/02/2024", "1/2/2024", "2024-01-01T10:00"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_timestamp("t").alias("d")).orderBy("i").collect()
    assert [r["d"] for r in got] == [utc(2024, 1, 1, 10), utc(2024, 1, 1, 18), utc(2024, 1, 2), None, utc(2024, 1, 1, 10)]
