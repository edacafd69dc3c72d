import pytest
from pyspark.sql import functions as F

from realtyflow.functions.coerce import elapsed_days, month_key, parse_number, parse_timestamp
from realtyflow.functions.text import fill_unknown, is_missing_text, strip_text
from tests.helpers import utc


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_bad_numbers_become_null(spark):
    got = _one_col(spark, ["NA", "NaN", "1d", "1,200", "1e3", "3.0", "850e3", "-2", " ", None, "N/A"],
                   parse_number)
    assert got == [None, None, None, None, 1000.0, 3.0, 850000.0, -2.0, None, None, None]


def test_dates_parse_per_value_in_utc(spark):
    got = _one_col(spark, ["2026-01-31T23:00:00-08:00", "2026-01-05", "01/02/2026", "20260102",
                           "invalid", "0000-00-00", "TBD", "", "2025-02-03T04:05:06.789Z", "2024"],
                   parse_timestamp)
    assert got == [utc(2026, 2, 1, 7), utc(2026, 1, 5), utc(2026, 1, 2), utc(2026, 1, 2),
                   None, None, None, None, utc(2025, 2, 3, 4, 5, 6, 789000), None]
    months = _one_col(spark, ["2026-01-31T23:00:00-08:00", "2026-01-05", None],
                      lambda c: month_key(parse_timestamp(c)))
    assert months == ["2026-02", "2026-01", None]


def test_days_are_floored_elapsed_time(spark):
    df = spark.createDataFrame([("2026-01-01T23:00:00Z", "2026-01-02T01:00:00Z"),
                                ("2026-01-02T10:00:00Z", "2026-01-01T23:00:00Z"),
                                ("2026-01-01", None)], "a string, b string")
    got = [r[0] for r in df.select(elapsed_days(parse_timestamp("a"), parse_timestamp("b"))).collect()]
    assert got == [0, -1, None]


def test_identifiers_strip_unicode_space_and_keep_text(spark):
    got = _one_col(spark, ["\t007", "02134", " 1000 ", "a b ", None], strip_text)
    assert got == ["007", "02134", "1000", "a b", None]


def test_every_white_space_character_is_stripped_without_a_pattern(spark):
    spaces = [c for c in map(chr, range(0x3100)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"]
    # Made-up keys for the test.
    assert _one_col(spark, [f"{c}{c}a{c}b{c}" for c in spaces] + ["\x1ca", "\u200ba"], strip_text) == [f"a{c}b" for c in spaces] + ["\x1ca", "\u200ba"]
    assert "regexp" not in str(strip_text("v"))


def test_fill_unknown_and_missing_tokens(spark):
    assert _one_col(spark, ["  Irvine ", "  ", None, "92602.0"], fill_unknown) == [
        "Irvine", "Unknown", "Unknown", "92602.0"]
    assert _one_col(spark, ["", "NA", "<NA>", " ", "x", None], is_missing_text) == [
        True, True, True, False, False, True]


@pytest.mark.parametrize("max_rows", [1, 2, 1000])
def test_null_safe_semi_join_matches_brute_force_on_both_paths(spark, max_rows):
    from realtyflow.operators.joins import null_safe_semi_join
    # Made-up pairs: one hot pair of nulls, a hot (0, 0), some repeated and some single pairs.
    rows = ([(i, None, None) for i in range(30)] + [(100 + i, 0.0, 0.0) for i in range(20)]
            + [(200 + i, float(i % 3), None) for i in range(9)] + [(300, 5.0, 5.0), (301, 6.0, 6.0)])
    left = spark.createDataFrame(rows, "id long, lat double, lon double")
    right = left.groupBy("lat", "lon").count().withColumnRenamed("count", "rows").filter("rows >= 2")
    got = sorted(r["id"] for r in null_safe_semi_join(left, right, ["lat", "lon"],
                                                      max_rows=max_rows).collect())
    counts = {}
    for _, a, b in rows:
        counts[(a, b)] = counts.get((a, b), 0) + 1
    assert got == sorted(i for i, a, b in rows if counts[(a, b)] >= 2)
