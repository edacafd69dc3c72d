"""Approximate quantiles are values whose rank lies within 0.01 n of the exact rank."""

import os

import duckdb
import pytest

from realtyflow.plans import explore
from realtyflow.plans import sql_text as q


@pytest.fixture(scope="module")
def sf_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{root}/sf0.01"


def _sales(sf_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sold_exports AS SELECT * FROM read_parquet('{sf_dir}/sold_exports.parquet')")
    con.execute(f"CREATE TABLE v AS WITH {q.sold_cte()} SELECT {q.unknown('City')} AS City, "
                f"{q.num('ClosePrice')} AS ClosePrice, {q.num('LivingArea')} AS LivingArea, "
                f"{q.num('DaysOnMarket')} AS DaysOnMarket FROM sold")
    return con


def _rank_ok(values, v, p):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    slack = max(1.0, 0.01 * n)
    # v occupies ranks below+1 .. at_most; one of them must be near p * n.
    return v in values and below + 1 - slack <= p * n + 1 and at_most + slack >= p * n


def test_city_quantiles_are_within_rank_bound(spark, sf_dir):
    con = _sales(sf_dir)
    prices = {}
    for city, price in con.execute("SELECT City, ClosePrice FROM v WHERE ClosePrice IS NOT NULL").fetchall():
        prices.setdefault(city, []).append(price)
    got = explore.approx_city_price_quantiles(spark, sf_dir).collect()
    assert {r["City"] for r in got} == set(prices)
    for r in got:
        values = prices[r["City"]]
        assert r["n"] == len(values)
        assert _rank_ok(values, r["median"], 0.5) and _rank_ok(values, r["p90"], 0.9)


def test_approximate_distribution_stats_within_rank_bound(spark, sf_dir):
    con = _sales(sf_dir)
    got = {r["Field"]: r for r in explore.approx_distribution_stats(spark, sf_dir).collect()}
    for field in explore.SALE_FIELDS:
        values = [x for (x,) in con.execute(f"SELECT {field} FROM v WHERE {field} IS NOT NULL").fetchall()]
        row = got[field]
        assert row["Min"] == min(values) and row["Max"] == max(values)
        assert row["Mean"] == pytest.approx(sum(values) / len(values))
        for name, p in (("Median", 0.5), ("P10", 0.1), ("P25", 0.25), ("P50", 0.5), ("P75", 0.75),
                        ("P90", 0.9)):
            assert _rank_ok(values, row[name], p), (field, name)
