"""Each query against its DuckDB statement over the sf0.01 tables."""

import datetime
import math
import os

import duckdb
import pytest

from realtyflow.plans import curation, ledgers, repair


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def sf_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{root}/sf0.01"


def _connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("listing_exports", "sold_exports", "feed_pages", "rate_observations"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf_dir):
    return _connect(sf_dir)


@pytest.fixture(scope="module")
def odd_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(f"{root}/odd"):
        pytest.skip("no odd tables under TEST_DATA_DIR")
    return f"{root}/odd"


def test_blank_keys_fail_the_backfill(spark, odd_dir):
    from realtyflow.operators.validate import DataValidationError
    with pytest.raises(DataValidationError):
        ledgers.backfill_listings_ledger(spark, odd_dir)


def _same(a, b):
    """Equal values; floats within a relative 1e-9, since sums may run in another order."""
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return _norm(a) == _norm(b)


def _sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: _key(tuple(_norm(v) for v in r)))


def _compare(spark, folder, con, query, sql):
    df = query(spark, folder)
    got = _sorted_rows(df.collect())
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = _sorted_rows(rel.fetchall())
    assert df.columns == cols
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want)
                  if len(g) != len(w) or not all(_same(x, y) for x, y in zip(g, w))]
    assert not mismatches[:5]


@pytest.mark.parametrize("name,query,sql", [
    ("listings", curation.curate_listings_ledger, curation.CURATE_LISTINGS_LEDGER_SQL),
    ("sold", curation.curate_sold_ledger, curation.CURATE_SOLD_LEDGER_SQL),
], ids=["listings", "sold"])
def test_curated_ledger_drops_exactly_the_sparse_columns_and_matches_the_rest(
        spark, sf_dir, duck, name, query, sql):
    from realtyflow.schema import REQUIRED_FIELDS, SPARSE_THRESHOLD
    df = query(spark, sf_dir)
    rel = duck.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    rates = {c: r for ledger, c, r in duck.execute(curation.COLUMN_MISSING_RATES_SQL).fetchall()
             if ledger == name}
    sparse = {c for c in cols if c in rates and c not in REQUIRED_FIELDS and rates[c] > SPARSE_THRESHOLD}
    assert set(cols) - set(df.columns) == sparse
    kept = [c for c in cols if c not in sparse]
    assert df.columns == kept
    index = [cols.index(c) for c in kept]
    got = _sorted_rows(df.collect())
    want = _sorted_rows(tuple(r[i] for i in index) for r in rows)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if not all(_same(x, y) for x, y in zip(g, w))]
    assert not mismatches[:5]
