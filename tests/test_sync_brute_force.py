"""The sync and stream ledgers against a literal run-by-run loop in DuckDB over sf0.01."""

import os

import duckdb
import pytest

from realtyflow.plans import sql_text as q
from realtyflow.schema import KEY, LISTINGS, SOLD
from realtyflow.streaming import ledger_stream


@pytest.fixture(scope="module")
def sf_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{root}/sf0.01"


def _duck(sf_dir, spec):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("listing_exports", "sold_exports", "feed_pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    cte = q.listings_cte("base") if spec is LISTINGS else q.sold_cte("base")
    fields = ", ".join(spec.fields)
    con.execute(f"CREATE TABLE ledger AS WITH {cte} SELECT {fields} FROM base")
    con.execute(f"CREATE TABLE recs AS SELECT * FROM ({q.feed_records_sql(spec.fields)}) "
                f"WHERE ledger = '{spec.name}'")
    return con


def _closed(spec):
    return "AND MlsStatus = 'Closed'" if spec.closed_only else ""


def _upsert(con, spec, where):
    fields = ", ".join(spec.fields)
    con.execute(f"CREATE OR REPLACE TABLE incoming AS SELECT {fields} FROM recs WHERE {where} "
                f"QUALIFY row_number() OVER (PARTITION BY {KEY} "
                "ORDER BY batch_id DESC, page_no DESC, position DESC) = 1")
    con.execute(f"CREATE OR REPLACE TABLE ledger AS SELECT {fields} FROM ledger "
                f"WHERE {KEY} NOT IN (SELECT {KEY} FROM incoming) UNION ALL SELECT {fields} FROM incoming")


def _rows(df_rows):
    return sorted((tuple(r) for r in df_rows),
                  key=lambda row: tuple((v is None, "" if v is None else str(v)) for v in row))


@pytest.mark.parametrize("spec", [LISTINGS, SOLD], ids=["listings", "sold"])
def test_stream_equals_upsert_of_every_record(spark, sf_dir, spec):
    con = _duck(sf_dir, spec)
    _upsert(con, spec, f"true {_closed(spec)}")
    want = _rows(con.execute(f"SELECT {', '.join(spec.fields)} FROM ledger").fetchall())
    from realtyflow.sources.tables import Workspace
    got = _rows(tuple(r) for r in ledger_stream.stream_ledger(Workspace(spark, sf_dir), spec)
                .select(*spec.fields).collect())
    assert got == want
