import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from realtyflow.schema import LISTING_FIELDS, SOLD_FIELDS


def pytest_configure(config):
    config.addinivalue_line("markers", "data: needs the tables under TEST_DATA_DIR")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("realtyflow-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="realtyflow-tests-"))
    # Each test run publishes into its own fresh store.
    session.conf.set("spark.realtyflow.store.root", tempfile.mkdtemp(prefix="realtyflow-store-"))
    yield session


@pytest.fixture
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _export_schema(fields, extra=()):
    cols = ["export_file string", "line_no long"]
    cols += [f"{f} string" for f in dict.fromkeys([*fields, *extra])]
    return ", ".join(cols)


class Tables:
    """A fresh folder of input tables laid out as <name>.parquet."""

    def __init__(self, spark):
        self.spark = spark
        self.dir = tempfile.mkdtemp(prefix="realtyflow-input-")

    def write(self, name, rows, schema):
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{self.dir}/{name}.parquet")
        return self

    def exports(self, name, rows, ledger="listings", extra=()):
        """Export rows given as dicts; absent fields are null."""
        fields = [f for f in (LISTING_FIELDS if ledger == "listings" else SOLD_FIELDS)]
        cols = ["export_file", "line_no", *dict.fromkeys([*fields, *extra])]
        data = [tuple(r.get(c) for c in cols) for r in rows]
        return self.write(name, data, _export_schema(fields, extra))

    def rates(self, rows):
        return self.write("rate_observations", rows, "observation_date string, MORTGAGE30US string")

    def pages(self, rows):
        return self.write("feed_pages", rows, "page_id long, ledger string, batch_id long, "
                                              "page_no int, landed_at timestamp, body string")


@pytest.fixture
def tables(spark):
    return Tables(spark)
