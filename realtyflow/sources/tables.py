"""Input tables and the workspace a job publishes into."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from realtyflow.session import store_root, use_utc
from realtyflow.sources.store import VersionedTable, file_fingerprint


# Raised by hand when a stored output changes its meaning or columns, so older ones are not reused.
LAYOUT = 3

# The tables that an output is built from unless it names others.
LEDGER_TABLES = ("listing_exports", "sold_exports", "rate_observations")


class Workspace:
    """A folder of input tables (``<name>.parquet``) and the outputs built from them.

    Each output lies under a hash of the files of the tables it is built from
    and of nothing else: a landed feed page or a new weekly rate leaves ledgers
    and stream checkpoints in place, changed exports start new ones.
    ``inputs=None`` takes the whole folder, as for a folder of CSV exports.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None,
                 inputs: tuple[str, ...] | None = LEDGER_TABLES):
        use_utc(spark)
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = (root or store_root(spark)).rstrip("/")
        self.inputs = inputs
        self._fingerprints: dict[tuple[str, ...], str] = {}

    def table_path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def fingerprint(self, tables: tuple[str, ...] | None = None) -> str:
        """Hash of the files of the given tables, by default of those the workspace was opened for."""
        tables = tables or self.inputs
        paths = tuple([self.source_dir] if self.inputs is None else [self.table_path(t) for t in tables])
        if paths not in self._fingerprints:
            self._fingerprints[paths] = f"{file_fingerprint(self.spark, paths)}-{LAYOUT}"
        return self._fingerprints[paths]

    def folder(self, name: str, tables: tuple[str, ...] | None = None) -> str:
        safe = re.sub(r"[^A-Za-z0-9_.=-]", "_", name)
        return f"{self.root}/{self.fingerprint(tables)}/{safe}"

    def output(self, name: str, fmt: str = "parquet", tables: tuple[str, ...] | None = None) -> VersionedTable:
        """An output built from the given tables."""
        return VersionedTable(self.spark, self.folder(name, tables), fmt)

    def _latest(self, name: str) -> VersionedTable:
        source = hashlib.sha1(self.source_dir.encode()).hexdigest()[:16]
        return VersionedTable(self.spark, f"{self.root}/latest/{source}/{name}")

    def remember(self, name: str, path: str) -> None:
        """Note a published version as the last good one of that name, whatever files it was built from."""
        self._latest(name).publish(self.spark.createDataFrame([(path,)], "path string").coalesce(1))

    def last_good(self, name: str) -> DataFrame | None:
        """The version noted last, which stays readable after the inputs change or a later run fails."""
        noted = self._latest(name).read()
        return None if noted is None else self.spark.read.parquet(noted.first()["path"])

    def materialize(self, name: str, build: Callable[[], DataFrame], tables: tuple[str, ...] | None = None) -> DataFrame:
        """The newest published version of an output, building and publishing it if absent.

        Reading the written version cuts the lineage, so later steps that
        run several actions do not recompute the upstream plan.
        """
        out = self.output(name, tables=tables)
        df = out.read()
        if df is None:
            out.publish(build())
            df = out.read()
        return df
