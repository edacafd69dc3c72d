"""Versioned tables: publish a new version, never overwrite one in use.

A table is a folder of versions ``v=00000001``, ``v=00000002`` ... Each
version is written by Spark's commit protocol, which leaves ``_SUCCESS``
only when the whole job succeeded. Readers take the newest complete version,
so a failed or running write never hides the previous one. A failed write
removes the unfinished version folder it created itself; what a killed process
leaves behind is passed over, and the version is written beside it as
``v=00000001.r1``. A table has one writer at a time.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d{8})(\.r\d+)?$")


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_fingerprint(spark: SparkSession, paths) -> str:
    """Hash of the names, sizes and modification times of files under paths."""
    h = hashlib.sha1()
    for path in sorted(paths):
        p, fs = _hadoop(spark, path)
        h.update(path.encode())
        if not fs.exists(p):
            h.update(b"<absent>")
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        for name, size, mtime in sorted(entries):
            h.update(f"{name}|{size}|{mtime}".encode())
    return h.hexdigest()[:16]


class VersionedTable:
    """A folder of complete, immutable versions of one table."""

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        p, fs = _hadoop(self.spark, self.path)
        if not fs.exists(p):
            return []
        found = []
        for st in fs.listStatus(p):
            m = _VERSION.match(st.getPath().getName())
            if m and st.isDirectory() and fs.exists(
                    self.spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(set(found))

    def version_path(self, version: int) -> str:
        """Where the version is, if it was written completely, or is to be written.

        Folders that a killed write left without ``_SUCCESS`` are passed over.
        """
        path, retry = f"{self.path}/v={version:08d}", 0
        while path_exists(self.spark, path) and not path_exists(self.spark, f"{path}/_SUCCESS"):
            retry += 1
            path = f"{self.path}/v={version:08d}.r{retry}"
        return path

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or newest complete version, or None if there is none."""
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        reader = self.spark.read
        if self.fmt == "csv":
            reader = reader.option("header", True).option("escape", '"')
        return reader.format(self.fmt).load(self.version_path(v))

    def has_version(self, version: int) -> bool:
        """Whether the version was written completely; one lookup, not a listing."""
        return path_exists(self.spark, f"{self.version_path(version)}/_SUCCESS")

    def publish(self, df: DataFrame, version: int | None = None, **options) -> int:
        """Write df as a new version and return its number.

        With an explicit version that already exists complete, nothing is
        written (a replayed batch is harmless).
        """
        if version is None:
            p, fs = _hadoop(self.spark, self.path)
            taken = []
            if fs.exists(p):
                for st in fs.listStatus(p):
                    m = _VERSION.match(st.getPath().getName())
                    if m:
                        taken.append(int(m.group(1)))
            version = max(taken, default=0) + 1
        elif self.has_version(version):
            return version
        target = self.version_path(version)
        writer = df.write.mode("errorifexists").format(self.fmt)
        if self.fmt == "csv":
            # Text goes out as it is, white space around it included.
            writer = (writer.option("header", True).option("escape", '"')
                      .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
        for k, v in options.items():
            writer = writer.option(k, v)
        p, fs = _hadoop(self.spark, target)
        existed = bool(fs.exists(p))
        try:
            writer.save(target)
        except BaseException:
            if not existed and fs.exists(p):
                fs.delete(p, True)
            raise
        return version
