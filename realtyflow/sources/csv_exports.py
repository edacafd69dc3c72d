"""Monthly CSV exports and CSV ledgers, read as all-text tables.

Export files of one ledger may carry different headers. A CSV scan over many
files binds columns by position, which would put a price in the key column
of a file with reordered columns, so files are grouped by header and each
group is read with its own header's names, then the groups are unioned by
name. Files are read whole (``multiLine``), so quoted newlines are kept and
a file's rows stay in order within one task; the line of a record is its
position in the file counted from the header line.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from realtyflow.operators.joins import bounded_broadcast
from realtyflow.operators.layout import align_fields


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, folder: str, prefix: str, suffix: str = ".csv"):
    """(name, path, size) of files in the folder whose name has the prefix, by name."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and name.startswith(prefix) and name.endswith(suffix):
            found.append((name, st.getPath().toString(), st.getLen()))
    return sorted(found)


def read_header(spark: SparkSession, path: str) -> list[str] | None:
    """Column names of a CSV file's first line, or None for an empty file."""
    p, fs = _fs(spark, path)
    jvm = spark._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    if line is None:
        return None
    text = line.lstrip("\ufeff").rstrip("\r")
    if not text.strip():
        return None
    return next(csv.reader(io.StringIO(text)))


def _text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def monthly_export_rows(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Rows of the folder's ``<prefix>*.csv`` files: export_file, line_no and every column as text.

    Empty files are skipped. line_no is the record's position counted from
    the header line (line 1).
    """
    groups: dict[tuple, list[str]] = {}
    for name, path, size in list_files(spark, folder, prefix):
        header = read_header(spark, path) if size else None
        if header:
            groups.setdefault(tuple(header), []).append(path)
    if not groups:
        return spark.createDataFrame([], "export_file string, line_no long")
    parts = []
    for header, paths in groups.items():
        df = (spark.read.schema(_text_schema(header)).option("header", True)
              .option("multiLine", True).option("escape", '"').csv(paths))
        parts.append(df.select(F.col("_metadata.file_name").alias("export_file"),
                               F.monotonically_increasing_id().alias("__id"), *header))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    # A file is read by one task in order, so its ids rise with its records; the
    # smallest id per file (one row per file) turns ids into positions.
    first = rows.groupBy("export_file").agg(F.min("__id").alias("__first"))
    return (rows.join(bounded_broadcast(first), "export_file")
                .withColumn("line_no", (F.col("__id") - F.col("__first") + 2).cast("long"))
                .drop("__id", "__first"))


def read_ledger_csv(spark: SparkSession, path: str, fields) -> DataFrame:
    """A ledger written as CSV with a header; a missing or empty file is an empty ledger."""
    p, fs = _fs(spark, path)
    empty = spark.createDataFrame([], _text_schema(fields))
    if not fs.exists(p):
        return empty
    files = [path] if fs.getFileStatus(p).isFile() else [
        st.getPath().toString() for st in fs.listStatus(p)
        if st.isFile() and st.getPath().getName().endswith(".csv")]
    files = [f for f in files if _fs(spark, f)[1].getFileStatus(_fs(spark, f)[0]).getLen() > 0]
    if not files:
        return empty
    header = read_header(spark, files[0]) or []
    df = (spark.read.schema(_text_schema(header)).option("header", True)
          .option("multiLine", True).option("escape", '"').csv(files))
    return align_fields(df, fields)


def read_rate_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """A landed weekly rate series CSV (observation_date, MORTGAGE30US) as text."""
    return (spark.read.option("header", True).option("escape", '"')
            .schema("observation_date string, MORTGAGE30US string").csv(path))


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every value of a CSV file, or of a folder of them, as the text it is; only empty text is null.

    Columns go by the names in each file's header, in any order; a byte-order
    mark is not part of a name. Line breaks in a value stay as they are, but in
    a file whose own lines end in CR LF they become LF. A missing path and a
    path without a header fail.
    """
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    files = [path] if fs.getFileStatus(p).isFile() else [f for _, f, _ in list_files(spark, path, "")]
    groups: dict[tuple, list[str]] = {}
    for name in files:
        header = read_header(spark, name)
        if header:
            first = spark.read.option("lineSep", "\n").text(name).first()[0]
            groups.setdefault((tuple(header), first.endswith("\r")), []).append(name)
    if not groups:
        raise ValueError(f"no CSV file with a header: {path}")
    parts = []
    for (header, crlf), names in groups.items():
        reader = spark.read.schema(_text_schema(header)).option("header", True).option("multiLine", True).option("escape", '"')
        parts.append((reader if crlf else reader.option("lineSep", "\n")).csv(names))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])
