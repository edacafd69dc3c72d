"""Keep a ledger current by reading landed feed pages as a stream.

Unlike the run-by-run sync, every record counts whatever its date (sales
must still be closed), so late changes to old listings are absorbed. Each
ledger row stores its arrival order (batch_id, page_no, position) and a
record replaces a row only when it arrived later, so pages read out of
order, or read again, give the same ledger.

Progress is checkpointed by Structured Streaming; every micro-batch is
published as a ledger version named by its batch ID, so a micro-batch
replayed after a failure finds its version and does nothing. Pages landing as
new files of the pages folder are merged into the existing ledger; files that
have landed are not rewritten. A pages table that is one file starts anew when
that file changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realtyflow.functions.text import is_blank
from realtyflow.operators.dedup import keep_last
from realtyflow.operators.joins import bounded_broadcast
from realtyflow.operators.layout import align_fields, ledger_long
from realtyflow.operators.validate import DataValidationError
from realtyflow.plans.ledgers import ledger
from realtyflow.schema import KEY, LISTINGS, SOLD, LedgerSpec
from realtyflow.sources import feed
from realtyflow.sources.store import is_directory
from realtyflow.sources.tables import Workspace

ARRIVAL = "_arrival"
FEED_TABLE = "feed_pages"


def arrival(batch_id, page_no, position):
    return F.struct(batch_id.cast("long").alias("batch_id"), page_no.cast("int").alias("page_no"),
                    position.cast("long").alias("position"))


def merge_by_arrival(current: DataFrame, records: DataFrame, fields) -> DataFrame:
    """The ledger after records, each key keeping its latest-arriving row.

    Only rows of keys the records touch are shuffled; the rest of the ledger
    passes through an anti join against the (size-checked, broadcast) keys.
    """
    incoming = align_fields(keep_last(records, [KEY], [ARRIVAL]), fields, keep=[ARRIVAL])
    keys = bounded_broadcast(incoming.select(KEY))
    touched = current.join(keys, KEY, "left_semi")
    winners = keep_last(touched.unionByName(incoming), [KEY], [ARRIVAL])
    untouched = current.join(keys, KEY, "left_anti")
    return untouched.unionByName(winners)


def page_stream(ws: Workspace, spec: LedgerSpec) -> DataFrame:
    """Landed pages of the ledger as a file stream over the pages table."""
    schema = ws.table(FEED_TABLE).schema
    path = ws.table_path(FEED_TABLE)
    reader = ws.spark.readStream.schema(schema)
    if is_directory(ws.spark, path):
        stream = reader.parquet(path)
    else:
        # A file stream watches a folder: watch the table's folder for this file name.
        stream = reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(ws.source_dir)
    return stream.filter(F.col("ledger") == spec.name)


def stream_tables(ws: Workspace, spec: LedgerSpec) -> tuple[str, ...]:
    """The tables whose change starts the stream and its ledger anew."""
    return (spec.export_table,) if is_directory(ws.spark, ws.table_path(FEED_TABLE)) else (spec.export_table, FEED_TABLE)


def _batch_records(pages: DataFrame, spec: LedgerSpec):
    """Records a micro-batch read, parsed once and persisted, those it applies, and the numbers of both from the key check."""
    feed.validate_pages(pages)
    recs = feed.feed_records(pages, spec.fields).persist()
    taken = (F.coalesce(F.col("MlsStatus") == F.lit("Closed"), F.lit(False))
             if spec.closed_only else F.lit(True))
    check = recs.agg(F.count(F.lit(1)).alias("read"), F.count_if(taken).alias("taken"),
                     F.count_if(taken & is_blank(KEY)).alias("bad")).first()
    if check["bad"]:
        recs.unpersist()
        raise DataValidationError(f"{spec.name} feed: {KEY} is null or blank")
    applied = recs.filter(taken).withColumn(ARRIVAL, arrival(F.col("batch_id"), F.col("page_no"), F.col("position")))
    return recs, applied, check["read"], check["taken"]


def _previous_version(table, version: int):
    """The version a micro-batch builds on: version - 1, since batch ids are consecutive.

    One lookup instead of a listing of every version; if that version is
    missing, the newest complete one.
    """
    return version - 1 if table.has_version(version - 1) else table.latest_version()


LOG_SCHEMA = ("micro_batch long, records_read long, records_taken long, keys_added long, "
              "rows_after long")


def stream_ledger(ws: Workspace, spec: LedgerSpec, name: str | None = None) -> DataFrame:
    """Run the stream to the end of the landed pages and return the current ledger.

    The first version is the backfilled ledger. A restart resumes from the
    checkpoint. Each micro-batch also publishes one log row (records read and
    taken, keys added, ledger rows after) as a version of ``<name>_log``;
    a micro-batch whose log row exists was fully applied and is skipped.
    """
    name = name or f"stream_{spec.name}"
    tables = stream_tables(ws, spec)
    store = ws.output(name, tables=tables)
    log = ws.output(f"{name}_log", tables=tables)
    if store.latest_version() is None:
        base = ledger(ws, spec).withColumn(
            ARRIVAL, arrival(F.lit(-1), F.lit(0), F.lit(0)))
        store.publish(base, version=1)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 2
        if log.has_version(version):
            return
        batch = feed.spread(batch).persist()
        parsed = None
        try:
            parsed, records, read, taken = _batch_records(batch, spec)
            previous = _previous_version(log, version)
            if previous is not None:
                rows_before = log.read(previous).first()["rows_after"]
            else:
                rows_before = store.read(_previous_version(store, version)).count()
            if not store.has_version(version):
                current = store.read(_previous_version(store, version))
                store.publish(merge_by_arrival(current, records, spec.fields), version=version)
            # Counted from the published version: an action, exact even if a stage re-ran.
            rows_after = store.read(version).count()
            row = (batch_id, read, taken, rows_after - rows_before, rows_after)
            log.publish(ws.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1), version=version)
        finally:
            batch.unpersist()
            if parsed is not None:
                parsed.unpersist()

    stream = page_stream(ws, spec)
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", ws.folder(f"{name}_checkpoint", tables))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read().drop(ARRIVAL)


def stream_log(ws: Workspace, spec: LedgerSpec, name: str | None = None) -> DataFrame:
    """The log rows of every micro-batch of the stream, after running it to the end."""
    name = name or f"stream_{spec.name}"
    stream_ledger(ws, spec, name)
    log = ws.output(f"{name}_log", tables=stream_tables(ws, spec))
    versions = log.versions()
    if not versions:
        empty = ws.spark.createDataFrame([], LOG_SCHEMA)
        return empty.select(F.lit(spec.name).alias("ledger"), "*")
    return (ws.spark.read.parquet(*[log.version_path(v) for v in versions])
            .select(F.lit(spec.name).alias("ledger"), "*"))


# Queries over a folder of input tables.

def stream_listings_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed listings ledger as (ListingKey, field, value) rows."""
    ws = Workspace(spark, source_dir)
    return ledger_long(stream_ledger(ws, LISTINGS), KEY, LISTINGS.fields)


def stream_sold_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed sold ledger as (ListingKey, field, value) rows."""
    ws = Workspace(spark, source_dir)
    return ledger_long(stream_ledger(ws, SOLD), KEY, SOLD.fields)


def stream_market_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market metrics from the streamed ledgers, through the same curation and wide join."""
    from realtyflow.operators.metrics import market_metrics
    from realtyflow.operators.wide import wide_table
    from realtyflow.plans.curation import curate_frame
    ws = Workspace(spark, source_dir)
    listings = curate_frame(ws, LISTINGS, stream_ledger(ws, LISTINGS))
    sold = curate_frame(ws, SOLD, stream_ledger(ws, SOLD))
    return market_metrics(wide_table(listings, sold))


def stream_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per micro-batch of each streamed ledger: records read and taken, keys added, rows after."""
    ws = Workspace(spark, source_dir)
    return stream_log(ws, LISTINGS).unionByName(stream_log(ws, SOLD))
