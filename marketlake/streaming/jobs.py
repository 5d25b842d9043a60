"""Structured Streaming versions of the landing and maintenance jobs.

Every job reads a folder of landed Parquet files as a stream, keeps its progress in a
checkpoint folder, and can run continuously or with ``availableNow`` (process what is there,
then stop). There are no watermarks: late rows of any age are applied.

Sinks are ``foreachBatch`` functions whose writes are idempotent per micro-batch, so a batch
re-run after a failure, or a restart from the checkpoint, gives the same tables:

* keyed state kept by Spark (newest bar per key, newest listing row per stock) is emitted in
  update mode and replaces its keys in date partitions (or in the small per-stock table);
* the price fact keeps each bar's lineage and merges batches with ``merge_into_fact``, which
  never lets an older or replayed row replace a newer one;
* landings go into the tables of the daily runs, a batch or a fetch day at a time, so that a replayed batch
  replaces its own rows instead of adding them again.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from marketlake.functions.columns import stamp
from marketlake.operators import marts, pages
from marketlake.plans import daily
from marketlake.session import shared_dir
from marketlake.sources import schemas
from marketlake.sources.landing import LANDING
from marketlake.sources.schemas import BAR_VALUES
from marketlake.sources.tables import is_folder, read_dated, read_snapshot, replace_dates, replace_snapshot

KEYS = ["stock_code", "trade_date"]
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_LISTING_FIELDS = {f.name: f for f in schemas.LISTING_SNAPSHOTS.fields}
# The maintained newest-listing-row table.
LATEST_SNAPSHOT = StructType([_LISTING_FIELDS[c] for c in (
    "stock_code", "id", "stock_name", "market_type", "roe", "per", "pbr", "market_cap", "ingested_at")])


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source``: a folder, or a single ``.parquet`` file, which is
    watched as its folder filtered to that file name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = source.rstrip("/")
    if folder.endswith(".parquet") and not is_folder(spark, folder):
        folder, name = folder.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str,
           available_now: bool) -> StreamingQuery:
    """Start a stream. Keyed state, which has no watermark and only grows, is kept on disk instead of in memory."""
    shared_dir(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _upsert_dated(updates: DataFrame, path: str, schema) -> None:
    """Replace the keys of ``updates`` in a ``trade_date``-partitioned table."""
    spark = updates.sparkSession
    updates = updates.select(*schema.fieldNames()).checkpoint()
    stored = read_dated(spark, path, schema)
    on_dates = stored.join(updates.select("trade_date").distinct(), "trade_date", "left_semi")
    merged = on_dates.join(updates.select(*KEYS), KEYS, "left_anti").unionByName(updates).checkpoint()
    replace_dates(merged, path, schema)


def _upsert_keyed(updates: DataFrame, path: str, schema, key: str) -> None:
    """Replace the keys of ``updates`` in a small unpartitioned table, one row per key."""
    spark = updates.sparkSession
    stored = read_snapshot(spark, path, schema)
    merged = (stored.join(updates.select(key), key, "left_anti")
              .unionByName(updates.select(*schema.fieldNames())).checkpoint())
    replace_snapshot(merged, path, schema)


# ------------------------------------------------------------------------- keyed state streams

def latest_bars_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the newest version of every stock-day bar and its distinct-id count.

    Exact replays are dropped by streaming deduplication on (key, id); the newest version is a
    streaming ``max`` over (ingested_at, id), so a late row never replaces a newer one.
    """
    rows = read_stream(spark, source, schemas.PRICE_FETCHES, max_files_per_trigger)
    state = (rows.dropDuplicates(["stock_code", "trade_date", "id"])
             .groupBy(*KEYS)
             .agg(F.max(F.struct("ingested_at", "id", *BAR_VALUES, "source")).alias("_w"),
                  F.count(F.lit(1)).cast("int").alias("versions"))
             .select(*KEYS, "_w.id", "_w.ingested_at", *[f"_w.{c}" for c in BAR_VALUES], "_w.source",
                     "versions"))
    def sink(batch: DataFrame, _batch_id: int) -> None:
        _upsert_dated(batch, table, schemas.LATEST_BARS)

    return _run(_start(state, sink, checkpoint, "update", available_now), available_now)


def latest_snapshot_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain each stock's newest landed listing row while crawls arrive."""
    rows = read_stream(spark, source, schemas.LISTING_SNAPSHOTS, max_files_per_trigger)
    kept = ("ingested_at", "id", "stock_name", "market_type", "roe", "per", "pbr", "market_cap")
    state = (rows.filter(F.col("stock_code").isNotNull()).groupBy("stock_code")
             .agg(F.max(F.struct(*kept)).alias("_w"))
             .select("stock_code", *[F.col(f"_w.{c}").alias(c) for c in kept]))
    def sink(batch: DataFrame, _batch_id: int) -> None:
        _upsert_keyed(batch, table, LATEST_SNAPSHOT, "stock_code")

    return _run(_start(state, sink, checkpoint, "update", available_now), available_now)


# ------------------------------------------------------------------------- fact and summary

def price_fact_stream(spark: SparkSession, source: str, wh: daily.Warehouse, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      on_batch: Callable[[DataFrame, DataFrame], None] | None = None,
                      before: Callable[[DataFrame, str], None] | None = None) -> StreamingQuery:
    """Keep the daily price fact current while landed bars arrive, late corrections included.

    Each batch is merged by key into the stored fact and only the dates whose rows changed are rewritten.
    ``before(changes, batch name)`` runs before each merge is written, ``on_batch(batch, changes)`` after it.
    """
    rows = read_stream(spark, source, schemas.PRICE_FETCHES, max_files_per_trigger)
    stream = f"{zlib.crc32(checkpoint.encode()):08x}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        first = None if before is None else lambda changes: before(changes, f"{stream}-{batch_id}")
        changes = daily.merge_changes(batch, wh, first)
        if on_batch is not None:
            on_batch(batch, changes)

    return _run(_start(rows, sink, checkpoint, "append", available_now), available_now)


def market_summary_stream(spark: SparkSession, source: str, dim: DataFrame, wh: daily.Warehouse,
                          checkpoint: str, now: dt.datetime, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the per-market daily summary current against a fixed dimension.

    Each batch adds what its changed bars bring to the stored sums, so the other bars of those days are not read.
    """
    shared_dir(spark)
    dim = dim.checkpoint()
    return price_fact_stream(spark, source, wh, checkpoint, available_now, max_files_per_trigger,
                             before=lambda changes, batch: daily.add_to_summary(changes, dim, wh, now, batch))


def sector_summary_stream(spark: SparkSession, source: str, dim: DataFrame, wh: daily.Warehouse,
                          checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the per-sector daily summary current against a fixed dimension.

    Like the market summary: each batch recomputes the dates that it touches from the stored fact.
    """
    shared_dir(spark)
    dim = dim.checkpoint()

    def refresh(batch: DataFrame, _changes: DataFrame) -> None:
        touched = batch.select("trade_date").distinct()
        summary = marts.sector_daily_summary(wh.fact(spark).join(touched, "trade_date", "left_semi"), dim)
        replace_dates(summary, wh.path("sector_summary"), schemas.SECTOR_SUMMARY, touched=touched)

    return price_fact_stream(spark, source, wh, checkpoint, available_now, max_files_per_trigger,
                             on_batch=refresh)


# ------------------------------------------------------------------------- landings

def ingest_listing_stream(spark: SparkSession, source: str, wh: daily.Warehouse, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None,
                          clock: Callable[[], dt.datetime] = dt.datetime.now) -> StreamingQuery:
    """Land listing pages as they are fetched, in the table that the daily runs land in.

    Each micro-batch is one landing, parsed like the batch run and stamped with one clock value taken when it starts.
    A batch that is delivered again after a stop replaces its own landing.
    """
    listing = read_stream(spark, source, schemas.MARKET_PAGES, max_files_per_trigger).where("page_kind = 'listing'")
    stream = f"pages-{zlib.crc32(checkpoint.encode()):08x}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        landing = F.lit(f"{stream}-{batch_id:09d}")
        wh.land(pages.listing_records(batch).withColumn(LANDING, landing), "listing_snapshots", clock(),
                ["fetched_at", "page_id", "row_no"], pages.lost_listing_data(batch).withColumn(LANDING, landing), replace=True)

    return _run(_start(listing, sink, checkpoint, "append", available_now), available_now)


def ingest_daily_bars_stream(spark: SparkSession, source: str, universe: DataFrame, wh: daily.Warehouse,
                             checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                             since: dt.datetime | None = None, clock: Callable[[], dt.datetime] = dt.datetime.now) -> StreamingQuery:
    """Land vendor bar downloads as they arrive, in the table and by the rules of the daily runs.

    A download run (ticker and fetch day) may be split across micro-batches, and its five latest dates are known only
    when it is whole. Each batch is therefore staged by fetch day first, and the days that it touches are landed anew
    from all their staged rows. A batch delivered again replaces its own staged rows. ``since`` leaves out downloads
    fetched earlier.
    """
    shared_dir(spark)
    universe = universe.select("ticker", "stock_code").dropDuplicates(["ticker"]).checkpoint()
    downloads = read_stream(spark, source, schemas.DOWNLOADED_BARS, max_files_per_trigger)
    if since is not None:
        downloads = downloads.where(F.col("fetched_at") >= stamp(since))
    staging, columns = wh.path("bar_staging"), schemas.DOWNLOADED_BARS.fieldNames()
    staged_schema = StructType([*schemas.DOWNLOADED_BARS.fields, StructField("fetch_day", DateType())])

    def sink(batch: DataFrame, batch_id: int) -> None:
        picked = batch.join(F.broadcast(universe.select("ticker")), "ticker", "left_semi").select(
            *columns, F.to_date("fetched_at").alias("fetch_day"), F.lit(batch_id).cast("long").alias("batch_id")).checkpoint()
        (picked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("fetch_day", "batch_id").parquet(staging))
        # As many days as the batch's downloads span; they prune the staged folders that are read.
        days = [r.fetch_day for r in picked.select("fetch_day").distinct().collect()]
        if days:
            staged = spark.read.schema(staged_schema).parquet(staging).where(F.col("fetch_day").isin(days))
            daily.land_past_downloads(staged.select(*columns), universe, wh, clock(), replace=True)

    return _run(_start(downloads, sink, checkpoint, "append", available_now), available_now)
