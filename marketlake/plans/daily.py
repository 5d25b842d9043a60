"""The scheduled weekday jobs and the table writes they perform.

A ``Warehouse`` names where each layer table lives: landed tables grow by landings of runs and streams
(optionally on top of a read-only folder of already-landed history), the sector snapshot and
the dimension are replaced whole, and the fact and summary are partitioned by month
and replaced by trade date. Each job lands its input first and then rebuilds from what was
landed, so every stage reads stored data rather than recomputing an earlier stage's lineage,
and a rerun with the same input gives the same marts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import bars, history, marts, pages, prices, quality
from marketlake.plans import incremental
from marketlake.session import shared_dir
from marketlake.sources import schemas
from marketlake.sources.landing import LANDING, land, note_history, read_landings, read_ledger, with_landing
from marketlake.sources.tables import (append_raw, conform, next_id, read_bucketed, read_dated, read_snapshot, read_table,
                                       replace_bucketed, replace_dates, replace_snapshot, snapshot_path, table_exists,
                                       table_path)

# How compacted prices are stored: bucketed by stock, and each stock's bars in order.
BASE_LAYOUT = ("stock_code", ["stock_code", "trade_date"])


@dataclass(frozen=True)
class Warehouse:
    """Table locations: ``root`` is written by the jobs; ``history`` (optional, read-only) holds
    landed tables from before the warehouse existed, read together with the appended batches."""

    root: str
    history: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def old_table(self, spark: SparkSession, name: str) -> tuple[str, ...]:
        """Path of the already-landed history of table ``name``, if there is any."""
        if self.history is None or not table_exists(spark, table_path(self.history, name)):
            return ()
        return (table_path(self.history, name),)

    def landed(self, spark: SparkSession, name: str) -> DataFrame:
        """All landed rows: the history and every landing since."""
        return self.with_landing(spark, name).drop(LANDING)

    def with_landing(self, spark: SparkSession, name: str) -> DataFrame:
        """All landed rows with the name of their landing, which is null for the history.

        After a compaction its result takes the place of the history and of the landings before it.
        """
        rows = read_landings(spark, self.path(name), schemas.TABLES[name])
        base = read_bucketed(spark, self.path(f"{name}_base"), with_landing(schemas.TABLES[name]), *BASE_LAYOUT)
        if base is not None:
            # Landings since the compaction, which may have replaced earlier ones of the same name.
            since = base.agg(F.max("id")).first()[0]
            rows = rows.where(F.col("id") > since)
            newer = self.ledger(spark).where((F.col("table_name") == name) & (F.col("first_id") > since)).select(LANDING)
            return base.join(F.broadcast(newer), LANDING, "left_anti").select(*rows.columns).unionByName(rows)  # a row a run
        if self.old_table(spark, name):
            old = read_table(spark, self.history, name).withColumn(LANDING, F.lit(None).cast("string"))
            rows = old.unionByName(rows)
        return rows

    def land(self, rows: DataFrame, name: str, now: dt.datetime, order: list[str], dropped: DataFrame | None = None,
             replace: bool = False) -> DataFrame:
        """Land rows in table ``name``; see ``sources.landing.land``."""
        spark = rows.sparkSession
        return land(rows, self.root.rstrip("/"), name, schemas.TABLES[name], now, order, dropped,
                    {"source": F.lit("primary")}, replace, self.old_table(spark, name))

    def ledger(self, spark: SparkSession) -> DataFrame:
        """What each run and micro-batch landed and dropped."""
        return read_ledger(spark, self.root.rstrip("/"))

    def rejects(self, spark: SparkSession, name: str) -> DataFrame:
        """Input rows of table ``name`` that could not be landed: item, detail, reason, landing."""
        path, schema = self.path(f"{name}_rejects"), schemas.REJECTS.add(LANDING, "string")
        return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)

    def check_log(self, spark: SparkSession) -> DataFrame:
        """The whole audit log."""
        parts = [*self.old_table(spark, "check_log"), *([self.path("check_log")] if table_exists(spark, self.path("check_log")) else [])]
        logs = [spark.read.schema(schemas.CHECK_LOG).parquet(p) for p in parts]
        return reduce(DataFrame.unionByName, logs, spark.createDataFrame([], schemas.CHECK_LOG))

    def sector_snapshot(self, spark: SparkSession) -> DataFrame:
        """The current snapshot: the replaced one if any, else the historical memberships."""
        if snapshot_path(spark, self.path("sector_snapshot")):
            return read_snapshot(spark, self.path("sector_snapshot"), schemas.SECTOR_SNAPSHOT)
        if self.history is not None and table_exists(spark, table_path(self.history, "sector_memberships")):
            return read_table(spark, self.history, "sector_memberships").select(
                *schemas.SECTOR_SNAPSHOT.fieldNames())
        return spark.createDataFrame([], schemas.SECTOR_SNAPSHOT)

    def dim(self, spark: SparkSession) -> DataFrame | None:
        """The stored dimension, or ``None`` when it has never been written."""
        if snapshot_path(spark, self.path("dim_stock")) is None:
            return None
        return read_snapshot(spark, self.path("dim_stock"), schemas.DIM_STOCK)

    def fact(self, spark: SparkSession) -> DataFrame:
        return read_dated(spark, self.path("fact_daily_price"), schemas.FACT_DAILY_PRICE)

    def summary(self, spark: SparkSession) -> DataFrame:
        return read_dated(spark, self.path("market_summary"), schemas.MARKET_SUMMARY)


def log_checks(results: DataFrame, wh: Warehouse, now: dt.datetime) -> int:
    """Append check results to the audit log with ids that the log does not have yet."""
    spark = results.sparkSession
    first = next_id(spark, wh.path("check_log"), *wh.old_table(spark, "check_log"))
    return append_raw(results, wh.path("check_log"), schemas.CHECK_LOG, now, {"details": F.lit("")}, first)


def landed_suite(spark: SparkSession, wh: Warehouse, name: str, checks: list[quality.Check], now: dt.datetime) -> DataFrame:
    """Checks of a landed table from the ledger: only rows older than the ledger are ever scanned, and those once."""
    if wh.old_table(spark, name):
        note_history(read_table(spark, wh.history, name), wh.root.rstrip("/"), name, now)
    return quality.run_suite_on_states(wh.ledger(spark).where(F.col("table_name") == name), name, checks, now)


def run_name(kind: str, now: dt.datetime) -> Column:
    """The landing of a run that starts at ``now``: started again with the same clock, it lands nothing twice."""
    return F.lit(f"{kind}-{now:%Y%m%dT%H%M%S}")


# ------------------------------------------------------------------------------------ runs

def append_raw_batch(batch: DataFrame, wh: Warehouse, now: dt.datetime, name: str | None = None) -> int:
    """Append a normalised bar batch to the landed prices unchanged, duplicates included; returns the rows landed.

    A missing source becomes 'primary' and a missing ``ingested_at`` the batch clock value. A batch with a ``name``
    is landed once only.
    """
    named = batch.withColumn(LANDING, F.lit(f"batch-{name or uuid.uuid4().hex}"))
    entries = wh.land(named, "price_fetches", now, ["ingested_at"] if "ingested_at" in batch.columns else [])
    return entries.agg(F.coalesce(F.sum("landed"), F.lit(0))).first()[0]


def bar_rejects(dropped: DataFrame, landing: Column) -> DataFrame:
    """Dropped vendor rows in the columns of the reject table."""
    return dropped.select(landing.alias(LANDING), F.col("ticker").alias("item"), F.col("ts").alias("detail"), "reason")


def land_past_downloads(downloads: DataFrame, universe: DataFrame, wh: Warehouse, now: dt.datetime,
                        replace: bool = False) -> DataFrame:
    """Land vendor downloads as one landing for each day they were fetched on; returns the new ledger entries.

    Days that have landed are skipped, or with ``replace`` landed anew from the rows given.
    """
    landed, dropped = prices.ingest_daily_bars(downloads, universe)
    return wh.land(landed.withColumn(LANDING, download_day("ingested_at")), "price_fetches", now,
                   ["ingested_at", "close", "volume"], bar_rejects(dropped, download_day("fetched_at")), replace)


def download_day(time: str) -> Column:
    return F.concat(F.lit("download-"), F.to_date(time).cast("string"))


def refresh_sector_snapshot(market_pages: DataFrame, wh: Warehouse) -> bool:
    """Replace the sector snapshot with the newest crawl; keep it when nothing was found."""
    shared_dir(market_pages.sparkSession)
    snapshot, _failed = pages.sector_snapshot(market_pages)
    snapshot = snapshot.checkpoint()
    return replace_snapshot(snapshot, wh.path("sector_snapshot"), schemas.SECTOR_SNAPSHOT)


def daily_listing_refresh(market_pages: DataFrame, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Land listing pages, replace the sector snapshot unless empty, rebuild the dimension,
    and log the listing checks. Returns the stored dimension."""
    shared_dir(market_pages.sparkSession)
    spark = market_pages.sparkSession
    run = run_name("listing", now)
    records = pages.listing_records(pages.of_kind(market_pages, "listing")).withColumn(LANDING, run)
    wh.land(records, "listing_snapshots", now, ["fetched_at", "page_id", "row_no"],
            pages.lost_listing_data(market_pages).withColumn(LANDING, run))
    refresh_sector_snapshot(market_pages, wh)
    listing = wh.landed(spark, "listing_snapshots")
    dim = marts.build_dim_stock(listing, wh.sector_snapshot(spark), now).checkpoint()
    replace_snapshot(dim, wh.path("dim_stock"), schemas.DIM_STOCK)
    log_checks(landed_suite(spark, wh, "listing_snapshots", quality.LISTING_CHECKS, now), wh, now)
    return wh.dim(spark)


def daily_price_refresh(downloads: DataFrame, defaults: DataFrame, wh: Warehouse,
                        now: dt.datetime) -> DataFrame:
    """Land vendor bars for the universe, bring the fact up to date and log the price checks. Returns the stored fact.

    The landed bars are merged into the stored fact; only the first run builds it from all landed prices.
    """
    spark = downloads.sparkSession
    universe = prices.choose_universe(wh.dim(spark), defaults)
    landed, dropped = prices.ingest_daily_bars(downloads, universe)
    run = run_name("prices", now)
    wh.land(landed.withColumnRenamed("ingested_at", "fetched_at").withColumn(LANDING, run), "price_fetches", now,
            ["fetched_at"], bar_rejects(dropped, run))
    if table_exists(spark, wh.path("fact_daily_price")):
        merge_into_fact(wh.with_landing(spark, "price_fetches").where(F.col(LANDING) == run).drop(LANDING), wh)
    else:
        seed_fact_state(wh.landed(spark, "price_fetches"), wh)
    log_checks(landed_suite(spark, wh, "price_fetches", quality.PRICE_CHECKS, now), wh, now)
    return wh.fact(spark)


def daily_summary_refresh(fact: DataFrame, dim: DataFrame, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Recompute the summary for every date, replace those dates and log the summary check."""
    spark = fact.sparkSession
    replace_dates(marts.summary_state(fact, dim, now), wh.path("market_summary"), schemas.SUMMARY_STATE)
    stored = wh.summary(spark)
    log_checks(quality.summary_quality_suite(stored, now), wh, now)
    return stored


def daily_market_cycle(market_pages: DataFrame, downloads: DataFrame, defaults: DataFrame,
                       wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Listing run, then price run (universe from the new dimension), then summary run."""
    dim = daily_listing_refresh(market_pages, wh, now)
    fact = daily_price_refresh(downloads, defaults, wh, now)
    return daily_summary_refresh(fact, dim, wh, now)


def replace_trade_dates(stored_path: str, incoming: DataFrame, schema) -> DataFrame:
    """Replace every date of ``incoming`` in a date-partitioned table; other dates stay."""
    replace_dates(incoming, stored_path, schema)
    return read_dated(incoming.sparkSession, stored_path, schema)


def refresh_summary_dates(fact: DataFrame, dim: DataFrame, touched: DataFrame, wh: Warehouse,
                          now: dt.datetime) -> DataFrame:
    """Recompute the summary only for ``touched`` trade dates and replace exactly those."""
    dates = touched.select("trade_date").distinct()
    fact_on_dates = fact.join(dates, "trade_date", "left_semi")
    summary = marts.summary_state(fact_on_dates, dim, now)
    replace_dates(summary, wh.path("market_summary"), schemas.SUMMARY_STATE, touched=dates)
    return summary.select(*schemas.MARKET_SUMMARY.fieldNames())


def add_activity(fact: DataFrame, dim: DataFrame, wh: Warehouse) -> None:
    """Store or replace the activity figures of the days in ``fact``; other days are not read."""
    replace_dates(marts.daily_activity(fact, dim), wh.path("daily_activity"), schemas.DAILY_ACTIVITY)


def add_to_dimension_history(listing: DataFrame, sector_crawls: DataFrame, wh: Warehouse) -> DataFrame:
    """Extend the stored dimension history by newly landed crawls and return it.

    ``sector_crawls`` also holds the newest crawl that the stored history knows. Without a stored
    history this is a full build.
    """
    spark = listing.sparkSession
    stored = read_snapshot(spark, wh.path("dim_history"), schemas.DIM_HISTORY)
    replace_snapshot(history.extend_history(stored, listing, sector_crawls), wh.path("dim_history"), schemas.DIM_HISTORY)
    return read_snapshot(spark, wh.path("dim_history"), schemas.DIM_HISTORY)


def quarantine_bars(fact: DataFrame, wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Store good and impossible daily bars apart, log a value-range check, return the impossible ones."""
    spark = fact.sparkSession
    shared_dir(spark)
    judged = bars.with_broken_rules(fact).checkpoint()
    for name, rows in (("good_bars", F.size("reasons") == 0), ("quarantined_bars", F.size("reasons") > 0)):
        conform(judged.where(rows), schemas.JUDGED_BARS).write.mode("overwrite").parquet(wh.path(name))
    bad = spark.read.schema(schemas.JUDGED_BARS).parquet(wh.path("quarantined_bars"))
    log_checks(quality.check_value_range(bad, "fact_daily_price", now), wh, now)
    return bad


def compact_landed_prices(wh: Warehouse, spark: SparkSession, before: dt.datetime, buckets: int = 16) -> int:
    """Replace the landed prices with those that are still needed, and return how many rows went.

    Replayed rows go, and versions from ``before`` that a newer one replaced. What stays is stored by stock, so that the
    fact can be built from it without a shuffle; later landings are read on top. A run that fails changes nothing. The
    files of earlier landings stay where they are and can be archived.
    """
    landed = wh.with_landing(spark, "price_fetches")
    rows = landed.count()
    replace_bucketed(bars.compact_prices(landed, before), wh.path("price_fetches_base"),
                     with_landing(schemas.PRICE_FETCHES), *BASE_LAYOUT, buckets)
    return rows - wh.landed(spark, "price_fetches").count()


def merge_into_fact(new_rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Merge newly landed bars into the stored fact by key; write only the changed dates.

    The stored fact keeps the landed version of each bar, so that replays never win. Returns the changed fact
    rows with their 'new'/'revised' label.
    """
    changes = merge_changes(new_rows, wh)
    return changes.filter("_values_changed").select(*incremental.FACT_COLUMNS, "change")


def merge_changes(new_rows: DataFrame, wh: Warehouse, first: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Merge like ``merge_into_fact`` and return every rewritten row.

    ``first`` is called with these rows before the fact is written: if it stops, a second try finds the same changes.
    """
    spark = new_rows.sparkSession
    shared_dir(spark)
    path = wh.path("fact_daily_price")
    stored = read_dated(spark, path, schemas.FACT_STATE)
    changes = incremental.merge_bars(stored, new_rows).checkpoint()
    if first is not None:
        first(changes)
    stored_on_dates = stored.join(changes.select("trade_date").distinct(), "trade_date", "left_semi")
    replace_dates(incremental.apply_merge(stored_on_dates, changes), path, schemas.FACT_STATE)
    return changes


def add_to_summary(changes: DataFrame, dim: DataFrame, wh: Warehouse, now: dt.datetime, batch: str) -> None:
    """Add changed fact rows to the stored summary, without reading the other bars of their days.

    Each day notes the last ``batch`` added to it, so that one delivered again does not count twice.
    """
    spark = changes.sparkSession
    stored = read_dated(spark, wh.path("market_summary"), schemas.SUMMARY_STATE)
    keys = ["trade_date", "market_type"]
    moved = changes.where("change = 'new' OR NOT volume <=> old_volume")
    seen = stored.where(F.col("batch") == batch).select("trade_date").distinct()
    delta = marts.summary_changes(moved.join(seen, "trade_date", "left_anti"), dim).checkpoint()
    old = stored.join(delta.select("trade_date").distinct(), "trade_date", "left_semi").select(*delta.columns)
    merged = marts.finished_summary(old.unionByName(delta), now).withColumn("batch", F.lit(batch))
    replace_dates(merged.select(*keys, *[c for c in merged.columns if c not in keys]), wh.path("market_summary"), schemas.SUMMARY_STATE)


def seed_fact_state(prices_df: DataFrame, wh: Warehouse) -> None:
    """Write the stored fact from a full build over ``prices_df``."""
    replace_dates(incremental.state_from_prices(prices_df), wh.path("fact_daily_price"), schemas.FACT_STATE)
