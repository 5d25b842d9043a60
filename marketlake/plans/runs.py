"""Table-level entry points: each takes a session and the folder holding the stored tables.

They read the landed tables by name (``listing_snapshots``, ``price_fetches``, ...) with their
declared schemas and return the job's result as a lazy DataFrame. Parameters a job needs
beyond its tables (the run clock, a cutoff, a stock code) take documented defaults here; the
operator functions they call take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import stamp
from marketlake.operators import bars, collection, history, marts, pages, prices, quality, serving
from marketlake.plans import daily
from marketlake.session import new_work_dir
from marketlake.sources.schemas import (CHECK_RESULT, DAILY_ACTIVITY, DIM_STOCK, FACT_DAILY_PRICE, LATEST_BARS,
                                        SECTOR_SUMMARY)
from marketlake.sources.tables import (read_dated as read_dated_table, read_snapshot, read_table,
                                       replace_dates, replace_snapshot, table_path)
from marketlake.streaming import jobs as streams

# The run clock used when a job is started without one: the first weekday morning after the
# stored history ends, later than every landing and fetch time in it.
DEFAULT_NOW = dt.datetime(2026, 1, 2, 9, 0, 0)
# The default cutoff between stored history and a newly landed batch.
DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, 0, 0, 0)
# The stock served by the single-stock read queries when none is named.
DEFAULT_STOCK = "000011"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def dim_from_tables(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW,
                    with_sectors: bool = True) -> DataFrame:
    sectors = _t(spark, base, "sector_memberships") if with_sectors else None
    return marts.build_dim_stock(_t(spark, base, "listing_snapshots"), sectors, now)


def fact_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return marts.build_fact_daily_price(_t(spark, base, "price_fetches"))


def summary_from_tables(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return marts.build_market_summary(marts.newest_bars(_t(spark, base, "price_fetches"), ("volume",)),
                                      dim_from_tables(spark, base, now, with_sectors=False), now)


# ------------------------------------------------------------------ marts and deduplication

def run_clean_numeric(spark: SparkSession, base: str) -> DataFrame:
    return marts.clean_numeric(_t(spark, base, "listing_snapshots"))


def run_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return marts.latest_snapshot(_t(spark, base, "listing_snapshots"))


def run_one_sector_per_stock(spark: SparkSession, base: str) -> DataFrame:
    return marts.one_sector_per_stock(_t(spark, base, "sector_memberships"))


def run_latest_bars(spark: SparkSession, base: str) -> DataFrame:
    return marts.latest_bars(_t(spark, base, "price_fetches"))


def run_build_dim_stock(spark: SparkSession, base: str) -> DataFrame:
    return dim_from_tables(spark, base)


def run_build_fact_daily_price(spark: SparkSession, base: str) -> DataFrame:
    return fact_from_tables(spark, base)


def run_build_market_summary(spark: SparkSession, base: str) -> DataFrame:
    return summary_from_tables(spark, base)


def run_sector_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return marts.sector_daily_summary(marts.newest_bars(_t(spark, base, "price_fetches"), ("volume",)),
                                      dim_from_tables(spark, base))


def run_approx_total_stocks(spark: SparkSession, base: str) -> DataFrame:
    return marts.approx_total_stocks(_t(spark, base, "price_fetches"),
                                     dim_from_tables(spark, base, with_sectors=False))


def run_period_market_activity(spark: SparkSession, base: str) -> DataFrame:
    """Store the figures of every day, then answer weeks, months and years from them."""
    wh = _warehouse(spark, base, "activity")
    daily.add_activity(marts.newest_bars(_t(spark, base, "price_fetches"), ("volume",)),
                       dim_from_tables(spark, base, with_sectors=False), wh)
    return marts.period_activity(read_dated_table(spark, wh.path("daily_activity"), DAILY_ACTIVITY))


def run_fact_with_stock(spark: SparkSession, base: str) -> DataFrame:
    return marts.fact_with_stock(fact_from_tables(spark, base), dim_from_tables(spark, base))


def run_orphan_bars(spark: SparkSession, base: str) -> DataFrame:
    return marts.orphan_bars(fact_from_tables(spark, base),
                             dim_from_tables(spark, base, with_sectors=False))


def run_stale_listings(spark: SparkSession, base: str) -> DataFrame:
    return marts.stale_listings(_t(spark, base, "listing_snapshots"))


def run_price_revisions(spark: SparkSession, base: str) -> DataFrame:
    return marts.price_revisions(_t(spark, base, "price_fetches"))


def run_fact_gaps(spark: SparkSession, base: str) -> DataFrame:
    return bars.fact_gaps(marts.newest_bars(_t(spark, base, "price_fetches"), ()))


def run_weekly_monthly_bars(spark: SparkSession, base: str) -> DataFrame:
    return bars.weekly_monthly_bars(marts.newest_bars(_t(spark, base, "price_fetches")))


def run_summaries_as_of_date(spark: SparkSession, base: str) -> DataFrame:
    past = history.dimension_history(_t(spark, base, "listing_snapshots"), _t(spark, base, "sector_crawls"))
    return history.summaries_as_of_date(marts.newest_bars(_t(spark, base, "price_fetches"), ("volume",)), past)


# ------------------------------------------------------------------ quality

def run_check_row_count(spark: SparkSession, base: str, table: str = "price_fetches",
                        min_rows: int = 10, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return quality.check_row_count(_t(spark, base, table), table, min_rows, now)


def run_check_null_ratio(spark: SparkSession, base: str, table: str = "price_fetches",
                         column: str = "close", max_ratio: float = 0.1,
                         now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return quality.check_null_ratio(_t(spark, base, table), table, column, now, max_ratio)


def run_check_freshness(spark: SparkSession, base: str, table: str = "price_fetches",
                        column: str = "ingested_at", max_age_hours: float = 48,
                        now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return quality.check_freshness(_t(spark, base, table), table, column, now, max_age_hours)


def _logged(spark: SparkSession, base: str, results: DataFrame, now: dt.datetime) -> DataFrame:
    """Append check results to the audit log and return the rows appended."""
    wh = _warehouse(spark, base, "checks")
    daily.log_checks(results, wh, now)
    return read_table(spark, wh.root, "check_log").select(*CHECK_RESULT.fieldNames())


def run_listing_quality_suite(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return _logged(spark, base, quality.listing_quality_suite(_t(spark, base, "listing_snapshots"), now), now)


def run_price_quality_suite(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return _logged(spark, base, quality.price_quality_suite(_t(spark, base, "price_fetches"), now), now)


def run_summary_quality_suite(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return _logged(spark, base, quality.summary_quality_suite(summary_from_tables(spark, base), now), now)


def run_landing_run_checks(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    wh = _warehouse(spark, base, "landing-checks")
    days = quality.landing_run_checks(_t(spark, base, "price_fetches")).checkpoint()
    daily.log_checks(quality.landing_run_results(days, "price_fetches", now), wh, now)
    return days


def run_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_gate(_t(spark, base, "check_log"))


def run_contract_violations(spark: SparkSession, base: str) -> DataFrame:
    return quality.contract_violations(dim_from_tables(spark, base))


# ------------------------------------------------------------------ read queries

def run_list_stocks(spark: SparkSession, base: str, market_type: str | None = None,
                    limit: int = 50) -> DataFrame:
    return serving.list_stocks(dim_from_tables(spark, base), market_type, limit)


def run_get_stock(spark: SparkSession, base: str, stock_code: str = DEFAULT_STOCK) -> DataFrame:
    return serving.get_stock(dim_from_tables(spark, base), stock_code)


def run_stock_prices(spark: SparkSession, base: str, stock_code: str = DEFAULT_STOCK,
                     start_date: dt.date | None = None, end_date: dt.date | None = None,
                     limit: int = 30) -> DataFrame:
    return serving.stock_prices(fact_from_tables(spark, base), stock_code, start_date, end_date, limit)


def run_market_summaries(spark: SparkSession, base: str, market_type: str | None = None,
                         limit: int = 10) -> DataFrame:
    return serving.market_summaries(summary_from_tables(spark, base), market_type, limit)


def run_quality_logs(spark: SparkSession, base: str, status: str | None = None,
                     limit: int = 20) -> DataFrame:
    return serving.quality_logs(_t(spark, base, "check_log"), status, limit)


# ------------------------------------------------------------------ vendor bars and universe

def run_bars_from_flat(spark: SparkSession, base: str) -> DataFrame:
    return prices.bars_from_flat(_t(spark, base, "downloaded_bars"))


def run_bars_from_wide(spark: SparkSession, base: str) -> DataFrame:
    return prices.bars_from_wide(spark.read.parquet(f"{base.rstrip('/')}/wide_bars.parquet"))


def run_price_rejects(spark: SparkSession, base: str) -> DataFrame:
    return prices.price_rejects(_t(spark, base, "downloaded_bars"))


def run_trailing_bars(spark: SparkSession, base: str) -> DataFrame:
    return prices.trailing_bars(_t(spark, base, "downloaded_bars"))


def run_target_universe(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    return prices.target_universe(dim_from_tables(spark, base), n, _t(spark, base, "default_universe"))


def run_target_universe_fallback(spark: SparkSession, base: str) -> DataFrame:
    return prices.target_universe_fallback(_t(spark, base, "default_universe"))


def universe_from_tables(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return prices.choose_universe(dim_from_tables(spark, base, now, with_sectors=False),
                                  _t(spark, base, "default_universe"))


def run_ingest_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    landed, _ = prices.ingest_daily_bars(_t(spark, base, "downloaded_bars"),
                                         universe_from_tables(spark, base))
    return landed


# ------------------------------------------------------------------ fetched pages

def _pages(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "market_pages")


def run_plan_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages.plan_pages(_pages(spark, base))


def run_field_ids(spark: SparkSession, base: str) -> DataFrame:
    return pages.field_ids(_pages(spark, base))


def run_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    return pages.listing_rows(_pages(spark, base))


def run_listing_page_rejects(spark: SparkSession, base: str) -> DataFrame:
    return pages.listing_page_rejects(_pages(spark, base))


def run_map_listing_headers(spark: SparkSession, base: str) -> DataFrame:
    return pages.map_listing_headers(_pages(spark, base))


def run_ingest_listing_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages.ingest_listing_pages(_pages(spark, base), DEFAULT_NOW)


def run_sector_index(spark: SparkSession, base: str) -> DataFrame:
    return pages.sector_index(_pages(spark, base))


def run_sector_members(spark: SparkSession, base: str) -> DataFrame:
    return pages.sector_members(_pages(spark, base))


def run_ingest_sector_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages.ingest_sector_pages(_pages(spark, base))


def run_collection_report(spark: SparkSession, base: str) -> DataFrame:
    return collection.collection_report(_t(spark, base, "downloaded_bars"), universe_from_tables(spark, base), _pages(spark, base))


# ------------------------------------------------------------------ scheduled jobs and writes
# These run the job for real: tables are written to a fresh folder under the session's shared
# folder (``spark.checkpoint.dir``), with the given tables as read-only landed history, and the
# returned DataFrame reads the stored result back.

def _warehouse(spark: SparkSession, base: str, name: str) -> daily.Warehouse:
    return daily.Warehouse(new_work_dir(spark, name), history=base)


def _split_prices(spark: SparkSession, base: str, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    raw = _t(spark, base, "price_fetches")
    before = raw.filter(F.col("ingested_at") < stamp(cutoff))
    after = raw.filter(F.col("ingested_at") >= stamp(cutoff))
    return before, after


def run_daily_listing_refresh(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    wh = _warehouse(spark, base, "daily-listing")
    return daily.daily_listing_refresh(_pages(spark, base), wh, now)


def run_daily_price_refresh(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    wh = _warehouse(spark, base, "daily-price")
    replace_snapshot(dim_from_tables(spark, base, now), wh.path("dim_stock"), DIM_STOCK)
    return daily.daily_price_refresh(_t(spark, base, "downloaded_bars"),
                                     _t(spark, base, "default_universe"), wh, now)


def run_daily_summary_refresh(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    wh = _warehouse(spark, base, "daily-summary")
    return daily.daily_summary_refresh(fact_from_tables(spark, base),
                                       dim_from_tables(spark, base, now, with_sectors=False), wh, now)


def run_daily_market_cycle(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    wh = _warehouse(spark, base, "daily-cycle")
    return daily.daily_market_cycle(_pages(spark, base), _t(spark, base, "downloaded_bars"),
                                    _t(spark, base, "default_universe"), wh, now)


def run_replace_trade_dates(spark: SparkSession, base: str,
                            cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    wh = _warehouse(spark, base, "replace-dates")
    before, after = _split_prices(spark, base, cutoff)
    path = wh.path("fact_daily_price")
    replace_dates(marts.build_fact_daily_price(before), path, FACT_DAILY_PRICE)
    return daily.replace_trade_dates(path, marts.build_fact_daily_price(after), FACT_DAILY_PRICE)


def run_refresh_fact_incremental(spark: SparkSession, base: str,
                                 cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    wh = _warehouse(spark, base, "fact-incremental")
    before, after = _split_prices(spark, base, cutoff)
    daily.seed_fact_state(before, wh)
    daily.merge_into_fact(after, wh)
    return wh.fact(spark)


def run_apply_price_corrections(spark: SparkSession, base: str,
                                cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    wh = _warehouse(spark, base, "corrections")
    before, after = _split_prices(spark, base, cutoff)
    daily.seed_fact_state(before, wh)
    return daily.merge_into_fact(after, wh)


def run_refresh_summary_dates(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                              now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    wh = _warehouse(spark, base, "summary-dates")
    _, after = _split_prices(spark, base, cutoff)
    daily.refresh_summary_dates(fact_from_tables(spark, base),
                                dim_from_tables(spark, base, now, with_sectors=False), after, wh, now)
    return wh.summary(spark)


def run_append_raw_batch(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    wh = daily.Warehouse(new_work_dir(spark, "append-raw"), history=base)
    batch = run_ingest_daily_bars(spark, base)
    rows = daily.append_raw_batch(batch, wh, now)
    return spark.createDataFrame([(rows,)], "rows_inserted BIGINT")


def run_replace_snapshot(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, base, "sector-snapshot")
    daily.refresh_sector_snapshot(_pages(spark, base), wh)
    return wh.sector_snapshot(spark)


def run_dimension_history(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the history from the crawls before ``cutoff``, store it, then extend it by the later ones."""
    wh = _warehouse(spark, base, "dimension-history")
    listing, crawls = _t(spark, base, "listing_snapshots"), _t(spark, base, "sector_crawls")
    old = F.col("ingested_at") < stamp(cutoff)
    daily.add_to_dimension_history(listing.where(old), crawls.where(old), wh)
    newest = crawls.where(old).agg(F.coalesce(F.max("ingested_at"), stamp(cutoff)).alias("newest"))
    since = crawls.join(F.broadcast(newest), F.col("ingested_at") >= F.col("newest")).drop("newest")  # one row
    return daily.add_to_dimension_history(listing.where(~old), since, wh)


def run_quarantine_impossible_bars(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    wh = _warehouse(spark, base, "quarantine")
    return daily.quarantine_bars(marts.newest_bars(_t(spark, base, "price_fetches")), wh, now)


def run_compact_landed_prices(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    wh = _warehouse(spark, base, "compact-prices")
    daily.compact_landed_prices(wh, spark, cutoff)
    return wh.landed(spark, "price_fetches")


def run_jdbc_round_trip(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    from marketlake.sources import jdbc
    return jdbc.dimension_round_trip(dim_from_tables(spark, base, now), jdbc.in_process_url())


# ------------------------------------------------------------------ streams
# Each stream reads the given table's files with ``availableNow`` (everything present, then
# stop), keeps its checkpoint and output under a fresh folder of the shared folder, and
# returns the maintained table read back.

def _stream_dirs(spark: SparkSession, name: str) -> tuple[daily.Warehouse, str]:
    wh = daily.Warehouse(new_work_dir(spark, name))
    return wh, wh.path("_checkpoint")


def run_latest_bars_stream(spark: SparkSession, base: str) -> DataFrame:
    wh, checkpoint = _stream_dirs(spark, "latest-bars-stream")
    streams.latest_bars_stream(spark, table_path(base, "price_fetches"), wh.path("latest_bars"), checkpoint)
    return read_dated_table(spark, wh.path("latest_bars"), LATEST_BARS)


def run_latest_snapshot_stream(spark: SparkSession, base: str) -> DataFrame:
    wh, checkpoint = _stream_dirs(spark, "latest-snapshot-stream")
    streams.latest_snapshot_stream(spark, table_path(base, "listing_snapshots"),
                                   wh.path("latest_snapshot"), checkpoint)
    return read_snapshot(spark, wh.path("latest_snapshot"), streams.LATEST_SNAPSHOT)


def run_apply_price_corrections_stream(spark: SparkSession, base: str) -> DataFrame:
    wh, checkpoint = _stream_dirs(spark, "price-fact-stream")
    streams.price_fact_stream(spark, table_path(base, "price_fetches"), wh, checkpoint)
    return wh.fact(spark)


def run_market_summary_stream(spark: SparkSession, base: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    wh, checkpoint = _stream_dirs(spark, "summary-stream")
    dim = dim_from_tables(spark, base, now, with_sectors=False)
    streams.market_summary_stream(spark, table_path(base, "price_fetches"), dim, wh, checkpoint, now)
    return wh.summary(spark)


def run_sector_daily_summary_stream(spark: SparkSession, base: str) -> DataFrame:
    wh, checkpoint = _stream_dirs(spark, "sector-summary-stream")
    streams.sector_summary_stream(spark, table_path(base, "price_fetches"), dim_from_tables(spark, base), wh, checkpoint)
    return read_dated_table(spark, wh.path("sector_summary"), SECTOR_SUMMARY)


def run_ingest_listing_stream(spark: SparkSession, base: str) -> DataFrame:
    wh, checkpoint = _stream_dirs(spark, "listing-stream")
    streams.ingest_listing_stream(spark, table_path(base, "market_pages"), wh, checkpoint)
    return wh.landed(spark, "listing_snapshots").select(*pages.LANDED_LISTING_COLUMNS, "ingested_at")


def run_ingest_daily_bars_stream(spark: SparkSession, base: str) -> DataFrame:
    wh, checkpoint = _stream_dirs(spark, "bars-stream")
    streams.ingest_daily_bars_stream(spark, table_path(base, "downloaded_bars"),
                                     universe_from_tables(spark, base), wh, checkpoint)
    return wh.landed(spark, "price_fetches").drop("id")


def run_catch_up_and_follow_prices(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Land the downloads before ``cutoff`` day by day and the later ones as a stream; the fact over all landed prices."""
    wh = _warehouse(spark, base, "catch-up")
    universe = universe_from_tables(spark, base).checkpoint()
    past = _t(spark, base, "downloaded_bars").where(F.col("fetched_at") < stamp(cutoff))
    daily.land_past_downloads(past, universe, wh, DEFAULT_NOW)
    streams.ingest_daily_bars_stream(spark, table_path(base, "downloaded_bars"), universe, wh, wh.path("_checkpoint"), since=cutoff)
    return marts.fact_of_landings(wh.with_landing(spark, "price_fetches"))
