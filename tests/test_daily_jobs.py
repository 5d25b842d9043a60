"""The weekday runs: reruns leave the marts unchanged, empty inputs change nothing."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from marketlake.operators import marts, pages
from marketlake.plans import daily
from marketlake.sources.schemas import FACT_DAILY_PRICE, MARKET_PAGES
from marketlake.sources.tables import read_table

from helpers import data_dir, spark_rows

NOW = dt.datetime(2026, 1, 2, 9, 0)


def test_listing_refresh_rerun_is_stable(spark):
    base = data_dir("sf0.001")
    wh = daily.Warehouse(tempfile.mkdtemp(prefix="wh-"), history=base)
    page_table = read_table(spark, base, "market_pages")
    first = spark_rows(daily.daily_listing_refresh(page_table, wh, NOW))
    snapshot = spark_rows(wh.sector_snapshot(spark))
    second = spark_rows(daily.daily_listing_refresh(page_table, wh, NOW))
    assert first == second
    assert snapshot == spark_rows(wh.sector_snapshot(spark))
    # Stocks on the fetched pages take the page values; names come from the newest page row.
    fresh = {r.stock_code: r.stock_name for r in pages.ingest_listing_pages(page_table, NOW).collect()}
    dim = {r.stock_code: r.stock_name for r in daily.daily_listing_refresh(page_table, wh, NOW).collect()}
    assert all(dim[c] == n for c, n in fresh.items()) and fresh
    assert spark.read.parquet(wh.path("check_log")).count() == 9


def test_empty_sector_crawl_keeps_snapshot(spark):
    base = data_dir("sf0.001")
    wh = daily.Warehouse(tempfile.mkdtemp(prefix="wh-"), history=base)
    before = spark_rows(wh.sector_snapshot(spark))
    no_pages = spark.createDataFrame([], MARKET_PAGES)
    assert daily.refresh_sector_snapshot(no_pages, wh) is False
    assert spark_rows(wh.sector_snapshot(spark)) == before and before


def test_replace_dates_keeps_other_dates(spark):
    wh = daily.Warehouse(tempfile.mkdtemp(prefix="wh-"))
    raw = read_table(spark, data_dir("sf0.001"), "price_fetches")
    fact = marts.build_fact_daily_price(raw)
    path = wh.path("fact")
    daily.replace_trade_dates(path, fact, FACT_DAILY_PRICE)
    one_day = fact.agg(F.max("trade_date")).first()[0]
    incoming = fact.filter(F.col("trade_date") == F.lit(one_day)).limit(1)
    after = daily.replace_trade_dates(path, incoming, FACT_DAILY_PRICE)
    expected = fact.filter(F.col("trade_date") != F.lit(one_day)).unionByName(incoming)
    assert spark_rows(after) == spark_rows(expected)
    again = daily.replace_trade_dates(path, incoming, FACT_DAILY_PRICE)
    assert spark_rows(again) == spark_rows(expected)
    empty = daily.replace_trade_dates(path, incoming.limit(0), FACT_DAILY_PRICE)
    assert spark_rows(empty) == spark_rows(expected)
