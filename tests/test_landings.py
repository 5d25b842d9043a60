"""The landed tables and their ledger: nothing lands twice, losses show, checks need no scan."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.operators import collection, marts, reference_sql
from marketlake.plans import daily, runs
from marketlake.sources.landing import with_landing
from marketlake.sources.schemas import CHECK_RESULT, DOWNLOADED_BARS, MARKET_PAGES, PRICE_FETCHES
from marketlake.sources.tables import read_bucketed, read_table
from marketlake.streaming import jobs
from helpers import assert_same, data_dir, duck, spark_rows

NOW = dt.datetime(2026, 1, 2, 9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catch_up_equals_reference_sql_wherever_it_is_cut(spark, folder):
    base = data_dir(folder)
    for cutoff in (dt.datetime(2025, 7, 1), dt.datetime(2000, 1, 1)):
        assert_same(runs.run_catch_up_and_follow_prices(spark, base, cutoff), duck(base),
                    reference_sql.CATCH_UP_AND_FOLLOW_PRICES_SQL)


def test_catch_up_survives_a_repeat_a_restart_and_split_runs(spark, tmp_path):
    base, cutoff = data_dir("sf0.001"), dt.datetime(2025, 1, 1)
    downloads = pq.read_table(os.path.join(base, "downloaded_bars.parquet")).sort_by("fetched_at")
    source = tmp_path / "source"
    source.mkdir()
    wh, universe = daily.Warehouse(str(tmp_path / "wh"), history=base), runs.universe_from_tables(spark, base)
    past = read_table(spark, base, "downloaded_bars").where(F.col("fetched_at") < F.lit(cutoff))
    first = daily.land_past_downloads(past, universe, wh, NOW)
    assert first.count() > 1 and daily.land_past_downloads(past, universe, wh, NOW).isEmpty()
    # Files are cut in the middle of download runs; the stream stops after the first and goes on later.
    third = downloads.num_rows // 3
    for i in range(3):
        pq.write_table(downloads.slice(i * third, third if i < 2 else None), source / f"{i}.parquet")
        if i != 1:
            jobs.ingest_daily_bars_stream(spark, str(source), universe, wh, str(tmp_path / "checkpoint"),
                                          max_files_per_trigger=1, since=cutoff)
    landed = wh.with_landing(spark, "price_fetches")
    assert_same(marts.fact_of_landings(landed), duck(base), reference_sql.CATCH_UP_AND_FOLLOW_PRICES_SQL)
    new = landed.where("landing IS NOT NULL")
    assert spark_rows(new.drop("id", "landing")) == spark_rows(runs.run_ingest_daily_bars(spark, base))
    assert new.count() == new.select("id").distinct().count()
    assert new.join(landed.where("landing IS NULL"), "id", "left_semi").isEmpty()
    ledger = wh.ledger(spark).where("table_name = 'price_fetches'")
    assert ledger.agg(F.sum("landed")).first()[0] == new.count()
    assert ledger.agg(F.sum("dropped")).first()[0] == wh.rejects(spark, "price_fetches").count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_collection_equals_reference_sql(spark, folder):
    report = runs.run_collection_report(spark, data_dir(folder))
    assert_same(report.where("stage = 'prices'"), duck(data_dir(folder)), reference_sql.PRICE_COLLECTION_SQL)


def test_collection_report_shows_what_is_absent(spark):
    day, later = dt.datetime(2024, 1, 2, 17), dt.datetime(2024, 1, 3, 17)
    bar = ("000001.KS", "2024-01-02", 1.0, 2.0, 1.0, 2.0, 5.0, day)
    downloads = spark.createDataFrame([bar, (*bar[:5], None, 5.0, day), (*bar[:7], later)], DOWNLOADED_BARS)
    universe = spark.createDataFrame([("000001", "000001.KS"), ("000002", "000002.KQ")], "stock_code STRING, ticker STRING")
    index = "<a href='sise_group_detail?no=101'>Chips</a><a href='sise_group_detail?no=102'>Banks</a>"
    table = spark.createDataFrame([
        (1, "listing", "0", None, 1, day, "<p>error"), (2, "sector_index", None, None, 1, day, index),
        (3, "sector_detail", None, "101", 1, day, "<a class='name_area' href='?code=000001'>A</a>")], MARKET_PAGES)
    got = {(r.stage, r.run_date.day, r.item): (r.landed, r.dropped, r.status)
           for r in collection.collection_report(downloads, universe, table).collect()}
    empty = (0, 0, "empty")
    assert got == {
        ("prices", 2, "000001.KS"): (1, 1, "partial"), ("prices", 3, "000001.KS"): (1, 0, "ok"),
        ("prices", 2, "000002.KQ"): empty, ("prices", 3, "000002.KQ"): empty,
        ("listing", 2, "KOSPI"): empty, ("listing", 2, "KOSDAQ"): empty,
        ("sectors", 2, "101"): (1, 0, "ok"), ("sectors", 2, "102"): empty}


def test_suites_log_their_rows(spark):
    rows = runs.run_price_quality_suite(spark, data_dir("sf0.001"))
    assert rows.columns == CHECK_RESULT.fieldNames() and rows.count() == 3


def test_compaction_replaces_the_landed_prices(spark, tmp_path):
    base = data_dir("sf0.001")
    wh, batch = daily.Warehouse(str(tmp_path), history=base), runs.run_ingest_daily_bars(spark, base)
    daily.append_raw_batch(batch, wh, NOW, "a")
    landed, fact = wh.landed(spark, "price_fetches").count(), spark_rows(marts.build_fact_daily_price(wh.landed(spark, "price_fetches")))
    gone = daily.compact_landed_prices(wh, spark, dt.datetime(2025, 7, 1))
    assert gone > 0 and wh.landed(spark, "price_fetches").count() == landed - gone
    compact = marts.build_fact_daily_price(wh.landed(spark, "price_fetches"))
    assert spark_rows(compact) == fact
    assert daily.compact_landed_prices(wh, spark, dt.datetime(2025, 7, 1)) == 0
    stored = read_bucketed(spark, wh.path("price_fetches_base"), with_landing(PRICE_FETCHES), *daily.BASE_LAYOUT)
    assert "Exchange" not in marts.build_fact_daily_price(stored)._jdf.queryExecution().executedPlan().toString()
    # What lands later is read on top, also a landing of the compacted time that is written anew.
    day = batch.where(F.to_date("ingested_at") == batch.agg(F.max(F.to_date("ingested_at"))).first()[0])
    daily.append_raw_batch(day, wh, NOW, "b")
    again = batch.limit(3).withColumn("landing", F.lit("batch-a"))
    wh.land(again, "price_fetches", NOW, [], replace=True)
    rows = wh.with_landing(spark, "price_fetches")
    assert {r.landing: r["count"] for r in rows.where("landing IS NOT NULL").groupBy("landing").count().collect()} == {
        "batch-a": 3, "batch-b": day.count()}
