"""Landed ids, snapshots that survive failed writes, paths as URIs, and hostile pages."""

import datetime as dt
import glob
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.html_pages import read_page
from marketlake.plans import runs
from marketlake.sources.tables import read_dated, read_snapshot, replace_dates, replace_snapshot
from helpers import data_dir

NOW = dt.datetime(2026, 1, 2, 9)
ONE = "id LONG, stock_code STRING"


def test_failed_snapshot_write_keeps_the_last_one(spark, tmp_path):
    schema = spark.createDataFrame([], ONE).schema
    path = str(tmp_path / "snapshot")
    assert read_snapshot(spark, path, schema).isEmpty()
    assert replace_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], ONE), path, schema)
    broken = spark.createDataFrame([(3, "c")], ONE).withColumn(
        "stock_code", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception):
        replace_snapshot(broken, path, schema)
    assert read_snapshot(spark, path, schema).count() == 2
    assert replace_snapshot(spark.createDataFrame([(4, "d")], ONE), path, schema)
    assert [r.id for r in read_snapshot(spark, path, schema).collect()] == [4]


def test_stream_reads_a_table_folder_by_uri(spark, tmp_path):
    folder = tmp_path / "price_fetches.parquet"
    folder.mkdir()
    shutil.copy(f"{data_dir('sf0.001')}/price_fetches.parquet", folder / "part-0.parquet")
    base = f"file://{tmp_path}"
    assert runs.run_latest_bars_stream(spark, base).count() == runs.run_latest_bars(spark, base).count() > 0


def test_hostile_pages_do_not_fail():
    page = ('<table><tr><td class="pgRR"><a href="?page=99999999999">last</a></td></tr></table>'
            + "<div>" * 3000 + "deep")
    assert read_page("listing", page) is not None


def test_touched_dates_without_new_rows_end_up_empty(spark, tmp_path):
    schema, path = StructType.fromDDL("stock_code STRING, trade_date DATE"), str(tmp_path / "dated")
    days = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    replace_dates(spark.createDataFrame([("a", d) for d in days], schema), path, schema)
    touched = spark.createDataFrame([(days[0],), (days[2],)], "trade_date DATE")
    replace_dates(spark.createDataFrame([], schema), path, schema, touched=touched)
    assert sorted(r.trade_date for r in read_dated(spark, path, schema).collect()) == [days[1], days[3]]


def test_a_lookup_by_stock_skips_most_row_groups(spark, tmp_path):
    path = str(tmp_path / "fact")
    rows = spark.range(300_000).select(
        F.format_string("%06d", F.col("id") % 3000).alias("stock_code"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") / 10_000).cast("int")).alias("trade_date"))
    spark.sparkContext._jsc.hadoopConfiguration().set("parquet.block.size", str(1 << 18))
    try:
        replace_dates(rows, path, rows.schema)
    finally:
        spark.sparkContext._jsc.hadoopConfiguration().unset("parquet.block.size")
    groups = [g for f in glob.glob(f"{path}/*/*.parquet") for m in [pq.read_metadata(f)] for g in map(m.row_group, range(m.num_row_groups))]
    columns = [next(c for c in map(g.column, range(g.num_columns)) if c.path_in_schema == "stock_code") for g in groups]
    hit = [c for c in columns if c.statistics.min <= "001234" <= c.statistics.max]
    assert len(columns) >= 4 and len(hit) <= len(columns) / 2
    assert read_dated(spark, path, rows.schema).where("stock_code = '001234'").count() == 100
