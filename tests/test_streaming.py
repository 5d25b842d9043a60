"""Streams fed in several micro-batches, stopped and restarted, with a replayed batch, must end
with exactly the batch results."""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from marketlake.operators import marts
from marketlake.plans import daily
from marketlake.sources.schemas import PRICE_FETCHES
from marketlake.sources.tables import read_dated
from marketlake.streaming import jobs

from helpers import data_dir, spark_rows


def split_by_ingest(table_file, folder, parts):
    """Write the table as ``parts`` files in ingested_at order; return their paths."""
    table = pq.read_table(table_file).sort_by("ingested_at")
    stamps = sorted(set(table.column("ingested_at").to_pylist()))
    cuts = [stamps[len(stamps) * i // parts] for i in range(1, parts)]
    paths, lo = [], None
    for i, hi in enumerate(cuts + [None]):
        mask = pc.and_(pc.greater_equal(table["ingested_at"], lo) if lo else pc.is_valid(table["ingested_at"]),
                       pc.less(table["ingested_at"], hi) if hi else pc.is_valid(table["ingested_at"]))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
        lo = hi
    return paths


def test_fact_stream_restart_and_replay(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged, source = os.path.join(work, "staged"), os.path.join(work, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = split_by_ingest(os.path.join(data_dir("sf0.001"), "price_fetches.parquet"), staged, 3)
    wh = daily.Warehouse(os.path.join(work, "wh"))
    checkpoint = os.path.join(work, "checkpoint")

    shutil.copy(files[0], source)
    jobs.price_fact_stream(spark, source, wh, checkpoint, max_files_per_trigger=1)
    # Restart from the checkpoint with the rest of the input, plus the first file delivered again.
    shutil.copy(files[1], source)
    shutil.copy(files[2], source)
    shutil.copy(files[0], os.path.join(source, "replayed.parquet"))
    jobs.price_fact_stream(spark, source, wh, checkpoint, max_files_per_trigger=1)

    everything = spark.read.schema(PRICE_FETCHES).parquet(os.path.join(data_dir("sf0.001"), "price_fetches.parquet"))
    assert spark_rows(wh.fact(spark)) == spark_rows(marts.build_fact_daily_price(everything))


def test_latest_bars_stream_in_batches(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    for path in split_by_ingest(os.path.join(data_dir("odd"), "price_fetches.parquet"), source, 4):
        assert os.path.exists(path)
    table, checkpoint = os.path.join(work, "latest"), os.path.join(work, "checkpoint")
    jobs.latest_bars_stream(spark, source, table, checkpoint, max_files_per_trigger=1)
    from marketlake.sources.schemas import LATEST_BARS
    everything = spark.read.schema(PRICE_FETCHES).parquet(os.path.join(data_dir("odd"), "price_fetches.parquet"))
    assert spark_rows(read_dated(spark, table, LATEST_BARS)) == spark_rows(marts.latest_bars(everything))
