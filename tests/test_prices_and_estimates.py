"""Wide and flat vendor bars agree; the distinct-stock estimate stays within its stated error."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketlake.operators import marts, prices
from marketlake.plans import runs

from helpers import data_dir


def test_wide_bars_equal_flat_form(spark):
    base = data_dir("sf0.01")
    wide = spark.read.parquet(f"{base}/wide_bars.parquet")
    tickers = prices.wide_tickers(wide.columns)
    # The same download in flat form, built column by column from the wide table.
    flat = None
    for ticker, cols in tickers.items():
        part = wide.select(F.lit(ticker).alias("ticker"), "ts",
                           *[F.col(cols[f.lower()]).alias(f) for f in prices.VENDOR_FIELDS],
                           F.lit(None).cast("timestamp_ntz").alias("fetched_at"))
        flat = part if flat is None else flat.unionByName(part)
    from_flat = prices.bars_from_flat(flat).drop("stock_code", "fetched_at")
    from_wide = prices.bars_from_wide(wide)
    assert sorted(from_flat.collect()) == sorted(from_wide.collect())
    assert from_wide.count() > 0
    assert len(tickers) == len([c for c in pq.read_schema(f"{base}/wide_bars.parquet").names if c.startswith("close_")])


def test_approx_total_stocks_within_five_percent(spark):
    base = data_dir("sf0.1")
    fact, dim = runs.fact_from_tables(spark, base), runs.dim_from_tables(spark, base, with_sectors=False)
    exact = marts.build_market_summary(fact, dim, runs.DEFAULT_NOW).select("trade_date", "market_type", "total_stocks")
    approx = runs.run_approx_total_stocks(spark, base)
    joined = exact.join(approx, ["trade_date", "market_type"], "full_outer")
    assert joined.filter(F.col("total_stocks").isNull() | F.col("approx_stocks").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("approx_stocks") - F.col("total_stocks")) / F.col("total_stocks"))).first()[0]
    assert worst <= 0.05
