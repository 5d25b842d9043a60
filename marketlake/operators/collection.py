"""What collection should have delivered, next to what it delivered and lost.

Each report starts from the items expected (every target ticker, market or sector of every run) and joins what landed
and what was dropped to them. An item that delivered nothing therefore shows as ``empty`` instead of being absent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import market_of_code
from marketlake.operators import pages, prices

MARKETS = ("KOSPI", "KOSDAQ")


def judged(expected: DataFrame, stage: str, *counts: DataFrame) -> DataFrame:
    """Report rows for ``expected`` (run_date, item): each of ``counts`` adds landed, dropped or broken by item."""
    keys = ["run_date", "item"]
    found = reduce(lambda a, b: a.join(b, keys, "left"), counts, expected)
    landed, dropped, broken = (F.coalesce(F.col(c), F.lit(0)).cast("long") if c in found.columns else F.lit(0).cast("long")
                               for c in ("landed", "dropped", "broken"))
    status = F.when(landed == 0, "empty").when((dropped > 0) | (broken > 0), "partial").otherwise("ok")
    return found.select(F.lit(stage).alias("stage"), *keys, landed.alias("landed"), dropped.alias("dropped"), status.alias("status"))


def price_collection(downloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Every day of downloads with every target ticker. Rows older than a run's five latest dates are no loss."""
    landed, dropped = prices.ingest_daily_bars(downloads, universe, keep_ticker=True)
    days = downloads.select(F.to_date("fetched_at").alias("run_date")).distinct()
    targets = universe.select(F.col("ticker").alias("item")).distinct()
    expected = days.crossJoin(F.broadcast(targets))  # calendar days by at most n target stocks
    return judged(expected, "prices",
                  landed.groupBy(F.to_date("ingested_at").alias("run_date"), F.col("ticker").alias("item")).agg(F.count("*").alias("landed")),
                  dropped.where(F.col("reason") != prices.OUTSIDE_WINDOW)
                  .groupBy(F.to_date("fetched_at").alias("run_date"), F.col("ticker").alias("item")).agg(F.count("*").alias("dropped")))


def listing_collection(market_pages: DataFrame) -> DataFrame:
    """Every day of listing pages with both markets."""
    parsed = pages.parse(pages.of_kind(market_pages, "listing"))
    kept, all_rows = (F.coalesce(F.col(f"listing.{c}"), F.lit(0)) for c in ("kept", "candidates"))
    found = parsed.groupBy(F.to_date("fetched_at").alias("run_date"), market_of_code("market_code").alias("item")).agg(
        F.sum(kept).alias("landed"), F.sum(all_rows - kept).alias("dropped"),
        F.count_if(~F.coalesce(F.col("listing.has_table"), F.lit(False))).alias("broken"))
    days = pages.of_kind(market_pages, "listing").select(F.to_date("fetched_at").alias("run_date")).distinct()
    return judged(days.select("run_date", F.explode(F.array(*map(F.lit, MARKETS))).alias("item")), "listing", found)


def sector_collection(market_pages: DataFrame) -> DataFrame:
    """Every sector of the newest crawl's index; one without a readable detail page delivers nothing."""
    entries, members, _failed = pages.sector_crawl(market_pages)
    day = pages.of_kind(market_pages, "sector_index").agg(F.max(F.to_date("fetched_at")).alias("run_date"))
    expected = entries.select(F.col("sector_id").alias("item")).distinct().crossJoin(F.broadcast(day))  # one row
    landed = (entries.join(members, "sector_id").groupBy(F.col("sector_id").alias("item")).agg(F.count("*").alias("landed"))
              .crossJoin(F.broadcast(day)))
    return judged(expected, "sectors", landed)


def collection_report(downloads: DataFrame, universe: DataFrame, market_pages: DataFrame) -> DataFrame:
    """Rows landed and dropped for every market, sector and target ticker expected, by run."""
    return (price_collection(downloads, universe).union(listing_collection(market_pages))
            .union(sector_collection(market_pages)))
