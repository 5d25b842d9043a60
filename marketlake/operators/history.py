"""The stock dimension through time, and summaries that use it as it was on their day.

Both jobs carry the last known values forward along each stock's time line, which holds one row for each
crawl or trading day. That replaces a join on time ranges, which would pair every bar of a stock with
every stretch of its history before filtering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import clean_ratio, clean_whole
from marketlake.operators.marts import newest_per_key, summary_aggregates

FROM_LISTING = ("stock_name", "market_type", "roe", "per", "pbr", "market_cap")
VALUES = ("stock_name", "market_type", "sector", "roe", "per", "pbr", "market_cap")


def _listing_events(listing: DataFrame) -> DataFrame:
    """Per stock and crawl time: the cleaned values that hold from then on."""
    newest = newest_per_key(listing.where(F.col("stock_code").isNotNull()), ["stock_code", "ingested_at"],
                            list(FROM_LISTING), order=("id",))
    cleaned = F.struct("stock_name", "market_type", *[clean_ratio(c).alias(c) for c in ("roe", "per", "pbr")],
                       clean_whole("market_cap").alias("market_cap"))
    return newest.select("stock_code", F.col("ingested_at").alias("at"), cleaned.alias("listed"))


def _sector_events(crawls: DataFrame) -> DataFrame:
    """Per stock and crawl time: its sector from then on, NULL where a crawl no longer lists the stock."""
    # One row for each crawl, so numbering them in one task stays small.
    times = crawls.select(F.col("ingested_at").alias("at")).distinct().withColumn(
        "next", F.lead("at").over(Window.orderBy("at")))
    member = crawls.groupBy("stock_code", F.col("ingested_at").alias("at")).agg(F.min("sector_name").alias("sector"))
    nothing = F.lit(None).cast("string").alias("sector")
    return (member.join(times, "at")
            .select("stock_code", F.inline(F.array(F.struct("at", "sector"), F.struct(F.col("next").alias("at"), nothing))))
            .where(F.col("at").isNotNull()).groupBy("stock_code", "at").agg(F.max("sector").alias("sector"))
            .select("stock_code", "at", F.struct("sector").alias("placed")))


def _stretches(listed: DataFrame, placed: DataFrame) -> DataFrame:
    """Longest stretches of equal values from the two kinds of events."""
    events = (listed.unionByName(placed, allowMissingColumns=True).groupBy("stock_code", "at")
              .agg(F.first("listed", True).alias("listed"), F.first("placed", True).alias("placed")))
    line = Window.partitionBy("stock_code").orderBy("at")
    known = events.select("stock_code", "at", F.last("listed", True).over(line).alias("l"),
                          F.last("placed", True).over(line).alias("p")).where(F.col("l").isNotNull())
    known = known.select("stock_code", F.col("at").alias("valid_from"), F.struct(
        *[(F.col("p.sector") if c == "sector" else F.col(f"l.{c}")).alias(c) for c in VALUES]).alias("now"))
    changed = (known.withColumn("before", F.lag("now").over(Window.partitionBy("stock_code").orderBy("valid_from")))
               .where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before"))))
    ends = F.lead("valid_from").over(Window.partitionBy("stock_code").orderBy("valid_from"))
    return changed.select("stock_code", "valid_from", ends.alias("valid_to"), "now.*")


def dimension_history(listing: DataFrame, sector_crawls: DataFrame) -> DataFrame:
    """One row per stock and longest stretch of time in which all its dimension values stay equal.

    Every sector crawl replaces the one before it whole. A stock starts with its first listing row; its
    last stretch has no end.
    """
    return _stretches(_listing_events(listing), _sector_events(sector_crawls))


def extend_history(stored: DataFrame, new_listing: DataFrame, sector_crawls: DataFrame) -> DataFrame:
    """``stored`` history with later crawls added; equals a full build over all crawls.

    ``sector_crawls`` holds the new sector crawls and the newest one that ``stored`` already knows: stocks
    that were in it and are missing from the next lose their sector. Only open stretches are recomputed.
    """
    still_open = stored.where(F.col("valid_to").isNull())
    listed = still_open.select("stock_code", F.col("valid_from").alias("at"), F.struct(*FROM_LISTING).alias("listed"))
    placed = still_open.select("stock_code", F.col("valid_from").alias("at"), F.struct("sector").alias("placed"))
    later = _stretches(listed.unionByName(_listing_events(new_listing)),
                       placed.unionByName(_sector_events(sector_crawls)))
    return stored.where(F.col("valid_to").isNotNull()).unionByName(later)


def summaries_as_of_date(bars: DataFrame, history: DataFrame) -> DataFrame:
    """Daily market and sector summaries with each stock's values as known at the end of that day.

    ``bars`` has one row per stock and trading day. Later crawls change no summary of an earlier date.
    """
    none = F.lit(None)
    days = bars.select("stock_code", "trade_date", "volume", F.date_add("trade_date", 1).cast("timestamp_ntz").alias("at"),
                       F.lit(0).alias("kind"))
    known = history.select("stock_code", none.cast("date").alias("trade_date"), none.cast("long").alias("volume"),
                           F.col("valid_from").alias("at"), F.lit(1).alias("kind"), F.struct(*VALUES).alias("dim"))
    # Values that start at midnight come after the day that ends then.
    line = Window.partitionBy("stock_code").orderBy("at", "kind")
    joined = (days.unionByName(known, allowMissingColumns=True).withColumn("dim", F.last("dim", True).over(line))
              .where((F.col("kind") == 0) & F.col("dim").isNotNull()))

    def level(name: str, column: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), column.alias("name"))

    levels = F.inline(F.array(level("market", F.col("dim.market_type")), level("sector", F.col("dim.sector"))))
    return (joined.select("trade_date", "volume", "dim.per", "dim.pbr", "dim.roe", "dim.market_cap", levels)
            .where(F.col("name").isNotNull()).groupBy("trade_date", "level", "name").agg(*summary_aggregates()))
