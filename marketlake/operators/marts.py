"""Deduplication, the star-schema marts and the analysis queries built on them.

Plan notes that hold at any scale:

* Newest-version selection is an aggregate, ``max`` of a ``(ingested_at, id, ...)`` struct per key,
  not a window. Spark runs it as a partial aggregate before the shuffle, so a key that holds a
  large share of the rows (a stock fetched intraday many times) is combined map-side and never
  lands whole in one task.
* The change rate's ``lag`` runs after that aggregate, when every stock has at most one row per
  trading day; a window partition is bounded by the calendar, not by the number of fetches.
* The dimension has one row per stock. Joins against it are left to adaptive execution, which
  broadcasts it only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
  and otherwise shuffles both sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import (clean_ratio, clean_whole, exact_mean, guarded_ratio,
                                          stamp)
from marketlake.sources.schemas import BAR_VALUES, MARKET_SUMMARY, SUMMARY_STATE

LISTING_KEPT = ("id", "stock_name", "market_type", "roe", "per", "pbr", "market_cap", "ingested_at")


def newest_per_key(df: DataFrame, keys: list[str], columns: list[str],
                   order: tuple[str, ...] = ("ingested_at", "id")) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, ``columns`` copied from it."""
    payload = [c for c in columns if c not in order and c not in keys]
    winner = F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in (*order, *payload)])


# ---------------------------------------------------------------------------------------------
# Listing side
# ---------------------------------------------------------------------------------------------

def clean_numeric(listing: DataFrame) -> DataFrame:
    """Parse the valuation text of every landed listing row: one row per distinct id.

    Rows that share an id are copies, so any one of them stands for the id.
    """
    parsed = listing.select(
        "id",
        clean_ratio("roe").alias("roe"),
        clean_ratio("per").alias("per"),
        clean_ratio("pbr").alias("pbr"),
        clean_whole("market_cap").alias("market_cap"),
    )
    return parsed.dropDuplicates(["id"])


def latest_snapshot(listing: DataFrame) -> DataFrame:
    """Newest landed listing row per non-NULL stock code, whole row as landed.

    The greatest ``ingested_at`` wins and ties go to the greatest id; a newer 'N/A' or NULL hides
    an older value, and a stock missing from later crawls keeps its last row.
    """
    present = listing.filter(F.col("stock_code").isNotNull())
    latest = newest_per_key(present, ["stock_code"], list(LISTING_KEPT))
    return latest.select("stock_code", "id", "stock_name", "market_type", "roe", "per", "pbr",
                         "market_cap", "ingested_at")


def one_sector_per_stock(sectors: DataFrame) -> DataFrame:
    """One sector per stock: the smallest name in code-point order, plus how many sectors list it."""
    return (sectors.groupBy("stock_code")
            .agg(F.min("sector_name").alias("sector"),
                 F.count_distinct("sector_name").cast("int").alias("sectors")))


def build_dim_stock(listing: DataFrame, sectors: DataFrame | None, now: dt.datetime) -> DataFrame:
    """Current-state stock dimension: newest listing row per code, cleaned, with one sector."""
    latest = latest_snapshot(listing)
    dim = latest.select(
        "stock_code", "stock_name", "market_type",
        clean_ratio("roe").alias("roe"),
        clean_ratio("per").alias("per"),
        clean_ratio("pbr").alias("pbr"),
        clean_whole("market_cap").alias("market_cap"),
    )
    if sectors is not None:
        sector = sectors.groupBy("stock_code").agg(F.min("sector_name").alias("sector"))
        dim = dim.join(sector, "stock_code", "left")
    else:
        dim = dim.withColumn("sector", F.lit(None).cast("string"))
    return dim.select("stock_code", "stock_name", "market_type", "sector", "roe", "per", "pbr",
                      "market_cap", stamp(now).alias("updated_at"))


def stale_listings(listing: DataFrame) -> DataFrame:
    """Stocks the dimension still carries although later crawls no longer show them.

    ``crawls_missed`` counts the crawl dates after the stock's last sighting. Crawl dates are one
    row per calendar day, so numbering them is a small global step however many rows a crawl
    lands, and the stocks join them on an equality.
    """
    crawl_dates = (listing.select(F.to_date("ingested_at").alias("seen_date")).distinct()
                   .withColumn("crawls_missed",
                               (F.row_number().over(Window.orderBy(F.desc("seen_date"))) - 1)
                               .cast("int")))
    latest = newest_per_key(listing.filter(F.col("stock_code").isNotNull()),
                            ["stock_code"], ["id", "stock_name", "ingested_at"])
    seen = latest.select("stock_code", "stock_name", F.col("ingested_at").alias("last_seen"),
                         F.to_date("ingested_at").alias("seen_date"))
    return (seen.join(crawl_dates, "seen_date")
            .filter(F.col("crawls_missed") > 0)
            .select("stock_code", "stock_name", "last_seen", "crawls_missed"))


# ---------------------------------------------------------------------------------------------
# Price side
# ---------------------------------------------------------------------------------------------

def latest_bars(prices: DataFrame) -> DataFrame:
    """Newest landed version of every stock-day bar, with its lineage and version count.

    ``versions`` counts distinct ids, so an exact replay counts once.
    """
    keys = ["stock_code", "trade_date"]
    winner = F.max(F.struct("ingested_at", "id", *BAR_VALUES, "source")).alias("_w")
    agg = prices.groupBy(*keys).agg(winner, F.count_distinct("id").cast("int").alias("versions"))
    return agg.select(*keys, "_w.id", "_w.ingested_at", *[f"_w.{c}" for c in BAR_VALUES],
                      "_w.source", "versions")


def newest_bars(prices: DataFrame, values: tuple[str, ...] = BAR_VALUES) -> DataFrame:
    """Newest version per (stock_code, trade_date), only the bar ``values`` asked for."""
    return newest_per_key(prices, ["stock_code", "trade_date"], list(values)).drop("ingested_at", "id")


def with_change_rate(bars: DataFrame) -> DataFrame:
    """Add the day-over-day change rate against the previous available bar of the same stock."""
    by_stock = Window.partitionBy("stock_code").orderBy("trade_date")
    return (bars.withColumn("_prev", F.lag("close").over(by_stock))
            .withColumn("change_rate", guarded_ratio("close", "_prev")).drop("_prev"))


def build_fact_daily_price(prices: DataFrame) -> DataFrame:
    """Daily price fact: newest version per stock-day with its change rate."""
    fact = with_change_rate(newest_bars(prices))
    return fact.select("stock_code", "trade_date", *BAR_VALUES, "change_rate")


def fact_of_landings(prices: DataFrame) -> DataFrame:
    """The price fact over landed rows with their ``landing``, and how many rows landed for each bar.

    Ids of downloaded rows depend on how the downloads were cut into landings. Of versions with one ``ingested_at``
    a downloaded row therefore beats the older history (null ``landing``), and of downloaded rows the values decide.
    Replayed history rows share an id and count once.
    """
    keys, downloaded = ["stock_code", "trade_date"], F.col("landing").isNotNull()
    version = F.struct("ingested_at", downloaded, F.when(~downloaded, F.col("id")), "close", "volume", "open", "high", "low")
    bars = prices.groupBy(*keys).agg(F.max(version).alias("_w"), F.count_distinct("id").alias("versions"))
    return with_change_rate(bars.select(*keys, *[f"_w.{v}" for v in BAR_VALUES], "versions")).select(
        *keys, *BAR_VALUES, "change_rate", "versions")


def price_revisions(prices: DataFrame) -> DataFrame:
    """Stock-day bars whose landed versions disagree, with the first and latest close.

    Distinct value tuples are counted per key, NULL equal to NULL; replays count once.
    """
    keys = ["stock_code", "trade_date"]
    values = F.struct(*BAR_VALUES)
    agg = prices.groupBy(*keys).agg(
        F.count_distinct(values).alias("_n"),
        F.min(F.struct("ingested_at", "id", "close")).alias("_first"),
        F.max(F.struct("ingested_at", "id", "close")).alias("_last"),
    )
    return (agg.filter(F.col("_n") >= 2)
            .select(*keys, F.col("_n").cast("int").alias("versions"),
                    F.col("_first.close").alias("first_close"),
                    F.col("_last.close").alias("last_close"),
                    F.col("_first.ingested_at").alias("first_ingested_at"),
                    F.col("_last.ingested_at").alias("last_ingested_at")))


# ---------------------------------------------------------------------------------------------
# Joined marts
# ---------------------------------------------------------------------------------------------

def attach_stock(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join of bars to the current dimension; bars of unknown stocks drop out."""
    return fact.join(dim, "stock_code", "inner")


def summary_aggregates() -> list:
    """Stocks with a bar, mean ratios, total volume and market cap of a group of one trade date."""
    # Fact rows are unique per (stock_code, trade_date) and the dimension per stock_code, so
    # within one trade date every joined row is a different stock: a row count is the exact
    # distinct count without a distinct aggregate.
    return [
        F.count(F.lit(1)).cast("int").alias("total_stocks"),
        exact_mean("per").alias("avg_per"),
        exact_mean("pbr").alias("avg_pbr"),
        exact_mean("roe").alias("avg_roe"),
        F.sum("volume").alias("total_volume"),
        F.sum("market_cap").alias("total_market_cap"),
    ]


def build_market_summary(fact: DataFrame, dim: DataFrame, now: dt.datetime) -> DataFrame:
    """Per trading day and market: stocks with a bar, mean ratios, total volume and cap."""
    return summary_state(fact, dim, now).select(*MARKET_SUMMARY.fieldNames())


def summary_state(fact: DataFrame, dim: DataFrame, now: dt.datetime) -> DataFrame:
    """The market summary with the sums and counts behind it, which later bars can be added to."""
    new = fact.select("stock_code", "trade_date", "volume", F.lit("new").alias("change"), F.lit(None).cast("long").alias("old_volume"))
    return finished_summary(summary_changes(new, dim), now)


def summary_changes(changes: DataFrame, dim: DataFrame) -> DataFrame:
    """What changed fact rows add to the sums behind the summary, per trading day and market.

    ``changes`` labels each bar 'new' or 'revised'. A revised bar only brings the difference to its ``old_volume``.
    """
    joined = attach_stock(changes.select("stock_code", "trade_date", "volume", "old_volume", "change"),
                          dim.select("stock_code", "market_type", "per", "pbr", "roe", "market_cap")).where("market_type IS NOT NULL")
    new, zero = F.col("change") == "new", F.lit(0)

    def counted(c: str) -> Column:
        return F.count(F.when(new, F.col(c)))

    return joined.groupBy("trade_date", "market_type").agg(
        F.count_if(new).alias("total_stocks"),
        *[F.sum(F.when(new, F.col(c))).cast("decimal(28,2)").alias(f"{c}_sum") for c in ("per", "pbr", "roe")],
        *[counted(c).alias(f"{c}_n") for c in ("per", "pbr", "roe")],
        F.sum(F.coalesce("volume", zero) - F.coalesce("old_volume", zero)).alias("total_volume"),
        F.sum(F.col("volume").isNotNull().cast("long") - F.col("old_volume").isNotNull().cast("long")).alias("volume_n"),
        F.sum(F.when(new, F.col("market_cap"))).alias("total_market_cap"), counted("market_cap").alias("cap_n"))


def finished_summary(parts: DataFrame, now: dt.datetime) -> DataFrame:
    """Add up sums of one or several builds and changes, and derive the published columns from them."""
    sums = [c for c in SUMMARY_STATE.fieldNames() if c.endswith(("_sum", "_n"))] + ["total_stocks", "total_volume", "total_market_cap"]
    total = parts.groupBy("trade_date", "market_type").agg(*[F.sum(c).alias(c) for c in sums])
    means = {f"avg_{c}": F.round(F.try_divide(F.col(f"{c}_sum").cast("decimal(20,2)"), F.col(f"{c}_n").cast("decimal(19,0)")), 2).try_cast("decimal(10,2)")
             for c in ("per", "pbr", "roe")}
    return total.withColumns({**means, "total_stocks": F.col("total_stocks").cast("int"),
                              "total_volume": F.when(F.col("volume_n") > 0, F.col("total_volume")),
                              "total_market_cap": F.when(F.col("cap_n") > 0, F.col("total_market_cap")),
                              "updated_at": stamp(now)})


def daily_activity(fact: DataFrame, dim: DataFrame, precision: int = 14) -> DataFrame:
    """Per trading day and market: total volume and a HyperLogLog sketch of the stocks with a bar.

    Sketches of any days can be merged; with 2^14 registers their estimate is off by about 0.8 percent.
    """
    joined = attach_stock(fact.select("stock_code", "trade_date", "volume"), dim.select("stock_code", "market_type"))
    return joined.where("market_type IS NOT NULL").groupBy("trade_date", "market_type").agg(
        F.sum("volume").alias("volume"), F.hll_sketch_agg("stock_code", precision).alias("stocks"))


def period_activity(days: DataFrame) -> DataFrame:
    """Stocks with a bar, trading days and volume per week, month and year and market, from ``daily_activity`` alone."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "trade_date")).alias("period_start"))
                                 for p in ("week", "month", "year")]))
    return (days.select("trade_date", "market_type", "volume", "stocks", starts.alias("p"))
            .groupBy("p.period", "p.period_start", "market_type").agg(
                F.hll_sketch_estimate(F.hll_union_agg("stocks")).cast("double").alias("approx_stocks"),
                F.count("*").cast("int").alias("trading_days"), F.sum("volume").alias("total_volume")))


def sector_daily_summary(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per trading day and sector: stocks with a bar, mean ratios, total volume and cap."""
    joined = attach_stock(fact.select("stock_code", "trade_date", "volume"),
                          dim.select("stock_code", "sector", "per", "pbr", "roe", "market_cap"))
    return (joined.filter(F.col("sector").isNotNull())
            .groupBy("trade_date", "sector").agg(*summary_aggregates()))


def approx_total_stocks(prices: DataFrame, dim: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trading day and market, a HyperLogLog++ estimate of the distinct stocks with a bar.

    ``prices`` may hold several versions of a bar: repeats do not change the sketch.
    """
    joined = attach_stock(prices.select("stock_code", "trade_date"),
                          dim.select("stock_code", "market_type"))
    return (joined.filter(F.col("market_type").isNotNull())
            .groupBy("trade_date", "market_type")
            .agg(F.approx_count_distinct("stock_code", rsd).cast("double").alias("approx_stocks")))


def fact_with_stock(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows of known stocks with the stock's current name, market and sector."""
    return attach_stock(fact.select("stock_code", "trade_date", "close", "volume", "change_rate"),
                        dim.select("stock_code", "stock_name", "market_type", "sector"))


def orphan_bars(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Stocks whose bars the market summary leaves out: unknown to the dimension, or no market."""
    per_stock = fact.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("bars"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"))
    known = dim.select("stock_code", F.lit(True).alias("_known"), "market_type")
    joined = per_stock.join(known, "stock_code", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_stock"))
              .when(F.col("market_type").isNull(), F.lit("no_market")))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("stock_code", "reason", "bars", "first_date", "last_date"))
