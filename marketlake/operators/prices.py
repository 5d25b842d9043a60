"""Vendor bar normalisation, the download universe and the daily bar landing.

The universe is at most ``n`` stocks (100 by default), so joining downloads against it is a
broadcast whose size is bounded by ``n``, not by the data. A download run is one ticker on one
fetch day; the five-latest-dates rule ranks within a run, a group of a handful of rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import leading_date, ticker, to_whole
from marketlake.sources.schemas import BAR_VALUES

VENDOR_FIELDS = ("Open", "High", "Low", "Close", "Volume")
# Wide download columns: field, six-digit code and market, e.g. close_000011_ks.
WIDE_COLUMN = re.compile(r"^(open|high|low|close|volume)_([0-9]{6})_(ks|kq)$")

BAD_TS, MISSING_VALUE, OUTSIDE_WINDOW = "bad_ts", "missing_value", "outside_window"


def _complete(fields) -> F.Column:
    """True when every field is neither NULL nor NaN."""
    ok = F.lit(True)
    for f in fields:
        ok = ok & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return ok


def with_reject_reason(bars: DataFrame) -> DataFrame:
    """Add ``trade_date`` and ``reason`` (NULL for a row that normalises cleanly)."""
    dated = bars.withColumn("trade_date", leading_date("ts"))
    reason = (F.when(F.col("trade_date").isNull(), F.lit(BAD_TS))
              .when(~_complete(VENDOR_FIELDS), F.lit(MISSING_VALUE)))
    return dated.withColumn("reason", reason)


def _normalised(rows: DataFrame) -> DataFrame:
    return rows.select(
        "ticker", F.substring_index("ticker", ".", 1).alias("stock_code"), "trade_date",
        *[to_whole(src).alias(dst) for src, dst in zip(VENDOR_FIELDS, BAR_VALUES)], "fetched_at")


def split_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalised bars and rejected rows, both from one reason column over the same scan.

    A bad row is rejected alone; other rows of its ticker stay.
    """
    reasoned = with_reject_reason(bars)
    good = _normalised(reasoned.filter(F.col("reason").isNull()))
    rejects = reasoned.filter(F.col("reason").isNotNull()).select("ticker", "ts", "fetched_at", "reason")
    return good, rejects


def bars_from_flat(bars: DataFrame) -> DataFrame:
    """Flat vendor bars to whole-number daily bars keyed by code and local trade date."""
    return split_bars(bars)[0]


def price_rejects(bars: DataFrame) -> DataFrame:
    """Vendor bar rows that normalisation drops, each with its reason."""
    return split_bars(bars)[1]


def wide_tickers(columns: list[str]) -> dict[str, dict[str, str]]:
    """Map each ticker of a wide download to its field columns."""
    found: dict[str, dict[str, str]] = {}
    for name in columns:
        m = WIDE_COLUMN.match(name)
        if m:
            field, code, market = m.groups()
            found.setdefault(f"{code}.{market.upper()}", {})[field] = name
    return found


def bars_from_wide(wide: DataFrame) -> DataFrame:
    """Flatten one column per (field, ticker) into one bar per ticker and date.

    All tickers are unpacked at once with ``inline``; a ticker lacking a value on a day is
    skipped for that day only, and a ticker lacking a whole field is skipped.
    """
    tickers = {t: cols for t, cols in wide_tickers(wide.columns).items()
               if all(f in cols for f in BAR_VALUES)}
    schema = "ticker STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
    if not tickers:
        return wide.sparkSession.createDataFrame([], schema + ", trade_date DATE").select(
            "ticker", "trade_date", *BAR_VALUES)
    entries = [F.struct(F.lit(t).alias("ticker"),
                        *[F.col(f"`{cols[f]}`").cast("double").alias(f) for f in BAR_VALUES])
               for t, cols in sorted(tickers.items())]
    long = wide.select(leading_date("ts").alias("trade_date"), F.inline(F.array(*entries)))
    return (long.filter(F.col("trade_date").isNotNull() & _complete(BAR_VALUES))
            .select("ticker", "trade_date", *[to_whole(c).alias(c) for c in BAR_VALUES]))


def trailing_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """Per download run (ticker and fetch day), the ``n`` latest trade dates and their row counts.

    Rows are counted per date before ranking, so the window sees one row per date of a run.
    """
    per_date = (bars.withColumn("trade_date", leading_date("ts"))
                .filter(F.col("trade_date").isNotNull())
                .groupBy("ticker", F.to_date("fetched_at").alias("run_date"), "trade_date")
                .agg(F.count(F.lit(1)).alias("rows")))
    run = Window.partitionBy("ticker", "run_date").orderBy(F.desc("trade_date"))
    return (per_date.withColumn("_rank", F.row_number().over(run))
            .filter(F.col("_rank") <= n).drop("_rank"))


def universe_tickers(universe: DataFrame) -> DataFrame:
    """Add the vendor ticker to (stock_code, market_type) rows."""
    return universe.withColumn("ticker", ticker("stock_code", "market_type"))


def target_universe(dim: DataFrame, n: int = 100, defaults: DataFrame | None = None) -> DataFrame:
    """The ``n`` largest stocks by market cap (NULLs last, ties by smaller code), ranked 1..n.

    When the dimension is empty, ``defaults`` are ranked instead, all of them and without a market cap.

    ``orderBy().limit()`` is a distributed top-k: each partition keeps its best ``n`` rows and
    only those are merged, so the rank window below sees at most ``n`` rows.
    """
    top = (dim.select("stock_code", "market_type", "market_cap")
           .orderBy(F.desc_nulls_last("market_cap"), F.asc("stock_code")).limit(n))
    if defaults is not None:
        known = F.broadcast(top.agg(F.count("*").alias("known")))  # one row
        top = top.union(defaults.crossJoin(known).where("known = 0").select(
            "stock_code", "market_type", F.lit(None).cast("long")))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("market_cap"), F.asc("stock_code"))).cast("int"))
    return universe_tickers(ranked).select("stock_code", "market_type", "market_cap", "ticker", "rank")


def target_universe_fallback(defaults: DataFrame) -> DataFrame:
    """The fixed default codes with their tickers."""
    return universe_tickers(defaults.select("stock_code", "market_type"))


def choose_universe(dim: DataFrame | None, defaults: DataFrame, n: int = 100) -> DataFrame:
    """The download universe: the top ``n`` of the dimension, or the defaults when the
    dimension is missing (``None``) or empty. Other failures propagate."""
    if dim is None or dim.isEmpty():
        return target_universe_fallback(defaults)
    return target_universe(dim, n).select("stock_code", "market_type", "ticker")


def ingest_daily_bars(downloads: DataFrame, universe: DataFrame, n_days: int = 5,
                      source: str = "primary", keep_ticker: bool = False) -> tuple[DataFrame, DataFrame]:
    """Landed price rows for the universe's tickers, and the rows dropped with their reason.

    Rows keep their run's ``n_days`` latest distinct trade dates; incomplete bars are then
    dropped, values truncated toward zero and ``ingested_at`` set to the fetch time.
    """
    targets = F.broadcast(universe.select("ticker", "stock_code").dropDuplicates(["ticker"]))
    picked = downloads.join(targets, "ticker", "inner").withColumn("trade_date", leading_date("ts"))
    run = Window.partitionBy("ticker", F.to_date("fetched_at")).orderBy(F.desc("trade_date"))
    ranked = picked.withColumn("_rank", F.when(F.col("trade_date").isNotNull(), F.dense_rank().over(run)))
    reason = (F.when(F.col("trade_date").isNull(), F.lit(BAD_TS))
              .when(F.col("_rank") > n_days, F.lit(OUTSIDE_WINDOW))
              .when(~_complete(VENDOR_FIELDS), F.lit(MISSING_VALUE)))
    reasoned = ranked.withColumn("reason", reason)
    landed = reasoned.filter(F.col("reason").isNull()).select(
        "stock_code", "trade_date",
        *[to_whole(src).alias(dst) for src, dst in zip(VENDOR_FIELDS, BAR_VALUES)],
        F.lit(source).alias("source"), F.col("fetched_at").alias("ingested_at"), *(["ticker"] if keep_ticker else []))
    dropped = reasoned.filter(F.col("reason").isNotNull()).select("ticker", "ts", "fetched_at", "reason")
    return landed, dropped
