"""Jobs on the daily bars: missing days, longer periods, impossible values, and a smaller landed table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import guarded_ratio, stamp
from marketlake.operators.marts import newest_per_key
from marketlake.sources.schemas import BAR_VALUES


def fact_gaps(fact: DataFrame) -> DataFrame:
    """Trading days on which a stock has no bar, between its first and last one.

    A trading day is a date on which any stock has a bar. Each bar looks at the stock's next one in the
    numbered calendar and only the days between them are listed, so work grows with bars and gaps.
    """
    bars = fact.select("stock_code", "trade_date")
    # One row for each trading day, so numbering them in one task stays small.
    calendar = (bars.groupBy("trade_date").agg(F.count("*").alias("other_stocks"))
                .withColumn("day", F.row_number().over(Window.orderBy("trade_date"))))
    following = F.lead("day").over(Window.partitionBy("stock_code").orderBy("day"))
    missing = (bars.join(calendar, "trade_date").select("stock_code", "day", following.alias("following"))
               .where("following > day + 1")
               .select("stock_code", F.explode(F.sequence(F.col("day") + 1, F.col("following") - 1)).alias("day")))
    return missing.join(calendar, "day").select("stock_code", "trade_date", "other_stocks")


def weekly_monthly_bars(fact: DataFrame) -> DataFrame:
    """Weekly (from Monday) and monthly bars of each stock, with the change from its previous one.

    Days without four positive prices (halted or incomplete) are left out.
    """
    used = fact.where("open > 0 AND high > 0 AND low > 0 AND close > 0")
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("trade_date", p).alias("period_start")) for p in ("week", "month")]
    rolled = (used.select("stock_code", "trade_date", *BAR_VALUES, F.inline(F.array(*starts)))
              .groupBy("stock_code", "period", "period_start")
              .agg(F.min_by("open", "trade_date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                   F.max_by("close", "trade_date").alias("close"), F.sum("volume").alias("volume"),
                   F.count("*").cast("int").alias("days")))
    before = F.lag("close").over(Window.partitionBy("stock_code", "period").orderBy("period_start"))
    return rolled.withColumn("_before", before).withColumn("change_rate", guarded_ratio("close", "_before")).drop("_before")


def with_broken_rules(fact: DataFrame) -> DataFrame:
    """Daily bars with ``reasons``: the names of the value rules that each breaks, in ascending order.

    A comparison with a NULL breaks no rule.
    """
    rules = {"close_outside_range": "close < low OR close > high",
             "high_below_low": "high < low",
             "negative_value": " OR ".join(f"{c} < 0" for c in BAR_VALUES),
             "open_outside_range": "open < low OR open > high"}
    reasons = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()]))
    return fact.select("stock_code", "trade_date", *BAR_VALUES, reasons.alias("reasons"))


def compact_prices(prices: DataFrame, before: dt.datetime) -> DataFrame:
    """Landed prices without replayed rows and without versions from ``before`` that a newer one replaced.

    The fact built from the result is the same. Every current version stays, however old.
    """
    recent = F.col("ingested_at") >= stamp(before)
    current = newest_per_key(prices, ["stock_code", "trade_date"], prices.columns).where(~recent)
    return prices.where(recent).dropDuplicates(["id"]).unionByName(current)
