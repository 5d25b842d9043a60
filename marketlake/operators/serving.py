"""Bounded read queries over the marts and the audit log.

Each returns a lazy DataFrame: an optional equality filter (pushed to the Parquet scan when the
table is stored), an ordering with explicit tie-breaks and a limit, which Spark plans as a
single top-k (``TakeOrderedAndProject``) instead of a full sort. A limit outside its range is
rejected, never clamped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOCK_COLUMNS = ("stock_code", "stock_name", "market_type", "sector", "roe", "per", "pbr",
                 "market_cap", "updated_at")
PRICE_COLUMNS = ("stock_code", "trade_date", "open", "high", "low", "close", "volume", "change_rate")
SUMMARY_COLUMNS = ("trade_date", "market_type", "total_stocks", "avg_per", "avg_pbr", "avg_roe",
                   "total_volume", "total_market_cap", "updated_at")
LOG_COLUMNS = ("id", "check_name", "table_name", "check_type", "status", "expected_value",
               "actual_value", "details", "checked_at")


def check_limit(limit: int, low: int, high: int) -> int:
    """Reject a limit outside ``low..high`` with ``ValueError``."""
    if isinstance(limit, bool) or not isinstance(limit, int) or not low <= limit <= high:
        raise ValueError(f"limit must be an integer in {low}..{high}, got {limit!r}")
    return limit


def where_equals(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Exact, case-sensitive equality; ``None`` or an empty string means no filter."""
    if value is None or value == "":
        return df
    return df.filter(F.col(column) == F.lit(value))


def where_dates(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Optional inclusive bounds on a date column."""
    if start is not None:
        df = df.filter(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(column) <= F.lit(end))
    return df


def _as_double(df: DataFrame, columns: tuple[str, ...], decimals: tuple[str, ...]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in decimals else F.col(c) for c in columns])


def list_stocks(dim: DataFrame, market_type: str | None = None, limit: int = 50) -> DataFrame:
    """Largest stocks by market cap (NULL caps last, ties by code), optionally for one market."""
    check_limit(limit, 1, 500)
    rows = where_equals(dim, "market_type", market_type)
    top = rows.orderBy(F.desc_nulls_last("market_cap"), F.asc("stock_code")).limit(limit)
    return _as_double(top, STOCK_COLUMNS, ("roe", "per", "pbr"))


def get_stock(dim: DataFrame, stock_code: str) -> DataFrame:
    """The dimension row of one code, compared exactly; an unknown code gives no row."""
    rows = dim.filter(F.col("stock_code") == F.lit(stock_code)).limit(1)
    return _as_double(rows, STOCK_COLUMNS, ("roe", "per", "pbr"))


def stock_prices(fact: DataFrame, stock_code: str, start_date: dt.date | None = None,
                 end_date: dt.date | None = None, limit: int = 30) -> DataFrame:
    """One stock's newest bars within optional inclusive bounds, newest first."""
    check_limit(limit, 1, 365)
    rows = where_dates(fact.filter(F.col("stock_code") == F.lit(stock_code)), "trade_date",
                       start_date, end_date)
    top = rows.orderBy(F.desc("trade_date")).limit(limit)
    return _as_double(top, PRICE_COLUMNS, ("change_rate",))


def market_summaries(summary: DataFrame, market_type: str | None = None, limit: int = 10) -> DataFrame:
    """Newest summary rows, optionally for one market; the limit counts rows."""
    check_limit(limit, 1, 100)
    rows = where_equals(summary, "market_type", market_type)
    top = rows.orderBy(F.desc("trade_date"), F.asc("market_type")).limit(limit)
    return _as_double(top, SUMMARY_COLUMNS, ("avg_per", "avg_pbr", "avg_roe"))


def quality_logs(log: DataFrame, status: str | None = None, limit: int = 20) -> DataFrame:
    """Newest audit entries (NULL times last, ties by greater id), optionally of one status."""
    check_limit(limit, 1, 100)
    rows = where_equals(log, "status", status)
    return rows.orderBy(F.desc_nulls_last("checked_at"), F.desc("id")).limit(limit).select(*LOG_COLUMNS)
