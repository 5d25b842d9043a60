"""Explicit schemas for every stored table, so nothing is inferred at read time.

Landed (raw) tables keep their columns as they arrive; mart tables follow their declared types.
Required ("NOT NULL") columns are listed separately because Parquet does not enforce them;
``operators.quality.contract_violations`` checks them.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DataType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, MapType, StringType, StructField, StructType, TimestampNTZType)

_SIMPLE: dict[str, DataType] = {
    "STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(),
    "DATE": DateType(), "TIMESTAMP_NTZ": TimestampNTZType(), "BOOLEAN": BooleanType(),
    "ARRAY<STRING>": ArrayType(StringType()),
}


def _schema(columns: str) -> StructType:
    """A flat schema from 'name TYPE, ...' text; built without a running session."""
    fields = []
    for part in columns.replace("DECIMAL(10,2)", "DECIMAL_10_2").replace("DECIMAL(10,4)", "DECIMAL_10_4").split(","):
        name, kind = part.split()
        if kind.startswith("DECIMAL_"):
            _, p, s = kind.split("_")
            dtype: DataType = DecimalType(int(p), int(s))
        else:
            dtype = _SIMPLE[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)

# Landed listing crawls: numbers are kept as scraped text.
LISTING_SNAPSHOTS = _schema(
    "id BIGINT, rank_no INT, stock_name STRING, current_price STRING, price_change STRING, "
    "change_rate STRING, volume STRING, market_cap STRING, sales STRING, sales_growth STRING, "
    "operating_profit STRING, roe STRING, per STRING, pbr STRING, stock_code STRING, "
    "market_type STRING, ingested_at TIMESTAMP_NTZ"
)

# Landed price fetches: one row per fetch of a daily bar.
PRICE_FETCHES = _schema(
    "id BIGINT, stock_code STRING, trade_date DATE, open BIGINT, high BIGINT, low BIGINT, "
    "close BIGINT, volume BIGINT, source STRING, ingested_at TIMESTAMP_NTZ"
)

# Current sector membership snapshot.
SECTOR_MEMBERSHIPS = _schema(
    "id BIGINT, sector_name STRING, stock_code STRING, stock_name STRING, market_type STRING, "
    "ingested_at TIMESTAMP_NTZ"
)

# The three columns a freshly extracted sector snapshot carries.
SECTOR_SNAPSHOT = _schema("sector_name STRING, stock_code STRING, stock_name STRING")

# Fetched HTML pages.
MARKET_PAGES = _schema(
    "page_id BIGINT, page_kind STRING, market_code STRING, sector_id STRING, page_no INT, "
    "fetched_at TIMESTAMP_NTZ, html STRING"
)

# Vendor bar downloads in flat form.
DOWNLOADED_BARS = _schema(
    "ticker STRING, ts STRING, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume DOUBLE, "
    "fetched_at TIMESTAMP_NTZ"
)

# Audit log of quality checks.
CHECK_LOG = _schema(
    "id BIGINT, check_name STRING, table_name STRING, check_type STRING, status STRING, "
    "expected_value STRING, actual_value STRING, details STRING, checked_at TIMESTAMP_NTZ"
)

# One check result before it is given an id.
CHECK_RESULT = _schema(
    "check_name STRING, table_name STRING, check_type STRING, status STRING, "
    "expected_value STRING, actual_value STRING, details STRING, checked_at TIMESTAMP_NTZ"
)

# Fallback download universe.
DEFAULT_UNIVERSE = _schema("stock_code STRING, market_type STRING")

# Current-state stock dimension.
DIM_STOCK = _schema(
    "stock_code STRING, stock_name STRING, market_type STRING, sector STRING, roe DECIMAL(10,2), "
    "per DECIMAL(10,2), pbr DECIMAL(10,2), market_cap BIGINT, updated_at TIMESTAMP_NTZ"
)

# Daily price fact.
FACT_DAILY_PRICE = _schema(
    "stock_code STRING, trade_date DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, "
    "volume BIGINT, change_rate DECIMAL(10,4)"
)

# Per-day, per-market summary.
MARKET_SUMMARY = _schema(
    "trade_date DATE, market_type STRING, total_stocks INT, avg_per DECIMAL(10,2), "
    "avg_pbr DECIMAL(10,2), avg_roe DECIMAL(10,2), total_volume BIGINT, total_market_cap BIGINT, "
    "updated_at TIMESTAMP_NTZ"
)

# The stored summary: its rows with the sums and counts that they are made of.
SUMMARY_STATE = StructType([
    *MARKET_SUMMARY.fields, *[StructField(f"{c}_sum", DecimalType(28, 2)) for c in ("per", "pbr", "roe")],
    *_schema("per_n BIGINT, pbr_n BIGINT, roe_n BIGINT, volume_n BIGINT, cap_n BIGINT, batch STRING").fields])

# Per-day, per-market activity, from which any longer period can be answered.
DAILY_ACTIVITY = StructType([*_schema("trade_date DATE, market_type STRING, volume BIGINT").fields,
                             StructField("stocks", BinaryType())])

# Per-day, per-sector summary.
SECTOR_SUMMARY = _schema(
    "trade_date DATE, sector STRING, total_stocks INT, avg_per DECIMAL(10,2), avg_pbr DECIMAL(10,2), "
    "avg_roe DECIMAL(10,2), total_volume BIGINT, total_market_cap BIGINT"
)

# The stock dimension through time.
DIM_HISTORY = _schema(
    "stock_code STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, stock_name STRING, market_type STRING, "
    "sector STRING, roe DECIMAL(10,2), per DECIMAL(10,2), pbr DECIMAL(10,2), market_cap BIGINT"
)

# Daily bars with the value rules that they break.
JUDGED_BARS = _schema(
    "stock_code STRING, trade_date DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, "
    "reasons ARRAY<STRING>"
)

# Newest version of each stock-day bar with its lineage.
LATEST_BARS = _schema(
    "stock_code STRING, trade_date DATE, id BIGINT, ingested_at TIMESTAMP_NTZ, open BIGINT, "
    "high BIGINT, low BIGINT, close BIGINT, volume BIGINT, source STRING, versions INT"
)

# What each landing brought into a landed table.
LANDING_LEDGER = StructType([
    *_schema("table_name STRING, landing STRING, entry BIGINT, first_id BIGINT, last_id BIGINT, landed BIGINT, "
             "dropped BIGINT, newest TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ").fields,
    StructField("nulls", MapType(StringType(), LongType()))])

# Input rows that a landing could not use.
REJECTS = _schema("item STRING, detail STRING, reason STRING")

# The stored price fact: its rows with the landed version that each came from.
FACT_STATE = _schema(
    "stock_code STRING, trade_date DATE, open BIGINT, high BIGINT, low BIGINT, close BIGINT, volume BIGINT, "
    "change_rate DECIMAL(10,4), ingested_at TIMESTAMP_NTZ, id BIGINT"
)

# Schemas of the tables read by name from a table folder.
TABLES: dict[str, StructType] = {
    "listing_snapshots": LISTING_SNAPSHOTS,
    "price_fetches": PRICE_FETCHES,
    "sector_memberships": SECTOR_MEMBERSHIPS,
    "sector_crawls": SECTOR_MEMBERSHIPS,
    "market_pages": MARKET_PAGES,
    "downloaded_bars": DOWNLOADED_BARS,
    "check_log": CHECK_LOG,
    "default_universe": DEFAULT_UNIVERSE,
    "dim_stock": DIM_STOCK,
    "fact_daily_price": FACT_DAILY_PRICE,
    "market_summary": MARKET_SUMMARY,
    "latest_bars": LATEST_BARS,
    "sector_snapshot": SECTOR_SNAPSHOT,
}

# Declared text lengths and required columns of the stock dimension.
DIM_STOCK_REQUIRED = ("stock_code", "stock_name")
DIM_STOCK_MAX_LENGTHS = {"stock_code": 10, "stock_name": 100, "market_type": 10, "sector": 100}

# The values of a daily bar.
BAR_VALUES = ("open", "high", "low", "close", "volume")
