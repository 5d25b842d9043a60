"""Reading and writing the layer tables.

Three write modes cover every job:

* ``append_raw``       – landed tables only grow; every batch is appended as it is.
* ``replace_snapshot`` – current-state tables (dimension, sector snapshot) are replaced whole,
                         but an empty input never wipes the table.
* ``replace_dates``    – date-keyed marts are partitioned by month; every incoming date is
                         replaced whole through dynamic partition overwrite, other dates stay.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.functions.columns import stamp
from marketlake.session import shared_dir
from marketlake.sources.schemas import TABLES

# Partition column of the date-keyed tables: the month of the trade date, 'YYYY-MM'.
MONTH_COLUMN = "trade_month"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``: a ``.parquet`` file or folder, else a folder."""
    direct = f"{base_dir.rstrip('/')}/{name}.parquet"
    if not table_exists(SparkSession.active(), direct):
        return f"{base_dir.rstrip('/')}/{name}"
    return direct


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Scan a stored table with its declared schema (no inference)."""
    schema = schema or TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    if schema is not None:
        df = df.select(*[F.col(f"`{f.name}`") for f in schema.fields])
    return df


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, which may be any storage that Spark reads, and the path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def next_id(spark: SparkSession, *paths: str) -> int:
    """One more than the largest ``id`` in the tables at ``paths`` that exist, else 0."""
    found = [spark.read.schema("id LONG").parquet(p).agg(F.max("id")).first()[0]
             for p in paths if table_exists(spark, p)]
    return max((x for x in found if x is not None), default=-1) + 1


def conform(df: DataFrame, schema: StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: missing columns become their default or NULL, types cast."""
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(f"`{field.name}`")
            if field.name in defaults:
                value = F.coalesce(value, defaults[field.name])
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def append_raw(df: DataFrame, path: str, schema: StructType, ingested_at: dt.datetime,
               defaults: dict[str, Column] | None = None, first_id: int | None = None) -> int:
    """Append one batch to a landed table, duplicates included, and return the rows landed.

    When the batch has no ``id``, new ones are counted from ``first_id``, by default one more than the
    table's largest, so that no two landed rows share an id.
    A missing ``ingested_at`` takes the batch clock value.
    """
    fill = {"ingested_at": stamp(ingested_at), **(defaults or {})}
    if "id" in schema.fieldNames() and "id" not in df.columns:
        start = next_id(df.sparkSession, path) if first_id is None else first_id
        df = df.withColumn("id", F.monotonically_increasing_id() + start)
    batch = conform(df, schema, fill)
    observed = Observation(f"append-{uuid.uuid4().hex[:8]}")
    batch = batch.observe(observed, F.count(F.lit(1)).alias("rows"))
    batch.write.mode("append").parquet(path)
    return int(observed.get.get("rows", 0))


def replace_snapshot(df: DataFrame, path: str, schema: StructType) -> bool:
    """Replace a whole table with ``df``; an empty ``df`` leaves the table untouched.

    Returns whether the table was replaced. Each snapshot is a new folder under ``path``, and readers
    take the newest complete one: a write that fails leaves the previous snapshot in place.
    """
    if df.isEmpty():
        return False
    conform(df, schema).write.parquet(f"{path}/v{_next_version(df.sparkSession, path):09d}")
    return True


def _next_version(spark: SparkSession, path: str) -> int:
    """One more than the newest snapshot under ``path``, complete or not."""
    fs, hpath = _file_system(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return max((int(n[1:10]) for n in names if n.startswith("v")), default=0) + 1


def snapshot_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete snapshot under ``path``, if there is any."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        return None
    done = [f"{path}/{name}" for name in sorted(f.getPath().getName() for f in fs.listStatus(hpath))
            if name.startswith("v") and table_exists(spark, f"{path}/{name}/_SUCCESS")]
    return done[-1] if done else None


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete snapshot, or an empty frame when there is none."""
    newest = snapshot_path(spark, path)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(newest).select(*schema.fieldNames())


def _bucket_table(spark: SparkSession, folder: str, schema: StructType, key: str, order: list[str]) -> str:
    """Name in the session's catalog of the bucketed table in ``folder``, whose name ends in its number of buckets."""
    name = f"bucketed_{zlib.crc32(folder.encode()):08x}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({key}) "
              f"SORTED BY ({', '.join(order)}) INTO {int(folder.rsplit('-', 1)[1])} BUCKETS LOCATION '{folder}'")
    return name


def replace_bucketed(df: DataFrame, path: str, schema: StructType, key: str, order: list[str], buckets: int) -> None:
    """Replace a whole table with ``df``, its rows bucketed by ``key`` and sorted by ``order`` within each bucket.

    Aggregations and windows over ``key`` then need no shuffle. Like other snapshots, each is a new folder.
    """
    spark = df.sparkSession
    name = _bucket_table(spark, f"{path}/v{_next_version(spark, path):09d}-{buckets}", schema, key, order)
    conform(df, schema).repartition(buckets, key).write.insertInto(name)


def read_bucketed(spark: SparkSession, path: str, schema: StructType, key: str, order: list[str]) -> DataFrame | None:
    """The table that ``replace_bucketed`` wrote last, if any."""
    newest = snapshot_path(spark, path)
    return None if newest is None else spark.table(_bucket_table(spark, newest, schema, key, order))


def replace_dates(df: DataFrame, path: str, schema: StructType, date_col: str = "trade_date",
                  touched: DataFrame | None = None) -> bool:
    """Replace every ``date_col`` value that occurs in ``df``, or in ``touched`` if given; others stay.

    This is not a merge by key: every stored row of a replaced date goes, also when ``df`` has no new
    row for it. Files are partitioned by month (a deduplicated daily table holds one row per key and
    day, so daily folders would be many small files); a touched month is rewritten with its other
    dates' rows kept, via dynamic partition overwrite. Months without replaced dates are never read
    or written, and a large month is written by several tasks.
    """
    spark = df.sparkSession
    shared_dir(spark)
    month = F.date_format(date_col, "yyyy-MM")
    incoming = conform(df, schema).withColumn(MONTH_COLUMN, month)
    if table_exists(spark, path):
        incoming = incoming.checkpoint()
        dates = (incoming if touched is None else touched).select(date_col).distinct()
        # As many months as the calendar has, whatever the number of rows.
        months = [r[0] for r in dates.where(F.col(date_col).isNotNull()).select(month).distinct().collect()]
        stored_schema = StructType([*schema.fields, StructField(MONTH_COLUMN, StringType())])
        kept = (spark.read.schema(stored_schema).parquet(path).where(F.col(MONTH_COLUMN).isin(months))
                .join(dates, date_col, "left_anti").select(*incoming.columns).checkpoint())
        incoming = kept.unionByName(incoming)
        if touched is not None:
            # A month that loses all rows is overwritten with one row without a date; readers skip it.
            left = {r[0] for r in incoming.select(MONTH_COLUMN).distinct().collect()}
            blank = [(*[None] * len(schema), m) for m in months if m not in left]
            incoming = incoming.unionByName(spark.createDataFrame(blank, incoming.schema)) if blank else incoming
    # Each stock's rows lie together, so a lookup by code reads only the row groups whose range or filter holds it.
    sort_cols = [c for c in ("stock_code", date_col, "market_type") if c in incoming.columns]
    (incoming.hint("rebalance", F.col(MONTH_COLUMN)).sortWithinPartitions(MONTH_COLUMN, *sort_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("parquet.bloom.filter.enabled#stock_code", str("stock_code" in incoming.columns).lower())
        .option("parquet.bloom.filter.expected.ndv#stock_code", "20000")
        .partitionBy(MONTH_COLUMN)
        .parquet(path))
    return True


def read_dated(spark: SparkSession, path: str, schema: StructType,
               date_col: str = "trade_date") -> DataFrame:
    """Read a table written by ``replace_dates``, columns in schema order."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored_schema = StructType([*schema.fields, StructField(MONTH_COLUMN, StringType())])
    return (spark.read.schema(stored_schema).parquet(path)
            .where(F.col(date_col).isNotNull() | F.col(MONTH_COLUMN).isNull()).select(*schema.fieldNames()))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None) -> None:
    """Write to a relational table; overwrite truncates so the declared column types stay."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
