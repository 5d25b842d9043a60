"""Landed tables and the ledger of what each run and micro-batch brought.

A landed table grows by landings. A landing is what one run collected, one past day of a catch-up, or one day or
batch of a stream; it has a name and a folder of its own (partition ``landing``). The ledger notes its rows and ids,
how many input rows were dropped, and what the quality checks need to know. A run that is started again therefore lands nothing twice: a landing in the ledger is
skipped, or written anew in place where more of its input has arrived.

The rows are written before their ledger entry. If a run stops in between, the next try finds no entry, gives out the
same ids and replaces the same folder. One job at a time may land into a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.functions.columns import stamp
from marketlake.session import shared_dir
from marketlake.sources.schemas import LANDING_LEDGER, REJECTS
from marketlake.sources.tables import conform, next_id, table_exists

LANDING = "landing"


def with_landing(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(LANDING, StringType())])


def read_landings(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a landed table with the name of their landing."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], with_landing(schema))
    rows = spark.read.schema(with_landing(schema)).parquet(path).select(*schema.fieldNames(), LANDING)
    return rows.where("id IS NOT NULL")  # a landing that lost all rows holds one blank row


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The current entry of every landing: where one was written anew, its latest."""
    path = f"{root}/landing_ledger"
    if not table_exists(spark, path):
        return spark.createDataFrame([], LANDING_LEDGER)
    entries = spark.read.schema(LANDING_LEDGER).parquet(path)
    values = [c for c in LANDING_LEDGER.fieldNames() if c not in ("table_name", LANDING)]
    return (entries.groupBy("table_name", LANDING).agg(F.max_by(F.struct(*values), "entry").alias("e"))
            .select("table_name", LANDING, "e.*").select(*LANDING_LEDGER.fieldNames()))


def check_state(rows: DataFrame, schema: StructType) -> list[Column]:
    """What the quality checks need to know of ``rows``; states of several landings can be added up."""
    nulls = F.create_map(*[x for c in schema.fieldNames() for x in (F.lit(c), F.count_if(F.col(c).isNull()))])
    return [F.count("*").alias("landed"), nulls.alias("nulls"), F.max("ingested_at").alias("newest")]


def append_entries(entries: DataFrame, root: str, name: str, number: int, now: dt.datetime) -> DataFrame:
    entries = conform(entries.withColumns({"table_name": F.lit(name), "entry": F.lit(number), "landed_at": stamp(now)}),
                      LANDING_LEDGER).checkpoint()
    entries.coalesce(1).write.mode("append").parquet(f"{root}/landing_ledger")  # one row a landing
    return entries


def note_history(history: DataFrame, root: str, name: str, now: dt.datetime) -> None:
    """Enter rows that landed before the ledger began, once, as the landing ``history``."""
    known = read_ledger(history.sparkSession, root).where((F.col("table_name") == name) & (F.col(LANDING) == "history"))
    if known.isEmpty():
        schema = history.schema
        state = history.agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), *check_state(history, schema))
        append_entries(state.withColumns({LANDING: F.lit("history"), "dropped": F.lit(0)}), root, name, 0, now)


def _replace_partitions(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LANDING).parquet(path))


def land(rows: DataFrame, root: str, name: str, schema: StructType, now: dt.datetime, order: list[str],
         dropped: DataFrame | None = None, defaults: dict[str, Column] | None = None, replace: bool = False,
         taken_ids: tuple[str, ...] = ()) -> DataFrame:
    """Land ``rows`` in table ``name`` under ``root`` and return the new ledger entries.

    ``rows`` names each row's landing in the column ``landing``, so one job can land many. New ids follow the landing's
    name and then ``order``, and are larger than all ids landed before and those in the tables at ``taken_ids``.
    ``dropped`` (landing, item, detail, reason) is what the run could not use; it is kept beside the table. Landings
    that the ledger knows are skipped, or with ``replace`` written anew. A missing ``ingested_at`` becomes ``now``.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    ledger = read_ledger(spark, root).where(F.col("table_name") == name)
    number, last = ledger.agg(F.max("entry"), F.max("last_id")).first()
    if not replace:
        rows = rows.join(ledger.select(LANDING), LANDING, "left_anti")
        dropped = None if dropped is None else dropped.join(ledger.select(LANDING), LANDING, "left_anti")
    first = next_id(spark, *taken_ids) if last is None else max(last + 1, 0)

    ordered = rows.orderBy(LANDING, *order).withColumn("id", F.monotonically_increasing_id() + first)
    batch = conform(ordered, with_landing(schema), {"ingested_at": stamp(now), **(defaults or {})})
    if replace and dropped is not None:
        batch = batch.union(conform(dropped.select(LANDING).distinct(), batch.schema))
    _replace_partitions(batch, f"{root}/{name}")
    landed = read_landings(spark, f"{root}/{name}", schema).where(F.col("id") >= first)
    entries = landed.groupBy(LANDING).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                                          *check_state(landed, schema))
    if dropped is not None:
        rejects = conform(dropped, with_landing(REJECTS)).checkpoint()
        _replace_partitions(rejects, f"{root}/{name}_rejects")
        entries = entries.join(rejects.groupBy(LANDING).agg(F.count("*").alias("dropped")), LANDING, "full")
    counts = {c: F.coalesce(c, F.lit(0)) if c in entries.columns else F.lit(0) for c in ("landed", "dropped")}
    return append_entries(entries.withColumns(counts), root, name, (number or 0) + 1, now)
