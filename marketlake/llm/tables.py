"""Helpers shared by the corpus operators: table access, stored intermediates, row numbers, groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import new_work_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder) under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps then read stored rows instead of recomputing them, and a lost executor costs
    only the tasks it was running. Shuffle files of the write are dropped as soon as it ends, not
    when the driver next collects garbage, so that they do not pile up on the executors' disks.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, group: str, order: list[str], name: str,
                rows_per_bucket: int = 200_000) -> DataFrame:
    """Add ``name``: gapless positions from 0 within each value of ``group``.

    Every group is cut into hash buckets of about ``rows_per_bucket`` rows, so a group that holds
    most of the rows is still numbered by many tasks; a bucket's first position is the number of
    rows in the buckets before it. ``df`` should be stored: it is read more than once.
    """
    buckets = max(1, -(-df.count() // rows_per_bucket))
    cut = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (cut.groupBy(group, "_bucket").count()
             .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (cut.withColumn("_place", F.row_number().over(within) - 1)
            .join(first, [group, "_bucket"])
            .withColumn(name, (F.col("_first") + F.col("_place")).cast("long"))
            .drop("_bucket", "_first", "_place"))


def connected(edges: DataFrame, name: str) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b) as rows (node, root).

    ``root`` is the smallest node of the component. Each pass hangs every node's larger
    neighbours, then its smaller ones, on its smallest neighbour, until nothing changes; the
    number of passes grows with the logarithm of the longest path. Neighbour lists are never
    gathered: each pass is an aggregation and a join. Roots themselves have no row of their own.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), name)
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == mark or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        small_least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(small_least, "a")
        links = stored(small.select("a", F.col("m").alias("b"))
                       .union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
                       .where("a <> b").distinct(), name)
