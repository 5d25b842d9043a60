"""Shards of near-equal bytes through fixed virtual slots.

Records hash into thousands of slots; bytes are summed per slot, and a small versioned map says
which shard holds each slot. Growing or rebalancing edits the map, so only the moved slots' records
change shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import number_rows, read, stored
from marketlake.session import new_work_dir
from marketlake.sources.tables import table_exists

MAP_SCHEMA = "version INT, slot INT, part INT, parts INT, shard INT, bytes LONG"


def edit_map(slots: list[tuple[int, int, int, int]], n_shards: int,
             previous: dict[tuple[int, int], int] | None = None,
             tolerance: float = 0.01) -> dict[tuple[int, int], int]:
    """Shard of every (slot, part), given rows (slot, part, parts, bytes).

    Slots keep the shard that ``previous`` gives them. New ones, heaviest first, go to the lightest
    shard; then single slots move from the fullest shard to the lightest while that narrows a gap
    wider than ``tolerance`` of the mean.
    """
    size = {(s, p): b for s, p, _, b in slots}
    shard = {k: v for k, v in (previous or {}).items() if k in size and v < n_shards}
    load = [0] * n_shards
    for key, at in shard.items():
        load[at] += size[key]
    heap = [(x, i) for i, x in enumerate(load)]
    heapq.heapify(heap)
    for key in sorted(size.keys() - shard.keys(), key=lambda k: (-size[k], k)):
        x, i = heapq.heappop(heap)
        shard[key] = i
        load[i] = x + size[key]
        heapq.heappush(heap, (load[i], i))
    held: list[set] = [set() for _ in range(n_shards)]
    for key, at in shard.items():
        held[at].add(key)
    for _ in range(len(size)):
        top, low = max(range(n_shards), key=load.__getitem__), min(range(n_shards), key=load.__getitem__)
        gap = load[top] - load[low]
        movable = [k for k in held[top] if 0 < size[k] < gap]
        if gap <= tolerance * sum(load) / n_shards or not movable:
            break
        key = min(movable, key=lambda k: (abs(size[k] - gap / 2), k))
        held[top].remove(key)
        held[low].add(key)
        shard[key] = low
        load[top] -= size[key]
        load[low] += size[key]
    return shard


def shard_records(docs: DataFrame, n_shards: int = 16, n_slots: int = 4096,
                  map_folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Put every row of ``docs`` (doc_id, text, ...) into a shard; return rows and the slot map.

    A row weighs its text's UTF-8 bytes plus 1, so null and empty texts weigh 1. Equal texts share a
    slot and so a shard, unless their slot outweighs half a mean shard: such a slot is cut
    into parts by doc_id. Only slot totals (at most ``n_slots`` and a few parts) reach the driver.
    The map is appended to ``map_folder`` as its next version and starts from the last one there, if any;
    by default the folder is new. Rows with null ids or repeated rows are placed like any other.
    An empty table gives empty results.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(n_slots)).cast("int").alias("virtual")), "shard-rows")
    totals = rows.groupBy("virtual").agg(F.sum("size").alias("bytes")).collect()
    half = sum(r.bytes for r in totals) / (2 * n_shards)
    cut = {r.virtual: int(8 * r.bytes / half) for r in totals if r.bytes > half}
    cuts = spark.createDataFrame(list(cut.items()), "virtual INT, parts INT")
    rows = (rows.join(F.broadcast(cuts), "virtual", "left")  # at most two slots for each shard
            .withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.col("parts")).cast("int")))
    slots = [tuple(r) for r in rows.groupBy("virtual", "part", "parts").agg(F.sum("size")).collect()]

    folder = map_folder or new_work_dir(spark, "slot-map")
    version, previous = 0, {}
    if map_folder is not None and table_exists(spark, folder):
        old = spark.read.schema(MAP_SCHEMA).parquet(folder)
        version = old.agg(F.max("version")).first()[0] or 0
        previous = {(r.slot, r.part): r.shard for r in old.where(F.col("version") == version).collect()}
    shard = edit_map(slots, n_shards, previous)
    slot_map = spark.createDataFrame([(version + 1, s, p, n, shard[s, p], b) for s, p, n, b in slots],
                                     MAP_SCHEMA)
    slot_map.write.mode("append").parquet(folder)
    slot_map = spark.read.schema(MAP_SCHEMA).parquet(folder).where(F.col("version") == version + 1)
    placed = rows.join(F.broadcast(slot_map.select(F.col("slot").alias("virtual"), "part", "shard")),
                       ["virtual", "part"])
    return placed.select("doc_id", "size", "text_crc32", "virtual", "part", "shard"), slot_map


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, each row with its place in its shard."""
    placed, _ = shard_records(read(spark, base, "documents"), 16)
    placed = number_rows(stored(placed, "sharded"), "shard", ["doc_id", "text_crc32"], "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual", "part")
