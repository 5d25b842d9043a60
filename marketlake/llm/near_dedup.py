"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A signature keeps both the smallest and the largest value of every permutation, so it needs half the
permutations of plain MinHash. Sets that agree in a band of the signature are candidates. Groups are
found without listing all pairs: each band's bucket first links its members to one centre; members
still in different groups afterwards are compared where they share a rare shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.hashing import mix, shingle_sets, slices
from marketlake.llm.tables import connected, read, stored

SIGNATURES = "doc_id LONG, text_key LONG, n_shingles LONG, set_key LONG, bands ARRAY<LONG>"


def signatures(docs: DataFrame, width: int, permutations: int, rows: int) -> DataFrame:
    """Per document: shingle count, a key of the shingle set, and hashed signature bands."""
    rng = np.random.default_rng(7)
    masks = rng.integers(0, 1 << 63, permutations, dtype=np.uint64)
    factors = rng.integers(0, 1 << 63, permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for s, e in slices(texts):
                sets, bounds = shingle_sets(texts[s:e], width)
                n = np.diff(bounds)
                some = np.flatnonzero(n)
                keys = np.zeros(e - s, np.uint64)
                bands: list = [None] * (e - s)
                if len(some):
                    at = bounds[some]
                    keys[some] = mix(np.add.reduceat(mix(sets ^ np.uint64(0x5DEECE66D)), at) + n[some].astype(np.uint64))
                    sig = np.empty((len(some), 2 * permutations), np.uint64)
                    for k in range(permutations):
                        seen = (sets ^ masks[k]) * factors[k]
                        sig[:, k] = np.minimum.reduceat(seen, at)
                        sig[:, permutations + k] = np.maximum.reduceat(seen, at)
                    cut = sig.reshape(len(some), -1, rows)
                    hashed = np.zeros(cut.shape[:2], np.uint64)
                    for k in range(rows):
                        hashed = mix(hashed + cut[:, :, k])
                    for i, band in zip(some, hashed.view(np.int64)):
                        bands[i] = band
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[s:e].astype("Int64").array,
                                    "text_key": batch["text_key"].iloc[s:e].array, "n_shingles": n,
                                    "set_key": keys.view(np.int64), "bands": bands})

    rows_in = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return rows_in.mapInPandas(sign, SIGNATURES)


def confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of set keys with the size of their full sets' intersection, and whether it is
    ``percent`` or more of the union."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: tuple = (None, None)
        for batch in batches:
            for s, e in slices((batch["text"] + batch["text_b"]).tolist()):
                part = batch.iloc[s:e]
                sets, bounds = shingle_sets(part["text"].tolist(), width)
                shared, linked = [], []
                for i, (b, text_b) in enumerate(zip(part["b"], part["text_b"])):
                    if last[0] != b:
                        last = (b, shingle_sets([text_b], width)[0])
                    one, two = sets[bounds[i]:bounds[i + 1]], last[1]
                    at = np.minimum(np.searchsorted(two, one), len(two) - 1)
                    both = int((two[at] == one).sum())
                    shared.append(both)
                    linked.append(100 * both >= percent * (len(one) + len(two) - both))
                yield part[["a", "b"]].assign(shared=shared, linked=linked)

    sided = (pairs.join(texts.select(F.col("set_key").alias("a"), "text"), "a")
             .join(texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b")), "b"))
    return sided.select("a", "b", "text", "text_b").mapInPandas(check, "a LONG, b LONG, shared LONG, linked BOOLEAN")


def rare_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest shingles of each set: rows (set_key, shingle, n, common, rank).

    Two sets that overlap by ``percent`` share one of the n - ceil(n * percent / 100) + 1 shingles
    that are rarest in each. Of those, only shingles found in several sets are returned. ``common``
    counts all of a set's shingles that another set has as well.
    """
    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["set_key"].to_numpy()
            for s, e in slices(texts):
                sets, bounds = shingle_sets(texts[s:e], width)
                yield pd.DataFrame({"set_key": np.repeat(keys[s:e], np.diff(bounds)), "shingle": sets.view(np.int64)})

    rows = stored(texts.select("set_key", "text").mapInPandas(shingles, "set_key LONG, shingle LONG"), "shingles")
    found = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("found")), "shingle")
    own = Window.partitionBy("set_key")
    ranked = found.select(
        "set_key", "shingle", "found", F.count("*").over(own).alias("n"),
        F.count_if(F.col("found") > 1).over(own).alias("common"),
        F.row_number().over(own.orderBy("found", "shingle")).alias("rank"))
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return ranked.where((F.col("rank") <= prefix) & (F.col("found") > 1)
                        & (F.col("common") * 100 >= F.col("n") * percent)).drop("found")


def grouped(docs: DataFrame, width: int, percent: int, permutations: int = 32, rows: int = 4) -> tuple[DataFrame, DataFrame]:
    """Signatures of all rows of ``docs``, and the group of each shingle set as rows (set_key, root).

    With 32 permutations in bands of 4 a pair at 85 percent escapes all bands with probability 1e-5.
    """
    signed = stored(signatures(docs, width, permutations, rows), "signatures")
    sets = (signed.where("n_shingles > 0").groupBy("set_key").agg(
                F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key", "n_shingles", "bands")).alias("s"))
            .select("set_key", "s.doc_id", "s.text_key", "s.n_shingles", "s.bands"))
    banded = sets.select("set_key", "n_shingles", F.posexplode("bands").alias("band", "value")).select(
        "set_key", "n_shingles", F.xxhash64("band", "value").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(shared, "bucket"), "buckets")

    # The member that shares buckets with most others is a bucket's centre: most links lead to it.
    degree = members.groupBy("set_key").agg(F.sum("size").alias("degree"))
    members = stored(members.join(degree, "set_key"), "members")
    centre = members.groupBy("bucket").agg(
        F.max(F.struct("degree", "set_key", "n_shingles")).alias("c")).select(
        "bucket", F.col("c.set_key").alias("b"), F.col("c.n_shingles").alias("n_b"))
    alike = F.least("n_shingles", "n_b") * 100 >= F.greatest("n_shingles", "n_b") * percent
    spokes = stored(members.join(centre, "bucket").where((F.col("set_key") != F.col("b")) & alike)
                    .select(F.col("set_key").alias("a"), "b").distinct(), "spokes")
    wanted = sets.join(degree, "set_key", "left_semi").select("set_key", "text_key", "doc_id")
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
                   .join(wanted.withColumnRenamed("doc_id", "_id"),
                         ["text_key"]).where(F.col("doc_id").eqNullSafe(F.col("_id")))
                   .groupBy("set_key").agg(F.first("text").alias("text")), "candidate-texts")
    compared = stored(confirm(spokes, texts, width, percent), "spoke-links")
    links = compared.where("linked").select("a", "b")
    groups = connected(links, "spoke-groups")

    # Members of one bucket that are still apart are joined on their rare shingles. For each shingle,
    # the group with most members meets only the others, never itself. Two sets compared with the same
    # centre share at most the smaller part that either has of it, and of what lies outside it.
    weight = members.select("set_key", "degree", "n_shingles").distinct()
    centres = (compared.join(weight.withColumnRenamed("set_key", "b"), "b")
               .select(F.col("a").alias("set_key"), "degree", F.col("b").alias("centre"), "shared")
               .union(weight.select("set_key", "degree", "set_key", "n_shingles"))
               .groupBy("set_key").agg(F.max(F.struct("degree", "centre", "shared")).alias("c"))
               .select("set_key", "c.centre", F.col("c.shared").alias("core")))
    member = members.select("bucket", "set_key").join(
        groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key"))
    apart = member.groupBy("bucket").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r < s")
    member = stored(member.join(apart.select("bucket"), "bucket").select("set_key", "root").distinct()
                    .join(centres, "set_key"), "apart")
    around = member.select("set_key").union(member.select("centre")).distinct()
    rare = stored(rare_shingles(texts.join(around, "set_key", "left_semi"), width, percent)
                  .join(member, "set_key"), "rare-shingles")
    largest = (rare.groupBy("shingle", "root").count().groupBy("shingle")
               .agg(F.max(F.struct("count", "root")).alias("m"), F.count("*").alias("roots"))
               .where("roots > 1").select("shingle", F.col("m.root").alias("largest")))
    x = rare.join(largest, "shingle").where("root <> largest").alias("x")
    y = rare.alias("y")
    most = F.when(F.col("x.centre") == F.col("y.centre"), F.least("x.core", "y.core") + F.least(
        F.col("x.common") - F.col("x.core"), F.col("y.common") - F.col("y.core"))).otherwise(
        F.least("x.common", "y.common"))
    # From the first rare shingle that two sets share on, both must still hold enough shingles.
    most = F.least(most, F.col("x.n") - F.col("x.rank") + 1, F.col("y.n") - F.col("y.rank") + 1)
    rest = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root"))
                   & (most * 100 >= (F.col("x.n") + F.col("y.n") - most) * percent))
            .select(F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b"))
            .distinct())
    rest = rest.join(spokes, ["a", "b"], "left_anti").join(
        spokes.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti")
    more = stored(confirm(rest, texts, width, percent).where("linked").select("a", "b"), "other-links")
    groups = connected(links.union(more), "groups") if more.count() else groups

    named = sets.select("set_key").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    return signed, named.withColumn("root", F.coalesce("root", "set_key"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of ``width``-word shingles (A-Z lower-cased) overlap by
    ``percent`` or more of their union; ``component_id`` is the smallest doc_id of all that are linked
    directly or through others, and ``kept`` marks that document. Texts that are null or hold no
    word have no shingles and stand alone. Repeated rows share a component; rows without an id get
    the component of their text if it has ids, else none, and are kept only in the latter case.
    """
    signed, named = grouped(docs, width, percent)
    out = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    out = out.join(named, "set_key", "left")
    first = out.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (out.join(first, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by at least 85 percent."""
    return near_duplicates(read(spark, base, "documents"), width=3, percent=85)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates (five-word shingles, 80 percent), all columns unchanged.

    Of each group the row with the smallest id stays, and one without an id only if no other has one. Ids do not
    group anything: different texts with one id all stay. Of rows equal in id and text one stays, also where the text
    has no words and so no near-duplicates.
    """
    signed, named = grouped(docs, 5, 80)
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    rows = (signed.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key"))).groupBy("doc_id", "text_key")
            .agg(F.first("set_key").alias("set_key"), F.count("*").alias("n")).join(named, "set_key", "left"))
    best = rows.where("root IS NOT NULL").groupBy("root").agg(F.min(key).alias("best"))
    kept = stored(rows.join(best, "root", "left").where(F.col("best").isNull() | (F.col("best") == key))
                  .select("doc_id", "text_key", "n"), "kept-documents")

    def among(some: DataFrame) -> DataFrame:
        same = docs["doc_id"].cast("long").eqNullSafe(some["doc_id"]) & F.xxhash64(docs["text"]).eqNullSafe(some["text_key"])
        return docs.join(some, same, "left_semi")

    return among(kept.where("n = 1")).union(among(kept.where("n > 1")).dropDuplicates(["doc_id", "text"]))
