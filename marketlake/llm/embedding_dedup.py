"""Near-duplicate embeddings: all pairs above a cosine, found by a dual traversal of a cover tree.

On unit vectors a cosine is a distance, so the triangle inequality bounds how near the members of two tree
nodes can be. A node is the set of vectors around one centre within one of several halving radii. Pairs of
nodes that are surely apart are dropped, pairs that are surely near are linked as wholes, and only the members
of the other pairs are compared.

The result is exact. Where most vectors lie at about right angles to each other, no bound separates them, and the
comparisons grow with the square of the number of different vectors; the tree saves where they form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import connected, read, stored

SLACK = 1e-6  # above any rounding error of a distance or a single-precision cosine


def units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; their largest part is divided out first, so that no square overflows."""
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (x @ y.T)))


def choose_centres(x: np.ndarray, near: float, share: float = 0.01) -> np.ndarray:
    """Rows of a sample with at least ``share`` of it within ``near``, densest first, all more than ``near`` apart."""
    gaps = distances(x, x)
    crowd = (gaps <= near).sum(1)
    chosen, free = [], crowd >= max(3, share * len(x))
    while free.any():
        chosen.append(int(np.argmax(np.where(free, crowd, 0))))
        free &= gaps[chosen[-1]] > near
    return x[chosen]


def placed(classes: DataFrame, centres: dict[int, np.ndarray], near: float) -> DataFrame:
    """Each vector's node: its length, its nearest centre and the level of the smallest radius that reaches it.

    The innermost radius is half of ``near``, so that its members are all near each other, and each level doubles
    it. Vectors that three levels do not reach belong to the root (centre -1), which has no bound outwards.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                raw = np.stack(part["embedding"].tolist())
                centre, far, level = np.full(len(raw), -1), np.zeros(len(raw)), np.zeros(len(raw), int)
                if len(centres.get(size, [])):
                    gaps = distances(units(raw), centres[size])
                    far = gaps.min(1)
                    inside = far <= 2 * near
                    centre[inside] = gaps.argmin(1)[inside]
                    level[inside] = np.ceil(np.log2(np.maximum(far[inside] / (near / 2), 1.0)))
                yield pd.DataFrame({"class_id": part["class_id"], "copies": part["copies"], "size": size, "centre": centre,
                                    "level": level, "far": far, "vector": [v.tobytes() for v in raw]})

    return classes.select("class_id", "copies", "embedding").mapInPandas(
        place, "class_id LONG, copies LONG, size INT, centre INT, level INT, far DOUBLE, vector BINARY")


def node_pairs(nodes: pd.DataFrame, centres: dict[int, np.ndarray], near: float) -> list[tuple[int, int, bool]]:
    """Pairs of nodes (visitor, home) that may hold near vectors, and whether all of theirs surely are.

    The larger node is the home. There is one node for each centre and level, whatever the number of vectors.
    """
    found = []
    for size, group in nodes.groupby("size"):
        at, root = group["centre"].to_numpy(), group["centre"].to_numpy() < 0
        gap = np.zeros((len(at), len(at)))
        if not root.all():
            gap = np.where(root[:, None] | root | (at[:, None] == at), 0.0, distances(centres[size][at], centres[size][at]))
        # The root's vectors are at least ``low`` from every centre, so it counts as lying around each of them.
        low, high = group["low"].to_numpy(), np.where(root, 2.0, group["high"])
        least = np.maximum(gap - high[:, None] - high, np.maximum(low[:, None] - gap - high, low - gap - high[:, None]))
        most = gap + high[:, None] + high
        rank = group["n"].to_numpy() * len(nodes) + np.arange(len(at))
        for i, j in zip(*np.nonzero((least - SLACK <= near) & (rank[:, None] <= rank))):
            found.append((int(group["node"].iloc[i]), int(group["node"].iloc[j]), bool(most[i, j] + SLACK <= near)))
    return found


# What a vector does in a task: belongs to the block and meets the rest of it, only belongs to it, or visits it.
MEETS, WAITS, VISITS = 0, 1, 2


def compared(rows: DataFrame, min_cosine: float, wide: bool, tile: int = 256) -> DataFrame:
    """Linked vectors of each home block: rows (class_id, links, root), one or more for each linked vector.

    A task receives a block's own vectors first and then its visitors as a stream, so it never holds more than one
    block. ``root`` joins the vectors that the block has linked; pairs themselves are only counted.
    """
    kind = np.float64 if wide else np.float32

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        home = None
        for batch in batches:
            for name, part in batch.groupby(["home", "lane"]):
                if home is None or home.name != name:
                    if home is not None:
                        yield home.result()
                    home = Block(name, min_cosine, tile)
                x = units(np.stack([np.frombuffer(v, kind) for v in part["vector"]]))
                ids, copies, role = (part[c].to_numpy() for c in ("class_id", "copies", "role"))
                own, guest = np.flatnonzero(role != VISITS), np.flatnonzero(role == VISITS)
                if len(own):
                    home.parts.append((x[own], ids[own], copies[own], role[own]))
                for s in range(0, len(guest), tile):
                    some = guest[s:s + tile]
                    yield home.meet(x[some], ids[some], copies[some])
        if home is not None:
            yield home.result()

    return (rows.repartition("home", "lane").sortWithinPartitions("home", "lane", "role")
            .mapInPandas(compare, "class_id LONG, links LONG, root LONG"))


class Block:
    """The vectors of one home block, what they are linked with, and their groups so far."""

    def __init__(self, name: tuple, min_cosine: float, tile: int):
        self.name, self.min_cosine, self.tile, self.parts, self.ready = name, min_cosine, tile, [], False

    def prepare(self) -> None:
        """Once all of the block's own vectors are there, let them meet each other."""
        if self.ready:
            return
        self.x, self.ids, self.copies, role = (np.concatenate(p) for p in zip(*self.parts))
        self.single, self.ready = self.x.astype(np.float32), True
        self.links, self.group = np.zeros(len(self.x), np.int64), np.arange(len(self.x))
        for s in range(0, len(self.x) if role[0] == MEETS else 0, self.tile):
            i, j = self.hits(self.x[s:s + self.tile], s)
            i, j = i[j > i + s] + s, j[j > i + s]
            self.count(self.links, i, self.copies[j])
            self.count(self.links, j, self.copies[i])
            self.join(i, j)

    @staticmethod
    def count(links: np.ndarray, at: np.ndarray, copies: np.ndarray) -> None:
        links += np.bincount(at, copies, len(links)).astype(np.int64)

    def hits(self, x: np.ndarray, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Places (i, j) of near vectors in ``x`` and, from ``start`` on, in the block; close calls in double precision."""
        cosines = x.astype(np.float32) @ self.single[start:].T
        i, j = np.nonzero(cosines >= self.min_cosine - 10 * SLACK)
        close = np.flatnonzero(cosines[i, j] < self.min_cosine + 10 * SLACK)
        j += start
        wrong = close[np.einsum("ij,ij->i", x[i[close]], self.x[j[close]]) < self.min_cosine]
        return np.delete(i, wrong), np.delete(j, wrong)

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        """Merge the groups of vectors ``i`` and ``j`` of the block."""
        while len(i):
            a, b = self.group[i], self.group[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            if len(i):
                pair = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], 1), axis=0)
                self.group[pair[::-1, 0]] = pair[::-1, 1]  # the smallest partner is written last
                while (self.group[self.group] != self.group).any():
                    self.group = self.group[self.group]

    def meet(self, x: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> pd.DataFrame:
        """Compare visitors with the block; returns their links, each with one vector of the block."""
        self.prepare()
        i, j = self.hits(x)
        self.count(self.links, j, copies[i])
        some, first = np.unique(i, return_index=True)
        anchor = np.zeros(len(x), np.int64)
        anchor[some] = j[first]
        self.join(anchor[i], j)
        links = np.zeros(len(x), np.int64)
        self.count(links, i, self.copies[j])
        return pd.DataFrame({"class_id": ids[some], "links": links[some], "root": self.ids[anchor[some]]})

    def result(self) -> pd.DataFrame:
        self.prepare()
        some = self.links > 0
        return pd.DataFrame({"class_id": self.ids[some], "links": self.links[some], "root": self.ids[self.group[some]]})


def links_of_nodes(tree: DataFrame, centres: dict[int, np.ndarray], min_cosine: float, wide: bool,
                   block_rows: int) -> DataFrame:
    """Links of every vector of the tree, as rows (class_id, links, root): the dual traversal."""
    spark, near = tree.sparkSession, float(np.sqrt(2 - 2 * min_cosine))
    nodes = tree.groupBy("size", "centre", "level").agg(
        F.count("*").alias("n"), F.sum("copies").alias("vectors"), F.min("far").alias("low"), F.max("far").alias("high"),
        F.min("class_id").alias("anchor")).toPandas()  # as many rows as centres times levels
    nodes["node"] = range(len(nodes))
    nodes["blocks"] = -(-nodes["n"] // block_rows)
    nodes["first"] = nodes["blocks"].cumsum() - nodes["blocks"]
    pairs = node_pairs(nodes, centres, near)

    def table(rows: list, schema: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(rows, schema))  # a row for each node or pair of nodes

    names = ["size", "centre", "level", "node", "blocks", "first"]
    members = tree.join(table(nodes[names].values.tolist(), ", ".join(f"{n} INT" for n in names)), ["size", "centre", "level"])
    members = members.withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks").cast("int"))

    whole = [(a, b) for a, b, sure in pairs if sure] + [(b, a) for a, b, sure in pairs if sure and a != b]
    whole = [(a, b, int(nodes["vectors"][b]), int(nodes["anchor"][b])) for a, b in whole]
    own_copies = F.when(F.col("node") == F.col("other"), F.col("copies")).otherwise(0)
    linked = members.join(table(whole, "node INT, other INT, vectors LONG, root LONG"), "node").select(
        "class_id", (F.col("vectors") - own_copies).alias("links"), "root")

    # Two blocks of one node meet in one of them only. A home with many blocks of visitors is copied into lanes.
    unsure = [(a, b) for a, b, sure in pairs if not sure]
    guests = [(a, b, int(nodes["blocks"][b]), int(nodes["first"][b])) for a, b in unsure]
    visits = members.join(table(guests, "node INT, other INT, homes INT, start INT"), "node").withColumn(
        "to", F.explode(F.sequence(F.lit(0), F.col("homes") - 1)))
    turn = (F.col("block") < F.col("to")) == ((F.col("block") + F.col("to")) % 2 == 0)
    visits = visits.where((F.col("node") != F.col("other")) | ((F.col("block") != F.col("to")) & turn))
    lanes = max(1, -(-int(nodes["blocks"].max() if len(nodes) else 1) // 64))
    sent = ["class_id", "copies", "vector"]
    visits = visits.select((F.col("start") + F.col("to")).alias("home"), (F.col("block") % lanes).alias("lane"),
                           F.lit(VISITS).alias("role"), *sent)
    hosts = [(b, (b, b) in unsure) for b in sorted({b for _, b in unsure})]
    own = members.join(table(hosts, "node INT, open BOOLEAN"), "node").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    own = own.select((F.col("first") + F.col("block")).alias("home"), "lane",
                     F.when(F.col("open") & (F.col("lane") == 0), MEETS).otherwise(WAITS).alias("role"), *sent)
    return linked.union(compared(own.union(visits), min_cosine, wide))


def near_vectors(vectors: DataFrame, min_cosine: float = 0.9, block_rows: int = 10_000, sample_rows: int = 3000) -> DataFrame:
    """One row for each row of ``vectors``: vec_id, n_links, component_id, kept.

    Vectors are linked if their cosine is ``min_cosine`` or more. ``component_id`` is the smallest vec_id reachable by
    links and ``kept`` marks that vector. Equal vectors are compared once and linked with each other; vectors of
    different lengths never are. Null, empty and all-zero vectors, and those with null or non-finite parts, stand
    alone, as does a row without an id. Only the choice of centres uses a sample; it changes the cost, not the result.
    """
    wide = vectors.schema["embedding"].dataType.elementType.simpleString() != "float"
    embedding = F.col("embedding").cast("array<double>") if wide else F.col("embedding")
    sound = (F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
             & F.exists("embedding", lambda v: v != 0) & F.col("vec_id").isNotNull())
    rows = vectors.select(F.col("vec_id").cast("long"), embedding.alias("embedding"))
    rows = rows.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    keys = [F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2")]
    classes = stored(rows.where("sound").groupBy(*keys).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("class_id", F.monotonically_increasing_id()), "vector-classes")

    share = min(1.0, sample_rows / max(1, classes.count()))  # the sample has about sample_rows rows
    sample = classes.where(F.pmod("k2", F.lit(1_000_000)) < share * 1_000_000).select("embedding").toPandas()["embedding"]
    near = float(np.sqrt(2 - 2 * min_cosine))
    centres = {size: choose_centres(units(np.stack(part.tolist())), near) for size, part in sample.groupby(sample.map(len))}

    links = stored(links_of_nodes(stored(placed(classes, centres, near), "vector-tree"), centres, min_cosine, wide, block_rows),
                   "vector-links")
    groups = connected(links.select(F.col("class_id").alias("a"), F.col("root").alias("b")), "vector-groups")
    totals = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    named = (classes.select("k1", "k2", "class_id", "first_id", "copies").join(totals, "class_id", "left")
             .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
             .withColumn("root", F.coalesce("root", "class_id")))
    named = named.join(named.groupBy("root").agg(F.min("first_id").alias("component")), "root").select(
        "k1", "k2", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    found = rows.select("vec_id", *[F.when(F.col("sound"), k).alias(k2) for k, k2 in zip(keys, ("k1", "k2"))])
    return found.join(named, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(read(spark, base, "embeddings"))
