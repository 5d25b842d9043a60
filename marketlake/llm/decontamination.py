"""Documents that contain benchmark texts, found with spaced seeds.

A seed hashes only some positions of a word window, fixed by a mask, so a window still matches when
the words at its ignored positions were replaced. Hits fix an alignment of document and benchmark
text, which is then compared word by word.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.hashing import slices, word_hashes
from marketlake.llm.tables import read, stored

# Word positions that count (1) and that may differ (0).
MASKS = ("11111", "110110011", "1010011011", "1110001101")
FOUND = "array<struct<item_id:bigint,start:bigint,share:double>>"
_TABLE_BITS = 22
# So many words of an item in a row, four in five of them unchanged, are a hit however long the item is.
STRETCH = 40


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the window that starts at each word, over the mask's positions."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.zeros(n, np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            out += words[k:k + n] * np.uint64(2 * k * k + 6 * k + 3)
    return out * np.uint64(0x9E3779B97F4A7C15)


class Passages:
    """The words of some benchmark texts with an index of their seeds."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        self.words, self.bounds = word_hashes(texts)
        self.owner = np.repeat(np.arange(len(ids)), np.diff(self.bounds))
        self.index = []
        for mask in MASKS:
            found = seeds(self.words, mask)
            at = np.flatnonzero(self.owner[:len(found)] == self.owner[len(mask) - 1:]) if len(found) else np.zeros(0, int)
            at = at[np.argsort(found[at], kind="stable")]
            table = np.zeros(1 << _TABLE_BITS, bool)
            table[found[at] >> np.uint64(64 - _TABLE_BITS)] = True
            self.index.append((found[at], at, table))

    def find(self, texts: list[str], min_share: float) -> list[list[tuple]]:
        """For each text, the benchmark texts of which it holds at least ``min_share`` or a long stretch."""
        out: list[list[tuple]] = []
        for s, e in slices(texts):
            words, bounds = word_hashes(texts[s:e])
            aligned = set()
            for mask, (sorted_seeds, at, table) in zip(MASKS, self.index):
                found = seeds(words, mask)
                hits = np.flatnonzero(table[found >> np.uint64(64 - _TABLE_BITS)])
                low = np.searchsorted(sorted_seeds, found[hits], "left")
                n = np.searchsorted(sorted_seeds, found[hits], "right") - low
                hits, low, n = hits[n > 0], low[n > 0], n[n > 0]
                place = at[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
                hit = np.repeat(hits, n)
                text = np.searchsorted(bounds, hit, "right") - 1
                whole = hit + len(mask) <= bounds[text + 1]
                aligned.update(zip(text[whole].tolist(), self.owner[place[whole]].tolist(), (hit - place)[whole].tolist()))
            shifts = defaultdict(list)
            for text, item, shift in aligned:
                shifts[text, item].append(shift)
            part: list[list[tuple]] = [[] for _ in range(e - s)]
            for (text, item), moves in sorted(shifts.items()):
                first, last = self.bounds[item], self.bounds[item + 1]
                same, start = np.zeros(last - first, bool), None
                for move in sorted(moves):
                    a, b = max(first, bounds[text] - move), min(last, bounds[text + 1] - move)
                    same[a - first:b - first] |= self.words[a:b] == words[a + move:b + move]
                    start = a + move - bounds[text] if start is None else start
                stretch = np.convolve(same, np.ones(STRETCH), "valid").max() if len(same) >= STRETCH else 0
                if same.mean() >= min_share or stretch >= 0.8 * STRETCH:
                    part[text].append((self.ids[item], int(start), float(same.mean())))
            out += part
        return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.6,
                   block_words: int = 2_000_000) -> DataFrame:
    """``docs`` with a column ``found``: benchmark items in each text, first word and share of words.

    An item counts if the text holds ``min_share`` of its words in place, or 40 words in a row of which at most
    one in five is replaced.

    The benchmark is taken in blocks of at most ``block_words`` words and one text, and each block is
    sent to all tasks; most benchmarks are one block. Benchmark texts of under five words, and null
    or empty texts on either side, match nothing. Repeated rows and null ids are treated like others.
    A column named ``found`` in ``docs`` is replaced.
    """
    spark = docs.sparkSession
    out = docs.withColumn("found", F.array().cast(FOUND))
    ids, texts, size, blocks = [], [], 0, 0

    def search(frame: DataFrame) -> DataFrame:
        passages = spark.sparkContext.broadcast(Passages(ids, texts))

        @F.pandas_udf(FOUND)
        def find(column: pd.Series) -> pd.Series:
            found = passages.value.find(column.fillna("").tolist(), min_share)
            return pd.Series([[dict(zip(("item_id", "start", "share"), x)) for x in row] for row in found])

        return frame.withColumn("found", F.concat("found", find("text")))

    for row in benchmark.select("item_id", "text").toLocalIterator():
        n = len((row.text or "").split())
        if texts and size + n > block_words:
            out = stored(search(out), "searched")
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text or "")
        size += n
    return search(out) if texts else out


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the benchmark items that it contains."""
    found = find_benchmark(read(spark, base, "documents").select("doc_id", "text"), read(spark, base, "benchmark"))
    return found.select("doc_id", (F.size("found") > 0).alias("contaminated"),
                        F.transform("found", lambda x: x["item_id"]).alias("item_ids"), "found")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The rows of ``docs`` without benchmark texts, all columns unchanged."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text")
    found = find_benchmark(rows, read(spark, base, "benchmark"))
    return found.where(F.size("found") == 0).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
