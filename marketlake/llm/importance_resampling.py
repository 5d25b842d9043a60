"""Draws documents whose words resemble those of target texts (importance resampling).

Word n-grams are hashed into buckets. A bucket gains by how much more often the target has it than the
corpus; a document's weight is the sum of its n-grams' gains. Gumbel noise turns the highest weights into
a weighted draw without replacement.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice, repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import read, stored

# ASCII digits, letters (lower-cased) and all bytes of other characters stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def pieces(text: str, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``text``, split from about ``size`` bytes at a time."""
    data = text.encode().translate(WORD_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def ngram_hashes(text: str, longest: int) -> Iterator[Iterator[int]]:
    """Checksums of all runs of 1 to ``longest`` words joined by one space, each made from the shorter run's."""
    before: list[bytes] = []
    for words in pieces(text):
        joined = before + words
        run: Iterator[int] | list[int] = map(crc32, joined)
        for n in range(1, longest + 1):
            run = list(run)
            # Runs that end among the earlier piece's words were counted with it.
            yield islice(run, max(0, len(before) - n + 1), None)
            if n < longest:
                run = map(crc32, joined[n:], map(crc32, repeat(b" "), run))
        before = joined[max(0, len(joined) - longest + 1):]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all ``texts`` fall into each bucket; tasks send sums, never words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found: Counter = Counter()
                for run in ngram_hashes(text, longest):
                    found.update(run)
                    if len(found) > 1_000_000:
                        add(total, found)
                        found.clear()
                add(total, found)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "n": total[some]})

    def add(total: np.ndarray, found: Counter) -> None:
        keys = np.fromiter(found.keys(), np.int64, len(found)) % buckets
        np.add.at(total, keys, np.fromiter(found.values(), np.int64, len(found)))

    rows = texts.where("text IS NOT NULL").select("text").mapInPandas(count, "bucket LONG, n LONG")
    out = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target and of the corpus, one added to each count."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def in_order(rows: DataFrame, order: list, name: str, rows_per_part: int = 500_000) -> DataFrame:
    """Add ``name``: each row's place, from 1, in the order of all rows.

    Rows are cut into ranges of that order, numbered range by range in parallel, and moved up by the number of
    rows in the ranges before. ``rows`` should be stored.
    """
    parts = max(1, -(-rows.count() // rows_per_part))
    cut = stored(rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    first = cut.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (cut.withColumn("_place", place).join(F.broadcast(first), "_part")
            .withColumn(name, F.col("_first") + F.col("_place")).drop("_part", "_place", "_first"))


def resampled(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, percent: int = 10,
              min_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_features, weight, score and, if it is drawn, its rank.

    ``percent`` of the documents with ``min_words`` words or more are drawn, the highest scores first and ties by
    smaller doc_id. Null and empty texts have no n-grams and weight 0. An empty ``target`` favours no document by more
    than its share of rare buckets. Repeated rows are ranked each; rows without an id share one random number and rank last
    among ties.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = features = weight = 0
                for i, run in enumerate(ngram_hashes(text or "", longest)):
                    at = np.fromiter(run, np.int64) % buckets
                    words += 0 if i % longest else len(at)
                    features += len(at)
                    weight += int(gains[at].sum())
                found.append((words, features, weight))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                **dict(zip(("n_words", "n_features", "weight"), np.array(found, np.int64).reshape(-1, 3).T))})

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        weigh, "doc_id LONG, n_words LONG, n_features LONG, weight LONG")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weighed.select("doc_id", "n_features", "weight", (F.col("n_words") >= min_words).alias("fit"),
                                   (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score")), "scores")
    drawn = scored.where("fit").count() * percent // 100
    ranked = in_order(scored, [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resample_documents(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts in single words."""
    return resampled(read(spark, base, "documents"), read(spark, base, "benchmark"), longest=1)
