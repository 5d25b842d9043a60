"""Packing of tokenised documents into fixed-length training sequences.

The lengths of all pieces are counted first: there are at most as many lengths as a sequence has
tokens, so the packing problem fits on the driver however many documents there are. Pairs that
provably belong to an optimal packing (Martello and Toth's dominance) are fixed, the rest goes best
fit, largest first. The plan says which of a length's pieces go where; pieces find their place by
their number among the pieces of their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import number_rows, read, stored

# The split pattern and special token that the byte-level vocabulary was made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id LONG, piece INT, start LONG, length LONG, ids_crc32 LONG"


@lru_cache(maxsize=2)
def encoder(rank_file: str):
    """Byte-pair encoder of a rank file (base64 token and rank on each line)."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def cut_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise whole texts, add ``end_id`` and cut what is longer than ``capacity``.

    All pieces of a cut document are full but the first, which holds the remainder. A null or empty
    text is the single token ``end_id``. Repeated rows and null ids give pieces like any other row.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(rank_file).encode
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or "", allowed_special="all"), end_id], dtype="<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                out += [(doc_id, i, s, e - s, zlib.crc32(ids[s:e].tobytes()))
                        for i, (s, e) in enumerate(zip(edges, edges[1:]))]
            frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``capacity`` tokens.

    Rows (length, first, pieces, each, sequence, offset): the ``pieces`` pieces of ``length`` from
    number ``first`` on go, ``each`` to a sequence and side by side, into the sequences from number
    ``sequence`` on, starting at ``offset``.
    """
    left = {k: n for k, n in counts.items() if n}
    lengths = sorted(left)
    used = dict.fromkeys(left, 0)
    rows: list[tuple[int, int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        rows.append((length, used[length], pieces, each, sequence, offset))
        used[length] += pieces
        left[length] -= pieces
        if not left[length]:
            lengths.remove(length)

    # Dominance: with piece x, no set of others can do better than one piece y if y fills the
    # sequence, or if y is the largest that fits and no two pieces fit beside x.
    changed = True
    while changed:
        changed = False
        for x in reversed(lengths.copy()):
            if not left[x]:
                continue
            free = capacity - x
            two = lengths[0] * 2 if left[lengths[0]] > 1 else sum(lengths[:2]) if len(lengths) > 1 else capacity + 1
            i = bisect_left(lengths, free + 1) - 1
            y = lengths[i] if i >= 0 else 0
            if y == x and left[x] == 1:
                y = lengths[i - 1] if i > 0 else 0
            if not y:
                n = left[x]
                put(x, n, 1, sequences, 0)
            elif y == free or two > free:
                n = left[x] // 2 if x == y else min(left[x], left[y])
                put(x, n, 1, sequences, 0)
                put(y, n, 1, sequences, x)
            else:
                continue
            sequences += n
            changed = True

    # Best fit: ``room`` lists runs of equally filled sequences as (free tokens, first, number).
    room: list[tuple[int, int, int]] = []
    for x in reversed(lengths.copy()):
        while left[x]:
            i = bisect_left(room, (x, -1, -1))
            if i == len(room):
                each = capacity // x
                free, first, number = capacity, sequences, -(-left[x] // each)
                sequences += number
            else:
                free, first, number = room.pop(i)
            each = min(free // x, left[x])
            taken = min(number, left[x] // each)
            put(x, taken * each, each, first, capacity - free)
            if free - each * x:
                insort(room, (free - each * x, first, taken))
            if number > taken:
                insort(room, (free, first + taken, number - taken))
    return rows


def pack(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens; one row for each piece.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id and offset (the piece's first place
    in its sequence). An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(cut_pieces(docs, rank_file, capacity, end_id), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_packing(counts, capacity),
                                 "length LONG, first LONG, pieces LONG, each LONG, sequence LONG, place LONG")
    numbered = number_rows(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number")
    nth = F.col("number") - F.col("first")
    # The plan's size is bounded by the capacity, not by the number of documents.
    return (numbered.join(F.broadcast(plan), "length")
            .where((nth >= 0) & (nth < F.col("pieces")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
                    (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset")))


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into 1024-token sequences with the 50k byte-level vocabulary."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read(spark, base, "documents"), rank_file)
