"""Fill-in-middle training texts: a document cut in three, with its middle moved to the end.

Cuts fall between units: a run of ASCII letters or any other single character. Finding the k-th unit of
a long text would mean splitting all of it, so the units and code points of fixed blocks of its UTF-8
bytes are kept in a Fenwick tree. A cut descends the tree to its block and is then located within it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 1 << 14
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class BlockCounts:
    """Units and code points of a text's blocks, as a Fenwick tree of running sums."""

    def __init__(self, data: bytes, block: int = BLOCK):
        self.codes = np.frombuffer(data, np.uint8)
        self.block = block
        self.size = -(-len(data) // block)
        self.sums = np.zeros((self.size + 1, 2), np.int64)
        for i in range(self.size):
            unit, point = self._starts(i)
            self.sums[i + 1] = np.count_nonzero(unit), np.count_nonzero(point)
        self.units, self.points = (int(x) for x in self.sums.sum(0))
        for i in range(1, self.size + 1):
            parent = i + (i & -i)
            if parent <= self.size:
                self.sums[parent] += self.sums[i]

    def _starts(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Which bytes of block ``i`` begin a unit, and which begin a code point."""
        part = self.codes[i * self.block:(i + 1) * self.block]
        letter = _LETTER[part]
        follows = np.empty_like(letter)
        follows[1:] = letter[:-1]
        follows[0] = i > 0 and _LETTER[self.codes[i * self.block - 1]]
        point = (part & 0xC0) != 0x80
        return point & ~(letter & follows), point

    def code_points_before(self, unit: int) -> int:
        """The number of code points before unit number ``unit``, or in all if there are no more units."""
        if unit >= self.units:
            return self.points
        at, units, points = 0, 0, 0
        step = 1 << self.size.bit_length()
        while step:
            if at + step <= self.size and units + self.sums[at + step, 0] <= unit:
                at += step
                units, points = units + int(self.sums[at, 0]), points + int(self.sums[at, 1])
            step >>= 1
        begins, point = self._starts(at)
        place = np.flatnonzero(begins)[unit - units]
        return points + int(np.count_nonzero(point[:place]))


def cut_points(text: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
    """Each text's number of units, and the code points before its two cuts in rising order."""
    found = []
    for t, a, b in zip(text, one, two):
        counts = BlockCounts(t.encode())
        low, high = sorted((a % (counts.units + 1), b % (counts.units + 1)))
        found.append((counts.units, counts.code_points_before(low), counts.code_points_before(high)))
    return pd.DataFrame(found, columns=["units", "low", "high"])


def rearranged(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n, form, output, prefix_chars, middle_chars.

    ``rate`` percent of the texts are cut at two random places. ``suffix_first`` percent of those become
    ``<S>suffix<P>prefix<M>middle`` (form spm), the others ``<P>prefix<S>suffix<M>middle`` (psm). The rest stay as
    they are (plain, with null lengths), as do empty texts and those that hold one of the markers.
    Chance is a hash of ``seed`` and doc_id, so a rerun or a lost task gives the same texts. A null text
    counts as empty; rows without an id share one hash; repeated rows give repeated results.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text, low, high = F.col("text"), F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (h[2] % 100 >= rate), "plain")
            .when(h[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cut = F.pandas_udf(cut_points, "units LONG, low LONG, high LONG")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", form.alias("form"), cut("text", h[0], h[1]).alias("cut"))
    prefix, middle = F.substring(text, F.lit(1), low), F.substring(text, low + 1, high - low)
    suffix = F.substring(text, high + 1, F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return rows.select("doc_id", F.col("cut.units").alias("n"), "form", output.alias("output"),
                       F.when(moved, F.col("cut.low")).alias("prefix_chars"),
                       F.when(moved, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"))


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a rearranged one and its form."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rearrange_documents(spark: SparkSession, base: str) -> DataFrame:
    """Form, cuts and checksums of every document's fill-in-middle text, and of the text rebuilt from it."""
    rows = rearranged(read(spark, base, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
