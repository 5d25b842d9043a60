"""Quality filter: plain counting rules, then a calibrated classifier of hashed n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.hashing import shingle_hashes, slices, word_hashes
from marketlake.llm.linear import calibrate, fit, sample_features, scores
from marketlake.llm.tables import read

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHAR = (np.arange(256) & 0xC0) != 0x80


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram weights and the calibration of their score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def good(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is of good quality."""
        margin = scores(texts, self.weights[:, None], np.array([self.bias]))[:, 0]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> QualityModel:
    """Fit on about ``per_class`` rows of each quality label; one in four of them only calibrates.

    Labels other than 0 and 1, and labels of unknown documents, are left out. Without rows of both
    labels every text counts as good.
    """
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("key"), F.col("quality").alias("label"))
    y, rows = sample_features(docs.select(F.col("doc_id").alias("key"), "text"), known, per_class)
    good = y == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(1 << 16, np.float32), 0.0, 0.0, 30.0)
    held = np.arange(len(y)) % 4 == 3
    learn = ~held if len(set(good[~held])) == 2 and len(set(good[held])) == 2 else np.ones(len(y), bool)
    w, b = fit([r for r, k in zip(rows, learn) if k], good[learn])
    test = held if not learn.all() else learn
    margin = np.array([float(w[at] @ share) + b for (at, share), k in zip(rows, test) if k])
    return QualityModel(w.astype(np.float32), b, *calibrate(margin, good[test]))


def text_counts(texts: list[str]) -> np.ndarray:
    """Words, characters in words, symbols, repeated lines and words in repeated 3-word windows."""
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    for s, e in slices(texts):
        part = texts[s:e]
        coded = [t.encode("utf-8", "surrogatepass") for t in part]
        codes = np.frombuffer(b"\n".join([*coded, b""]), np.uint8)
        at = np.concatenate([[0], np.cumsum([len(c) + 1 for c in coded])])[:-1]
        out[s:e, 1] = np.add.reduceat((_CHAR & ~_GAP)[codes], at, dtype=np.int64)
        out[s:e, 2] = np.add.reduceat(_SYMBOL[codes], at, dtype=np.int64)
        words, bounds = word_hashes(part, lower=False)
        size = np.diff(bounds)
        out[s:e, 0] = size
        for i, text in enumerate(part):
            lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
            out[s + i, 3] = len(lines) - len(set(lines))
        if len(words) > 2:
            owner = np.repeat(np.arange(e - s), size)
            windows = np.flatnonzero(owner[2:] == owner[:-2])
            grams, full = shingle_hashes(words, np.array([0, len(words)]), 3)[0], owner.astype(np.uint64)
            keys = grams[windows] ^ (full[windows] * np.uint64(0x9E3779B97F4A7C15))
            _, which, found = np.unique(keys, return_inverse=True, return_counts=True)
            again = windows[found[which] > 1]
            marked = np.zeros(len(words), bool)
            for k in range(3):
                marked[again + k] = True
            out[s:e, 4] = np.bincount(owner[marked], minlength=e - s)
    return out


def judge(text: Column, model: QualityModel, min_words: int = 50, max_repeat_percent: int = 50,
          keep_at: float = 0.5) -> Column:
    """Counts, rule verdict and final verdict of each text as one struct.

    A text fails the rules with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of them in repeated 3-word windows. The rest is kept if the model gives it
    at least ``keep_at`` of being good. A null text counts as empty.
    """
    schema = ", ".join(f"{c} LONG" for c in COUNTS) + ", base_failed BOOLEAN, quality DOUBLE, kept BOOLEAN"

    @F.pandas_udf(schema)
    def judged(texts: pd.Series) -> pd.DataFrame:
        values = texts.fillna("").tolist()
        out = pd.DataFrame(text_counts(values), columns=COUNTS)
        out["base_failed"] = (out.n_words < min_words) | (100 * out.n_repeat_words > max_repeat_percent * out.n_words)
        out["quality"] = model.good(values)
        out["kept"] = ~out.base_failed & (out.quality >= keep_at)
        return out

    return judged(text)


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its counts, its quality and whether it is kept."""
    docs = read(spark, base, "documents")
    model = train(docs, read(spark, base, "labels"))
    return docs.select("doc_id", judge(F.col("text"), model).alias("j")).select("doc_id", "j.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The rows of ``docs`` that pass, all columns unchanged."""
    model = train(read(spark, base, "documents"), read(spark, base, "labels"))
    return docs.where(judge(F.col("text"), model)["kept"])
