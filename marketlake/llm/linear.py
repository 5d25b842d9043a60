"""Linear text classifiers over hashed word and character n-grams, scored with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.hashing import mix, slices, word_hashes

BITS = 16
LONGEST = 4


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every character n-gram (1 to 4) and word of the texts, and each text's bounds.

    Each text is followed by enough padding that no n-gram reaches into the next one.
    """
    pad = "\0" * LONGEST
    codes = np.frombuffer((pad.join(texts) + pad).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    total = len(codes) - LONGEST + 1
    size = np.array([len(t) for t in texts])
    ends = np.cumsum(size + LONGEST)
    starts = ends - size - LONGEST
    inside = np.zeros(len(codes) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends - LONGEST, -1)
    inside = np.flatnonzero(np.cumsum(inside[:total]))
    grams = np.empty((len(inside), LONGEST), np.uint16)
    rolled = np.zeros(total, np.uint64)
    for n in range(LONGEST):
        rolled = rolled * np.uint64(0x100000001B3) + codes[n:n + total] + np.uint64(n + 1)
        hashed = rolled[inside] * np.uint64(0x9E3779B97F4A7C15)
        grams[:, n] = hashed >> np.uint64(64 - BITS)
    words, word_bounds = word_hashes(texts)
    words = (mix(words) >> np.uint64(64 - BITS)).astype(np.uint16)
    bounds = np.concatenate([[0], np.cumsum(size)]) * LONGEST
    grams = grams.reshape(-1)
    parts = [x for t in range(len(texts)) for x in
             (grams[bounds[t]:bounds[t + 1]], words[word_bounds[t]:word_bounds[t + 1]])]
    return np.concatenate([*parts, np.zeros(0, np.uint16)]), bounds + word_bounds


def scores(texts: list[str], weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """One row of decision values for each text; ``weights`` has a row for each hash bucket.

    A value is the mean weight of the text's n-grams plus the bias, so length alone changes nothing.
    """
    out = np.tile(bias.astype(np.float64), (len(texts), 1))
    for s, e in slices(texts):
        buckets, bounds = ngram_buckets(texts[s:e])
        size = np.diff(bounds)
        some = np.flatnonzero(size)
        if len(some):
            for k in range(weights.shape[1]):
                sums = np.add.reduceat(weights[:, k][buckets], bounds[some], dtype=np.float64)
                out[s + some, k] += sums / size[some]
    return out


def sample_features(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Labels and n-gram shares of about ``per_class`` texts of each label.

    ``docs`` has the columns key and text, ``labels`` key and label; only the chosen labels are joined.
    Rows are chosen by a hash of their key at a rate set by their label's count, so the sample's
    size has a bound that does not depend on the input's.
    """
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    rate = F.lit(0.0)
    for label, n in counts.items():
        rate = F.when(F.col("label") == label, F.lit(min(1.0, per_class / n))).otherwise(rate)
    chosen = labels.where(F.pmod(F.xxhash64(F.lit("sample"), "key"), F.lit(1_000_000)) < rate * 1_000_000)
    chosen = docs.join(F.broadcast(chosen), "key")  # about per_class rows for each label

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, found = batch["text"].fillna("").tolist(), []
            for s, e in slices(texts):
                buckets, bounds = ngram_buckets(texts[s:e])
                for a, b in zip(bounds[:-1], bounds[1:]):
                    n = np.bincount(buckets[a:b], minlength=1)
                    at = np.flatnonzero(n)
                    found.append((at.astype("<u2").tobytes(), (n[at] / max(1, b - a)).astype("<f4").tobytes()))
            yield pd.DataFrame({"key": batch["key"].to_numpy(), "label": batch["label"].to_numpy(),
                                "at": [x[0] for x in found], "share": [x[1] for x in found]})

    schema = f"key LONG, label {labels.schema['label'].dataType.simpleString()}, at BINARY, share BINARY"
    rows = sorted(chosen.select("key", "label", "text").mapInPandas(count, schema).collect(), key=lambda r: r.key)
    return (np.array([r.label for r in rows]),
            [(np.frombuffer(r.at, "<u2"), np.frombuffer(r.share, "<f4")) for r in rows])  # views: nothing is copied


def fit(rows: list[tuple[np.ndarray, np.ndarray]], positive: np.ndarray, loss: str = "logistic",
        epochs: int = 12, batch: int = 128, l2: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights and bias of a two-class linear model: ``logistic`` regression or a ``hinge`` (SVM) loss.

    Adam steps over shuffled batches; the classes weigh the same whatever their sizes.
    """
    rng = np.random.default_rng(11)
    sign = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())) * len(rows)
    w, m, v = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for s in range(0, len(rows), batch):
            some = order[s:s + batch]
            size = [len(rows[i][0]) for i in some]
            at, share = (np.concatenate([rows[i][k] for i in some]) for k in (0, 1))
            owner = np.repeat(np.arange(len(some)), size)
            margin = sign[some] * (np.bincount(owner, w[at] * share, len(some)) + w[-1])
            slope = 1 / (1 + np.exp(np.clip(margin, -30, 30))) if loss == "logistic" else (margin < 1).astype(float)
            slope *= -sign[some] * weight[some] / len(some)
            grad = np.bincount(at, slope[owner] * share, len(w)) + l2 * w
            grad[-1] = slope.sum()
            step += 1
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            rate = 1.0 * (1 - epoch / epochs)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def calibrate(margin: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn decision values into probabilities (Platt's method)."""
    target = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    scale = float(np.abs(margin).mean()) or 1.0
    x = np.stack([margin / scale, np.ones(len(margin))], 1)
    ab = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        ab -= np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * ab)
    return float(ab[0] / scale), float(ab[1])
