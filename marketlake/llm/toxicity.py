"""Toxicity by weak supervision.

Many voters each look for one insult or one word beginning that marks toxic texts. A generative model
estimates how often each voter fires on toxic and on clean texts, and which voters fire together; its
posterior labels train a linear classifier, which scores every text.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import read

# Insults in four languages; each is one voter.
INSULTS = """idiot moron stupid scum trash loser clown pathetic worthless disgusting imbecile bastard
    trottel dummkopf arschloch abschaum versager blödmann
    crétin connard salaud ordure imbécile raclure
    idiota estúpido imbécil basura cabrón gilipollas""".split()
WORD = re.compile(r"[^\W\d_]+")
STEMS = range(3, 9)


def traits(text: str) -> set[str]:
    """A text's distinct words ('word.') and word beginnings of 3 to 8 letters ('word')."""
    words = set(WORD.findall(text.lower()))
    return {w[:n] for n in STEMS for w in words if len(w) >= n} | {w + "." for w in words}


def shared_traits(texts: list[str], least: int = 3) -> list[set[str]]:
    """The traits of each text, without those of fewer than ``least`` texts, which tell nothing.

    A first pass counts traits by hash, so rare ones, most of all traits, are never held.
    """
    counts = np.zeros(1 << 24, np.uint32)

    def places(found: set[str]) -> np.ndarray:
        return np.fromiter(map(hash, found), np.int64, len(found)) & (len(counts) - 1)

    for text in texts:
        counts[np.unique(places(traits(text)))] += 1
    out = []
    for text in texts:
        found = traits(text)
        out.append({sys.intern(t) for t, n in zip(found, counts[places(found)]) if n >= least})
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each trait, and the bias."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        words = set(WORD.findall(text.lower()))
        found = {w[:n] for n in self.stems for w in words} & self.weights.keys()
        found |= {w for w in self.words if w[:-1] in words}
        total = self.bias + sum(self.weights[t] for t in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    @property
    def stems(self) -> set[int]:
        return {len(t) for t in self.weights if t[-1] != "."}

    @property
    def words(self) -> list[str]:
        return [t for t in self.weights if t[-1] == "."]


def find_stems(found: list[set[str]], toxic: np.ndarray, most: int = 60, purity: float = 0.97) -> list[str]:
    """Word beginnings that mark toxic texts: each is pure and explains texts that the others do not."""
    clean, left, chosen = Counter(), [], []
    for traits_of, bad in zip(found, toxic):
        if bad:
            left.append({t for t in traits_of if t[-1] != "."})
        else:
            clean.update(traits_of)
    least = max(3, len(left) // 200)
    while left and len(chosen) < most:
        counts = Counter(t for s in left for t in s)
        pure = [(n, len(t), t) for t, n in counts.items() if n >= least and n >= purity * (n + clean[t])]
        if not pure:
            break
        chosen.append(max(pure)[2])
        left = [s for s in left if chosen[-1] not in s]
    return chosen


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior chance of toxic for each row of 0/1 ``votes``; ``given`` labels are 0, 1 or -1.

    Expectation maximisation estimates each voter's rates on toxic and clean texts. A given label is
    one more, very reliable voter. Voters that fire together more often than their rates explain
    share their weight.
    """
    known = given >= 0
    prior = 0.1
    post = np.where(known, np.clip(given, 0.02, 0.98), np.where(votes.any(1), 0.8, 0.05))
    for _ in range(rounds):
        bad, good = post.sum() + 1e-9, (1 - post).sum() + 1e-9
        on_bad, on_good = (votes.T @ post + 0.1) / (bad + 1), (votes.T @ (1 - post) + 0.01) / (good + 1)
        together = (votes * post[:, None]).T @ votes / bad
        spread = np.sqrt(on_bad * (1 - on_bad)) + 1e-9
        related = np.clip((together - np.outer(on_bad, on_bad)) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(related, 1)
        share = 1 / related.sum(1)
        fires, silent = np.log(on_bad / on_good) * share, np.log((1 - on_bad) / (1 - on_good)) * share
        odds = np.log(prior / (1 - prior)) + votes @ fires + (1 - votes) @ silent
        odds = odds + np.where(known, np.where(given == 1, 4.0, -4.0), 0)
        post = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return post


def fit_traits(found: list[set[str]], target: np.ndarray, voters: list[str], steps: int = 300) -> ToxicityModel:
    """Logistic regression on posterior labels over the voters' traits and other telling ones.

    Small weights are cut to zero at each step, so that long texts do not add up many weak hints.
    """
    bad, every = Counter(), Counter()
    for traits_of, p in zip(found, target):
        every.update(traits_of)
        if p > 0.5:
            bad.update(traits_of)
    rate = target.mean()
    telling = sorted((t for t, n in every.items() if n >= 20 and bad[t] / n > max(0.9, rate)),
                     key=lambda t: (-bad[t], t))[:500]
    names = list(dict.fromkeys([*voters, *telling]))
    x = np.array([[t in s for t in names] for s in found], np.float32)
    weight = np.where(target > 0.5, 0.5 / max(1e-9, (target > 0.5).mean()), 0.5 / max(1e-9, (target <= 0.5).mean()))
    w = np.array([3.0 if t in set(voters) else 0.0 for t in names])
    b = -2.0
    for _ in range(steps):
        slope = weight * (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - target) / len(target)
        w -= 5 * (slope @ x)
        w = np.sign(w) * np.maximum(0, np.abs(w) - 1e-3)
        b -= 5 * slope.sum()
    return ToxicityModel({t: float(v) for t, v in zip(names, w) if v}, float(b))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Learn from about ``per_class`` toxic, clean and unlabelled documents each."""
    counts = {r.toxic: r["count"] for r in labels.where("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("toxic"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    rate = F.when(F.col("toxic") == 1, F.lit(per_class / max(1, counts.get(1, 0)))).otherwise(
        F.lit(per_class / max(1, counts.get(0, 0))))
    chosen = labels.where("toxic IN (0, 1)").where(draw < rate).select("doc_id", "toxic")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # about per_class rows a label
    more = docs.select("doc_id", "text").where(1 - draw < per_class / max(1, docs.count())).withColumn("toxic", F.lit(-1))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [" ".join(sorted(set(WORD.findall((t or "").lower())))) for t in batch["text"]]
            yield batch

    both = rows.select("doc_id", "text", F.col("toxic").cast("int")).union(more.select("doc_id", "text", "toxic"))
    sample = sorted(both.mapInPandas(words, "doc_id LONG, text STRING, toxic INT").collect(),
                    key=lambda r: (r.toxic, r.doc_id or 0))
    if not sample:
        return ToxicityModel({w + ".": 4.0 for w in INSULTS}, -3.0)
    found = shared_traits([r.text for r in sample])
    given = np.array([r.toxic for r in sample])
    stems = find_stems([f for f, g in zip(found, given) if g >= 0], given[given >= 0] == 1)
    voters = [*(w + "." for w in INSULTS), *stems]
    votes = np.array([[v in f for v in voters] for f in found], float)
    return fit_traits(found, label_model(votes, given), voters)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity from 0 to 1 of each text; null and empty texts get the score of a text without hints."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype=float)

    return score(text)


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = read(spark, base, "documents"), read(spark, base, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train(docs.where(~held_out), labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
