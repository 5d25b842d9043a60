"""Language identification in two steps: the language family, then the language within it.

Families are told apart by one logistic model each. Within a family, which holds the languages that are
easily confused, every pair of languages has its own linear support vector machine and they vote.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.linear import BITS, fit, sample_features, scores
from marketlake.llm.tables import read

# Families of common languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed weights with a column for each family, then one for each pair of related languages."""

    families: list[tuple[str, list[str]]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and confidence (0 to 1) of each text; texts without letters are unknown."""
        chance = 1 / (1 + np.exp(-np.clip(scores(texts, self.weights, self.bias), -30, 30)))
        n = len(self.families)
        names, sure = [], []
        for text, p in zip(texts, chance):
            if not n or not LETTER.search(text):
                names.append(UNKNOWN)
                sure.append(0.0)
                continue
            k = int(p[:n].argmax())
            votes = {lang: [0, 0.0] for lang in self.families[k][1]}
            for (a, b), q in zip(self.pairs, p[n:]):
                if a in votes and b in votes:
                    votes[a if q >= 0.5 else b][0] += 1
                    votes[a][1] += q
                    votes[b][1] += 1 - q
            best = max(votes, key=votes.get)
            rivals = len(votes) - 1
            names.append(best)
            sure.append(float(p[k] * (votes[best][1] / rivals if rivals else 1.0)))
        return names, sure


def train(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit on about ``per_language`` rows (doc_id, text, lang) of each language; null ones are left out."""
    labels = docs.where("lang IS NOT NULL").select(F.col("doc_id").alias("key"), F.col("lang").alias("label"))
    y, rows = sample_features(docs.select(F.col("doc_id").alias("key"), "text"), labels, per_language)
    family = {lang: name for name, langs in FAMILIES.items() for lang in langs}
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(y)):
        groups.setdefault(family.get(lang, lang), []).append(str(lang))
    pairs = [p for langs in groups.values() for p in combinations(langs, 2)]
    models = []
    for langs in groups.values():
        inside = np.isin(y, langs)
        models.append((np.zeros(1 << BITS), 10.0) if inside.all() else fit(rows, inside, epochs=8))
    for a, b in pairs:
        some = np.flatnonzero((y == a) | (y == b))
        models.append(fit([rows[i] for i in some], y[some] == a, "hinge", epochs=8))
    weights = np.stack([m[0] for m in models], 1) if models else np.zeros((1 << BITS, 0))
    return LanguageModel(list(groups.items()), pairs, weights.astype(np.float32), np.array([m[1] for m in models]))


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted language and its score; null texts are unknown."""
    @F.pandas_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, sure = model.predict(texts.fillna("").tolist())
        return pd.DataFrame({"lang_pred": names, "score": sure})

    return predict(text)


def identify_documents(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.*")
