"""Personal data in texts: exact patterns, and a skip-chain random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and telephone numbers. Tokens that look
related but match no pattern (a phone number without its country code, a card number written in another
way) are nodes of a random field together with the found spans. Neighbours are linked in a chain, and
tokens of the same document that share their digits or name are linked across any distance; loopy message
passing then carries a label from the clear mention to the unclear ones.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.tables import read

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"\(?[0-9][0-9 ().-]{5,}[0-9]")
AT = re.compile(r" ?(?:@|\(at\)|\[at\]| at ) ?")
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]+)+")
CUE = re.compile(r"([^\W\d_]+)[^\w]*\Z")
Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Searching back from each @ keeps long texts linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def spelled(text: str) -> Iterator[tuple[int, int]]:
    """Addresses written with "at" and "dot" or with spaces, found from their "at" on both sides."""
    done = 0
    for at in AT.finditer(text):
        start = at.start()
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        domain = SPELLED_DOMAIN.match(text, at.end()) if done <= start < at.start() else None
        done = domain.end() if domain else at.end()
        if domain:
            yield start, done


def cue(text: str, start: int) -> str:
    """The word right before a place, in lower case: 'call', 'card', 'mail'."""
    found = CUE.search(text, max(0, start - 30), start)
    return found[1].lower() if found else ""


def base_spans(text: str) -> list[Span]:
    """All pattern matches, by kind and start."""
    out = [(0, s, e) for s, e in emails(text)] if "@" in text else []
    out += [(1, m.start(), m.end()) for m in IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[ -]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append((2, m.start(), m.end()))
    if "+" in text:
        out += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def nodes(text: str, found: list[Span]) -> list[tuple[int, int, int]]:
    """Found spans and unlabelled related tokens by start: (label, start, end), 0 for no label yet."""
    starts = sorted(s for _, s, _ in found)
    reach = list(accumulate((e for _, _, e in sorted(found, key=lambda x: x[1])), max))
    out = [(kind + 1, s, e) for kind, s, e in found]
    for s, e in chain(map(re.Match.span, NUMBER.finditer(text)), spelled(text)):
        before = bisect_left(starts, e)
        if not before or reach[before - 1] <= s:
            out.append((0, s, e))
    return sorted(out, key=lambda n: n[1:])


def key_of(token: str) -> str:
    """What repeated mentions share: a number's last seven digits, else the name before the @."""
    digits = re.sub("[^0-9]", "", token)
    return digits[-7:] if len(digits) >= 7 else re.split(r" ?(?:@|\(at\)|\[at\]| at )", token.lower())[0]


@dataclass(frozen=True)
class FieldModel:
    """Log potentials: how likely a related token is private at all, neighbours' labels, shared keys, words before."""

    alone: np.ndarray
    chain: np.ndarray
    same: np.ndarray
    cues: dict[str, np.ndarray]

    def added(self, text: str, found: list[Span], rounds: int = 20) -> list[Span]:
        """Spans that message passing labels beyond the found ones."""
        items = nodes(text, found)
        if all(label for label, _, _ in items):
            return []
        n, states = len(items), len(KINDS) + 1
        unary = np.tile(self.alone, (n, 1))
        for i, (label, start, _) in enumerate(items):
            if label:
                unary[i] = -np.inf
                unary[i, label] = 0.0
            else:
                unary[i] += self.cues.get(cue(text, start), 0.0)
        # Each unclear mention has its own link to a clear one, so repeats do not weaken each other. Where none is clear,
        # they are linked to the first that stands after a telling word.
        keys = [key_of(text[s:e]) for _, s, e in items]
        clear: dict[str, int] = {}
        for i, (label, _, _) in enumerate(items):
            if label:
                clear.setdefault(keys[i], i)
        for i, (label, start, _) in enumerate(items):
            if not label and self.cues.get(cue(text, start), self.alone).max() > 3:
                clear.setdefault(keys[i], i)
        edges = [(i, i + 1, self.chain) for i in range(n - 1)]
        for i, (label, _, _) in enumerate(items):
            if label:
                clear[keys[i]] = i
            elif clear.get(keys[i], i) != i:
                unary[i] -= self.alone  # a repeat is as private as the mention that it is linked to
                edges.append((clear[keys[i]], i, self.same))
        a, b = (np.array([x[k] for x in edges], int) for k in (0, 1))
        pair = np.array([x[2] for x in edges]).reshape(-1, states, states)
        to_b, to_a = np.zeros((len(edges), states)), np.zeros((len(edges), states))
        for _ in range(rounds):
            belief = unary.copy()
            np.add.at(belief, b, to_b)
            np.add.at(belief, a, to_a)
            new_b = np.logaddexp.reduce((belief[a] - to_a)[:, :, None] + pair, axis=1)
            new_a = np.logaddexp.reduce((belief[b] - to_b)[:, None, :] + pair, axis=2)
            to_b = 0.5 * to_b + 0.5 * (new_b - new_b.max(1, keepdims=True))
            to_a = 0.5 * to_a + 0.5 * (new_a - new_a.max(1, keepdims=True))
        belief = unary.copy()
        np.add.at(belief, b, to_b)
        np.add.at(belief, a, to_a)
        best = belief.argmax(1)
        return [(int(k) - 1, s, e) for k, (label, s, e) in zip(best, items) if k and not label]


def train(docs: DataFrame, sample_rows: int = 20_000) -> FieldModel:
    """Estimate the potentials from the patterns' own matches in about ``sample_rows`` documents.

    Neighbouring labels and labels of tokens that share a key are counted, with pseudo-counts that
    decide where the sample holds none.
    """
    states = len(KINDS) + 1
    rate = sample_rows / max(1, docs.count())

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"].fillna(""):
                items, last = nodes(text, base_spans(text)), {}
                out += [("chain", x[0], y[0], "") for x, y in zip(items, items[1:])]
                out += [("cue", label, 0, cue(text, s)) for label, s, _ in items]
                for label, s, e in items:
                    key = key_of(text[s:e])
                    if label and last.get(key):
                        out.append(("same", last[key], label, ""))
                    last[key] = label
            yield pd.DataFrame(out, columns=["link", "x", "y", "word"])

    chosen = docs.where(F.pmod(F.xxhash64(F.lit("field"), "text"), F.lit(1_000_000)) < rate * 1_000_000)
    rows = (chosen.select("text").mapInPandas(pairs, "link STRING, x INT, y INT, word STRING")
            .groupBy("link", "x", "y", "word").count().where("link <> 'cue' OR count >= 5").collect())
    counts = {"chain": np.full((states, states), 50.0), "same": np.full((states, states), 1.0) + 99 * np.eye(states)}
    before: dict[str, np.ndarray] = {}
    for r in rows:
        if r.link != "cue":
            counts[r.link][r.x, r.y] += r["count"]
        elif r.word:
            before.setdefault(r.word, np.ones(states))[r.x] += r["count"]
    # A word counts by how much more often it stands before a kind than before tokens that are none.
    cues = {w: np.clip(np.log(c / c[0]), -4, 4) for w, c in before.items()}
    potentials = {k: np.log(c / c.sum(1, keepdims=True) / (c.sum(0) / c.sum())) for k, c in counts.items()}
    # A related token on its own is no evidence: only links to found spans can label it.
    return FieldModel(np.array([0.0] + [-3.0] * len(KINDS)), np.clip(potentials["chain"], -0.5, 0.5), potentials["same"], cues)


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, by kind and start, joined by commas; places count code points."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def find_private(text: Column, model: FieldModel) -> Column:
    """Counts of pattern matches by kind, a digest of them, and all spans; a null text has none."""
    schema = ", ".join(f"n_{k} LONG" for k in KINDS) + ", base_sha256 STRING, spans STRING"

    @F.pandas_udf(schema)
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for value in texts.fillna(""):
            found = base_spans(value)
            out.append((*(sum(k == i for k, _, _ in found) for i in range(len(KINDS))),
                        hashlib.sha256(written(found).encode()).hexdigest(),
                        written(found + model.added(value, found))))
        return pd.DataFrame(out, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return find(text)


def private_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read(spark, base, "documents")
    return docs.select("doc_id", find_private(F.col("text"), train(docs)).alias("p")).select("doc_id", "p.*")
