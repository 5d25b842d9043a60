"""Importance resampling, near-duplicate vectors and fill-in-middle texts against plain versions of their rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import embedding_dedup, fill_in_middle, importance_resampling

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [(1, "Alpha beta, GAMMA_delta 42 İstanbul naïve 東京 beta"), (2, None), (3, ""), (4, " \n--"), (5, "word " * 400),
         (6, "<P> marked <M>"), (7, "one"), (8, "a b c d e f " * 30), (8, "a b c d e f " * 30), (None, "no id at all " * 9)]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(4)
    more = [(100 + i, " ".join(rng.choice(["red", "Green", "blue-ish", "x9", "ö"]) for _ in range(rng.randint(1, 90)))) for i in range(80)]
    rows = [*TEXTS, *more]
    return rows, spark.createDataFrame([(*r, 5, "w") for r in rows], "doc_id LONG, text STRING, score INT, weight STRING")


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_its_formula(spark, texts, longest):
    rows, docs = texts
    target = [(1, "red Green x9 red"), (2, None), (3, "blue a b c")]

    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = Counter(), Counter()
    for counts, table in ((s, rows), (t, target)):
        for _, text in table:
            counts.update(features(text)[1])
    s_all, t_all = s.total() + 500, t.total() + 500
    gain = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(500)]
    want = []
    for i, text in rows:
        words, found = features(text)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, len(words) >= 20])
    fit = sorted((r for r in want if r[5]), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, r in enumerate(fit[:len(fit) * 30 // 100]):
        r[4] = place + 1
    got = importance_resampling.resampled(docs, spark.createDataFrame(target, "item_id LONG, text STRING"), longest, 500, 30, seed=7)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((tuple(r[:5]) for r in want), key=repr)


def test_long_texts_are_read_in_pieces():
    words = [f"w{i % 97}" for i in range(4000)]
    whole = [x for run in importance_resampling.ngram_hashes(" ".join(words), 3) for x in run]
    size = importance_resampling.pieces.__defaults__
    importance_resampling.pieces.__defaults__ = (50,)
    try:
        parts = [x for run in importance_resampling.ngram_hashes(" ".join(words), 3) for x in run]
    finally:
        importance_resampling.pieces.__defaults__ = size
    assert Counter(parts) == Counter(whole) and len(whole) == 3 * 4000 - 3


def test_places_follow_one_order_over_many_ranges(spark):
    rows = spark.createDataFrame([(i, i * 7919 % 50) for i in range(3000)], "doc_id LONG, score LONG")
    got = importance_resampling.in_order(rows, [F.desc("score"), F.asc("doc_id")], "place", rows_per_part=200).collect()
    want = sorted(((r.doc_id, r.score) for r in got), key=lambda r: (-r[1], r[0]))
    assert [(r.doc_id, r.score) for r in sorted(got, key=lambda r: r.place)] == want
    assert sorted(r.place for r in got) == list(range(1, 3001))


def test_rearranged_texts_are_cut_between_units_and_restore(texts):
    rows, docs = texts
    out = fill_in_middle.rearranged(docs, rate=70, suffix_first=50)
    got = out.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    want = []
    for i, text in rows:
        text = text or ""
        unit = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        low, high = sorted(x % (len(unit) + 1) for x in h[:2])
        p, m, s = ("".join(x) for x in (unit[:low], unit[low:high], unit[high:]))
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 70
        form = "plain" if plain else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        want.append((i, len(unit), form, output, None if plain else len(p), None if plain else len(m), text))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_cuts_are_found_in_any_block():
    text = "Wörter, 東京 and very" + "long" * 9 + " tokens 12 é" * 5
    unit = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    for block in (1, 3, 8, 1000):
        counts = fill_in_middle.BlockCounts(text.encode(), block)
        assert (counts.units, counts.points) == (len(unit), len(text))
        assert [counts.code_points_before(k) for k in range(len(unit) + 1)] == [len("".join(unit[:k])) for k in range(len(unit) + 1)]


def vectors():
    """Invented vectors: spread ones, tight and loose groups, copies, scaled copies, and rows that cannot be compared."""
    rng, rows = np.random.default_rng(2), []
    rows += list(rng.normal(size=(60, 16)))
    for spread in (0.02, 0.08, 0.14):
        rows += list(rng.normal(size=16) + 3 * rng.normal(size=16) + spread * 4 * rng.normal(size=(70, 16)))
    rows += [rows[3]] * 40 + [rows[3] * 7.5, rows[5] * 1e-30]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    return [(1000 - i, None if v is None else [None if x is None else float(x) for x in v], 3) for i, v in enumerate([*rows, *odd])]


@pytest.mark.parametrize("kind,block_rows", [("float", 10_000), ("double", 37)])
def test_near_vectors_equal_brute_force(spark, kind, block_rows):
    rows = vectors()
    frame = spark.createDataFrame(rows, f"vec_id LONG, embedding ARRAY<{kind}>, links INT")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_vectors(frame, 0.9, block_rows).collect()}
    unit = {}
    for i, v, _ in rows:
        x = np.array([np.nan if a is None else a for a in v or []], np.float32 if kind == "float" else float).astype(float)
        if len(x) and np.isfinite(x).all() and x.any():
            unit[i] = x / np.linalg.norm(x)
    near = {i: [j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9] for i in unit}
    root = {i: i for i, _, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            least = min([root[i], *(root[j] for j in others)])
            changed |= least != root[i]
            root[i] = least
    assert got == {i: (len(near.get(i, [])), root[i], root[i] == i) for i, _, _ in rows}
    assert max(v[0] for v in got.values()) > 40


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert importance_resampling.resampled(none, none).isEmpty()
    assert fill_in_middle.rearranged(none).isEmpty()
    assert embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id LONG, embedding ARRAY<FLOAT>")).isEmpty()
