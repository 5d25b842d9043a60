"""Corpus operators on small invented rows: nulls, empty and long texts, repeats, clashing columns."""

import os
import random
import zlib

import numpy as np
import pytest

from marketlake.llm import (decontamination, html_text, language_id, near_dedup, packing, pii,
                            quality_rules, sharding, toxicity)

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, found STRING, n STRING, root STRING"


def words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: base texts, a near copy, an exact copy, a repeated row, null, empty, one long."""
    texts = [" ".join(words(i, 80)) for i in range(12)]
    near = words(0, 80)
    near[40] = "changed"
    out = [(i, t) for i, t in enumerate(texts)]
    out += [(20, " ".join(near)), (21, texts[1]), (2, texts[2]), (30, None), (31, ""), (None, texts[3]),
            (32, " ".join(words(99, 9000))), (33, "two words"), (34, "\n \n")]
    return [(i, t, "en", "hot", "x", "y", "z") for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_equal_brute_force(docs, rows):
    got = near_dedup.near_duplicates(docs, width=3, percent=85).collect()
    assert len(got) == len(rows)
    component = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    assert component[20] == 0 and component[21] == 1 and component[30] == 30 and component[31] == 31
    assert all(component[i] == i for i in [*range(12), 32, 33, 34])
    left = near_dedup.keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert {20, 21}.isdisjoint(r.doc_id for r in left.collect())


def test_near_duplicate_groups_around_the_threshold(spark):
    rng, base = random.Random(5), words(7, 100)
    texts = []
    for _ in range(60):
        copy = base.copy()
        for at in rng.sample(range(100), rng.randint(0, 6)):
            copy[at] = words(rng.random(), 1)[0]
        texts.append(copy)
    sets = [{tuple(t[k:k + 3]) for k in range(98)} for t in texts]
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id LONG, text STRING")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame, 3, 85).collect()}
    assert got == dict(enumerate(group))


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(RANK_FILE.replace(".tiktoken", ".json")).encode
    got = packing.pack(docs, RANK_FILE).collect()
    at = {}
    for r in got:
        at.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in at.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    ids = np.array([*encode(rows[-3][1], add_special_tokens=False).ids, 2], "<u4")
    pieces = sorted((r for r in got if r.doc_id == 32), key=lambda r: r.piece)
    assert [r.start for r in pieces] == list(np.cumsum([0, *(r.length for r in pieces[:-1])]))
    assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)


def test_packing_plan_places_every_piece_once():
    rng = random.Random(3)
    counts = {rng.randint(1, 64): rng.randint(1, 40) for _ in range(30)}
    used, load = dict.fromkeys(counts, 0), {}
    for length, first, pieces, each, sequence, offset in packing.plan_packing(counts, 64):
        assert first == used[length]
        used[length] += pieces
        for k in range(pieces):
            load.setdefault(sequence + k // each, []).append((offset + k % each * length, length))
    assert used == counts
    for places in load.values():
        assert sum(n for _, n in places) <= 64
        assert all(o == sum(n for p, n in places if p < o) for o, _ in places)


def test_shards_are_even_and_rebalancing_moves_little():
    slots = [(i, 0, 1, 100 + i % 7) for i in range(400)]
    first = sharding.edit_map(slots, 8)
    grown = sharding.edit_map(slots, 9, first, tolerance=0.05)  # wider than a slot
    moved = [k for k in first if first[k] != grown[k]]
    assert all(grown[k] == 8 for k in moved) and len(moved) < 60


def test_sharding_keeps_every_row(docs, rows):
    placed, slot_map = sharding.shard_records(docs, 4)
    assert placed.count() == len(rows) and slot_map.count() > 0


def test_benchmark_texts_are_found_with_substitutions(spark):
    item = words(5, 40)
    leaked = item.copy()
    leaked[7] = leaked[19] = leaked[33] = "swapped"
    rows = [(1, " ".join(words(6, 50) + leaked + words(7, 50))), (2, " ".join(words(8, 90))), (3, None), (None, "")]
    found = decontamination.find_benchmark(
        spark.createDataFrame(rows, "doc_id LONG, text STRING"),
        spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "short")], "item_id LONG, text STRING"),
        block_words=10)
    got = {r.doc_id: [(f.item_id, f.start) for f in r.found] for r in found.collect()}
    assert got == {1: [(9, 50)], 2: [], 3: [], None: []}


def test_quality_counts_and_verdict(spark):
    good = [(i, " ".join(words(i, 90, "abcdefghijklm"))) for i in range(60)]
    junk = [(100 + i, "".join(f"{w}$$ " for w in words(i, 90, "xyz"))) for i in range(60)]
    docs = spark.createDataFrame([*good, *junk, (200, None), (201, "a b c a b c\na b c")], "doc_id LONG, text STRING")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in [*good, *junk]], "doc_id LONG, quality INT")
    model = quality_rules.train(docs, labels)
    got = {r.doc_id: r.j for r in docs.select("doc_id", quality_rules.judge(docs.text, model).alias("j")).collect()}
    assert all(got[i].kept == (i < 100) for i, _ in [*good, *junk])
    assert got[200].n_words == 0 and got[200].base_failed and not got[200].kept
    assert (got[201].n_words, got[201].n_repeat_words) == (9, 9)


def test_languages(spark):
    letters = {"en": "abcde", "de": "abcdx", "fr": "mnopq", "qq": "uvwyz"}
    rows = [(i, " ".join(words(i, 40, letters[lang])), lang) for i, lang in enumerate([*letters] * 40)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 34", "en")], "doc_id LONG, text STRING, lang STRING")
    model = language_id.train(docs.where("doc_id < 120"))
    got = docs.select("doc_id", "lang", language_id.identify(docs.text, model).alias("p")).collect()
    tested = [r for r in got if 120 <= r.doc_id < 900]
    assert np.mean([r.p.lang_pred == r.lang for r in tested]) > 0.95
    assert {r.p.lang_pred for r in got if r.doc_id >= 900} == {"und"}


def test_toxicity_learns_word_beginnings(spark):
    def text(i):
        toxic = ["grobal" + words(i, 1)[0]] if i % 2 else []  # an invented insult with endings
        return " ".join(words(i, 60) + toxic)
    docs = spark.createDataFrame([*((i, text(i)) for i in range(300)), (400, None), (401, "")], "doc_id LONG, text STRING")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id LONG, toxic INT")
    model = toxicity.train(docs.where("doc_id < 200"), labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(docs.text, model).alias("s")).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(200, 300))
    assert got[400] == got[401] < 0.5


def test_personal_data_spreads_to_repeated_mentions(spark):
    # Invented numbers and addresses.
    text = "Call +1 (454) 555-9913 or write a.b@mail.example.com. Again: (454) 555-9913, order 12 345."
    model = pii.train(spark.createDataFrame([(1, text), (2, None)], "doc_id LONG, text STRING"))
    found = pii.base_spans(text)
    assert pii.written(found) == "email:32:52,phone:5:22"
    assert [text[s:e] for _, s, e in model.added(text, found)] == ["(454) 555-9913"]
    assert pii.written(pii.base_spans("a@b.c_d@e.f 1.2.3.4 256.1.1.1 card 4111111111111111")) == (
        "email:0:5,email:5:11,ip:12:19,card:35:51")


def test_personal_data_spreads_to_every_repeat(spark):
    # Invented number.
    clear, bare = "Call +1 (454) 555-9913 today.", " Again: (454) 555-9913, thanks."
    model = pii.train(spark.createDataFrame([(1, clear + bare)], "doc_id LONG, text STRING"))
    for n in (1, 2, 3, 50):
        text = clear + bare * n
        assert len(model.added(text, pii.base_spans(text))) == n


def test_main_text_leaves_out_the_rest():
    page = ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='sidebar'>Latest news</div><div><h1>Head&amp;line</h1><p>First <b>bo</b>ld text, long enough."
            "<p>Second\n part.</div><div class=comments><p>Reader</p></div><footer>&copy;</footer>")
    assert html_text.main_text(page) == "Head&line First bold text, long enough. Second part."
    assert html_text.main_text(None) == html_text.main_text("") == ""
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"
