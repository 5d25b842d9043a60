"""The table-level runs over stored documents, against plain Python versions of their rules."""

import os
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from marketlake.llm import language_id, near_dedup, packing, quality_rules, sharding, toxicity

BASE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    return {r["doc_id"]: r["text"] for r in pq.read_table(f"{BASE}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}


def test_quality_counts_of_every_document(spark, texts):
    for r in quality_rules.judge_documents(spark, BASE).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        found = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_shards_hold_every_document_in_near_equal_bytes(spark, texts):
    rows = sharding.shard_documents(spark, BASE).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    load, slots = Counter(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data)) and 0 <= r.shard < 16
        load[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    biggest = max(r.size for r in rows)
    assert max(load.values()) - min(load.values()) <= biggest


def test_sequences_hold_every_piece_without_gaps(spark, texts):
    rows = packing.pack_documents(spark, BASE).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for group in places.values():
        group.sort()
        assert [o for o, _ in group] == [sum(n for _, n in group[:i]) for i in range(len(group))]
        assert sum(n for _, n in group) <= 1024
    assert pieces.keys() == texts.keys()
    for group in pieces.values():
        group.sort()
        assert [p for p, _, _ in group] == list(range(len(group)))
        assert [s for _, s, _ in group] == [sum(n for _, _, n in group[:i]) for i in range(len(group))]
    total = sum(r.length for r in rows)
    assert len(places) <= 1.02 * total / 1024 + 1


def test_near_duplicate_documents_equal_brute_force(spark, texts):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    root = {i: i for i in texts}
    ids = sorted(texts)
    for i in ids:
        for j in ids:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicate_documents(spark, BASE).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


@pytest.mark.parametrize("run,rest", [(toxicity.score_documents, (5, 0)), (language_id.identify_documents, (3, 1))])
def test_classifiers_mark_what_they_did_not_learn_from(spark, texts, run, rest):
    rows = run(spark, BASE).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % rest[0] == rest[1]) and 0 <= r.score <= 1 for r in rows)


def test_languages_of_held_out_documents(spark):
    known = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{BASE}/documents.parquet", columns=["doc_id", "lang"]).to_pylist()}
    rows = [r for r in language_id.identify_documents(spark, BASE).collect() if r.held_out and known[r.doc_id] and r.lang_pred != "und"]
    assert rows and sum(r.lang_pred == known[r.doc_id] for r in rows) >= 0.9 * len(rows)
