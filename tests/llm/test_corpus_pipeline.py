"""The whole pipeline on small invented tables, and single stages on rows that share ids or column names."""

import glob
import os
import random
import re
import tempfile
import time

import pytest

import corpus_pipeline
from marketlake.llm import decontamination, pii, sharding
from marketlake.llm.tables import stored

EXTRA = "found STRING, n_removed INT, row STRING, text_key LONG, n INT, root STRING"
SCHEMA = f"doc_id LONG, text STRING, {EXTRA}"


def prose(seed, n, letters="abcdefghijklm"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(*r, "f", 1, "r", 2, 3, "x") for r in rows], SCHEMA)


def save(spark, folder, docs):
    labels = [(i, int(i < 100), 0) for i in [*range(60), *range(100, 160)]]
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id LONG, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 40))], "item_id LONG, text STRING").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_keeps_every_clean_document_once(spark, tmp_path):
    good = [(i, prose(i, 90)) for i in range(60)]
    junk = [(100 + i, prose(i, 90, "xyz").replace(" ", "$$ ")) for i in range(60)]
    near = prose(0, 90).split()
    near[50] = "other"
    odd = [(5, prose(700, 90)), (None, prose(701, 90)), (None, prose(701, 90)), (300, None), (301, ""), (302, " ".join(near)),
           (303, prose(702, 50) + "\n" + prose(900, 40) + "\n" + prose(703, 50)), good[7]]
    save(spark, tmp_path, table(spark, [*good, *junk, *odd]))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole = [r for r in packed if r.piece == 0]
    ids = sorted(r.doc_id for r in whole if r.doc_id is not None)
    assert ids == sorted([*range(60), 5])  # the two different documents with id 5, but no copies
    assert sum(r.doc_id is None for r in whole) == 1


def test_pipeline_of_nothing(spark, tmp_path):
    save(spark, tmp_path, table(spark, []))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_part_of_a_long_benchmark_text_is_found(spark):
    item = prose(5, 200).split()
    quoted = item[60:160]
    for at in range(3, 100, 11):
        quoted[at] = "swapped"
    docs = spark.createDataFrame([(1, prose(6, 80) + " " + " ".join(quoted)), (2, prose(7, 300) + " " + " ".join(item[:12]))],
                                 "doc_id LONG, text STRING")
    found = decontamination.find_benchmark(docs, spark.createDataFrame([(9, " ".join(item))], "item_id LONG, text STRING"))
    assert {r.doc_id: [f.item_id for f in r.found] for r in found.collect()} == {1: [9], 2: []}


def test_a_slot_map_starts_empty_and_moves_only_what_it_must(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i, 30)) for i in range(800)], "doc_id LONG, text STRING")
    folder = str(tmp_path / "map")
    first, one = sharding.shard_records(docs, 4, 256, folder)
    before = {r.doc_id: r.shard for r in first.collect()}
    second, two = sharding.shard_records(docs, 5, 256, folder)
    after = {r.doc_id: r.shard for r in second.collect()}
    assert {r.version for r in one.collect()} == {1} and {r.version for r in two.collect()} == {2}
    moved = [i for i in before if before[i] != after[i]]
    assert moved and sum(after[i] == 4 for i in moved) > 0.9 * len(moved) and len(moved) < 0.3 * len(before)


def test_a_stored_step_leaves_no_shuffle_files(spark, tmp_path):
    def shuffled():
        top = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
        return set(glob.glob(f"{top}/**/blockmgr-*/*/shuffle_*.data", recursive=True))

    before = shuffled()
    assert stored(spark.range(10_000).repartition(7, "id"), "numbers").count() == 10_000
    mine, until = {f for f in shuffled() - before if os.path.getsize(f) > 2_000}, time.time() + 20
    while any(map(os.path.exists, mine)) and time.time() < until:
        time.sleep(0.2)
    assert not any(map(os.path.exists, mine))


def plain_spans(text):
    """The four patterns as plain expressions."""
    out = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    out += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
            if 16 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and pii.luhn(d)]
    out += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted((pii.KINDS.index(k), m.start(), m.end()) for k, m in out)


def test_patterns_equal_plain_expressions():
    rng = random.Random(8)
    pieces = ["a.b", "@", ".", "-", " ", "1", "22", "255", "+", "(", ")", "4111111111111111", "x", "\n", "+1 454 555-9913", "1.2.3.4", "é"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert sorted(pii.base_spans(text)) == plain_spans(text), text


def test_a_huge_token_takes_no_time():
    # An invented address beside a token of a million characters.
    model = pii.FieldModel(pii.np.zeros(5), pii.np.zeros((5, 5)), pii.np.zeros((5, 5)), {})
    for token in ("a" * 1_000_000, "7a" * 500_000):
        text, start = f"me@mail.example {token}", time.process_time()
        assert model.added(text, pii.base_spans(text)) == [] and time.process_time() - start < 1


def test_a_mention_is_labelled_by_its_cue_and_carried_on(spark):
    # Invented numbers: "call" stands before telephone numbers, "order" before other ones.
    known = [(i, f"Call +1 454 555-{1000 + i} now. Order 77{i:05d} came.") for i in range(40)]
    model = pii.train(spark.createDataFrame(known, "doc_id LONG, text STRING"))
    text = "Mail me@mail.example today. Order 1234567 is late. Call 454 555-9913. " + "More words. " * 30 + "That is 454 555-9913."
    added = model.added(text, pii.base_spans(text))
    assert [(pii.KINDS[k], text[s:e]) for k, s, e in added] == [("phone", "454 555-9913")] * 2


def test_a_mention_is_found_in_a_text_without_any_pattern(spark):
    # Invented numbers: "call" stands before telephone numbers, "order" before other ones.
    known = [(i, f"Call +1 454 555-{1000 + i} now. Order 77{i:05d} came.") for i in range(40)]
    texts = [(100, "Call 454 555-9913."), (101, "Order 1234567 is late."), (102, "That is 454 555-9913. Call 454 555-9913."), (103, None)]
    docs = spark.createDataFrame(known + texts, "doc_id LONG, text STRING")
    found = docs.where("doc_id >= 100").select("doc_id", pii.find_private(docs.text, pii.train(docs)).alias("p"))
    assert {r.doc_id: r.p.spans for r in found.collect()} == {100: "phone:5:17", 101: "", 102: "phone:8:20,phone:27:39", 103: ""}


def test_near_equal_lines_go_from_the_pipeline_however_many_share_their_phrase(spark):
    rng, common, rows = random.Random(6), [f"word{i}" for i in range(60)], []
    for i in range(100):
        line = [f"phrase{k}" for k in range(12)] + rng.sample(common, 12)
        copy = line.copy()
        for at in (12, 15, 18, 21):  # what is left in common beside the phrase is pairs of words
            copy[at] = rng.choice([w for w in common if w not in line])
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(copy))]
    left = corpus_pipeline.line_dedup(spark, spark.createDataFrame(rows, "doc_id LONG, text STRING"), "")
    assert {r.doc_id for r in left.collect()} == {2 * i for i in range(100)}
