import random
import re

import pytest

from daybook.llm import near_copies as module
from daybook.llm.near_copies import document_near_copies, near_copies, without_near_copies


def brute(rows, size, percent=80):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    where = {}
    for i, s in sets.items():
        for x in s:
            where.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in where[x] if j < i}:
            common = len(s & sets[j])
            if 100 * common >= percent * (len(s) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def check(frame, rows, size):
    got = {r.id: (r.n_shingles, r.component_id) for r in near_copies(frame, shingle=size).collect()}
    assert got == brute(rows, size)


def test_chains_copies_and_odd_rows(spark, monkeypatch):
    random.seed(3)
    monkeypatch.setattr(module, "BLOCK_TEXTS", 16)
    words = [f"w{i}" for i in range(500)]
    text = random.choices(words, k=120)
    rows = []
    for i in range(90):  # each a small change of the one before
        text = [random.choice(words) if random.random() < 0.01 else w for w in text]
        rows.append((1000 - i, " ".join(text)))
    rows += [(i, "Same  text\tagain here now") for i in range(20)] + [(30, "SAME text again here now"), (31, "same text"), (32, "same\ntext")]
    rows += [(40, None), (41, ""), (42, " \n"), (43, "é"), (44, "É"), (45, "x " * 30000), (46, "y z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'n' as id", "1 as bands")
    check(frame, rows, 4)
    kept = without_near_copies(frame)
    assert kept.columns == frame.columns
    expected = {i for i, (_, c) in brute(rows, 5).items() if i == c}
    assert {r.doc_id for r in kept.collect()} == expected
    assert near_copies(frame.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, "a text like no other here"), (None, "one two three four five six"), (9, "one two three four five six"), (9, "one two three four five six")]
    rows += [(4, "seen under an id used twice"), (4, "and another text under that id"), (None, None)]
    kept = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], *rows[4:]], key=str)


@pytest.mark.parametrize("text", ["a", "a b c", "a b c d"])
def test_short_text_alone_in_its_table(spark, text):
    check(spark.createDataFrame([(7, text)], "doc_id long, text string"), [(7, text)], 5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_as_all_pairs(spark, small_dir, folder):
    base = small_dir.replace("sf0.001", folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_near_copies(spark, base).collect()}
    assert got == brute(rows, 4)
