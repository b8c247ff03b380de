import hashlib
import random

import numpy as np
import pytest

from daybook.llm import repeats
from daybook.llm.repeats import document_repeats, sort_suffixes, without_repeats


def brute(rows, length=100):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - length + 1):
            h = data[s : s + length]
            if h in seen:
                gone[s : s + length] = True
            seen.add(h)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        out[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_rows():
    random.seed(8)
    letters = lambda n: "".join(random.choices("abcdé ", k=n))
    passage, other = letters(260), letters(150)
    rows = [(i, letters(random.randrange(300)) + passage[random.randrange(80) :] + letters(random.randrange(200))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, passage[:99]), (103, other * 3), (104, other[:120] + "x" + other), (105, "a" * 5000), (106, "ab" * 300)]
    return rows + [(99 - k, rows[3][1]) for k in range(9)]


@pytest.mark.parametrize("together,piece", [(4096, 4 << 20), (5, 700)])
def test_removed_bytes_equal_a_full_search(spark, monkeypatch, together, piece):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    monkeypatch.setattr(repeats, "PIECE_BYTES", piece)
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as id", "'r' as removed")
    got = {}
    for r in without_repeats(docs).collect():
        got[r.id] = (r.n_bytes, sum(x.stop - x.start for x in r.removed), len(r.removed), hashlib.sha256(r.kept).hexdigest())
    assert got == brute(rows)
    assert without_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, small_dir, folder):
    base = small_dir.replace("sf0.001", folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in document_repeats(spark, base).collect()}
    assert got == brute(rows)


@pytest.mark.parametrize("piece", [4 << 20, 700])
def test_passage_again_in_a_later_piece_of_its_text(spark, monkeypatch, piece):
    monkeypatch.setattr(repeats, "PIECE_BYTES", piece)
    random.seed(5)
    letters = lambda n: "".join(random.choices("abcdefgh ", k=n))
    passage = letters(1000)
    rows = [(1, passage + letters(900) + passage), (2, letters(400)), (3, letters(50) + passage)]
    got = {r.id: hashlib.sha256(r.kept).hexdigest() for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: kept for i, (*_, kept) in brute(rows).items()}


def test_suffixes_are_sorted_within_groups():
    random.seed(1)
    data = np.frombuffer(bytes(random.choices(b"ab", k=900)), np.uint8)
    starts, groups = np.array(random.choices(range(890), k=300)), np.array(random.choices(range(4), k=300))
    order, again = sort_suffixes(data, starts, groups, 8)
    key = [(groups[k], data[starts[k] : starts[k] + 8].tobytes(), k) for k in range(300)]
    assert [key[k] for k in order] == sorted(key)
    assert again.tolist() == [False] + [key[a][:2] == key[b][:2] for a, b in zip(order, order[1:])]
