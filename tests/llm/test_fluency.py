import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import fluency as module
from daybook.llm.fluency import WordNetwork, document_fluency, fluency


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_and_base_scores(spark, small_dir, folder):
    base = small_dir.replace("sf0.001", folder)
    rows = {r.doc_id: tokens(r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in rows}
    counts = Counter(t for i, ts in rows.items() if not held[i] for t in ts)
    total, unit = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = document_fluency(spark, base).collect()
    assert len(got) == len(rows)
    for r in got:
        ts = rows[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(ts), sum(counts[t] > 0 for t in ts), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.5) / unit) for t in ts), rel_tol=1e-9, abs_tol=1e-9)
    tested = [r for r in got if r.held_out]
    assert sum(r.score for r in tested) > sum(r.base_score for r in tested)


def test_gradients_lower_the_loss_and_order_matters(spark):
    network = WordNetwork(5, 5)
    running = np.tile(np.arange(5), 200)[:, None].repeat(4, axis=1)
    loss = lambda: -np.take_along_axis(
        network.log_classes(network.advance(running[:-1], np.zeros((4, 24), np.float32))), running[1:][..., None], -1
    ).mean()
    before = loss()
    network.train(running[:-1], running[1:], passes=6)
    assert before > 1.5 and loss() < 0.1


def test_word_order_is_learned_from_all_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "FIRST_TEXTS", 2)
    monkeypatch.setattr(module, "TRAINED_LANES", 8)  # many steps on little text
    texts = ["a b c d e f g h " * 40] * 2002 + ["a b c d e f g h " * 10, "h c a f d b g e " * 10]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.score for r in fluency(docs, F.col("doc_id") < 2002).collect()}
    assert got[2002] > 0.5 * got[2003]


def test_odd_tables(spark):
    rows = [(1, None), (2, ""), (3, "a b a"), (4, "word " * 50000), (5, "a b a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("learn", F.lit("x"))
    got = {r.id: r for r in fluency(docs, F.lit(False)).collect()}
    assert [got[i].n_tokens for i in range(1, 6)] == [1, 1, 4, 50001, 4]
    assert all(r.n_known == 0 and r.train_tokens == 0 and abs(r.base_score) < 1e-6 for r in got.values())
    learned = {r.id: r for r in fluency(docs, F.col("doc_id") < 5).collect()}
    assert learned[3].score == pytest.approx(learned[5].score) and learned[4].n_known == 50001
    assert fluency(docs.limit(0), F.lit(True)).count() == 0
