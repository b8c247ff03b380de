from collections import Counter

import numpy as np
import pytest

from daybook.llm.mixing import block_slots, in_mixed_order, mix_sources


@pytest.mark.parametrize("weights", [
    [1], [3, 1], [0.62, 0.2, 0.11, 0.07], [0.0, 0.0], [1 / 3] + [2 / 57] * 19, [0.5] + [0.5 / 499] * 499, [0.9999, 0.0001], [2**0.5, 3**0.5, 5**0.5],
])
def test_no_source_is_a_block_off_its_weight_at_any_slot(weights):
    n = 12000
    share = np.array(weights) / sum(weights) if sum(weights) else np.full(len(weights), 1 / len(weights))
    slots = block_slots([float(w) for w in weights], [int(n * s) + 2 for s in share])
    taken = np.concatenate(slots)
    assert len(set(taken.tolist())) == len(taken) and set(range(n)) <= set(taken.tolist())
    for s, own in zip(share, slots):
        done = np.searchsorted(own, np.arange(1, n + 1))
        assert (np.diff(own) > 0).all() and abs(done - np.arange(1, n + 1) * s).max() < 1 + 1e-9


def test_sources_without_a_share_come_last():
    a, b, c, d = block_slots([1.0, 0.0, 1e-300, 3.0], [5, 3, 2, 9])
    assert sorted([*b, *c]) == list(range(max(*a, *d) + 1, max(*a, *d) + 6))


def test_shares_of_many_sources_follow_the_weights(spark):
    docs = spark.range(24000).selectExpr("id as doc_id", "if(id % 2 = 0, 'big', concat('s', id % 38)) as source")
    weights = {"big": 1 / 3} | {f"s{i}": 2 / 57 for i in range(1, 38, 2)}
    got = mix_sources(docs, weights, block_rows=1).where("mix_position < 9000 and source = 'big'").count()
    assert abs(got - 3000) <= 1


def test_every_row_gets_one_place_and_the_mix_holds(spark):
    rows = [(i, "big" if i % 3 else ("", None, "small")[i // 3 % 3], "x") for i in range(9000)] + [(5, "big", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slots string")
    got = mix_sources(docs, {"big": 0.5, "small": 0.3, "": 0.2}, block_rows=4).collect()
    assert Counter((r.doc_id, r.source, r.slots) for r in got) == Counter(rows)
    assert len({r.mix_position for r in got}) == len(rows)
    first = Counter(r.source for r in got if r.mix_position < 2000)
    assert abs(first["big"] / 2000 - 0.5) < 0.01 and abs(first["small"] / 2000 - 0.3) < 0.01


def test_laid_out_in_order_and_whole(spark):
    rows = [(i, "ab"[i % 7 == 0], i) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_position int")
    assert sorted(map(tuple, in_mixed_order(docs).collect())) == rows
    empty = docs.limit(0)
    assert in_mixed_order(empty).collect() == [] and mix_sources(empty).count() == 0
