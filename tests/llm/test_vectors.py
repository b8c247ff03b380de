import math

import numpy as np
import pytest

from daybook.llm import near_vectors as near_module
from daybook.llm import nearest
from daybook.llm.near_vectors import near_vectors
from daybook.llm.nearest import highest_products


def odd_rows():
    random = np.random.default_rng(5)
    centers = random.standard_normal((6, 12))
    rows = [(i, (centers[i % 6] + random.normal(0, 0.12 * (i % 4), 12)).tolist(), i % 3) for i in range(400)]
    rows += [(400 + i, rows[7][1], 1) for i in range(90)]
    rows += [(500, None, 1), (501, [0.0] * 12, 1), (502, [math.nan] * 12, 1), (503, [1.0, None] * 6, 1), (504, [], 1), (505, [1.0, 2.0], 1)]
    return rows + [(506, rows[0][1], None), (507, [math.inf] * 12, 0), (550, [2.0, 1.0], 1), (551, (-np.array(rows[8][1]) * 1e-9).tolist(), 2)]


def good(v):
    return v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v)


def test_search_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TREE_ROWS", 150)
    monkeypatch.setattr(nearest, "PAGE_ENTRIES", 8)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 5)
    rows = odd_rows()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size int")
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if good(v)}
    expected = []
    for q, v in whole.items():
        if q % 50 == 0:
            scores = sorted((-sum(map(int.__mul__, v, w)), i) for i, w in whole.items() if i != q and len(w) == len(v))
            expected += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    got = highest_products(frame, frame.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert highest_products(frame.limit(0), frame).count() == 0


def test_search_takes_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.5, 0.0]), (None, [9.0, 9.0]), (2, [1.0, 1.0]), (3, [1.0, 1.0]), (4, [1.0, 1.0]), (5, [1.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = highest_products(frame, frame.where("vec_id = 1 or vec_id is null"), k=2).collect()
    one = 256 * 256
    expected = [(1, 1, 2, one), (1, 2, 3, one), (1, 1, 2, one // 2), (1, 2, 3, one // 2), (None, 1, 2, 18 * one), (None, 2, 3, 18 * one)]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_most_regions_are_skipped_on_clustered_vectors():
    random = np.random.default_rng(3)
    centers = 256 * random.standard_normal((40, 16))
    rows = np.floor(np.repeat(centers, 100, axis=0) + random.normal(0, 12, (4000, 16)))
    reach = float((rows**2).sum(axis=1).max())
    regions = nearest.Regions(reach, {16: nearest.with_height(rows[::50], reach)})
    home, away = regions.home(rows)
    regions.radii[16] = {int(r): float(away[home == r].max()) for r in np.unique(home)}
    queries = rows[7::50]
    scores = queries @ rows.T
    fifth = np.sort(scores, axis=1)[:, -5]
    own, others = regions.to_visit(queries, None), regions.to_visit(queries, fifth)
    for best, limit, a, b in zip(scores, fifth, own, others):
        assert set(home[best >= limit]) <= {*a, *b}
    assert np.mean([len(b) for b in others]) < 0.25 * len(regions.radii[16])
    assert all(len(b) == len(regions.radii[16]) - 1 for b in regions.to_visit(queries, np.full(len(queries), np.nan)))


def crowded_rows():
    """One label whose vectors all lie around one direction, so that they share a range of every block."""
    random = np.random.default_rng(9)
    center = random.standard_normal(12)
    return [(i, (center + random.normal(0, 0.3, 12)).tolist(), 4) for i in range(350)]


@pytest.mark.parametrize("source", ["made", "crowded", "odd"])
def test_links_equal_full_comparison(spark, small_dir, monkeypatch, source):
    monkeypatch.setattr(near_module, "CHUNK_NUMBERS", 64 * 12)
    monkeypatch.setattr(near_module, "TILE_ROWS", 24)
    if source != "odd":
        rows = odd_rows() if source == "made" else crowded_rows()
    else:
        table = spark.read.parquet(f"{small_dir.replace('sf0.001', 'odd')}/embeddings.parquet")
        rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if good(v) and any(v) and k is not None]
    links = {i: 0 for i, _, _ in rows}
    root = {i: i for i in links}
    for a, (i, v, k) in enumerate(usable):
        for j, w, m in usable[:a]:
            if k == m and len(v) == len(w) and v @ w >= 0.93:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = {n: low if r == high else r for n, r in root.items()} if low != high else root
    got = {r.id: (r.n_links, r.component_id) for r in near_vectors(frame).collect()}
    assert got == {i: (links[i], root[i]) for i in links}
