from hashlib import sha256

import pytest

from daybook.llm import manifest
from daybook.llm.manifest import dataset_manifest, folded_root, leaf_digest, proof_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def witness(levels, place):
    steps = []
    for level in levels[:-1]:
        run = place // 3 * 3
        steps.append(("".join(level[run:place]), "".join(level[place + 1 : run + 3])))
        place //= 3
    return steps


def row_digest(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_trees_built_whole(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 2, "": 1, "a": 40, "b": 9, "z": 3, "é": 28}
    rows = [(100 * k + i, s, None if i == 3 else "t\né" * i) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, source string, text string")
    leaves = docs.select("doc_id", "source", docs.text.alias("n"), docs.text.alias("other"), leaf_digest("doc_id", "source", "text").alias("leaf"))
    made = dataset_manifest(leaves)
    assert made.columns == ["doc_id", "source", "other", "leaf", "before", "after", "subroot", "root"]
    trees = {s: levels_of([row_digest(*r) for r in rows if r[1] == s]) for s in sizes}
    above = levels_of([tree[-1][0] for tree in trees.values()])  # the sources are listed in order
    got = {r.doc_id: r for r in made.withColumn("folded", folded_root("leaf")).withColumn("proof", proof_digest()).collect()}
    assert len(got) == len(rows)
    for k, (source, n) in enumerate(sizes.items()):
        for i in range(n):
            row = got[100 * k + i]
            steps = witness(trees[source], i) + witness(above, k)
            assert list(zip(row.before, row.after)) == steps and row.proof == digest(*(b + a for b, a in steps))
            assert (row.subroot, row.root, row.folded) == (trees[source][-1][0], above[-1][0], above[-1][0])


def test_odd_rows(spark):
    rows = [(None, None), (None, None), (1, None), (1, "b"), (1, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("leaf", leaf_digest("doc_id", "source"))
    made = dataset_manifest(docs).withColumn("folded", folded_root("leaf"))
    assert [r.folded == r.root for r in made.collect()] == [True] * 5
    assert dataset_manifest(docs.limit(0)).collect() == []
    one = dataset_manifest(docs.limit(1)).first()
    assert (one.before, one.subroot, one.root) == ([], one.leaf, one.leaf)
