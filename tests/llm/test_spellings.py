import random

import pytest

from daybook.llm import spellings
from daybook.llm.spellings import spelling_variants, text_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def full_comparison(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return out


@pytest.mark.parametrize("part_letters", [spellings.PART_LETTERS, 150])
def test_variants_equal_full_comparison(spark, monkeypatch, part_letters):
    monkeypatch.setattr(spellings, "PART_LETTERS", part_letters)
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.choice([5, 5, 6, 6, 7, 8]))): draw.choice([3, 3, 4, 7, 15, 40]) for _ in range(420)}
    words |= {"aaaaa": 200, "aaaaaa": 90, "aaaaaaa": 30, "x" * 3000: 9, "x" * 2999 + "y": 3}
    rows = [(w,) for w, n in words.items() for _ in range(n)] + [("rarely",), ("abc",), ("abc",), ("abc",), (None,), (None,), (None,)]
    got = spelling_variants(spark.createDataFrame(rows, "word string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = got.collect()
    assert len(rows) == len(words) and {tuple(r) for r in rows} == full_comparison(words)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Été d'ÉTÉ, ABC1def"), (2, None), (3, ""), (4, "12 中"), (None, "x")], "doc_id long, text string")
    got = [tuple(r) for r in text_words(docs.withColumn("word", docs.text)).collect()]
    assert got == [(1, "Été"), (1, "d"), (1, "ÉtÉ"), (1, "abc"), (1, "def"), (None, "x")]
    assert spelling_variants(text_words(docs.limit(0))).collect() == []
