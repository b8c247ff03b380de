"""Grouping the spelling variants of a vocabulary.

Two words are one edit apart when their common beginning and common end together
reach the longer one's length less one. Such words share their first or their last
half, so words are dealt to tasks by either half. There they are sorted, laid out
as padded matrices of code points and cut into blocks; pairs of blocks that hold
one half are compared whole, position by position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import through_parquet

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in a block, and pairs of blocks compared at once.
BLOCK = 32
TOGETHER = 128
#: Letters of the words in one part of a common half, and about as many in a task.
PART_LETTERS = 1 << 17


def text_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of Latin letters in whole texts, one row each, with A-Z in lower case.
    NULL texts and texts without letters have none."""
    return docs.select(F.col(key).alias(key), F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word")).select(
        key, F.translate("word", UPPER, LOWER).alias("word")
    )


def _near(words: pa.Table) -> dict[str, np.ndarray]:
    """Of words that all have ``short`` letters or one more: how many near words each
    has among those of its unit, and the first of these by number and spelling."""
    short = words.column("short")[0].as_py()
    texts = np.array(words.column("word").to_pylist(), dtype=f"U{short + 1}")
    columns = {c: words.column(c).to_numpy() for c in ("unit", "n", "own")}
    order = np.lexsort((texts, -columns["n"], columns["unit"]))
    texts, size = texts[order], len(order)
    padded = -(-size // BLOCK) * BLOCK
    unit, own = (np.concatenate((columns[c][order], np.zeros(padded - size, np.int64))).reshape(-1, BLOCK) for c in ("unit", "own"))
    here = (np.arange(padded) < size).reshape(-1, BLOCK)
    letters = np.zeros((padded, short + 1), np.uint32)
    letters[:size] = texts.view(np.uint32).reshape(size, short + 1)
    long = letters[:, short] > 0
    from_end = np.where(long[:, None], letters[:, ::-1], np.roll(letters[:, ::-1], -1, axis=1)).reshape(-1, BLOCK, short + 1)
    letters, long = letters.reshape(-1, BLOCK, short + 1), long.reshape(-1, BLOCK)
    head = np.concatenate((words.column("head").to_numpy(zero_copy_only=False)[order], np.zeros(padded - size, bool))).reshape(-1, BLOCK)
    near, first = np.zeros(padded, np.int64), np.full(padded, padded)
    last = np.minimum(np.arange(1, len(unit) + 1) * BLOCK, size) - 1
    for away in range(len(unit)):
        left = np.arange(len(unit) - away)
        if away:  # a half that two blocks share ends the one and begins the other
            left = left[unit.reshape(-1)[last[left]] == unit[left + away, 0]]
        if not len(left):
            break
        for x in np.array_split(left, -(-len(left) // TOGETHER)):
            y = x + away
            alike = (unit[x][:, :, None] == unit[y][:, None, :]) & here[x][:, :, None] & here[y][:, None, :]
            alike &= ~(long[x][:, :, None] & long[y][:, None, :])
            alike &= (own[x][:, :, None] != own[y][:, None, :]) | (own[x] < 0)[:, :, None]
            begin, end = (np.zeros(alike.shape, np.min_scalar_type(2 * short)) for _ in range(2))
            for matrix, common in ((letters, begin), (from_end, end)):
                same, a, b = alike.copy(), matrix[x], matrix[y]
                for k in range(short):
                    same &= a[:, :, None, k] == b[:, None, :, k]
                    if not same.any():
                        break
                    common += same
            either = long[x][:, :, None] | long[y][:, None, :]
            # Words that share both halves are counted where they share the first.
            found = alike & (begin + end + 1 >= short + either) & ((begin >= short // 2) == head[x][:, :, None])
            if not away:
                found &= ~np.eye(BLOCK, dtype=bool)
            for mine, theirs, pairs in ((x, y, found), (y, x, found.transpose(0, 2, 1)))[: 2 if away else 1]:
                row, some = (mine[:, None] * BLOCK + np.arange(BLOCK)), pairs.any(axis=2)
                near[row] += pairs.sum(axis=2)
                partner = theirs[:, None] * BLOCK + pairs.argmax(axis=2)
                first[row[some]] = np.minimum(first[row[some]], partner[some])
    rows = np.flatnonzero(near)
    n = columns["n"][order]
    return {"word": texts[rows], "near": near[rows], "form": texts[first[rows]], "form_n": n[first[rows]]}


def _compare(words: pa.Table) -> pa.Table:
    lengths = words.column("short").to_numpy()
    found = [_near(words.filter(pa.array(lengths == length))) for length in np.unique(lengths)]
    return pa.table({
        c: pa.array(np.concatenate([f[c] for f in found]).tolist() if found else [], t)
        for c, t in (("word", pa.string()), ("near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64()))
    })


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for each of the distinct words that has near ones: their
    number, and the one of largest ``n`` (of equal ones the least) as ``form_n, form``.

    A half that very many words share is cut into parts, each pair of which is
    compared in a task of its own.
    """
    length = F.char_length("word")
    halves = []
    for short in (length, length - 1):
        half = F.floor(short / 2).cast("int")
        halves += [
            F.struct(short.alias("short"), F.lit(True).alias("head"), F.left("word", half).alias("half")),
            F.struct(short.alias("short"), F.lit(False).alias("head"), F.right("word", short - half).alias("half")),
        ]
    rows = words.select("word", "n", F.explode(F.array(*halves)).alias("h")).select("word", "n", "h.short", "h.head", F.xxhash64("h").alias("unit"))
    units = rows.groupBy("unit").agg(F.count("*").alias("words"), F.max("short").alias("long")).where("words > 1")
    units = units.select("unit", F.ceil(F.col("words") * (F.col("long") + 1) / PART_LETTERS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = rows.join(units, "unit").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select(
        "word", "n", "short", "head", F.xxhash64("unit", F.least("part", "other"), F.greatest("part", "other")).alias("unit"),
        # Within a part all are compared, between two only words of either.
        F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")).cast("long").alias("own"),
    )
    dealt = through_parquet(dealt, "spelling-halves")
    letters = dealt.agg(F.sum(F.col("short") + 1)).first()[0] or 0
    tasks = F.pmod("unit", F.lit(letters // PART_LETTERS + 1)).alias("task")
    found = dealt.groupBy(tasks).applyInArrow(_compare, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: where following the forms from each word ends.
    Each round doubles the steps taken."""
    roots = through_parquet(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = through_parquet(moved, "spelling-roots")


def spelling_variants(words: DataFrame, word: str = "word", letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word of at least so many
    letters and occurrences in ``words``, a row for each occurrence.

    Words are near when one inserted, deleted or replaced letter makes one the other.
    A word's form is its most frequent near word (of equally frequent ones the
    least), if that occurs ``ratio`` times as often; the root is where forms of forms
    end, the word itself without any. NULL words are left out, and no words give no rows.
    """
    counts = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    counts = through_parquet(counts.where((F.char_length("word") >= letters) & (F.col("n") >= least)), "spelling-words")
    every = counts.join(near_words(counts), "word", "left")
    frequent = F.col("form_n") >= ratio * F.col("n")
    every = through_parquet(every.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"),
        F.when(frequent, F.col("form_n")).alias("form_n"),
    ), "spelling-forms")
    roots = last_forms(every.where("form is not null"))
    return every.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
