"""Scoring texts with a recurrent language model.

A gated recurrent network reads a text word by word and predicts the class of
the next word; the word itself follows from its share of the class in the whole
training corpus. The network's state is carried from window to window, so a
score is the probability of the complete text. It is trained by truncated
backpropagation: first on a few texts, then on all training texts, where every
task trains a copy on its own and the copies' parameters are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.learning import Adam, sigmoid
from daybook.llm.texts import slices, utf8, words
from daybook.session import through_parquet
from daybook.sources.tables import read_table

HIDDEN, CLASSES, OWN_INPUTS = 24, 48, 1500
#: Words that make up at least this share of all tokens go to every task: 500,000 at most.
FREQUENT = 2e-6
#: Texts that the network is trained on before it reads all of them, at most.
FIRST_TEXTS = 600
#: Passes over all training texts, and the lanes that a task trains side by side.
PASSES, TRAINED_LANES = 1, 128
LANES, WINDOW = 2048, 32


class WordNetwork:
    """The recurrent network over input numbers, with a softmax over word classes."""

    def __init__(self, inputs: int, classes: int):
        random = np.random.default_rng(11)
        small = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.params = {
            "x": small(inputs, 3 * HIDDEN),
            "u": small(HIDDEN, 3 * HIDDEN),
            "v": small(HIDDEN, classes),
            "d": np.zeros(classes, np.float32),
        }

    def advance(self, inputs: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step of a window (steps x lanes); ``keep`` takes what
        training needs again."""
        p, out = self.params, np.empty((*inputs.shape, HIDDEN), np.float32)
        given = p["x"][inputs]
        for t in range(len(inputs)):
            own = state @ p["u"]
            gates = sigmoid(given[t, :, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((state, z, r, new, own[:, 2 * HIDDEN :]))
            state = state + z * (new - state)
            out[t] = state
        return out

    def log_classes(self, states: np.ndarray) -> np.ndarray:
        """Natural log probabilities of the classes after each state."""
        raw = states @ self.params["v"] + self.params["d"]
        raw -= raw.max(axis=-1, keepdims=True)
        return raw - np.log(np.exp(raw).sum(axis=-1, keepdims=True))

    def train(self, inputs: np.ndarray, targets: np.ndarray, passes: int = 4, window: int = 24, adam: Adam | None = None) -> None:
        """Truncated backpropagation over lanes of running text (steps x lanes). A
        given ``adam`` keeps its rate; otherwise the rate falls from pass to pass."""
        falling, adam, p = adam is None, adam or Adam(self.params, 0.01), self.params
        for n in range(passes):
            if falling:
                adam.rate = 0.01 / (1 + n)
            state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
            for start in range(0, len(inputs), window):
                x, y, keep = inputs[start : start + window], targets[start : start + window], []
                states = self.advance(x, state, keep)
                error = np.exp(self.log_classes(states))
                np.put_along_axis(error, y[..., None], np.take_along_axis(error, y[..., None], -1) - 1, -1)
                error /= y.size
                grads = {"v": states.reshape(-1, HIDDEN).T @ error.reshape(y.size, -1), "d": error.sum(axis=(0, 1)), "u": np.zeros_like(p["u"])}
                back, change = error @ p["v"].T, np.empty((*x.shape, 3 * HIDDEN), np.float32)
                later = np.zeros_like(state)
                for t in range(len(x) - 1, -1, -1):
                    before, z, r, new, own = keep[t]
                    later = later + back[t]
                    dn = later * z * (1 - new**2)
                    dz, dr = later * (new - before) * z * (1 - z), dn * own * r * (1 - r)
                    change[t] = np.concatenate((dz, dr, dn), axis=1)
                    du = np.concatenate((dz, dr, dn * r), axis=1)
                    grads["u"] += before.T @ du
                    later = later * (1 - z) + du @ p["u"].T
                grads["x"] = np.zeros_like(p["x"])
                order = np.argsort(x, axis=None, kind="stable")
                met, first = np.unique(x.reshape(-1)[order], return_index=True)
                grads["x"][met] = np.add.reduceat(change.reshape(-1, 3 * HIDDEN)[order], first)
                adam.update(grads)
                state = states[-1]


@dataclass
class WordModel:
    """Frequent words with their counts and classes, and the network.

    ``keys`` are sorted word hashes. Number 0 stands for the end of a text, 1 for
    all other words, the rest for the frequent words.
    """

    keys: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    inputs: np.ndarray
    in_class: np.ndarray
    network: WordNetwork

    def read(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word."""
        if not len(self.keys):
            return np.ones(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.numbers[at], 1)

    def log_likelihood(self, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural log probability of each text's classes. Texts of similar length
        advance together."""
        length = np.diff(starts)
        total, order = np.zeros(len(length)), np.argsort(-length, kind="stable")
        inputs, classes = self.inputs[numbers], self.classes[numbers]
        for first in range(0, len(order), LANES):
            lanes = order[first : first + LANES]
            state = np.zeros((len(lanes), HIDDEN), np.float32)
            before = np.full(len(lanes), self.inputs[0])
            for start in range(0, int(length[lanes[0]]), WINDOW):
                lanes = lanes[length[lanes] > start]
                steps = np.arange(start, min(start + WINDOW, int(length[lanes[0]])))[:, None]
                inside = steps < length[lanes]
                at = np.where(inside, starts[lanes] + steps, 0)
                x = inputs[at]
                x = np.concatenate((before[None, : len(lanes)], x[:-1]))
                before = inputs[at[-1]]
                states = self.network.advance(x, state[: len(lanes)])
                state = states[-1]
                found = np.take_along_axis(self.network.log_classes(states), classes[at][..., None], -1)[..., 0]
                total[lanes] += np.where(inside, found, 0).sum(axis=0, dtype=np.float64)
        return total


def texts_as_numbers(model: WordModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts, each closed by the end; the matching word hashes;
    where each text begins (and the last ends)."""
    hashes, starts = words(*utf8(column))
    numbers, ends = model.read(hashes), starts[1:]
    return np.insert(numbers, ends, 0), np.insert(hashes, ends, 0), starts + np.arange(len(starts))


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``word, n``: how often each word, as a hash, occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["word", "n"])

        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                waiting.append(words(*utf8(part.column(text)))[0])
                if sum(map(len, waiting)) > 4_000_000:
                    yield flush()
        if waiting:
            yield flush()

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_words(train: DataFrame, counts: DataFrame, total: int, distinct: int, text: str, key: str) -> WordModel:
    """Choose classes from the corpus counts and train the network: on at most
    ``FIRST_TEXTS`` whole texts, chosen by a hash of ``key``, then on all."""
    frequent = counts.where(F.col("n") >= max(total * FREQUENT, 2)).toArrow()
    hashes, times = frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    order = np.lexsort((hashes, -times))
    hashes, times = hashes[order], times[order].astype(np.float64)
    texts = train.count()
    rest = max(total - texts - times.sum(), 0) + 0.5 * (distinct - len(times) + 1)
    # Classes 0 and 1 are the end and the rare words; the others hold about equal parts of the root of frequency.
    part = np.cumsum(np.sqrt(times)) / max(np.sqrt(times).sum(), 1)
    classes = np.concatenate(([0, 1], 2 + np.minimum((part * (CLASSES - 2)).astype(np.int64), CLASSES - 3)))
    counted = np.concatenate(([texts + 0.5], [rest], times + 0.5))
    mass = np.bincount(classes, counted, CLASSES)
    in_class = np.log10(counted / mass[classes])
    in_class[1] = -np.log10(mass[1])  # the word's own count is added where it is known
    place = np.arange(len(classes))
    inputs = np.where(place < OWN_INPUTS, place, OWN_INPUTS + classes)
    by_key = np.argsort(hashes)
    model = WordModel(hashes[by_key], by_key + 2, np.concatenate(([texts, 0], times)), classes, inputs, in_class, WordNetwork(OWN_INPUTS + CLASSES, CLASSES))
    sample = train.orderBy(F.xxhash64(key), key).limit(FIRST_TEXTS).select(text).toArrow().column(text).combine_chunks()
    numbers, _, _ = texts_as_numbers(model, sample)
    lanes = 64
    steps = len(numbers) // lanes
    if steps > 1:
        running = numbers[: steps * lanes].reshape(lanes, steps).T
        model.network.train(inputs[running[:-1]], classes[running[1:]])
    for n in range(PASSES):
        train_on_all(model, train, text, 0.003 / (1 + n))
    return model


def train_on_all(model: WordModel, train: DataFrame, text: str, rate: float) -> None:
    """One pass over all texts: each task trains its own copy of the network on
    every word it reads; the new parameters are the copies' mean, by words read."""
    sent = train.sparkSession.sparkContext.broadcast(model)
    shapes = {k: v.shape for k, v in model.network.params.items()}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, read = deepcopy(sent.value), 0
        adam = Adam(own.network.params, rate)
        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                numbers, _, _ = texts_as_numbers(own, part.column(text))
                read += len(numbers)
                # Each word follows the one before it; the last lane is filled up from the beginning.
                size = (TRAINED_LANES, -(-len(numbers) // TRAINED_LANES))
                before = np.resize(np.concatenate(([0], numbers[:-1])), size).T
                own.network.train(own.inputs[before], own.classes[np.resize(numbers, size).T], passes=1, adam=adam)
        if read:
            whole = np.concatenate([own.network.params[k].reshape(-1) for k in shapes])
            yield pa.RecordBatch.from_arrays([pa.array([read]), pa.array([whole.tobytes()])], ["words", "params"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, whole = 0, np.zeros(sum(map(np.prod, shapes.values())))
        for batch in batches:
            for n, params in zip(batch.column("words").to_pylist(), batch.column("params")):
                read, whole = read + n, whole + n * np.frombuffer(params.as_buffer(), np.float32)
        if read:
            yield pa.RecordBatch.from_arrays([pa.array([read]), pa.array([(whole / read).astype(np.float32).tobytes()])], ["words", "params"])

    copies = through_parquet(train.select(text).mapInArrow(learn, "words long, params binary"), "word-networks")
    sums = list(add(copies.mapInArrow(add, "words long, params binary").toArrow().to_batches()))
    if sums:
        whole = np.frombuffer(sums[0].column("params")[0].as_py(), np.float32)
        for k, part in zip(shapes, np.split(whole, np.cumsum([np.prod(s) for s in shapes.values()])[:-1])):
            model.network.params[k] = part.reshape(shapes[k]).copy()
    sent.unpersist()


def fluency(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Tokens are runs without ASCII white space, A-Z lower-cased, and one end per
    text; NULL is an empty text. ``base_score`` is the log10 probability by word
    counts alone (each count plus a half), ``score`` that of the recurrent model.
    Both learn only from rows for which ``training`` holds. Ids must be unique.

    Frequent words, at most 500,000 by their definition, are looked up in the
    tasks; only rare words are shuffled, to be joined with their counts.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    train = source.where("learn").select("id", "text")
    counts = through_parquet(count_words(train, "text"), "word-counts")
    seen, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = train.count()
    total, distinct = seen + texts, distinct + (texts > 0)
    sent = docs.sparkSession.sparkContext.broadcast(learn_words(train, counts, total, distinct, "text", "id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            numbers, starts, rare = [], [np.zeros(1, np.int64)], []
            for part in slices(batch, "text", 1 << 20):
                found, hashes, at = texts_as_numbers(model, part.column("text"))
                numbers.append(found.astype(np.int32))
                starts.append(at[1:] + starts[-1][-1])
                rare += [hashes[a:b][found[a:b] == 1].view(np.int64) for a, b in zip(at, at[1:])]
            if not numbers:
                continue
            flat, starts = np.concatenate(numbers), np.concatenate(starts)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            in_class = np.bincount(owner, model.in_class[flat], batch.num_rows)
            known = np.bincount(owner, np.where(flat == 1, 0.0, np.log10(model.counts[flat] + 0.5)), batch.num_rows)
            columns = {
                "id": batch.column("id"),
                "n_tokens": pa.array(np.diff(starts)),
                "frequent": pa.array(known),
                "modelled": pa.array(in_class + model.log_likelihood(flat, starts) / np.log(10)),
                "rare": pa.array(rare, pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    scored = source.select("id", "text").mapInArrow(score, "id long, n_tokens long, frequent double, modelled double, rare array<long>")
    scored = through_parquet(scored, "word-scores")
    rare = scored.select("id", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("id").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"), F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")
    )
    out = scored.drop("rare").join(rare, "id", "left").withColumns({
        "rare_score": F.coalesce("rare_score", F.lit(0.0)), "unknown": F.coalesce("unknown", F.lit(0)),
    })
    unit = float(np.log10(total + 0.5 * (distinct + 1)))
    end_known = F.lit(0 if texts else 1)
    return out.select(
        "id", "n_tokens", (F.col("n_tokens") - F.col("unknown") - end_known).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent") + F.col("rare_score") - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("modelled") + F.col("rare_score")).alias("score"),
    )


def document_fluency(spark: SparkSession, base: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them."""
    docs = read_table(spark, base, "documents")
    fold = lambda key: F.crc32(F.col(key).cast("string").cast("binary")) % 5
    found = fluency(docs, fold("doc_id") != 1)
    return found.select(
        F.col("id").alias("doc_id"), (fold("id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
