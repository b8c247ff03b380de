"""Telling the language of texts with character models.

One interpolated Kneser-Ney model of character sequences per language, kept as
sorted arrays of hashes. A text belongs to the language whose model needs the
fewest bits per character, unless even that one needs far more than for its
own held-back texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.texts import GOLD, scramble, slices
from daybook.sources.tables import read_table

ORDER = 4
EDGE, BLANK = 1, 32
DISCOUNT = 0.75


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter for every code point; a blank for all that are no letters."""
    table = np.full(0x110000, BLANK, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    table[EDGE] = EDGE
    return table


def character_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The last ``ORDER`` characters at each letter or blank of the texts (one row
    each), the text it stands in, and which texts hold a letter."""
    edge = chr(EDGE) * (ORDER - 1)
    joined = edge.join(["", *((t or "").replace(chr(EDGE), " ") for t in texts), ""])
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = codes[~((codes == BLANK) & (np.concatenate(([0], codes[:-1])) == BLANK))]
    ends = codes == EDGE
    owner = (np.cumsum(ends) // (ORDER - 1)) - 1
    at = np.flatnonzero(~ends)
    runs = np.stack([codes[at - k] for k in range(ORDER - 1, -1, -1)], axis=1)
    has_letter = np.zeros(len(texts), bool)
    has_letter[owner[codes > BLANK]] = True
    return runs, owner[at], has_letter


_MIX = scramble((np.arange(1, ORDER + 1).astype(np.uint64)) * GOLD) | np.uint64(1)


def run_keys(runs: np.ndarray) -> np.ndarray:
    """One hash per row of characters."""
    keys = np.full(len(runs), runs.shape[1], np.uint64)
    for k in range(runs.shape[1]):
        keys = keys + (runs[:, k].astype(np.uint64) + np.uint64(7)) * _MIX[k]
    return scramble(keys)


@dataclass
class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language.

    For each order, from the single character up: sorted hashes of the known
    sequences with their log2 probability, and sorted hashes of the contexts
    with the log2 weight left to the next lower order.
    """

    known: list[tuple[np.ndarray, np.ndarray]]
    weights: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    mean: float = 0.0
    spread: float = 0.0
    noise: float = 0.0

    @classmethod
    def fit(cls, runs: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """``runs``: distinct sequences of ``ORDER`` characters; ``counts``: how often each occurs."""
        levels = [(runs, counts.astype(np.float64))]
        for _ in range(ORDER - 1):
            shorter, times = np.unique(levels[-1][0][:, 1:], axis=0, return_counts=True)
            levels.append((shorter, times.astype(np.float64)))
        levels.reverse()
        characters = len(levels[0][0])
        model = cls([], [], float(-np.log2(characters + 1)))
        for n, (rows, times) in enumerate(levels, 1):
            context = run_keys(rows[:, :-1]) if n > 1 else np.zeros(len(rows), np.uint64)
            names, inverse = np.unique(context, return_inverse=True)
            total = np.bincount(inverse, times)
            kinds = np.bincount(inverse)
            left = DISCOUNT * kinds / total
            lower = model.log2(rows[:, 1:])
            share = np.maximum(times - DISCOUNT, 0) / total[inverse] + left[inverse] * np.exp2(lower)
            keys = run_keys(rows)
            order = np.argsort(keys)
            model.known.append((keys[order], np.log2(share[order])))
            model.weights.append((names, np.log2(left)))
        return model

    def log2(self, runs: np.ndarray) -> np.ndarray:
        """Log2 probability of the last character of each row after those before it."""
        n = runs.shape[1]
        if n == 0:
            return np.full(len(runs), self.floor)
        keys, values = self.known[n - 1]
        wanted = run_keys(runs)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        out = values[at]
        rest = np.flatnonzero(keys[at] != wanted)
        if len(rest):
            names, left = self.weights[n - 1]
            context = run_keys(runs[rest, :-1]) if n > 1 else np.zeros(len(rest), np.uint64)
            at = np.minimum(np.searchsorted(names, context), len(names) - 1)
            out[rest] = np.where(names[at] == context, left[at], 0.0) + self.log2(runs[rest, 1:])
        return out


@dataclass
class LanguageModels:
    """The models of all learned languages."""

    languages: list[str] = field(default_factory=list)
    models: list[CharacterModel] = field(default_factory=list)

    def bits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: bits per character in each language, the number of characters, and
        whether it has a letter."""
        runs, owner, has_letter = character_runs(texts)
        keys, first, inverse = np.unique(run_keys(runs), return_index=True, return_inverse=True)
        length = np.bincount(owner, minlength=len(texts))
        bits = np.empty((len(texts), len(self.models)))
        for k, model in enumerate(self.models):
            bits[:, k] = np.bincount(owner, -model.log2(runs[first])[inverse], len(texts))
        return bits / np.maximum(length, 1)[:, None], length, has_letter

    def decide(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence from 0 to 1, and whether the text fits none of them: it
        takes more bits than held-back texts do, and is nearer to blind guessing."""
        if not self.models:
            return ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        bits, length, has_letter = self.bits(texts)
        best = bits.argmin(axis=1)
        behind = (bits - bits.min(axis=1)[:, None]) * np.minimum(length, 64)[:, None]
        score = np.where(has_letter, 1 / np.exp2(-behind).sum(axis=1), 0.0)
        mean, spread, noise = (np.array([getattr(m, k) for m in self.models])[best] for k in ("mean", "spread", "noise"))
        usual = mean + 6 * np.sqrt(spread**2 + noise**2 / np.maximum(length, 1))
        guessing = -np.array([m.floor for m in self.models])[best]
        odd = bits.min(axis=1) > np.maximum(usual, (mean + guessing) / 2)
        names = [self.languages[b] if ok else "und" for b, ok in zip(best, has_letter)]
        return names, score, odd | ~has_letter

    def calibrate(self, language: str, texts: list[str]) -> None:
        """Learn how many bits per character held-back texts of a language take."""
        model = self.models[self.languages.index(language)]
        runs, owner, _ = character_runs(texts)
        if not len(runs):
            model.mean, model.spread = -model.floor, 1.0
            return
        each = -model.log2(runs)
        length = np.bincount(owner, minlength=len(texts))
        means = (np.bincount(owner, each, len(texts)) / np.maximum(length, 1))[length >= min(200, length.max())]
        model.mean, model.noise = float(means.mean()), float(each.std())
        model.spread = float(max(means.std(), 0.05 * model.mean))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample: int = 1000) -> LanguageModels:
    """Fit one model for each value of ``lang`` from at most ``sample`` whole texts of it.

    The texts are chosen by a hash of ``key``; every fifth of them is held back
    to learn which scores are normal. Character sequences are counted in the
    tasks, so only their counts reach the driver, bounded by the sample. Rows
    with a NULL text or language are not used.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    chosen = usable.select(F.col(lang).alias("lang"), F.col(key).alias("key"))
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)
    rows = usable.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, group in batch.groupby("lang"):
                runs, _, _ = character_runs(group["text"].tolist())
                found, times = np.unique(runs, axis=0, return_counts=True)
                yield pd.DataFrame({"lang": language, "run": list(found.astype(np.int64)), "times": times})

    fitted = rows.where("place % 5 != 0").select("lang", "text").mapInPandas(count, "lang string, run array<long>, times long")
    table = fitted.groupBy("lang", "run").agg(F.sum("times").alias("times")).toArrow()
    out = LanguageModels()
    names = np.array(table.column("lang").to_pylist(), object)
    runs = table.column("run").combine_chunks().flatten().to_numpy().reshape(-1, ORDER)
    times = table.column("times").to_numpy()
    for language in sorted(set(names)):
        mine = names == language
        out.languages.append(language)
        out.models.append(CharacterModel.fit(runs[mine].astype(np.uint32), times[mine]))
    held = rows.where("place % 5 = 0").select("lang", "text").toPandas()
    for language in out.languages:
        out.calibrate(language, held.loc[held["lang"] == language, "text"].tolist())
    return out


def identify_language(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` (a learned language; ``und`` where the text is NULL or holds
    no letter), ``lang_score`` (0 to 1) and ``lang_rejected`` (no learned language
    fits). Whole texts are read; columns of these names are replaced, all others
    pass through, and nothing is shuffled.
    """
    added = {"lang_pred": "string", "lang_score": "double", "lang_rejected": "boolean"}
    sent = docs.sparkSession.sparkContext.broadcast(models)
    kept = [f for f in docs.schema if f.name not in added]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{k} {v}" for k, v in added.items())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                names, score, odd = sent.value.decide(part.column(text).to_pylist())
                columns = [*(part.column(f.name) for f in kept), pa.array(names, pa.string()), pa.array(score), pa.array(odd)]
                yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), *added])

    return docs.mapInArrow(judge, schema)


def held_out(key: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a row belongs to the fold that is kept for testing."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, base, "documents")
    models = learn_languages(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), models)
    return found.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected")
    )
