"""Finding near copies of texts by MinHash with tensored banding.

Texts count as near copies when their sets of word shingles have a Jaccard
similarity of 0.8 or more. Two small collections of band hashes are computed
per text, and every pair of one band from each makes a table key: 2 x 16 bands
of three minhashes give 256 tables of six. A pair at the threshold shares no
key with probability 2e-5; closer pairs far less.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.texts import GOLD, scramble, slices, utf8, words
from daybook.operators.components import connected_components
from daybook.session import through_parquet
from daybook.sources.tables import read_table

BANDS, BAND_HASHES = 16, 3
_ODD = scramble(np.arange(1, 2 * BANDS * BAND_HASHES + 1, dtype=np.uint64) * GOLD) | np.uint64(1)
_ADD = scramble(_ODD)
#: Texts of one candidate family that are compared in one task; larger families are
#: compared block by block.
BLOCK_TEXTS = 1024


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words; a shorter
    text is one run, one without words has none."""
    hashes, starts = words(*utf8(texts))
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = runs * GOLD + hashes[k : k + len(runs)]
    runs = scramble(runs)
    for a, b in zip(starts.tolist(), starts[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            short = np.full(min(b - a, 1), b - a, np.uint64)
            for h in hashes[a:b]:
                short = short * GOLD + h
            yield scramble(short)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The band hashes of one set: first collection, then second."""
    least = np.full(len(_ODD), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[i : i + 1024, None] * _ODD + _ADD).min(axis=0))
    bands = least.reshape(2 * BANDS, BAND_HASHES)
    key = np.arange(2 * BANDS, dtype=np.uint64)
    for k in range(BAND_HASHES):
        key = scramble(key * GOLD + bands[:, k])
    return key.view(np.int64)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``id, n_shingles, digest, bands`` of each text; ``digest`` names the set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                sets = list(shingle_sets(part.column("text"), size))
                bands = [band_keys(s) if len(s) else np.zeros(0, np.int64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "digest", "bands"],
                )

    return docs.mapInArrow(sign, "id long, n_shingles long, digest binary, bands array<long>")


def _families(sets: DataFrame) -> DataFrame:
    """``id, family`` for texts that share a table key with another, directly or
    through others. Every near copy of a text is in its family.

    A table key can only be shared where both of its bands are, so bands met
    once are dropped first, and only the rest are combined.
    """
    bands = sets.select("id", F.posexplode("bands").alias("band", "key"))
    shared = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    kept = bands.join(shared, "key").groupBy("id").agg(
        F.collect_list(F.when(F.col("band") < BANDS, F.col("key"))).alias("a"),
        F.collect_list(F.when(F.col("band") >= BANDS, F.col("key"))).alias("b"),
    )
    tables = kept.select("id", F.explode("a").alias("a"), "b").select("id", F.explode(F.transform("b", lambda b: F.xxhash64("a", b))).alias("key"))
    tables = through_parquet(tables, "near-copy-tables")
    first = tables.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first")
    links = tables.join(first, "key").where("id != first").select("id", "first").distinct()
    return connected_components(links, "id", "first").select(F.col("node").alias("id"), F.col("component").alias("family"))


def _links(a: list[np.ndarray], b: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Which sets of ``a`` reach the similarity with which of ``b`` (or of ``a``)."""
    other = a if b is None else b
    values, at, times = np.unique(np.concatenate(a + (b or [])), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1  # only shingles met twice can be in common
    owner = np.repeat(np.arange(len(a) + len(b or [])), [len(s) for s in a + (b or [])])
    keep = times[at] > 1
    at, owner = column[at[keep]], owner[keep]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    common = np.zeros((len(a), len(other)), np.float32)
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, 4096):
        i, j = np.searchsorted(at, [start, start + 4096])
        table = np.zeros((len(a) + len(b or []), 4096), np.float32)
        table[owner[i:j], at[i:j] - start] = 1
        common += table[: len(a)] @ (table if b is None else table[len(a) :]).T
    total = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in other])[None, :]
    common = common.astype(np.int64)
    return 100 * common >= percent * (total - common)


def chain(linked: np.ndarray, ids: np.ndarray, others: np.ndarray) -> list[tuple[int, int]]:
    """As few pairs as connect what ``linked`` connects between ``ids`` and ``others``."""
    pairs, left, right = [], np.ones(len(ids), bool), np.ones(len(others), bool)
    for start in range(len(ids)):
        if not left[start]:
            continue
        left[start] = False
        rows = np.array([start])
        while len(rows):
            columns = np.flatnonzero(linked[rows].any(axis=0) & right)
            if not len(columns):
                break
            right[columns] = False
            pairs += [(int(ids[rows[k]]), int(others[c])) for k, c in zip(linked[np.ix_(rows, columns)].argmax(axis=0), columns)]
            rows = np.flatnonzero(linked[:, columns].any(axis=1) & left)
            left[rows] = False
            if not len(rows):
                break
            pairs += [(int(ids[r]), int(others[columns[k]])) for k, r in zip(linked[np.ix_(rows, columns)].argmax(axis=1), rows)]
    return pairs


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` for every row: the least id that it reaches
    over links of ``percent`` or more shared of all shingles of two texts.

    Words are runs without ASCII white space, A-Z lower-cased. NULL texts and
    texts without words have no shingles and no links. Equal sets are joined
    first, whatever their number, so that copies cost one comparison. The rest
    are compared on their full sets within families of candidates; a family of
    any size is spread over tasks of at most 2 x 1,024 texts, and each task
    returns only as many links as connect its texts. Ids must be unique; other
    columns are not read.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = through_parquet(_signatures(source, shingle), "near-copy-signatures")
    sets = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"))
    sets = through_parquet(sets, "near-copy-sets")
    distinct = signed.select("id", "n_shingles", "bands").join(sets.select(F.col("first").alias("id")), "id")
    families = _families(distinct)
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Each block meets itself and every other one; (i, j) and (j, i) are the same task.
    placed = placed.select("id", "family", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("id", "family", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column("text"), shingle)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("id"), sets], ["id", "shingles"])

    full = source.join(families.select("id"), "id").mapInArrow(with_sets, "id long, shingles array<long>")

    def compare(group: pa.Table) -> pa.Table:
        ids, blocks = group.column("id").to_numpy(), group.column("block").to_numpy()
        sets = [np.asarray(s.values).view(np.uint64) for s in group.column("shingles").combine_chunks()]
        same = group.column("i")[0] == group.column("j")[0]
        a = np.arange(len(ids)) if same else np.flatnonzero(blocks == group.column("i")[0].as_py())
        b = a if same else np.flatnonzero(blocks == group.column("j")[0].as_py())
        pairs = []
        if len(a) and len(b):
            linked = _links([sets[k] for k in a], None if same else [sets[k] for k in b], percent)
            pairs = [p for p in chain(linked, ids[a], ids[b]) if p[0] != p[1]]
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    links = placed.join(full, "id").groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")
    found = connected_components(links, "a", "b").select(F.col("node").alias("first"), F.col("component"))
    component = sets.join(found, "first", "left").select("digest", F.coalesce("component", "first").alias("component_id"))
    whole = signed.select("id", "n_shingles", "digest").join(component, "digest", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return whole.select("id", "n_shingles", own.alias("component_id"))


def without_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep one document, that with the least id, of each group of near copies on
    five-word shingles. Rows and columns are otherwise unchanged.

    Rows are told apart by numbers of their own, so ids may be repeated or NULL;
    a NULL id counts as greater than all others.
    """
    rows = through_parquet(docs.withColumn("__row", F.monotonically_increasing_id()), "near-copy-rows")
    found = near_copies(rows, text, "__row").select(F.col("id").alias("__row"), "component_id")
    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col("__row").alias("row"))
    first = found.join(rows.select("__row", order.alias("order")), "__row").groupBy("component_id").agg(F.min("order").alias("first"))
    return rows.join(first.select(F.col("first.row").alias("__row")), "__row", "left_semi").select(*docs.columns)


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all documents, on four-word shingles."""
    found = near_copies(read_table(spark, base, "documents"), shingle=4)
    return found.selectExpr("id as doc_id", "n_shingles", "component_id", "id = component_id as kept")
