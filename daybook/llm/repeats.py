"""Removing long passages that a corpus has held before.

A byte goes if some string of 100 bytes around it also starts earlier. Every
such string has an anchor: the run of 24 bytes in it with the least hash. Only
strings with equal anchors can be equal, so texts are first compared by their
anchors' hashes. Where the surroundings of an anchor differ, the strings
themselves are sorted as suffixes: a merge sort whose comparisons find the
common beginning of two suffixes by binary search over prefix hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.texts import GOLD, powers, prefix_hashes, scramble, slices, utf8
from daybook.session import through_parquet
from daybook.sources.tables import read_table

ANCHOR = 24
#: Longer texts are read in overlapping pieces.
PIECE_BYTES = 4 << 20
#: Surroundings of one anchor that are sorted together; more are compared string by string.
SORTED_TOGETHER = 4096
_BYTES = scramble(np.arange(1, 257, dtype=np.uint64) * GOLD)


def pieces(batch: pa.RecordBatch, length: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of some texts, where each begins (and the last ends), their ids and how
    far into its text each begins. Texts over ``most`` bytes come in several pieces, in order."""
    for part in slices(batch, "text", min(most, 1 << 20)):
        data, ends = utf8(part.column("text"))
        ids = part.column("id").to_numpy()
        if len(data) <= most:
            yield data, ends, ids, np.zeros(len(ids), np.int64)
            continue
        for start in range(0, len(data), most):
            piece = data[start : start + most + length - 1]
            yield piece, np.array([0, len(piece)]), ids[:1], np.array([start])


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with the same anchor: where the
    first starts, how many there are, how far the anchor is from the first, the
    anchor's hash, and a hash of all bytes of the run."""
    n, span = len(data), length - ANCHOR + 1
    none = np.zeros(0, np.int64)
    if n < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    sums, unpower = prefix_hashes(_BYTES[data]), powers(n)[1]
    grams = scramble((sums[ANCHOR:] - sums[:-ANCHOR]) * unpower[: n - ANCHOR + 1])
    bits = np.uint64(int(n).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)  # the leftmost of equals
    width = 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(n + 1, np.int64)
    long = np.diff(ends) >= length
    inside[ends[:-1][long]] += 1
    inside[ends[1:][long] - length + 1] -= 1
    inside = np.cumsum(inside)[: len(at)] > 0
    edge = np.zeros(n + 1, bool)
    edge[ends] = True
    first = inside & (edge[: len(at)] | np.concatenate(([True], (at[1:] != at[:-1]) | ~inside[:-1])))
    starts = np.flatnonzero(first)
    counts = np.diff(np.concatenate((np.cumsum(inside)[starts] - 1, [inside.sum()])))
    at = at[starts]
    whole = scramble((sums[starts + counts + length - 1] - sums[starts]) * unpower[starts] + (at - starts).astype(np.uint64) * GOLD)
    return starts, counts, at - starts, grams[at], whole


def sort_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, cut to ``length`` bytes, within their groups; equal ones keep
    their order. Returns the order, and whether each equals the one before it.

    All groups are merged at the same time. Two suffixes are compared by the
    first byte after their common beginning, which a binary search over prefix
    hashes finds in log2(length) steps; equality is confirmed on the bytes.
    """
    sums, unpower = prefix_hashes(_BYTES[data]), powers(len(data))[1]

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
        while (low < high).any():
            middle = (low + high + 1) >> 1
            same = (sums[a + middle] - sums[a]) * unpower[a] == (sums[b + middle] - sums[b]) * unpower[b]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    order = np.argsort(groups, kind="stable")
    size = np.unique(groups, return_counts=True)[1]
    begin = np.repeat(np.cumsum(size) - size, size)
    end, place = begin + np.repeat(size, size), np.arange(len(order))
    run = 1
    while run < size.max(initial=0):
        # Each suffix counts how many of the neighbouring run go before it.
        own = begin + (place - begin) // run * run
        left = (own - begin) // run % 2 == 0
        low = np.where(left, np.minimum(own + run, end), own - run)
        high = np.where(left, np.minimum(own + 2 * run, end), own)
        new, first = place - own + np.where(left, own, own - run), low.copy()
        busy = np.flatnonzero(low < high)
        while len(busy):
            middle = (low[busy] + high[busy]) >> 1
            a, b = starts[order[middle]], starts[order[busy]]
            shared = common(a, b)
            full = shared == length
            x, y = data[np.minimum(a + shared, len(data) - 1)], data[np.minimum(b + shared, len(data) - 1)]
            before = np.where(full, ~left[busy], x < y)
            low[busy], high[busy] = np.where(before, middle + 1, low[busy]), np.where(before, high[busy], middle)
            busy = busy[low[busy] < high[busy]]
        merged = np.empty_like(order)
        merged[new + low - first] = order
        order, run = merged, run * 2
    again = np.zeros(len(order), bool)
    pair = np.flatnonzero(groups[order[1:]] == groups[order[:-1]]) + 1
    a, b = starts[order[pair]], starts[order[pair - 1]]
    same = common(a, b) == length
    again[pair[same]] = (data[a[same][:, None] + np.arange(length)] == data[b[same][:, None] + np.arange(length)]).all(axis=1)
    return order, again


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """``id, start, stop``: bytes covered by strings that start earlier, from texts
    given as ``id, text``; ranges may overlap."""
    most = PIECE_BYTES

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64)
        for batch in batches:
            for data, ends, ids, offsets in pieces(batch, length, most):
                starts, counts, lead, key, whole = anchors(data, ends, length)
                owner = np.searchsorted(ends, starts, "right") - 1
                names = np.stack((owner.astype(np.uint64), whole), axis=1) if len(owner) else np.zeros((0, 2), np.uint64)
                order = np.lexsort((starts, names[:, 1], names[:, 0]))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (names[order[1:]] == names[order[:-1]]).all(axis=1)
                if len(data) > most or offsets[0]:  # repeats of earlier pieces of the text count as well
                    held = held if offsets[0] else held[:0]
                    known = np.searchsorted(held, whole, "right") > np.searchsorted(held, whole)
                    new = np.unique(whole[~known])
                    again, held = again | known, np.insert(held, np.searchsorted(held, new), new)
                place = (starts - ends[owner] + offsets[owner]) << 14 | counts << 7 | lead
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owner]), pa.array(place), pa.array((key >> np.uint64(12)).astype(np.int64)), pa.array((whole >> np.uint64(12)).astype(np.int64)), pa.array(again)],
                    ["id", "place", "key", "whole", "again"],
                )

    found = docs.mapInArrow(find, "id long, place long, key long, whole long, again boolean")
    found = through_parquet(found, "repeats-anchors")
    # Most anchors occur once in the corpus and end here.
    met = found.where("not again").groupBy("key").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"), F.min("id").alias("first"))
    met = met.where("n > 1").select("key", "first", (F.col("low") != F.col("high")).alias("differ"))
    shared = found.join(met, "key")
    shared = through_parquet(shared, "repeats-shared")
    in_text = through_parquet(found.where("again").select("id", "place"), "repeats-in-text")
    mixed = shared.where("differ and not again")
    earliest = mixed.groupBy("key", "whole").agg(F.min("id").alias("earliest"))
    mixed = through_parquet(mixed.join(earliest, ["key", "whole"]).select("id", "place", "key", "earliest"), "repeats-mixed")
    whole = (
        shared.where("not differ and not again and id > first").select("id", "place")
        .unionByName(in_text)
        .unionByName(mixed.where("id > earliest").select("id", "place"))
    )
    start, count = F.shiftright("place", 14), F.shiftright("place", 7).bitwiseAND(127)
    whole = whole.select("id", start.alias("start"), (start + count + length - 1).alias("stop"))
    return whole.unionByName(_sorted_ranges(docs, mixed.where("id = earliest").select("id", "place", "key"), length))


def _sorted_ranges(docs: DataFrame, mixed: DataFrame, length: int) -> DataFrame:
    """Compare the strings around anchors whose surroundings differ."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                text = unpack.decompress(part.column("packed")[0].as_py())
                places, keys = part.column("places")[0].values, part.column("keys")[0].values
                where = places.to_numpy()
                around = [text[s : s + n + length - 1] for s, n in zip((where >> 14).tolist(), (where >> 7 & 127).tolist())]
                yield pa.RecordBatch.from_arrays([pa.array([part.column("id")[0].as_py()] * len(places), pa.int64()), places, keys, pa.array(around, pa.binary())], ["id", "place", "key", "around"])

    wanted = mixed.groupBy("id").agg(F.collect_list("place").alias("places"), F.collect_list("key").alias("keys"))
    around = packed(docs).join(wanted, "id").mapInArrow(cut, "id long, place long, key long, around binary")
    around = through_parquet(around, "repeats-around")
    sizes = around.groupBy("key").agg(F.count("*").alias("n"))
    many = through_parquet(sizes.where(F.col("n") > SORTED_TOGETHER).select("key"), "repeats-many")
    tasks = F.greatest(F.lit(1), F.lit(around.count() // (2 * SORTED_TOGETHER)))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("place", "ascending")])
        data, ends = utf8_like(group.column("around"))
        place, ids, keys = (group.column(n).to_numpy() for n in ("place", "id", "key"))
        counts, lead = place >> 7 & 127, place & 127
        out: list[pa.Table] = []
        heads = np.cumsum(np.unique(keys, return_counts=True)[1])  # whole anchors at a time
        by_key, done = np.argsort(keys, kind="stable"), 0
        while done < len(keys):
            stop = max(int(heads[np.searchsorted(heads, done, "right")]), int(heads[max(np.searchsorted(heads, done + 4096, "right") - 1, 0)]))
            rows = np.sort(by_key[done:stop])
            done = stop
            step = np.arange(counts[rows].sum()) - np.repeat(np.cumsum(counts[rows]) - counts[rows], counts[rows])
            owner = np.repeat(rows, counts[rows])
            _, number = np.unique(keys[owner], return_inverse=True)
            ahead = number * 256 + (lead[owner] - step + 128)  # equal strings have their anchor in the same place
            low = ends[rows].min()
            order, again = sort_suffixes(data[low : ends[rows + 1].max()], ends[owner] + step - low, ahead, length)
            gone = np.sort(order[again])
            start = (place[owner[gone]] >> 14) + step[gone]
            if len(gone):
                new = np.concatenate(([True], (np.diff(gone) != 1) | (np.diff(owner[gone]) != 0)))
                last = np.concatenate((np.flatnonzero(new)[1:] - 1, [len(gone) - 1]))
                out.append(pa.table({"id": ids[owner[gone[new]]], "start": start[new], "stop": start[last] + length}))
        schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
        return pa.concat_tables(out) if out else schema.empty_table()

    few = around.join(many, "key", "left_anti").withColumn("task", F.pmod(F.xxhash64("key"), tasks))
    ranges = few.groupBy("task").applyInArrow(compare, "id long, start long, stop long")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                data, ends = utf8_like(part.column("around"))
                place, ids = part.column("place").to_numpy(), part.column("id").to_numpy()
                counts = place >> 7 & 127
                step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                owner = np.repeat(np.arange(len(place)), counts)
                at, names = ends[owner] + step, []
                for turn in (np.uint64(0), GOLD):  # two independent hashes name a string
                    sums = prefix_hashes(scramble(_BYTES[data] + turn))
                    names.append(pa.array(((sums[at + length] - sums[at]) * powers(len(data))[1][at]).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[owner]), pa.array((place >> 14)[owner] + step), *names], ["id", "start", "h1", "h2"])

    each = around.join(many, "key", "left_semi").mapInArrow(strings, "id long, start long, h1 long, h2 long")
    each = through_parquet(each, "repeats-strings")
    first = each.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = each.join(first, ["h1", "h2"])
    inside = later.where("id = first").groupBy("h1", "h2").agg(F.min("start").alias("from"))
    later = later.join(inside, ["h1", "h2"]).where("id > first or start > from")
    return ranges.unionByName(later.select("id", "start", (F.col("start") + length).alias("stop")))


def utf8_like(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column in one array, and where each value begins (and the last ends)."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = whole.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum([0, *map(len, values)])


def packed(docs: DataFrame) -> DataFrame:
    """``id, packed``: the texts' bytes, compressed for the way through a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for part in slices(batch, "text", 8 << 20):
                texts = [packer.compress((t or "").encode()) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.binary())], ["id", "packed"])

    return docs.mapInArrow(pack, "id long, packed binary")


def without_repeats(docs: DataFrame, length: int = 100, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id, n_bytes, removed, kept`` for every row: the size of the text in UTF-8, the
    removed runs of bytes as ``(start, stop)``, and the bytes that remain.

    A byte is removed if a string of ``length`` bytes (100 to 127) that covers it
    also starts earlier: in a row with a smaller id, or further up in the same text. Strings are
    judged on the texts as given, never across texts. NULL is an empty text;
    texts shorter than ``length`` stay whole. Ids must be unique.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    ranges = repeated_ranges(source, length).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                sizes, removed, kept = [], [], []
                for data, found in zip(part.column("packed").to_pylist(), part.column("ranges").to_pylist()):
                    data, runs = unpack.decompress(data), []
                    for r in sorted((r["start"], r["stop"]) for r in found or []):
                        if runs and r[0] <= runs[-1][1]:
                            runs[-1][1] = max(runs[-1][1], r[1])
                        else:
                            runs.append([*r])
                    edges = [0, *(x for r in runs for x in r), len(data)]
                    sizes.append(len(data))
                    removed.append([{"start": a, "stop": b} for a, b in runs])
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    joined = packed(source).join(ranges, "id", "left")
    return joined.mapInArrow(remove, "id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes seen before."""
    found = without_repeats(read_table(spark, base, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes",
        F.expr("aggregate(removed, 0L, (n, r) -> n + r.stop - r.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
