"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

Texts are cut into words; new words of equal length advance together through
one Viterbi search on numpy arrays: hashes of all substrings are looked up
among the sorted piece keys, and the best way to reach each position leaves a
backpointer. Vocabularies trained by merging (BPE) take the same search with
one more rule for neighbouring pieces, which makes the result that of the
merges themselves.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.texts import GOLD, powers, prefix_hashes, scramble, slices, utf8
from daybook.sources.tables import read_table

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER, BYTE = 1, 2, 4, 6
_BASE = np.uint64(0x2545F4914F6CDD1D)
#: Distinct words a worker keeps with their pieces before it starts afresh.
KEPT_WORDS = 250_000
#: Longer words are cut where no piece can span.
LONG_WORD = 24


class Vocabulary:
    """Pieces, scores and byte pieces of a model file, as arrays.

    Supports models that leave texts as they are (identity normalisation, one
    space put before the text, byte pieces for unknown characters), so that
    decoding gives back every text exactly.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that do not alter texts can be decoded exactly")
        self.size = len(spec.pieces)
        self.merges = spec.trainer_spec.model_type == BPE
        byte_ids = [i for i, p in enumerate(spec.pieces) if p.type == BYTE]
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte pieces for unknown characters")
        self.byte_ids = np.array(sorted(byte_ids, key=lambda i: int(spec.pieces[i].piece[1:-1], 16)), np.int32)
        self.bytes = [p.piece.replace(SPACE, " ").encode() if p.type in (NORMAL, USER) else b"" for p in spec.pieces]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        self.has_prefix = spec.normalizer_spec.add_dummy_prefix
        texts = {p.piece.replace(SPACE, " "): i for i, p in enumerate(spec.pieces) if p.type in (NORMAL, USER)}
        self.scores = np.append(np.array([p.score for p in spec.pieces], np.float64), 0.0)
        self.scores[-1] = self.scores[list(texts.values())].min() - 10  # an unknown character
        # Piece i is formed last from left[i] and right[i]; both are i for single characters.
        self.left = np.arange(self.size + 1)
        self.right = np.arange(self.size + 1)
        self.rank = np.full(self.size + 1, -1.0)
        if self.merges:
            texts = self._learn_merges(texts)
        self.pairs = np.unique(np.array([hash_pair(t[i], t[i + 1]) for t in texts for i in range(len(t) - 1)], np.int64))
        self.longest = max(map(len, texts))
        keys = np.array([_text_hash(t) for t in texts], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(list(texts.values()))[order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces share a hash")
        self.known_pairs, self.known_apart = np.full(1 << 21, -1), np.zeros(1 << 21, bool)
        self.seen = np.zeros(1 << 20, bool)  # first bits that any key has
        self.seen[self.keys >> np.uint64(44)] = True
        lengths = np.zeros(self.size + 1, np.int64)
        hashes = np.zeros(self.size + 1, np.uint64)
        for t, i in texts.items():
            lengths[i], hashes[i] = len(t), _raw_hash(t)
        self.hashes, self.shift = hashes, np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(self.longest, _BASE))))[lengths]

    def _learn_merges(self, texts: dict[str, int]) -> dict[str, int]:
        """Replay the merges inside each piece; pieces they never form are left out."""
        reached = {}
        for text, i in texts.items():
            parts = list(text)
            last = (i, i)
            while len(parts) > 1:
                pairs = [(-self.scores[texts[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in texts]
                if not pairs:
                    break
                k = min(pairs)[1]
                last = (texts.get(parts[k], self.size), texts.get(parts[k + 1], self.size))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 1:
                reached[text] = i
                if len(text) > 1:
                    self.left[i], self.right[i] = last
                    self.rank[i] = -self.scores[i]
        return reached

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes; the id ``size`` where there is none."""
        out = np.full(hashes.shape, self.size, np.int32)
        likely = np.nonzero(self.seen[hashes >> np.uint64(44)])
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        out[likely] = np.where(self.keys[at] == wanted, self.ids[at], self.size)
        return out

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """:meth:`stay_apart`, with the answers for common pairs kept."""
        pair = a.astype(np.int64) * (self.size + 1) + b
        slot = (pair.view(np.uint64) * GOLD >> np.uint64(43)).astype(np.int64)
        new = np.flatnonzero(self.known_pairs[slot] != pair)
        out = self.known_apart[slot]
        if len(new):
            out[new] = self.stay_apart(a[new], b[new])
            self.known_pairs[slot[new]] = pair[new]
            # Of pairs that share a slot one stays; its answer must be the one kept.
            kept = new[self.known_pairs[slot[new]] == pair[new]]
            self.known_apart[slot[kept]] = out[kept]
        return out

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between neighbours ``a`` and ``b``.

        Both are taken apart again, the later merge first. A merge over the
        border happens if it ranks before the one that was just undone; of
        equal ranks the one further left comes first.
        """
        ok = np.ones(len(a), bool)
        at, limit = np.arange(len(a)), np.full(len(a), np.inf)
        at = at[(a < self.size) & (b < self.size)]
        a, b, limit = a[at], b[at], limit[at]
        while len(at):
            joined = self.find(scramble(self.hashes[a] * self.shift[b] + self.hashes[b]))
            crossed = (joined < self.size) & (-self.scores[joined] < limit)
            ok[at[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            more = ~crossed & (np.maximum(ra, rb) >= 0)
            at, a, b, ra, rb = at[more], a[more], b[more], ra[more], rb[more]
            undo_a = ra > rb
            limit = np.where(undo_a, ra, np.nextafter(rb, np.inf))
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return ok

    def cut(self, word: str) -> list[str]:
        """Cut a word where no piece holds the characters on both sides."""
        codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
        apart = np.flatnonzero(~np.isin(codes[:-1] << 21 | codes[1:], self.pairs)) + 1
        return [word[a:b] for a, b in zip([0, *apart], [*apart, len(word)])]

    def search(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of words of one common length: all ids in one array, and how
        many each word has."""
        n, length = len(texts), len(texts[0])
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(n, length)
        values = scramble((codes.astype(np.uint64) + np.uint64(1)) * GOLD)
        most, rows = min(self.longest, length), np.arange(n)
        found = np.full((n, length + 1, most + 1), self.size, np.int32)  # by end and length
        rolling = np.zeros((n, length), np.uint64)
        for k in range(1, most + 1):
            rolling = rolling[:, : length - k + 1] * _BASE + values[:, k - 1 :]
            found[:, k:, k] = self.find(scramble(rolling))
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        last = np.full((n, length + 1), self.size, np.int32)  # the piece that ends here
        came = np.zeros((n, length + 1), np.int64)  # and where it begins
        for end in range(1, length + 1):
            sizes = np.arange(1, min(most, end) + 1)
            piece, before = found[:, end, 1 : len(sizes) + 1], best[:, end - sizes]
            score = np.where((piece < self.size) | (sizes == 1), before + self.scores[piece], -np.inf)
            if self.merges:
                row, k = np.nonzero((score > -np.inf) & (sizes < end))
                apart = self.apart(last[row, end - sizes[k]], piece[row, k])
                score[row[~apart], k[~apart]] = -np.inf
            k = score.argmax(axis=1)
            best[:, end], last[:, end], came[:, end] = score[rows, k], piece[rows, k], end - sizes[k]
        steps, end = [], np.full(n, length)
        while end.any():
            piece = last[rows, end].astype(np.int64)
            unknown = (piece == self.size) & (end > 0)
            piece[unknown] += 1 + codes[rows[unknown], end[unknown] - 1]
            steps.append(np.where(end > 0, piece, -1))
            end = came[rows, end]
        taken = np.stack(steps[::-1], axis=1)
        return self._with_bytes(taken[taken >= 0], (taken >= 0).sum(axis=1))

    def _with_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put byte pieces in place of unknown characters, which stand above ``size``."""
        codes = ids - self.size - 1
        if not (codes >= 0).any():
            return ids.astype(np.int32), counts
        width = np.where(codes < 0, 1, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
        starts = np.cumsum(width) - width
        out = np.repeat(ids, width)
        for code in np.unique(codes[codes >= 0]):
            for k, value in enumerate(chr(code).encode()):
                out[starts[codes == code] + k] = self.byte_ids[value]
        owner = np.repeat(np.arange(len(counts)), counts)
        return out.astype(np.int32), np.bincount(owner, width, len(counts)).astype(np.int64)


def hash_pair(a: str, b: str) -> int:
    return ord(a) << 21 | ord(b)


def _raw_hash(text: str) -> np.uint64:
    values = scramble((np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)) * GOLD)
    out = np.zeros(1, np.uint64)
    for v in values:
        out = out * _BASE + v
    return out[0]


def _text_hash(text: str) -> np.uint64:
    return scramble(np.array([_raw_hash(text)]))[0]


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Runs of ``values`` one after another."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)]


class Encoder:
    """Encodes many texts, searching each distinct word once.

    A word is a run of spaces and what follows it up to the next space. Words are
    known by the hashes of their bytes, kept sorted with the ids of their pieces, so
    a text is looked up whole and only words not met before become Python strings.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.piece_bytes = np.frombuffer(b"".join(vocabulary.bytes), np.uint8)
        self.piece_sizes = np.array([len(x) for x in vocabulary.bytes])
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def _search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of these words: all ids in one array, and how many each word has."""
        parts = [self.vocabulary.cut(w) if len(w) > LONG_WORD else (w,) for w in words]
        by_length: dict[int, list[str]] = {}
        for part in sorted(set(chain.from_iterable(parts))):
            by_length.setdefault(len(part), []).append(part)
        found, order = [], []
        for length, group in by_length.items():
            step = max(1, 100_000 // length)
            found += [self.vocabulary.search(group[i : i + step]) for i in range(0, len(group), step)]
            order += group
        number = dict(zip(order, range(len(order))))
        ids, counts = (np.concatenate(x) for x in zip(*found))
        at = np.fromiter((number[part] for cut in parts for part in cut), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(cut) for cut in parts])
        return gather(ids, (np.cumsum(counts) - counts)[at], counts[at]), np.bincount(owner, counts[at], len(words)).astype(np.int32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Keep the pieces of new words; ``keys`` are their sorted hashes."""
        ids, counts = self._search(words)
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(counts, dtype=np.int64) - counts)
        self.counts, self.keys = np.insert(self.counts, at, counts), np.insert(self.keys, at, keys)
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (and the last end)."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        if self.vocabulary.has_prefix:
            column = pc.if_else(pc.greater(pc.binary_length(column), 0), pc.binary_join_element_wise(" ", column, ""), column)
        data, ends = utf8(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        begins[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(data))
        sums = prefix_hashes(scramble((data + np.uint64(1)) * GOLD))
        hashes = scramble((sums[stops] - sums[starts]) * powers(len(data))[1][starts] + (stops - starts).astype(np.uint64) * GOLD)
        keys, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_WORDS or len(self.ids) > 8 * KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            whole = data.tobytes()
            self._learn(keys[new], [whole[starts[i] : stops[i]].decode() for i in first[new]])
            at = np.searchsorted(self.keys, keys)
        at = at[word]
        taken = self.counts[at].astype(np.int64)
        return gather(self.ids, self.starts[at], taken), np.concatenate(([0], np.cumsum(taken)))[np.searchsorted(starts, ends)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts that these ids stand for; ``ends`` as given by :meth:`encode`."""
        sizes = self.piece_sizes[ids]
        data = gather(self.piece_bytes, (np.cumsum(self.piece_sizes) - self.piece_sizes)[ids], sizes).tobytes()
        at = np.concatenate(([0], np.cumsum(sizes)))[ends].tolist()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]
        return [t[1:] if t[:1] == " " else t for t in texts] if self.vocabulary.has_prefix else texts


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    return Encoder(Vocabulary(model))


def read_model(path: str | None = None) -> bytes:
    """A model file, read where the job is started; by default the BPE vocabulary
    in the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _replaced(docs: DataFrame, added: dict[str, str]) -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in added]
    return ", ".join([*kept, *(f"`{k}` {v}" for k, v in added.items())])


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``, the ids of the pieces of each whole text.

    NULL texts have NULL ids and empty ones none. Other columns and repeated
    rows pass through; a column named as ``into`` is replaced. Nothing is
    shuffled, and the model file is the only thing sent to the tasks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model)
        for batch in batches:
            for part in slices(batch, text, 1 << 19):
                texts = part.column(text)
                ids, ends = coder.encode(texts)
                column = pa.ListArray.from_arrays(
                    pa.array(ends.astype(np.int32), mask=np.append(np.asarray(texts.is_null()), False)), pa.array(ids)
                )
                names = [n for n in part.schema.names if n != into]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), column], [*names, into])

    return docs.mapInArrow(encode, _replaced(docs, {into: "array<int>"}))


def decode_pieces(tokens: DataFrame, model: bytes, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """Add ``into``, the text that the ids of each row stand for: the exact inverse
    of :func:`encode_pieces`. NULL ids give NULL."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model)
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                lists = part.column(ids)
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                texts = coder.decode(lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(counts))))
                names = [n for n in part.schema.names if n != into]
                column = pa.array(texts, pa.string(), mask=np.asarray(lists.is_null()))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), column], [*names, into])

    return tokens.mapInArrow(decode, _replaced(tokens, {into: "string"}))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token ids, their number, and whether decoding them gives
    back the text."""
    docs = read_table(spark, base, "documents").selectExpr("doc_id", "text", "text as original")
    model = read_model()
    back = decode_pieces(encode_pieces(docs, model), model)
    return back.selectExpr(
        "doc_id", "coalesce(size(token_ids), 0) as n_tokens", "token_ids", "text <=> original as round_trip"
    )
