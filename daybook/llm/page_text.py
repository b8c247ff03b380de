"""Extracting the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks, each with the path of tags around it. A
bidirectional LSTM reads the whole sequence, so a block is judged by its tags,
its words and everything before and after it. It is trained on pages whose own
markup names the article and what is not part of it; some of the training
sequences hide those names, so that words and surroundings must do.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.learning import Adam, sigmoid
from daybook.llm.texts import utf8, words
from daybook.sources.tables import read_table

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 12
INPUTS = PATH_SIZE + WORD_SIZE + 4
#: Pages that the labeller is trained on, at most.
SAMPLE_PAGES = 250

NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is never text of the page.
SILENT = frozenset("title script style template noscript textarea select option button svg math iframe object canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: A new one of these ends an open one: list items, table cells and rows, terms.
SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"},
}
LISTS = frozenset("ul ol dl table".split())
GROUPED = LISTS.union(SIBLINGS)
#: What can stand in a page's head; anything else ends it, since its end tag may be left out.
HEAD = frozenset("title base link meta style script noscript template basefont bgsound".split())

#: Names in markup that mark the article, and those that mark everything else.
ARTICLE = frozenset("article main articlebody post entry story content body-text post-content entry-content article-body".split())
OTHER = frozenset(
    """nav navigation menu header footer aside sidebar form ad ads advert adverts advertisement banner promo sponsored cookie cookies
    consent notice alert popup modal newsletter subscribe comment comments reply replies respond related share social breadcrumb
    breadcrumbs pagination widget copyright login search toolbar complementary contentinfo""".split()
)


class Tags:
    """Finds a page's tags and comments from left to right, however broken its markup, in
    time that grows with its length alone.

    Where a tag ends depends on the quotes before it. That is worked out once for all
    places, from the end of the page, so a tag that never ends is known at its start.
    """

    _gap = re.compile(r"[\s/>]")
    _start = re.compile(r"<(/?)[a-zA-Z]")

    def __init__(self, page: str):
        self.page, self.gap, self.open_end = page, -1, False
        self.marks = [m.start() for m in re.finditer("[>\"']", page)]
        self.ends = [-1] * len(self.marks)
        free = double = single = -1  # the end of a tag as seen from outside and inside quotes
        for k in range(len(self.marks) - 1, -1, -1):
            mark = page[self.marks[k]]
            if mark == ">":
                free = self.marks[k]
            elif mark == '"':
                free, double = double, free
            else:
                free, single = single, free
            self.ends[k] = free

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """The first tag from ``at`` on: where it starts and ends, whether it closes, its name
        (empty for a comment or declaration) and its attributes. ``at`` never decreases."""
        page = self.page
        while (at := page.find("<", at)) >= 0:
            if page.startswith("<!--", at):
                end = page.find("-->", at + 4)
                return at, end + 3 if end >= 0 else len(page), False, "", ""
            if page[at + 1 : at + 2] in ("!", "?") and not self.open_end:
                end = page.find(">", at + 2)
                if end >= 0:
                    return at, end + 1, False, "", ""
                self.open_end = True
            elif tag := self._start.match(page, at):
                if self.gap < tag.end():
                    gap = self._gap.search(page, tag.end())
                    self.gap = gap.start() if gap else len(page)
                mark = bisect_left(self.marks, self.gap)
                if mark < len(self.marks) and self.ends[mark] >= 0:
                    end = self.ends[mark]
                    return at, end + 1, bool(tag[1]), page[tag.end() - 1 : self.gap].lower(), page[self.gap : end]
            at += 1
        return None


@lru_cache(maxsize=100_000)
def _meaning(names: tuple[str, ...]) -> tuple[int, bool, bool]:
    """Hashed names as bits, and whether any marks the article or something else."""
    parts = {part for name in names for part in (name, *re.split(r"[-_]+", name))}
    bits = 0
    for part in parts:
        bits |= 1 << crc32(part.encode()) % PATH_SIZE
    return bits, not ARTICLE.isdisjoint(names), not OTHER.isdisjoint(parts)


class Around:
    """The names around a block, from the outside in. Blocks share what is around them all,
    so a deeply nested page takes no more room than its tags."""

    __slots__ = ("outer", "names", "bits", "article", "other")

    def __init__(self, outer: Around | None = None, names: tuple[str, ...] = ()):
        self.outer, self.names = outer, names
        self.bits, self.article, self.other = _meaning(names)
        if outer:
            self.bits |= outer.bits
            self.article, self.other = self.article or outer.article, self.other or outer.other

    def __iter__(self) -> Iterator[str]:
        levels, level = [], self
        while level:
            levels.append(level.names)
            level = level.outer
        return chain.from_iterable(reversed(levels))

    def __eq__(self, names: object) -> bool:
        return tuple(self) == tuple(names)

    __hash__ = object.__hash__


Block = tuple[Around, str, int]


def text_blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order: the names around each (tags, classes, ids
    and roles, from the outside in), its text with references decoded and white
    space made single, and how many of its characters are in links."""
    path: list[tuple[str, Around]] = []
    nested: list[str] = []  # the open ones that list items, cells and terms can end or stand in
    opened: Counter[str] = Counter()
    endless: set[str] = set()
    outside_all, tags = Around(), Tags(page)
    parts: list[str] = []
    linked, at, silent, in_head = 0, 0, "", False

    def close(tag: str) -> None:
        """End the innermost open ``tag`` and all that is open in it."""
        while opened[tag]:
            last = path.pop()[0]
            opened[last] -= 1
            if last in GROUPED:
                nested.pop()
            if last == tag:
                break

    def block() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            yield path[-1][1] if path else outside_all, text, linked
        parts.clear()
        linked = 0

    def heard(raw: str) -> None:
        nonlocal linked
        if raw and not silent:
            text = html.unescape(raw)
            parts.append(text)
            if opened["a"]:
                linked += len(text)

    while found := tags.after(at):
        start, end, closes, tag, attributes = found
        heard(page[at:start])
        at = end
        if not tag:
            continue
        if silent:
            outside = in_head and tag in ("head", "body")  # ends what the head left open
            if closes and tag == silent or outside:
                silent = ""
            if not outside:
                continue
        in_head = tag == "head" and not closes or in_head and tag in HEAD
        if tag == "head":
            yield from block()
            continue
        if tag in VOID:
            if tag == "br":
                parts.append(" ")
            elif tag not in INLINE:
                yield from block()
            continue
        if tag in SILENT:
            if not closes and not attributes.rstrip().endswith("/"):
                if tag not in INLINE:
                    yield from block()
                silent = tag
                if tag in ("script", "style", "textarea"):  # markup inside is no markup
                    last = None if tag in endless else re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                    if last or not in_head:
                        at, silent = (last.end() if last else len(page)), ""
                    if not last:
                        endless.add(tag)
            continue
        if tag not in INLINE:
            yield from block()
        if closes:
            close(tag)
            continue
        if tag not in INLINE:  # a block ends an open paragraph and what is open in it
            close("p")
        if tag in SIBLINGS:
            ended = next((t for t in reversed(nested) if t in SIBLINGS[tag] or t in LISTS), "")
            if ended in SIBLINGS[tag]:
                close(ended)
        named = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
        opened[tag] += 1
        if tag in GROUPED:
            nested.append(tag)
        path.append((tag, Around(path[-1][1] if path else None, (tag, *named.split()))))
    heard(page[at:])
    yield from block()


def features(blocks: list[Block]) -> np.ndarray:
    """What the network sees of each block."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    hashes, starts = words(*utf8(pa.array([text for _, text, _ in blocks], pa.string())))
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(blocks)), counts)
    bag = np.bincount(owner * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(np.int64), minlength=len(blocks) * WORD_SIZE)
    out[:, PATH_SIZE:-4] = bag.reshape(len(blocks), WORD_SIZE) / np.maximum(counts, 1)[:, None]
    length = np.array([len(text) for _, text, _ in blocks])
    out[:, -4] = np.log1p(length) / 6
    out[:, -3] = np.minimum(np.array([linked for _, _, linked in blocks]) / np.maximum(length, 1), 1)
    out[:, -2] = np.array([text[-1] in ".!?:;\"”»" for _, text, _ in blocks])
    out[:, -1] = 1
    bits = np.frombuffer(b"".join(around.bits.to_bytes(PATH_SIZE // 8, "little") for around, _, _ in blocks), np.uint8)
    out[:, :PATH_SIZE] = np.unpackbits(bits.reshape(len(blocks), -1), axis=1, bitorder="little") if len(blocks) else 0
    return out


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self) -> None:
        random = np.random.default_rng(3)
        small = lambda *shape: (random.standard_normal(shape) * 0.15).astype(np.float32)
        self.params = {k + d: v for d in "fb" for k, v in (("x", small(INPUTS, 4 * HIDDEN)), ("u", small(HIDDEN, 4 * HIDDEN)), ("o", small(HIDDEN)))}
        self.params["c"] = np.zeros(1, np.float32)

    def _read(self, x: np.ndarray, inside: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; lanes stand still outside their sequence."""
        given, u = x @ self.params["x" + way], self.params["u" + way]
        state = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            raw = given[t] + state @ u
            i, f, o = np.split(sigmoid(raw[:, : 3 * HIDDEN] + np.repeat(np.float32([0, 1, 0]), HIDDEN)), 3, axis=1)
            g = np.tanh(raw[:, 3 * HIDDEN :])
            new = f * cell + i * g
            if keep is not None:
                keep.append((t, state, cell, i, f, o, g, new))
            on = inside[t][:, None]
            cell, state = np.where(on, new, cell), np.where(on, o * np.tanh(new), state)
            out[t] = state
        return out

    def scores(self, x: np.ndarray, inside: np.ndarray, keep: dict[str, list] | None = None) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """How likely each block is main text; also the hidden states of both directions."""
        states = {d: self._read(x, inside, d, None if keep is None else keep[d]) for d in "fb"}
        return sigmoid(sum(states[d] @ self.params["o" + d] for d in "fb") + self.params["c"]), states

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], passes: int = 6) -> None:
        """``pages``: features and labels (1 text, 0 other, -1 unknown) per page."""
        adam, random = Adam(self.params, 0.02), np.random.default_rng(4)
        for n in range(passes):
            adam.rate = 0.02 / (1 + 0.3 * n)
            order = random.permutation(len(pages))
            for start in range(0, len(order), 32):
                chosen = [pages[k] for k in order[start : start + 32]]
                x, inside = padded([a for a, _ in chosen])
                hide = random.random(len(chosen)) < 0.2
                x[:, hide, :PATH_SIZE] = 0
                y = padded([b[:, None] for _, b in chosen], -1.0)[0][..., 0]
                keep: dict[str, list] = {"f": [], "b": []}
                score, states = self.scores(x, inside, keep)
                used = inside & (y >= 0)
                error = np.where(used, score - y, 0).astype(np.float32) / max(used.sum(), 1)
                grads = {"c": np.array([error.sum()], np.float32)}
                for d in "fb":
                    grads["o" + d] = np.einsum("tb,tbh->h", error, states[d])
                    grads["u" + d], change = np.zeros_like(self.params["u" + d]), np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
                    later = later_cell = np.zeros((x.shape[1], HIDDEN), np.float32)
                    for t, state, cell, i, f, o, g, new in reversed(keep[d]):
                        on = inside[t][:, None]
                        later = later + error[t][:, None] * self.params["o" + d]
                        level = np.tanh(new)
                        dc = np.where(on, later_cell + later * o * (1 - level**2), 0)
                        raw = np.concatenate((dc * g * i * (1 - i), dc * cell * f * (1 - f), np.where(on, later, 0) * level * o * (1 - o), dc * i * (1 - g**2)), axis=1)
                        change[t] = raw
                        grads["u" + d] += state.T @ raw
                        later = np.where(on, raw @ self.params["u" + d].T, later)
                        later_cell = np.where(on, dc * f, later_cell)
                    grads["x" + d] = np.einsum("tbi,tbj->ij", x, change, optimize=True)
                adam.update(grads)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            lanes = max(1, min(len(order), 30_000 // len(pages[order[-1]])))
            chosen, order = order[-lanes:], order[:-lanes]
            score, _ = self.scores(*padded([pages[k] for k in chosen]))
            for lane, k in enumerate(chosen):
                out[k] = score[: len(pages[k]), lane] > 0.5
        return out


def padded(pages: list[np.ndarray], fill: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side (steps x lanes x values), and where each has a value."""
    steps = max(map(len, pages))
    out = np.full((steps, len(pages), pages[0].shape[1]), fill, np.float32)
    for lane, page in enumerate(pages):
        out[: len(page), lane] = page
    return out, np.arange(steps)[:, None] < np.array([len(p) for p in pages])


def known_labels(blocks: list[Block]) -> np.ndarray:
    """What a page's own markup says of its blocks: 1 main text, 0 other, -1 nothing."""
    return np.array([0.0 if around.other else 1.0 if around.article else -1.0 for around, _, _ in blocks])


def renamed(blocks: list[Block], random: np.random.Generator) -> list[Block]:
    """The same blocks with other telling names of the same meaning, since a sample
    of pages never shows all names in use."""
    levels: dict[Around, Around | None] = {}
    for level, _, _ in blocks:
        while level and level not in levels:
            levels[level] = None
            level = level.outer
    names = {n for level in levels for n in level.names}
    new = {n: str(random.choice(sorted(group))) for group in (ARTICLE, OTHER) for n in sorted(names & group)}
    for level in list(levels):
        inner = []  # what is not yet renamed, from the inside out
        while level and not levels[level]:
            inner.append(level)
            level = level.outer
        for level in reversed(inner):
            levels[level] = Around(levels[level.outer] if level.outer else None, tuple(new.get(n, n) for n in level.names))
    return [(levels[around], text, linked) for around, text, linked in blocks]


def learn_pages(pages: DataFrame, column: str = "html", key: str = "page_id", sample: int = SAMPLE_PAGES) -> BlockLabeller:
    """Train on at most ``sample`` whole pages, chosen by a hash of ``key``."""
    place = F.xxhash64(key)
    rows = pages.where(F.col(column).isNotNull())
    # Ids are chosen first, so that only the pages of the sample are sent.
    places = [r[0] for r in rows.select(place.alias("place")).orderBy("place").limit(sample).collect()]
    chosen = rows.where(place.isin(places)).orderBy(place, key, column).limit(sample).select(column)
    parsed = [list(text_blocks(r[0])) for r in chosen.collect()]
    random, model = np.random.default_rng(6), BlockLabeller()
    parsed += [renamed(b, random) for _ in range(2) for b in parsed]
    labelled = [(features(b), known_labels(b)) for b in parsed if b]
    model.train([p for p in labelled if (p[1] >= 0).any()])
    return model


def extract_text(pages: DataFrame, model: BlockLabeller, column: str = "html", into: str = "text") -> DataFrame:
    """Add ``into``: the blocks of main text of each whole page, one per line.

    NULL and empty pages, and pages without main text, give an empty text. A
    column named as ``into`` is replaced; other columns and repeated rows pass
    through, and nothing is shuffled.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in pages.schema if f.name != into]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{into}` string"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                parsed = [list(text_blocks(page or "")) for page in part.column(column).to_pylist()]
                whole = features([b for blocks in parsed for b in blocks])
                labels = sent.value.label(np.split(whole, np.cumsum([len(b) for b in parsed])[:-1]))
                texts = ["\n".join(b[1] for b, good in zip(blocks, label) if good) for blocks, label in zip(parsed, labels)]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(texts, pa.string())], [*(f.name for f in kept), into])

    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, base, "pages")
    found = extract_text(pages.select("page_id", "url", "html"), learn_pages(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
