"""Finding benchmark passages in documents, copied exactly or with a few words changed.

Every place of a document may start a passage the size of a benchmark item.
Comparing each by edit distance is out of reach, so an item is cut into one piece
more than it may have edits.  Wherever the edits fall, they leave a piece as it
was, and a document that holds the item holds that piece word for word.  Around
the pieces found, stretches that share enough words with the item are compared
with it by edit distance.  No passage within the limit is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsmith.llm.words import NOT_ALPHANUMERIC, hash_words, in_slices, mix, text_bytes

#: A passage may differ from its item in this part of the item's words.
EDITS = 0.2
#: Words of the shortest items searched, unless told otherwise; shorter ones are too common to tell.
LEAST_WORDS = 5
#: Benchmark items searched in one pass over the documents.
ITEMS_PER_PASS = 20_000
#: Words around found pieces that are looked up at once.
LOOKED_UP = 1 << 20

#: Scripts that put no spaces between words, and the marks that lengthen or repeat a kana.
UNSPACED = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\x{FF70}\p{Bopomofo}\p{Yi}"
    r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\p{Javanese}\p{Balinese}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}"
)
#: Spaces, stops and brackets that are written with these scripts.
UNSPACED_STOPS = r"\x{3000}-\x{3004}\x{3008}-\x{3020}\x{3030}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}"

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
LEAKS = "array<struct<item_id:bigint,word:bigint,edits:int,likeness:double>>"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and bounds of the texts' words; a character of a script without spaces, with its marks, is a word."""
    data, _ = text_bytes(texts)
    if (data >= 0xE0).any():  # these characters take three bytes or more
        texts = pc.replace_substring_regex(texts, f"[{UNSPACED_STOPS}]+", " ")
        texts = pc.replace_substring_regex(texts, rf"([{UNSPACED}]\p{{M}}*)", r" \1 ")
    return hash_words(texts, NOT_ALPHANUMERIC)


def best_match(item: np.ndarray, stretch: np.ndarray, allowed: int) -> tuple[int, int]:
    """The least edit distance, in words, from the item to any part of the stretch, and where the first such part starts.

    The comparison ends as soon as the distance must exceed ``allowed``.
    """
    steps, backwards = np.arange(len(stretch) + 1), stretch[::-1]
    row = np.zeros(len(steps), np.int64)  # a part may end anywhere
    for k, word in enumerate(item[::-1], 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (backwards != word))
        row = np.minimum.accumulate(np.concatenate([[k], best]) - steps) + steps
        if row.min() > allowed:
            return allowed + 1, 0
    return int(row.min()), len(stretch) - int(np.flatnonzero(row == row.min())[-1])


def _run_hashes(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(length, hashes of all runs of so many words) for each length up to ``longest``."""
    hashes = words
    for length in range(1, longest + 1):
        yield length, hashes
        hashes = mix(hashes[:-1] * _SPREAD + words[length:])


class _Filter:
    """Tells fast which hashes cannot be among the given ones."""

    def __init__(self, hashes: np.ndarray):
        bits = max(16, len(hashes).bit_length() + 4)
        self.mask = np.uint64((1 << bits) - 1)
        self.seen = np.zeros(1 << bits, dtype=bool)
        self.seen[(hashes & self.mask).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return self.seen[(hashes & self.mask).astype(np.int64)]


class Searcher:
    """Finds the passages of texts that match one of a set of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str], least_words: int = LEAST_WORDS):
        words, bounds = _words(pa.array(texts, pa.string()))
        long = np.flatnonzero(np.diff(bounds) >= max(least_words, 1))
        self.ids, self.items = [ids[n] for n in long], [words[bounds[n] : bounds[n + 1]] for n in long]
        self.lengths = np.diff(bounds)[long]
        self.allowed = (EDITS * self.lengths).astype(np.int64)
        owner = np.repeat(np.arange(len(long)), self.lengths)
        self.may_share = _Filter(mix(np.concatenate([words[:0], *self.items]) + owner.astype(np.uint64) * _SPREAD))

        pieces = self.allowed + 1
        item = np.repeat(np.arange(len(long)), pieces)
        k = np.arange(len(item)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = k * self.lengths[item] // pieces[item]
        size = (k + 1) * self.lengths[item] // pieces[item] - start
        #: By length of the pieces: a filter, their hashes in order, and the item and place each is from.
        self.pieces: dict[int, tuple[_Filter, np.ndarray, np.ndarray, np.ndarray]] = {}
        for length, hashes in _run_hashes(words, int(size.max(initial=0))):
            some = np.flatnonzero(size == length)
            keys = hashes[bounds[long[item[some]]] + start[some]]
            order = np.argsort(keys, kind="stable")
            if len(some):
                self.pieces[length] = _Filter(keys), keys[order], item[some][order], start[some][order]

    def _places(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows (text, item, place): where an item would start by a piece of it that a text holds, in order."""
        found = [np.zeros((0, 3), np.int64)]
        for length, hashes in _run_hashes(words, max(self.pieces, default=0)):
            if length not in self.pieces:
                continue
            may, keys, item, start = self.pieces[length]
            at = np.flatnonzero(may(hashes))
            low, high = np.searchsorted(keys, hashes[at]), np.searchsorted(keys, hashes[at], "right")
            count = high - low
            at = np.repeat(at, count)
            piece = np.arange(len(at)) + np.repeat(low - np.cumsum(count) + count, count)
            found.append(np.stack([np.searchsorted(bounds, at, "right") - 1, item[piece], at - start[piece]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def _shared(self, words: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How many words from ``low`` to ``high`` are also in the item, at most."""
        sizes = high - low
        ends, shared = np.cumsum(sizes), np.zeros(len(item), np.int64)
        for part in np.split(np.arange(len(item)), np.flatnonzero(np.diff(ends // LOOKED_UP)) + 1) if len(item) else ():
            firsts = np.cumsum(sizes[part]) - sizes[part]
            at = np.arange(sizes[part].sum()) + np.repeat(low[part] - firsts, sizes[part])
            owner = np.repeat(item[part], sizes[part]).astype(np.uint64)
            shared[part] = np.add.reduceat(self.may_share(mix(words[at] + owner * _SPREAD)).astype(np.int64), firsts)
        return shared

    def __call__(self, texts: pa.Array) -> list[list[dict]]:
        words, bounds = _words(texts)
        text, item, place = self._places(words, bounds).T
        low = np.maximum(place - self.allowed[item], bounds[text])
        high = np.minimum(place + self.lengths[item] + self.allowed[item], bounds[text + 1])
        # Each edit changes one word of the item at most.
        near = self._shared(words, item, low, high) >= self.lengths[item] - self.allowed[item]
        text, item, low, high = text[near], item[near], low[near], high[near]
        # Stretches that overlap are compared as one.
        apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (low[1:] > high[:-1])
        first, last = np.flatnonzero(np.append(True, apart)[: len(text)]), np.flatnonzero(np.append(apart, True)[: len(text)])

        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        for t, n, a, b in zip(text[first].tolist(), item[first].tolist(), low[first].tolist(), high[last].tolist()):
            edits, start = best_match(self.items[n], words[a:b], int(self.allowed[n]))
            known = found[t].get(self.ids[n])
            if edits <= self.allowed[n] and (known is None or edits < known["edits"]):
                likeness = 1 - edits / len(self.items[n])
                found[t][self.ids[n]] = dict(item_id=self.ids[n], word=int(a + start - bounds[t]), edits=edits, likeness=likeness)
        return [sorted(leaks.values(), key=lambda leak: (leak["word"], leak["item_id"])) for leaks in found]


def _finder(ids: list[int], texts: list[str], least_words: int):
    kept: list[Searcher] = []
    kinds = [("item_id", pa.int64()), ("word", pa.int64()), ("edits", pa.int32()), ("likeness", pa.float64())]

    def find(documents: pa.Array) -> pa.Array:
        if not kept:
            kept.append(Searcher(ids, texts, least_words))
        return pa.array(kept[0](documents), pa.list_(pa.struct(kinds)))

    return in_slices(find)


def leak_finders(benchmark: DataFrame, least_words: int = LEAST_WORDS, item: str = "item_id", text: str = "text") -> Iterator:
    """Functions from a text column to its ``LEAKS``, each for a part of the benchmark of bounded size.

    All texts of one item are in the same part.
    """
    items = benchmark.filter(F.col(text).isNotNull()).select(F.col(item).alias("id"), F.col(text).alias("text"))
    passes = -(-items.count() // ITEMS_PER_PASS)
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).collect()
        yield F.arrow_udf(_finder([r["id"] for r in part], [r["text"] for r in part], least_words), LEAKS)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, item_id, word, edits, likeness): each benchmark item that a document contains, at its best match.

    Words are digits and letters, A-Z read as a-z; in scripts without spaces,
    such as Chinese, Japanese and Thai, each character is one.  A passage may
    differ from its item by inserted, deleted or replaced words, up to a fifth of
    the item's words, so one of fewer than five words matches only as it is.  Null
    texts and items of fewer than ``least_words`` words match nothing.
    """
    found = [docs.select(key, F.inline(find(text))) for find in leak_finders(benchmark, least_words)]
    if not found:
        return docs.limit(0).select(key, F.inline(F.lit(None).cast(LEAKS)))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_leaking(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS, text: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""

    def clean(leaks: Column) -> Column:
        return F.size(leaks) == 0

    for find in leak_finders(benchmark, least_words):
        docs = docs.filter(clean(find(text)))
    return docs
