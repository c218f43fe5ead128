"""Finding and collapsing stretches of a text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one ``period`` words
before it, which holds at least four periods and cannot be made longer.  Where a
run begins, the text from there on and the text one period later share all words
up to the run's end, and differ in the word before: a maximal pair.  So runs are
read off the maximal pairs whose distance is at most a third of what they share:

1. The suffixes of a text are sorted by prefix doubling; neighbours in that
   order give the lengths of shared prefixes.
2. Intervals of suffixes that share a prefix form a tree.  Going up from its
   leaves, the positions of two subtrees are joined, the smaller into the larger,
   and each joined position looks for partners with another word on their left.
3. Within reach, the places of one prefix lie a constant step apart, and all but
   the first have the same word on their left.  So the sorted places of an
   interval serve as the lists of both left-word classes, and one look to each
   side finds the pair.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsmith.llm.words import in_slices

#: A run holds at least so many periods, and at least so many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: What the suffixes of the shortest run share: five words, one word apart.
LEAST_SHARED = LEAST_WORDS - 1

RUNS = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _repeats_itself(words: np.ndarray) -> bool:
    """False when no ``LEAST_SHARED`` words in a row occur twice, so that there can be no run."""
    size = len(words) - LEAST_SHARED + 1
    if size < 2:
        return False
    grams = np.zeros(size, np.int64)
    for k in range(LEAST_SHARED):
        grams = grams * np.int64(0x5851F42D4C957F2D) + words[k : k + size]
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of every suffix in sorted order, and how many words each shares with the one before it."""
    n, size = len(words), 1
    rank = np.append(words, -1)  # the text's end sorts before every word
    levels = []
    while True:
        levels.append((size, rank.astype(np.int32)))
        after = np.full(n, -1, np.int64)
        after[: n - size] = rank[size:n]
        key = rank[:n] * np.int64(n + 1) + after + 1
        order = np.argsort(key)
        fresh = np.diff(key[order], prepend=-1) != 0
        rank = np.full(n + 1, -1, np.int64)
        rank[order] = np.cumsum(fresh) - 1
        size *= 2
        if fresh.all() or size >= n:
            break
    one, other = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, np.int64)
    for size, rank in reversed([*levels, (size, rank)]):
        same = rank[one] == rank[other]
        step = size * same
        shared[1:] += step
        one += step
        other += step
    return order, shared


class _Pairs:
    """Collects the maximal pairs found while subtrees are joined."""

    def __init__(self, words: np.ndarray):
        self.left = [-1, *words.tolist()]  # the word before each position
        self.least: dict[tuple[int, int], int] = {}

    def add(self, first: int, second: int, shared: int) -> None:
        period = second - first
        if self.left[first] != self.left[second]:
            stretch = first, period + shared
            self.least[stretch] = min(period, self.least.get(stretch, period))

    def join(self, one: list[int], other: list[int], shared: int) -> list[int]:
        """The places of both subtrees, after pairing those of one with those of the other."""
        small, large = (one, other) if len(one) < len(other) else (other, one)
        reach = shared // (LEAST_PERIODS - 1)
        for place in small:
            at = bisect_left(large, place - reach)
            if at < len(large) and large[at] < place:
                self.add(large[at], place, shared)
            at = bisect_left(large, place, at)
            if at < len(large) and large[at] <= place + reach:
                self.add(place, large[at], shared)
        for place in small:
            insort(large, place)
        return large


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a text given as word numbers, by start, then period."""
    if not _repeats_itself(words):
        return []
    order, shared = _sorted_suffixes(words)
    pairs = _Pairs(words)
    deep = np.flatnonzero(shared >= LEAST_SHARED)
    open_intervals: list[tuple[int, list[int]]] = []  # shared length and places, from the root down
    before = -1

    def close(places: list[int], depth: int) -> list[int]:
        while open_intervals and open_intervals[-1][0] > depth:
            length, earlier = open_intervals.pop()
            places = pairs.join(earlier, places, length)
        return places

    last: list[int] = []
    for at, length, place, neighbour in zip(deep.tolist(), shared[deep].tolist(), order[deep].tolist(), order[deep - 1].tolist()):
        if at != before + 1:
            close(last, 0)
            last = [neighbour]
        places = close(last, length)
        if open_intervals and open_intervals[-1][0] == length:
            places = pairs.join(open_intervals.pop()[1], places, length)
        open_intervals.append((length, places))
        last, before = [place], at
    close(last, 0)
    return sorted((start, length, period) for (start, length), period in pairs.least.items())


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(keep))


def _runs(texts: pa.Array) -> pa.Array:
    counts, limits, found, collapsed = [], [0], [], []
    for text in texts.cast(pa.large_binary()):
        words = (text.as_py() or b"").split()
        number: dict[bytes, int] = {}
        runs = find_runs(np.array([number.setdefault(word, len(number)) for word in words], np.int64))
        found += runs
        limits.append(len(found))
        counts.append(len(words))
        collapsed.append(_collapse(words, runs) if runs else b" ".join(words))
    columns = np.array(found, np.int64).reshape(-1, 3).T
    run = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [
            pa.array(counts, pa.int64()),
            pa.ListArray.from_arrays(pa.array(limits, pa.int32()), run),
            pa.array(collapsed, pa.binary()).view(pa.string()),
        ],
        ["n_words", "runs", "collapsed"],
    )


def periodic_runs(text: Column | str) -> Column:
    """The number of words, all runs and the collapsed text of a text, as ``RUNS``.

    Words lie between white space and are compared exactly.  A run has its first
    word's number, its length in words and its smallest period; runs are ordered
    by start, then period.  The collapsed text keeps the first period of each run
    and joins the words that stay by single spaces.  A null text counts as empty.
    """
    return F.arrow_udf(in_slices(_runs), RUNS)(text)


def run_report(runs: Column) -> list[Column]:
    """Columns that sum up an array of runs: their number, the most repetitive one, and a digest of all.

    The most repetitive run has the greatest length over period; of equals the
    first one counts, then that of the smaller period.  Without a run its columns
    are null.
    """
    rated = F.transform(
        runs, lambda r: F.struct((-r["length"] / r["period"]).alias("rate"), r["start"], r["period"], r["length"])
    )
    most = F.array_min(rated)
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size(runs) > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    return [
        F.size(runs).cast("long").alias("n_runs"),
        most["start"].alias("start"),
        most["length"].alias("length"),
        most["period"].alias("period"),
        F.floor(F.lit(1000) * most["length"] / most["period"]).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
    ]
