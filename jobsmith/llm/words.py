"""Hashing the words of many texts at once, on the raw bytes of an Arrow column.

Words are maximal runs of bytes outside a set of separator bytes, with A-Z
read as a-z.  Separators are ASCII, so no UTF-8 character is ever cut.  A word's
64-bit hash depends on its bytes alone, so equal words hash equally in every
task of every run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

#: Bytes hashed in one step; keeps the working arrays inside the processor's cache.
PIECE = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


@lru_cache(maxsize=8)
def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def in_slices(use: Callable[[pa.Array], pa.Array], rows: int = 500) -> Callable[[pa.Array], pa.Array]:
    """``use`` applied to few texts at a time, so that its working arrays stay small."""

    def sliced(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([use(texts.slice(at, rows)) for at in range(0, max(len(texts), 1), rows)])

    return sliced


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column, and where each text starts (one more entry at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def _piece_end(separator: np.ndarray, data: np.ndarray, low: int) -> int:
    """A place to stop hashing, some ``PIECE`` bytes on, that cuts no word."""
    size = PIECE
    while low + size < len(data):
        gaps = np.flatnonzero(separator[data[low + size // 2 : low + size]])
        if len(gaps):
            return low + size // 2 + int(gaps[-1]) + 1
        size *= 2
    return len(data)


def hash_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, stems: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text ``i`` has the word hashes ``hashes[bounds[i]:bounds[i + 1]]``, in order.

    A null text has no words.  With ``stems``, each word has a row of hashes: its
    own, then that of its first bytes for each length asked for.
    """
    data, starts = text_bytes(texts)
    separator = np.zeros(256, dtype=bool)
    separator[list(separators)] = True
    values, inverse = _byte_values(), pow(_BASE, -1, _MODULUS)
    hashes, firsts = [np.zeros((0, 1 + len(stems)), np.uint64)], [np.zeros(0, np.int64)]
    low = 0
    while low < len(data):
        high = _piece_end(separator, data, low)
        piece = data[low:high]
        inside = np.zeros(len(piece) + 2, dtype=bool)  # one place before the piece and one after
        np.logical_not(separator[piece], out=inside[1:-1])
        fresh = np.zeros(len(piece) + 1, dtype=bool)  # a new text starts here
        fresh[starts[np.searchsorted(starts, low) : np.searchsorted(starts, high, "right")] - low] = True
        turns = (inside[1:] != inside[:-1]) | fresh
        begin = np.flatnonzero(inside[1:] & turns)
        end = np.flatnonzero(inside[:-1] & turns)
        size = 1 << max(len(piece), 1).bit_length()
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values[piece] * _powers(_BASE, size)[: len(piece)], out=sums[1:])
        ends = [end, *(np.minimum(end, begin + stem) for stem in stems)]
        unshift = _powers(inverse, size)[begin]
        hashes.append(np.stack([mix((sums[e] - sums[begin]) * unshift) for e in ends], axis=1))
        firsts.append(begin + low)
        low = high
    found = np.concatenate(hashes)
    return found if stems else found[:, 0], np.searchsorted(np.concatenate(firsts), starts)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` consecutive words, with their bounds per text.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    limits = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(limits[-1]) + np.repeat(bounds[:-1] - limits[:-1], sizes)
    last = np.repeat(bounds[1:], sizes)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(limits[-1], dtype=np.uint64)
    whole = counts.min(initial=width) >= width
    for step in range(width):
        word = padded[place + step]
        if not whole:
            word = np.where(place + step < last, word, np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total), limits
