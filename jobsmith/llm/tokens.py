"""Counting the tokens of whole texts exactly as a tokenizer's own library does.

A byte-level BPE tokenizer is fully described by its vocabulary in merge order,
so ordinary texts are encoded from that by the faster of two public encoders.  It
does not tell where tokens start, but the characters of each token do.

White space never joins the characters before it in one token, nor does a
sentence mark join the letter or digit before it.  So a text may be cut before
white space that follows another character, and before a mark that follows a
letter or digit, and the parts have together the tokens of the whole: such a
place is a stable boundary.

A huge text is encoded in overlapping chunks with offsets.  A chunk may begin or
end inside a token, so its tokens count only between two places that both
neighbouring encodings show as a token's start and that are stable boundaries.
An overlap without such a place is widened until there is one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Texts of more characters are encoded in chunks of so many, with an overlap.
CHUNK, OVERLAP = 65_536, 256
#: How byte-level BPE splits a text into the stretches that it merges within.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_STABLE = re.compile(r"(?<=\S)(?=\s)|(?<=[^\W_])(?=[,.;:!?])")


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer's .json file, to hand to the functions here."""
    return Path(path).read_text(encoding="utf-8")


def with_control_tokens(definition: str, *control: str) -> str:
    """The definition with further control tokens."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens(list(control))
    return tokenizer.to_str()


@lru_cache(maxsize=4)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=4)
def fast_encoder(definition: str) -> tiktoken.Encoding | None:
    """An equal encoder for a plain byte-level BPE definition, or None for any other kind."""
    kind = json.loads(definition)
    model, before, after = kind["model"], kind["pre_tokenizer"] or {}, kind.get("decoder") or {}
    plain = model["type"] == "BPE" and not model.get("ignore_merges") and not model.get("dropout") and not kind["normalizer"]
    if not plain or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before.get("use_regex", True):
        return None
    added = {t["content"]: t["id"] for t in kind["added_tokens"]}
    wider = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in kind["added_tokens"])
    if wider or after.get("type") != "ByteLevel" or any(b.startswith(a) for a, b in pairwise(sorted(added))):
        return None
    vocabulary, merges = model["vocab"], model["merges"]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
    numbers = [vocabulary[token] for token in merged]
    if numbers != sorted(numbers):
        return None
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): n for token, n in vocabulary.items() if token not in added}
    return tiktoken.Encoding("definition", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=4)
def _characters(encoder: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """By token id: how many characters begin in the token, and 1 if it begins inside one."""
    begun, inside = np.zeros((2, encoder.n_vocab), dtype=np.int32)
    for n in range(encoder.n_vocab):
        with suppress(KeyError):  # an id that no token has
            later = [0x80 <= b < 0xC0 for b in encoder.decode_single_token_bytes(n)]
            begun[n], inside[n] = later.count(False), later[0]
    return begun, inside


def text_encoder(definition: str) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """A function from a text to its tokens and the character of the text in which each starts."""
    fast = fast_encoder(definition)

    def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
        if fast:
            with suppress(ValueError):  # endless white space is too much for its pattern
                ids = fast.encode_to_numpy(text, allowed_special="all")
                begun, inside = (of[ids] for of in _characters(fast))
                return ids.astype(np.int32), np.cumsum(begun) - begun - inside
        encoding = load_tokenizer(definition).encode(text, add_special_tokens=False)
        return np.array(encoding.ids, dtype=np.int32), np.array([a for a, _ in encoding.offsets], dtype=np.int64)

    return encode


def text_decoder(definition: str) -> Callable[[Sequence[int]], str]:
    """A function from tokens to their text, control tokens included."""
    fast = fast_encoder(definition)
    return fast.decode if fast else partial(load_tokenizer(definition).decode, skip_special_tokens=False)


def count_text(definition: str, text: str) -> int:
    """The tokens of one text, whatever its length."""
    if len(text) > CHUNK:
        return count_spliced(load_tokenizer(definition), text)
    fast = fast_encoder(definition)
    if fast:
        return len(fast.encode(text, allowed_special="all"))
    return len(load_tokenizer(definition).encode(text, add_special_tokens=False))


def _starts(tokenizer: Tokenizer, text: str, low: int, high: int) -> np.ndarray:
    """Where, in the whole text, each token of ``text[low:high]`` starts."""
    encoding = tokenizer.encode(text[low:high], add_special_tokens=False)
    return np.array([a for a, _ in encoding.offsets], dtype=np.int64) + low


def count_spliced(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The token count of one text, encoded in overlapping chunks."""
    total, begin, low = 0, 0, 0
    high = min(len(text), chunk)
    starts = _starts(tokenizer, text, low, high)
    while high < len(text):
        wide = overlap
        while True:  # look for a boundary that this chunk and the next one share
            after = max(begin, high - wide)
            following_high = min(len(text), after + max(chunk, 2 * wide))
            following = _starts(tokenizer, text, after, following_high)
            common = np.intersect1d(starts, following)
            common = [p for p in common if p > max(after, begin) and _STABLE.match(text, int(p))]
            if common:
                total += int(((starts >= begin) & (starts < common[0])).sum())
                begin, low, high, starts = int(common[0]), after, following_high, following
                break
            wide *= 2
            high = min(len(text), high + wide)
            starts = _starts(tokenizer, text, low, high)
            if high == len(text):
                break
    return total + int((starts >= begin).sum())


def token_counter(definition: str):
    """An Arrow function from texts to token counts; a null text has none."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([count_text(definition, text.as_py() or "") for text in texts], pa.int64())

    return count


def count_tokens(text: Column | str, definition: str) -> Column:
    """Tokens of a text, without begin, end or other added tokens."""
    return F.arrow_udf(token_counter(definition), "bigint")(text)


def token_table(docs: DataFrame, definition: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether they exceed ``limit``; a null text has none of either."""
    return docs.select(
        key,
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(text, definition).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
