"""Finding licence notices in texts, exact phrases as well as garbled short notices.

A notice with at most k errors contains at least one of its k + 1 pieces
unchanged.  One automaton finds all pieces of all notices in a single pass over
the text; only around such a piece is the whole notice compared, with
insertions, deletions and substitutions counted.
"""

from __future__ import annotations

import string
from bisect import bisect_left, insort
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence when their words stand side by side.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices searched with errors allowed, and the label each stands for.  A name in braces is so short
#: that an error would turn it into another licence's, so it must stand there as it is.
NOTICES = {
    "{gnu} general public license": "gpl",
    "{gnu} lesser general public license": "lgpl",
    "{gnu} affero general public license": "agpl",
    "licensed under the apache license": "apache",
    "released under the {mit} license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "licensed under {cc by-nc}": "cc-by-nc",
    "licensed under {cc by-sa}": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}

#: One error is allowed for so many characters of a notice.
CHARACTERS_PER_ERROR = 10

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: Bytes: A-Z to a-z, other ASCII than digits and letters to a space, the rest as it is.
_WORDS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))

FOUND = (
    "struct<n_words:bigint,places:array<struct<label:string,word:bigint>>,"
    "spans:array<struct<label:string,start:int,end:int,errors:int,likeness:double>>>"
)


def notice_parts(notice: str) -> tuple[str, str, str]:
    """What stands before a notice's exact name, the name (empty if it has none), and what follows."""
    before, _, rest = notice.partition("{")
    name, _, after = rest.partition("}")
    return before, name, after


def _pattern(notice: str, errors: int) -> regex.Pattern:
    before, name, after = notice_parts(notice)
    loose = [f"(?:{regex.escape(part)}){{e<={errors}}}" if part else "" for part in (before, after)]
    return regex.compile(f"(?b){loose[0]}" + (rf"\b{regex.escape(name)}\b{loose[1]}" if name else ""))


@lru_cache(maxsize=1)
def _searcher() -> tuple[ahocorasick.Automaton, list]:
    """The automaton over all pieces, and per notice its label, length, errors and pattern."""
    pieces: dict[str, list[tuple[int, int]]] = {}
    notices = []
    for n, (written, label) in enumerate(NOTICES.items()):
        notice = "".join(notice_parts(written))
        errors = len(notice) // CHARACTERS_PER_ERROR
        cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            pieces.setdefault(notice[a:b], []).append((n, a))
        notices.append((label, len(notice), errors, _pattern(written, errors)))
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, notices


def notice_spans(text: str) -> list[dict]:
    """Every notice in the text with its character span, errors and likeness; of overlapping spans the likest."""
    automaton, notices = _searcher()
    text = text.translate(_LOWER)
    starts: dict[int, set[int]] = {}
    for end, (size, places) in automaton.iter(text):
        for n, offset in places:
            starts.setdefault(n, set()).add(end - size + 1 - offset)
    found = []
    for n, places in starts.items():
        label, length, errors, pattern = notices[n]
        done = -1
        for place in sorted(places):
            if place + length <= done:
                continue
            match = pattern.search(text, max(0, place - errors), place + length + errors)
            wrong = sum(match.fuzzy_counts) if match else 0
            if match and wrong <= errors:
                found.append(dict(label=label, start=match.start(), end=match.end(), errors=wrong, likeness=1 - wrong / length))
                done = match.end()
    best: list[tuple[int, int, int]] = []  # (start, end, place in found), apart from each other and in order
    for k in sorted(range(len(found)), key=lambda k: (-found[k]["likeness"], found[k]["start"] - found[k]["end"], found[k]["start"])):
        start, end = found[k]["start"], found[k]["end"]
        at = bisect_left(best, (start,))
        if (at == 0 or best[at - 1][1] <= start) and (at == len(best) or end <= best[at][0]):
            insort(best, (start, end, k))
    return [found[k] for _, _, k in best]


def phrase_places(text: str) -> tuple[int, list[dict]]:
    """The number of words, and each place where a phrase's words stand side by side."""
    words = text.encode().translate(_WORDS).split()
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at, counted, word = line.find(wanted), 0, 0
        while at >= 0:
            word += line.count(b" ", counted, at)
            places.append(dict(label=label, word=word))
            at, counted = line.find(wanted, at + 1), at
    return len(words), places


def _scan(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        text = text.as_py() or ""
        n, places = phrase_places(text)
        out.append(dict(n_words=n, places=places, spans=notice_spans(text)))
    place = pa.struct([("label", pa.string()), ("word", pa.int64())])
    span = pa.struct(
        [("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("errors", pa.int32()), ("likeness", pa.float64())]
    )
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("places", pa.list_(place)), ("spans", pa.list_(span))]))


def find_licenses(text: Column | str) -> Column:
    """Words, exact phrase places and notice spans of a text, as ``FOUND``; a null text counts as empty."""
    return F.arrow_udf(_scan, FOUND)(text)


def license_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: word count, exact phrase places, labels of phrases and of all finds, and a score.

    The score is 1 for an exact phrase, else the likeness of the best notice, else 0.
    """
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return docs.select(key, find_licenses(text).alias("f")).select(
        key,
        "f.n_words",
        F.size("f.places").cast("long").alias("n_base"),
        F.array_min("f.places.word").alias("first_word"),
        F.array_max("f.places.word").alias("last_word"),
        joined(F.col("f.places.label")).alias("base_labels"),
        joined(F.concat("f.places.label", "f.spans.label")).alias("labels"),
        F.when(F.size("f.places") > 0, 1.0).otherwise(F.coalesce(F.array_max("f.spans.likeness"), F.lit(0.0))).alias("score"),
        F.col("f.spans").alias("spans"),
    )
