"""Identifying languages by how probable their pieces make a text's words.

Words are built from the pieces of a fixed public vocabulary.  Each language has
its own piece probabilities, learned from labelled texts by expectation
maximisation.  A word's probability in a language sums over all ways to cut the
word into pieces, computed by the forward algorithm, so no single segmentation
decides.  A text's probability is the product over its words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsmith.llm.tables import Steps
from jobsmith.llm.words import mix

#: Labelled documents per language that the piece probabilities are learned from, about.
SAMPLE = 1000
#: Rounds of expectation maximisation.
ROUNDS = 2
#: Added to every piece's count, so that no piece is impossible.
SMOOTHING = 0.05
#: Words whose scores a worker remembers; it starts afresh beyond.
REMEMBERED = 100_000
#: Letters of the longest words that are scored together; longer ones could underflow and go one by one.
TOGETHER = 36

UNKNOWN = "und"
_WORD, _LETTERS = re.compile(r"[^\W\d_]+"), regex.compile(r"\p{L}+")


def words_of(text: str | None) -> list[str]:
    """The text's runs of letters, in lower case.  Signs such as ² and Ⅷ are no letters."""
    found = _WORD.findall((text or "").lower())
    return found if all(map(str.isalpha, found)) else [run for word in found for run in _LETTERS.findall(word)]


def read_pieces(path: str) -> tuple[str, ...]:
    """The pieces of a sentencepiece model in lower case; ``▁`` marks a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i)))
    return tuple(sorted({piece.lower() for piece in usable}))


class Segmenter:
    """All pieces inside a word, as edges from their start to their end."""

    def __init__(self, pieces: tuple[str, ...]):
        self.number = {piece: i for i, piece in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)
        self.other = len(pieces)  # stands for any single character outside the vocabulary

    def edges(self, word: str) -> list[list[tuple[int, int]]]:
        """For each end position, the (start, piece number) of the pieces that end there."""
        word = "▁" + word
        out = []
        for end in range(1, len(word) + 1):
            here = []
            for start in range(max(0, end - self.longest), end):
                piece = self.number.get(word[start:end])
                if piece is not None:
                    here.append((start, piece))
            out.append(here or [(end - 1, self.other)])
        return out


def forward(edges: list[list[tuple[int, int]]], p: list[float]) -> tuple[list[float], list[float]]:
    """Per position, the probability of all segmentations up to it, as a number and a logarithm to add.

    The number restarts near 1 before it can underflow.
    """
    alpha, scale = [1.0], [0.0]
    for here in edges:
        top = scale[-1]
        total = 0.0
        for start, piece in here:
            shift = scale[start] - top
            total += alpha[start] * p[piece] * (math.exp(shift) if shift else 1.0)
        if total < 1e-150:
            top, total = top + math.log(total), 1.0
        alpha.append(total)
        scale.append(top)
    return alpha, scale


def expected_pieces(edges: list[list[tuple[int, int]]], p: list[float]) -> dict[int, float]:
    """How often each piece occurs in the word, averaged over its segmentations."""
    alpha, scale = forward(edges, p)
    a = [math.log(x) + s for x, s in zip(alpha, scale)]
    share, counts = [0.0] * len(alpha), {}
    share[-1] = 1.0
    for end in range(len(edges), 0, -1):  # of the segmentations that pass ``end``, the part that came by each piece
        for start, piece in edges[end - 1]:
            part = share[end] * math.exp(a[start] + math.log(p[piece]) - a[end])
            share[start] += part
            counts[piece] = counts.get(piece, 0.0) + part
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities per language; equal models share what a worker remembers."""

    languages: tuple[str, ...]
    pieces: tuple[str, ...] = field(repr=False)
    probabilities: tuple[tuple[float, ...], ...] = field(repr=False)


class WordScores:
    """Log-probabilities of words in every language, remembered from text to text.

    New words are scored together: the forward algorithm advances one letter at
    a time over all of them.
    """

    def __init__(self, model: LanguageModel):
        self.model, self.segmenter = model, Segmenter(model.pieces)
        nothing = np.zeros(len(model.languages))
        self.probabilities = np.vstack([np.array(model.probabilities).T, nothing])  # the last row: no such piece
        hashes = np.array([self._hashes(piece, len(piece))[-1][0] for piece in model.pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[(hashes >> np.uint64(44)).astype(np.int64)] = True
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)))

    @staticmethod
    def _hashes(text: str, longest: int) -> list[np.ndarray]:
        """Per length, the hashes of the substrings of that length, by their start."""
        letters = mix(np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1))
        out = [letters]
        for size in range(1, min(longest, len(text))):
            out.append(mix(out[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + letters[size:]))
        return out

    def _pieces(self, text: str) -> np.ndarray:
        """(length - 1, start) -> piece number, or -1."""
        found = np.full((self.segmenter.longest, len(text)), -1, dtype=np.int32)
        for row, hashes in zip(found, self._hashes(text, self.segmenter.longest)):
            may = np.flatnonzero(self.known[(hashes >> np.uint64(44)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[may]), len(self.hashes) - 1)
            right = self.hashes[at] == hashes[may]
            row[may[right]] = self.order[at[right]]
        return found

    def _score(self, words: list[str]) -> np.ndarray:
        """Log-probabilities of words of at most ``TOGETHER`` letters, the longest first."""
        sizes = np.array([len(w) + 1 for w in words])
        first = np.cumsum(sizes) - sizes
        pieces = self._pieces("".join("▁" + w for w in words))
        alpha = np.zeros((sizes[0] + 1, len(words), len(self.model.languages)))
        alpha[0] = 1
        for end in range(1, sizes[0] + 1):
            n = int(np.searchsorted(-sizes, -end, "right"))  # words that reach so far
            for size in range(1, min(end, len(pieces)) + 1):
                piece = pieces[size - 1, first[:n] + end - size]
                some = np.flatnonzero(piece >= 0)
                alpha[end, some] += alpha[end - size, some] * self.probabilities[piece[some]]
            other = np.flatnonzero(alpha[end, :n, 0] == 0)
            alpha[end, other] = alpha[end - 1, other] * self.probabilities[self.segmenter.other]
        return np.log(alpha[sizes, np.arange(len(words))])

    def _add(self, words: set[str]) -> None:
        short = sorted((w for w in words if len(w) <= TOGETHER), key=len, reverse=True)
        scores = [self.scores]
        if short:
            scores.append(self._score(short))
        long = [w for w in words if len(w) > TOGETHER]
        for word in long:
            ends = [forward(self.segmenter.edges(word), p) for p in self.model.probabilities]
            scores.append(np.array([[math.log(alpha[-1]) + scale[-1] for alpha, scale in ends]]))
        self.places.update(zip(short + long, range(len(self.places), len(self.places) + len(words))))
        self.scores = np.concatenate(scores)

    def texts(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The log-probability of each text's words in every language."""
        if len(self.places) > REMEMBERED:
            self.places, self.scores = {}, self.scores[:0]
        fresh = {word for words in texts for word in words if word not in self.places}
        if fresh:
            self._add(fresh)
        return [self.scores[[self.places[w] for w in words]].sum(axis=0) for words in texts]


@lru_cache(maxsize=1)
def word_scores(model: LanguageModel) -> WordScores:
    return WordScores(model)


def _identifier(model: LanguageModel):
    def identify(texts: pa.Array) -> pa.Array:
        scores = word_scores(model)
        out = []
        for low in range(0, len(texts), 200):
            split = [words_of(text.as_py()) for text in texts[low : low + 200]]
            for words, fit in zip(split, scores.texts(split)):
                if not words or not model.languages:
                    out.append(dict(lang=UNKNOWN, score=0.0))
                    continue
                best = int(fit.argmax())
                out.append(dict(lang=model.languages[best], score=float(1 / np.exp(fit - fit[best]).sum())))
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return identify


FOUND = "struct<lang:string,score:double>"


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """``struct<lang, score>``: the likeliest language and its posterior probability, all languages being equally likely before.

    A null text, or one without a letter, is ``und`` with score 0.  Of equally
    likely languages the first by name wins.
    """
    return F.arrow_udf(_identifier(model), FOUND)(text)


def _words(texts: pa.Array) -> pa.Array:
    return pa.array([words_of(t.as_py()) for t in texts], pa.list_(pa.string()))


def learn_languages(
    labelled: DataFrame, pieces: tuple[str, ...], sample: int = SAMPLE, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Piece probabilities of every non-null ``lang`` of the labelled texts.

    Of each language about ``sample`` documents are read, chosen by the hash of
    their text; all their words count.
    """
    keep = Steps(labelled, "language")
    usable = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang")
    )
    sizes = keep(usable.groupBy("lang").agg(F.count("*").alias("n")))
    draw = F.pmod(F.xxhash64("text"), F.col("n"))
    words = keep(
        usable.join(sizes, "lang")
        .filter(draw < sample)
        .select("lang", F.explode(F.arrow_udf(_words, "array<string>")("text")).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    languages = tuple(sorted(r["lang"] for r in sizes.select("lang").collect()))
    number = {name: k for k, name in enumerate(languages)}
    size = len(pieces) + 1
    probabilities = np.full((len(languages), size), 1 / size)
    for _ in range(ROUNDS):
        expect = F.arrow_udf(_expectation(pieces, number, probabilities), "array<struct<piece:int,n:double>>")
        counted = words.select("lang", F.explode(expect("lang", "word", "count")).alias("e"))
        counts = np.full((len(languages), size), SMOOTHING)
        for row in counted.groupBy("lang", "e.piece").agg(F.sum("e.n").alias("n")).toLocalIterator():
            counts[number[row["lang"]], row["piece"]] += row["n"]
        probabilities = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, pieces, tuple(map(tuple, probabilities.tolist())))


def _expectation(pieces: tuple[str, ...], number: dict[str, int], probabilities: np.ndarray):
    def expect(langs: pa.Array, words: pa.Array, counts: pa.Array) -> pa.Array:
        segmenter, tables = Segmenter(pieces), probabilities.tolist()
        out: list[list[dict]] = []
        totals: dict[str, dict[int, float]] = {}
        last: dict[str, int] = {}
        for i, (lang, word, n) in enumerate(zip(langs.to_pylist(), words.to_pylist(), counts.to_pylist())):
            total = totals.setdefault(lang, {})
            for piece, part in expected_pieces(segmenter.edges(word), tables[number[lang]]).items():
                total[piece] = total.get(piece, 0.0) + n * part
            last[lang] = i
            out.append([])
        for lang, i in last.items():  # a batch reports each language's sums once
            out[i] = [dict(piece=piece, n=n) for piece, n in totals[lang].items()]
        return pa.array(out, pa.list_(pa.struct([("piece", pa.int32()), ("n", pa.float64())])))

    return expect


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    least_score: float = 0.0,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """``docs`` in the wanted ``languages`` (all that the model knows if None), with ``lang`` set to the one found.

    Texts that are in no language go: null ones and those without a letter.  So
    do those whose language is less certain than ``least_score``.  What ``lang``
    held before is replaced, since labels that came with a text are often wrong.
    """
    once = F.arrow_udf(_identifier(model), FOUND).asNondeterministic()  # else Spark would score each text twice
    found = docs.select(*(docs[c] for c in docs.columns if c != lang), once(docs[text]).alias(lang))
    wanted = F.col(lang)["lang"].isin(*(model.languages if languages is None else languages))
    kept = found.filter(wanted & (F.col(lang)["score"] >= least_score))
    return kept.withColumn(lang, F.col(lang)["lang"]).select(*docs.columns, *([] if lang in docs.columns else [lang]))
