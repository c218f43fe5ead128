"""Scoring toxicity with a classifier taught by many weak voters.

Labelled texts are scarce and their labels err, so they do not train the
classifier directly.  They suggest voters instead: words, and word stems as
patterns, that turn up in toxic texts far more often than in others, beside a
few general patterns.  A generative label model estimates how often each voter
fires on toxic and on clean texts and how far voters repeat each other, and
combines their votes with the given label into a probability per text.  A
linear classifier learns these probabilities and scores any text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsmith.llm.tables import Steps
from jobsmith.llm.words import NOT_ALPHANUMERIC, hash_words, in_slices, mix

#: Different labelled texts of each class that the model is fitted on, at most about.
SAMPLE = 4000
#: Lengths in bytes of the stems that serve as patterns.
STEMS = (4, 5, 6, 7)
#: What makes a word or stem a voter and a feature: how many times likelier it is in toxic texts than in
#: clean ones, and the evidence for that (a likelihood ratio that chance exceeds once in 1,000 terms).
LEAST_ODDS, LEAST_SURPRISE = 7.4, 10.8
#: How often a given label is taken to be right.
LABEL_ACCURACY = 0.97

#: General patterns, as regular expressions over the whole text.
PATTERNS = (
    r"(?i)\byou(?:'re| are)? (?:an? )?(?:\w+ )?(?:idiot|moron|loser|scum|trash)",
    r"(?i)\b(?:shut up|go to hell|hate you|kill you)\b",
    r"(?i)\b[a-z]+[*@#$]{2,}[a-z]+\b",
    r"!{3,}",
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each word or stem (by hash, ascending) and the intercept."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and its stems, one row per word; a stem differs from a word of the same letters."""
    hashes, bounds = hash_words(texts, NOT_ALPHANUMERIC, STEMS)
    for k in range(1, hashes.shape[1]):
        whole = hashes[:, k] == hashes[:, 0]
        hashes[:, k] = np.where(whole, hashes[:, 0], mix(hashes[:, k] + np.uint64(k)))
    return hashes, bounds


def _terms(texts: pa.Array) -> pa.Array:
    hashes, bounds = _term_hashes(texts)
    return pa.array([np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.int64()))


def _present(hashes: np.ndarray, bounds: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) numbers of the terms that occur in each text, once each."""
    low_bits = np.uint64((1 << 16) - 1)
    may = np.zeros(1 << 16, dtype=bool)
    may[(terms & low_bits).astype(np.int64)] = True
    word, column = np.nonzero(may[(hashes & low_bits).astype(np.int64)])
    found = hashes[word, column]
    term = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    right = terms[term] == found
    text = np.searchsorted(bounds, word[right], "right") - 1
    pairs = np.unique(text * len(terms) + term[right])
    return pairs // len(terms), pairs % len(terms)


def _term_numbers(terms: np.ndarray):
    """The numbers of the terms that each text holds, ascending."""

    def numbers(texts: pa.Array) -> pa.Array:
        text, term = _present(*_term_hashes(texts), terms)
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(term, pa.int32()))

    return numbers


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic; a null text scores as an empty one."""

    def score(texts: pa.Array) -> pa.Array:
        total = np.full(len(texts), model.intercept)
        if len(model.terms):
            at, term = _present(*_term_hashes(texts), model.terms)
            np.add.at(total, at, model.weights[term])
        return pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    return F.arrow_udf(in_slices(score), "double")(text)


def label_probabilities(votes: np.ndarray, labels: np.ndarray, copies: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The probability that each text is toxic, from its votes (texts x voters) and its given label.

    A text counts as often as it has ``copies``.

    Expectation maximisation over a latent class.  Voters are taken to be
    independent given the class except for their estimated correlation: a
    voter that repeats n others counts 1 / (1 + n).
    """
    posterior = np.where(labels > 0, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    annotator = np.where(labels > 0, 1.0, -1.0) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    for _ in range(rounds):
        toxic, clean = copies @ posterior, copies @ (1 - posterior)
        fires = ((copies * posterior) @ votes + 0.5) / (toxic + 1)
        misfires = ((copies * (1 - posterior)) @ votes + 0.5) / (clean + 1)
        rest = votes - np.outer(posterior, fires) - np.outer(1 - posterior, misfires)
        rest *= np.sqrt(copies)[:, None]
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        repeats = np.clip((rest / spread).T @ (rest / spread), 0, 1).sum(axis=1)
        share = 1 / np.maximum(1, repeats)
        heard = votes * np.log(fires / misfires) + (1 - votes) * np.log((1 - fires) / (1 - misfires))
        evidence = np.log((toxic + 1) / (clean + 1)) + annotator + heard @ share
        posterior = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return posterior


def draw_texts(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[DataFrame, dict[int, int]]:
    """About ``sample`` different texts of each class as (text, toxic, copies), and the number of rows of each class.

    ``docs`` is (key, text) and ``labels`` (key, toxic).  Texts are counted and
    drawn by their hash, so only those drawn leave the place where they are stored.
    """
    keep = Steps(docs, "toxicity")
    hashed = docs.filter("text is not null").withColumn("hash", F.xxhash64("text"))
    counted = keep(
        hashed.select("key", "hash")
        .join(labels.filter("toxic is not null").hint("merge"), "key")
        .groupBy("hash", (F.col("toxic") > 0).cast("int").alias("toxic"))
        .agg(F.count("*").alias("copies"))
    )
    sizes = {r["toxic"]: r for r in counted.groupBy("toxic").agg(F.sum("copies").alias("rows"), F.count("*").alias("texts")).collect()}
    texts = F.when(F.col("toxic") == 1, F.lit(sizes[1]["texts"] if 1 in sizes else 1)).otherwise(F.lit(sizes[0]["texts"] if 0 in sizes else 1))
    drawn = counted.filter(F.pmod("hash", texts) < sample)
    found = hashed.select("hash", "text").join(F.broadcast(drawn), "hash").dropDuplicates(["hash", "toxic"])
    return keep(found.select("text", "toxic", "copies")), {toxic: r["rows"] for toxic, r in sizes.items()}


def telling_terms(drawn: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Hashes of the terms that tell toxic texts, in ascending order, given how many texts of each class were drawn.

    A term must be ``LEAST_ODDS`` times as likely in toxic texts as in clean ones,
    by evidence that chance would rarely give.  Of terms found in the same texts,
    such as a word and its stems, one is taken.
    """
    terms = F.arrow_udf(in_slices(_terms), "array<bigint>")("text")
    seen = drawn.select("toxic", "copies", F.xxhash64("text", "toxic").alias("text"), F.explode(terms).alias("term"))
    counts = seen.groupBy("term").agg(
        F.sum(F.col("toxic") * F.col("copies")).alias("t"),
        F.sum((1 - F.col("toxic")) * F.col("copies")).alias("c"),
        F.bit_xor("text").alias("texts"),
    )
    odds = (F.col("t") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("c") + 0.5)
    share = toxic / (toxic + clean)
    n = F.col("t") + F.col("c")
    surprise = 2 * (F.col("t") * F.log(F.col("t") / (n * share)) + F.coalesce(F.col("c") * F.log(F.col("c") / (n * (1 - share))), F.lit(0.0)))
    telling = counts.filter("t > 0").filter((odds > LEAST_ODDS) & (surprise > LEAST_SURPRISE))
    found = telling.groupBy("texts", "t", "c").agg(F.min("term").alias("term"))
    return np.sort(np.array([r["term"] for r in found.select("term").collect()], np.int64).view(np.uint64))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit the model on about ``sample`` different texts of each class, chosen by their hash.

    ``labels`` (key, label) may cover some of the documents only.  Rows without a
    text or label teach nothing.  Without toxic examples, or without clean ones,
    every text scores the share of toxic labels.
    """
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    drawn, sizes = draw_texts(named, labels.select(F.col(key).alias("key"), F.col(label).alias("toxic")), sample)
    toxic_share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(toxic_share / (1 - toxic_share))))
    many = {r["toxic"]: r["n"] for r in drawn.groupBy("toxic").agg(F.sum("copies").alias("n")).collect()}
    if len(many) < 2:
        return nothing
    terms = telling_terms(drawn, many[1], many[0])
    if not len(terms):
        return nothing

    present = F.arrow_udf(in_slices(_term_numbers(terms)), "array<int>")("text")
    patterns = F.array(*(F.col("text").rlike(p).cast("int") for p in PATTERNS))
    voted = drawn.select("toxic", "copies", present.alias("terms"), patterns.alias("patterns")).collect()
    labelled, copies = np.array([r["toxic"] for r in voted]), np.array([r["copies"] for r in voted])
    votes = np.zeros((len(voted), len(terms)), np.float32)
    for row, r in zip(votes, voted):
        row[r["terms"]] = 1
    posterior = label_probabilities(np.hstack([votes, np.array([r["patterns"] for r in voted], np.float32)]), labelled, copies)

    # Each text teaches both classes, by its probability, and weighs as its class does among all labels.
    weigh = copies * np.where(labelled > 0, sizes[1] / many[1], sizes[0] / many[0])
    rows = [
        (Vectors.sparse(len(terms), r["terms"], [1.0] * len(r["terms"])), kind, float(w))
        for r, toxic, clean in zip(voted, weigh * posterior, weigh * (1 - posterior))
        for kind, w in ((1.0, toxic), (0.0, clean))
        if w > 1e-6
    ]
    kinds = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType()), T.StructField("weight", T.DoubleType())])
    taught = docs.sparkSession.createDataFrame(rows, kinds)
    fit = LogisticRegression(maxIter=60, regParam=1e-5, standardization=False, weightCol="weight").fit(Steps(docs, "toxicity")(taught))
    return ToxicityModel(terms, fit.coefficients.toArray(), float(fit.intercept))
