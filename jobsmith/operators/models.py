"""Learned models over distinct postings, trained and applied with Spark ML.

Features are hashed word counts (TF-IDF) of the cleaned title and the
description, plus hashed categorical columns; hashing keeps the feature
space fixed whatever the vocabulary size, so training scales with rows, not
words.  Held-out rows are chosen by a hash of the posting content, so the
split is repeatable and independent of partitioning.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, HashingTF, IDF, Normalizer, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsmith.functions.text import NON_WORD
from jobsmith.rules import DEFAULT_RULES, Rules
from jobsmith.schemas import POSTING_FIELDS
from jobsmith.session import run_folder
from jobsmith.sources.tables import store

log = logging.getLogger(__name__)

HASH_FEATURES = 1 << 14
CATEGORY_FEATURES = 1 << 10
CATEGORY_VECTOR = "_categories"


def holdout_flag(folds: int = 5) -> Column:
    """True for about one posting in ``folds``, by a hash of its five fields."""
    return F.pmod(F.xxhash64(*[F.col(f) for f in POSTING_FIELDS]), F.lit(folds)) == 0


def _fill_categories(df: DataFrame, cols) -> DataFrame:
    """NULL and '' become one explicit category, since encoders need non-empty names."""
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("(none)")))
    return df


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.concat_ws(" ", F.col("title_cleaned"), F.col("Description")))


def _text_stages(least_postings: int = 0) -> list:
    """Words as weighted features; those found in fewer than ``least_postings`` postings count nothing."""
    return [
        RegexTokenizer(inputCol="_text", outputCol="_tok", pattern=NON_WORD, toLowercase=True),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=least_postings),
    ]


def _categorical_stages(cols: tuple[str, ...]) -> list:
    """Categories hashed into a fixed width: places and company sizes are free text without a bound."""
    return [FeatureHasher(inputCols=list(cols), outputCol=CATEGORY_VECTOR, numFeatures=CATEGORY_FEATURES)]


@dataclass
class ModelReport:
    name: str
    metric: str
    model_value: float
    baseline_value: float
    held_out_rows: int

    def beats_baseline(self, higher_is_better: bool) -> bool:
        return self.model_value > self.baseline_value if higher_is_better else self.model_value < self.baseline_value


BANDS = ("Low", "Medium", "High")


def _classifier(categories: tuple[str, ...], regularization: float) -> list:
    hashed = _categorical_stages(categories) if categories else []
    return _text_stages(0 if categories else WORD_IN) + hashed + [
        VectorAssembler(inputCols=["_tfidf", *[CATEGORY_VECTOR] * len(hashed)], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_pred_idx",
                           probabilityCol="_prob", regParam=regularization, maxIter=30, family="multinomial"),
    ]


def _fit_classifier(train: DataFrame, label_col: str, categories: tuple[str, ...] = (), regularization: float = 0.01):
    """Index labels on the training rows only, then fit; returns (model, labels)."""
    indexer = StringIndexer(inputCol=label_col, outputCol="_label").fit(train)
    model = Pipeline(stages=_classifier(categories, regularization)).fit(indexer.transform(train))
    return model, list(indexer.labels)


def _held_out_accuracy(scored: DataFrame, label_col: str, predicted: str, majority: str) -> tuple[float, float, int]:
    r = scored.agg(
        F.avg((F.col(predicted) == F.col(label_col)).cast("double")).alias("acc"),
        F.avg((F.lit(majority) == F.col(label_col)).cast("double")).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return float(r["acc"] or 0.0), float(r["base"] or 0.0), int(r["n"])


def _predict_label(model, labels_list: list[str], df: DataFrame) -> DataFrame:
    labels = F.array(*[F.lit(x) for x in labels_list])
    scored = model.transform(df)
    return scored.withColumn("_predicted", F.element_at(labels, F.col("_pred_idx").cast("int") + 1)).withColumn(
        "_confidence", F.array_max(vector_to_array(F.col("_prob")))
    )


def _majority(df: DataFrame, col: str) -> str:
    top = df.groupBy(col).count().orderBy(F.col("count").desc(), F.col(col)).first()
    return top[col] if top else ""


def salary_band_classifier(postings: DataFrame, folds: int = 5) -> tuple[DataFrame, ModelReport]:
    """Predict Low / Medium / High for postings without a usable salary, from their text."""
    base = _text(_fill_categories(postings, ("primary_location", "experience_level", "industry")))
    columns = ("source_partition", "source_offset", "salary_category", "primary_location", "experience_level", "industry", "_text")
    base = store(base.select(*columns, holdout_flag(folds).alias("_hold")), run_folder(postings.sparkSession, "band_model"))
    stated = base.filter(F.col("salary_category").isin(*BANDS))
    train = stated.filter(~F.col("_hold"))
    model, labels = _fit_classifier(train, "salary_category", ("primary_location", "experience_level", "industry"))
    acc, baseline, n = _held_out_accuracy(
        _predict_label(model, labels, stated.filter(F.col("_hold"))), "salary_category", "_predicted",
        _majority(train, "salary_category"),
    )
    report = ModelReport("salary_band_classifier", "accuracy", acc, baseline, n)
    log.info("salary_band_classifier held-out accuracy %.3f vs majority %.3f on %d rows", acc, baseline, n)
    unstated = base.filter(~F.col("salary_category").isin(*BANDS))
    out = _predict_label(model, labels, unstated).select(
        "source_partition",
        "source_offset",
        "salary_category",
        F.col("_predicted").alias("predicted_band"),
        F.col("_confidence").alias("confidence"),
    )
    return out, report


#: Postings that a word must stand in before the industry model listens to it; rarer ones only name a posting.
WORD_IN = 5
#: How strongly the industry model is held back from trusting single words; tried in turn on a part of the training rows.
STRENGTHS = (0.05, 0.5, 5.0)


def _without_keywords(text: Column, rules: Rules) -> Column:
    terms = {t for rule in rules.industries for t in (*rule.title_terms, *rule.description_terms)}
    return F.regexp_replace(F.lower(text), "|".join(re.escape(t) for t in sorted(terms, key=len, reverse=True)), " ")


def industry_text_classifier(postings: DataFrame, folds: int = 5, rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, ModelReport]:
    """Learn industries from the words that come with the rule's keywords, then label all postings.

    The rule's labels teach the model, but it never sees the keywords themselves.
    So it has to tell an industry by other words, and can find postings that the
    rule misses.  The rule's default label is an answer too: none of these.
    """
    text = _without_keywords(F.concat_ws(" ", "title_cleaned", "Description"), rules)
    columns = ("source_partition", "source_offset", "industry", text.alias("_text"), holdout_flag(folds).alias("_hold"))
    base = store(postings.select(*columns), run_folder(postings.sparkSession, "industry_model"))
    train = base.filter("not _hold")
    majority = _majority(train, "industry")

    tried = F.pmod(F.xxhash64("source_offset", "source_partition"), F.lit(4)) == 0
    scores = {}
    for strength in STRENGTHS:
        model, labels = _fit_classifier(train.filter(~tried), "industry", regularization=strength)
        scores[strength] = _held_out_accuracy(_predict_label(model, labels, train.filter(tried)), "industry", "_predicted", majority)[0]
    model, labels = _fit_classifier(train, "industry", regularization=max(scores, key=lambda s: (scores[s], s)))
    acc, baseline, n = _held_out_accuracy(_predict_label(model, labels, base.filter("_hold")), "industry", "_predicted", majority)
    report = ModelReport("industry_text_classifier", "accuracy", acc, baseline, n)
    log.info("industry_text_classifier held-out accuracy %.3f vs majority %.3f on %d rows", acc, baseline, n)
    out = _predict_label(model, labels, base).select(
        "source_partition",
        "source_offset",
        F.col("industry").alias("rule_industry"),
        F.col("_predicted").alias("predicted_industry"),
        F.col("_confidence").alias("confidence"),
    )
    return out, report


def posting_topic_clusters(postings: DataFrame, k: int = 12, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """K-means topics over unit-length TF-IDF description vectors.

    Returns (posting -> topic, topic -> its ten most frequent description words).
    """
    texts = postings.select("source_partition", "source_offset", F.coalesce(F.col("Description"), F.lit("")).alias("_text"))
    base = store(texts, run_folder(postings.sparkSession, "topic_model"))
    stages = _text_stages() + [
        Normalizer(inputCol="_tfidf", outputCol="_unit"),
        KMeans(featuresCol="_unit", predictionCol="_topic", k=k, seed=seed, maxIter=30),
    ]
    model = Pipeline(stages=stages).fit(base)
    scored = model.transform(base)
    assigned = scored.select("source_partition", "source_offset", F.col("_topic").cast("int").alias("topic"))
    terms = scored.select(F.col("_topic").cast("int").alias("topic"), F.explode("_tok").alias("term"))
    counts = terms.groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n"))
    # Per-topic vocabulary is bounded by the language, not by the number of postings.
    rn = F.row_number().over(Window.partitionBy("topic").orderBy(F.col("n").desc(), F.col("term")))
    top = counts.withColumn("_rn", rn).filter(F.col("_rn") <= 10)
    summary = top.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", "term"))), lambda x: x["term"]).alias("top_terms")
    )
    return assigned.join(summary, "topic", "left").select("source_partition", "source_offset", "topic", "top_terms"), summary
