"""The corpus pipeline from raw documents to shards, on small tables made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from jobsmith.llm import language

ITEM = "which of these seven rivers flows through the old capital of the northern province"
WORDS = {
    "en": "the house and that thing with this other where people would have been there about which could",
    "de": "das haus und nicht ein ding mit einer sache wo leute dort waren über welche könnte werden auch",
}


def prose(lang: str, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang].split()) + draw.choice(["", "", str(seed)]) for _ in range(40))


@pytest.fixture
def folder(spark, tmp_path):
    """Writes documents, with a column that clashes with the pipeline's own, and a benchmark."""

    def write(rows: list[tuple]) -> str:
        kinds = "doc_id long, text string, lang string, source string, cut long, shard string"
        spark.createDataFrame([(*row, 7, "mine") for row in rows], kinds).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_every_stage_takes_effect(spark, folder, monkeypatch):
    rows = [(k, prose("de" if k % 3 == 0 else "en", k), "de" if k % 3 == 0 else "en", "ab"[k % 2]) for k in range(60)]
    rows[4] = (4, rows[4][1], None, "a")
    rows += [(100, rows[1][1], "en", "a"), (101, prose("en", 101) + " " + ITEM, "en", "b"), (102, None, "en", "a"), (103, "12 ½ ²", None, None)]
    path = folder(rows)
    out = corpus_pipeline.run(spark, path)
    found = out.collect()
    ids = {r.doc_id for r in found}
    assert ids <= set(range(60)) and len(ids) > 30
    assert all(r.lang == ("de" if r.doc_id % 3 == 0 else "en") and r.cut == 7 for r in found)
    assert {r.shard for r in found} <= set(range(24)) and set(out.columns) == {"doc_id", "text", "lang", "source", "cut", "shard"}
    assert max(sum(r.doc_id == k for r in found) for k in ids) <= 2

    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", ("de",))
    assert {r.lang for r in corpus_pipeline.run(spark, path).collect()} == {"de"}


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0


def test_uncertain_languages_go(spark):
    pieces = ("▁", *"abcdefghijklmnopqrstuvwxyz")
    model = language.learn_languages(spark.createDataFrame([("aaab", "x"), ("bbba", "y")], "text string, lang string"), pieces)
    docs = spark.createDataFrame([("aaaa",), ("ab",), (None,)], "text string")
    assert [(r.text, r.lang) for r in language.keep_languages(docs, model, least_score=0.8).collect()] == [("aaaa", "x")]
    assert language.keep_languages(docs, model, languages=["x", "y"]).count() == 2
