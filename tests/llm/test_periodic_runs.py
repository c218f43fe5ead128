"""Periodic runs against a plain search of all starts and periods."""

from __future__ import annotations

import random

import numpy as np

from jobsmith.llm.periodic_runs import find_runs, periodic_runs, run_report


def plain_runs(words):
    """Every stretch that keeps a period as long as it can, holding four periods and six words."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_a_plain_search():
    draw = random.Random(5)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randrange(60))]
        for _ in range(draw.randrange(3)):
            stretch = [draw.randrange(4) for _ in range(draw.randrange(1, 7))]
            at = draw.randrange(len(words) + 1)
            words[at:at] = (stretch * 9)[: draw.randrange(1, 50)]
        assert find_runs(np.array(words, np.int64)) == plain_runs(words), words


def test_a_long_text_of_one_word_is_one_run():
    assert find_runs(np.zeros(30_000, np.int64)) == [(0, 30_000, 1)]


def test_a_phrase_repeated_behind_other_words_is_no_run():
    words = [w for i in range(3000) for w in (1000 + i, 1, 2, 3, 4, 5, 5000 + i)]
    assert find_runs(np.array(words, np.int64)) == []


def test_texts_with_odd_rows(spark):
    spin = "stay on the line " * 5
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a b c"), (5, f"please {spin}now"), (6, "No no no no no no no"), (6, "x " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = docs.select("doc_id", "text", periodic_runs("text").alias("r")).select("doc_id", "text", "r.*")
    out = {(r.doc_id, r.text): r for r in found.select("*", *run_report(found["runs"])).collect()}
    assert all(out[row].n_runs == 0 and out[row].start is None and out[row].exponent_milli is None for row in rows[:4])
    assert [out[row].n_words for row in rows] == [0, 0, 0, 3, 22, 7, 6]
    hold = out[rows[4]]
    assert (hold.start, hold.length, hold.period, hold.exponent_milli) == (1, 20, 4, 5000)
    assert hold.collapsed == "please stay on the line now"
    assert out[rows[5]].collapsed == "No no"
    assert out[rows[6]].collapsed == "x"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(periodic_runs("text").alias("r")).collect() == []
