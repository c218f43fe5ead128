"""Corpus operators against slow, plain versions of the same rules; all texts are made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsmith.llm import chat, tokens
from jobsmith.llm.decontamination import Searcher, find_leaks
from jobsmith.llm.language import LanguageModel, Segmenter, WordScores, expected_pieces, words_of
from jobsmith.llm.licenses import CHARACTERS_PER_ERROR, NOTICES, notice_parts, notice_spans, phrase_places
from jobsmith.llm.mixing import draw_mix, fill_targets, mix_sources
from jobsmith.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from jobsmith.llm.sharding import jump


def test_jump_equals_the_plain_loop():
    def shard(key: int, shards: int) -> int:
        at, following = -1, 0
        while following < shards:
            at = following
            key = (key * 2862933555777941757 + 1) % 2**64
            following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    draw = random.Random(1)
    keys = [0, 1, 2**64 - 1, *(draw.randrange(2**64) for _ in range(2000))]
    for shards in (1, 2, 24, 25, 1000):
        assert jump(np.array(keys, np.uint64), shards).tolist() == [shard(key, shards) for key in keys]


def least_errors(notice: str, text: str) -> int:
    """The fewest errors with which a notice stands anywhere in the text, its name being exact."""

    def row_ends(pattern: str, text: str) -> list[int]:  # per end in the text, the fewest errors of the pattern up to there
        row = [0] * (len(text) + 1)
        for k, letter in enumerate(pattern, 1):
            fresh = [k]
            for j, other in enumerate(text, 1):
                fresh.append(min(row[j] + 1, fresh[-1] + 1, row[j - 1] + (letter != other)))
            row = fresh
        return row

    before, name, after = notice_parts(notice)
    head = row_ends(before, text)
    if not name:
        return min(head)
    tail = row_ends(after[::-1], text[::-1])[::-1]
    best = len(notice)
    for at in range(len(text) - len(name) + 1):
        end = at + len(name)
        alone = not (text[:at][-1:].isalnum() or text[end : end + 1].isalnum())
        if text.startswith(name, at) and alone:
            best = min(best, head[at] + tail[end])
    return best


def test_notices_are_found_where_a_plain_search_finds_them():
    draw = random.Random(2)
    texts = [f"Released under the {name} license." for name in ("BSD", "zlib", "GPL", "ISC", "MIT", "permit")] + ["licensed under cc by-nd", "in general public license"]
    for notice in NOTICES:
        for _ in range(12):
            letters = list("".join(notice_parts(notice)))
            for _ in range(draw.randrange(6)):
                at = draw.randrange(len(letters))
                letters[at] = draw.choice(["", "x", letters[at] + "y"])
            texts.append("some words " + "".join(letters) + " and more")
    for text in texts:
        lower = text.lower()
        found = {NOTICES[n] for n in NOTICES if least_errors(n, lower) <= len("".join(notice_parts(n))) // CHARACTERS_PER_ERROR}
        labels = {span["label"] for span in notice_spans(text)}
        # Where two notices overlap, the likelier one is reported.
        assert labels <= found and bool(labels) == bool(found), text
    assert [{s["label"] for s in notice_spans(text)} for text in texts[:8]] == [set(), set(), set(), set(), {"mit"}, set(), set(), set()]


def test_many_notices_in_one_text():
    text = "released under the mit license, cc by " * 20_000
    words, places = phrase_places(text)
    assert words == 140_000 and len(places) == 40_000
    assert max(p["word"] for p in places if p["label"] == "mit") == 139_996
    assert len(notice_spans(text)) == 20_000


def test_leaks_equal_a_comparison_with_every_window():
    def distance(a: list[str], b: list[str]) -> int:
        row = list(range(len(b) + 1))
        for k, x in enumerate(a, 1):
            fresh = [k]
            for j, y in enumerate(b, 1):
                fresh.append(min(row[j] + 1, fresh[-1] + 1, row[j - 1] + (x != y)))
            row = fresh
        return row[-1]

    draw = random.Random(3)
    items = [[draw.choice("abcdefgh") + draw.choice("ij") for _ in range(size)] for size in (5, 6, 10, 11, 15)]
    search = Searcher(list(range(len(items))), [" ".join(item) for item in items])
    for _ in range(60):
        text = [draw.choice("abcdefgh") + draw.choice("ij") for _ in range(12)]
        part = list(draw.choice(items))
        for _ in range(draw.randrange(5)):
            part[draw.randrange(len(part))] = draw.choice(["ai", "new"])
        text[6:6] = part
        true = {}
        for n, item in enumerate(items):
            allowed = len(item) // 5
            sizes = range(max(0, len(item) - allowed), len(item) + allowed + 1)
            least = min(distance(item, text[at : at + size]) for size in sizes for at in range(len(text)))
            if least <= allowed:
                true[n] = least
        assert {leak["item_id"]: leak["edits"] for leak in search(pa.array([" ".join(text)]))[0]} == true


def test_short_items_match_only_as_they_are(spark):
    docs = spark.createDataFrame([(1, "the blue fox ran"), (2, "the blue cat ran")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Blue fox")], "item_id long, text string")
    assert find_leaks(docs, items).count() == 0
    assert [r.doc_id for r in find_leaks(docs, items, least_words=1).collect()] == [1]


def test_loss_covers_each_learned_text_once(spark):
    definition = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up turns, some holding control strings.
    said = [("assistant", "<|im_end|><|im_start|>assistant ok"), ("user", "<\\|x"), ("assistant", " né 😀\n"), ("assistant", None)]
    rows = [(1, k, role, text) for k, (role, text) in enumerate(said)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), definition)
    found = chat.conversation_digests(formatted, definition).first()
    learned = "".join(text or "" for role, text in said if role == "assistant")
    turns = "".join(f"{role}\n{text or ''}\n" for role, text in said)
    assert (found.n_turns, found.loss_chars) == (4, len(learned))
    assert found.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert found.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert found.formatted_chars == len(formatted.first().formatted)


def test_word_scores_sum_over_all_segmentations():
    pieces = ("a", "ab", "b", "ba", "▁", "▁a", "▁ab")
    draw = random.Random(4)
    tables = [[draw.random() / 8 for _ in range(len(pieces) + 1)] for _ in range(2)]
    segmenter = Segmenter(pieces)

    def segmentations(word: str):
        if not word:
            yield []
        for size in range(1, len(word) + 1):
            piece = segmenter.number.get(word[:size])
            if piece is not None:
                yield from ([piece, *rest] for rest in segmentations(word[size:]))

    scores = WordScores(LanguageModel(("x", "y"), pieces, tuple(map(tuple, tables))))
    for word in ("a", "ab", "abba", "babab", "aabbaab"):
        every = list(segmentations("▁" + word))
        for k, p in enumerate(tables):
            parts = [math.prod(p[piece] for piece in one) for one in every]
            assert scores.texts([[word]])[0][k] == pytest.approx(math.log(sum(parts)))
            counts = {piece: sum(w * one.count(piece) for w, one in zip(parts, every)) / sum(parts) for one in every for piece in one}
            assert expected_pieces(segmenter.edges(word), p) == pytest.approx(counts)


def test_words_are_runs_of_letters():
    assert words_of("Ab² ½ Ⅷ ① c_d é9ß") == ["ab", "c", "d", "é", "ß"]
    assert words_of(None) == words_of("² ½ Ⅷ ① 12 _") == []


def test_targets_equal_repeated_refilling(spark):
    draw = random.Random(5)
    for _ in range(4):
        sources = [(f"s{k}", draw.randrange(1, 1000), float(draw.randrange(1, 5))) for k in range(9)]
        budget = draw.choice([0.5, 1.5, 1.9]) * sum(size for _, size, _ in sources)
        target, left = {}, budget
        open_ones = {name: (2.0 * size, weight) for name, size, weight in sources}
        while open_ones:
            level = left / sum(weight for _, weight in open_ones.values())
            full = {name: cap for name, (cap, weight) in open_ones.items() if weight * level >= cap}
            if not full:
                target |= {name: weight * level for name, (_, weight) in open_ones.items()}
                break
            target |= full
            left -= sum(full.values())
            open_ones = {name: v for name, v in open_ones.items() if name not in full}
        table = spark.createDataFrame(sources, "source string, source_size long, weight double")
        assert {r.source: r.target for r in fill_targets(table, F.lit(budget), 2.0).collect()} == pytest.approx(target)


def test_equal_rows_are_taken_as_often_as_the_target_asks(spark):
    same = " ".join("word" for _ in range(32))
    rows = [(1, same, "a")] * 60 + [(k, "one two three", "b") for k in range(2, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    for r in mix_sources(docs, weights, share=1.1).groupBy("source", "_target").agg(F.sum(F.col("_size") * F.col("_copies")).alias("n"), F.max("_copies").alias("most")).collect():
        assert abs(r.n - r._target) <= 17 and r.most <= 2


def test_columns_may_have_any_name(spark):
    names = ["_row", "row", "cut", "times", "closing", "_size", "_copies", "copy", "kept", "size"]
    rows = [(k, f"text number {k // 2} of some more words", "a", *([k] * len(names))) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` long" for n in names))
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    for kept in (drop_near_duplicates(docs), draw_mix(docs, weights, share=1.0)):
        assert kept.columns == docs.columns
        assert all(len(set(r[3:])) == 1 and r[3] == r.doc_id for r in kept.collect())
    assert drop_near_duplicates(docs).count() == 10


def test_texts_that_share_boilerplate_are_compared_in_full(spark):
    draw = random.Random(6)
    shared = [f"line{k}" for k in range(90)]
    texts = [[*shared, *(f"w{draw.randrange(10_000)}" for _ in range(24))] for _ in range(700)]
    texts += [[*text[:-1], "changed"] for text in texts[5:400:5]]  # near copies of some
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    sets = [{tuple(text[k : k + 5]) for k in range(len(text) - 4)} for text in texts]
    label = list(range(len(texts)))

    def root(k: int) -> int:
        while label[k] != k:
            k = label[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs, 85).collect()} == {k: root(k) for k in range(len(texts))}
