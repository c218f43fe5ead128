"""The prefix tree of conversations against one built from all beginnings in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from jobsmith.llm.prefix_trie import digest_ends, prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows, ids):
    """{(role, text) beginnings: totals} for conversations whose turns have different numbers."""
    turns = {c: [] for c in ids}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append(((turn is not None, turn or 0), (role or "", text or "")))
    paths = {c: tuple(t for _, t in sorted(ts)) for c, ts in turns.items()}
    members = {}
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        words = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(all(m[: len(n)] != n or m == n for m in members) for n in below)
        ends = ",".join(str(c) for c in sorted(c for c in convs if paths[c] == node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children), leaves, words, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found_trie(spark, rows, ids, shards):
    more = spark.createDataFrame([(c,) for c in ids], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, COLUMNS), more, shards)
    nothing = hashlib.sha256(b"").hexdigest()
    nodes = trie.nodes.join(digest_ends(trie.ends), "node_id", "left").fillna(nothing, ["ends_sha256"])
    out = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return sorted(map(tuple, out.collect()), key=str)


@pytest.mark.parametrize("shards", [1, 4, 30])
def test_trie_equals_all_beginnings(spark, shards):
    draw = random.Random(shards)
    # Turns made up for this test; every third conversation is a copy of one, and some have no turns.
    rows = []
    for conv in range(150):
        length = 4 if conv % 3 == 0 else draw.randrange(6)
        for turn in range(length):
            text = "same words here" if conv % 3 == 0 else draw.choice([None, "", "yes", "yes no", "go on then"])
            rows.append((conv, turn if turn or conv % 2 else None, draw.choice(["user", None]) if conv % 3 else "user", text))
    draw.shuffle(rows)
    assert found_trie(spark, rows, range(155), shards) == plain_trie(rows, range(155))


def test_role_and_text_do_not_run_together(spark):
    rows = [(1, 0, "us", "er hi"), (2, 0, "user", " hi"), (3, 0, "user", " hi")]  # made up for this test
    trie = prefix_trie(spark.createDataFrame(rows, COLUMNS))
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in trie.nodes.collect()) == [(0, 1, 3), (1, 1, 1), (1, 2, 2)]


def test_rows_without_an_id_form_one_conversation(spark):
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "yes"), (7, 0, "user", "hi")]  # made up for this test
    trie = prefix_trie(spark.createDataFrame(rows, COLUMNS))
    assert sorted((r.depth, r.n_convs) for r in trie.nodes.collect()) == [(0, 2), (1, 2), (2, 1)]


def test_empty_table(spark):
    trie = prefix_trie(spark.createDataFrame([], COLUMNS))
    assert trie.nodes.collect() == [] and digest_ends(trie.ends).collect() == []
