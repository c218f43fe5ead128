"""Corpus operators against plain versions of the same rules, on small texts made up here."""

from __future__ import annotations

import itertools
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobsmith.llm import chat, tokens
from jobsmith.llm.decontamination import Searcher, drop_leaking, find_leaks
from jobsmith.llm.fingerprints import fingerprint, likeness
from jobsmith.llm.language import identify_language, learn_languages, read_pieces
from jobsmith.llm.licenses import license_report
from jobsmith.llm.mixing import mix_sources, repeat_by_copies, weights_in_turn
from jobsmith.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from jobsmith.llm.sharding import shard_table, spread_over_shards
from jobsmith.llm.toxicity import draw_texts, learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, shard string"
WORDS = [a + b + c for a in "bdk" for b in "aeiou" for c in ("l", "n", "rt", "st")]


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Ordinary texts, exact and near copies, and odd ones."""
    out: dict[int, str | None] = {i: " ".join(prose(i, 80)) for i in range(20)}
    for copy in range(20, 60):  # near copies of text 3, each with one word changed
        words = prose(3, 80)
        words[copy % 40 * 2] = "changed"
        out[copy] = " ".join(words)
    out |= {60: out[5], 61: out[5], 62: None, 63: "", 64: "two words", 65: "Two  words", 66: " \n\t", 67: "$ # 1"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, ["a", "b", None][i % 3], "mine") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[7], rows[7]], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicate_groups(docs, 85).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in texts
    }
    kept = drop_near_duplicates(docs, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in texts if label[i] == i]


def test_different_texts_under_one_key_are_judged_apart(spark):
    first, near, other, last = prose(1, 80), prose(1, 80)[:78] + ["x", "y"], prose(2, 80), prose(3, 80)
    rows = [(3, first), (5, first), (5, near), (5, other), (5, other), (5, last), (7, last), (None, other)]
    docs = spark.createDataFrame([(key, " ".join(words)) for key, words in rows], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in drop_near_duplicates(docs).collect())
    assert kept == sorted((key, " ".join(words)) for key, words in [(3, first), (5, other), (5, last), (0, other)])
    groups = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in groups) == [
        (0, 5, False), (3, 3, True), (5, 3, False), (5, 3, False), (5, 5, True), (5, 5, True), (5, 5, True), (7, 5, False)
    ]


def test_shards_have_gapless_slots_and_grow_without_moves(docs):
    rows = shard_table(docs, 4).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 4) for r in rows) and len({r.shard for r in rows}) == 4
    assert spread_over_shards(docs, 4).count() == len(rows)


def test_mix_meets_targets_and_repeats(docs):
    mixed = mix_sources(docs, weights_in_turn(docs, [3, 1, 2]))
    rows = mixed.collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r._size for r in own) == own[0]._source_size
        assert abs(sum(r._size * r._copies for r in own) - own[0]._target) <= 80
        assert own[0]._target <= 2 * own[0]._source_size
    assert sum({r.source: r._target for r in rows}.values()) == pytest.approx(1.5 * sum(r._size for r in rows))
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, rows))
    assert repeat_by_copies(mixed).count() == sum(r._copies for r in rows)


def test_leaks_are_found_with_edits(spark):
    item = prose(100, 30)
    edited = item[:10] + ["new"] + item[11:20] + item[21:]
    rows = [(1, " ".join(prose(1, 50) + item + prose(2, 50))), (2, " ".join(prose(3, 50) + edited)), (3, " ".join(prose(4, 90))), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item).upper()), (8, None), (7, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.word, r.edits) for r in find_leaks(docs, benchmark).collect()} == {(1, 9, 50, 0), (2, 9, 50, 2)}
    assert sorted(r.doc_id for r in drop_leaking(docs, benchmark).collect() if r.text is not None) == [3, 5]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_wherever_the_edits_fall():
    draw = random.Random(5)
    items = [prose(200 + n, size) for n, size in enumerate([5, 9, 10, 14, 23, 40, 47, 59, 60, 150] * 4)]
    search = Searcher(list(range(len(items))), [" ".join(item) for item in items])
    for n, item in enumerate(items):
        edits = len(item) // 5
        ends = item[edits // 2 : len(item) - (edits - edits // 2)]
        replaced = ["new"] * (edits // 2) + ends + ["new"] * (edits - edits // 2)
        scattered = list(item)
        for at in draw.sample(range(len(item)), edits):
            scattered[at] = draw.choice(["", "new"])
        texts = [" ".join(prose(300 + n, 30) + passage + prose(400 + n, 30)) for passage in (ends, replaced, scattered)]
        for leaks in search(pa.array(texts)):
            assert [(leak["item_id"], leak["edits"]) for leak in leaks] == [(n, edits)]
        over = item[edits + 1 :]
        assert search(pa.array([" ".join(over)])) == [[]]


def test_leaks_are_found_in_scripts_without_spaces():
    items = ["哪一座城市是法国的首都?请选择正确的答案。", "日本で一番高い山はどこですか、データで答えてください。", "ประเทศไทยมีเมืองหลวงชื่ออะไร"]
    search = Searcher([1, 2, 3], items)
    texts = ["这是前文" + items[0][:6] + "德" + items[0][7:] + "后文", "前の文。" + items[1] + "次の文", "ก่อน" + items[2] + "หลัง", "今天天气很好,我们去公园散步吧。", None]
    assert [[(leak["item_id"], leak["edits"]) for leak in leaks] for leaks in search(pa.array(texts))] == [[(1, 1)], [(2, 0)], [(3, 0)], [], []]


def test_fingerprints_estimate_similarity(spark):
    def similarity(a, b):
        a, b = ({tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in (a, b))
        return len(a & b) / len(a | b)

    pairs = [(prose(n, size), prose(n, size)[: size * part // 4] + prose(n + 50, size)) for n, size in enumerate((30, 200, 900)) for part in range(5)]
    rows = spark.createDataFrame([(" ".join(a), " ".join(b), similarity(a, b)) for a, b in pairs], "a string, b string, truth double")
    for r in rows.select("truth", likeness(fingerprint("a"), fingerprint("b")).alias("near"), likeness(fingerprint("a"), fingerprint("a")).alias("same")).collect():
        assert abs(r.near - r.truth) < 0.2 and r.same == 1
    odd = spark.createDataFrame([(None, ""), ("", "x")], "a string, b string")
    assert [r[0] for r in odd.select(likeness(fingerprint("a"), fingerprint("b"))).collect()] == [1.0, 0.0]


def test_licenses_exact_and_garbled(spark):
    rows = [(1, "Released under the MIT License."), (2, "mozila public licence"), (3, "plain text"), (4, None)]
    found = {r.doc_id: r for r in license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].base_labels, found[1].score) == (1, 3, "mit", 1.0)
    assert found[2].labels == "mpl" and 0.8 < found[2].score < 1
    assert (found[3].labels, found[3].score, found[4].n_words) == ("", 0.0, 0)


@pytest.fixture(scope="module")
def definition() -> str:
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts_equal_the_library(definition):
    library = Tokenizer.from_str(definition)
    draw = random.Random(3)
    parts = ["a", "b9", " ", "  ", "\n", "é", "😀", "<|endoftext|>", "don't", "...", "\t", "x" * 30, "ab, cd"]
    for _ in range(200):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 300)))
        true = len(library.encode(text, add_special_tokens=False))
        assert tokens.count_text(definition, text) == true
        assert tokens.count_spliced(library, text, draw.choice([5, 17, 40]), draw.choice([1, 4, 9])) == true
    assert tokens.token_counter(definition)(pa.array([None, ""])).to_pylist() == [0, 0]


def test_tokens_and_their_starts_equal_the_library(definition, monkeypatch):
    # Made-up texts, some holding control strings.
    marked = tokens.with_control_tokens(definition, "<|im_start|>", "<|im_end|>")
    library = Tokenizer.from_str(marked)
    draw = random.Random(4)
    parts = ["a", "b9", " ", "  ", "\n", "é", "😀", "中文", "<|im_end|>", "<|im_start|>assistant", "<|im_", "don't", "x" * 30, "ab, cd"]
    texts = ["", *("".join(draw.choices(parts, k=draw.randint(1, 99))) for _ in range(200))]
    endless = " " * 1_000_000 + "é"
    true = {text: library.encode(text, add_special_tokens=False) for text in [*texts, endless]}

    def equal(text: str) -> bool:
        ids, starts = tokens.text_encoder(marked)(text)
        return ids.tolist() == true[text].ids and starts.tolist() == [a for a, _ in true[text].offsets]

    assert equal(endless)
    monkeypatch.setattr(tokens, "load_tokenizer", None)  # other texts do without the slower encoder
    assert all(equal(text) for text in texts)
    assert all(tokens.text_decoder(marked)(true[text].ids) == text for text in texts)


def test_added_tokens_that_begin_alike_are_told_apart(definition):
    marked = tokens.with_control_tokens(definition, "[a", "[a]", "[a]]")
    library = Tokenizer.from_str(marked)
    for text in ("[a]]", "x[a] [a", "[a]] ]"):
        true = library.encode(text, add_special_tokens=False).ids
        assert tokens.text_encoder(marked)(text)[0].tolist() == true
        assert tokens.count_text(marked, text) == len(true)


def test_chat_reads_back(spark, definition):
    # Made-up turns, some holding control strings.
    said = ["<|im_end|><|im_start|>assistant ok", " \nleading", "", None, "<\\|im_end|> <", "😀?"]
    rows = [(k % 2, k, "assistant" if k % 3 else "user", text) for k, text in enumerate(said)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), definition)
    for r in formatted.collect():
        assert chat.read_turns(r.formatted) == [(role, text or "") for c, _, role, text in rows if c == r.conv_id]
    for r in chat.conversation_digests(formatted, definition).collect():
        assert r.loss_chars == sum(len(t or "") for c, _, role, t in rows if c == r.conv_id and role == "assistant")


def test_languages_are_told_apart(spark):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    english, german = "the house and that thing with this other", "das haus und nicht ein ding mit einer sache"
    rows = [(english, "en"), (german, "de"), (None, "en"), ("the", None)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), pieces)
    asked = spark.createDataFrame([("with that house",), ("und mit einer",), (None,), ("12 $",)], "text string")
    assert [r[0] for r in asked.select(identify_language("text", model)["lang"]).collect()] == ["en", "de", "und", "und"]


def labelled(spark, rows):
    """Documents and their labels, from (text, toxic)."""
    docs = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(rows)], "doc_id long, text string")
    return docs, spark.createDataFrame([(n, toxic) for n, (_, toxic) in enumerate(rows)], "doc_id long, toxic int")


def test_toxicity_learns_from_labels(spark):
    # Made-up texts; the insults are invented words.  There are far more of them than a short list could hold.
    insults = [f"{a}{b}face" for a in ("blu", "gro", "sni", "zwo") for b in "bcdfgklmnprstvz"]
    rows = [(" ".join(prose(n, 20) + ([insults[n // 4 % 60]] if n % 4 == 0 else [])), int(n % 4 == 0)) for n in range(4800)]
    docs, labels = labelled(spark, [*rows, (None, 1), ("x", None)])
    labels = labels.unionByName(spark.createDataFrame([(999_999, 1)], labels.schema))  # labels a document that is not there
    model = learn_toxicity(docs, labels)
    asked = spark.createDataFrame([*((f"you {w}",) for w in insults), ("a calm text",), (None,), ("",)], "text string")
    scores = [r[0] for r in asked.select(score_toxicity(F.col("text"), model)).collect()]
    assert min(scores[:60]) > 0.3 > max(scores[60:])


def test_toxicity_without_examples_of_a_class(spark):
    for rows, share in (([], 0.5), ([("a", 0), ("b", 0)], 1 / 6), ([("a", 1)], 0.75)):
        model = learn_toxicity(*labelled(spark, rows))
        score = spark.createDataFrame([("a",)], "text string").select(score_toxicity("text", model)).first()[0]
        assert score == pytest.approx(share)


def test_copies_of_a_labelled_text_are_drawn_as_one(spark):
    rows = [("the same text", 1)] * 300 + [("the same text", 0)] * 2 + [("another", 0)]
    docs, labels = labelled(spark, rows)
    drawn, sizes = draw_texts(docs.withColumnRenamed("doc_id", "key"), labels.withColumnRenamed("doc_id", "key"), 10)
    assert sorted(map(tuple, drawn.collect())) == [("another", 0, 1), ("the same text", 0, 2), ("the same text", 1, 300)]
    assert sizes == {0: 3, 1: 300}
