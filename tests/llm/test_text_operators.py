"""Operators on texts against brute force, on small tables with odd rows."""

import hashlib
import re

import pytest

pytest.importorskip("folio.llm")
from folio.llm.decontaminate import covered_words, find_contamination
from folio.llm.language import identify_languages, learn_profiles
from folio.llm.licences import scan_licences
from folio.llm.quotations import link_quotations
from folio.llm.sentencepiece import decode_documents, default_model, encode_documents
from folio.llm.simhash import fingerprint, near_duplicate_groups
from folio.llm.substrings import remove_repeats
from folio.llm.toxicity import fit

# Made-up texts: copies, a near copy, runs of one word, and a passage shared by several.
PASSAGE = " ".join(f"shared{i}" for i in range(30))
LONG = " ".join(f"word{i * i % 97}" for i in range(400))
TEXTS = [LONG, LONG, LONG.replace("word4 ", "other "), f"before {PASSAGE} after", f"x y z {PASSAGE}\n\tend", "same " * 60, "same " * 45,
         "", None, "   ", "!?", "one", "Ünïcode ▁ text 日本 😀", f"{PASSAGE} {PASSAGE}"]
SCHEMA = "doc_id long, text string, lang string, bits string, node long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "clash", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, "no id", None, None, None)], SCHEMA)


def test_repeated_passages(docs):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        words, drop = (text or "").split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            drop |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(drop), " ".join(w for k, w in enumerate(words) if k not in drop))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs).collect()}
    assert got.pop(None) == (2, 0, "no id")
    assert got == want
    assert remove_repeats(docs.limit(0)).count() == 0
    twice = [r.n_removed for r in remove_repeats(docs.filter("doc_id = 0").union(docs.filter("doc_id = 0"))).collect()]
    assert len(twice) == 2 and twice[0] == twice[1]


def test_near_duplicate_groups(docs):
    prints = {i: fingerprint(t.encode() if t else None) for i, t in enumerate(TEXTS)}
    label = dict.fromkeys(prints)
    for i in prints:
        label[i] = i
    for _ in prints:
        for i in prints:
            label[i] = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect() if r.doc_id is not None}
    assert got == {i: (format(prints[i], "016x"), label[i]) for i in prints}


def test_contamination(spark, docs):
    items = spark.createDataFrame([(7, PASSAGE), (8, "one"), (9, None), (10, ""), (11, "Shared3, shared4 -- SHARED5")], "item_id long, text string")
    for shard in (1_000_000, 10):
        got = {r.doc_id: (r.hit, r["items"]) for r in find_contamination(docs, items, shard_bytes=shard).withColumn("hit", covered_words("spans")).collect()}
        assert got[3] == (30, ["11", "7"]) and got[13] == (60, ["11", "7"]) and got[11] == (1, ["8"])
        assert got[0] == (0, []) and got[8] == (0, [])


def test_tokens_decode_exactly(docs):
    rows = decode_documents(encode_documents(docs, default_model()), default_model()).collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(r.decoded == (r.text or "") for r in rows)


def test_languages(spark):
    # Made-up sentences of two languages.
    rows = [(i, f"the house and the garden {i}", "en") for i in range(20)] + [(i + 20, f"das Haus und der Garten {i}", "de") for i in range(20)]
    docs = spark.createDataFrame(rows + [(90, None, "en"), (91, "12 !", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, learn_profiles(docs)).collect()}
    assert got == {i: lang for i, _, lang in rows} | {90: "und", 91: "und"}
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_toxicity_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in fit(docs, labels).score(docs).collect()} == {0.0}


def test_licences(spark):
    text = "Some words\nReleased under the MIT License.\nMore.\n# Licensed under CC BY-NC 4.0."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "the MIT campus")], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in scan_licences(docs).collect()} == {1: ["CC-BY-NC-4.0", "MIT"], 2: [], 3: []}


def test_quotations(spark):
    # Made-up messages: a chain of replies, a quote without its original, and odd rows.
    rows = [("a", 1, "First words."), ("b", 2, "I agree.\n\nOn Monday A wrote:\n> First  words."), ("c", 3, "So do I.\n> I agree.\n> > first words"),
            ("d", 4, "Late.\n> nobody said this"), ("e", 5, None), (None, 6, "")]
    got = {r.message_id: (r.parent_id, r.root_id, r.depth, r.body) for r in link_quotations(spark.createDataFrame(rows, "message_id string, sent long, text string")).collect()}
    assert got["b"] == ("a", "a", 1, "I agree.") and got["c"] == ("b", "a", 2, "So do I.")
    assert got["d"] == (None, "d", 0, "Late.") and got["e"][:3] == (None, "e", 0) and len(got) == 6


def test_partial_quotations(spark):
    # Made-up messages: replies that quote one paragraph, leave out the greeting or answer in between.
    rows = [("a", 1, "Hello,\n\nThe first point is long.\n\nThe second point\nis longer still.\n\nRegards"), ("b", 2, "Yes.\n> The second point is\n> longer still."),
            ("c", 3, "> The first point is long.\nNo.\n> The second point is longer still.\nYes."), ("d", 4, "Sure.\n> Hello,\n>\n> these words are not from any message"),
            ("e", 5, "Well.\n> lost words\n>> The first point is long."), (None, 6, "Me too.\n> The first point is long.")]
    got = {r.message_id: (r.parent_id, r.root_id) for r in link_quotations(spark.createDataFrame(rows, "message_id string, sent long, text string")).collect()}
    assert got == {"a": (None, "a"), "b": ("a", "a"), "c": ("a", "a"), "d": (None, "d"), "e": ("a", "a"), None: ("a", None)}


def test_messages_that_share_ids(spark):
    # Made-up messages: two ids that are there twice, so that each answers the other, in any order of rows.
    rows = [("a", 1, "First."), ("b", 2, "Second.\n> First."), ("a", 3, "Third.\n> Second."), ("b", 4, "Fourth.\n> Third."), ("c", 5, "Fifth.\n> Fourth."), ("d", None, "Sixth.\n> First.")]
    for order in (rows, rows[::-1]):
        got = link_quotations(spark.createDataFrame(order, "message_id string, sent long, text string")).collect()
        assert sorted((r.message_id, r.parent_id, r.root_id, r.depth, r.body) for r in got) == [
            ("a", None, "a", 0, "First."), ("a", None, "a", 0, "Third."), ("b", "a", "a", 1, "Fourth."), ("b", "a", "a", 1, "Second."), ("c", "b", "a", 2, "Fifth."), ("d", None, "d", 0, "Sixth.")]
