"""The whole pipeline on rows that each stage has to decide about."""

import pytest

pytest.importorskip("folio.llm")
import corpus_pipeline
from folio.llm.decontaminate import drop_contaminated
from folio.llm.substrings import drop_repeated_passages


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


ITEM = "what is the name of the river that runs through the old town of example"


def write(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_decides(spark, tmp_path):
    # Made-up texts: clean ones in two languages, a copy, a shared passage, benchmark questions, and texts without words.
    shared, long = words("shared", 30), words("long", 20_000)
    rows = [(i, f"the house and the garden {words(f'en{i}x', 8)}", "en") for i in range(8)] + [(i + 8, f"das Haus und der Garten {words(f'de{i}x', 8)}", "de") for i in range(8)]
    rows += [(20, f"the first {shared} of all", None), (21, f"another with {shared} in the middle", "en"), (22, f"the first {shared} of all", "en"), (30, f"the question: {ITEM}?", "en"),
             (None, f"no id but {ITEM}", "en"), (None, "the garden and the house have no id", "en"), (40, None, "en"), (41, "", None), (42, "12 !", "en"), (50, long, "en")]
    # n_words, kept and spans are columns of the documents' own.
    docs = spark.createDataFrame([(*r, 1, "own", 2) for r in rows], "doc_id long, text string, lang string, n_words int, kept string, spans int")
    write(spark, tmp_path, docs)
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(map(str, [*range(16), 20, 21, 50, None]))
    by_id = {r.doc_id: r for r in got}
    assert by_id[21].text == "another with in the middle" and by_id[20].text == rows[16][1] and by_id[50].text == long
    assert by_id[20].lang in ("en", "de") and by_id[3].lang == "en" and by_id[12].lang == "de"
    assert all(r.token_ids and (r.n_words, r.kept, r.spans) == (1, "own", 2) for r in got)


def test_empty_corpus(spark, tmp_path):
    write(spark, tmp_path, spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_rows_are_judged_by_their_own_text(spark, tmp_path):
    # Made-up rows: one id for a clean text and a benchmark question.
    docs = spark.createDataFrame([(1, "a clean text"), (1, ITEM), (2, ITEM.upper())], "doc_id long, text string")
    write(spark, tmp_path, docs)
    assert [r.text for r in drop_contaminated(spark, docs, str(tmp_path)).collect()] == ["a clean text"]


def test_character_counts_follow_the_text(spark):
    docs = spark.createDataFrame([(1, words("a", 25), 5), (2, "b " + words("a", 25), 6), (3, None, 7)], "doc_id long, text string, n_chars int")
    got = drop_repeated_passages(spark, docs, "")
    assert got.schema == docs.schema and {r.doc_id: (r.text, r.n_chars) for r in got.collect()} == {1: (words("a", 25), 5), 2: ("b", 1), 3: (None, 7)}
