"""Each stage of the corpus pipeline on made-up rows: nulls, copies, empty texts, and columns named like the stages' own."""

import os

import pytest

import corpus_pipeline
from loadcast.llm.pieces import decode_texts

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred int, lines_dropped string, row int, taken int, pieces string"
WORDS = {"en": "the river and the old mill near our house was quiet that morning", "fr": "la maison et le jardin sont au bord de la mer avec une barque"}
TEXTS = [(lang, " ".join(words.split()[i % 5 :] + words.split()[: i % 7]) + f" {chr(97 + i) * 3}") for lang, words in WORDS.items() for i in range(12)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"{text}\npage {i} of 9", lang, "ab"[i % 2]) for i, (lang, text) in enumerate(TEXTS)]
    rows += [(100, rows[3][1], "en", None), (101, None, "en", "a"), (102, "", None, "a"), (103, "12 34", "fr", "b"), (104, "page 7 of 9", None, "b")]
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "old", 1, "old", 5, 6, "old") for i, t, lang, s in rows], COLUMNS)


def stage(spark, docs, name):
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert out.columns == docs.columns and dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), "").count() == 0
    rows = out.collect()
    assert all((r.score, r.lang_pred, r.lines_dropped, r.row, r.taken, r.pieces) == ("old", 1, "old", 5, 6, "old") for r in rows)
    return rows


def test_language_keeps_clear_texts(spark, docs):
    assert {r.doc_id for r in stage(spark, docs, "language")} >= {*range(len(TEXTS)), 100}
    assert not {r.doc_id for r in stage(spark, docs, "language")} & {101, 102, 103}


def test_recurring_lines_go(spark, docs):
    rows = {r.doc_id: r for r in stage(spark, docs, "recurring_lines")}
    assert set(rows) == {*range(len(TEXTS)), 100, 101, 102, 103}
    assert rows[0].text.endswith("page 0 of 9") and all("page" not in rows[i].text and rows[i].n_chars == len(rows[i].text) for i in range(1, len(TEXTS)))


def test_one_of_each_group_of_near_copies_stays(spark, docs):
    ids = [r.doc_id for r in stage(spark, docs.union(docs.where("doc_id = 5")), "near_copies")]
    assert len(ids) == len(set(ids)) and 100 not in ids and {3, 5, 101, 102, 103, 104} <= set(ids)


def test_sources_are_mixed(spark, docs):
    rows = stage(spark, docs, "source_mix")
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()} and max(sum(r.doc_id == i for r in rows) for i in range(105)) <= 3


def test_texts_become_ids(spark, docs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    out = corpus_pipeline.tokenized(spark, docs, "")
    decoded = decode_texts(out.drop("text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert {r.doc_id: r.text for r in decoded.collect()} == {r.doc_id: r.text for r in docs.collect()}
