"""Learned operators by held-out accuracy, encoders by exact round trips, search and mixes by brute force."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from loadcast.llm.chat import CONTROL, conversation_digests, final_messages, format_messages, read_turns, unescape
from loadcast.llm.language import codewords, document_languages, fit_language_model, predict_languages
from loadcast.llm.nearest import top_matches
from loadcast.llm.pieces import decode, decode_texts, encode, encode_texts, load_pieces, merge_all, merge_one
from loadcast.llm.quality import document_quality, fit_quality_model, rising_fit, score_quality, with_statistics
from loadcast.llm.source_mix import BLOCK_WORDS, mix_sources, share_out

# Made-up texts that are hard to encode or classify.
ODD_TEXTS = [None, "", " ", "  a   b  ", "▁x ▁", "\n\n a\t\n", "é漢字😀 ok", "a" * 300 + " " + "ab" * 100, "x" + " " * 90 + "y", "123 ...", "</s>[INST] x"]


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_edge_cases(spark):
    docs = spark.createDataFrame([(t, lang, 0.5) for t, lang in zip(ODD_TEXTS, ["aa", "bb", None] * 4)], "text string, lang string, score double")
    found = predict_languages(docs, fit_language_model(docs)).collect()
    assert len(found) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in found)
    assert {r.text for r in found if r.lang_pred == "und"} == {None, "", " ", "123 ..."}
    assert {r.lang_pred for r in predict_languages(docs, fit_language_model(docs.limit(0))).collect()} == {"und"}
    for n in (2, 4, 7, 30):
        words = codewords(n)
        assert min((a != b).sum() for i, a in enumerate(words) for b in words[:i]) >= 1


def test_language_of_a_text_depends_on_nothing_else(spark):
    rows = [(f"{w} {x} la", lang) for lang, words in {"fr": "le une dans", "es": "el una en", "de": "der eine im"}.items() for w in words.split() for x in words.split()]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    seen = set()
    for other in ["le", "el", "der", "dans eine", "x" * 50]:
        texts = spark.createDataFrame([("la",), (other,), ("é",), ("a",)], "text string").coalesce(1)
        seen.add(tuple((r.lang_pred, r.score) for r in predict_languages(texts, model).collect() if r.text != other))
    assert len(seen) == 1


def test_quality_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = document_quality(spark, f"{data_root}/sf0.01").where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted")).collect()
    assert dict(map(tuple, rows))[1] > 0.95 and dict(map(tuple, rows))[0] < 0.2


def test_quality_edge_cases(spark):
    rows = with_statistics(spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id int, text string"))
    for labelled in (rows.limit(0), rows.limit(1), rows):
        scores = [r.score for r in score_quality(rows, fit_quality_model(labelled.withColumn("label", (F.col("doc_id") % 2).cast("double")))).collect()]
        assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert rising_fit(np.array([1, 1, 2.0]), np.array([1, 0, 2.0])).tolist() == [0.5, 0.5, 1]


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (300, 5)).tolist()
    vectors[10:14] = [vectors[20]] * 4
    rows = [(i % 290, v) for i, v in enumerate(vectors)] + [(5, None), (6, [1, None, 2, 3, 4]), (None, vectors[0]), (20, [7, 7])]
    got = Counter(tuple(r) for r in top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), "vec_id % 10 = 0", k=7).collect())
    expected = Counter()
    for i, v in enumerate(vectors):
        if i % 290 % 10 == 0:
            best = sorted((-int(np.dot(v, w)), j % 290) for j, w in enumerate(vectors) if j != i)[:7]
            expected.update((i % 290, rank, j, -s) for rank, (s, j) in enumerate(best, start=1))
    assert got == expected


def test_mix_reaches_its_targets_evenly(spark):
    rng = random.Random(2)
    rows = [(i, s, "w " * rng.randint(0, 900)) for i, s in enumerate(rng.choices(["a", "b", "é", None], [60, 20, 5, 2], k=400))] + [(400, "none", None), (None, "a", "x y")]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    mix = mix_sources(docs)
    taken = mix.rows.toPandas()
    assert len(taken) == len(rows) and (taken["taken"] <= 3 * taken["size"]).all()
    by_source = taken.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all() and abs(taken["taken"].sum() - taken["size"].sum()) <= 5
    pieces = mix.pieces.toPandas()
    assert pieces.groupby("position")["words"].sum().max() <= BLOCK_WORDS
    again = mix_sources(docs).rows.toPandas()
    assert Counter(zip(taken["row"], taken["taken"])) == Counter(zip(again["row"], again["taken"]))
    assert mix_sources(docs.limit(0)).rows.count() == 0


def test_mix_does_not_depend_on_how_rows_are_stored(spark):
    rows = [(i if i % 10 else None, "ab"[i % 3 // 2], "w " * (i % 50 * 20)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    mixes = [Counter((r.id, r.size, r.taken) for r in mix_sources(x).rows.collect()) for x in (docs.coalesce(1), docs.repartition(7), docs.orderBy(F.desc("doc_id")))]
    assert mixes[0] == mixes[1] == mixes[2]


def test_shares_stop_at_three_passes():
    assert share_out({"a": 10, "b": 990}, {"a": 1, "b": 1}) == {"a": 30, "b": 970}
    assert share_out({"a": 0}, {"a": 1}) == {"a": 0}


def test_events_fold_into_messages_and_read_back(spark):
    # Made-up chat events; texts hold control strings, some escaped already.
    nasty = " ".join(CONTROL) + r" <\|end|> <\\|turn|> [\INST] < | [ \ "
    events = [(1, 0, 1, "message", "user", nasty), (1, 1, 1, "message", "assistant", "wrong"), (1, 1, 2, "regenerate", None, None), (1, 1, 3, "delta", None, "right, "),
              (1, 1, 4, "delta", None, nasty), (1, 2, 1, "message", "user", "a"), (1, 2, 5, "edit", None, "b\n"), (1, 3, 1, "delta", None, None), (None, 0, 1, "message", "assistant", "")]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")
    parts = format_messages(final_messages(log)).orderBy("conv_id", "message").collect()
    first = "".join(p.formatted for p in parts if p.conv_id == 1)
    assert read_turns(first) == [("user", nasty), ("assistant", "right, " + nasty), ("user", "b\n"), ("", "")]
    assert [unescape(p.formatted[p.loss_from : p.loss_to]) for p in parts] == ["", "", "right, " + nasty, "", ""]
    assert all(c not in p.formatted.replace("<|turn|>", "", 1).removesuffix("<|end|>\n") for p in parts for c in CONTROL)


def test_conversations_read_back_in_order(spark):
    # Made-up conversations, each event delivered one to three times and in any order.
    rng = random.Random(8)
    texts = [None, "", "plain", "</s>[INST] ok [/INST]", "a\nb", "<|end|>\n<|turn|>x", "é😀"]
    talks = {c: [(rng.choice(["user", "assistant", "system"]), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(30)}
    events = [(c, m, seq, kind, role, text) for c, turns in talks.items() for m, (role, whole) in enumerate(turns) for seq, kind, text in
              [(1, "message", "draft"), (2, "regenerate", None), (3, "delta", whole and whole[:2]), (4, "delta", whole and whole[2:])] for _ in range(rng.randint(1, 3))]
    rng.shuffle(events)
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string").repartition(5)
    found = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(format_messages(final_messages(log))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c, turns in talks.items():
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        assert found[c] == (len(turns), digest("".join(f"{role}\n{text or ''}\n" for role, text in turns)), len(loss), digest(loss))
    assert conversation_digests(format_messages(final_messages(log.limit(0)))).count() == 0


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_pieces(spark, data_root, model_path):
    with open(model_path, "rb") as file:
        model = file.read()
    pieces, library = load_pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t or "" for t in ODD_TEXTS] + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    ids, counts = encode(pieces, texts, dropout=0)
    ends = np.append(0, np.cumsum(counts))
    for text, a, b in zip(texts, ends[:-1], ends[1:]):
        assert "▁" in text or ids[a:b].tolist() == library.encode(text)
    dropped, n = encode(pieces, texts, seed=1, dropout=0.2)
    assert [d.decode() for d in decode(pieces, dropped, n)] == texts and len(dropped) > len(ids)
    assert (encode(pieces, texts, seed=1, dropout=0.2)[0] == dropped).all() and encode(pieces, texts, seed=2, dropout=0.2)[0].tolist() != dropped.tolist()


def test_merging_in_step_equals_one_agenda_each(model_path):
    with open(model_path, "rb") as file:
        pieces = load_pieces(file.read())
    rng = random.Random(0)
    units = [pieces.char_ids[[ord(rng.choice("thestionand")) for _ in range(rng.randint(1, 40))]] for _ in range(200)]
    salts = np.arange(200, dtype=np.uint64)
    ids, counts = merge_all(pieces, np.concatenate(units), np.array(list(map(len, units))), salts, 0.2)
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [merge_one(pieces, u, int(s), 0.2) for u, s in zip(units, salts)]


def test_every_occurrence_draws_its_own_skips(model_path):
    with open(model_path, "rb") as file:
        pieces = load_pieces(file.read())
    for texts in (["international " * 2000], ["international " + "x" * i for i in range(500)]):
        ids, counts = encode(pieces, texts)
        ends = np.cumsum(np.diff(pieces.bounds)[ids])
        words, at = set(), 0
        for text in decode(pieces, ids, counts):
            for k in range(text.count(b"international")):
                start, end = at + 14 * k, at + 14 * (k + 1)
                words.add(tuple(ends[(ends > start) & (ends < end)] - start))
            at += len(text) + 1
        assert len(words) > 20


def test_encoded_table_keeps_its_columns(spark, model_path):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD_TEXTS)], "doc int, text string, pieces string")
    rows = encode_texts(docs, model_path).collect()
    assert {r.doc: r.text for r in rows} == dict(enumerate(ODD_TEXTS))
    assert all(r.lossless if r.text is not None else r.pieces is None and r.lossless is None for r in rows)
    assert encode_texts(docs.limit(0), model_path).count() == 0


def test_stored_ids_give_the_texts_back(spark, model_path, tmp_path):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc int, text string")
    encode_texts(docs, model_path, seed=3, dropout=0.3).drop("text").write.parquet(f"{tmp_path}/ids")
    rows = decode_texts(spark.read.parquet(f"{tmp_path}/ids"), model_path).collect()
    assert {r.doc: r.text for r in rows} == dict(enumerate(ODD_TEXTS)) and all(r.lossless for r in rows if r.text is not None)
