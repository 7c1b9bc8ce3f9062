"""Whitening against a library solver, spelling variants against brute force, toxicity by held-out accuracy."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.llm.spellings import count_words, group_spellings, letter_runs
from loadcast.llm.toxicity import document_toxicity, fit_toxicity_model, score_toxicity
from loadcast.llm.whitening import fit_whitening, leading_eigenvectors, whiten, whitened_embeddings, whole_vectors


@pytest.mark.parametrize("values", [[3.0], [2, 2], [5, 4, 3, 1], [0, 0, 0], [7, 7, 7, 7, 7, 1], [1e9, 1, 1, 1e-9, 0], list(range(40)), [9] * 3 + [1] * 30])
def test_leading_eigenvectors(values):
    rng = np.random.default_rng(len(values))
    turn, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    for a in (np.diag(np.array(values, float)), turn @ np.diag(np.array(values, float)) @ turn.T):
        a, k, scale = (a + a.T) / 2, min(4, len(values)), max(values) or 1
        found, vectors = leading_eigenvectors(a, k)
        assert np.allclose(found, sorted(values, reverse=True)[:k], atol=1e-13 * scale, rtol=1e-13)
        assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-12)
        assert np.allclose(a @ vectors.T, vectors.T * found, atol=1e-12 * scale)


def test_whitened_vectors(spark):
    # Made-up vectors: one repeated often, some that take no part, and columns named like the added ones.
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(200, 5)) * [4, 3, 2, 1, 0]).tolist() + [[9.0, 0.0, 0.0, 0.0, 0.0]] * 100
    odd = [None, [None] * 5, [float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 5, [1.0, 2.0], []]
    rows = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors + odd)], "vec_id int, embedding array<double>, whitened string, row int")
    whole = whole_vectors(rows)
    model = fit_whitening(whole)
    x = np.floor(np.array(vectors) * 256)
    own = np.unique(x, axis=0)
    assert model.n == len(own) == 201 and model.sums == own.sum(axis=0).tolist() and model.identity_error < 1e-9
    values, axes = np.linalg.eigh(np.cov(own.T, bias=True))
    expected = (x - own.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    out = whiten(whole, model).orderBy("vec_id").collect()
    assert [r.vec_id for r in out] == list(range(300)) and out[0].row == 1
    assert np.allclose(np.abs([r.whitened for r in out]), np.abs(expected), atol=1e-9)
    assert whiten(rows.limit(1).select("vec_id", F.lit(None).cast("array<long>").alias("embedding")), model).first().whitened is None


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [3, 4]) for i in range(5)], "vec_id int, embedding array<long>")
    model = fit_whitening(same)
    assert (model.n, model.sums, len(model.variances)) == (1, [3, 4], 0) and whiten(same, model).first().whitened == []
    assert fit_whitening(same.limit(0)) is None and fit_whitening(whole_vectors(same.limit(0))) is None


def test_whitened_table(spark, tmp_path):
    rows = [(i, [float(i % 7), float(i % 3)]) for i in range(21)] + [(30, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    out = whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(out) == 42 and set(out["component"]) == {1, 2} and (out["n"] == 21).all()
    x = np.array([[256 * (i % 7), 256 * (i % 3)] for i in range(21)])
    expected = ((21 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert out[out["component"] == 1].sort_values("vec_id")["deviation"].tolist() == expected.tolist()
    assert abs(out.groupby("component")["explained"].first().sum() - 1) < 1e-12


def forms_by_brute_force(n, lead):
    near = defaultdict(set)
    for a in n:
        shorter = {a[:i] + a[i + 1 :] for i in range(len(a))}
        for b in n:
            replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
            if replaced or b in shorter:
                near[a].add(b)
                near[b].add(a)
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in near}
    form = {w: b for w, b in best.items() if n[b] >= lead * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None)
    return out


@pytest.mark.parametrize("cells", [1 << 19, 60, 2])
def test_spelling_variants(spark, cells):
    # Made-up words over few letters, so that many are near each other; small groups force further splits.
    rng = random.Random(cells)
    n = {"".join(rng.choice("abé😀") for _ in range(rng.randint(0, 6))): rng.choice([1, 2, 10, 20, 100, 1000]) for _ in range(300)}
    n |= {"x" * 300: 5, "x" * 299: 50, "x" * 150 + "y" + "x" * 149: 500}
    rows = [(w, k, 1, "z") for w, k in n.items()] + [("new", 1, 1, None), ("new", 4, 1, None), (None, 9, 1, None), ("none", 0, 1, None)]
    words = spark.createDataFrame(rows, "word string, n long, form int, root string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(words, group_cells=cells).collect()}
    assert found == forms_by_brute_force(n | {"new": 5}, 10)


def test_words_of_documents(spark):
    rows = [(1, "Überall ÜBERALL naïveté's o'Neill abcdefg1abcdefgh"), (1, None), (None, ""), (2, "abcdefg ABCDEFG\nabcdefgh")]  # only A-Z are folded
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert {tuple(r) for r in count_words(letter_runs(docs), min_count=1).collect()} == {("Überall", 2), ("naïveté", 1), ("abcdefg", 3), ("abcdefgh", 2)}
    assert group_spellings(count_words(letter_runs(docs.limit(0)))).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    assert dict(map(tuple, rows))[1] > 0.75 and dict(map(tuple, rows))[0] < 0.03


def test_toxicity_edge_cases(spark):
    # Made-up texts; "zork" stands for an insult.
    plain = ["the river runs past the old mill", "we met at noon and had soup", "", None, "12 34", "é漢字 the", "a" * 5000]
    rows = [(i, plain[i % 7], 0, 0.5) for i in range(70)] + [(100 + i, f"the {w} zork {w} runs", 1, None) for i, w in enumerate(["old", "mill", "noon", "soup"] * 5)]
    rows += [(200, "unlabelled", None, 0.1), (201, "badly labelled", 7, 0.1)]
    docs = spark.createDataFrame(rows, "row int, text string, label int, score double")
    model = fit_toxicity_model(docs)
    found = {r.row: r.score for r in score_toxicity(docs, model).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == (label == 1) for i, _, label, _ in rows if label in (0, 1))
    joined = fit_toxicity_model(docs, table_rows=0)
    assert np.allclose(joined.calibrated, model.calibrated)
    assert {r.row: r.score for r in score_toxicity(docs, joined, table_rows=0).collect()} == pytest.approx(found)
    assert {r.score for r in score_toxicity(docs, fit_toxicity_model(docs.limit(0))).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), model).count() == 0
