"""TF-IDF, vocabulary and sentiment on hand-computed fixtures."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from postsift.operators import features as feats

DOCS = [(1, "aa bb aa"), (2, "aa cc"), (3, "bb cc aa"), (4, "dd")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "row_id long, text string")


def test_vocabulary_and_idf(docs):
    counts = feats.doc_terms(docs, ["row_id"], "text", "word", 1, 1)
    vocab = feats.fit_idf(feats.fit_vocabulary(counts, min_df=2, max_features=None), 4)
    got = {r["term"]: (r["term_id"], round(r["idf"], 6)) for r in vocab.collect()}
    assert got == {"aa": (0, 1.223144), "bb": (1, 1.510826), "cc": (2, 1.510826)}


def test_tfidf_values_norm_and_unknown_terms(docs):
    counts = feats.doc_terms(docs, ["row_id"], "text", "word", 1, 1)
    vocab = feats.fit_idf(feats.fit_vocabulary(counts, 2, None), 4)
    long = feats.tfidf(docs, vocab, ["row_id"], "text", "word", 1, 1)
    rows = {(r["row_id"], r["term_id"]): r["value"] for r in long.collect()}
    assert round(rows[(1, 0)], 6) == 0.807868 and round(rows[(1, 1)], 6) == 0.589363
    assert not any(k[0] == 4 for k in rows)          # 'dd' is unknown: a zero vector
    for doc in (1, 2, 3):
        norm = math.sqrt(sum(v * v for (d, _), v in rows.items() if d == doc))
        assert abs(norm - 1.0) < 1e-12


def test_max_features_keeps_most_frequent_with_term_ties(docs):
    counts = feats.doc_terms(docs, ["row_id"], "text", "word", 1, 1)
    vocab = feats.fit_vocabulary(counts, min_df=1, max_features=2)
    assert sorted(r["term"] for r in vocab.collect()) == ["aa", "bb"]


def test_vocabulary_ignores_documents_not_given(spark):
    train = spark.createDataFrame([(1, "shared word"), (2, "shared word")], "row_id long, text string")
    counts = feats.doc_terms(train, ["row_id"], "text")
    terms = {r["term"] for r in feats.fit_vocabulary(counts).collect()}
    assert terms == {"shared", "word", "shared word"}


# A made-up three-word lexicon for the tests.
LEXICON = [("good", 2.0), ("bad", -2.0), ("great", 3.1), (":)", 2.2)]


@pytest.mark.parametrize("text,compound", [
    ("good", 0.4588),
    ("very good", 0.5095),
    ("not good", -0.3570),
    ("good but bad", -0.4588),
    ("good !!", 0.5550),
    ("plain words", 0.0),
    (None, 0.0),
    ("", 0.0),
    ("GOOD day", round((2.733) / math.sqrt(2.733 ** 2 + 15), 4)),
    ("not very good", round(-0.74 * 2.293 / math.sqrt((0.74 * 2.293) ** 2 + 15), 4)),
    ("good??", round(2.36 / math.sqrt(2.36 ** 2 + 15), 4)),
    ("good????", round(2.96 / math.sqrt(2.96 ** 2 + 15), 4)),
    ("slightly bad", round(-1.707 / math.sqrt(1.707 ** 2 + 15), 4)),
    ("good, bad.", 0.0),
    ("the table :)", round(2.2 / math.sqrt(2.2 ** 2 + 15), 4)),
])
def test_sentiment_rules(spark, text, compound):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    df = spark.createDataFrame([(1, text)], "k int, text string")
    got = feats.sentiment_score(df, lex, ["k"], "text").first()["compound"]
    assert got == pytest.approx(compound, abs=1e-9)


def test_standardize_and_weight_invariance(spark):
    df = spark.createDataFrame([(1, 0.5), (2, -0.5), (3, 0.0), (4, 1.0)], "k int, s double")
    z1 = {r["k"]: r["z"] for r in feats.standardize(df, "s").collect()}
    scaled = df.withColumn("s", F.col("s") * 1.4)
    z2 = {r["k"]: r["z"] for r in feats.standardize(scaled, "s").collect()}
    assert abs(sum(z1.values())) < 1e-12
    assert all(abs(z1[k] - z2[k]) < 1e-12 for k in z1)
    const = spark.createDataFrame([(1, 0.3), (2, 0.3)], "k int, s double")
    assert [r["z"] for r in feats.standardize(const, "s").collect()] == [0.0, 0.0]


def test_class_weights_sum_to_rows(spark):
    df = spark.createDataFrame([("a",)] * 6 + [("b",)] * 3 + [("c",)], "label string")
    rows = feats.class_weights(df).collect()
    assert sum(r["count"] * r["weight"] for r in rows) == pytest.approx(10)
    assert {r["label"]: round(r["weight"], 6) for r in rows} == {
        "a": round(10 / 18, 6), "b": round(10 / 9, 6), "c": round(10 / 3, 6)}


@pytest.mark.parametrize("analyzer", ["word", "char", "char_wb"])
@pytest.mark.parametrize("lo, hi", [(1, 2), (2, 3), (4, 6)])
def test_counted_terms_are_those_of_the_expressions(spark, analyzer, lo, hi):
    texts = ["The cat, the CAT a b", "x", "a  bc\tdéf \U0001f600\U0001f600 ", "", None, " \n ", "İx one two three four"]
    # Rows of one key are one document, and so are those without a key.
    df = spark.createDataFrame([(k, t) for k, t in zip([1, 2, 3, 4, 5, None, None], texts)] + [(1, "the cat")], "k int, text string")
    got = {(r["k"], r["term"]): r["tf"] for r in feats.doc_terms(df, ["k"], "text", analyzer, lo, hi).collect()}
    plain = feats.explode_terms(df, ["k"], "text", analyzer, lo, hi).groupBy("k", "term").count()
    assert got == {(r["k"], r["term"]): r["count"] for r in plain.collect()}


@pytest.mark.parametrize("analyzer", ["word", "char", "char_wb"])
def test_terms_of_documents_that_span_slices(spark, analyzer, monkeypatch):
    texts = ["\u00a0one\u2003\u3000two\tone ", "two  \x1f one\x85", "", "three\u1680", " \u2028 ", "one two one two"]
    df = spark.createDataFrame([(k // 5, texts[k % 6]) for k in range(30)], "k int, text string").coalesce(1)
    plain = feats.explode_terms(df, ["k"], "text", analyzer).groupBy("k", "term").count()
    want = {(r["k"], r["term"]): r["count"] for r in plain.collect()}
    # Two or three texts at a time, so documents begin and end anywhere in a slice.
    monkeypatch.setattr(feats, "slices", lambda texts: ((at, min(3, len(texts) - at)) for at in range(0, len(texts), 3)))
    rows = feats.doc_terms(df, ["k"], "text", analyzer, colocated=True).collect()
    assert len(rows) == len(want) and {(r["k"], r["term"]): r["tf"] for r in rows} == want


def test_terms_of_a_document_are_not_shuffled(docs):
    plan = feats.doc_terms(docs, ["row_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_vectors_as_arrays_equal_the_long_form(docs):
    vocab = feats.fit_idf(feats.fit_vocabulary(feats.doc_terms(docs, ["row_id"]), 2, None), 4)
    long = {(r["row_id"], r["term_id"]): r["value"] for r in feats.tfidf(docs, vocab, ["row_id"]).collect()}
    rows = feats.tfidf_arrays(docs, vocab).collect()
    assert len(rows) == len(DOCS) and all(r["indices"] == sorted(r["indices"]) for r in rows)
    assert {(r["row_id"], k): v for r in rows for k, v in zip(r["indices"], r["values"])} == pytest.approx(long)


def test_vectors_of_single_rows_need_no_aggregate(docs):
    vocab = feats.fit_idf(feats.fit_vocabulary(feats.doc_terms(docs, ["row_id"]), 2, None), 4)
    rows = feats.tfidf_rows(docs, vocab, ["row_id"])
    assert "Aggregate" not in (plan := rows._jdf.queryExecution().executedPlan().toString()) and "Window" not in plan
    long = {(r["row_id"], r["term_id"]): r["value"] for r in feats.tfidf(docs, vocab, ["row_id"]).collect()}
    assert {(r["row_id"], r["term_id"]): r["value"] for r in rows.collect()} == pytest.approx(long)
