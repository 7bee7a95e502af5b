"""Jobs on small tables built here: validation, preprocessing, split, CSV, scoring, training."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from postsift.operators import model as mdl
from postsift.operators import prepare as prep

# The dirty corpus: repeats, nulls, blank text, a short text, an unlabelled
# row, hashtags, a mention with a URL and an off-list label.
DIRTY = [
    (0, "I feel fine today", "Normal"),
    (1, "I feel fine today", "Normal"),
    (2, "I feel fine today", "Stress"),
    (3, None, "Anxiety"),
    (4, None, "Anxiety"),
    (5, "   ", "Normal"),
    (6, "ok", "Normal"),
    (7, "exams again next week", None),
    (8, "I FEEL fine today #blessed", "Other"),
    (9, "@sam http://x.io", "Normal"),
    (10, "cannot sleep at all", "Stress"),
    (11, "a calm walk home", "Normal"),
]


@pytest.fixture(scope="module")
def dirty(spark):
    return spark.createDataFrame(DIRTY, "row_id long, text string, label string")


def test_preprocessing_of_dirty_corpus(spark, dirty):
    p = prep.preprocess(dirty)
    funnel = p.funnel.first().asDict()
    assert funnel == {"raw_rows": 12, "dropped_bad_text": 4, "dropped_label_na": 1,
                      "dropped_duplicates": 3, "n_classes": 2, "dropped_rare": 1,
                      "rows_after_clean": 3}
    assert {r["label"]: r["label_id"] for r in p.labels.collect()} == {"Normal": 0, "Stress": 1}
    assert sorted(r["row_id"] for r in p.rows.collect()) == [0, 6, 11]
    assert [r["label"] for r in p.rare.collect()] == ["Stress"]


def test_split_is_exact_complete_and_partition_independent(spark):
    # Made-up labelled rows with repeated texts and a heavy class.
    rows = [(i, f"text {i % 37}", ["a", "b", "c"][min(i % 7, 2)]) for i in range(500)]
    df = spark.createDataFrame(rows, "row_id long, text string, label string")
    one = {r["row_id"]: r["split"] for r in prep.assign_splits(df.coalesce(1)).collect()}
    many = {r["row_id"]: r["split"] for r in prep.assign_splits(df.repartition(7)).collect()}
    assert one == many and len(one) == 500
    # The same assignment with a tiny block size exercises the block levels.
    hashed = df.withColumn("_h", F.md5(F.concat(F.lit("42:"), "text")))
    ranked = prep.rank_within_class(hashed, "label", "_h", "row_id", block_rows=3, prefix_digits=1)
    brute = sorted(rows, key=lambda r: (r[2], __import__("hashlib").md5(f"42:{r[1]}".encode()).hexdigest(), r[0]))
    expected, seen = {}, {}
    for r in brute:
        expected[r[0]] = seen.get(r[2], 0)
        seen[r[2]] = seen.get(r[2], 0) + 1
    assert {r["row_id"]: r["class_rank"] for r in ranked.collect()} == expected
    sizes = {lab: sum(1 for r in rows if r[2] == lab) for lab in "abc"}
    n = 500
    n_test = math.ceil(0.2 * n)
    assert sum(1 for s in one.values() if s == "test") == n_test
    quotas = {r["label"]: r for r in prep.split_quotas(
        spark.createDataFrame(list(sizes.items()), "label string, count long")).collect()}
    for lab, q in quotas.items():
        assert q["n_train"] + q["n_val"] + q["n_test"] == sizes[lab]


def test_split_quotas_recorded_counts(spark):
    sizes = [("Anxiety", 3608), ("Bipolar", 2501), ("Depression", 15085), ("Normal", 15984),
             ("Personality disorder", 894), ("Stress", 2288), ("Suicidal", 10634)]
    expected = {"Anxiety": (2597, 289, 722), "Bipolar": (1801, 200, 500),
                "Depression": (10861, 1207, 3017), "Normal": (11508, 1279, 3197),
                "Personality disorder": (644, 71, 179), "Stress": (1648, 183, 457),
                "Suicidal": (7656, 851, 2127)}
    got = {r["label"]: (r["n_train"], r["n_val"], r["n_test"]) for r in prep.split_quotas(
        spark.createDataFrame(sizes, "label string, count long")).collect()}
    assert got == expected


def test_split_quota_ceil_is_exact(spark):
    # 0.1 * 70 is 7.000000000000001 in floating point; the quota uses exact 7.
    got = prep.split_quotas(spark.createDataFrame([("a", 70), ("b", 20)], "label string, count long"))
    n = {r["label"]: r for r in got.collect()}
    assert sum(r["n_test"] for r in n.values()) == 18
    assert sum(r["n_val"] for r in n.values()) == math.ceil(0.1 * 72 - 1e-9)


CSV_TEXT = ',statement,status\n0,"a ""q"", b\nline2",X\n1,,X\n2,NA,X\n3,"back\\",Y\n4,"",Y\n5,"  ",Y\n6,"null",Y\n'


def _fixed_model(spark):
    vocab = spark.createDataFrame([(0, "calm", 1.5), (1, "panic", 1.2), (2, "calm day", 2.0)],
                                  "term_id int, term string, idf double")
    coefs = spark.createDataFrame([("A", 0, 1.0), ("A", 2, 0.5), ("B", 1, 2.0)],
                                  "label string, term_id int, weight double")
    classes = spark.createDataFrame([("A", 0.1, 0.2), ("B", -0.1, -0.3), ("C", 0.05, 0.0)],
                                    "label string, intercept double, sentiment_coef double")
    settings = spark.createDataFrame([("word", 1, 2, 1, 10, 1.0, 0.1, 0.5, 1.0, None)], mdl.SETTINGS_SCHEMA)
    lexicon = spark.createDataFrame([("calm", 1.5), ("panic", -2.5)], "token string, valence double")
    return mdl.LinearModel(vocab, coefs, classes, settings, lexicon)


REQUESTS = [(1, 0, "Calm day calm"), (1, 1, "PANIC panic now"), (2, 0, None), (2, 0, None),
            (3, 0, "nothing known"), (4, 0, "calm panic")]


def _brute_force(text):
    import re
    vocab = {"calm": (0, 1.5), "panic": (1, 1.2), "calm day": (2, 2.0)}
    weights = {"A": {0: 1.0, 2: 0.5}, "B": {1: 2.0}, "C": {}}
    classes = {"A": (0.1, 0.2), "B": (-0.1, -0.3), "C": (0.05, 0.0)}
    toks = re.findall(r"\w\w+", (text or "").lower())
    terms = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
    tf = {}
    for t in terms:
        if t in vocab:
            tf[t] = tf.get(t, 0) + 1
    raw = {vocab[t][0]: (1 + math.log(c)) * vocab[t][1] for t, c in tf.items()}
    norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
    return raw, norm, weights, classes


def test_predict_matches_brute_force_dot_products(spark):
    model = _fixed_model(spark)
    df = spark.createDataFrame(REQUESTS, "request_id long, item_no int, text string")
    sent = {(r[0], r[1]): r["compound"] for r in
            __import__("postsift.operators.features", fromlist=["x"]).sentiment_score(
                df.dropDuplicates(["request_id", "item_no"]), model.lexicon,
                ["request_id", "item_no"], "text").collect()}
    preds = {(r[0], r[1]): (r["prediction"], r["score"]) for r in mdl.predict(
        df.dropDuplicates(["request_id", "item_no"]), model, ["request_id", "item_no"]).collect()}
    for rid, item, text in set(REQUESTS):
        raw, norm, weights, classes = _brute_force(text)
        z = (sent[(rid, item)] - 0.1) / 0.5
        scores = {lab: round(classes[lab][0] + classes[lab][1] * z
                             + sum(v / norm * weights[lab].get(t, 0.0) for t, v in raw.items()), 6)
                  for lab in "ABC"}
        best = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        assert preds[(rid, item)][0] == best[0]
        assert preds[(rid, item)][1] == pytest.approx(best[1], abs=1e-9)


def test_training_separates_separable_data(spark):
    # Made-up texts whose words identify their class.
    rows = []
    for i in range(60):
        lab = ["alpha", "beta", "gamma"][i % 3]
        rows.append((i, f"{lab}word {lab}term filler{i % 5}", lab))
    df = spark.createDataFrame(rows, "row_id long, text string, label string")
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    trained = mdl.fit_model(df, lexicon, mdl.TrainParams(min_df=2, max_iter=50))
    preds = mdl.predict(df, trained.model, ["row_id"])
    joined = df.join(preds, "row_id")
    assert joined.where(F.col("label") != F.col("prediction")).count() == 0
