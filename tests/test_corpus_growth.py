"""New rows for the corpus and reviews of a model, on small invented rows."""

from __future__ import annotations

import pyarrow as pa
import pytest

from postsift.operators.features import colocate
from postsift.operators.model import LinearModel, predict
from postsift.plans.corpus_growth import extend_splits, prepare_csv
from postsift.plans.model_review import compare_labels, explain
from postsift.plans.preprocessing import prepared_rows
from postsift.session import job_dir


def test_csv_folder_gives_the_same_splits_however_it_is_cut(spark, tmp_path):
    texts = [f'word{i % 40} said "so{i % 7}"\nand left\\' if i % 11 else "NA" for i in range(90)]
    labels = [["A", "B", "null"][i % 3 if i % 5 else 0] for i in range(90)]
    lines = ['"' + t.replace('"', '""') + f'",{label}\n' for t, label in zip(texts, labels)]
    allowed = spark.createDataFrame([("A",), ("B",)], "label string")
    found = []
    for name, cuts in (("few", [0, 90]), ("many", [0, 7, 31, 32, 90])):
        (tmp_path / name).mkdir()
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            (tmp_path / name / f"part-{k}.csv").write_text("statement,status\n" + "".join(lines[a:b]))
        rows = prepare_csv(spark, str(tmp_path / name), allowed, job_dir(spark, "csv_test"))
        found.append(sorted(map(tuple, rows.collect())))
    corpus = spark.createDataFrame([(i, None if t == "NA" else t, None if label == "null" else label)
                                    for i, (t, label) in enumerate(zip(texts, labels))],
                                   "row_id long, text string, label string")
    direct = prepared_rows(corpus).select("text", "label", "label_id", "split")
    assert found[0] == found[1] == sorted(map(tuple, direct.collect())) and found[0]


def test_reviews_extend_the_splits_without_moving_old_texts(spark):
    old = spark.createDataFrame([("old text", "A", 0, "test"), ("more text", "B", 1, "train")],
                                "text string, label string, label_id int, split string")
    reviews = [(1, 0, "Old  TEXT", "B"), (2, 0, "fresh one", "Unsure"), (3, 0, " ", "A"), (4, 0, "fresh two", None),
               (6, 1, "Fresh three", "B"), (6, 0, "fresh three", "A"), (6, 0, "fresh three", "A")]
    reviews += [(10 + i, 0, f"new number {i}", "B") for i in range(9)]
    rows, report = extend_splits(old, spark.createDataFrame(
        reviews, "request_id long, item_no int, text string, reviewed_label string"))
    rows = {r.text: r for r in rows.collect()}
    assert tuple(rows["old text"]) == ("old text", "A", 0, "test", "post") and len(rows) == 12
    assert (rows["fresh three"].label, rows["fresh three"].label_id, rows["fresh three"].origin) == ("A", 0, "review")
    splits = [r.split for r in rows.values() if r.origin == "review"]
    assert (splits.count("test"), splits.count("val"), splits.count("train")) == (2, 1, 7)
    assert {r.outcome: r.requests for r in report.collect()} == {
        "added": 10, "repeated text": 1, "text in corpus": 1, "unknown label": 1, "placeholder text": 1}


def test_candidate_labels_are_compared_with_served_and_reviewed_ones(spark):
    items = spark.createDataFrame(
        [("v", "A", "A", "B"), ("v", "B", "A", "A"), ("v", "B", "B", "B"), ("v", None, "A", "A"), ("v", "A", None, "A"),
         ("w", "A", None, "A"), (None, "A", "A", "A")],
        "model_version string, served_label string, reviewed_label string, prediction string")
    rows = {r.model_version: tuple(r)[1:] for r in compare_labels(items).collect()}
    third = pytest.approx(2 / 3)
    assert rows["v"] == (5, 3, 3, third, third, 1, 1, third, False)
    assert rows["w"] == (1, 0, 0, None, None, 0, 0, None, False)
    assert rows[None] == (1, 0, 1, 1.0, 1.0, 0, 0, 1.0, True)


def test_explanations_list_what_adds_to_the_predicted_label(spark):
    model = LinearModel(
        vocab=spark.createDataFrame([(0, "bad", 1.0), (1, "fine", 1.0), (2, "good", 1.0)], "term_id int, term string, idf double"),
        coefs=spark.createDataFrame([("A", 1, 2.0), ("A", 2, 2.0), ("A", 0, -1.0), ("B", 0, 1.0)],
                                    "label string, term_id int, weight double"),
        classes=spark.createDataFrame([("A", 0.0, 1.0), ("B", 0.1, 0.0)],
                                      "label string, intercept double, sentiment_coef double"),
        settings=spark.createDataFrame([("word", 1, 2, 1, 10, 1.0, 0.0, 1.0)],
                                       "analyzer string, ngram_min int, ngram_max int, min_df int, max_features int, "
                                       "sentiment_weight double, sentiment_mean double, sentiment_std double"),
        lexicon=spark.createDataFrame([("good", 2.0)], "token string, valence double"))
    items = colocate(spark.createDataFrame([(1, "good fine bad"), (2, "bad"), (3, "")], "k int, text string"), ["k"])
    found = [tuple(r) for r in explain(items, model, ["k"]).orderBy("k", "rank").collect()]
    term, sentiment = round(2 / 3 ** 0.5, 6), 0.4588
    assert found == [(1, 1, "A", "fine", term), (1, 2, "A", "good", term), (1, 3, "A", "(sentiment)", sentiment),
                     (2, 1, "B", "bad", 1.0)]
    assert {r["k"]: r.prediction for r in predict(items, model, ["k"]).collect()} == {1: "A", 2: "B", 3: "B"}
