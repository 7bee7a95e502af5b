"""Serving-log reports with hand-computed values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from postsift.operators.features import sentiment_score
from postsift.plans.monitoring import conflicts, drift, latency


def test_drift_lists_trained_and_served_labels(spark):
    monday = datetime(2025, 3, 3, 1)
    served = spark.createDataFrame(
        [("v", monday, "A"), ("v", datetime(2025, 3, 9, 23), "X"), ("v", monday, None)],
        "model_version string, received_at timestamp_ntz, served_label string")
    training = spark.createDataFrame([("A",), ("A",), ("A",), ("B",)], "label string")
    rows = {r.label: tuple(r)[1:] for r in drift(served, training).collect()}
    assert {(r[0]) for r in rows.values()} == {date(2025, 3, 3)}
    assert rows["A"][2:] == (1, 0.5, 0.75, -0.25)
    assert rows["B"][2:] == (0, 0.0, 0.25, -0.25) and rows["X"][2:] == (1, 0.5, 0.0, 0.5)


def test_latency_quantiles_interpolate(spark):
    sent = datetime(2025, 1, 1)
    log = spark.createDataFrame([(1, "v", sent, datetime(2025, 1, 1, 0, 0, s)) for s in (1, 2)]
                                + [(1, "v", sent, datetime(2025, 1, 1, 2))],
                                "client_id int, model_version string, sent_at timestamp_ntz, received_at timestamp_ntz")
    row = latency(log).first()
    assert (row["items"], row.p50_seconds, row.max_seconds, row.late) == (3, 2.0, 7200.0, 1)
    assert row.p95_seconds == pytest.approx(2 + 0.9 * 7198)


def test_conflicts_name_kept_and_majority_label(spark):
    posts = spark.createDataFrame([(3, "Same  text", "B"), (1, "same text", "C"), (2, "same text", "B"), (4, "other", "A"),
                                   (5, None, "A"), (6, "other", None)], "row_id long, text string, label string")
    assert [tuple(r) for r in conflicts(posts).collect()] == [("same text", 3, 2, "C", "B", 2)]


def test_words_of_valence_zero_stay_neutral_and_modifiers_act_in_turn(spark):
    lexicon = spark.createDataFrame([("flat", 0.0), ("good", 2.0)], "token string, valence double")
    rows = spark.createDataFrame([(1, "very FLAT day"), (2, "very not good")], "k int, text string")
    found = {r["k"]: r["sentiment"] if "sentiment" in r else r[-1] for r in sentiment_score(rows, lexicon, ["k"]).collect()}
    value = -0.74 * 2.0 - 0.293 * 0.95
    assert found[1] == 0 and found[2] == pytest.approx(value / (value ** 2 + 15) ** 0.5, abs=1e-4)
