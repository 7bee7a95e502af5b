"""Reviewing a saved model before it serves: against the serving log, and prediction by prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.operators import features as feats
from postsift.operators import model as mdl
from postsift.operators.evaluate import MIN_ACCURACY, MIN_MACRO_F1
from postsift.plans.queries import REQUEST_KEYS, given_model, request_items, requests

SENTIMENT_FEATURE = "(sentiment)"


def compare_labels(items: DataFrame) -> DataFrame:
    """Candidate labels against served and reviewed ones, one row per model version.

    ``items`` has ``model_version, served_label, reviewed_label, prediction``.
    Accuracies and macro F1 are taken over items with both a served and a
    reviewed label; a version without any fails.
    """
    counts = items.groupBy("model_version", "served_label", "reviewed_label", "prediction").agg(F.count("*").alias("n"))
    reviewed = F.col("served_label").isNotNull() & F.col("reviewed_label").isNotNull()
    served_right = reviewed & (F.col("served_label") == F.col("reviewed_label"))
    right = reviewed & (F.col("prediction") == F.col("reviewed_label"))

    def rows_if(condition):
        return F.when(condition, F.col("n")).otherwise(F.lit(0))

    totals = {"items": F.col("n"), "changed": rows_if(~F.col("served_label").eqNullSafe(F.col("prediction"))),
              "reviewed": rows_if(reviewed), "served_right": rows_if(served_right), "right": rows_if(right),
              "gained": rows_if(right & ~served_right), "lost": rows_if(served_right & ~right)}
    # Every count goes once to its reviewed label, with the totals, and once to its predicted one.
    as_reviewed = F.struct(F.when(reviewed, F.col("reviewed_label")).alias("label"), rows_if(reviewed).alias("occurs"),
                           *[c.alias(name) for name, c in totals.items()])
    as_predicted = F.struct(F.when(reviewed, F.col("prediction")).alias("label"), rows_if(reviewed).alias("occurs"),
                            *[F.lit(0).cast("long").alias(name) for name in totals])
    per_label = counts.select("model_version", F.inline(F.array(as_reviewed, as_predicted))).groupBy(
        "model_version", "label").agg(*[F.sum(name).alias(name) for name in ("occurs", *totals)])
    f1 = F.when(F.col("label").isNotNull(), 2 * F.col("right") / F.col("occurs"))
    out = per_label.groupBy("model_version").agg(
        *[F.sum(name).alias(name) for name in totals], F.avg(f1).alias("candidate_macro_f1"))
    share = {name: F.when(F.col("reviewed") > 0, F.col(name) / F.col("reviewed")) for name in ("served_right", "right")}
    passed = (share["right"] >= MIN_ACCURACY) & (F.col("candidate_macro_f1") >= MIN_MACRO_F1)
    return out.select("model_version", "items", "changed", "reviewed", share["served_right"].alias("served_accuracy"),
                      share["right"].alias("candidate_accuracy"), "gained", "lost", "candidate_macro_f1",
                      F.coalesce(passed, F.lit(False)).alias("passed"))


def explain(items: DataFrame, model: mdl.LinearModel, key_cols, top: int = 5) -> DataFrame:
    """The ``top`` features that add most to the predicted label's score of each item.

    ``items`` has one row per key, with ``text``, hash-partitioned by the key.
    Contributions are rounded to six places; only positive ones are listed,
    ties by feature name.  The sentiment takes part as ``(sentiment)``.
    """
    keys, m = list(key_cols), mdl.prepare_model(model)
    p = m.params
    predicted = mdl.predict(items, m, keys, colocated=True).select(*keys, "prediction")
    weight = F.coalesce(*[F.when(F.col("prediction") == F.lit(label), F.col(f"_w{i}")) for i, label in enumerate(m.labels)])
    terms = feats.tfidf(items, m.vocab, keys, "text", p["analyzer"], p["ngram_min"], p["ngram_max"],
                        lookup_ready=True, colocated=True)
    by_term = terms.join(m.coef, "term_id").join(predicted, keys).join(m.vocab.select("term_id", "term"), "term_id").select(
        *keys, "prediction", F.col("term").alias("feature"), (F.col("value") * weight).alias("added"))
    sentiment = feats.standardize(
        feats.sentiment_score(items, m.lexicon, keys, "text", p["sentiment_weight"], lookup_ready=True, colocated=True),
        "compound", p["sentiment_mean"], p["sentiment_std"])
    coef = F.coalesce(*[F.when(F.col("prediction") == F.lit(label), F.lit(m.classes[label]["sentiment_coef"]))
                        for label in m.labels])
    by_sentiment = sentiment.join(predicted, keys).select(
        *keys, "prediction", F.lit(SENTIMENT_FEATURE).alias("feature"), (F.col("z") * coef).alias("added"))
    ranked = by_term.union(by_sentiment).withColumn("contribution", F.round("added", 6)).where("contribution > 0")
    order = Window.partitionBy(*keys).orderBy(F.desc("contribution"), "feature")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        *keys, "rank", "prediction", "feature", "contribution")


def compare_candidate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model's labels for the serving log against the served and the reviewed ones."""
    log = feats.colocate(requests(spark, data_dir).select(
        *REQUEST_KEYS, "text", "model_version", "served_label", "reviewed_label"), REQUEST_KEYS)
    items = log.dropDuplicates(list(REQUEST_KEYS))
    predicted = mdl.predict(items, given_model(spark, data_dir), REQUEST_KEYS, colocated=True)
    return compare_labels(items.join(predicted, list(REQUEST_KEYS)))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest reasons for the label of each scoring request."""
    return explain(request_items(spark, data_dir), given_model(spark, data_dir), REQUEST_KEYS)
