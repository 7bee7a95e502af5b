"""Reports that watch a serving log and the labels of its training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import clean_text
from postsift.operators.prepare import drop_placeholder_text, drop_unlabelled
from postsift.plans.queries import REQUEST_KEYS, corpus, requests, split_rows

LATE_SECONDS = 3600


def drift(served: DataFrame, training: DataFrame) -> DataFrame:
    """Served label shares per model version and week against the training shares.

    ``served`` has one row per item: ``model_version, received_at,
    served_label``; ``training`` has ``label``.  Every label that was trained
    or served in a week gets a row for it.
    """
    trained = training.groupBy("label").agg(F.count("*").alias("_rows"))
    total = trained.agg(F.sum("_rows").alias("_all"))
    trained = trained.withColumn("_one", F.lit(1)).join(total.withColumn("_one", F.lit(1)), "_one").select(
        "label", (F.col("_rows") / F.col("_all")).alias("training_share"))
    counts = served.where(F.col("served_label").isNotNull()).groupBy(
        "model_version", F.to_date(F.date_trunc("week", "received_at")).alias("week"),
        F.col("served_label").alias("label")).agg(F.count("*").alias("served"))
    weeks = counts.groupBy("model_version", "week").agg(F.sum("served").alias("_served"))
    # The trained labels are one small array, added to every version and week.
    labels = trained.agg(F.collect_list("label").alias("_labels")).withColumn("_one", F.lit(1))
    expected = weeks.withColumn("_one", F.lit(1)).join(labels, "_one").select(
        "model_version", "week", F.explode("_labels").alias("label"))
    keys = ["model_version", "week", "label"]
    rows = expected.union(counts.select(*keys)).distinct().join(counts, keys, "left").join(
        weeks, ["model_version", "week"]).join(trained, "label", "left")
    served_count, share = F.coalesce("served", F.lit(0)), F.coalesce("training_share", F.lit(0.0))
    served_share = served_count / F.col("_served")
    return rows.select(*keys, served_count.cast("long").alias("served"), served_share.alias("served_share"),
                       share.alias("training_share"), (served_share - share).alias("share_change"))


def latency(log: DataFrame) -> DataFrame:
    """Exact latency quantiles per client and model version; ``log`` has one row per item."""
    seconds = (F.unix_micros(F.col("received_at").cast("timestamp"))
               - F.unix_micros(F.col("sent_at").cast("timestamp"))) / 1e6
    quantiles = F.percentile("_s", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    return log.withColumn("_s", seconds).groupBy("client_id", "model_version").agg(
        F.count("*").alias("items"), quantiles.alias("_q"), F.max("_s").alias("max_seconds"),
        F.count_if(F.col("_s") > LATE_SECONDS).alias("late")).select(
        "client_id", "model_version", "items", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"),
        F.col("_q")[2].alias("p99_seconds"), "max_seconds", "late")


def conflicts(posts: DataFrame) -> DataFrame:
    """Cleaned texts with two or more labels; ``posts`` has ``row_id, text, label``."""
    cleaned = drop_unlabelled(drop_placeholder_text(posts.select("row_id", clean_text("text").alias("text"), "label")))
    per_label = cleaned.groupBy("text", "label").agg(F.count("*").alias("n"), F.min("row_id").alias("first"))
    most = F.min(F.struct((-F.col("n")).alias("n"), "label"))
    return per_label.groupBy("text").agg(
        F.sum("n").alias("rows"), F.count("*").alias("labels"), F.min_by("label", "first").alias("kept_label"),
        most.alias("_most")).where("labels > 1").select(
        "text", "rows", "labels", "kept_label", F.col("_most.label").alias("majority_label"),
        (-F.col("_most.n")).alias("majority_rows"))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the serving log against the labels the corpus trains on."""
    log = requests(spark, data_dir).dropDuplicates(list(REQUEST_KEYS))
    return drift(log, split_rows(spark, data_dir).where("split <> 'test'"))


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery latency of the serving log, redelivered rows counted once."""
    return latency(requests(spark, data_dir).dropDuplicates(list(REQUEST_KEYS)))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with the same cleaned text and different labels."""
    return conflicts(corpus(spark, data_dir))
