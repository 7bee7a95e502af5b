"""Bringing new rows into the training corpus: CSV exports and human-reviewed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import clean_text, is_placeholder
from postsift.operators.columns import resolve_columns
from postsift.operators.prepare import assign_splits
from postsift.plans.preprocessing import preprocess_job
from postsift.plans.queries import REQUEST_KEYS, requests, split_rows
from postsift.plans.validation import validate_job
from postsift.session import bounded_broadcast, job_dir, materialize
from postsift.sources.corpus import read_keyless_csv
from postsift.sources.reports import write_report


def prepare_csv(spark: SparkSession, path: str, allowed: DataFrame, out_dir: str,
                schema: str = "statement string, status string") -> DataFrame:
    """Validate, clean and split a folder of CSV files without a row key.

    Rows count in the order of file names and of their place in the file.
    The validation report is written to ``out_dir/validation``, splits and
    label mapping to ``out_dir/data``.  Returns ``text, label, label_id, split``.
    """
    corpus = resolve_columns(read_keyless_csv(spark, path, schema))
    validate_job(corpus, allowed, f"{out_dir}/validation", extra_cols=("row_id",))
    return preprocess_job(corpus, f"{out_dir}/data", input_path=path).rows.select("text", "label", "label_id", "split")


def extend_splits(old: DataFrame, reviewed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add reviewed requests to split rows without moving any old text.

    ``old`` has ``text, label, label_id, split``; ``reviewed`` has
    ``request_id, item_no, text, reviewed_label``, redelivered rows included.
    New texts are cleaned, need a label that ``old`` has, and are split among
    themselves with the quotas of the first split.  Returns the extended rows
    with their ``origin``, and how many reviewed requests each rule left out.
    """
    labels = bounded_broadcast(old.select(F.col("label").alias("_known"), F.col("label_id").alias("_label_id")).distinct())
    items = reviewed.where(F.col("reviewed_label").isNotNull()).dropDuplicates(list(REQUEST_KEYS)).select(
        *REQUEST_KEYS, clean_text("text").alias("text"), F.col("reviewed_label").alias("label"))
    flagged = items.join(labels, F.col("label") == F.col("_known"), "left").withColumn(
        "reason", F.when(is_placeholder("text"), "placeholder text").when(F.col("_known").isNull(), "unknown label"))
    # Repeated texts become one row before they meet the corpus.
    first = F.min_by(F.struct("label", F.col("_label_id").alias("label_id"), "request_id"), F.struct(*REQUEST_KEYS))
    grouped = flagged.groupBy("reason", F.when(F.col("reason").isNull(), F.col("text")).alias("text")).agg(
        F.count("*").alias("n"), first.alias("first"))
    in_corpus = old.select("text", F.lit(True).alias("_old"))
    groups = materialize(grouped.join(in_corpus, "text", "left"))
    new = groups.where("reason is null and _old is null").select("text", "first.*")
    added = assign_splits(new, id_col="request_id").select(
        "text", "label", "label_id", "split", F.lit("review").alias("origin"))
    rows = old.select("text", "label", "label_id", "split", F.lit("post").alias("origin")).unionByName(added)
    known = F.col("_old").isNotNull()
    report = groups.select(F.inline(F.array(
        F.struct(F.coalesce("reason", F.when(known, "text in corpus").otherwise("added")).alias("outcome"),
                 F.when(F.col("reason").isNull() & ~known, 1).otherwise(F.col("n")).alias("requests")),
        F.struct(F.lit("repeated text").alias("outcome"),
                 F.when(F.col("reason").isNull() & ~known, F.col("n") - 1).otherwise(0).alias("requests"))))).groupBy(
        "outcome").agg(F.sum("requests").alias("requests"))
    return rows, report


def extend_splits_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split posts and the reviewed requests that are new to them, written with a report."""
    out = job_dir(spark, "extended_splits")
    rows, report = extend_splits(split_rows(spark, data_dir), requests(spark, data_dir))
    rows.write.partitionBy("split").parquet(f"{out}/rows")
    write_report(report, f"{out}/left_out")
    return spark.read.schema("text string, label string, label_id int, origin string, split string").parquet(
        f"{out}/rows").select("text", "label", "label_id", "split", "origin")
