"""The preprocessing job: clean, deduplicate, number labels, split, write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from postsift.operators import prepare as prep
from postsift.session import materialize
from postsift.sources.fingerprint import fingerprint_files
from postsift.sources.reports import write_reports
from postsift.sources.splits import inspection_sample, write_sample, write_splits

ROWS_SCHEMA = "row_id bigint, text string, label string, label_id int, split string"


@dataclass
class Preprocessed:
    """Written outputs of one preprocessing run, read back from their files."""
    out_dir: str
    rows: DataFrame        # row_id, text, label, label_id, split
    labels: DataFrame      # label, label_id
    funnel: DataFrame
    split_counts: DataFrame
    rare: DataFrame
    presplit: DataFrame


def preprocess_job(corpus: DataFrame, out_dir: str, cleaner: str = "clean_text",
                   test_size: float = 0.2, val_size: float = 0.1, seed: int = 42,
                   input_path: str | None = None, write_inspection: bool = True,
                   split_format: str = "csv", allowed: DataFrame | None = None) -> Preprocessed:
    """Run preprocessing on ``corpus`` (``row_id, text, label``) and write every output.

    Written under ``out_dir``: ``assigned`` (all surviving rows with their
    split, Parquet partitioned by split; the later outputs are read from it,
    which cuts the lineage), ``splits/split=<name>`` as ``(text, label_id)``,
    ``label_mapping`` (both directions, JSON), ``sample`` (JSON Lines), and
    in one job under ``reports``: ``data_version`` (SHA-256 of the input
    files, when ``input_path`` is given), ``funnel``, ``split_counts``,
    ``presplit_label_counts`` and ``rare_classes``.

    With ``allowed`` (column ``label``), rows of any other label count as
    unlabelled: they are dropped, and the funnel says how many.
    """
    spark = corpus.sparkSession
    corpus = corpus.select("row_id", "text", "label")
    if allowed is not None:
        corpus = prep.null_unlisted_labels(corpus, allowed)
    prepared = prep.preprocess(corpus, cleaner=cleaner,
                               test_size=test_size, val_size=val_size, seed=seed)
    labels = materialize(prepared.labels)
    prepared.rows.write.partitionBy("split").parquet(f"{out_dir}/assigned")
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{out_dir}/assigned") \
        .select("row_id", "text", "label", "label_id", "split")
    write_splits(rows, labels, out_dir, fmt=split_format)
    if write_inspection:
        write_sample(inspection_sample(rows, labels, 50, seed), f"{out_dir}/sample")
    counts = prep.split_counts(rows)
    reports = {"funnel": prepared.funnel, "split_counts": counts,
               "presplit_label_counts": prepared.presplit, "rare_classes": prepared.rare}
    if input_path:
        # The reports are written by one task, which must not read all input files itself.
        reports["data_version"] = materialize(fingerprint_files(spark, input_path))
    write_reports(reports, f"{out_dir}/reports")
    prepared.release()
    return Preprocessed(out_dir=out_dir, rows=rows, labels=labels, funnel=prepared.funnel,
                        split_counts=counts, rare=prepared.rare, presplit=prepared.presplit)


def prepared_rows(corpus: DataFrame, cleaner: str = "clean_text", **kwargs) -> DataFrame:
    """The split rows of ``corpus`` without writing the job's files, materialized once."""
    prepared = prep.preprocess(corpus.select("row_id", "text", "label"), cleaner=cleaner, **kwargs)
    rows = materialize(prepared.rows)
    prepared.release()
    return rows

