"""Cleaning a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
it as Parquet and reads it back as the documents of the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.batches import ROW, unwrap
from postsift.llm.decontamination import remove_contaminated
from postsift.llm.jaccard_join import similarity_components
from postsift.llm.language_id import UNDETERMINED, identify, learn_profiles
from postsift.llm.merge_dropout import encode_documents
from postsift.llm.secrets import mask_secrets
from postsift.session import job_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a recognizable language go."""
    found = identify(docs, learn_profiles(docs))
    return unwrap(found.where(F.col("lang_pred") != UNDETERMINED))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 percent of their five-word shingles, the one with the smallest id stays."""
    groups = similarity_components(docs, size=5, percent=80)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets are masked; every document stays."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every document, encoded with merge dropout."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, model, keep=["doc_id"]).select(f"{ROW}.doc_id", "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", no_benchmark_text),
    ("secrets", no_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
