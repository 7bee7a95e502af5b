"""Linear text classifier: training, the model tables, and scoring.

A model is a handful of small tables, the same shape whether it was
trained here or given:

* ``vocab``: ``term_id, term, idf``;
* ``coefs``: ``label, term_id, weight`` (sparse; a missing pair is 0);
* ``classes``: ``label, intercept, sentiment_coef``;
* ``settings``: one row of ``analyzer, ngram_min, ngram_max, min_df,
  max_features, sentiment_weight, sentiment_mean, sentiment_std, c_value,
  trained_at``;
* ``lexicon``: ``token, valence`` (plus any extra columns).

Scoring is therefore a join: long-form TF-IDF rows meet a broadcast,
per-term table of class weights, one aggregate per document sums the
dot products, and the label with the largest rounded score wins (ties to
the smallest label).  Training fits a linear SVM per class (squared hinge
loss, L2 penalty, balanced class weights), all of them in the same passes over
the training rows; see :mod:`postsift.operators.svm`.
"""

from __future__ import annotations

import datetime as _dt
import warnings
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions.text import clean_text
from postsift.operators import features as feats
from postsift.operators.svm import fit_one_vs_rest
from postsift.session import bounded_broadcast, materialize

SETTINGS_SCHEMA = ("analyzer string, ngram_min int, ngram_max int, min_df int, max_features int, "
                   "sentiment_weight double, sentiment_mean double, sentiment_std double, "
                   "c_value double, trained_at timestamp_ntz")


@dataclass
class LinearModel:
    """The tables of a fitted linear text classifier."""
    vocab: DataFrame
    coefs: DataFrame
    classes: DataFrame
    settings: DataFrame
    lexicon: DataFrame

    def params(self) -> dict:
        """The one settings row as a dict (model-sized, read on the driver)."""
        return self.settings.first().asDict()

    def labels(self) -> list[str]:
        """Class labels in ascending order (one per class, read on the driver)."""
        return [r["label"] for r in self.classes.select("label").orderBy("label").collect()]


def _coef_table(model: LinearModel, labels: list[str]) -> DataFrame:
    """One row per term with the class weights as columns ``_w0 .. _w{k-1}``.

    Conditional aggregates rather than a pivot: labels that differ only in
    case are distinct classes, but would collide as column names.  Copies of
    a ``(label, term_id)`` row are equal, so ``max`` picks the weight.
    """
    return model.coefs.groupBy(F.col("term_id").cast("int").alias("term_id")).agg(
        *[F.coalesce(F.max(F.when(F.col("label") == F.lit(lab), F.col("weight"))), F.lit(0.0))
          .alias(f"_w{i}") for i, lab in enumerate(labels)])


@dataclass
class ScoringModel:
    """A model made ready for repeated scoring: settings read once, tables cached.

    The vocabulary, per-term class weights and lexicon are checked against
    the broadcast bound once here, not on every batch.
    """
    params: dict
    labels: list
    classes: dict
    vocab: DataFrame
    coef: DataFrame
    lexicon: DataFrame


def prepare_model(model: LinearModel) -> ScoringModel:
    """Read the settings and classes once and cache the broadcastable tables."""
    if isinstance(model, ScoringModel):
        return model
    labels = model.labels()
    return ScoringModel(
        params=model.params(), labels=labels,
        classes={r["label"]: r.asDict() for r in model.classes.collect()},
        vocab=bounded_broadcast(model.vocab.select("term", "term_id", "idf")),
        coef=bounded_broadcast(_coef_table(model, labels)),
        lexicon=bounded_broadcast(model.lexicon.select("token", "valence")))


def predict(items: DataFrame, model, key_cols, text_col: str = "text",
            clean: bool = False, colocated: bool = False) -> DataFrame:
    """Predicted label and its score for each distinct document key.

    ``items`` must hold one row per key.  Returns ``keys..., prediction,
    score``; documents without known terms are scored from the intercept
    and the sentiment feature alone.  Unless ``colocated`` (already
    hash-partitioned by the key), the items are partitioned by key once so
    that TF-IDF, sentiment and their join add no further shuffle.
    """
    keys = list(key_cols)
    m = prepare_model(model)
    p = m.params
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = items.select(*keys, (clean_text(text) if clean else text).alias("_text"))
    if not colocated:
        docs = feats.colocate(docs, keys)

    terms = feats.tfidf(docs, m.vocab, keys, "_text", p["analyzer"], p["ngram_min"],
                        p["ngram_max"], lookup_ready=True, colocated=True)
    dots = terms.join(m.coef, "term_id").groupBy(*keys).agg(
        *[F.sum(F.col("value") * F.col(f"_w{i}")).alias(f"_d{i}") for i in range(len(m.labels))])
    sent = feats.sentiment_score(docs, m.lexicon, keys, "_text", p["sentiment_weight"],
                                 lookup_ready=True, colocated=True)
    std = p["sentiment_std"] if p["sentiment_std"] else 1.0
    z = (F.col("compound") - F.lit(p["sentiment_mean"])) / F.lit(std)
    scored = sent.join(dots, keys, "left")
    scores = [
        F.round(F.lit(m.classes[lab]["intercept"]) + F.lit(m.classes[lab]["sentiment_coef"]) * z
                + F.coalesce(F.col(f"_d{i}"), F.lit(0.0)), 6)
        for i, lab in enumerate(m.labels)]
    # Largest score first; among equal scores the smallest label.
    best = F.sort_array(F.array(*[F.struct((-s).alias("neg"), F.lit(lab).alias("label"))
                                  for s, lab in zip(scores, m.labels)]))[0]
    return scored.select(*keys, best["label"].alias("prediction"), (-best["neg"]).alias("score"))


def score(df: DataFrame, model, key_cols, text_col: str = "text",
          clean: bool = False) -> DataFrame:
    """Score every input row, repeated rows included: ``keys..., text, prediction``.

    Rows sharing a key must be copies.  The input is hash-partitioned by the
    key once; deduplication, term counting, the per-document aggregates and
    the join back to every input row all reuse that partitioning.
    """
    keys = list(key_cols)
    base = feats.colocate(df.select(*keys, F.col(text_col).alias("text")), keys)
    items = base.dropDuplicates(keys)
    preds = predict(items, model, keys, "text", clean, colocated=True)
    return base.join(preds.select(*keys, "prediction"), keys).select(*keys, "text", "prediction")


# --------------------------------------------------------------------------
# Training


@dataclass
class TrainParams:
    """Hyperparameters of one training run.

    A fit runs until its gradient has fallen to ``tol`` of the first one; one
    that is not there after ``max_iter`` evaluations is reported.
    """
    c_value: float = 1.0
    analyzer: str = "word"
    ngram_min: int = 1
    ngram_max: int = 2
    min_df: int = 2
    max_features: int | None = 60000
    sentiment_weight: float = 1.0
    max_iter: int = 1000
    tol: float = 5e-3


def train_svm(rows: DataFrame, width: int, weights: dict, c_value: float, params: TrainParams) -> dict:
    """One-vs-rest, class-weighted linear SVMs: ``{label: (coefficients, intercept, steps, converged)}``.

    ``rows`` has ``label, indices, values``; ``weights`` maps each label to its
    balanced weight.  With three or more classes each binary problem weights
    only its positive rows; with two classes one problem is fitted with both
    weights and the second class mirrors the first.
    """
    labels = sorted(weights)
    if len(labels) == 1:
        return {labels[0]: (np.zeros(width), 1.0, 0, True)}
    number = F.map_from_arrays(F.array(*map(F.lit, labels)), F.array(*[F.lit(k) for k in range(len(labels))]))
    if len(labels) == 2:
        neg, pos = labels
        # Class 0 is the larger label here, and the only problem.
        coded = rows.withColumn("label", F.when(F.col("label") == pos, 0).otherwise(1))
        [(w, b, steps, done)] = fit_one_vs_rest(coded, width, [weights[pos]], [weights[neg]], c_value, params.tol, params.max_iter)
        return {pos: (w, b, steps, done), neg: (-w, -b, steps, done)}
    fitted = fit_one_vs_rest(rows.withColumn("label", number[F.col("label")]), width, [weights[x] for x in labels],
                             [1.0] * len(labels), c_value, params.tol, params.max_iter)
    return dict(zip(labels, fitted))


@dataclass
class Trained:
    """A fitted model and the training-side tables that describe it."""
    model: LinearModel
    vocabulary: DataFrame      # term, term_id, doc_freq, term_freq, idf
    weights: DataFrame         # label, count, weight
    svm: DataFrame             # label, feature_id (-1 intercept), weight
    fits: DataFrame            # label, iterations, converged


def training_inputs(train: DataFrame, lexicon: DataFrame, key: str = "row_id") -> dict:
    """The part of training that does not depend on any parameter: documents with their sentiment.

    Runs that differ only in parameters (a sweep) can share it.  Terms are not
    kept: there are far more of them than text, and counting them again is cheap.
    """
    docs = feats.colocate(train.select(key, "text", "label"), [key])
    compound = feats.sentiment_score(docs, lexicon, [key], "text", 1.0, colocated=True).dropDuplicates([key])
    docs = materialize(docs.join(compound, key))
    return {"docs": docs, "n_docs": docs.count(), "key": key}


def _coefficient_rows(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    used = np.flatnonzero(weights)
    return materialize(spark.createDataFrame(pa.table({"feature_id": used.astype(np.int32), "weight": weights[used]})))


def fit_model(train: DataFrame, lexicon: DataFrame, params: TrainParams = TrainParams(),
              key: str = "row_id", inputs: dict | None = None) -> Trained:
    """Fit vocabulary, IDF, the sentiment scaler and the SVMs on ``train``.

    ``train`` has ``key, text, label``: every row is a training document.
    ``inputs`` from :func:`training_inputs` skips the shared work.
    """
    spark = train.sparkSession
    shape = (params.analyzer, params.ngram_min, params.ngram_max)
    if inputs is None or inputs["key"] != key:
        inputs = training_inputs(train, lexicon, key)
    docs, n_docs = inputs["docs"], inputs["n_docs"]
    counts = feats.doc_terms(docs, [key], "text", *shape, colocated=True)
    vocab = materialize(feats.fit_idf(
        feats.fit_vocabulary(counts, params.min_df, params.max_features), n_docs))
    vocab_size = vocab.count()

    sent = docs.withColumn("compound", F.col("compound") * F.lit(params.sentiment_weight))
    stats = sent.agg(F.avg("compound").alias("m"), F.stddev_pop("compound").alias("s")).first()
    mean, std = float(stats["m"] or 0.0), float(stats["s"] or 0.0)
    z = feats.standardize(sent, "compound", mean, std).select("label", "text", "z")
    # The sentiment is the feature after the last term.
    vectors = feats.tfidf_arrays(z, vocab, "text", *shape).select(
        "label", F.array_append("indices", F.lit(vocab_size)).alias("indices"), F.array_append("values", F.col("z")).alias("values"))

    weights_df = feats.class_weights(docs.select("label"))
    weights = {r["label"]: float(r["weight"]) for r in weights_df.collect()}
    fitted = train_svm(vectors, vocab_size + 1, weights, params.c_value, params)

    labels = sorted(fitted)
    # Coefficients are model-sized, and leave the Spark driver one class at a time; the last one belongs to the sentiment.
    long_coef = reduce(DataFrame.unionByName, [_coefficient_rows(spark, fitted[lab][0]).select(
        F.lit(lab).alias("label"), "feature_id", "weight") for lab in labels])
    coefs = long_coef.where(F.col("feature_id") < vocab_size).select("label", F.col("feature_id").alias("term_id"), "weight")
    classes = spark.createDataFrame([(lab, fitted[lab][1], float(fitted[lab][0][vocab_size])) for lab in labels],
                                    "label string, intercept double, sentiment_coef double")
    settings = spark.createDataFrame(
        [(params.analyzer, params.ngram_min, params.ngram_max, params.min_df,
          params.max_features if params.max_features is not None else -1,
          float(params.sentiment_weight), mean, std, float(params.c_value),
          _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))], SETTINGS_SCHEMA)
    svm = classes.select("label", F.lit(-1).alias("feature_id"), F.col("intercept").alias("weight")).unionByName(long_coef)
    model = LinearModel(vocab=vocab.select("term_id", "term", "idf"),
                        coefs=coefs, classes=classes,
                        settings=settings, lexicon=lexicon)
    fits = [(lab, steps, done) for lab, (_, _, steps, done) in sorted(fitted.items())]
    stopped = [lab for lab, _, converged in fits if not converged]
    if stopped:
        warnings.warn(f"stopped after {params.max_iter} iterations without converging: {stopped}", stacklevel=2)
    return Trained(model=model, vocabulary=vocab, weights=weights_df, svm=svm,
                   fits=spark.createDataFrame(fits, "label string, iterations int, converged boolean"))
