"""Named queries over a folder of tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet table per name (``posts``, ``score_requests``, ``label_catalog``,
``sentiment_lexicon`` and the ``model_*`` tables of a fitted model), and
returns a DataFrame.  Jobs that write files put them in a fresh folder
under the session's shared output root (see :mod:`postsift.session`).

The tables:

* ``posts``: the raw labelled corpus (``row_id, statement, status, ...``);
  ``statement`` is bound as the text and ``status`` as the label;
* ``score_requests``: texts sent for scoring, keyed by
  ``(request_id, item_no)``, with the served and the reviewed label;
* ``label_catalog``: the allowed labels;
* ``sentiment_lexicon``: token valences;
* ``model_vocab``, ``model_coefs``, ``model_classes``, ``model_settings``:
  a fitted linear model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import text as tx
from postsift.operators import features as feats
from postsift.operators import model as mdl
from postsift.operators import prepare as prep
from postsift.operators import validate as val
from postsift.operators.columns import resolve_columns, select_text
from postsift.plans.preprocessing import preprocess_job, prepared_rows
from postsift.session import job_dir, materialize

REQUEST_KEYS = ("request_id", "item_no")
POSTS_COLUMNS = ("row_id", "statement", "status", "source", "author_id", "posted_at")


# --------------------------------------------------------------------------
# Tables


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "posts")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts bound to ``text`` and ``label``; other columns kept."""
    return resolve_columns(posts(spark, data_dir))


def allowed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "label_catalog").select("label")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sentiment_lexicon")


def given_model(spark: SparkSession, data_dir: str) -> mdl.LinearModel:
    return mdl.LinearModel(
        vocab=table(spark, data_dir, "model_vocab"),
        coefs=table(spark, data_dir, "model_coefs"),
        classes=table(spark, data_dir, "model_classes"),
        settings=table(spark, data_dir, "model_settings"),
        lexicon=lexicon(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "score_requests")


def request_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct request items (rows with the same key are copies), text null as ''.

    Hash-partitioned by the key, so per-item steps that follow add no shuffle.
    """
    items = feats.colocate(requests(spark, data_dir).select(*REQUEST_KEYS, "text"), REQUEST_KEYS)
    return (items.dropDuplicates(list(REQUEST_KEYS))
            .withColumn("text", F.coalesce(F.col("text"), F.lit(""))))


def split_rows(spark: SparkSession, data_dir: str, cleaner: str = "clean_text") -> DataFrame:
    """Posts after preprocessing: ``row_id, text, label, label_id, split`` (materialized)."""
    return prepared_rows(corpus(spark, data_dir), cleaner=cleaner)


# --------------------------------------------------------------------------
# Validation


def corpus_profile(spark, data_dir):
    """Row and column counts, missing texts and labels, blank texts, distinct labels."""
    return val.profile(corpus(spark, data_dir), num_cols=len(POSTS_COLUMNS))


def length_stats(spark, data_dir):
    """Token-count statistics of the raw texts."""
    return val.length_stats(corpus(spark, data_dir))


def length_histogram(spark, data_dir):
    """Forty equal-width token-count bins from the shortest to the longest text."""
    return val.length_histogram(corpus(spark, data_dir), 40)


def label_counts(spark, data_dir):
    """Rows per label, largest first."""
    return val.label_counts(corpus(spark, data_dir))


def class_balance(spark, data_dir):
    """Share of labelled rows in the largest class."""
    return val.class_balance(corpus(spark, data_dir))


def duplicate_counts(spark, data_dir):
    """Rows with a repeated text and rows with a repeated (text, label) pair."""
    return val.duplicate_counts(corpus(spark, data_dir))


def length_violations(spark, data_dir):
    """Rows under 2 and over 200 tokens."""
    return val.length_violations(corpus(spark, data_dir))


def anomaly_codes(spark, data_dir):
    """The anomaly codes the corpus triggers, with their fixed positions."""
    summary = val.summary(corpus(spark, data_dir), allowed_labels(spark, data_dir),
                          num_cols=len(POSTS_COLUMNS))
    return val.anomaly_codes(summary)


def schema_contract(spark, data_dir):
    """Column types as read, with the validation rules."""
    return val.schema_contract(corpus(spark, data_dir), allowed_labels(spark, data_dir))


def unknown_labels(spark, data_dir):
    """Corpus labels outside the allowed set."""
    return val.unknown_labels(corpus(spark, data_dir), allowed_labels(spark, data_dir))


def flag_bad_rows(spark, data_dir):
    """Per row: does it break a validation rule."""
    return val.flag_bad_rows(corpus(spark, data_dir).select("row_id", "text", "label")) \
        .select("row_id", "is_bad")


def mark_duplicates(spark, data_dir):
    """Per row: is its text, and its (text, label) pair, repeated."""
    return val.mark_duplicates(corpus(spark, data_dir).select("row_id", "text", "label")) \
        .select("row_id", "dup_text", "dup_pair")


def token_count(spark, data_dir):
    """White-space token count of each raw text."""
    return posts(spark, data_dir).select("row_id", tx.token_count("statement").alias("n_tokens"))


def resolve_columns_query(spark, data_dir):
    """The posts with text and label bound by name."""
    return corpus(spark, data_dir)


# --------------------------------------------------------------------------
# Cleaning and preprocessing


def clean_text(spark, data_dir):
    """The training cleaner over every post."""
    return posts(spark, data_dir).select("row_id", tx.clean_text("statement").alias("clean"))


def normalize_whitespace(spark, data_dir):
    """The fallback cleaner over every post."""
    return posts(spark, data_dir).select("row_id",
                                         tx.normalize_whitespace("statement").alias("clean"))


def drop_placeholder_text(spark, data_dir):
    """Posts whose text is not empty or a placeholder word."""
    return prep.drop_placeholder_text(posts(spark, data_dir), "statement")


def drop_unlabelled(spark, data_dir):
    """Posts that carry a label."""
    return prep.drop_unlabelled(posts(spark, data_dir), "status")


def dedup_first(spark, data_dir):
    """The earliest post of each cleaned text."""
    cleaned = posts(spark, data_dir).select("row_id", tx.clean_text("statement").alias("text"),
                                            F.col("status").alias("label"))
    return prep.dedup_first(cleaned, key="text", order_col="row_id").select("row_id", "text", "label")


def label_dictionary(spark, data_dir):
    """Distinct labels numbered from 0 in code-point order."""
    return prep.label_dictionary(posts(spark, data_dir), "status")


def catalog_dictionary(spark, data_dir):
    """The allowed labels numbered from 0 in code-point order."""
    return prep.label_dictionary(allowed_labels(spark, data_dir), "label")


def encode_labels(spark, data_dir):
    """Label ids from the catalog dictionary for every post."""
    rows = posts(spark, data_dir).select("row_id", F.col("status").alias("label"))
    return prep.encode_labels(rows, catalog_dictionary(spark, data_dir)) \
        .select("row_id", "label", F.col("label_id").cast("int"))


def drop_rare_classes(spark, data_dir):
    """Labelled posts of classes with at least two rows."""
    rows = posts(spark, data_dir).select("row_id", F.col("status").alias("label"))
    return prep.drop_rare_classes(rows).select("row_id", "label")


def rare_class_report(spark, data_dir):
    """Classes with fewer than two rows."""
    rows = posts(spark, data_dir).select(F.col("status").alias("label"))
    return prep.rare_class_report(rows).select("label", F.col("count").cast("long"))


def stratified_split(spark, data_dir):
    """Exact-quota split of the raw labelled posts."""
    rows = posts(spark, data_dir).select("row_id", F.col("statement").alias("text"),
                                         F.col("status").alias("label"))
    return prep.stratified_split(rows)


def cleaning_funnel(spark, data_dir):
    """Rows removed by each preprocessing step and rows left."""
    return prep.preprocess(corpus(spark, data_dir).select("row_id", "text", "label")).funnel


def presplit_label_counts(spark, data_dir):
    """Per-label rows after deduplication, before the rare-class drop."""
    return prep.preprocess(corpus(spark, data_dir).select("row_id", "text", "label")).presplit


def split_counts(spark, data_dir):
    """Rows per label id in each split, plus split totals."""
    return prep.split_counts(split_rows(spark, data_dir))


def training_set(spark, data_dir):
    """Train and val rows: the classifier's fitting table."""
    return prep.training_set(split_rows(spark, data_dir)).select("text", "label_id", "label", "split")


def class_weights(spark, data_dir):
    """Balanced class weights of the training rows."""
    train = prep.training_set(split_rows(spark, data_dir))
    return feats.class_weights(train.select("label", "label_id")).select(
        "label", F.col("label_id").cast("int"), F.col("count").cast("long"), "weight")


def preprocess_corpus(spark, data_dir):
    """The preprocessing job with the training cleaner; every output written."""
    job = preprocess_job(corpus(spark, data_dir), job_dir(spark, "preprocess_corpus"),
                         input_path=f"{data_dir}/posts.parquet")
    return job.rows


def preprocess_whitespace_only(spark, data_dir):
    """The preprocessing job with the white-space-only cleaner."""
    job = preprocess_job(corpus(spark, data_dir), job_dir(spark, "preprocess_whitespace_only"),
                         cleaner="normalize_whitespace", input_path=f"{data_dir}/posts.parquet")
    return job.rows


# --------------------------------------------------------------------------
# Terms and features


def word_ngrams(spark, data_dir):
    """Word unigrams and bigrams per post with counts."""
    counts = feats.doc_terms(posts(spark, data_dir), ["row_id"], "statement", "word", 1, 2)
    return counts.select("row_id", "term", F.when(F.contains("term", F.lit(" ")), 2).otherwise(1).alias("n"),
                         F.col("tf").cast("long").alias("count"))


def _char_counts(spark, data_dir, analyzer):
    counts = feats.doc_terms(posts(spark, data_dir), ["row_id"], "statement", analyzer, 1, 2)
    return counts.select("row_id", "term", F.char_length("term").cast("int").alias("n"),
                         F.col("tf").cast("long").alias("count"))


def char_ngrams(spark, data_dir):
    """Character unigrams and bigrams over each whole post."""
    return _char_counts(spark, data_dir, "char")


def char_wb_ngrams(spark, data_dir):
    """Character unigrams and bigrams inside space-padded words."""
    return _char_counts(spark, data_dir, "char_wb")


def _train_docs(spark, data_dir):
    train = prep.training_set(split_rows(spark, data_dir))
    return materialize(train.select("row_id", "text", "label", "label_id"))


def fit_vocabulary(spark, data_dir):
    """Vocabulary of word 1-2-grams fitted on train plus val."""
    docs = _train_docs(spark, data_dir)
    counts = feats.doc_terms(docs, ["row_id"], "text", "word", 1, 2)
    return feats.fit_vocabulary(counts, 2, 60000)


def fit_idf(spark, data_dir):
    """Smoothed IDF of the fitted vocabulary."""
    docs = _train_docs(spark, data_dir)
    counts = feats.doc_terms(docs, ["row_id"], "text", "word", 1, 2)
    vocab = feats.fit_idf(feats.fit_vocabulary(counts, 2, 60000), docs.count())
    return vocab.select("term", "term_id", "doc_freq", "idf")


def _settings(spark, data_dir) -> dict:
    return table(spark, data_dir, "model_settings").first().asDict()


def tfidf_features(spark, data_dir):
    """TF-IDF of each request item over the given model's vocabulary."""
    s = _settings(spark, data_dir)
    items = request_items(spark, data_dir)
    return feats.tfidf_rows(items, table(spark, data_dir, "model_vocab"), REQUEST_KEYS, "text",
                            s["analyzer"], s["ngram_min"], s["ngram_max"])


def sentiment_score(spark, data_dir):
    """Compound lexicon sentiment of each request item."""
    items = request_items(spark, data_dir)
    return feats.sentiment_score(items, lexicon(spark, data_dir), REQUEST_KEYS, "text", 1.0,
                                 colocated=True)


def standardize_sentiment(spark, data_dir):
    """Sentiment of each item centred and scaled by its own mean and population deviation."""
    s = sentiment_score(spark, data_dir).withColumnRenamed("compound", "sentiment")
    return feats.standardize(s, "sentiment").select(*REQUEST_KEYS, "sentiment", "z")


def assemble_features(spark, data_dir):
    """TF-IDF block plus the model-scaled sentiment feature per request item."""
    s = _settings(spark, data_dir)
    items = request_items(spark, data_dir)
    vocab = table(spark, data_dir, "model_vocab")
    terms = feats.tfidf_rows(items, vocab, REQUEST_KEYS, "text", s["analyzer"], s["ngram_min"], s["ngram_max"])
    sent = feats.sentiment_score(items, lexicon(spark, data_dir), REQUEST_KEYS, "text",
                                 s["sentiment_weight"], colocated=True)
    z = feats.standardize(sent, "compound", s["sentiment_mean"], s["sentiment_std"])
    return feats.assemble_features(terms, z, REQUEST_KEYS, vocab.count()).select(
        *REQUEST_KEYS, F.col("feature_id").cast("int"), "value")


def predict_labels(spark, data_dir):
    """The given model's label and score for each request item."""
    items = request_items(spark, data_dir)
    return mdl.predict(items, given_model(spark, data_dir), REQUEST_KEYS, "text", colocated=True)


def select_text(spark, data_dir):
    """The text input of the scoring table, null as ''."""
    from postsift.operators.columns import select_text as pick
    return pick(requests(spark, data_dir))


# --------------------------------------------------------------------------
# Training


# --------------------------------------------------------------------------
# Scoring with the given model


# --------------------------------------------------------------------------
# Served predictions against review labels


# --------------------------------------------------------------------------
# End to end
