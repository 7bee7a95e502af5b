"""Text features: n-gram terms, vocabulary, TF-IDF and lexicon sentiment.

Features are kept in long form, one row per ``(document, feature)``, so
every step is a join or an aggregate:

* terms are counted one document at a time, so their occurrences are never
  rows of their own, neither shuffled nor sorted;
* the vocabulary, lexicon and coefficient tables are model-sized and are
  broadcast only after their size is checked against a bound; a larger
  table falls back to a shuffle join;
* per-document sums (the TF-IDF norm) are windows over one document's
  terms, bounded by that document's length.

Callers that compute several per-document results from the same input can
hash-partition the input by the document key once (``colocate``): explode,
the per-document aggregates and the final join back to the documents then
reuse that partitioning and add no further shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsift.functions.terms import count_terms, slices
from postsift.functions.text import analyzer_units, joined_units, terms_from_units, whitespace_tokens
from postsift.session import bounded_broadcast

# Sentiment rule constants (the VADER model of Hutto and Gilbert, 2014).
BOOSTER_UP = ("very", "really", "extremely", "so", "totally")     # add +0.293
BOOSTER_DOWN = ("slightly", "barely", "kinda")                     # add -0.293
NEGATORS = ("not", "never", "no", "cannot", "cant", "dont", "wont", "nothing")
BOOSTER_STEP = 0.293
BOOSTER_DISTANCE_SCALE = (1.0, 0.95, 0.9)   # preceding word at distance 1, 2, 3
NEGATION_SCALE = -0.74
CAPS_STEP = 0.733
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MANY = 0.18, 0.96
NORMALIZE_ALPHA = 15.0


def colocate(df: DataFrame, key_cols) -> DataFrame:
    """Hash-partition by the document key so per-document steps add no shuffle."""
    return df.repartition(*key_cols)


def explode_terms(df: DataFrame, key_cols, text_col: str = "text", analyzer: str = "word",
                  lo: int = 1, hi: int = 2) -> DataFrame:
    """One row per term occurrence: ``keys..., term``.

    The analyzer's unit array (tokens or characters) is computed once per
    row as a column, and the n-grams are built from that column.
    """
    keys = list(key_cols)
    units = df.select(*keys, analyzer_units(text_col, analyzer).alias("_u"))
    return units.select(*keys, F.explode(terms_from_units("_u", analyzer, lo, hi)).alias("term"))


def doc_terms(df: DataFrame, key_cols, text_col: str = "text", analyzer: str = "word",
              lo: int = 1, hi: int = 2, colocated: bool = False) -> DataFrame:
    """Term counts per document: ``keys..., term, tf``.  Null text has no terms.

    Unless ``colocated``, the documents are first hash-partitioned by key: the
    text is shuffled once, and the terms not at all.  Rows that share a key
    are one document.
    """
    keys = list(key_cols)
    if not colocated:
        df = colocate(df.select(*keys, text_col), keys)
    texts = df.select(*keys, joined_units(text_col, analyzer).alias("_joined")).sortWithinPartitions(*keys)

    schema = StructType([*texts.schema.fields[:-1], *StructType.fromDDL("term string, tf bigint").fields])

    def rows(keys: list[pa.Array], place: np.ndarray, terms: pa.Array, tf: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(k.take(pa.array(place)) for k in keys), terms, pa.array(tf, pa.int64())], names=schema.names)

    def document(keys: list[pa.Array], counts: Counter) -> pa.RecordBatch:
        return rows(keys, np.zeros(len(counts), int), pa.array(counts, pa.string()), np.array([*counts.values()], int))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last document of a slice may go on in the next one, so its terms are held back.
        last, key, held = None, [], Counter()
        for batch in batches:
            for start, size in slices(batch.column(batch.num_columns - 1)):
                *columns, joined = batch.slice(start, size).columns
                values = list(zip(*(column.to_pylist() for column in columns)))
                begin = np.flatnonzero([values[k] != (values[k - 1] if k else last) for k in range(size)])
                # Number 0 is the document held back, the others begin here.
                found = count_terms(joined, analyzer, lo, hi, np.searchsorted(begin, np.arange(size), "right"))

                def terms_of(number: int) -> dict[str, int]:
                    own = found.document == number
                    return dict(zip(found.terms.take(pa.array(found.term[own])).to_pylist(), found.count[own].tolist()))

                held.update(terms_of(0))
                if len(begin):
                    if held:
                        yield document(key, held)
                    whole = (found.document > 0) & (found.document < len(begin))
                    yield rows(columns, begin[found.document[whole] - 1], found.terms.take(pa.array(found.term[whole])), found.count[whole])
                    last, key, held = values[-1], [column.slice(size - 1) for column in columns], Counter(terms_of(len(begin)))
        if held:
            yield document(key, held)

    return texts.mapInArrow(count, schema)


def term_stats(counts: DataFrame) -> DataFrame:
    """``term, doc_freq, term_freq`` from per-document term counts."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"),
                                      F.sum("tf").alias("term_freq"))


def fit_vocabulary(counts: DataFrame, min_df: int = 2, max_features: int | None = 60000) -> DataFrame:
    """Terms in at least ``min_df`` documents, cut to the ``max_features`` most frequent.

    Frequency is total occurrences; ties go to the smaller term.  Ids are
    the rank of the term among the kept terms in code-point order.  The cut
    is a top-k (each partition keeps its best k before the merge), and the
    numbering window sees at most ``max_features`` rows.
    """
    stats = term_stats(counts).where(F.col("doc_freq") >= min_df)
    if max_features is not None:
        stats = stats.orderBy(F.desc("term_freq"), "term").limit(max_features)
    return stats.select(
        "term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_id"),
        F.col("doc_freq").cast("long"), F.col("term_freq").cast("long"))


def fit_idf(vocab: DataFrame, n_docs) -> DataFrame:
    """Add ``idf = ln((1 + N) / (1 + doc_freq)) + 1`` (smoothed, natural log)."""
    n = n_docs if not isinstance(n_docs, int) else F.lit(n_docs)
    return vocab.withColumn("idf", F.log((1 + n) / (1 + F.col("doc_freq"))) + 1)


def tfidf_arrays(df: DataFrame, vocab: DataFrame, text_col: str = "text", analyzer: str = "word",
                 lo: int = 1, hi: int = 2) -> DataFrame:
    """Replace the text of every row by its TF-IDF vector: ``indices`` in ascending order, and ``values``.

    The vectors are those of ``tfidf``.  ``vocab`` (``term, term_id, idf``) is
    model-sized: every task holds it whole, so nothing is shuffled.
    """
    texts = df.select(*[c for c in df.columns if c != text_col], joined_units(text_col, analyzer).alias("_joined"))
    schema = StructType([*texts.schema.fields[:-1], *StructType.fromDDL("indices array<int>, values array<double>").fields])
    table = vocab.select("term", F.col("term_id").cast("int"), F.col("idf").cast("double")).toArrow().combine_chunks()
    shared = df.sparkSession.sparkContext.broadcast(table)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, term_id, idf = shared.value.columns
        place = dict(zip(terms.to_pylist(), range(len(terms))))
        term_id, idf = term_id.to_numpy(), idf.to_numpy()
        for whole in batches:
            for start, length in slices(whole.column(whole.num_columns - 1)):
                batch = whole.slice(start, length)
                found = count_terms(batch.column(batch.num_columns - 1), analyzer, lo, hi)
                at = np.array([place.get(term, -1) for term in found.terms.to_pylist()], np.int64)[found.term]
                known = at >= 0
                at, row = at[known], found.document[known]
                raw = (1 + np.log(found.count[known])) * idf[at]
                value = raw / np.sqrt(np.bincount(row, raw * raw, length))[row]
                order = np.lexsort((term_id[at], row))
                edge = pa.array(np.searchsorted(row[order], np.arange(length + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    *batch.columns[:-1], pa.ListArray.from_arrays(edge, pa.array(term_id[at][order], pa.int32())),
                    pa.ListArray.from_arrays(edge, pa.array(value[order]))], names=schema.names)

    return texts.mapInArrow(weigh, schema)


def tfidf(df: DataFrame, vocab: DataFrame, key_cols, text_col: str = "text",
          analyzer: str = "word", lo: int = 1, hi: int = 2, lookup_ready: bool = False,
          colocated: bool = False) -> DataFrame:
    """TF-IDF vectors of ``df``'s texts over a fitted vocabulary, in long form.

    Terms are matched to the vocabulary before counting, so unknown terms
    never reach the shuffle.  ``lookup_ready`` means ``vocab`` is already
    ``term, term_id, idf``, cached and size-checked; ``colocated`` that
    ``df`` is already hash-partitioned by the key.
    """
    keys = list(key_cols)
    if not colocated:
        df = colocate(df.select(*keys, text_col), keys)
    lookup = vocab if lookup_ready else bounded_broadcast(vocab.select("term", "term_id", "idf"))
    terms = explode_terms(df, keys, text_col, analyzer, lo, hi)
    known = terms.join(lookup, "term")
    counts = known.groupBy(*keys, "term_id", "idf").agg(F.count(F.lit(1)).alias("tf"))
    raw = counts.select(*keys, "term_id", ((1 + F.log(F.col("tf"))) * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys)))
    return raw.select(*keys, F.col("term_id").cast("int"), (F.col("raw") / norm).alias("value"))


def tfidf_rows(df: DataFrame, vocab: DataFrame, key_cols, text_col: str = "text",
               analyzer: str = "word", lo: int = 1, hi: int = 2) -> DataFrame:
    """The vectors of ``tfidf`` for documents of one row each.

    Each text is weighed by itself, so a task needs no more memory for more of them.
    """
    keys = list(key_cols)
    vectors = tfidf_arrays(df.select(*keys, text_col), vocab, text_col, analyzer, lo, hi)
    return vectors.select(*keys, F.inline(F.arrays_zip("indices", "values")).alias("term_id", "value"))


def _sign(c):
    return F.when(c < 0, F.lit(-1.0)).otherwise(F.lit(1.0))


def sentiment_score(df: DataFrame, lexicon: DataFrame, key_cols, text_col: str = "text",
                    weight: float = 1.0, lookup_ready: bool = False,
                    colocated: bool = False, boosters=BOOSTER_UP, dampeners=BOOSTER_DOWN,
                    negators=NEGATORS) -> DataFrame:
    """Lexicon-based compound sentiment per document: ``keys..., compound``.

    Text is split on white space, one-character tokens are dropped and
    non-alphanumeric characters are stripped from token ends, unless fewer than
    two characters would remain: emoticons such as ':)' stay.  Each token
    found (lower-cased) in the lexicon contributes its valence, adjusted by:
    all-caps emphasis when the text mixes all-caps and other words;
    boosters and dampeners among the three preceding words (scaled 1, 0.95,
    0.9 by distance, in the valence's direction); a factor -0.74 per negator
    among the three preceding words; x0.5 before the first 'but' and x1.5
    after it.  A non-zero sum gains emphasis from '!' and '?', and the
    compound is ``s / sqrt(s^2 + 15)`` rounded to four places, times
    ``weight``.  Documents without matches score 0.

    Each token row carries its own three preceding words, built from the
    token array before the explode, so no window over the document is
    needed; only matched tokens survive the broadcast lexicon join.
    """
    keys = list(key_cols)
    if not colocated:
        df = colocate(df.select(*keys, text_col), keys)
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens = F.filter(whitespace_tokens(text), lambda t: F.char_length(t) > 1)
    stripped = F.transform(tokens, lambda t: F.struct(t.alias("whole"), F.regexp_replace(
        t, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "").alias("core")))
    words = F.transform(stripped, lambda t: F.when(F.char_length(t["core"]) < 2, t["whole"]).otherwise(t["core"]))
    per_doc = df.select(
        *keys,
        words.alias("_w"),
        F.least(F.regexp_count(text, F.lit("!")), F.lit(EXCLAMATION_MAX)).alias("_excl"),
        F.regexp_count(text, F.lit(r"\?")).alias("_quest"),
    )
    lw = F.transform("_w", F.lower)
    caps = F.transform("_w", lambda w: (F.upper(w) == w) & (F.lower(w) != w))
    n_caps = F.size(F.filter(caps, lambda x: x))
    per_doc = per_doc.select(
        *keys, "_excl", "_quest",
        lw.alias("_lw"),
        caps.alias("_caps"),
        ((n_caps > 0) & (n_caps < F.size("_w"))).alias("_cap_diff"),
        F.array_position(lw, "but").cast("int").alias("_but"),
    )
    context = F.transform("_lw", lambda w, i: F.struct(
        (i + 1).alias("pos"), w.alias("word"), F.get(F.col("_caps"), i).alias("caps"),
        F.get(F.col("_lw"), i - 1).alias("p1"), F.get(F.col("_lw"), i - 2).alias("p2"),
        F.get(F.col("_lw"), i - 3).alias("p3")))
    exploded = per_doc.select(*keys, "_cap_diff", "_but", F.explode(context).alias("c"))
    lex = lexicon if lookup_ready else bounded_broadcast(lexicon.select("token", "valence"))
    matched = exploded.join(lex, F.col("c.word") == lex["token"])

    # A word of valence 0 has no direction, so nothing moves it.
    v = F.col("valence")
    v = v + F.when(F.col("_cap_diff") & F.col("c.caps"), F.lit(CAPS_STEP)).otherwise(F.lit(0.0)) * F.signum(v)
    # The preceding words act one after another, the nearest first.
    for prev, scale in zip(("p1", "p2", "p3"), BOOSTER_DISTANCE_SCALE):
        word = F.col(f"c.{prev}")
        step = (F.when(word.isin(*boosters), F.lit(BOOSTER_STEP))
                .when(word.isin(*dampeners), F.lit(-BOOSTER_STEP)).otherwise(F.lit(0.0)))
        v = F.when(word.isin(*negators), v * NEGATION_SCALE).otherwise(v + step * scale * F.signum(v))
    but = (F.when((F.col("_but") > 0) & (F.col("c.pos") < F.col("_but")), F.lit(BUT_BEFORE))
           .when((F.col("_but") > 0) & (F.col("c.pos") > F.col("_but")), F.lit(BUT_AFTER))
           .otherwise(F.lit(1.0)))
    sums = matched.groupBy(*keys).agg(F.sum(v * but).alias("_s"))

    s = F.col("_s")
    quest = (F.when(F.col("_quest") > 3, F.lit(QUESTION_MANY))
             .when(F.col("_quest") > 1, F.col("_quest") * QUESTION_STEP).otherwise(F.lit(0.0)))
    emphasis = F.col("_excl") * EXCLAMATION_STEP + quest
    s_emph = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(s)
    compound = F.round(s_emph / F.sqrt(s_emph * s_emph + NORMALIZE_ALPHA), 4)
    out = (per_doc.select(*keys, "_excl", "_quest").join(sums, keys, "left")
           .select(*keys, (F.coalesce(compound, F.lit(0.0)) * F.lit(weight)).alias("compound")))
    return out


def standardize(df: DataFrame, col: str, mean=None, std=None, out_col: str = "z") -> DataFrame:
    """Add ``out_col = (col - mean) / std``; a zero deviation divides by 1.

    Without ``mean``/``std`` the column's own mean and population deviation
    are used (one aggregate, joined on a constant key).
    """
    if mean is None or std is None:
        stats = df.agg(F.avg(col).alias("_mean"), F.stddev_pop(col).alias("_std"))
        joined = df.withColumn("_one", F.lit(1)).join(
            F.broadcast(stats.withColumn("_one", F.lit(1))), "_one").drop("_one")
        scale = F.when(F.col("_std") == 0, F.lit(1.0)).otherwise(F.col("_std"))
        return joined.withColumn(out_col, (F.col(col) - F.col("_mean")) / scale).drop("_mean", "_std")
    scale = 1.0 if std == 0 else std
    return df.withColumn(out_col, (F.col(col) - F.lit(mean)) / F.lit(scale))


def assemble_features(tfidf_long: DataFrame, sentiment_z: DataFrame, key_cols,
                      vocab_size: int, z_col: str = "z") -> DataFrame:
    """TF-IDF rows plus one sentiment row per document at ``feature_id = vocab_size``.

    The TF-IDF block is not renormalized.
    """
    keys = list(key_cols)
    terms = tfidf_long.select(*keys, F.col("term_id").alias("feature_id"), "value")
    sent = sentiment_z.select(*keys, F.lit(vocab_size).cast("int").alias("feature_id"),
                              F.col(z_col).cast("double").alias("value"))
    return terms.unionByName(sent)


def class_weights(rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Balanced weights ``N / (k * n_c)`` per class of ``rows``."""
    sizes = rows.groupBy(label_col, *([c for c in ("label_id",) if c in rows.columns])).agg(
        F.count(F.lit(1)).alias("count"))
    all_rows = Window.partitionBy(F.lit(1))
    n = F.sum("count").over(all_rows)
    k = F.count(F.lit(1)).over(all_rows)
    return sizes.withColumn("weight", n / (k * F.col("count"))).orderBy(label_col)
