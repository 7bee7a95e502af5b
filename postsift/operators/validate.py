"""Validation of a raw ``(text, label)`` corpus.

Every report except the duplicate ones follows from a small table of row counts
by label, token count and missing or blank text (``length_table``); the reports
take it or the corpus itself.  Duplicates are found by the digest of their text,
counted map-side first, so a text on a third of all rows is one row per task
when it is shuffled.  Only the digests that repeat are joined back to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsift.functions.text import is_blank, text_digest, token_count
from postsift.session import bounded_broadcast, one_row_join

# The allowed labels used when a caller gives none.
DEFAULT_ALLOWED_LABELS = ("Anxiety", "Bipolar", "Depression", "Normal",
                          "Personality disorder", "Stress", "Suicidal")

# Anomaly codes in report order.
ANOMALY_CODES = ("empty_text", "missing_label", "too_few_classes", "unknown_labels",
                 "duplicate_text", "duplicate_text_label", "too_short_text",
                 "too_long_text", "class_imbalance_gt_60pct")


@dataclass(frozen=True)
class Rules:
    """Thresholds of the validation rules."""
    min_tokens: int = 2
    max_tokens: int = 200
    min_classes: int = 5
    max_majority_share: float = 0.60
    allowed_labels: tuple = field(default=DEFAULT_ALLOWED_LABELS)
    sample_rows: int = 2000


def _ntok(df: DataFrame):
    """The token count column: precomputed ``n_tokens`` when present."""
    return F.col("n_tokens") if "n_tokens" in df.columns else token_count("text")


def _blank(df: DataFrame):
    return F.col("blank") if "blank" in df.columns else is_blank("text")


def _missing(df: DataFrame):
    return F.col("missing") if "missing" in df.columns else F.col("text").isNull()


def _digest(df: DataFrame):
    return F.col("digest") if "digest" in df.columns else text_digest("text")


def _rows(df: DataFrame, condition=None):
    """Number of rows (that meet a condition), of the corpus or of its ``length_table``."""
    weight = F.col("n_rows") if "n_rows" in df.columns else F.lit(1)
    return F.coalesce(F.sum(weight if condition is None else F.when(condition, weight)), F.lit(0)).cast("long")


def measured(df: DataFrame) -> DataFrame:
    """What validation needs of each row instead of its text.

    ``row_id, label, n_tokens`` (white-space tokens, null 0), ``blank``,
    ``missing`` and the text's ``digest``.
    """
    return df.select("row_id", "label", token_count("text").alias("n_tokens"), is_blank("text").alias("blank"),
                     F.col("text").isNull().alias("missing"), text_digest("text").alias("digest"))


def length_table(df: DataFrame) -> DataFrame:
    """``n_rows`` by label, token count, and missing or blank text: a few rows per label and length."""
    return df.groupBy("label", _ntok(df).alias("n_tokens"), _missing(df).alias("missing"), _blank(df).alias("blank")).agg(
        F.count(F.lit(1)).alias("n_rows"))


def profile(df: DataFrame, num_cols: int | None = None) -> DataFrame:
    """Row and column counts, missing and blank texts, distinct labels."""
    ncols = num_cols if num_cols is not None else len([c for c in df.columns if c != "row_id"])
    return df.agg(
        _rows(df).alias("num_rows"),
        F.lit(ncols).cast("int").alias("num_cols"),
        _rows(df, _missing(df)).alias("missing_text"),
        _rows(df, F.col("label").isNull()).alias("missing_label"),
        _rows(df, _blank(df)).alias("empty_after_strip"),
        F.count_distinct("label").alias("nunique_labels"),
    )


def length_stats(df: DataFrame) -> DataFrame:
    """Token-count minimum, quartiles (linear interpolation), maximum, mean and population std."""
    counts = df.select(_ntok(df).cast("long").alias("n"), (F.col("n_rows") if "n_rows" in df.columns else F.lit(1)).alias("w"))
    # Lengths are whole numbers, so these sums are exact.
    squares = F.sum((F.col("n") * F.col("n") * F.col("w")).cast("decimal(38,0)"))
    total, rows = F.sum((F.col("n") * F.col("w")).cast("decimal(38,0)")), F.sum("w")
    variance = squares.cast("double") / rows - F.pow(total.cast("double") / rows, 2)
    return (counts.agg(F.min("n").alias("min"),
                       F.percentile("n", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("w")).alias("q"),
                       F.max("n").alias("max"), (total.cast("double") / rows).alias("mean"),
                       F.sqrt(F.greatest(F.lit(0.0), variance)).alias("std"))
            .select(F.col("min").cast("int").alias("min"),
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("p75"),
                    F.col("max").cast("int").alias("max"), "mean", "std"))


def length_histogram(df: DataFrame, bins: int = 40) -> DataFrame:
    """Counts of texts in ``bins`` equal-width token-count bins from min to max.

    The bin of x is ``least((x - lo) * bins div (hi - lo), bins - 1)`` in
    exact integer arithmetic, so the maximum falls in the last bin.  A
    constant column spans lo - 0.5 to lo + 0.5 with every row in the middle
    bin.  Empty bins are listed with count 0.
    """
    weight = F.col("n_rows") if "n_rows" in df.columns else F.lit(1)
    x = df.select(_ntok(df).cast("long").alias("x"), weight.alias("n_rows"), F.lit(1).alias("_one"))
    bounds = x.groupBy("_one").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bucket = (F.when(F.col("hi") == F.col("lo"), F.lit(bins // 2))
              .otherwise(F.least(F.expr(f"(x - lo) * {bins} div (hi - lo)"), F.lit(bins - 1)))
              .cast("int"))
    counts = (x.join(F.broadcast(bounds), "_one")
              .groupBy(bucket.alias("bin")).agg(F.sum("n_rows").alias("count")))
    lo = F.col("lo").cast("double")
    hi = F.col("hi").cast("double")
    span_lo = F.when(hi == lo, lo - 0.5).otherwise(lo)
    span_hi = F.when(hi == lo, lo + 0.5).otherwise(hi)
    width = (span_hi - span_lo) / bins
    grid = (bounds.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (span_lo + F.col("bin") * width).alias("lower"),
                    (span_lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def label_counts(df: DataFrame) -> DataFrame:
    """Rows per non-null label, largest first, ties by label."""
    return (df.where(F.col("label").isNotNull())
            .groupBy("label").agg(_rows(df).alias("count"))
            .orderBy(F.desc("count"), "label"))


def class_balance(df: DataFrame) -> DataFrame:
    """Share of labelled rows in the largest class (0.0 without labels)."""
    counts = df.where(F.col("label").isNotNull()).groupBy("label").agg(_rows(df).alias("n"))
    return counts.agg(
        F.coalesce(F.try_divide(F.max("n").cast("double"), F.sum("n").cast("double")),
                   F.lit(0.0)).alias("majority_class_proportion"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("labelled_rows"),
        F.count(F.lit(1)).cast("long").alias("n_labels"),
    )


def repeated_texts(df: DataFrame) -> DataFrame:
    """``digest, label, n_pair, n_text`` for every text on two or more rows.

    Nulls form their own groups.  A text has at most as many rows here as it
    has distinct labels, so the window over ``digest`` stays small even for a
    text that fills a third of the corpus.
    """
    pairs = df.select(_digest(df).alias("digest"), "label").groupBy("digest", "label").agg(F.count(F.lit(1)).alias("n_pair"))
    return pairs.withColumn("n_text", F.sum("n_pair").over(Window.partitionBy("digest"))).where(F.col("n_text") > 1)


def duplicate_counts(df: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Rows whose text repeats and rows whose ``(text, label)`` repeats, every member counted."""
    repeated = repeated if repeated is not None else repeated_texts(df)
    return repeated.agg(
        F.coalesce(F.sum("n_pair"), F.lit(0)).cast("long").alias("duplicate_text_rows"),
        F.coalesce(F.sum(F.when(F.col("n_pair") > 1, F.col("n_pair"))), F.lit(0))
        .cast("long").alias("duplicate_text_label_rows"),
    )


def mark_duplicates(df: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Add ``dup_text`` and ``dup_pair`` to every row; nulls equal each other.

    The repeated texts are broadcast when they are few, so the rows stay where
    they are; otherwise adaptive execution splits the rows of a hot text.
    """
    repeated = bounded_broadcast((repeated if repeated is not None else repeated_texts(df)).select(
        F.col("digest").alias("_digest"), F.col("label").alias("_label"), "n_pair"))
    return (df.join(repeated, _digest(df).eqNullSafe(F.col("_digest")) & F.col("label").eqNullSafe(F.col("_label")), "left")
            .withColumn("dup_text", F.col("n_pair").isNotNull())
            .withColumn("dup_pair", F.coalesce(F.col("n_pair") > 1, F.lit(False)))
            .drop("_digest", "_label", "n_pair"))


def length_violations(df: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Rows strictly under the minimum and strictly over the maximum token count."""
    n = _ntok(df)
    return df.agg(_rows(df, n < rules.min_tokens).alias("too_short"), _rows(df, n > rules.max_tokens).alias("too_long"))


def allowed_label_table(spark, allowed) -> DataFrame:
    """The allowed labels as a one-column table; accepts a DataFrame or a list."""
    if isinstance(allowed, DataFrame):
        return allowed.select(F.col("label").cast("string").alias("label")).distinct()
    return spark.createDataFrame([(x,) for x in allowed], "label string")


def unknown_labels(df: DataFrame, allowed) -> DataFrame:
    """Distinct observed labels not exactly in the allowed set, with their sorted position."""
    allowed_df = allowed_label_table(df.sparkSession, allowed)
    unknown = (df.select("label").where(F.col("label").isNotNull()).distinct()
               .join(F.broadcast(allowed_df), "label", "left_anti"))
    return unknown.select("label", (F.row_number().over(Window.orderBy("label")) - 1)
                          .cast("int").alias("position"))


def flag_bad_rows(df: DataFrame, rules: Rules = Rules(), repeated: DataFrame | None = None) -> DataFrame:
    """Add ``is_bad``: null or blank text, null label, too short, too long or repeated text.

    An unknown label alone does not flag a row.
    """
    marked = mark_duplicates(df, repeated)
    n = _ntok(df)
    bad = (_missing(df) | _blank(df) | F.col("label").isNull()
           | (n < rules.min_tokens) | (n > rules.max_tokens) | F.col("dup_text"))
    return marked.withColumn("is_bad", bad).drop("dup_text", "dup_pair")


def anomaly_sample(df: DataFrame, rules: Rules = Rules(), order_col: str = "row_id",
                   repeated: DataFrame | None = None) -> DataFrame:
    """The first ``rules.sample_rows`` flagged rows in ``order_col`` order, all columns kept."""
    flagged = flag_bad_rows(df, rules, repeated)
    return (flagged.where("is_bad").drop("is_bad")
            .orderBy(order_col).limit(rules.sample_rows))


def summary(df: DataFrame, allowed, rules: Rules = Rules(), num_cols: int | None = None,
            repeated: DataFrame | None = None, lengths: DataFrame | None = None) -> DataFrame:
    """The validation summary: counts, ordered anomaly codes and pass/fail status.

    One row: ``rows, cols, nunique_labels, anomalies, majority_class_proportion,
    status``.  Built from a handful of one-row aggregates joined on a constant
    key; ``lengths`` is the corpus's ``length_table`` where it is at hand.
    """
    ncols = num_cols if num_cols is not None else len([c for c in df.columns if c != "row_id"])
    lengths = lengths if lengths is not None else length_table(df)
    basics = lengths.agg(
        _rows(lengths).alias("rows"),
        _rows(lengths, F.col("missing") | F.col("blank")).alias("n_empty"),
        _rows(lengths, F.col("label").isNull()).alias("n_missing_label"),
        F.count_distinct("label").alias("nunique_labels"),
        _rows(lengths, F.col("n_tokens") < rules.min_tokens).alias("too_short"),
        _rows(lengths, F.col("n_tokens") > rules.max_tokens).alias("too_long"),
    )
    unknown = unknown_labels(lengths, allowed).agg(F.count(F.lit(1)).alias("n_unknown"))
    dups = duplicate_counts(df, repeated)
    balance = class_balance(lengths).select("majority_class_proportion")
    joined = one_row_join(basics, unknown, dups, balance)
    codes = F.array_compact(F.array(
        F.when(F.col("n_empty") > 0, F.lit("empty_text")),
        F.when(F.col("n_missing_label") > 0, F.lit("missing_label")),
        F.when(F.col("nunique_labels") < rules.min_classes, F.lit("too_few_classes")),
        F.when(F.col("n_unknown") > 0, F.lit("unknown_labels")),
        F.when(F.col("duplicate_text_rows") > 0, F.lit("duplicate_text")),
        F.when(F.col("duplicate_text_label_rows") > 0, F.lit("duplicate_text_label")),
        F.when(F.col("too_short") > 0, F.lit("too_short_text")),
        F.when(F.col("too_long") > 0, F.lit("too_long_text")),
        F.when((F.col("majority_class_proportion") >= rules.max_majority_share)
               & (F.col("nunique_labels") >= 2), F.lit("class_imbalance_gt_60pct")),
    ))
    return joined.select(
        F.col("rows").cast("long").alias("rows"),
        F.lit(ncols).cast("int").alias("cols"),
        F.col("nunique_labels").cast("long").alias("nunique_labels"),
        codes.alias("anomalies"),
        F.col("majority_class_proportion").cast("double").alias("majority_class_proportion"),
        F.when(F.size(codes) > 0, F.lit("Failed")).otherwise(F.lit("Success")).alias("status"),
    )


def anomaly_codes(summary_df: DataFrame) -> DataFrame:
    """The firing codes of a summary as rows with their fixed position (1 to 9)."""
    order = F.create_map(*[x for i, code in enumerate(ANOMALY_CODES, 1)
                           for x in (F.lit(code), F.lit(i))])
    return (summary_df.select(F.explode("anomalies").alias("code"))
            .select(order[F.col("code")].cast("int").alias("position"), "code")
            .orderBy("position"))


def _type_name(data_type) -> str:
    """SQL type name as read; timestamps without time zone are reported as ``timestamp``."""
    name = data_type.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def schema_contract(df: DataFrame, allowed, rules: Rules = Rules(),
                    exclude: tuple = ()) -> DataFrame:
    """Column types as read, with required columns, sorted allowed labels and length rules.

    One row per column in table order.  Only the schema (metadata) and the
    small allowed-label table are read.
    """
    spark = df.sparkSession
    fields = [(i, f.name, _type_name(f.dataType))
              for i, f in enumerate(x for x in df.schema.fields if x.name not in exclude)]
    cols = spark.createDataFrame(fields, "position int, column string, data_type string")
    allowed_sorted = (allowed_label_table(spark, allowed)
                      .agg(F.sort_array(F.collect_set("label")).alias("allowed_labels")))
    return (cols.withColumn("_one", F.lit(1))
            .join(F.broadcast(allowed_sorted.withColumn("_one", F.lit(1))), "_one")
            .select("position", "column", "data_type",
                    F.array(F.lit("text"), F.lit("label")).alias("required_columns"),
                    "allowed_labels",
                    F.lit(rules.min_tokens).cast("int").alias("min_tokens"),
                    F.lit(rules.max_tokens).cast("int").alias("max_tokens"))
            .orderBy("position"))
