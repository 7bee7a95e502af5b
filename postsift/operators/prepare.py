"""Cleaning, deduplication, label numbering and the exact stratified split.

The split is the one order-dependent step.  A window partitioned by class
would sort each class in one task, and a class can hold a third of all rows, so
rows are ranked in buckets of their class and leading digits of their hash:

1. the sizes of the buckets, a small table, give the rank at which each starts;
2. the rows are dealt out by bucket, and numbered within it.

Hashes are spread evenly, so only repeated texts can make a bucket large.  Such
a bucket is cut further, by hash and range of row ids.  The starts are
broadcast, and the rows are shuffled once.  The result is identical to sorting
each class by ``(hash, row_id)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from postsift.functions.text import clean_text, is_placeholder, md5_rank_key, normalize_whitespace, text_digest
from postsift.session import bounded_broadcast, materialize, spread

SPLIT_NAMES = ("train", "val", "test")


def drop_placeholder_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop rows whose stripped, lower-cased text is '', 'nan', 'none' or 'null' (null counts as '')."""
    return df.where(~is_placeholder(text_col))


def drop_unlabelled(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Drop rows with a null label; every non-null value is a label."""
    return df.where(F.col(label_col).isNotNull())


def dedup_first(df: DataFrame, key: str = "text", order_col: str = "row_id") -> DataFrame:
    """Keep the earliest row (smallest ``order_col``, which is unique) of each ``key`` value.

    Later rows go whatever their labels.  Texts are compared by digest, and only
    digests that repeat are joined back, so the texts themselves are neither
    sorted nor shuffled while the repeated ones are few enough to broadcast.
    """
    digest = F.col("_digest") if "_digest" in df.columns else text_digest(key)
    repeated = df.groupBy(digest.alias("_repeated")).agg(F.min(order_col).alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = bounded_broadcast(repeated.where(F.col("_n") > 1).drop("_n"))
    return (df.join(repeated, digest.eqNullSafe(F.col("_repeated")), "left")
            .where(F.col("_first").isNull() | (F.col("_first") == F.col(order_col))).drop("_repeated", "_first"))


def label_dictionary(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Distinct non-null labels in ascending code-point order, numbered from 0.

    The window runs over the distinct labels only (one row per class).
    """
    labels = df.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    return labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1)
                         .cast("int").alias("label_id"))


def encode_labels(df: DataFrame, labels: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_id`` from the dictionary; null or unlisted labels get null."""
    lookup = labels.select(F.col("label").alias("_lbl"), "label_id")
    return (df.join(bounded_broadcast(lookup), F.col(label_col) == F.col("_lbl"), "left")
            .drop("_lbl"))


def null_unlisted_labels(df: DataFrame, allowed: DataFrame, label_col: str = "label") -> DataFrame:
    """Make every label that is not exactly in ``allowed`` (column ``label``) null."""
    listed = bounded_broadcast(allowed.select(F.col("label").alias("_ok")).distinct())
    return (df.join(listed, F.col(label_col) == F.col("_ok"), "left")
            .withColumn(label_col, F.col("_ok")).drop("_ok"))


def decode_labels(df: DataFrame, labels: DataFrame, id_col: str = "label_id",
                  out_col: str = "label") -> DataFrame:
    """Add the label name of ``id_col``; an unmapped id gives null."""
    lookup = labels.select(F.col("label_id").alias("_id"), F.col("label").alias(out_col))
    return df.join(bounded_broadcast(lookup), F.col(id_col) == F.col("_id"), "left").drop("_id")


def class_sizes(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per non-null label."""
    return (df.where(F.col(label_col).isNotNull())
            .groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("count")))


def rare_class_report(df: DataFrame, min_count: int = 2, label_col: str = "label") -> DataFrame:
    """Classes with fewer than ``min_count`` rows, with their counts."""
    return class_sizes(df, label_col).where(F.col("count") < min_count).orderBy("label")


def drop_rare_classes(df: DataFrame, min_count: int = 2, label_col: str = "label") -> DataFrame:
    """Keep labelled rows whose class has at least ``min_count`` rows."""
    rare = bounded_broadcast(class_sizes(df, label_col).where(F.col("count") < min_count)
                             .select(F.col("label").alias("_rare")))
    return (df.where(F.col(label_col).isNotNull())
            .join(rare, F.col(label_col) == F.col("_rare"), "left_anti"))


def _largest_remainder(sized: DataFrame, count_col: str) -> DataFrame:
    """Add ``keep``: floor(n_c * K / N) plus one for the largest remainders.

    ``sized`` has one row per class with ``label``, ``count_col`` (n_c) and
    ``_K`` (rows to keep overall).  Remainders are compared exactly as
    integers over the same denominator N; ties go to the smaller label.
    """
    all_rows = Window.partitionBy(F.lit(1))
    # The product of two row counts can exceed 64 bits.
    product = f"(CAST({count_col} AS DECIMAL(19,0)) * CAST(_K AS DECIMAL(19,0)))"
    sized = (sized.withColumn("_N", F.sum(count_col).over(all_rows))
             .withColumn("_base", F.when(F.col("_N") > 0, F.expr(f"{product} div _N"))
                         .otherwise(F.lit(0)))
             .withColumn("_rem", F.when(F.col("_N") > 0, F.expr(f"{product} % _N"))
                         .otherwise(F.lit(0))))
    by_rem = Window.partitionBy(F.lit(1)).orderBy(F.desc("_rem"), "label")
    sized = (sized.withColumn("_left", F.col("_K") - F.sum("_base").over(all_rows))
             .withColumn("_pos", F.row_number().over(by_rem)))
    return (sized.withColumn("keep", F.col("_base") + F.when(F.col("_pos") <= F.col("_left"), 1)
                             .otherwise(0))
            .drop("_N", "_base", "_rem", "_left", "_pos"))


def _exact_ceil(fraction: float, n):
    """ceil(fraction * n) in exact decimal arithmetic (0.1 * 70 is 7, not 7.000000000000001)."""
    return F.ceil(F.lit(str(fraction)).cast("decimal(20,10)") * n.cast("decimal(20,0)")).cast("long")


def split_quotas(sizes: DataFrame, test_size: float = 0.2, val_size: float = 0.1) -> DataFrame:
    """Per-class row counts of train, val and test under the exact quota rule.

    ``sizes`` has ``label, count``.  Of N rows, ceil(test_size * N) go to
    test; of the K left, ceil(val_size * K) go to val.  At each stage a
    class keeps floor(n_c * K / N) of the K kept rows and the leftover rows
    go one each to the largest remainders, ties to the smaller label.
    The table has one row per class, so its windows are tiny.
    """
    all_rows = Window.partitionBy(F.lit(1))
    stage1 = sizes.withColumn("_N1", F.sum("count").over(all_rows))
    stage1 = stage1.withColumn("_K", F.col("_N1") - _exact_ceil(test_size, F.col("_N1")))
    stage1 = _largest_remainder(stage1, "count").withColumnRenamed("keep", "_keep1")
    stage2 = stage1.withColumn("_N2", F.sum("_keep1").over(all_rows))
    stage2 = _largest_remainder(stage2.drop("_K").withColumn(
        "_K", F.col("_N2") - _exact_ceil(val_size, F.col("_N2"))), "_keep1")
    return stage2.select(
        "label",
        F.col("count").cast("long").alias("n"),
        F.col("keep").cast("long").alias("n_train"),
        (F.col("_keep1") - F.col("keep")).cast("long").alias("n_val"),
        (F.col("count") - F.col("_keep1")).cast("long").alias("n_test"),
    )


def _before(sizes: DataFrame, count_col: str, keys: list, order: list) -> DataFrame:
    """Add ``_start``: the sum of ``count_col`` over the rows of the same ``keys`` that come before."""
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_start", F.coalesce(F.sum(count_col).over(earlier), F.lit(0)))


def hash_buckets(df: DataFrame, class_col: str, hash_col: str, prefix_digits: int = 3) -> DataFrame:
    """Rows per class and leading digits of the hash: at most ``16 ** prefix_digits`` per class."""
    return materialize(df.groupBy(class_col, F.substring(hash_col, 1, prefix_digits).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n")))


def rank_within_class(df: DataFrame, class_col: str, hash_col: str, id_col: str, block_rows: int = 1 << 20,
                      prefix_digits: int = 3, buckets: DataFrame | None = None) -> DataFrame:
    """Add ``class_rank``: the 0-based position of each row in its class sorted by (hash, id).

    See the module docstring.  ``id_col`` must be unique; ``hash_col`` is a hex
    string.  ``buckets`` are the ``hash_buckets`` of the rows, where they are
    at hand.
    """
    buckets = buckets if buckets is not None else hash_buckets(df, class_col, hash_col, prefix_digits)
    starts = _before(buckets, "_n", [class_col], ["_bucket"]).withColumn("_large", F.col("_n") > block_rows).drop("_n")
    rows = df.withColumn("_bucket", F.substring(hash_col, 1, prefix_digits)).join(
        bounded_broadcast(starts), [class_col, "_bucket"])
    in_bucket, start = [class_col, "_bucket"], F.col("_start")
    if not buckets.where(F.col("_n") > block_rows).isEmpty():
        block = F.when(F.col("_large"), F.concat_ws(":", hash_col, F.lpad(F.expr(f"{id_col} div {block_rows}").cast("string"), 20, "0")))
        rows = rows.withColumn("_block", F.coalesce(block, F.lit("")))
        sizes = rows.where("_large").groupBy(*in_bucket, "_block").agg(F.count(F.lit(1)).alias("_n"))
        inside = _before(sizes, "_n", in_bucket, ["_block"]).withColumnRenamed("_start", "_inside").drop("_n")
        rows = rows.join(bounded_broadcast(inside), [*in_bucket, "_block"], "left")
        in_bucket, start = [*in_bucket, "_block"], start + F.coalesce("_inside", F.lit(0))
    place = F.row_number().over(Window.partitionBy(*in_bucket).orderBy(hash_col, id_col))
    return rows.withColumn("class_rank", start + place - 1).drop("_bucket", "_start", "_large", "_block", "_inside")


def assign_splits(df: DataFrame, label_col: str = "label", text_col: str = "text",
                  id_col: str = "row_id", test_size: float = 0.2, val_size: float = 0.1,
                  seed: int = 42, sizes: DataFrame | None = None, buckets: DataFrame | None = None) -> DataFrame:
    """Add ``split`` ('train', 'val' or 'test') with exact per-class quotas.

    Inside a class rows rank by ``md5('<seed>:' + text)`` then ``id_col``;
    the first ranks are train, then val, then test.  Rows need a non-null
    label.  The result does not depend on partitioning.  ``sizes`` gives the
    rows per label where they are known; rows of other labels are dropped.
    ``buckets`` are the ``hash_buckets`` over a column ``_h`` that the rows
    already have.
    """
    sizes = class_sizes(df, label_col) if sizes is None else sizes
    quotas = bounded_broadcast(split_quotas(sizes, test_size, val_size).select(
        F.col("label").alias("_q_label"), "n_train", "n_val"))
    hashed = df if buckets is not None else df.withColumn("_h", md5_rank_key(text_col, seed))
    ranked = rank_within_class(hashed, label_col, "_h", id_col, buckets=buckets)
    split = (F.when(F.col("class_rank") < F.col("n_train"), F.lit("train"))
             .when(F.col("class_rank") < F.col("n_train") + F.col("n_val"), F.lit("val"))
             .otherwise(F.lit("test")))
    return (ranked.join(quotas, F.col(label_col) == F.col("_q_label"))
            .withColumn("split", split)
            .drop("_q_label", "n_train", "n_val", "_h", "class_rank"))


def stratified_split(df: DataFrame, test_size: float = 0.2, val_size: float = 0.1,
                     seed: int = 42, min_count: int = 2) -> DataFrame:
    """Split labelled rows of classes with at least ``min_count`` rows; text null counts as ''.

    Returns ``row_id, label, split``.
    """
    common = class_sizes(df).where(F.col("count") >= min_count)
    rows = drop_unlabelled(df).select("row_id", "label", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return assign_splits(rows, test_size=test_size, val_size=val_size, seed=seed, sizes=common).select(
        "row_id", "label", "split")


CLEANERS = {"clean_text": clean_text, "normalize_whitespace": normalize_whitespace}


@dataclass
class Prepared:
    """Lazy results of the preprocessing job.

    ``rows``: ``row_id, text, label, label_id, split`` for every surviving
    row; ``labels``: the dictionary made before the rare-class drop;
    ``funnel``: one row of step counts; ``presplit``: per-label counts just
    before the rare-class drop; ``rare``: the dropped classes.
    """
    rows: DataFrame
    labels: DataFrame
    funnel: DataFrame
    presplit: DataFrame
    rare: DataFrame
    persisted: tuple = ()

    def release(self) -> None:
        """Drop the cached intermediate tables once the results are written."""
        for df in self.persisted:
            df.unpersist()


def preprocess(df: DataFrame, cleaner: str = "clean_text", test_size: float = 0.2,
               val_size: float = 0.1, seed: int = 42, min_count: int = 2) -> Prepared:
    """Clean, filter, deduplicate, number labels, drop rare classes and split.

    ``df`` has ``row_id, text, label``.  Steps in order: clean the text;
    drop placeholder texts; drop null labels; keep the earliest row of each
    cleaned text; number the remaining labels; drop classes with fewer than
    ``min_count`` rows (ids keep their gaps); split with exact quotas.
    Each removed row is charged to the first step that removes it.
    """
    clean = CLEANERS[cleaner]
    cleaned = spread(df).select("row_id", clean("text").alias("text"), "label")
    cleaned = cleaned.withColumn("_removed", F.when(is_placeholder("text"), F.lit("bad_text"))
                                 .when(F.col("label").isNull(), F.lit("unlabelled")))
    # Counted while the texts are cleaned for the first time.
    counted = Observation()
    cleaned = cleaned.observe(counted, F.count(F.lit(1)).alias("rows"), *[
        F.count_if(F.col("_removed") == reason).alias(reason) for reason in ("bad_text", "unlabelled")])
    candidates = cleaned.where(F.col("_removed").isNull()).drop("_removed").withColumns(
        {"_digest": text_digest("text"), "_h": md5_rank_key("text", seed)}).persist(StorageLevel.MEMORY_AND_DISK)
    deduped = dedup_first(candidates, key="text", order_col="row_id").drop("_digest")
    # Nothing is observed where there is nothing to read.
    removed = dict.fromkeys(("rows", "bad_text", "unlabelled"), 0) if df.isEmpty() else counted.get
    buckets = hash_buckets(deduped, "label", "_h")
    # One row per class; labels, quotas and reports are made from it without reading the rows again.
    sizes = materialize(buckets.groupBy("label").agg(F.sum("_n").alias("count")))
    labels = label_dictionary(sizes)
    presplit = (sizes.join(labels, "label")
                .select("label", "label_id", F.col("count").cast("long").alias("count"))
                .orderBy(F.desc("count"), "label"))
    rare = sizes.where(F.col("count") < min_count).orderBy("label")
    common = sizes.where(F.col("count") >= min_count)
    rows = encode_labels(assign_splits(deduped, test_size=test_size, val_size=val_size, seed=seed, sizes=common,
                                       buckets=buckets), labels)
    rows = rows.select("row_id", "text", "label", F.col("label_id").cast("int"), "split")

    funnel = sizes.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("_deduped"),
        F.count(F.lit(1)).alias("n_classes"),
        F.coalesce(F.sum(F.when(F.col("count") < min_count, F.col("count"))), F.lit(0)).alias("dropped_rare")).select(
        F.lit(removed["rows"]).cast("long").alias("raw_rows"),
        F.lit(removed["bad_text"]).cast("long").alias("dropped_bad_text"),
        F.lit(removed["unlabelled"]).cast("long").alias("dropped_label_na"),
        (F.lit(removed["rows"] - removed["bad_text"] - removed["unlabelled"]) - F.col("_deduped"))
        .cast("long").alias("dropped_duplicates"),
        F.col("n_classes").cast("long"),
        F.col("dropped_rare").cast("long"),
        (F.col("_deduped") - F.col("dropped_rare")).cast("long").alias("rows_after_clean"))
    return Prepared(rows=rows, labels=labels, funnel=funnel, presplit=presplit, rare=rare,
                    persisted=(candidates,))


def split_counts(rows: DataFrame) -> DataFrame:
    """Rows per ``label_id`` in each split, plus a total row per split (``label_id`` null)."""
    return (rows.rollup("split", "label_id").agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("split").isNotNull())
            .select("split", F.col("label_id").cast("int"), F.col("count").cast("long"))
            .orderBy("split", F.col("label_id").asc_nulls_last()))


def training_set(rows: DataFrame) -> DataFrame:
    """Train rows followed by val rows: the table the classifier is fitted on."""
    train = rows.where(F.col("split") == "train")
    val = rows.where(F.col("split") == "val")
    return train.unionByName(val)
