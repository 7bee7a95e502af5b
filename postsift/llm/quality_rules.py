"""Quality rules with thresholds that adapt to each language and source.

Every document is measured with column expressions.  Quantile sketches of the
measures are kept per language and source; they merge, so a small source falls
back to its language.  A document fails when a measure lies far outside what
is usual among its peers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.session import materialize

SPACE = r"[ \t-\r]+"
# How far above the upper quartile a measure may lie at least, however little it varies.
MARGINS = {"symbol_share": 0.1, "dup_line_share": 0.3, "repeat_share": 0.2, "word_length": 3.0}
FENCE = 3.0
LEAST_DOCUMENTS = 100


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and hand it to an expression that reads it often."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more.

    Windows are sorted by hash and place, so repeated ones are neighbours; the
    words themselves decide.
    """
    def same(i: Column, j: Column) -> Column:
        return (i["hash"] == j["hash"]) & _let(
            F.struct(i["place"].alias("i"), j["place"].alias("j")),
            lambda p: (F.get(words, p["i"]) == F.get(words, p["j"])) & (F.get(words, p["i"] + 1) == F.get(words, p["j"] + 1))
            & (F.get(words, p["i"] + 2) == F.get(words, p["j"] + 2)))

    keys = F.sort_array(F.transform(F.slice(words, F.lit(1), F.size(words) - 2), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("place"))))
    repeated = _let(keys, lambda s: F.filter(s, lambda key, k: F.coalesce(same(key, F.get(s, k - 1)), F.lit(False))
                                             | F.coalesce(same(key, F.get(s, k + 1)), F.lit(False))))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda key: key["place"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, p: F.struct((p + 3).alias("end"), (a["n"] + p + 3 - F.greatest(p, a["end"])).alias("n")), lambda a: a["n"])
    return F.when(F.size(words) >= 4, covered).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct column ``measures``; a null text counts as empty."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.filter(F.split(whole, SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    without = lambda symbols: F.length(F.translate(whole, symbols, ""))
    return docs.withColumn("measures", F.struct(
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                       _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        without(" \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        (F.length(whole) - without("#*$%&|<>")).cast("long").alias("n_symbols"),
        _let(lines, lambda a: F.struct(F.size(a).alias("n"), (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias(
            "dup"))).alias("lines")))


def judge(measured: DataFrame, lang: str = "lang", source: str = "source", fence: float = FENCE,
          margins: dict[str, float] | None = None, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with plain measure columns.

    The upper limit of each measure is its upper quartile plus ``fence``
    interquartile ranges, or plus its margin if that is more.  A source with
    fewer than ``least`` usable documents takes the limits of its language.
    Null languages and sources are groups of their own.
    """
    margins = margins or MARGINS
    words = F.greatest(F.col("n_words"), F.lit(1))
    shares = {"symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
              "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
              "repeat_share": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}
    failed = (F.col("n_words") < 50) | (F.lit(100) * F.col("n_repeat_words") > F.lit(50) * F.col("n_words"))
    rated = measured.withColumn("base_failed", failed).select("*", *[v.alias(k) for k, v in shares.items()])
    sketches = rated.where("not base_failed").groupBy(lang, source).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in shares])
    merged = sketches.groupBy(F.col(lang).alias("_lang")).agg(*[F.kll_merge_agg_double(k).alias(f"all_{k}") for k in shares])

    def limit(name: str) -> Column:
        sketch = F.when(F.col("n") >= least, F.col(name)).otherwise(F.col(f"all_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(fence * (high - low), F.lit(margins[name]))

    limits = sketches.join(merged, F.col(lang).eqNullSafe(F.col("_lang"))).select(
        F.col(lang).alias("_lang"), F.col(source).alias("_source"), *[limit(k).alias(f"most_{k}") for k in shares])
    within = F.lit(True)
    for name in shares:
        within = within & (F.col(name) <= F.col(f"most_{name}"))
    joined = rated.join(limits, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True))).drop(
        "_lang", "_source", *[f"most_{k}" for k in shares])


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document."""
    m = F.col("measures")
    measured = materialize(measure(docs.select("doc_id", "lang", "source", "text")).select(
        "doc_id", "lang", "source", m["w"]["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["lines"]["dup"].alias("n_dup_lines"),
        m["w"]["n_repeat_words"].alias("n_repeat_words"), m["lines"]["n"].alias("n_lines")))
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                  "base_failed", "kept")


def quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure all documents and keep those that are usual for their language and source."""
    return quality_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
