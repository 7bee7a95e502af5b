"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three letters, most
frequent first.  A document gets the language whose profile lies closest by
out-of-place distance: for each of the document's own top n-grams, how far
its rank is from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm.batches import ROW, map_texts, slices

PROFILE_SIZE = 300
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: str) -> np.ndarray:
    """Keys of all n-grams of one to three characters; anything but letters counts as a blank."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    code = np.concatenate(([0], np.where(_letters()[code], code, 0), [0])).astype(np.uint64)
    one, two, three = code[1:-1], code[:-1] | code[1:] << np.uint64(21), None
    three = two[:-1] | code[2:] << np.uint64(42)
    # At most one blank, and only at an end.
    return np.concatenate((one[one > 0], two[two > 0], three[one > 0]))


def top_grams(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, ties by key."""
    keys = np.sort(grams(text))
    if not len(keys):
        return keys
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    counts = np.diff(np.concatenate((first, [len(keys)])))
    return keys[first[np.argsort(-counts, kind="stable")[:size]]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The profile of every language, counted over all labelled texts.

    Only the profiles reach the Spark driver: ``size`` keys per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, length in slices(batch.column(0)):
                by_lang: dict[str, list] = {}
                for t, name in zip(batch.column(0).slice(offset, length).to_pylist(),
                                   batch.column(1).slice(offset, length).to_pylist()):
                    by_lang.setdefault(name, []).append(t)
                for name, texts in by_lang.items():
                    keys, counts = np.unique(grams("\n".join(texts)), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
                        names=["lang", "gram", "n"])

    rows = labelled.select(F.col(text).cast("string"), F.col(lang).cast("string")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def classify(text: str | None, names: list[str], keys: list[np.ndarray], ranks: list[np.ndarray],
             size: int) -> tuple[str, float]:
    """Closest language and 1 minus its distance as a share of the largest possible one."""
    own = top_grams(text or "", size)
    if not len(own) or not names:
        return UNDETERMINED, 0.0
    place, best = np.arange(len(own)), []
    for known, rank in zip(keys, ranks):
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        best.append(int(np.where(known[at] == own, np.abs(rank[at] - place), size).sum()))
    winner = int(np.argmin(best))
    return names[winner], 1.0 - best[winner] / (size * len(own))


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", keep: list[str] | None = None,
             size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the struct column ``doc``.

    Null texts and texts without letters are ``und`` with score 0, and so is
    everything when no profile was learned.  Equally close languages are
    decided by name.
    """
    names = sorted(profiles)

    def start():
        order = [np.argsort(np.array(profiles[n], np.int64).view(np.uint64)) for n in names]
        keys = [np.array(profiles[n], np.int64).view(np.uint64)[o] for n, o in zip(names, order)]

        def compute(texts: pa.Array) -> list[pa.Array]:
            found = [classify(t, names, keys, order, size) for t in texts.to_pylist()]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

        return compute

    return map_texts(docs, text, "lang_pred string, score double", start, keep)


def held_out_predictions(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of the labelled documents and predict all of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    profiles = learn_profiles(docs.where(~held_out))
    return identify(docs, profiles, keep=["doc_id"]).select(f"{ROW}.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents."""
    return held_out_predictions(spark.read.parquet(f"{sf_dir}/documents.parquet"))
