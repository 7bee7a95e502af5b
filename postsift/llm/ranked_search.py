"""Ranked lexical search, term at a time with a limited number of accumulators.

The documents are searched where they lie.  Every task makes the postings of
the query terms from its own documents, and adds up the scores of an item term
by term, the rarest first.  Documents get an accumulator only as long as the
terms that are left could still lift a new one among the best; from then on
the scores of those that have one are completed exactly.  Only the best
documents of each task leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm.batches import slices
from postsift.llm.wordhash import ALPHANUMERIC, find_words

BEST = 20
# Occurrences of query terms that are broadcast at a time, 8 bytes each.
BLOCK_TERMS = 1 << 20
# Postings that a task holds at a time, about 24 bytes each.
SHARD_POSTINGS = 1 << 22


class Queries(NamedTuple):
    """Items with their distinct terms; terms are numbered by their place in ``vocabulary``."""

    item: pa.Array
    edge: np.ndarray
    term: np.ndarray
    repeats: np.ndarray
    vocabulary: np.ndarray


class Postings(NamedTuple):
    """One entry per document and query term: number of the document, term, occurrences."""

    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray


def read_queries(items: pa.Table) -> Queries:
    """The terms of every item; ``items`` has the columns item_id and text."""
    words = find_words(items["text"], ALPHANUMERIC)
    vocabulary, term = np.unique(words.hash, return_inverse=True)
    pairs, repeats = np.unique(words.row.astype(np.int64) * max(1, len(vocabulary)) + term, return_counts=True)
    row, term = np.divmod(pairs, max(1, len(vocabulary)))
    return Queries(items["item_id"].combine_chunks(), np.searchsorted(row, np.arange(len(items) + 1)), term, repeats, vocabulary)


def find_postings(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, Postings]:
    """Number of terms of every text, and the postings of query terms."""
    words = find_words(texts, ALPHANUMERIC)
    size = np.bincount(words.row, minlength=len(texts)).astype(np.int64)
    if not len(vocabulary):
        none = np.zeros(0, np.int64)
        return size, Postings(none, none, none)
    at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    known = vocabulary[at] == words.hash
    pairs, count = np.unique(words.row[known].astype(np.int64) * len(vocabulary) + at[known], return_counts=True)
    return size, Postings(*np.divmod(pairs, len(vocabulary)), count)


def best_documents(doc_id: np.ndarray, begin: np.ndarray, doc: np.ndarray, gain: np.ndarray,
                   terms: np.ndarray, weight: np.ndarray, floor: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the documents that can be among the ``best`` of one item.

    ``terms`` come rarest first with their ``weight``.  ``gain`` is what an
    occurrence in ``doc`` counts per weight; the postings of term t stand from
    ``begin[t]`` to ``begin[t + 1]``, and the documents of a term ascend.
    ``floor`` is a score that ``best`` earlier documents reach.
    """
    score = np.zeros(len(doc_id), np.int64)
    # The most that each term can add here, and all terms from it on.
    most = np.array([gain[begin[t]:begin[t + 1]].max(initial=0) for t in terms], np.int64) * weight
    left = np.append(np.cumsum(most[::-1])[::-1], 0)
    survivors = None
    for k, t in enumerate(terms):
        if survivors is None and left[k] < max(floor, score.max(initial=0)):
            least = max(floor, int(np.partition(score, -best)[-best]) if len(score) >= best else 0)
            if left[k] < least:
                survivors = np.flatnonzero(score + left[k] >= least)
        here, added = doc[begin[t]:begin[t + 1]], gain[begin[t]:begin[t + 1]] * weight[k]
        if survivors is None:
            score[here] += added
        elif len(here):
            at = np.minimum(np.searchsorted(here, survivors), len(here) - 1)
            score[survivors] += np.where(here[at] == survivors, added[at], 0)
    found = np.flatnonzero(score > 0) if survivors is None else survivors[score[survivors] > 0]
    found = found[np.lexsort((doc_id[found], -score[found]))][:best]
    return doc_id[found], score[found]


def corpus_statistics(docs: DataFrame, queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the number of documents that hold each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = queries.value.vocabulary
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for offset, length in slices(batch.column(0)):
                size, postings = find_postings(batch.column(0).slice(offset, length), vocabulary)
                total[:-2] += np.bincount(postings.term, minlength=len(vocabulary))
                total[-2:] += [int((size > 0).sum()), int(size.sum())]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(queries.value.vocabulary) + 2, np.int64)
    for row in rows:
        total[row["term"]] = row["n"]
    return int(total[-2]), int(total[-1]), total[:-2]


def _search_block(docs: DataFrame, items: pa.Table, item_type: str, best: int) -> DataFrame:
    """The best documents of every task for each of ``items``."""
    queries = docs.sparkSession.sparkContext.broadcast(read_queries(items))
    n_docs, n_terms, frequency = corpus_statistics(docs, queries)
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value
        plans = []
        for a, b in zip(known.edge[:-1], known.edge[1:]):
            rarest = a + np.argsort(frequency[known.term[a:b]], kind="stable")
            plans.append((known.term[rarest], weight[known.term[rarest]] * known.repeats[rarest]))
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(plans)
        held: list[tuple[np.ndarray, np.ndarray, Postings]] = []

        def search_held() -> None:
            first = np.cumsum([0] + [len(ids) for ids, _, _ in held])
            ids, size = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            doc = np.concatenate([p.doc + start for (_, _, p), start in zip(held, first)])
            term, count = (np.concatenate([getattr(p, name) for _, _, p in held]) for name in ("term", "count"))
            by_term = np.argsort(term, kind="stable")
            doc, count = doc[by_term], count[by_term]
            begin = np.searchsorted(term[by_term], np.arange(len(known.vocabulary) + 1))
            length = 75 + 25 * size * n_docs // max(1, n_terms)
            gain = 1_000_000_000 * count // (1000 * count + 12 * length[doc])
            for k, (terms, weights) in enumerate(plans):
                old_ids, old = found[k]
                floor = int(old[-1]) if len(old) == best else 0
                new_ids, new = best_documents(ids, begin, doc, gain, terms, weights, floor, best)
                both_ids, both = np.concatenate((old_ids, new_ids)), np.concatenate((old, new))
                top = np.lexsort((both_ids, -both))[:best]
                found[k] = both_ids[top], both[top]

        for batch in batches:
            for offset, length in slices(batch.column(1)):
                size, postings = find_postings(batch.column(1).slice(offset, length), known.vocabulary)
                held.append((batch.column(0).slice(offset, length).to_numpy(), size, postings))
                if sum(len(p.doc) for _, _, p in held) >= SHARD_POSTINGS:
                    search_held()
                    held = []
        if held:
            search_held()
        listed = np.repeat(np.arange(len(found)), np.array([len(ids) for ids, _ in found], np.int64))
        yield pa.RecordBatch.from_arrays(
            [known.item.take(pa.array(listed)), *(pa.array(np.concatenate([none, *(f[k] for f in found)])) for k in (0, 1))],
            names=["item_id", "doc_id", "score"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        search, f"item_id {item_type}, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                     item_text: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents for every item: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all non-ASCII
    characters, with A-Z lower-cased, compared by 64-bit hashes.  A document's
    score sums over the item's terms, repeats included, a weight that falls
    with the number of documents holding the term, times a share that rises
    with its occurrences and falls with the document's length.  All counts come
    from all documents.  Equal scores rank by ascending ``doc_id``.

    Null, empty and blank texts match nothing, and very long ones are searched
    whole.  Rows that repeat a ``doc_id`` are documents of their own; those
    without one count in the statistics but are not returned.  Rows that share
    an ``item_id`` are one item with the terms of all their different texts.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    wanted = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text")).groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    blocks = (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // (2 * BLOCK_TERMS) + 1
    item_type, found = wanted.schema["item_id"].dataType.simpleString(), None
    for k in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toArrow()
        here = _search_block(docs, part, item_type, best)
        found = here if found is None else found.union(here)
    # Tasks are joined in groups first, so that no item gathers the results of all tasks at once.
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("part", F.spark_partition_id() % 256)
    found = found.withColumn("rank", place("item_id", "part")).where(F.col("rank") <= best)
    return found.withColumn("rank", place("item_id")).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def search_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all documents for every benchmark item."""
    return search_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
