"""Benchmark decontamination with suffix arrays.

Every task turns its documents into suffix arrays over words and
binary-searches each benchmark suffix in them.  Words that no benchmark item
holds cannot be part of a match, so only runs of benchmark words enter the
array.  The benchmark travels to the tasks in blocks of bounded size; no
document is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.batches import ROW, map_texts, unwrap
from postsift.llm.wordhash import ALPHANUMERIC, find_words, word_counts

WINDOW = 10
BLOCK_BYTES = 16 << 20
PAIRS_AT_ONCE = 1 << 20

FOUND = ("n_words bigint, spans array<struct<start: int, end: int>>, "
         "matches array<struct<item_id: string, doc_word: int, item_word: int, n_words: int>>")


class Benchmark(NamedTuple):
    """A block of benchmark items as numbered words, a 0 after each item."""

    vocabulary: np.ndarray
    words: np.ndarray
    item: np.ndarray
    first: np.ndarray
    suffixes: np.ndarray
    needed: np.ndarray
    item_ids: list


def encode_benchmark(ids: list, texts: list, window: int) -> Benchmark:
    """Number the words of the items and list every suffix that can start a window."""
    found = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    vocabulary = np.unique(found.hash)
    counts = word_counts(found, len(texts))
    start = np.concatenate(([0], np.cumsum(counts + 1)))
    words = np.zeros(start[-1] + window, np.int64)
    words[np.arange(len(found.hash)) + found.row] = np.searchsorted(vocabulary, found.hash) + 1
    item = np.repeat(np.arange(len(texts)), counts + 1)
    place = np.arange(start[-1]) - start[item]
    needed = np.minimum(counts, window)[item]
    suffixes = np.flatnonzero((place + needed <= counts[item]) & (needed > 0))
    return Benchmark(vocabulary, words, item, start, suffixes, needed[suffixes], ids)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` sorted by the ``depth`` or more words that follow.

    Prefix doubling: each round sorts by pairs of ranks, so it covers twice
    as many words as the one before.
    """
    size, rank, covered = len(words), words.astype(np.int64), 1
    while True:
        ahead = np.zeros(size, np.int64)
        ahead[:max(0, size - covered)] = rank[covered:]
        key = rank * (int(rank.max(initial=0)) + 1) + ahead
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1]))) if size else 0
        covered *= 2
        if covered >= depth or not size or rank[order[-1]] == size:
            return order


def search(words: np.ndarray, order: np.ndarray, bench: Benchmark, after: bool) -> np.ndarray:
    """Where each benchmark suffix, cut to the words it needs, belongs in the suffix array."""
    low = np.zeros(len(bench.suffixes), np.int64)
    high = np.full(len(bench.suffixes), len(order), np.int64)
    width = int(bench.needed.max(initial=0))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        sign = np.zeros(len(open_), np.int64)
        for k in range(width):
            same = np.flatnonzero((sign == 0) & (k < bench.needed[open_]))
            if not same.size:
                break
            sign[same] = np.sign(words[order[middle[same]] + k] - bench.words[bench.suffixes[open_[same]] + k])
        right = (sign < 0) | (after & (sign == 0))
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def _known_runs(rank: np.ndarray, row: np.ndarray, least: int) -> np.ndarray:
    """Positions in runs of at least ``least`` known words of one document."""
    known = rank > 0
    new = np.concatenate(([True], (row[1:] != row[:-1]) | (known[1:] != known[:-1])))
    begin = np.flatnonzero(new)
    length = np.diff(np.concatenate((begin, [len(rank)])))
    return np.flatnonzero(known & np.repeat(length >= least, length))


def _longest(bench: Benchmark, text: np.ndarray, at: np.ndarray, suffix: np.ndarray,
             length: np.ndarray) -> np.ndarray:
    """Words that agree from each pair of positions on; the first ``length`` are known to."""
    length, going = length.copy(), np.arange(len(at))
    while going.size:
        a, b = text[at[going] + length[going]], bench.words[suffix[going] + length[going]]
        going = going[(a == b) & (a > 0)]
        length[going] += 1
    return length


def _pairs(low: np.ndarray, count: np.ndarray):
    """(suffix number, place in the array) of all intervals, a bounded number at a time."""
    total = np.cumsum(count)
    begin = 0
    while begin < len(count):
        base = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, base + PAIRS_AT_ONCE, "right")))
        which = np.repeat(np.arange(begin, end), count[begin:end])
        within = np.arange(len(which)) - (total[which] - count[which] - base)
        yield which, low[which] + within
        begin = end


def find_matches(texts: pa.Array, bench: Benchmark) -> tuple[np.ndarray, list[list], list[list]]:
    """Word count, hit word ranges and longest match per item for each text."""
    found = find_words(texts, ALPHANUMERIC)
    counts = word_counts(found, len(texts))
    spans: list[list] = [[] for _ in range(len(texts))]
    matches: list[list] = [[] for _ in range(len(texts))]
    if not len(found.hash) or not len(bench.suffixes):
        return counts, spans, matches
    nearest = np.searchsorted(bench.vocabulary, found.hash)
    nearest[nearest == len(bench.vocabulary)] = 0
    rank = np.where(bench.vocabulary[nearest] == found.hash, nearest + 1, 0)
    place = _known_runs(rank, found.row, int(bench.needed.min()))
    if not len(place):
        return counts, spans, matches
    # The runs one after another, with a 0 between those that do not touch.
    broken = np.concatenate(([False], (np.diff(place) > 1) | (np.diff(found.row[place]) > 0)))
    target = np.arange(len(place)) + np.cumsum(broken)
    text = np.zeros(target[-1] + 1 + WINDOW + int(bench.needed.max()), np.int64)
    text[target] = rank[place]
    source = np.zeros(len(text), np.int64)
    source[target] = place
    order = suffix_array(text[:target[-1] + 1], int(bench.needed.max()))
    low = search(text, order, bench, after=False)
    count = search(text, order, bench, after=True) - low
    first_word = np.concatenate(([0], np.cumsum(counts)))
    cover = np.zeros(len(found.hash) + 1, np.int64)
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for which, slot in _pairs(low, count):
        if not len(which):
            continue
        at, suffix = order[slot], bench.suffixes[which]
        begin = source[at]
        np.add.at(cover, begin, 1)
        np.add.at(cover, begin + bench.needed[which], -1)
        length = _longest(bench, text, at, suffix, bench.needed[which])
        row, item = found.row[begin], bench.item[suffix]
        ranked = np.lexsort((suffix, begin, -length, item, row))
        head = np.concatenate(([True], (np.diff(row[ranked]) != 0) | (np.diff(item[ranked]) != 0)))
        for k in ranked[head]:
            key = int(row[k]), int(item[k])
            value = (-int(length[k]), int(begin[k] - first_word[row[k]]), int(suffix[k] - bench.first[item[k]]))
            best[key] = min(best.get(key, value), value)
    for (row, item), (length, doc_word, item_word) in best.items():
        matches[row].append((bench.item_ids[item], doc_word, item_word, -length))
    hit = np.cumsum(cover[:-1]) > 0
    edge = np.concatenate(([True], (np.diff(found.row) != 0) | (hit[1:] != hit[:-1])))
    begin = np.flatnonzero(edge)
    end = np.concatenate((begin[1:], [len(hit)]))
    for a, b in zip(begin[hit[begin]], end[hit[begin]]):
        row = found.row[a]
        spans[row].append((int(a - first_word[row]), int(b - first_word[row])))
    return counts, spans, matches


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, window: int,
                     block_bytes: int) -> list:
    """Broadcast the benchmark in blocks of about ``block_bytes`` of text.

    The items are read one partition at a time, so the Spark driver holds one
    block and never the whole table.
    """
    spark, blocks, ids, texts, held = benchmark.sparkSession, [], [], [], 0
    items = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("string")).where(
        F.col(text).isNotNull()).distinct()
    for key, value in items.toLocalIterator():
        ids.append(key)
        texts.append(value)
        held += len(value)
        if held >= block_bytes:
            blocks.append(spark.sparkContext.broadcast(encode_benchmark(ids, texts, window)))
            ids, texts, held = [], [], 0
    if texts or not blocks:
        blocks.append(spark.sparkContext.broadcast(encode_benchmark(ids, texts, window)))
    return blocks


def _worker(block) -> Callable[[], Callable[[pa.Array], list[pa.Array]]]:
    types = [pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
             pa.list_(pa.struct([("item_id", pa.string()), ("doc_word", pa.int32()),
                                 ("item_word", pa.int32()), ("n_words", pa.int32())]))]

    def start():
        bench = block.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            counts, spans, matches = find_matches(texts, bench)
            named = [[dict(zip(("start", "end"), s)) for s in row] for row in spans], [
                [dict(zip(("item_id", "doc_word", "item_word", "n_words"), m)) for m in row]
                for row in matches]
            return [pa.array(counts, types[0]), *(pa.array(v, t) for v, t in zip(named, types[1:]))]

        return compute

    return start


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW, keep: list[str] | None = None,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Verbatim benchmark passages in every document.

    Words are runs of ASCII letters and digits and of all non-ASCII
    characters, with A-Z lower-cased.  A document word is hit when it lies in
    an occurrence of ``window`` consecutive words of an item, or of the whole
    item where that is shorter.  Adds to the struct column ``doc``:
    ``n_words``, ``n_hit``, and ``matches`` with the longest match of each
    item and its place in both texts.

    Null and empty texts have no words.  Items without words match nothing;
    repeated items count once, and so do items that share an id.  An item
    whose id is null still marks words but is not listed.
    """
    result = None
    for block in benchmark_blocks(benchmark, item_id, item_text, window, block_bytes):
        if result is None:
            result = map_texts(docs, text, FOUND, _worker(block), keep)
            continue
        # A further block reads the texts again and merges with what is known.
        more = result.select(F.struct("*").alias("_known"), F.col(f"{ROW}.`{text}`").alias("_text"))
        more = map_texts(more, "_text", FOUND, _worker(block), ["_known"])
        known = F.col(f"{ROW}._known")
        result = more.select(known[ROW].alias(ROW), "n_words", F.concat(known["spans"], "spans").alias("spans"),
                             F.concat(known["matches"], "matches").alias("matches"))
    # Ranges of different blocks may overlap: count each word once.
    ordered = F.array_sort("spans")
    hit = F.aggregate(
        ordered, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")),
        lambda a: a["n"])
    return result.select(ROW, "n_words", hit.alias("n_hit"), "matches")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without any benchmark passage, columns unchanged."""
    return unwrap(find_leaks(docs, benchmark, text).where(F.col("n_hit") == 0))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, and a digest of the items found in it."""
    # Later blocks need the text again; it is dropped right after.
    found = find_leaks(docs, benchmark, keep=["doc_id", "text"])
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull())))
    found = found.select(F.col(f"{ROW}.doc_id").alias("doc_id"), "n_words", "n_hit", items.alias("items"),
                         F.array_max(F.col("matches.n_words")).alias("longest_match"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_match")


def decontamination_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all documents for passages of the benchmark."""
    return contamination_report(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
