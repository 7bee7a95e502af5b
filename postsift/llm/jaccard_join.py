"""Exact similarity join of documents in the metric space of Jaccard distance.

Texts that share nothing lie at distance one from each other, so a pivot can
only tell apart documents in its neighbourhood.  The join therefore starts
from regions that cannot separate a linked pair (``region_keys``).  Each region
takes pivots, and members linked to one belong to its component.  What is still
divided goes on, with more pivots, without pairs that are decided: those of a
former pivot, those inside one component, and those that the distance of their
parities, a lower bound of their own, keeps apart.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.batches import ROW, map_texts
from postsift.llm.components import connected_components
from postsift.llm.wordhash import NON_SPACE, combine, find_words, mix
from postsift.session import materialize

SIZE_STEP = 1.5
# 64-bit words of the parity bits that stand for a set, and of their short form.
PARITY_WORDS = 32
SHORT_WORDS = 4
# Pairs that are broadcast at once to fetch their sets, and how many times the stored sets are read for that.
PAIRS_AT_ONCE = 1 << 17
MOST_READS = 32
# Shingles that pairs may always send at once.
LEAST_SENT = 1 << 23
# Bytes of text whose shingles a task holds at a time; they and their regions take many times that.
SLICE_BYTES = 1 << 20
# Standard deviations of the number of empty blocks to allow for.
EMPTY_MARGIN = 1.0


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    words = find_words(texts, NON_SPACE)
    edge = np.searchsorted(words.row, np.arange(len(texts) + 1))
    runs = combine(words.hash, size)
    out = []
    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
        if b - a >= size:
            values = np.sort(runs[a:b - size + 1])
            out.append(values[np.concatenate(([True], values[1:] != values[:-1]))])
        else:
            out.append(combine(words.hash[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


@lru_cache(maxsize=1024)
def block_count(differences: int, members: float) -> tuple[int, int]:
    """Blocks for sets of at least ``members`` shingles, and how many of them may be empty."""
    spare = differences // 50
    for _ in range(20):
        blocks = differences + 1 + spare
        empty = blocks * float(np.exp(-members / blocks))
        spare = max(differences // 50, int(empty + EMPTY_MARGIN * empty ** 0.5))
    return differences + 1 + spare, spare


def region_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the regions a set lies in; linked sets that differ share at least one.

    Sets of a size class are cut into blocks by hash range, more blocks than
    two linked sets of that class can have differences, so one block is the
    same in both.  A set also enters the higher classes in which the threshold
    lets it have partners.  There are spare blocks for those that stay empty by
    chance.  Sets with more empty ones add keys of single shingles, as their
    common blocks might all be empty.
    """
    n, keys = len(shingles), []
    level = int(np.floor(np.log(max(n, 1)) / np.log(SIZE_STEP) + 1e-9))
    for step in count(level):
        low, high = SIZE_STEP ** step, SIZE_STEP ** (step + 1)
        if n < low * percent / 100 - 1:
            break
        # |A| + |B| = union + intersection, with intersection >= percent % of the union.
        differences = int(2 * high / (100 + percent) * (100 - percent) + 1e-9)
        if not differences or not n:
            continue
        blocks, spare = block_count(differences, low * percent / 100)
        block = ((shingles >> np.uint64(40)) * np.uint64(blocks)) >> np.uint64(24)
        first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        salt = np.uint64(step << 32)
        keys.append(mix(np.add.reduceat(mix(shingles), first) + mix(block[first] + salt)))
        if blocks - len(first) > spare:
            keys.append(mix(shingles[:differences + 1] ^ mix(np.array([salt + np.uint64(1 << 63)]))))
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _names(sets: list[np.ndarray]) -> pa.Array:
    """A hash of every whole set."""
    return pa.array(mix(np.array([np.add.reduce(mix(s)) + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64))


def _describe(size: int, percent: int | None = None) -> Callable:
    """Size and name of every set, and its regions if ``percent`` is given."""
    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = shingle_sets(texts, size)
            described = [pa.array([len(s) for s in sets], pa.int64()), _names(sets)]
            return described if percent is None else [*described, _lists([region_keys(s, percent) for s in sets])]

        return compute

    return start


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of 2,048 groups of shingles, whether the set holds an odd number of them.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    odd = np.bincount((shingles & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _shingles(size: int) -> Callable:
    def compute(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, size)
        return [_names(sets), _lists(sets), _lists([parity(s) for s in sets])]

    return lambda: compute


def _merge_equal_regions(members: DataFrame) -> DataFrame:
    """One region (region, name, n) of those that hold the same ``n`` sets."""
    drawn = members.groupBy("region").agg(F.count("*").alias("n"), F.min("name").alias("low"), F.bit_xor(
        F.xxhash64("name")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "name")).alias("y"))
    kept = drawn.groupBy("n", "low", "x", "y").agg(F.min("region").alias("region")).select("region", "n")
    return members.select("region", "name").join(kept, "region")


def _nearest_hubs(members: DataFrame) -> DataFrame:
    """(a, b): every set with a first pivot.

    The pivot is the one among all sets that share a region with it which
    meets the most others; in a group of edited copies that is the text they
    come from.
    """
    weight = members.groupBy("name").agg(F.sum("n").alias("weight"))
    weighed = members.select("region", "name").join(weight, "name")
    best = weighed.groupBy("region").agg(F.max(F.struct("weight", "name")).alias("best"))
    own = weighed.join(best, "region").groupBy("name").agg(F.max("best")["name"].alias("b"))
    return own.where("name <> b").select(F.least("name", "b").alias("a"), F.greatest("name", "b").alias("b")).distinct()


def _within_reach(bits: Column, percent: int) -> Column:
    """Whether ``x`` and ``y`` can be linked, given the number of bits in which their parities differ.

    Parities lie no further apart than the sets themselves, and linked sets
    of these sizes differ in a limited number of shingles.
    """
    apart = F.greatest(bits, F.abs(F.col("x.size") - F.col("y.size")))
    return apart * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)


def _linked(pairs: DataFrame, facts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough."""
    differing = F.zip_with("x.parity", "y.parity", lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    bits = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    near = materialize(pairs.alias("p").join(facts.alias("x"), F.col("p.a") == F.col("x.name")).join(
        facts.alias("y"), F.col("p.b") == F.col("y.name")).where(_within_reach(bits, percent)).select(
            "a", "b", (F.col("x.size") + F.col("y.size")).alias("size"), F.xxhash64("a", "b").alias("drawn")))
    # Every pair sends its two sets.  The pairs go in parts, so that a quarter of the stored sets' size is sent at once.
    n, size = near.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    stored = facts.agg(F.sum("size")).first()[0] or 0
    parts = min(max(size // max(stored // 4, LEAST_SENT), n // PAIRS_AT_ONCE) + 1, MOST_READS)
    small = n <= parts * PAIRS_AT_ONCE
    if not small:
        # The stored sets are shuffled, too, each time.
        parts = 2
    found = []
    for part in range(parts):
        sides = near.where(F.pmod("drawn", F.lit(parts)) == part).select(
            F.struct("a", "b").alias("pair"), F.explode(F.array("a", "b")).alias("name"))
        both = sets.select("name", "shingles").join(F.broadcast(sides) if small else sides, "name").groupBy("pair").agg(
            F.collect_set("shingles").alias("s"))
        common = F.size(F.array_intersect(F.col("s")[0], F.col("s")[1]))
        union = F.size(F.col("s")[0]) + F.size(F.col("s")[1]) - common
        found.append(materialize(both.where(common * F.lit(100) >= union * F.lit(percent)).select("pair.a", "pair.b")))
    return reduce(DataFrame.union, found)


def _join_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """(name, root) after the components at both ends of every link have become one."""
    if links.isEmpty():
        return roots
    ends = links.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b").select(
        F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    merged = connected_components(ends).toDF("root", "new_root")
    return materialize(roots.join(merged, "root", "left").select("name", F.coalesce("new_root", "root").alias("root")))


def _link_regions(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(name, root): the component of every set that shares a region.

    Each round takes pivots in every region and compares them with the members
    of other components.  Then all pairs of a pivot are decided, so it leaves
    the region, and a region whose members are all in one component is done.
    The others go on with four times as many pivots, until none is left.
    """
    facts = materialize(sets.select("name", F.size("shingles").alias("size"), "parity").distinct())
    # Parities of fewer groups follow from those of more.
    words = [reduce(Column.bitwiseXOR, [F.col("parity")[i] for i in range(k, PARITY_WORDS, SHORT_WORDS)]).alias(f"p{k}")
             for k in range(SHORT_WORDS)]
    short = materialize(facts.select("name", "size", *words))
    bits = sum((F.bit_count(F.col(f"x.p{k}").bitwiseXOR(F.col(f"y.p{k}"))) for k in range(SHORT_WORDS)), F.lit(0))
    roots = _join_components(facts.select("name", F.col("name").alias("root")), _linked(
        _nearest_hubs(members), facts, sets, percent))
    left, pivots = members.select("region", "name"), 4
    while True:
        rooted = left.join(roots, "name")
        divided = rooted.groupBy("region").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max(
            "root").alias("high")).where("low <> high").select("region", "n")
        is_pivot = F.pmod(F.xxhash64(F.lit(pivots), "name"), F.col("n")) < pivots
        left = materialize(rooted.join(divided, "region").select("region", "name", "root", is_pivot.alias("pivot")))
        if left.isEmpty():
            return roots
        known = left.join(short, "name")
        once = F.expr("x.root <> y.root and (not x.pivot or x.name < y.name)")
        pairs = known.alias("x").join(known.where("pivot").alias("y"), (F.col("x.region") == F.col("y.region")) & once
                                      & _within_reach(bits, percent)).select(
            F.least("x.name", "y.name").alias("a"), F.greatest("x.name", "y.name").alias("b")).distinct()
        roots = _join_components(roots, _linked(pairs, facts, sets, percent))
        left, pivots = left.where("not pivot").select("region", "name"), pivots * 4


def similarity_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 3,
                          percent: int = 90) -> DataFrame:
    """Component of every document under links of at least ``percent`` % Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links.  Words are split at ASCII white space, A-Z are
    lower-cased, and a text of fewer than ``size`` words is one shingle.  Null
    and blank texts have no shingles and link with nothing; equal texts link.
    Rows that repeat an id are returned as often as they come, each with the
    component of its own text.  Null ids are never the smallest.  The time
    grows in proportion to the length of a text.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be over 0 and at most 100, not {percent}")
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    described = materialize(map_texts(keyed, "text", "n_shingles bigint, name bigint", _describe(size), ["doc_id"],
                                      SLICE_BYTES).select(
        f"{ROW}.doc_id", "n_shingles", "name"))
    filled = described.where("n_shingles > 0")
    # Equal sets are one point of the space from here on.
    firsts = filled.groupBy("name").agg(F.min("doc_id").alias("first_id"))
    # Dealt out by region once, for finding the shared regions and for their members.
    # The keys outweigh the texts, so they are made here and stored nowhere else.
    inside = map_texts(keyed, "text", "n_shingles bigint, name bigint, regions array<bigint>", _describe(size, percent),
                       ["doc_id"], SLICE_BYTES).select("name", F.explode("regions").alias("region")).repartition("region")
    shared = inside.groupBy("region").agg(F.min("name").alias("low"), F.max("name").alias("high")).where(
        "low <> high").select("region")
    members = materialize(_merge_equal_regions(materialize(inside.join(shared, "region").distinct())))
    points = members.select("name").distinct().join(firsts, "name")
    # An id may have several texts; only those of the set itself count.
    texts = keyed.join(points.select(F.col("first_id").alias("doc_id"), "name"), "doc_id").withColumn(
        "version", F.xxhash64("text")).dropDuplicates(["doc_id", "name", "version"])
    sets = materialize(map_texts(texts, "text", "found bigint, shingles array<bigint>, parity array<bigint>", _shingles(
        size), ["name"], SLICE_BYTES).where(f"found = {ROW}.name").select(f"{ROW}.name", "shingles", "parity"))
    roots = _link_regions(members, sets, percent)
    named = firsts.join(roots, "name", "left").select(
        "name", "first_id", F.coalesce("root", "name").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = named.join(smallest, "root").select("name", "component_id")
    return described.join(found, "name", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def jaccard_join_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose word triples agree to 90 percent or more."""
    return similarity_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
