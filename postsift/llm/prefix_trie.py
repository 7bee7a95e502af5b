"""The trie of conversation beginnings, and what sharing them saves.

Conversations are sorted by the digests of their turns, so those that begin
alike follow each other.  Every task cuts its part into shards and writes the
trie of each as balanced parentheses: a node opens, its subtree follows, it
closes.  The closing parenthesis delimits a subtree, and sums over what lies
between come from cumulative arrays.  Nodes that reach over the border of two
shards are merged afterwards; there are no more than a conversation has turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsift.session import bounded_broadcast, materialize

DIGEST = 16
BLOCK = 64
# Turns of a shard before it is closed; a node takes about 300 bytes.
SHARD_TURNS = 1 << 18
# Conversation ids that are joined into one text before they are hashed.
ID_RANGE = 4096
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string, node binary, parent binary")


class Path(NamedTuple):
    """All conversations with the same turns: digests and words of the turns, number, smallest id, digest of the ids."""

    turns: bytes
    words: np.ndarray
    members: int
    low: int
    ends: str


class Parentheses:
    """Balanced parentheses with the least and largest excess of every block, pair of blocks, and so on."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1))
        blocks = 1 << int(np.ceil(np.log2(max(1, -(-len(opens) // BLOCK)))))
        # The padding continues the last excess, which no search looks for.
        padded = np.full(blocks * BLOCK, self.excess[-1]).astype(np.int64)
        padded[:len(opens)] = self.excess
        self.padded = padded
        self.least, self.most = [padded.reshape(-1, BLOCK).min(axis=1)], [padded.reshape(-1, BLOCK).max(axis=1)]
        while len(self.least[-1]) > 1:
            self.least.append(self.least[-1].reshape(-1, 2).min(axis=1))
            self.most.append(self.most[-1].reshape(-1, 2).max(axis=1))

    def _scan(self, start: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first place of the excess ``target`` from ``start`` to the end of its block, or -1."""
        found, open_ = np.full(len(start), -1), np.arange(len(start))
        for step in range(BLOCK):
            open_ = open_[(start[open_] + step) // BLOCK == start[open_] // BLOCK]
            if not len(open_):
                break
            hit = self.padded[start[open_] + step] == target[open_]
            found[open_[hit]] = start[open_[hit]] + step
            open_ = open_[~hit]
        return found

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where each of the parentheses that open at ``at`` closes."""
        target = self.excess[at] - 1
        close = self._scan(at, target)
        far = np.flatnonzero(close < 0)
        block, level = at[far] // BLOCK, np.full(len(far), -1)

        def holds(height: int, which: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return (self.least[height][which] <= target[far[rows]]) & (self.most[height][which] >= target[far[rows]])

        # Up to the first block on the right that holds the excess, then down to its first part that does.
        for height in range(len(self.least) - 1):
            rows = np.flatnonzero(level < 0)
            right = rows[block[rows] % 2 == 0]
            hit = right[holds(height, block[right] + 1, right)]
            block[hit], level[hit] = block[hit] + 1, height
            block[np.flatnonzero(level < 0)] //= 2
        for height in range(len(self.least) - 2, -1, -1):
            rows = np.flatnonzero(level > height)
            block[rows] *= 2
            block[rows] += ~holds(height, block[rows], rows)
        close[far] = self._scan(block * BLOCK, target[far])
        return close


def range_least(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[begin:end]`` for many ranges that are not empty."""
    height, out, level = np.log2(end - begin).astype(np.int64), np.empty(len(begin), values.dtype), 0
    while len(values) and level <= height.max(initial=0):
        rows = np.flatnonzero(height == level)
        out[rows] = np.minimum(values[begin[rows]], values[end[rows] - (1 << level)])
        values = np.minimum(values[:-(1 << level)], values[1 << level:]) if len(values) > 1 << level else values[:0]
        level += 1
    return out


def common_turns(one: bytes, two: bytes) -> int:
    """How many turns two conversations have in common at their beginning."""
    size = min(len(one), len(two))
    apart = np.frombuffer(one, np.uint8, size) != np.frombuffer(two, np.uint8, size)
    return (int(apart.argmax()) if apart.any() else size) // DIGEST


def _names(turns: bytes, depth: int) -> list[bytes]:
    """The names of the nodes from the root to ``depth`` turns."""
    running, names = hashlib.md5(usedforsecurity=False), []
    for d in range(depth + 1):
        names.append(running.copy().digest())
        running.update(turns[d * DIGEST:(d + 1) * DIGEST])
    return names


def shard_nodes(paths: list[Path], before: int, after: int) -> pa.RecordBatch:
    """The nodes of consecutive paths, with what this shard adds to each.

    ``before`` turns are common with the path before the shard, and ``after``
    with the one behind it; -1 if there is none.  Nodes so far down have a name
    by which they can be merged.
    """
    length = np.array([len(p.turns) // DIGEST for p in paths])
    shared = np.array([-1] + [common_turns(a.turns, b.turns) for a, b in zip(paths, paths[1:])])
    opened, closed = length - shared, np.append(length[:-1] - shared[1:], length[-1] + 1)
    bits = np.repeat(np.tile([True, False], len(paths)), np.stack((opened, closed), axis=1).ravel())
    total, last = int(opened.sum()), np.cumsum(opened) - 1
    order = np.arange(total)
    depth = order - np.repeat(last + 1 - opened, opened) + np.repeat(shared + 1, opened)
    words = np.concatenate([[0], paths[0].words, *(p.words[s:] for p, s in zip(paths[1:], shared[1:]))]).astype(np.int64)
    members, low = np.zeros(total + 1, np.int64), np.full(total, np.iinfo(np.int64).max)
    members[last + 1], low[last] = [p.members for p in paths], [p.low for p in paths]

    at = np.flatnonzero(bits)
    close = Parentheses(bits).find_close(at)
    end = order + (close - at + 1) // 2
    leaf = np.concatenate(([0], np.cumsum(bits & ~np.append(bits[1:], False))))
    n_leaves = leaf[close + 1] - leaf[at]
    # The last path of a shard goes on in the next one, if that begins with all of it.
    on_last = end == total
    n_leaves[on_last] -= int(after == length[-1])
    n_convs = np.cumsum(members)[end] - np.cumsum(members)[order]
    conv_id = range_least(low, order, end)
    # A node counts once, in the shard where it comes up first.
    new = order > before
    saved = np.concatenate(([0], np.cumsum((n_convs - new) * words)))
    place = depth * (total + 1) + order
    sorted_places = np.sort(place)
    parent = sorted_places[np.maximum(0, np.searchsorted(sorted_places, place - total - 1) - 1)] % (total + 1)
    parent[0] = -1
    n_children = np.bincount(parent[1:][new[1:]], minlength=total)

    name: dict[int, bytes] = {}
    for path, nodes, reach in ((paths[0], order[:before + 1], before), (paths[-1], np.flatnonzero(on_last)[:after + 1], after)):
        name |= zip(nodes.tolist(), _names(path.turns, reach))
    ends = dict(zip(last.tolist(), (p.ends for p in paths)))
    above = [None if p < 0 else name.get(p) for p in parent.tolist()]
    return pa.RecordBatch.from_arrays([
        pa.array(conv_id), pa.array(depth), pa.array(conv_id[parent], mask=parent < 0), pa.array(n_convs), pa.array(n_children),
        pa.array(n_leaves), pa.array(saved[end] - saved[order]), pa.array([ends.get(k) for k in range(total)], pa.string()),
        pa.array([name.get(k) for k in range(total)], pa.binary()), pa.array(above, pa.binary())],
        names=[column.split()[0] for column in NODE.split(", ")])


def _read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    """Rows with the same turns, which follow each other, become one path; their ids are hashed one after another."""
    held, ids = None, None
    for batch in batches:
        words = batch.column(1)
        for k, (turns, members, low, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 2, 3, 4)))):
            if held is not None and held.turns == turns:
                ids.update(b"," + text.encode())
                held = held._replace(members=held.members + members, low=min(held.low, low))
                continue
            if held is not None:
                yield held._replace(ends=ids.hexdigest())
            ids = hashlib.sha256(text.encode())
            held = Path(turns, words[k].values.to_numpy(), members, low, "")
    if held is not None:
        yield held._replace(ends=ids.hexdigest())


def _conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(path, words, members, low, ids), with the ids of at most ``ID_RANGE`` conversations in a row."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    # A turn is 36 bytes here, whatever its text.
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.col("turns.digest"), "")).alias("path")
    part = F.floor(F.col("conv_id") / ID_RANGE).alias("part")
    return ordered.select("conv_id", path, F.col("turns.words").alias("words"), part).groupBy("path", "part").agg(
        F.first("words").alias("words"), F.count("*").alias("members"), F.min("conv_id").alias("low"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node at depth d stands for the first d turns of its members.  Returns
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree), ``saved_tokens`` (words that need not be read again where
    members share them, over the subtree) and ``ends_sha256`` (digest of the
    ascending ids of members with no further turn).

    Turns are ordered by ``turn``, null first; equal numbers, repeated rows
    included, are turns of their own in a fixed order.  Null roles and texts
    count as empty, and rows without ``conv_id`` are left out.
    ``conversations`` (conv_id) adds some that may have no turns.  Without any
    conversation there are no nodes.  Of long texts only a digest is kept.
    """
    paths = _conversation_paths(turns, conversations)
    paths = materialize(paths.repartitionByRange("path").sortWithinPartitions("path", "part").select(
        "path", "words", "members", "low", "ids"))
    # Two paths for each task tell what it has in common with its neighbours.
    borders = sorted((r["task"], bytes(r["first"]), bytes(r["last"])) for r in paths.groupBy(
        F.spark_partition_id().alias("task")).agg(F.min("path").alias("first"), F.max("path").alias("last")).collect())
    common = [-1, *(common_turns(a[2], b[1]) for a, b in zip(borders, borders[1:])), -1]
    sides = {border[0]: (common[k], common[k + 1]) for k, border in enumerate(borders)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = sides.get(TaskContext.get().partitionId(), (-1, -1))
        held: list[Path] = []
        size = 0
        for path in _read_paths(batches):
            if size >= shard_turns:
                border = common_turns(held[-1].turns, path.turns)
                yield shard_nodes(held, before, border)
                held, size, before = [], 0, border
            held.append(path)
            size += len(path.words) + 1
        if held:
            yield shard_nodes(held, before, after)

    nodes = materialize(paths.mapInArrow(build, NODE))
    spine = nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *[F.sum(c).alias(c) for c in SUMS],
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent"))
    spine = materialize(spine)
    merged = nodes.where("node is null").drop("node").unionByName(
        spine.drop("node").withColumn("parent_conv_id", F.lit(None).cast("long")))
    above = bounded_broadcast(spine.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    return merged.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), *SUMS,
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"))
