"""Token ids of a corpus in bit- or byte-plane blocks.

A table of segments holds the ids of consecutive documents.  Inside a segment
the ids lie in blocks of a fixed size; each block is transposed, so that equal
bit (or byte) positions of all ids follow each other, and every plane is
compressed on its own.  The segment's row is its index: which documents it
holds, how long they are, and the size of each block.  Spark's own writer
commits the files, so lost or repeated tasks leave no half-written output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.llm.batches import slices
from postsift.llm.piece_table import PieceTable, in_order
from postsift.llm.wordhash import classify, hash_spans, text_buffer
from postsift.session import job_dir

END_OF_TEXT = 2
BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
JOINED_PIECES = 1 << 8

# 1 blank, 2 ASCII letter, 3 other visible ASCII, 0 the rest.
_CLASSES = bytes(1 if c == 32 else 2 if c < 128 and chr(c).isalpha() else 3 if 33 <= c < 127 else 0
                 for c in range(256))


class PieceEncoder:
    """A byte-level BPE tokenizer that encodes each distinct piece of text once.

    The split pattern of these tokenizers always breaks before a blank that
    stands between visible text and a letter, so the ids of the pieces between
    such places, one after another, are the ids of the text.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(tokenizer_file), PieceTable()
        self.tokenizer.encode_special_tokens = True
        # Every character of a byte-level token stands for one byte.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray,
                open_ended: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces and how many each has.

        Pieces that break off on both sides are joined and encoded together;
        the bytes of their tokens tell where each one ends.
        """
        raw = data.tobytes()
        alone, joined = np.flatnonzero(open_ended), np.flatnonzero(~open_ended)
        ids, size = self._ids([raw[a:b].decode() for a, b in zip(start[alone].tolist(), end[alone].tolist())])
        parts, order, sizes = [ids], [alone, joined], [size]
        for k in range(0, len(joined), JOINED_PIECES):
            a, b = start[joined[k:k + JOINED_PIECES]], end[joined[k:k + JOINED_PIECES]]
            text = b"".join([raw[i:j] for i, j in zip(a.tolist(), b.tolist())])
            ids, _ = self._ids([text.decode()])
            last = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(b - a)) + 1
            parts.append(ids)
            sizes.append(np.diff(last, prepend=0))
        return in_order(np.concatenate(parts), np.concatenate(sizes), np.argsort(np.concatenate(order)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        kind = classify(data, _CLASSES)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = (kind[1:-1] == 1) & (kind[2:] == 2) & (kind[:-2] >= 2)
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        # The first piece of a text follows nothing, and white space at the end of one could run on.
        open_ended = (kind[start] != 1) | (kind[np.minimum(start + 1, len(data) - 1)] != 2) | (kind[end - 1] < 2)
        ids, size = self.known.lookup(hash_spans(data, start, end), lambda new: self._encode(
            data, start[new], end[new], open_ended[new]))
        row = np.searchsorted(offsets, start, "right") - 1
        return ids, np.bincount(row, size, len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that later tasks know the pieces of earlier ones."""
    return PieceEncoder(tokenizer_file)


def pack(ids: np.ndarray, planes: str = "byte") -> list[bytes]:
    """Compressed planes of a block, from the lowest byte or bit up; empty planes are left out at the top."""
    columns = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if planes == "bit":
        rows = np.packbits(np.unpackbits(columns, axis=1, bitorder="little"), axis=0)
    else:
        rows = columns
    used = np.flatnonzero(rows.any(axis=0))
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(np.ascontiguousarray(rows[:, k]).tobytes()) for k in range(used[-1] + 1 if len(used) else 0)]


def unpack(planes: list[bytes], size: int, kind: str = "byte") -> np.ndarray:
    """The ids of a block again."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(expand(p), np.uint8) for p in planes]
    columns = np.zeros((size, 32 if kind == "bit" else 4), np.uint8)
    for k, row in enumerate(rows):
        columns[:, k] = np.unpackbits(row, count=size) if kind == "bit" else row
    if kind == "bit":
        columns = np.packbits(columns, axis=1, bitorder="little")
    return columns.reshape(-1).view("<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int | None = END_OF_TEXT, planes: str = "byte", block_ids: int = BLOCK_IDS,
                 segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every text and write the ids in ascending order of ``doc_id``.

    A null text has no ids of its own; ``end_id`` follows each document.
    Rows that repeat a ``doc_id`` are kept as documents of their own, in any
    order among themselves.
    """
    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    id_type = ordered.schema["doc_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = shared_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        held_ids: list[np.ndarray] = []
        held_docs: list[pa.Array] = []
        held_sizes: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(held_ids)
            blocks = [ids[k:k + block_ids] for k in range(0, len(ids), block_ids)]
            keys, sizes = pa.concat_arrays(held_docs), pa.array(np.concatenate(held_sizes))
            listed = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()),
                                              pa.StructArray.from_arrays([keys, sizes], ["doc_id", "n_tokens"]))
            rows = [{"n_ids": len(b), "planes": pack(b, planes)} for b in blocks]
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()),
                pa.array([planes]), listed,
                pa.array([rows], pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))]))),
            ], names=["shard", "segment", "n_ids", "kind", "docs", "blocks"])

        for batch in batches:
            for offset, length in slices(batch.column(1)):
                ids, sizes = encoder.encode(batch.column(1).slice(offset, length))
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(sizes), end_id)
                    sizes = sizes + 1
                held_ids.append(ids)
                held_docs.append(batch.column(0).slice(offset, length))
                held_sizes.append(sizes)
                if sum(map(len, held_ids)) >= segment_ids:
                    yield flush()
                    number += 1
                    held_ids, held_docs, held_sizes = [], [], []
        if held_docs:
            yield flush()

    ordered.mapInArrow(segments, f"""shard int, segment int, n_ids bigint, kind string,
        docs array<struct<doc_id: {id_type}, n_tokens: bigint>>,
        blocks array<struct<n_ids: int, planes: array<binary>>>""").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document's ids as little-endian 32-bit integers, with its place in the files."""
    segments = spark.read.parquet(path)
    id_type = segments.schema["docs"].dataType.elementType["doc_id"].dataType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard, segment, kind, docs, blocks = (batch.column(c)[k] for c in range(5))
                ids = np.concatenate([np.zeros(0, "<u4")] + [
                    unpack(b["planes"], b["n_ids"], kind.as_py()) for b in blocks.as_py()])
                keys, sizes = docs.values.field("doc_id"), docs.values.field("n_tokens").to_numpy()
                end = np.cumsum(sizes)
                raw = pa.py_buffer(ids.tobytes())
                values = pa.Array.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(np.concatenate(([0], end * 4)).astype(np.int32)), raw])
                yield pa.RecordBatch.from_arrays([
                    keys, pa.array(np.full(len(sizes), shard.as_py(), np.int32)),
                    pa.array(np.full(len(sizes), segment.as_py(), np.int32)), pa.array(end - sizes), pa.array(sizes),
                    values], names=["doc_id", "shard", "segment", "offset", "n_tokens", "ids"])

    return segments.select("shard", "segment", "kind", "docs", "blocks").mapInArrow(
        documents, f"doc_id {id_type}, shard int, segment int, offset bigint, n_tokens bigint, ids binary")


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids lie before each segment, from the headers alone."""
    headers = spark.read.parquet(path).select("shard", "segment", "n_ids")
    # One row per shard is summed up in order; within shards the sums run side by side.
    shards = headers.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = shards.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("segment")) - F.col("n_ids")
    return headers.withColumn("inside", inside).join(before, "shard").select(
        "shard", "segment", (F.col("before") + F.col("inside")).alias("segment_start"))


def token_report(docs: DataFrame, path: str, tokenizer_file: str) -> DataFrame:
    """Write the corpus as token files and describe each document from what they hold."""
    write_tokens(docs, path, tokenizer_file)
    spark = docs.sparkSession
    read = read_tokens(spark, path).select(
        "doc_id", "shard", "segment", "offset", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return read.join(segment_starts(spark, path), ["shard", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def token_files_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into token files and read them back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_report(spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "tokens"), tokenizer)
