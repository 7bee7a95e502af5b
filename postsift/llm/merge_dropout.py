"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

Merges are taken from an agenda, best first.  For every occurrence of a piece
of text a keyed hash decides which candidate merges are skipped, so the same
seed always gives the same segmentation and other seeds give others.  Ids are
computed once for each short piece and each choice of skipped merges.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from postsift.llm.batches import ROW, map_texts
from postsift.llm.piece_table import PieceTable, in_order
from postsift.llm.wordhash import hash_spans, mix, text_buffer

DROPOUT = 0.1
# Bytes from which on a piece is segmented anew each time it occurs.
LONG_PIECE = 256
_SPACE = "▁"
# Stands for a space mark in the text itself; no text and no piece of a model can hold it.
_MARK = "\ud800"
# Bytes of text encoded at a time; new pieces take many times their length while they are segmented.
SLICE_BYTES = 4 << 20


class MergeCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str, dropout: float = DROPOUT, seed: int = 0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.dropout, self.seed = dropout, seed
        self.known, self.score, self.id, self.bytes_id = PieceTable(), {}, {}, {}
        self.raw: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.raw.append(bytes([int(piece[3:5], 16)]))
                self.bytes_id[self.raw[-1][0]] = i
            elif model.is_control(i) or model.is_unknown(i):
                self.raw.append(b"")
            else:
                self.raw.append(piece.replace(_SPACE, " ").encode())
                self.score[piece], self.id[piece] = -model.get_score(i), i

    def _next_skip(self, occurrence: np.ndarray, number: int) -> np.ndarray:
        """How many candidate merges are kept before the next one is skipped, each skipped with the same chance."""
        if self.dropout >= 1:
            return np.zeros(len(occurrence), np.int64)
        drawn = mix(occurrence + np.uint64((number + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) >> np.uint64(11)
        return (np.log((drawn + 0.5) / 2.0 ** 53) / np.log1p(-self.dropout)).astype(np.int64)

    def _skips(self, occurrence: np.ndarray) -> Iterator[int]:
        """The candidate merges that one occurrence leaves out, in ascending order without end."""
        at = -1
        for number in count():
            at += 1 + int(self._next_skip(occurrence, number)[0])
            yield at

    def segment(self, text: str, skipped: Iterable[int] = ()) -> tuple[int, list[int]]:
        """Number of candidate merges, and ids, of one piece of text in which blanks stand only at the beginning.

        ``skipped`` has the candidates to leave out in ascending order, numbered as they come up.
        """
        # A space mark in the text itself is kept apart from blanks and written as bytes.
        part = [_SPACE if c == " " else "" if c == _SPACE else c for c in text]
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        agenda: list[tuple[float, int, int, str]] = []
        score = self.score

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(part) and part[left] and part[right]:
                merged = part[left] + part[right]
                if merged in score:
                    heapq.heappush(agenda, (score[merged], left, right, merged))

        for k in range(len(part) - 1):
            propose(k, k + 1)
        alive, tried = [True] * len(part), 0
        skips = iter(skipped)
        skip = next(skips, -1)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            if not (alive[left] and alive[right]) or after[left] != right or part[left] + part[right] != merged:
                continue
            tried += 1
            if tried - 1 == skip:
                skip = next(skips, -1)
                continue
            part[left], alive[right], after[left] = merged, False, after[right]
            if after[right] < len(part):
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        return tried, self._ids(piece for k, piece in enumerate(part) if alive[k])

    def segment_short(self, text: str, skipped: Iterable[int] = ()) -> tuple[int, list[int]]:
        """The same as ``segment``, faster for words and slow for very long pieces.

        The few neighbours are kept in a list and searched for the best merge.
        """
        part = [_SPACE if c == " " else _MARK if c == _SPACE else c for c in text]
        score, never, tried = self.score.get, float("inf"), 0
        ranks = [score(a + b, never) for a, b in zip(part, part[1:])]
        skips = iter(skipped)
        skip = next(skips, -1)
        while ranks and (best := min(ranks)) < never:
            k = ranks.index(best)
            tried += 1
            if tried - 1 == skip:
                skip = next(skips, -1)
                ranks[k] = never
                continue
            merged = part[k] = part[k] + part.pop(k + 1)
            del ranks[k]
            if k:
                ranks[k - 1] = score(part[k - 1] + merged, never)
            if k < len(ranks):
                ranks[k] = score(merged + part[k + 1], never)
        return tried, self._ids(part)

    def _ids(self, pieces: Iterable[str]) -> list[int]:
        """Ids of the pieces; those that the model lacks are written as bytes."""
        ids = []
        for piece in pieces:
            if piece in self.id:
                ids.append(self.id[piece])
            else:
                ids += [self.bytes_id[b] for b in (_SPACE if piece in ("", _MARK) else piece).encode()]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        spaced = pc.binary_join_element_wise(" ", pc.fill_null(texts.cast(pa.string()), ""), "")
        spaced = pc.if_else(pc.equal(spaced, " "), "", spaced)
        data, offsets = text_buffer(spaced)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        # No piece of such models goes on after a blank that follows text.
        blank = data == 32
        cut = blank & ~np.concatenate(([False], blank[:-1]))
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(cut)
        end, raw = np.append(start[1:], len(data)), data.tobytes()
        hashes = hash_spans(data, start, end)
        row = np.searchsorted(offsets, start, "right") - 1
        # The text and the place in it decide what is skipped in each occurrence.
        whole = np.zeros(len(texts), np.uint64)
        np.add.at(whole, row, hashes)
        place = (start - offsets[row]).astype(np.uint64)
        occurrence = mix(whole[row] + mix(place + np.uint64(self.seed)))
        runs, sizes, run_of, known = [], [], np.zeros(len(start), np.int64), 0
        long = (end - start > LONG_PIECE) & (self.dropout > 0)
        # Long pieces seldom repeat and leave out many merges, all in one go.
        for at in np.flatnonzero(long):
            _, ids = self.segment(raw[start[at]:end[at]].decode(), self._skips(occurrence[at:at + 1]))
            runs.append(np.array(ids, np.uint32))
            sizes.append(np.array([len(ids)]))
            run_of[at] = known
            known += 1
        active = np.flatnonzero(~long)
        key, skips = hashes[active], np.zeros((len(active), 0), np.int64)
        while len(active):
            def segment_new(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                at = active[new]
                found = [(self.segment if b - a > LONG_PIECE else self.segment_short)(raw[a:b].decode(), left_out)
                         for a, b, left_out in zip(start[at].tolist(), end[at].tolist(), skips[new].tolist())]
                return (np.fromiter(chain.from_iterable((tried, *ids) for tried, ids in found), np.uint32),
                        np.array([len(ids) + 1 for _, ids in found], np.int64))

            ids, size = self.known.lookup(key, segment_new)
            first = np.cumsum(size) - size
            runs.append(np.delete(ids, first))
            sizes.append(size - 1)
            run_of[active] = known + np.arange(len(active))
            known += len(active)
            if not self.dropout:
                break
            # Candidates up to the last one left out are settled; another may be left out after it.
            skip = self._next_skip(occurrence[active], skips.shape[1])
            if skips.shape[1]:
                skip += skips[:, -1] + 1
            again = skip < ids[first]
            active, skips = active[again], np.column_stack((skips[again], skip[again]))
            key = mix(key[again] + skip[again].astype(np.uint64) + np.uint64(1))
        ids, size = in_order(np.concatenate(runs), np.concatenate(sizes), run_of)
        return ids, np.bincount(row, size, len(texts)).astype(np.int64)

    def decode(self, ids: list[int]) -> str:
        """The text again, exactly."""
        return b"".join(map(self.raw.__getitem__, ids))[1:].decode()


@lru_cache(maxsize=1)
def shared_codec(model_file: str, dropout: float, seed: int) -> MergeCodec:
    """One codec for all tasks of a Python worker, so that later tasks know the pieces of earlier ones."""
    return MergeCodec(model_file, dropout, seed)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", dropout: float = DROPOUT, seed: int = 0,
                     keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` and ``lossless`` to the struct column ``doc``.

    ``lossless`` tells whether decoding the ids gave back the text.  Null and
    empty texts have no ids.  Equal texts get equal ids.
    """
    def start():
        codec = shared_codec(model_file, dropout, seed)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids, size = codec.encode(texts)
            offsets = np.concatenate(([0], np.cumsum(size)))
            same = [codec.decode(ids[a:b].tolist()) == (t or "") for a, b, t in zip(offsets[:-1], offsets[1:], texts.to_pylist())]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
            return [lists, pa.array(same, pa.bool_())]

        return compute

    return map_texts(docs, text, "ids array<int>, lossless boolean", start, keep, SLICE_BYTES)


def encoding_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents with merge dropout and decode them again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_documents(docs, model, keep=["doc_id"]).select(f"{ROW}.doc_id", "ids", "lossless")
