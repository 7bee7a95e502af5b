"""Log-probabilities of whole texts under a log-bilinear model, and under smoothed word counts.

The model predicts the type of every token from the types of the two before
it.  Frequent words are types of their own; all others share a type with the
words of the same ending, and within it a word counts by its smoothed
frequency.  Every task trains on its own texts with noise-contrastive
estimation, which needs no sum over all types, and the parameters of all tasks
are averaged after each round.  For scoring, matrix products over whole batches
of contexts give the sums that make the probabilities add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.batches import ROW, map_texts, slices
from postsift.llm.wordhash import NON_SPACE, find_words, mix, text_buffer
from postsift.session import materialize

# Words with a type of their own, and types that the others share by their ending.
WORD_TYPES, ENDINGS = 447, 64
WIDTH = 16
NOISE = 32
BATCH = 4096
RATE = 0.05
ROUNDS = 4
# Words whose counts every task holds, 16 bytes each; rarer ones are looked up by a join.
FREQUENT_WORDS = 1 << 20
END = np.uint64(0x5E0F7E47)
# Parameters travel in this many parts, so that as many tasks can average them.
PARTS = 64


class Tokens(NamedTuple):
    """Tokens of some texts in reading order, an end after each text: row of the text, hash, ending."""

    row: np.ndarray
    hash: np.ndarray
    ending: np.ndarray


class Parameters(NamedTuple):
    """Vectors of the types as last and last but one token and as target, the bias of each target, and how far each has moved."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    context_moved: np.ndarray
    target_moved: np.ndarray
    bias_moved: np.ndarray


class Lookup(NamedTuple):
    """What a task needs to score tokens: sorted word types, the most frequent words with their counts, and type totals."""

    typed: np.ndarray
    frequent: np.ndarray
    count: np.ndarray
    type_count: np.ndarray
    ending_total: np.ndarray


class LanguageModel(NamedTuple):
    """Counts of all training tokens (token, n), their totals, and the fitted model."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lookup: Lookup
    parameters: Parameters


def tokenize(texts: pa.Array) -> Tokens:
    """White-space separated words with A-Z lower-cased, and one end after each text."""
    words, (data, _) = find_words(texts, NON_SPACE), text_buffer(texts)
    stop = np.searchsorted(words.row, np.arange(len(texts)), "right")
    last, previous = (data[k].astype(np.uint64) for k in (words.end - 1, np.maximum(words.end - 2, words.start)))
    ending = (mix(last << np.uint64(8) | previous) % np.uint64(ENDINGS)).astype(np.int64)
    return Tokens(np.insert(words.row, stop, np.arange(len(texts))), np.insert(words.hash, stop, END), np.insert(ending, stop, 0))


def token_types(tokens: Tokens, typed: np.ndarray) -> np.ndarray:
    """The type of every token: 0 for the end, then the typed words, then the endings."""
    at = np.minimum(np.searchsorted(typed, tokens.hash), max(0, len(typed) - 1))
    known = typed[at] == tokens.hash if len(typed) else np.zeros(len(at), bool)
    return np.where(tokens.hash == END, 0, np.where(known, at + 1, len(typed) + 1 + tokens.ending))


def contexts(types: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last and last but one token before each; nothing reaches over the end of a text."""
    last = np.concatenate(([0], types[:-1]))
    return last, np.where(last == 0, 0, np.concatenate(([0], last[:-1])))


class Trainer:
    """Noise-contrastive estimation on batches of tokens, with steps that shrink as a type is seen more often."""

    def __init__(self, start: Parameters, share: np.ndarray, seed: int):
        self.at = Parameters(*(p.copy() for p in start))
        self.share, self.edges, self.random = share, np.cumsum(share), np.random.default_rng(seed)
        self.log_noise = np.log(NOISE * share).astype(np.float32)

    @staticmethod
    def _move(values: np.ndarray, moved: np.ndarray, which: np.ndarray, gradient: np.ndarray) -> None:
        """Add up the gradients of each type and take one step along their sum."""
        order = np.argsort(which.astype(np.int32), kind="stable")
        first = np.flatnonzero(np.diff(which[order], prepend=-1))
        total, row = np.add.reduceat(gradient[order], first, axis=0), which[order[first]]
        square = total * total
        moved[row] += square.mean(axis=1) if total.ndim > 1 else square
        values[row] += RATE * total / np.sqrt(moved[row].reshape(-1, *[1] * (total.ndim - 1)))

    def step(self, types: np.ndarray, last: np.ndarray, before: np.ndarray) -> None:
        context, target, bias, context_moved, target_moved, bias_moved = self.at
        noise = np.minimum(np.searchsorted(self.edges, self.random.random(NOISE)), len(bias) - 1)
        guess, own, other = context[0][last] + context[1][before], target[types], target[noise]
        score = np.einsum("ij,ij->i", guess, own) + (bias - self.log_noise)[types]
        wrong = guess @ other.T + (bias - self.log_noise)[noise]
        lift, drop = 1 / (1 + np.exp(np.clip(score, -30, 30))), -1 / (1 + np.exp(-np.clip(wrong, -30, 30)))
        pull = lift[:, None] * own + drop @ other
        both = np.concatenate((types, noise))
        self._move(target, target_moved, both, np.concatenate((lift[:, None] * guess, drop.T @ guess)))
        self._move(bias, bias_moved, both, np.concatenate((lift, drop.sum(axis=0))))
        self._move(context[0], context_moved[0], last, pull)
        self._move(context[1], context_moved[1], before, pull)

    def train(self, types: np.ndarray) -> None:
        last, before = contexts(types)
        for k in range(0, len(types), BATCH):
            self.step(types[k:k + BATCH], last[k:k + BATCH], before[k:k + BATCH])


def count_tokens(docs: DataFrame, text: str) -> DataFrame:
    """(token, ending, n) of all tokens, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, length in slices(batch.column(0)):
                tokens = tokenize(batch.column(0).slice(offset, length))
                token, first, n = np.unique(tokens.hash, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(tokens.ending[first].astype(np.int32)),
                                                  pa.array(n)], names=["token", "ending", "n"])

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "token bigint, ending int, n bigint").groupBy("token").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """All tokens above a count that at most ``limit`` of them reach."""
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    held, least = 0, None
    for row in levels:
        held += row["count"]
        if held > limit:
            break
        least = row["level"]
    return counts.where(level >= least) if least is not None else counts.limit(0)


def _look_up(counts: DataFrame) -> Lookup:
    end = F.col("token") == int(END)
    words = counts.where(~end).orderBy(F.desc("n"), "token").limit(WORD_TYPES).toArrow()
    typed = words["token"].to_numpy().view(np.uint64)
    order = np.argsort(typed)
    shared = counts.where(~end & ~F.col("token").isin(words["token"].to_pylist()))
    ending, n_ends = np.zeros((ENDINGS, 2), np.int64), counts.where(end).agg(F.sum("n")).first()[0] or 0
    for row in shared.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        ending[row["ending"]] = row["n"], row["types"]
    frequent = pa.concat_tables([_most_frequent(counts, FREQUENT_WORDS).select("token", "n").toArrow(), words.select(["token", "n"])])
    token, by_hash = np.unique(frequent["token"].to_numpy().view(np.uint64), return_index=True)
    return Lookup(typed[order], token, frequent["n"].to_numpy()[by_hash],
                  np.concatenate(([n_ends], words["n"].to_numpy()[order], ending[:, 0])), ending.sum(axis=1) + 1)


def _average(trained: DataFrame) -> np.ndarray:
    """Parameters of all tasks, each weighted by the tokens it has seen."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, tuple[float, np.ndarray]] = {}
        for batch in batches:
            for part, weight, values in zip(*(batch.column(k).to_pylist() for k in range(3))):
                seen, held = total.get(part, (0.0, 0.0))
                total[part] = seen + weight, held + weight * np.frombuffer(values, np.float32).astype(np.float64)
        if total:
            yield pa.RecordBatch.from_arrays([
                pa.array(list(total), pa.int32()), pa.array([seen for seen, _ in total.values()]),
                pa.array([(held / seen).astype(np.float32).tobytes() for seen, held in total.values()], pa.binary())],
                names=["part", "weight", "values"])

    rows = trained.repartition("part").mapInArrow(add, trained.schema).orderBy("part").collect()
    return np.concatenate([np.frombuffer(row["values"], np.float32) for row in rows] or [np.zeros(0, np.float32)])


def fit_parameters(docs: DataFrame, text: str, lookup: Lookup, rounds: int = ROUNDS, seed: int = 0) -> Parameters:
    """Train on all texts once, a share of the documents in each round."""
    context = docs.sparkSession.sparkContext
    share, random = (lookup.type_count + 1) / (lookup.type_count + 1).sum(), np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) / 10).astype(np.float32)
    unmoved = np.full((4, len(share)), 1e-2, np.float32)
    now = Parameters(draw(2, len(share), WIDTH), draw(len(share), WIDTH), np.log(share).astype(np.float32), unmoved[:2], *unmoved[2:])
    deal = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c != text], F.length(text)), F.lit(rounds))
    for number in range(rounds):
        start = context.broadcast((now, share, lookup.typed))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parameters, share, typed = start.value
            trainer, seen = Trainer(parameters, share, seed + number), 0
            for batch in batches:
                for offset, length in slices(batch.column(0)):
                    types = token_types(tokenize(batch.column(0).slice(offset, length)), typed)
                    trainer.train(types)
                    seen += len(types)
            if seen:
                parts = np.array_split(np.concatenate([p.ravel() for p in trainer.at]), PARTS)
                yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([float(seen)] * PARTS),
                                                  pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "weight", "values"])

        found = _average(docs.where(deal == number).select(F.col(text).cast("string")).mapInArrow(
            train, "part int, weight double, values binary"))
        if len(found):
            edges = np.cumsum([p.size for p in now])[:-1]
            now = Parameters(*(v.reshape(p.shape) for v, p in zip(np.split(found, edges), now)))
        start.unpersist()
    return now


def fit_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count the tokens of all texts and train the model on them."""
    counts = materialize(count_tokens(docs, text))
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("types")).first()
    lookup = _look_up(counts)
    return LanguageModel(counts.select("token", "n"), total["n"] or 0, total["types"], lookup, fit_parameters(docs, text, lookup))


class Scorer:
    """Normalised log-probabilities; the sum over all types is kept for every context that came up."""

    def __init__(self, parameters: Parameters):
        self.at = parameters
        self.total = np.full(len(parameters.bias) ** 2, np.nan)

    def score(self, types: np.ndarray) -> np.ndarray:
        """Natural log-probability of every token's type."""
        (first, second), target, bias, *_ = self.at
        last, before = contexts(types)
        pair = last * len(bias) + before
        new = np.unique(pair[np.isnan(self.total[pair])])
        for k in range(0, len(new), BATCH):
            which = new[k:k + BATCH]
            power = (first[which // len(bias)] + second[which % len(bias)]) @ target.T + bias
            most = power.max(axis=1)
            self.total[which] = np.log(np.exp(power - most[:, None]).sum(axis=1)) + most
        out = np.empty(len(types))
        for k in range(0, len(types), 1 << 16):
            part = slice(k, k + (1 << 16))
            guess = first[last[part]] + second[before[part]]
            out[part] = np.einsum("ij,ij->i", guess, target[types[part]]) + bias[types[part]] - self.total[pair[part]]
        return out


def score_documents(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add to the struct column ``doc``: n_tokens, n_known, base_score and score.

    ``n_known`` counts tokens that the training texts hold.  ``base_score`` is
    the log10 probability of the text by add-one smoothed counts, ``score``
    that of the model.  A null, empty or blank text consists of its end alone,
    and long texts are scored whole.  Words are compared by 64-bit hashes.
    All rows are returned, repeated ones included.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.lookup, model.parameters))
    rare_type = pa.struct([("token", pa.int64()), ("n", pa.int64())])

    def start():
        lookup, parameters = shared.value
        scorer = Scorer(parameters)

        def compute(texts: pa.Array) -> list[pa.Array]:
            tokens = tokenize(texts)
            token, which = np.unique(tokens.hash, return_inverse=True)
            at = np.minimum(np.searchsorted(lookup.frequent, token), max(0, len(lookup.frequent) - 1))
            known = lookup.frequent[at] == token if len(lookup.frequent) else np.zeros(len(token), bool)
            gain = np.where(known, np.log10(lookup.count[at] + 1.0) if len(lookup.count) else 0.0, 0.0)[which]
            types = token_types(tokens, lookup.typed)
            # A word that shares its type counts by its frequency among the words of this ending.
            ending = types - len(lookup.typed) - 1
            inside = np.where(ending >= 0, gain - np.log10(lookup.ending_total[np.maximum(ending, 0)]), 0.0)
            per_text = lambda values: np.bincount(tokens.row, values, len(texts))
            rare, n = np.unique(np.stack((tokens.row[~known[which]], which[~known[which]])), axis=1, return_counts=True)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rare[0], np.arange(len(texts) + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(token[rare[1]].view(np.int64)), pa.array(n)], fields=list(rare_type)))
            return [pa.array(per_text(None).astype(np.int64)), pa.array(per_text(known[which]).astype(np.int64)), pa.array(per_text(gain)),
                    pa.array(per_text(scorer.score(types) / np.log(10) + inside)), lists]

        return compute

    found = map_texts(docs, text, "n_tokens bigint, n_known bigint, base double, model double, "
                      "rare array<struct<token: bigint, n: bigint>>", start, keep)
    found = materialize(found).withColumn("at", F.monotonically_increasing_id())
    rest = found.select("at", F.explode("rare").alias("rare")).select("at", "rare.token", F.col("rare.n").alias("times"))
    rest = rest.join(model.counts, "token").groupBy("at").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    smallest = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return found.join(rest, "at", "left").select(
        ROW, "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base") + gain - F.col("n_tokens") * F.lit(smallest)).alias("base_score"), (F.col("model") + gain).alias("score"))


def held_out_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the documents that are not held out, and score all."""
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return score_documents(docs, model, keep=["doc_id", "held_out"]).select(
        f"{ROW}.*", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    return held_out_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
