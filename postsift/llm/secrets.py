"""Secrets in text: known patterns, and strings that compression finds novel.

A string in a sensitive context is reported when it adds many bytes to a
zstandard frame whose dictionary holds the surrounding text and the
identifiers that are common in such contexts: names and words compress away,
random keys do not.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.batches import ROW, map_texts, unwrap
from postsift.llm.spans import replace_spans
from postsift.session import materialize

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# Whole strings of 16 or more characters that hold both a letter and a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"passw|secret|token|key|credential|auth|private|bearer|login|pwd", re.A | re.I)
CONTEXT = 64
NOVEL_SHARE = 0.7
# Long keys of a small alphabet compress, but no better than random strings of this alphabet.
RANDOM_SHARE = 0.95
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = (_DIGITS + "ABCDEF", _DIGITS + "abcdef", _UPPER + "234567", _LOWER + "234567", _DIGITS + _UPPER, _DIGITS + _LOWER,
             _DIGITS + _LOWER + "_-", _DIGITS + _UPPER + "_-", _DIGITS + _UPPER + _LOWER + "+/_=-")
DICTIONARY_BYTES = 16 << 10

FOUND = ("spans array<struct<start: int, kind: int, end: int>>, "
         "candidates array<struct<start: int, end: int, value: string, context: string>>")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, in code points."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str]]:
    """Strings after a sensitive word that no pattern covers, with what stands before them."""
    found, last = [], -1
    for word in SENSITIVE.finditer(text):
        for near in CANDIDATE.finditer(text, max(last, word.end()), word.end() + CONTEXT + 16):
            start, last = near.start(), CANDIDATE.match(text, near.start()).end()
            if not any(a < last and start < b for a, _, b in spans):
                found.append((start, last, text[start:last], text[max(0, start - CONTEXT):start]))
    return found


def _find() -> Callable[[pa.Array], list[pa.Array]]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    place = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("context", pa.string())]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        spans, places = [], []
        for text in texts.to_pylist():
            base = base_spans(text or "")
            spans.append([dict(zip(("start", "kind", "end"), s)) for s in base])
            places.append([dict(zip(("start", "end", "value", "context"), c)) for c in candidates(text or "", base)])
        return [pa.array(spans, span), pa.array(places, place)]

    return compute


def identifier_dictionary(found: DataFrame, size: int = DICTIONARY_BYTES) -> str:
    """The identifiers that stand most often before candidates, the most frequent last, ``size`` characters at most."""
    words = found.select(F.explode("candidates.context").alias("context")).select(
        F.explode(F.regexp_extract_all("context", F.lit(r"([A-Za-z_]{3,40})"), 1)).alias("word"))
    # A dictionary of this size cannot hold more words than this.
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size // 4).collect()
    text = ""
    for row in top:
        if len(text) + len(row["word"]) + 1 > size:
            break
        text = row["word"] + " " + text
    return text


def novelty(value: str, context: str, identifiers: str) -> float:
    """Bytes that ``value`` adds to a compressed frame, as a share of its length."""
    known = zstandard.ZstdCompressionDict((identifiers + context).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False).compress
    return (len(compress((context + value).encode())) - len(compress(context.encode()))) / len(value)


def is_novel(value: str, context: str, identifiers: str, novel_share: float = NOVEL_SHARE) -> bool:
    """Whether ``value`` adds many bytes for its length, or as many as a random string of its length and alphabet."""
    share = novelty(value, context, identifiers)
    if share >= novel_share:
        return True
    alphabet = next((a for a in ALPHABETS if set(value) <= set(a)), ALPHABETS[-1])
    alike = "".join(random.Random(len(value)).choices(alphabet, k=len(value)))
    return share >= RANDOM_SHARE * novelty(alike, context, identifiers)


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                 novel_share: float = NOVEL_SHARE) -> DataFrame:
    """Add ``spans`` to the struct column ``doc``: (start, kind, end), sorted.

    Positions count code points and the end is exclusive; ``kind`` indexes
    ``KINDS``.  Null and empty texts have no spans.
    """
    found = map_texts(docs, text, FOUND, _find, keep)
    # Only rows with candidates are needed for the dictionary.
    suspects = materialize(found.where(F.size("candidates") > 0).select("candidates"))
    identifiers = identifier_dictionary(suspects)

    def score(texts: pa.Array) -> list[pa.Array]:
        spans, _ = _find()(texts)
        merged = []
        for own, value in zip(spans.to_pylist(), texts.to_pylist()):
            base = [(s["start"], s["kind"], s["end"]) for s in own]
            new = [(a, 3, b) for a, b, v, c in candidates(value or "", base) if is_novel(v, c, identifiers, novel_share)]
            merged.append([dict(zip(("start", "kind", "end"), s)) for s in sorted(base + new)])
        return [pa.array(merged, spans.type)]

    return map_texts(docs, text, FOUND.split(", candidates")[0], lambda: score, keep)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced; all rows and columns stay."""
    found = find_secrets(docs, text)
    clean = replace_spans(F.col(f"{ROW}.`{text}`"), F.col("spans"), lambda s: F.lit(mask))
    return unwrap(found.withColumn(ROW, F.col(ROW).withField(f"`{text}`", clean)))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of the secrets of every document."""
    found = find_secrets(docs, keep=["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(f"{ROW}.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def secret_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan all documents for secrets."""
    return secret_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
