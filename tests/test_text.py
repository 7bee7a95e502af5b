"""Text expressions on small hand-written inputs, including awkward rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postsift.functions import text as tx


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


CLEAN_CASES = [
    ("Hello,   WORLD!!", "hello, world!!"),
    ("see https://a.b/c?x=1 and www.x.org now", "see and now"),
    ("@bob hi #sad_day ok", "hi ok"),
    ("mail a.b@ex.com", "mail a.b .com"),
    ("café déjà", "caf d j"),
    ("@josé hi", "hi"),
    ("http://a next", "next"),
    ("xhttpd http", "x http"),
    ("don’t \"stop\" it's a-b", "don t \"stop\" it's a-b"),
    ("a​b", "a b"),
    ("สวัสดี", ""),
    ("NULL", "null"),
    (None, ""),
]


def test_clean_text_cases(spark):
    got = run(spark, [c[0] for c in CLEAN_CASES], tx.clean_text)
    assert got == [c[1] for c in CLEAN_CASES]


def test_clean_text_is_idempotent_and_uses_small_alphabet(spark):
    values = [c[0] for c in CLEAN_CASES] + ["  İstanbul\tTAB\r\nline  ", "!!!???", "a  b"]
    once = run(spark, values, tx.clean_text)
    twice = run(spark, once, tx.clean_text)
    assert once == twice
    allowed = set("abcdefghijklmnopqrstuvwxyz0123456789.,!?'\"- ")
    for s in once:
        assert set(s) <= allowed and "  " not in s and s == s.strip()


def test_normalize_whitespace(spark):
    values = ["a​b", "  Keep CASE and　Unicode é  ", None, "x\t\n y"]
    assert run(spark, values, tx.normalize_whitespace) == [
        "ab", "Keep CASE and Unicode é", "", "x y"]


def test_token_count(spark):
    values = [None, "", "   ", "one", "a  b\tc", "!!! ??", "x y　z", "a​b"]
    assert run(spark, values, tx.token_count) == [0, 0, 0, 1, 3, 2, 3, 1]


def test_placeholders(spark):
    values = [None, "", " NaN ", "None", "null", "N/A", "NA", "text"]
    assert run(spark, values, tx.is_placeholder) == [True, True, True, True, True, False, False, False]


@pytest.mark.parametrize("analyzer,text,expected", [
    ("word", "The cat, the CAT a b", ["the", "cat", "the", "cat", "the cat", "cat the", "the cat"]),
    ("word", "x", []),
    ("char", "Ab  c", ["a", "b", " ", "c", "ab", "b ", " c"]),
    ("char", "z", ["z"]),
    ("char_wb", "ab", [" ", "a", "b", " ", " a", "ab", "b "]),
])
def test_analyzer_terms(spark, analyzer, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    units = df.select(tx.analyzer_units(F.col("t"), analyzer).alias("u"))
    got = units.select(tx.terms_from_units("u", analyzer, 1, 2)).first()[0]
    assert sorted(got) == sorted(expected)


def test_char_wb_short_word_emitted_once(spark):
    df = spark.createDataFrame([("a",)], "t string")
    units = df.select(tx.analyzer_units(F.col("t"), "char_wb").alias("u"))
    # ' a ' has length 3: n=1 and n=2 give substrings, n=3 the whole word, n=4 nothing.
    got = units.select(tx.terms_from_units("u", "char_wb", 1, 4)).first()[0]
    assert sorted(got) == sorted([" ", "a", " ", " a", "a ", " a "])
