"""Column expressions for text: cleaning, token counts and n-gram terms.

Almost everything here is a built-in Spark expression (regex, array and
higher-order functions), so it runs inside the JVM with no Python per row.  Only
the n-grams of whole tables are counted in :mod:`postsift.functions.terms`, from
texts that ``joined_units`` has prepared.

Java's ``\\s`` and ``\\w`` are ASCII-only, so white space and word
characters are spelled out to match Unicode-aware tokenizers:

* white space: U+0009-U+000D, U+001C-U+0020, U+0085 and every Unicode
  separator (``\\p{Z}``, which includes U+00A0 and U+3000; U+200B is not
  white space);
* word characters: Unicode letters, digits and ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a character class matching one white-space character.
WS = r"\t-\r\x{1c}-\x{20}\x{85}\p{Z}"
# Body of a character class matching one word character.
WORD = r"\p{L}\p{N}_"

# Placeholder texts that count as missing after stripping and lower-casing.
PLACEHOLDER_TEXTS = ["", "nan", "none", "null"]

# Patterns of the training cleaner, each match replaced by one space: URLs,
# @mentions, #hashtags, then every run of characters outside a-z, 0-9, the
# space and . , ! ? ' " -
URL_PATTERN = rf"http[^{WS}]+|www\.[^{WS}]+"
MENTION_PATTERN = rf"@[{WORD}]+"
HASHTAG_PATTERN = rf"#[{WORD}]+"
OUTSIDE_ALPHABET_PATTERN = r"""[^a-z0-9 .,!?'"@#-]+|[@#]"""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space from both ends (``str.strip()``)."""
    return F.regexp_replace(_col(c), rf"^[{WS}]+|[{WS}]+$", "")


def token_count(c) -> Column:
    """Number of maximal runs of non-white-space characters; null gives 0."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")), F.lit(rf"[^{WS}]++"))


def whitespace_tokens(c) -> Column:
    """Maximal runs of non-white-space characters, in order; null gives []."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(rf"[^{WS}]++"), 0)


def is_blank(c) -> Column:
    """True when a non-null text is empty after stripping white space."""
    return _col(c).isNotNull() & (strip_ws(c) == "")


def clean_text(c) -> Column:
    """The training cleaner.

    Null gives ''.  Lower-case (full Unicode), blank out URLs, then mentions,
    hashtags and characters outside the small ASCII alphabet, and leave single
    spaces, none at the ends.  A mark that begins no mention or hashtag is
    such a character too, so all three can go in one pass over the text.
    """
    s = F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), URL_PATTERN, " ")
    s = F.regexp_replace(s, f"{MENTION_PATTERN}|{HASHTAG_PATTERN}|{OUTSIDE_ALPHABET_PATTERN}", " ")
    return F.trim(F.regexp_replace(s, " {2,}", " "))


def normalize_whitespace(c) -> Column:
    """The fallback cleaner: delete U+200B, collapse white space, strip.

    Case, punctuation and every other character are kept.
    """
    s = F.replace(F.coalesce(_col(c), F.lit("")), F.lit("\u200b"), F.lit(""))
    return F.trim(F.regexp_replace(s, rf"[{WS}]+", " "))


def is_placeholder(c) -> Column:
    """True for '', 'nan', 'none' or 'null' after stripping and lower-casing."""
    return F.lower(strip_ws(F.coalesce(_col(c), F.lit("")))).isin(PLACEHOLDER_TEXTS)


def ngrams(units, n: int, sep: str) -> Column:
    """Every run of ``n`` consecutive array elements joined by ``sep``.

    Built from ``n`` shifted slices zipped together, so the cost is linear
    in the array length.  Pass a column reference (not an expression) as
    ``units``: a lambda re-evaluates a non-column argument per element.
    """
    units = _col(units)
    if n == 1:
        return units
    count = F.greatest(F.size(units) - n + 1, F.lit(0))
    zipped = F.arrays_zip(*[F.slice(units, k + 1, count).alias(f"s{k}") for k in range(n)])
    return F.transform(zipped, lambda s: F.concat_ws(sep, *[s[f"s{k}"] for k in range(n)]))


def word_tokens(c) -> Column:
    """Lower-cased maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))),
                                F.lit(rf"[{WORD}]{{2,}}"), 0)


def code_points(c) -> Column:
    """The characters (code points) of a string as an array."""
    return F.regexp_extract_all(c, F.lit("(?s)."), 0)


def char_units(c) -> Column:
    """Code points of the lower-cased text with white-space runs of 2+ made one space.

    Single white-space characters stay as they are.
    """
    text = F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), rf"[{WS}]{{2,}}", " ")
    return code_points(text)


def padded_words(c) -> Column:
    """White-space tokens of the lower-cased text, each padded with one space on both sides."""
    return F.transform(whitespace_tokens(F.lower(_col(c))),
                       lambda w: F.concat(F.lit(" "), w, F.lit(" ")))


def analyzer_units(c, analyzer: str) -> Column:
    """The array an analyzer builds its n-grams from: word tokens, characters or padded words."""
    if analyzer == "word":
        return word_tokens(c)
    if analyzer == "char":
        return char_units(c)
    if analyzer == "char_wb":
        return padded_words(c)
    raise ValueError(f"unknown analyzer {analyzer!r}")


def _char_wb_word_terms(word: Column, lo: int, hi: int) -> Column:
    """n-grams of one padded word: all substrings while n < m, then the whole word once."""
    chars = code_points(word)
    m = F.size(chars)
    parts = []
    for n in range(lo, hi + 1):
        first_whole = F.lit(n) == m if n > lo else F.lit(n) >= m
        parts.append(F.when(F.lit(n) < m, ngrams(chars, n, ""))
                     .when(first_whole, F.array(word))
                     .otherwise(F.array().cast("array<string>")))
    return F.concat(*parts)


def terms_from_units(units, analyzer: str, lo: int = 1, hi: int = 2) -> Column:
    """Terms of lengths ``lo`` to ``hi`` from an analyzer's unit array column.

    ``word``: tokens joined by one space; ``char``: substrings of the
    characters; ``char_wb``: inside each space-padded word of length m,
    every substring while n < m, and at the first n >= m the whole padded
    word once, larger n skipped.
    """
    units = _col(units)
    if analyzer == "word":
        return F.concat(*[ngrams(units, n, " ") for n in range(lo, hi + 1)])
    if analyzer == "char":
        return F.concat(*[ngrams(units, n, "") for n in range(lo, hi + 1)])
    if analyzer == "char_wb":
        return F.flatten(F.transform(units, lambda w: _char_wb_word_terms(w, lo, hi)))
    raise ValueError(f"unknown analyzer {analyzer!r}")


def joined_units(c, analyzer: str) -> Column:
    """What ``count_terms`` counts the terms of an analyzer from.

    Word tokens are joined by one space.  The other analyzers take the
    lower-cased text, whose white space is left to ``count_terms``.
    """
    if analyzer == "word":
        return F.array_join(word_tokens(c), " ")
    if analyzer in ("char", "char_wb"):
        return F.lower(F.coalesce(_col(c), F.lit("")))
    raise ValueError(f"unknown analyzer {analyzer!r}")


def md5_rank_key(c, seed: int = 42) -> Column:
    """Lower-case hex md5 of ``'<seed>:' + text``, the seeded shuffle key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(_col(c), F.lit(""))))


def text_digest(col) -> Column:
    """SHA-256 of a text as 32 bytes: a short key for comparing whole texts (null stays null)."""
    return F.unhex(F.sha2(F.col(col) if isinstance(col, str) else col, 256))
