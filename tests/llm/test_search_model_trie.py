"""Ranked search, language model and conversation trie against plain Python, on small rows built here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from postsift.llm import language_model, prefix_trie, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefgh") * min(3, int(rng.expovariate(1)) + 1) + rng.choice(["", "É", "Z", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    rows = [(k, _text(rng, rng.choice([1, 5, 40, 200]))) for k in range(150)]
    # Odd rows: no text, no words, no id, repeated rows, a very long text.
    return rows + [(200, None), (201, ""), (202, " .. "), (None, "aa bb"), (5, rows[5][1]), (203, _text(rng, 30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "x", 1.0) for k, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, rank double").repartition(5).cache()


@pytest.mark.parametrize("postings", [1, ranked_search.SHARD_POSTINGS])
def test_best_documents_match_exhaustive_scoring(spark, texts, docs, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", postings)
    items = [(1, "aa bb aa cÉ"), (2, "hhh"), (3, None), (4, "unknown words"), (5, _text(random.Random(1), 60)), (2, "gg"), (2, "gg")]
    counts = [(k, Counter(TERM.findall((t or "").translate(LOWER)))) for k, t in texts]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    frequency, want = Counter(t for _, c in counts for t in c), []
    for item in {i for i, _ in items}:
        query = TERM.findall(" ".join({t for i, t in items if i == item and t}).translate(LOWER))
        scored = []
        for k, c in counts:
            norm = 75 + 25 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) *
                        (10 ** 9 * c[t] // (1000 * c[t] + 12 * norm)) for t in query if t in c)
            if score and k is not None:
                scored.append((-score, k))
        want += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scored)[:20], 1)]
    found = ranked_search.search_documents(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([("a", "aa")], "item_id string, text string")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [10, language_model.FREQUENT_WORDS])
def test_smoothed_counts_match_plain_python(texts, docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "WORD_TYPES", 20)
    tokens = [(k, [*(t or "").translate(LOWER).split(), "\n"]) for k, t in texts]
    held_out = lambda k: k is not None and k % 3 == 0
    known = Counter(w for k, words in tokens if not held_out(k) for w in words)
    size = sum(known.values()) + len(known) + 1
    want = sorted((-1 if k is None else k, held_out(k), len(w), sum(known[x] > 0 for x in w), sum(known.values()),
                   round(sum(math.log10((known[x] + 1) / size) for x in w), 6)) for k, w in tokens)
    found = language_model.held_out_scores(docs, docs["doc_id"] % 3 == 0).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:5], round(r.base_score, 6)) for r in found) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)


def test_model_probabilities_add_up_and_beat_counts(spark):
    rng = np.random.default_rng(0)
    start = language_model.Parameters(*(rng.standard_normal(s).astype(np.float32) for s in ((2, 8, 4), (8, 4), 8)), *(None,) * 3)
    for last in range(8):
        every = [language_model.Scorer(start).score(np.array([last, k]))[1] for k in range(8)]
        assert math.isclose(np.exp(every).sum(), 1, rel_tol=1e-5)
    # Each word is followed by one of two.
    def walk(seed: int) -> str:
        draw, word, out = random.Random(seed), 0, []
        for _ in range(300):
            word = (3 * word + draw.choice([1, 2])) % 40
            out.append(f"w{word}")
        return " ".join(out)

    table = spark.createDataFrame([(k, walk(k)) for k in range(400)], "doc_id bigint, text string").repartition(4)
    found = language_model.held_out_scores(table, table["doc_id"] % 7 == 2).where("held_out").collect()
    assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)


def test_model_of_empty_tables(docs):
    assert language_model.held_out_scores(docs.limit(0), docs["doc_id"] > 0).count() == 0
    untrained = language_model.held_out_scores(docs.where("doc_id = 3"), docs["doc_id"] > 0).first()
    assert untrained.train_tokens == 0 and untrained.n_known == 0 and untrained.base_score == 0


def _plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = {}, {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children.get(node, [])),
                     sum(n not in children for n in below), saved,
                     hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [1, 7, prefix_trie.SHARD_TURNS])
def test_trie_matches_plain_python(spark, shard):
    rng = random.Random(3)
    # Made-up chat turns: few different ones, so that many conversations begin alike.
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "hi there", "", "  "])) for _ in range(rng.choice([1, 2, 3, 6]))]
             for c in range(300)}
    talks |= {c: talks[0] for c in range(4000, 9000, 7)} | {500: [], 501: [("user", f"turn {k}") for k in range(300)]}
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id bigint, turn bigint, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    found = prefix_trie.prefix_trie(turns.repartition(6), ids, shard_turns=shard)
    assert sorted(map(tuple, found.collect()), key=str) == _plain_trie(talks)


def test_trie_of_no_conversations_and_repeated_turns(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    # Made-up turns; a repeated row is a turn of its own.
    found = prefix_trie.prefix_trie(spark.createDataFrame([(1, 1, "user", "a b")] * 2, schema))
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in found.collect()) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_closing_parentheses_are_found():
    rng = random.Random(1)
    for size in (1, 3, 500, 5000):
        bits, depth = [True], 1
        while len(bits) < size or depth:
            step = depth > 0 and (len(bits) >= size or rng.random() < 0.5)
            bits.append(not step)
            depth += -1 if step else 1
        stack, close = [], {}
        for k, bit in enumerate(bits):
            if bit:
                stack.append(k)
            else:
                close[stack.pop()] = k
        at = np.flatnonzero(bits)
        assert prefix_trie.Parentheses(np.array(bits)).find_close(at).tolist() == [close[k] for k in at.tolist()]
