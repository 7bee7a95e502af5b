"""Text-corpus operators on small rows built here, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import accumulate

import pyarrow as pa
import pytest

from postsift.llm import (
    decontamination,
    jaccard_join,
    language_id,
    merge_dropout,
    personal_data,
    quality_rules,
    secrets,
    token_files,
    web_archive,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words int"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = _prose(1, 120)
    words = base.split()
    # The credentials and addresses below are made up for the test.
    rows = [
        (1, base, "en", "a", 1), (2, base, "en", "a", None), (3, " ".join(words[:60] + ["changed"] + words[61:]), "en", "a", 3),
        (4, None, None, None, None), (5, "", "en", "a", 0), (6, " \n\t ", "en", None, 0), (7, "one", "en", "a", 0),
        (8, _prose(2, 200) + " " + " ".join(words[:70]), "de", "b", 0), (9, "echo " * 80, "en", "a", 0),
        (10, 'say "password": "Zx81kLmQ99" and write to jo.doe@example.org, +49 170 1234567, 4111 1111 1111 1111', "en", "a", 0),
        (11, "É𝔘 ▁ tail  ", "fr", "b", 0), (12, _prose(3, 3000), "en", "a", 0),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_decontamination_marks_words_and_removes_documents(spark, docs):
    bench = spark.createDataFrame([("x", _prose(1, 30)), ("x", _prose(1, 30)), ("y", "ONE"), ("z", None), ("e", "..")],
                                  "item_id string, text string")
    rows = {r.doc_id: r for r in decontamination.contamination_report(docs, bench).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1].n_items) == (120, 30, 1)
    assert rows[1].items_sha256 == hashlib.sha256(b"x").hexdigest() and rows[1].longest_match == 30
    assert rows[7].contaminated and not rows[4].contaminated and rows[4].n_words == 0
    small = decontamination.find_leaks(docs, bench, block_bytes=1)
    assert {(r.doc.doc_id, r.n_hit) for r in small.collect()} == {(k, r.n_hit) for k, r in rows.items()}
    left = decontamination.remove_contaminated(docs, bench)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {4, 5, 6, 9, 10, 11, 12}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 50)])
def test_jaccard_components_match_all_pairs(spark, docs, size, percent):
    rows = [(k, " ".join(w if random.Random(k * 999 + i).random() > k % 5 / 150 else f"x{k}" for i, w in enumerate(
        _prose(k // 20, 90).split()))) for k in range(100, 260)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    sets = {}
    for k, text in _texts(table).items():
        words = (text or "").split()
        sets[k] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {k: k for k in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similarity_components(
        table, size=size, percent=percent).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in sets}
    assert jaccard_join.similarity_components(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, at = Tokenizer.from_file(file), 0
    for planes in ("bit", "byte"):
        token_files.write_tokens(docs, f"{tmp_path}/{planes}", file, planes=planes, block_ids=100, segment_ids=500)
        read = {r.doc_id: r for r in token_files.read_tokens(spark, f"{tmp_path}/{planes}").collect()}
        for k, text in _texts(docs).items():
            ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
            assert list(memoryview(bytes(read[k].ids)).cast("I")) == ids
    rows = token_files.token_report(docs, f"{tmp_path}/again", file).orderBy("doc_id").collect()
    for row in rows:
        assert row.start == at
        at += row.n_tokens


def test_merge_dropout_is_lossless_and_seeded(docs):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["  The international  conference\n", "x", "", "▁ É𝔘"]
    codec = merge_dropout.MergeCodec(file, dropout=0)
    ids, sizes = codec.encode(pa.array(texts[:3]))
    assert ids.tolist() == sum((SentencePieceProcessor(model_file=file).encode(t) for t in texts[:3]), [])
    seeded = [merge_dropout.MergeCodec(file, 0.3, seed).encode(pa.array(texts))[0].tolist() for seed in (1, 1, 2)]
    assert seeded[0] == seeded[1] != seeded[2]
    assert all(r.lossless for r in merge_dropout.encode_documents(docs, file).collect())


def test_merges_are_dropped_for_each_occurrence():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec = merge_dropout.MergeCodec(file, 0.1)
    _, plain = codec.segment(" international")
    ids, sizes = codec.encode(pa.array([f"international {k}" for k in range(4000)]))
    found = [tuple(ids[end - size:end].tolist()) for end, size in zip(sizes.cumsum(), sizes)]
    assert len({f[:6] for f in found}) > 20
    whole = sum(f[:len(plain)] == tuple(plain) for f in found) / len(found)
    rng = random.Random(1)
    drawn = [codec.segment(" international", tuple(k for k in range(60) if rng.random() < 0.1))[1] for _ in range(4000)]
    assert abs(whole - drawn.count(plain) / len(drawn)) < 0.04


def test_long_words_are_segmented_in_one_pass():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec = merge_dropout.MergeCodec(file, 0.1, seed=3)
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeinorst", k=n)) for n in (65, 300, 100_000)]
    ids, sizes = codec.encode(pa.array(words))
    edge = [0, *sizes.cumsum().tolist()]
    assert [codec.decode(ids[a:b].tolist()) for a, b in zip(edge, edge[1:])] == words
    # Pieces that are kept between occurrences come out the same.
    merge_dropout.LONG_PIECE, old = 1 << 30, merge_dropout.LONG_PIECE
    try:
        assert merge_dropout.MergeCodec(file, 0.1, seed=3).encode(pa.array(words[:2]))[0].tolist() == ids[:edge[2]].tolist()
    finally:
        merge_dropout.LONG_PIECE = old


def test_secrets_are_found_and_masked(docs):
    rows = {r.doc_id: r for r in secrets.secret_report(docs).collect()}
    assert rows[10].n_assign == 1 and rows[4].spans == "" and rows[1].n_hex == 0
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert not any("Zx81kLmQ99" in (t or "") for t in _texts(masked).values())
    # Made-up strings: a random key adds most of its bytes, a repeated name few.
    assert secrets.novelty("q8Zr2LxV0pWn7TbK", "auth ", "") > 0.7 > secrets.novelty("session_name_2session_name_2", "session_name_2 ", "")


def test_long_keys_of_few_characters_are_novel():
    # Made-up keys.
    rng = random.Random(5)
    for letters, size in (("0123456789ABCDEF", 96), ("0123456789ABCDEF", 512), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 512)):
        assert all(secrets.is_novel("".join(rng.choices(letters, k=size)), "private_key: ", "") for _ in range(50))
    assert not secrets.is_novel("the_name_of_the_session_2_" * 6, "private_key: ", "")
    assert not secrets.is_novel("get_user_account_settings_from_the_remote_configuration_service_and_store_them_in_the_local_"
                                "session_cache_for_later_requests_v2", "private_key: ", "")


def test_archive_restores_records(spark, tmp_path):
    pages = spark.createDataFrame([(3, "u", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", "")],
                                  "page_id bigint, url string, html string")
    rows = {r.page_id: r for r in web_archive.archive_report(pages, str(tmp_path)).collect()}
    assert (rows[1].record_type, rows[3].record_type, rows[3].refers_to, rows[5].refers_to) == ("response", "revisit", 1, 2)
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 2
    record = {r.page_id: bytes(r.record) for r in web_archive.read_records(spark, str(tmp_path)).collect()}
    assert record[1].startswith(b"WARC/1.1\r\n") and record[1].endswith("<p>é</p>\r\n\r\n".encode())


def test_archive_keeps_pages_without_an_id(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "own"), (None, None, "own"), (None, "u", "both"), (4, "u", "both"), (7, "u", "both")],
                                  "page_id bigint, url string, html string")
    rows = web_archive.archive_report(pages, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in rows) == [
        (0, 3, "response", 0), (0, 3, "response", 0), (0, 4, "response", 0), (4, 4, "response", 0), (7, 4, "revisit", 4)]
    assert all(r.record is not None for r in web_archive.read_records(spark, str(tmp_path)).collect())


def test_quality_measures_and_verdicts(docs):
    rows = {r.doc_id: r for r in quality_rules.quality_report(docs).collect()}
    assert (rows[9].n_words, rows[9].n_repeat_words, rows[9].base_failed) == (80, 80, True)
    assert rows[1].kept and rows[12].kept and rows[12].n_repeat_words == 0 and rows[4].base_failed


def test_repeated_words_match_plain_python(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcd", k=rng.choice([0, 2, 3, 4, 30, 80]))) for _ in range(60)]
    found = quality_rules.quality_report(spark.createDataFrame(
        [(k, t, "en", "a") for k, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string"))
    for row in found.collect():
        words = texts[row.doc_id].split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        assert row.n_repeat_words == len({k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)})


def test_personal_data_is_found_and_generalized(docs):
    rows = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    assert (rows[10].n_email, rows[10].n_card, rows[10].n_phone, rows[10].n_ip) == (1, 1, 1, 0)
    assert rows[4].spans == "" and "[EMAIL]" in _texts(personal_data.sanitize(docs))[10]


def test_disclosing_terms_go_wherever_they_stand(spark):
    # The names and addresses are made up for the test.
    far = _prose(1, 60)
    texts = [f"Quillon wrote. {far} q.v@example.org", f"mail q.v@example.org {far} regards, Quillon", f"{far} ask quillon, then Quillon again"]
    rows = spark.createDataFrame(list(enumerate(texts + [_prose(k, 60) for k in range(50, 130)])), "doc_id bigint, text string")
    clean = _texts(personal_data.sanitize(rows))
    assert not any("quillon" in clean[k].lower() for k in range(3)) and clean[2].endswith("ask , then  again")


def test_languages_and_empty_tables(spark, docs):
    profiles = language_id.learn_profiles(docs)
    found = {r.doc.doc_id: r for r in language_id.identify(docs, profiles).collect()}
    assert found[4].lang_pred == found[6].lang_pred == "und" and found[12].lang_pred == "en"
    assert language_id.held_out_predictions(docs.limit(0)).count() == 0


def test_similarity_is_the_same_however_the_pairs_are_parted(spark, monkeypatch):
    # Twenty made-up texts, each with five copies in which one word differs.
    texts = [f"{_prose(100 + k, 60)} w{i} {_prose(200 + k, 60)}" for k in range(20) for i in range(6)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    monkeypatch.setattr(jaccard_join, "LEAST_SENT", 200)
    found = {r.doc_id: r.component_id for r in jaccard_join.similarity_components(rows).collect()}
    assert found == {i: i - i % 6 for i in range(120)}
