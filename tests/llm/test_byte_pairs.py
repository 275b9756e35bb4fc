"""Byte-level BPE against the tokenizer library that the rank file is made for."""

from __future__ import annotations

import os
import random
import time

import pytest

from quarry.llm.byte_pairs import RANK_FILE, SPLIT_PATTERN, BytePairs, tokenize


@pytest.fixture(scope="module")
def encoder():
    return BytePairs.load(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@pytest.fixture(scope="module")
def library(encoder):
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def texts():
    # Made-up strings: runs, mixed scripts and long matches cross the joins of the tree.
    pick = random.Random(7)
    for letters in ("a", "ab", "entiosr", "!.-", "  \n\t ", "ñçüö中文字 é", "0123456789 ", "the andingion's"):
        for size in (1, 5, 17, 33, 70, 300, 2000):
            yield "".join(pick.choice(letters) for _ in range(size))
    yield from ("", "\x00", "🙂 emoji 👩‍👩‍👧", "<|endoftext|> is ordinary text", "don't  stop\r\n\r\n  now ")


def test_ids_equal_the_library_and_decode_to_the_text(encoder, library):
    for text in texts():
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text), text[:60]
        assert encoder.decode(ids) == text.encode()


def test_short_and_long_merges_agree(encoder):
    for text in texts():
        part = text.encode()[:64]
        assert encoder._merged(part) == encoder._merged_by_queue(part)


def test_a_very_long_match_takes_little_time(encoder, library):
    text = "".join(random.Random(3).choice("etaoinshr") for _ in range(200_000)) + "x" * 200_000
    start = time.perf_counter()
    ids = encoder.encode(text)
    assert time.perf_counter() - start < 30
    assert ids.tolist() == library.encode_ordinary(text)


def test_rows_keep_nulls_repeats_and_clashing_columns(spark, encoder):
    rows = [(1, "Hello wörld", 5), (1, "Hello wörld", 5), (None, "x", 0), (2, None, 1), (3, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    found = tokenize(docs).collect()
    assert sorted((r.doc_id or 0, r.tokens, bytes(r.decoded).decode()) for r in found) == sorted(
        (i or 0, encoder.encode(t).tolist(), t or "") for i, t, _ in rows)
    assert tokenize(docs.limit(0)).count() == 0
