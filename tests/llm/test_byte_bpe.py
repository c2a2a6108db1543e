from __future__ import annotations

import base64
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from stridelake.llm.queries import RANK_FILE, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def build_reference_encoding() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(RANK_FILE)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def plain():
    return build_reference_encoding()


@pytest.fixture(scope="module")
def finely_cut():
    return ByteBpe(vocabulary_path(RANK_FILE), chunk_chars=3)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *" \n\t\r\x1c\x85 '.é漢🙂a7",
                "  ",
                "'s",
                "'ll",
                "there",
                "aaaaaaa",
                "=====",
            ]
        )
    )
)
def test_chunking_preserves_token_ids(plain, finely_cut, parts):
    assert finely_cut.encode("".join(parts)).tolist() == plain.encode_ordinary(
        "".join(parts)
    )


def test_encodes_long_text_without_split_boundaries(plain):
    tokenizer = ByteBpe(vocabulary_path(RANK_FILE))
    long_word = generate_text(1, 4000).replace(" ", "").replace(".", "")
    assert tokenizer.encode(long_word).tolist() == plain.encode_ordinary(long_word)
    long_whitespace = "a" + " " * 1_500_000 + "b"
    assert (
        tokenizer.decode(tokenizer.encode(long_whitespace).tolist())
        == long_whitespace.encode()
    )


def test_all_rows_round_trip_without_truncation(spark, plain):
    tokenizer = ByteBpe(vocabulary_path(RANK_FILE))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (21, generate_text(1, 200_000, "de")),
    ]
    docs = documents(spark, rows)
    keep_columns = ["doc_id", "a.b", "ids"]
    two_step_result = decode_ids(
        encode_texts(docs, tokenizer, keep_columns), tokenizer, keep_columns
    )
    expected = [
        (i, "extra", plain.encode_ordinary(text or ""), (text or "").encode())
        for i, text in rows
    ]
    for actual in (two_step_result, encode_and_decode(docs, tokenizer, keep_columns)):
        assert list(map(tuple, actual.collect())) == expected
    assert (
        decode_ids(encode_texts(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, plain):
    partial_char_ids = plain.encode_ordinary("🙂")[:1]
    df = spark.createDataFrame(
        [(partial_char_ids,), (None,), ([10**6],), ([None],)], "ids array<int>"
    )
    decoded = decode_ids(df, ByteBpe(vocabulary_path(RANK_FILE)), keep=[]).collect()
    assert [row.decoded for row in decoded] == [
        plain.decode_bytes(partial_char_ids),
        b"",
        None,
        None,
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, plain):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert encode_texts(
        docs, ByteBpe(vocabulary_path(RANK_FILE))
    ).first().ids == plain.encode_ordinary("a�b")
