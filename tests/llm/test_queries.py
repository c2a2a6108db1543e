"""Test the built-in queries against Python reference implementations on the smallest dataset."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stridelake.llm import queries
from stridelake.llm.wordpiece import read_pieces
from tests.llm import (
    test_embedding_duplicates,
    test_near_duplicates,
    test_substrings,
    test_wordpiece,
)
from tests.llm.corpus import words_of
from tests.llm.test_byte_bpe import build_reference_encoding


def table(data_dir, name, *columns):
    return sorted(
        zip(
            *pq.read_table(data_dir / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(test_data):
    return test_data / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return table(folder, "documents", "doc_id", "text")


@pytest.fixture
def run(spark, folder):
    return lambda query: sorted(map(tuple, query(spark, str(folder)).collect()))


def test_packed_token_ids(run, texts):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path("word_bpe_49k.json"))
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for _, text in texts
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), offset, ids in zip(texts, offsets, token_ids)
    ]
    assert run(queries.packed_token_ids) == expected


def test_source_mix(run, texts):
    actual = run(queries.source_mix)
    assert [row[:2] for row in actual] == [
        (doc_id, len(words_of(text))) for doc_id, text in texts
    ]
    assert sum({row[5]: row[3] for row in actual}.values()) == pytest.approx(
        sum(row[1] for row in actual)
    )


def test_byte_bpe_round_trip(run, texts):
    token_ids = build_reference_encoding().encode_ordinary_batch(
        [text for _, text in texts]
    )
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for (doc_id, text), ids in zip(texts, token_ids)
    ]
    assert run(queries.byte_bpe_round_trip) == expected


def test_near_duplicate_documents(run, texts):
    assert Counter(
        run(queries.near_duplicate_documents)
    ) == test_near_duplicates.brute_force(texts, 2)


def test_near_duplicate_embeddings(run, folder):
    rows = table(folder, "embeddings", "vec_id", "embedding", "label")
    assert Counter(
        run(queries.near_duplicate_embeddings)
    ) == test_embedding_duplicates.brute_force(rows)


def test_word_piece_counts(run, texts):
    reference = test_wordpiece.build_reference_wordpiece(
        read_pieces(queries.vocabulary_path("piece_bpe_32k.model"))
    )
    assert run(queries.word_piece_counts) == [
        (doc_id, *test_wordpiece.brute_force(reference, text)) for doc_id, text in texts
    ]


def test_repeated_passages(run, texts):
    expected = [
        (*fields, sha256_hex(deduplicated_text))
        for *fields, deduplicated_text in test_substrings.brute_force(texts, 35)
    ]
    assert run(queries.repeated_passages) == expected


def test_toxicity_scores_on_held_out_labels(spark, test_data):
    labels = dict(table(test_data / "sf0.1", "labels", "doc_id", "toxic"))
    predictions = queries.toxicity_scores(spark, str(test_data / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.88
    )


def test_document_languages_on_held_out_labels(spark, test_data):
    labels = dict(table(test_data / "sf0.01", "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, str(test_data / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
