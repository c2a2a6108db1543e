from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stridelake.llm.arrays import hash_sequences, label_components
from stridelake.llm.batches import iter_slices
from stridelake.llm.words import split_letter_words, split_words
from tests.llm.corpus import connected_components, words_of


@given(st.lists(st.text(" \t\n\x0b\x00aé漢 ", max_size=40), max_size=6))
def test_split_words_matches_regex_and_hashes_are_one_to_one(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [word.decode() for word in words.values().to_pylist()]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == [
        words_of(text) for text in texts
    ]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_split_letter_words_excludes_digits_and_unicode_punctuation():
    words = split_letter_words(pa.array(["«Élan», x2—ΑΒ。漢字"]))
    assert [word.decode() for word in words.values().to_pylist()] == [
        "élan",
        "x",
        "αβ",
        "漢字",
    ]


def test_sequence_hash_depends_on_order_but_not_offset():
    hashes = split_words(pa.array(["a b c a b a"])).hashes()
    first_ab, second_ab, ba = hash_sequences(
        hashes, np.array([0, 3, 4]), np.array([2, 5, 6])
    )
    assert first_ab == second_ab != ba


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14))
def test_label_components_matches_reference(edges):
    labels = label_components(12, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(labels)) == connected_components(range(12), edges)


def test_iter_slices_splits_by_size_without_dropping_rows():
    batch = pa.record_batch({"text": ["a" * 3000, None, "b" * 9000, "", "c" * 3000]})
    assert [
        len(batch_slice)
        for batch_slice in iter_slices([batch, batch[:0]], "text", 4000)
    ] == [2, 1, 2]
