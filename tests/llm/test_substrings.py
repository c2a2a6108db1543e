from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stridelake.llm.arrays import counts_to_offsets
from stridelake.llm.rlz import ReferenceBlock
from stridelake.llm.substrings import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
)


def find_duplicate_positions(sequences, window_size):
    sequence_ngrams = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in sequences
    ]
    counts = Counter(ngram for ngrams in sequence_ngrams for ngram in ngrams)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window_size)
        }
        for ngrams in sequence_ngrams
    ]


def brute_force(rows, window_size):
    sequences = [words_of(text) for _, text in rows]
    return Counter(
        (
            doc_id,
            len(words),
            len(duplicate_positions),
            " ".join(
                word for i, word in enumerate(words) if i not in duplicate_positions
            ),
        )
        for (doc_id, _), words, duplicate_positions in zip(
            rows, sequences, find_duplicate_positions(sequences, window_size)
        )
    )


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=25), min_size=1, max_size=5
    ),
    st.integers(1, 6),
)
def test_long_factors_cover_exactly_the_repeated_ngrams(passages, min_length):
    block = ReferenceBlock(
        np.concatenate(passages),
        counts_to_offsets([len(tokens) for tokens in passages]),
    )
    covered = [set() for _ in passages]
    for passage_id, offset, length in zip(*block.long_factors(min_length)):
        covered[passage_id] |= set(range(offset, offset + length))
    assert covered == find_duplicate_positions(passages, min_length)


def test_greedy_factorization_finds_repeats_across_factor_boundaries():
    passages = [[0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 4], [3, 4, 5]]
    passage_ids, offsets, lengths = ReferenceBlock(
        np.concatenate(passages), counts_to_offsets([6, 5, 3])
    ).long_factors(3)
    assert list(zip(offsets[passage_ids == 0], lengths[passage_ids == 0])) == [
        (0, 5),
        (3, 3),
    ]


@pytest.mark.parametrize(
    ("session", "window", "block"),
    [("shuffling_spark", 35, 4096), ("cramped_spark", 35, 3), ("spark", 2, 5)],
)
def test_remove_repeats_matches_brute_force(request, session, window, block):
    passage = generate_text("passage", 60)
    line = generate_text("line", 20)
    long_text = generate_text("long", 40_000, "de")
    threshold_text = generate_text("just", 35)
    short_text = generate_text("short", 34)
    texts = [
        *EDGE_CASE_TEXTS,
        threshold_text,
        f"a\n{threshold_text}",
        f"b {short_text} c",
        f"d {short_text} e",
        threshold_text.upper(),
        "la " * 35,
        "lo " * 36,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text[-9000:], 0, 30),
        f"{generate_text(0, 50)} between {generate_text(0, 50)}",
        *[generate_text("copy", 80)] * 9,
    ]
    texts += [
        f"{generate_text(i, i)} {passage}\t{generate_text(-i, 30)} {line} {generate_text(i + 0.5, 25)}"
        for i in range(1, 30)
    ]
    rows = [
        *enumerate(texts),
        (None, f"{passage} no id"),
        *((90, generate_text(seed, 40)) for seed in (90, 90, 91)),
    ]
    output_rows = remove_repeats(
        documents(request.getfixturevalue(session), rows), window, block_passages=block
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in output_rows
    )
    assert actual == brute_force(rows, window)
    assert all(
        sum(span.length for span in row.spans) == row.n_removed for row in output_rows
    )


def test_id_and_hash_collision_does_not_mix_up_spans(spark):
    texts_df = spark.range(400_000).select(
        F.concat_ws(" ", F.hex(F.xxhash64("id")), "id").alias("text")
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("one"), F.max("text").alias("other")
    )
    _, text, colliding_text = hash_groups_df.filter("one != other").first()
    rows = [(None, text), (None, colliding_text), (1, text)]
    actual = remove_repeats(documents(spark, rows), 2).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, row.text) for row in actual
    ) == brute_force(rows, 2)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, " é\n\nx y z  b\tx y z"), (2, " left\talone \n"), (3, None)]
    actual_df = remove_repeats(documents(spark, rows), 3, ["doc_id", "doc"])
    assert sorted(map(tuple, actual_df.collect())) == [
        (1, "extra", " é\n\nb\t", 8, 6, [(1, 3), (5, 3)]),
        (2, "extra", " left\talone \n", 2, 0, []),
        (3, "extra", None, 0, 0, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
