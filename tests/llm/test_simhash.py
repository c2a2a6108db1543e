from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from stridelake.llm.simhash import (
    find_near_fingerprint_pairs,
    compute_fingerprints,
    summarize_neighbours,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
)


def reference_simhash(text):
    bit_sums = [0] * 64
    for word, count in Counter(words_of((text or "").lower())).items():
        word_hash, weight = xxhash.xxh64_intdigest(
            word.encode(), seed=42
        ), count.bit_length() * min(len(word), 12)
        bit_sums = [
            total + (weight if word_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_without_python_udfs(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "tied vote"),
        (20, "a a a b"),
        (20, "a a a b"),
        (20, "c"),
    ]
    rows.append((21, generate_text(1, 100_000)))
    actual_df = compute_fingerprints(documents(spark, rows))
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_hamming_distance_separates_near_duplicates_from_unrelated_text():
    text = generate_text(1, 600)
    assert (
        hamming_distance(
            reference_simhash(text), reference_simhash(apply_random_edits(text, 0, 1))
        )
        <= 3
        and hamming_distance(
            reference_simhash(text), reference_simhash(generate_text(2, 600))
        )
        > 12
    )


@pytest.mark.parametrize("radius", [3, 5])
def test_hamming_radius_search_matches_brute_force(cramped_spark, radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    values = [
        to_signed_int64(
            rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), i % 5))
        )
        for i in range(200)
    ]
    fingerprints_df = cramped_spark.createDataFrame(
        [*enumerate(values), (999, None)], "doc_id bigint, fingerprint bigint"
    )
    expected_pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted(set(values)), 2)
        if hamming_distance(a, b) <= radius
    ]
    assert (
        sorted(
            map(
                tuple,
                find_near_fingerprint_pairs(
                    fingerprints_df, radius, page_size=8
                ).collect(),
            )
        )
        == expected_pairs
    )
    neighbours = {
        value: [
            i
            for i, other in enumerate(values)
            if hamming_distance(value, other) <= radius
        ]
        for value in values
    }
    actual = summarize_neighbours(fingerprints_df, radius, page_size=8).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (value, len(ids) - 1, ids[0]) for value, ids in neighbours.items()
    )


def test_empty_input_returns_no_neighbours(spark):
    assert (
        summarize_neighbours(compute_fingerprints(documents(spark, []))).collect() == []
    )
