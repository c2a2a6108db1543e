from __future__ import annotations

from collections import Counter

import pytest

from stridelake.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mix,
)
from tests.llm.corpus import documents, generate_text

# Sorted by code point, the sources are assigned weights 5, 2, 1, 5, 2 and 1.
SIZES = {
    "B": [10] * 4,
    "a": [20] * 200,
    "b": [None, 0],
    "z": [30] * 70,
    "é": [10] * 180 + [6000],
    None: [5] * 212,
}


@pytest.fixture(scope="module")
def docs(shuffling_spark):
    texts = [
        (size and generate_text(size, size), source)
        for source, sizes in SIZES.items()
        for size in sizes
    ]
    rows = [
        (i or None, "" if text == 0 else text, None, source)
        for i, (text, source) in enumerate(texts)
    ]
    return documents(shuffling_spark, [*rows[:-1], rows[-2]])


@pytest.fixture(scope="module")
def sizes(docs):
    return compute_document_sizes(docs)


@pytest.fixture(scope="module")
def mix(sizes):
    return plan_mix(sizes, assign_round_robin_weights(sizes, (5, 2, 1)))


def test_redistributes_excess_budget_until_no_source_exceeds_cap(mix, sizes):
    rows = mix.allot(sizes).collect()
    # "z" exceeds its cap only after the excess budget from "B" and "b" is redistributed.
    budget_per_weight = (15_000 - 120 - 6300) / 5
    expected = {
        "B": 120,
        "a": 2 * budget_per_weight,
        "b": 0,
        "z": 6300,
        "é": 2 * budget_per_weight,
        None: budget_per_weight,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert len(rows) == sum(map(len, SIZES.values()))
    for source, target in expected.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 5
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_mix_replicates_rows_unchanged_regardless_of_partitioning(mix, docs, sizes):
    repartitioned_sizes = compute_document_sizes(docs.repartition(5))
    allocations = plan_mix(
        repartitioned_sizes, assign_round_robin_weights(repartitioned_sizes, (5, 2, 1))
    ).allot(repartitioned_sizes)
    copies = {row.doc_id: row.copies for row in allocations.collect()}
    expected = Counter(row for row in docs.collect() for _ in range(copies[row.doc_id]))
    assert Counter(mix.apply(docs).collect()) == expected


def test_caps_budget_at_max_epochs_and_excludes_unweighted_sources(
    shuffling_spark, sizes
):
    weights = shuffling_spark.createDataFrame(
        [("a", 1.0), ("z", 0.0), ("gone", 9.0)], "source string, weight double"
    )
    rows = plan_mix(sizes, weights, budget=10, max_epochs=2.5).allot(sizes).collect()
    assert {row.source for row in rows if row.copies} == {"a"} and sum(
        row.taken for row in rows
    ) == 10_000


def test_empty_input_returns_empty_mix(spark):
    sizes = compute_document_sizes(documents(spark, []))
    assert (
        plan_mix(sizes, assign_round_robin_weights(sizes, (1,))).allot(sizes).isEmpty()
    )
