from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.llm.embedding_duplicates import find_embedding_duplicate_groups
from stridelake.llm.quantization import Quantizer, l2_normalize
from tests.llm.corpus import connected_components

EMBEDDINGS_DDL = "vec_id bigint, embedding array<double>, label int"


def make_similar_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = l2_normalize(vectors)
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = connected_components(ids, ids[np.argwhere(adjacency)])
    return Counter(
        (i, degree, component_ids[i], component_ids[i] == i)
        for i, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_quantizer_keeps_all_matches_and_prunes_most_non_matches():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(2000, 30)))
    quantizer = Quantizer.fit(vectors[:1000], lists=4, cosine=0.93, recall=1)
    list_ids, _, codes, min_scores = quantizer.encode(vectors)
    queries = make_similar_vectors(vectors[list_ids == 0], 0.93, rng)
    scores = quantizer.scores(
        queries,
        quantizer.tables(queries),
        np.arange(len(queries)),
        0,
        codes[list_ids == 0],
    )
    candidate_mask = scores >= min_scores[list_ids == 0]
    assert candidate_mask.diagonal().all() and candidate_mask.mean() < 0.01


def test_full_recall_matches_brute_force(cramped_spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(150, 10)))
    cluster = base_vectors[0] + rng.normal(0, 0.09, (150, 10))
    near_threshold = [
        make_similar_vectors(base_vectors[:40], cosine, rng)
        for cosine in (0.9301, 0.9299)
    ]
    vectors = np.concatenate(
        [
            base_vectors,
            cluster,
            *near_threshold,
            [base_vectors[2]] * 20,
            base_vectors[4:6] * 1e300,
            base_vectors[4:6] * 1e-300,
        ]
    )
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    rows.append(rows[7])
    first_vector = rows[0][1]
    invalid_vectors = [
        None,
        [],
        [0.0] * 10,
        *([value, *first_vector[1:]] for value in (None, math.nan, math.inf)),
    ] * 2
    edge_case_rows = [(1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    edge_case_rows += [
        (2000, first_vector, None),
        (2001, first_vector, None),
        (None, first_vector, 0),
        (2002, first_vector[:9], 0),
    ]
    embeddings = cramped_spark.createDataFrame(rows + edge_case_rows, EMBEDDINGS_DDL)
    embeddings = embeddings.withColumns(
        {name: F.lit("extra") for name in ("digest", "node", "copies", "kept")}
    )
    actual = find_embedding_duplicate_groups(
        embeddings, recall=1, tile_values=1184
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows) + Counter(
        (row[0], 0, row[0], True) for row in edge_case_rows
    )


def test_finds_all_pairs_when_inverted_lists_span_shards_and_tiles(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(400, 16)))
    cluster = base_vectors[0] + rng.normal(0, 0.003, (600, 16))
    vectors = np.concatenate(
        [base_vectors, cluster, make_similar_vectors(base_vectors[:100], 0.95, rng)]
    )
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_DDL)
    actual = find_embedding_duplicate_groups(
        embeddings, recall=1, sample_values=16 * 24, tile_values=320
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows)


def test_only_vectors_of_the_same_dimension_are_matched(spark):
    rng = np.random.default_rng(4)
    base_groups = [
        l2_normalize(rng.normal(size=(count, dim)))
        for count, dim in ((40, 8), (6, 7), (5, 40))
    ]
    groups = [
        np.concatenate([vectors, vectors[:1], make_similar_vectors(vectors, 0.95, rng)])
        for vectors in base_groups
    ]
    groups[0] = np.concatenate([groups[0], np.pad(groups[1], ((0, 0), (0, 1)))])
    rows = [
        [
            (1000 * group.shape[1] + i, vector.tolist(), 0)
            for i, vector in enumerate(group)
        ]
        for group in groups
    ]
    actual = find_embedding_duplicate_groups(
        spark.createDataFrame(sum(rows, []), EMBEDDINGS_DDL), recall=1
    ).collect()
    assert Counter(map(tuple, actual)) == sum(map(brute_force, rows), Counter())


def test_default_probes_achieve_high_recall_at_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(2000, 64)))
    rows = [
        (i, vector.tolist(), 0)
        for i, vector in enumerate(
            [*vectors, *make_similar_vectors(vectors, 0.9301, rng)]
        )
    ]
    actual = find_embedding_duplicate_groups(
        spark.createDataFrame(rows, EMBEDDINGS_DDL), sample_values=64_000
    ).collect()
    assert all(row.component_id == row.vec_id % 2000 for row in actual if row.n_links)
    assert 0.99 <= np.mean([row.n_links for row in actual]) <= 1


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    actual = find_embedding_duplicate_groups(
        spark.createDataFrame(rows, EMBEDDINGS_DDL)
    )
    assert list(map(tuple, actual.collect())) == [(1, 0, 1, True)] * len(rows)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
