"""Compare the deduplication queries with their reference SQL on standard and edge-case datasets."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stridelake.llm import definitions, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, generate_text
from tests.support import assert_same_rows

SQL_DEFINITIONS = {
    queries.near_duplicate_documents: definitions.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.near_duplicate_embeddings: definitions.NEAR_DUPLICATE_EMBEDDINGS_SQL,
    queries.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
}


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def folder(request, test_data, tmp_path_factory):
    if request.param == "ordinary":
        return test_data / "sf0.01"
    folder = tmp_path_factory.mktemp("odd")
    original = generate_text("original", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original.upper(),
        apply_random_edits(original, 0, 3),
        "la " * 35,
        "lo " * 36,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        folder / "documents.parquet",
    )
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1],
        [3],
        [1, 0],
        [9, 1],
        [1, 0, 0],
    ] * 3
    labels = [(1, 1, None)[3 * i // len(vectors)] for i in range(len(vectors))]
    columns = {
        "vec_id": range(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": labels,
    }
    pq.write_table(pa.table(columns), folder / "embeddings.parquet")
    return folder


@pytest.mark.parametrize("query", SQL_DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = connection.sql(SQL_DEFINITIONS[query])
    actual = query(spark, str(folder))
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
