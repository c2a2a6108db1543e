from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from stridelake.storage.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_byte_bpe import build_reference_encoding
from tests.llm.test_toxicity import LABELS_DDL, make_document_text

PASSAGE = generate_text("passage", 60)
ORIGINAL = generate_text("original", 300)
PLANTED_DOCUMENTS = [
    (1000, ORIGINAL),
    (1000, ORIGINAL),
    (1001, ORIGINAL),
    (1002, apply_random_edits(ORIGINAL, 0, 2)),
    (1003, f"{generate_text('a', 80)}\n{PASSAGE}"),
    (1004, f"{PASSAGE}\n{generate_text('b', 80)}"),
    (1005, PASSAGE),
    (1006, f"{generate_text('c', 20_000)} grobnik"),
    (None, "without an id", None, None),
    *enumerate(EDGE_CASE_TEXTS, 2000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(i, make_document_text(i), "en", f"source{i % 3}") for i in range(300)]
    documents(spark, rows + PLANTED_DOCUMENTS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(300)], LABELS_DDL
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def run_stages_separately(spark, docs_df, data_dir):
    outputs, schema = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs[name] = docs_df.collect()
    return outputs


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_rows = docs_df.collect()
    outputs = run_stages_separately(spark, docs_df, folder)

    assert {
        row.doc_id for row in Counter(input_rows) - Counter(outputs["toxicity"])
    } == {*range(0, 300, 5), 1006}
    assert sorted(
        row.doc_id
        for row in Counter(outputs["toxicity"]) - Counter(outputs["near_dedup"])
    ) == [1000, 1001, 1002]
    assert {
        row.doc_id
        for row in set(outputs["near_dedup"]) - set(outputs["substring_dedup"])
    } == {1003, 1004, 1005}
    rewritten = {
        (row.text, row.n_chars)
        for row in set(outputs["substring_dedup"]) - set(outputs["near_dedup"])
    }
    assert rewritten == {
        (text, len(text))
        for text in (generate_text("a", 80) + "\n", generate_text("b", 80))
    }
    assert (
        set(outputs["mixing"]) < set(outputs["substring_dedup"])
        and 1 < max(Counter(outputs["mixing"]).values()) <= 3
    )

    reference = build_reference_encoding()
    decoded = Counter(
        (row.doc_id, reference.decode(row.ids), row.lossless)
        for row in outputs["byte_bpe"]
    )
    assert decoded == Counter(
        (row.doc_id, row.text or "", True) for row in outputs["mixing"]
    )
    assert sorted(map(str, corpus_pipeline.run(spark, folder).collect())) == sorted(
        map(str, outputs["byte_bpe"])
    )


def test_all_stages_handle_empty_input(spark, folder):
    assert not any(run_stages_separately(spark, documents(spark, []), folder).values())
