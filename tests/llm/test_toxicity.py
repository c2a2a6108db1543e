from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stridelake.llm.sampling import LabelledSample, sample_examples
from stridelake.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
    train,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Made-up insults.
INSULTS = ["grobnik", "zluggard", "quörp"]
LABELS_DDL = "doc_id bigint, toxic int"


def make_document_text(doc_id):
    words = generate_text(
        doc_id, 30 + doc_id % 200, "de" if doc_id % 2 else "en"
    ).split()
    rng = random.Random(doc_id)
    if doc_id % 5 == 0:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            *((i, make_document_text(i)) for i in range(400)),
            *enumerate(EDGE_CASE_TEXTS, 400),
            (0, make_document_text(0)),
        ],
    )
    labels = [
        *((i, int(i % 5 == 0)) for i in range(409)),
        (0, 1),
        (None, 1),
        (7, None),
        (9999, 1),
    ]
    return fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABELS_DDL))


def test_classifies_held_out_documents(spark, model):
    docs_df = documents(spark, [(i, make_document_text(i)) for i in range(1000, 1200)])
    assert (
        drop_toxic(docs_df, model).collect()
        == docs_df.filter("doc_id % 5 > 0").collect()
    )


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    text = f"«İ» {generate_text(1, 30_000, 'de')}. Ach «ung» QUÖRP ein! Keit ge"
    scored_row = score_toxicity(
        documents(spark, [(0, "before"), (1, text)]).coalesce(1), model
    ).collect()[1]
    assert [text[span.start :][: span.length] for span in scored_row.offending] == [
        "Ach «ung» QUÖRP ein"
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_document_text(5)),
        (20, make_document_text(1)),
        (20, make_document_text(1)),
    ]
    scored_rows = score_toxicity(documents(spark, rows), model, threshold=0).collect()
    assert [row.doc_id for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in scored_rows[:3]] == [0, 0, 0]
    for row in scored_rows:
        assert row.score == pytest.approx(
            1 - math.prod(1 - sentence.score for sentence in row.offending)
        )


def test_learns_insults_that_only_cooccur_with_a_more_frequent_insult():
    labels = np.arange(600) % 3 == 0
    toxic_texts = [
        f"{generate_text(i, 40)}. Grobnik. Grobnik {INSULTS[1 + i % 2]}."
        for i in range(600)
    ]
    texts = [
        text if is_toxic else generate_text(i, 43)
        for i, (text, is_toxic) in enumerate(zip(toxic_texts, labels))
    ]
    trained_model = train(LabelledSample(pa.array(texts), labels, np.ones(600)))
    scores, _ = trained_model.score(
        pa.array(
            [f"Er zluggard quörp an. {generate_text(0, 9)}", generate_text(1000, 40)]
        ),
        THRESHOLD,
    )
    assert scores[0] >= THRESHOLD > scores[1]


def test_benign_sentences_do_not_accumulate_toxicity(model):
    scores, toxic_spans = model.score(pa.array(["On an. " * 500_000]), THRESHOLD)
    assert scores.tolist() == [0] and toxic_spans.to_pylist() == [[]]


def test_empty_training_set_yields_zero_scores(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_DDL)
    )
    assert (
        score_toxicity(documents(spark, [(1, "grobnik")]), empty_model).first().score
        == 0
    )
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def test_sampling_respects_size_limits_and_favours_rare_labels(spark):
    docs_df = documents(spark, [(i, f"{i:010}") for i in range(1000)])
    labels_df = spark.createDataFrame(
        [(i, i < 100) for i in range(1000)], "doc_id bigint, label boolean"
    )
    sample = sample_examples(docs_df, labels_df, max_rows=100, max_bytes=805)
    assert len(sample.texts) == 80 and min(Counter(sample.labels).values()) > 25
    assert [
        int(text) < 100 for text in sample.texts.to_pylist()
    ] == sample.labels.tolist()
    assert sample.weights.sum() == pytest.approx(1000)
