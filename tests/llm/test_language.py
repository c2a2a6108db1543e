from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from stridelake.llm.arrays import counts_to_offsets
from stridelake.llm.crf import Lattice
from stridelake.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 150, LANGUAGES[i % 3]), LANGUAGES[i % 3])
        for i in range(60)
    ]
    return fit_language_model(
        documents(
            spark,
            [
                *rows,
                rows[0],
                (70, None, "xx"),
                (71, "text", None),
                (None, "text", "yy"),
            ],
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = counts_to_offsets([3, 0, 5, 1, 5])
    transitions = rng.normal(size=(3, 3))
    potentials = rng.random((offsets[-1], 3))
    marginals = np.zeros_like(potentials)
    expected_transitions = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        path_weights = [
            potentials[np.arange(start, end), p].prod()
            * np.exp(transitions[p[:-1], p[1:]].sum())
            for p in paths
        ]
        for path, probability in zip(paths, np.divide(path_weights, sum(path_weights))):
            marginals[np.arange(start, end), path] += probability
            np.add.at(expected_transitions, (path[:-1], path[1:]), probability)
    lattice = Lattice(potentials, offsets, transitions)
    assert np.allclose(lattice.marginals(), marginals) and np.allclose(
        lattice.expected_transitions(), expected_transitions
    )


def test_classifies_held_out_texts_regardless_of_input_label(spark, model):
    docs = documents(
        spark,
        [(i, generate_text(-i, 8, LANGUAGES[i % 3]), "wrong") for i in range(1, 90)],
    )
    assert all(
        row.lang_pred == LANGUAGES[row.doc_id % 3]
        for row in identify_languages(docs, model).collect()
    )
    assert (
        model.languages == sorted(LANGUAGES)
        and (model.transitions.argmax(axis=1) == range(3)).all()
    )


def test_locates_code_switches_and_predicts_dominant_language(spark, model):
    text = " ".join(
        [
            generate_text(1, 3000, "en"),
            generate_text(2, 6, "ru"),
            generate_text(3, 27_000, "de"),
        ]
    )
    prediction = identify_languages(documents(spark, [(1, text)]), model).first()
    labels = [
        segment.lang for segment in prediction.segments for _ in range(segment.length)
    ]
    assert (
        np.mean(np.array(labels) == ["en"] * 3000 + ["ru"] * 6 + ["de"] * 27_000)
        > 0.999
    )
    assert (3000, 6, "ru") in prediction.segments and (
        prediction.lang_pred,
        round(prediction.score, 2),
    ) == ("de", 0.9)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "́ ½ 🙂", "ع"]),
        (None, "ing"),
        (20, "ung"),
        (20, "ung"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.lang_pred == "und" for row in predictions] == [
        not any(map(str.isalpha, text or "")) for _, text in rows
    ]
    assert all(0 <= row.score <= 1 for row in predictions)


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert tuple(
        identify_languages(documents(spark, [(1, "some text")]), empty_model).first()
    ) == (1, "und", 0, [])
    assert identify_languages(documents(spark, []), empty_model).collect() == []
