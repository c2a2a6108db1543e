"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes and trigrams, the word itself, and its language in a
lexicon. Labels are only available per document, so transitions are learned from synthetic
code-switched sequences built by splicing together runs of words.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    flatten_bytes,
    hash_spans,
    list_array,
    row_sums,
    find_run_offsets,
    ragged_indices,
)
from stridelake.llm.batches import Columns, map_values, sanitize_text
from stridelake.llm.crf import Lattice
from stridelake.llm.sampling import LabelledSample, sample_examples
from stridelake.llm.words import split_letter_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_AFFIX_BYTES = (1, 2, 3, 4)
_LEXICON_WORDS = 2**15
_RUN_WORDS = 24
_CHAIN_WORDS = 64
_CHAINS_PER_STEP = 128

# Divided by the number of languages to get the bytes of text per inference slice.
_LATTICE_BYTES = 20 * 2**20

_PREDICTION_DDL = "lang_pred string, score double, segments array<struct<start: int, length: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters. ``weights`` has shape (hashed features, languages), and ``lexicon`` holds word hashes."""

    languages: list[str]
    lexicon: pd.Index
    lexicon_languages: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> Columns:
        is_classifiable = pc.and_(
            pc.match_substring_regex(texts, r"\pL"), bool(self.languages)
        )
        words = split_letter_words(pc.if_else(is_classifiable, texts, ""))
        vocabulary, word_ids = words.distinct()
        potentials = self.potentials(*self.features(vocabulary)).take(word_ids, axis=0)
        marginals = Lattice(potentials, words.bounds, self.transitions).marginals()
        mean_marginals = (
            row_sums(marginals, words.bounds, np.float64)
            / np.maximum(words.counts, 1)[:, None]
        )
        language_names = pa.array([*self.languages, UNDETERMINED])
        text_labels = np.where(
            words.counts > 0, mean_marginals.argmax(axis=1), len(self.languages)
        )

        word_labels = marginals.argmax(axis=1)
        boundaries = np.union1d(find_run_offsets(word_labels), words.bounds)
        offsets = np.searchsorted(boundaries, words.bounds)
        starts = boundaries[:-1] - np.repeat(words.bounds[:-1], np.diff(offsets))
        fields = [
            starts.astype(np.int32),
            np.diff(boundaries).astype(np.int32),
            language_names.take(word_labels[boundaries[:-1]]),
        ]
        segments = list_array(
            pa.StructArray.from_arrays(fields, ["start", "length", "lang"]), offsets
        )
        # Round away floating-point differences caused by how the texts were batched.
        return (
            language_names.take(text_labels),
            mean_marginals.max(axis=1).round(5),
            segments,
        )

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed features of each word as a ragged array (values, offsets)."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        ends = offsets[1:]
        lengths = np.diff(offsets)
        fourgrams = np.ndarray(
            len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,)
        ).astype(np.int64)
        hashes = hash_spans(data, starts, ends).view(np.int64)
        word_features = [
            hashes,
            np.append(self.lexicon_languages, -1)[self.lexicon.get_indexer(hashes)],
        ]
        for affix_lengths in (np.minimum(lengths, limit) for limit in _AFFIX_BYTES):
            word_features += [
                fourgrams[positions] & (1 << 8 * affix_lengths) - 1
                for positions in (starts, ends - affix_lengths)
            ]
        trigrams = fourgrams & 0xFFFFFF
        trigrams[(ends - 2)[lengths > 1]] &= 0xFFFF
        trigrams[ends - 1] &= 0xFF

        feature_offsets = counts_to_offsets(lengths + len(word_features))
        features = np.full(feature_offsets[-1], -1, np.int32)
        for feature_type, values in enumerate(word_features):
            features[feature_offsets[:-1] + feature_type] = _hash_features(
                values, feature_type
            )
        features[features < 0] = _hash_features(trigrams, len(word_features))
        return features, feature_offsets

    def potentials(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        scores = np.stack(
            [row_sums(weights.take(features), offsets) for weights in self.weights.T]
        )
        return np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T)


def fit_language_model(
    docs: DataFrame, max_rows: int = 4000, max_bytes: int = 12 * 2**20
) -> LanguageModel:
    """Train on rows with a non-null ``lang``, sampling at most ``max_rows`` texts and ``max_bytes`` in total.

    If there is no labelled text, the model always predicts ``und``.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    return train(sample_examples(docs, labels, max_rows, max_bytes))


def identify_languages(
    docs: DataFrame, model: LanguageModel, passthrough_cols: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Return ``passthrough_cols``, ``lang_pred``, ``score`` and ``segments`` for each row.

    ``lang_pred`` is the language with the highest expected share of words (ties are broken by name), and ``score``
    is that share. ``segments`` are spans of consecutive words in one language, where a word is a run of letters.
    A text without letters gets ``und`` with score 0. Duplicate rows and null ids are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = _LATTICE_BYTES // max(len(model.languages), 4)
    return map_values(
        docs,
        sanitize_text(),
        lambda texts: broadcast_model.value.label(texts),
        _PREDICTION_DDL,
        passthrough_cols,
        slice_bytes,
    )


def train(
    examples: LabelledSample, steps_per_language: int = 30, seed: int = 0
) -> LanguageModel:
    """Train the CRF with AdaGrad, maximizing the conditional likelihood of synthetic code-switched sequences."""
    words = split_letter_words(examples.texts)
    vocabulary, word_ids = words.distinct()
    languages, text_labels = np.unique(
        examples.labels[words.counts > 0], return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{len(languages)} languages are more than the {MAX_LANGUAGES} that a model can hold"
        )
    word_labels = np.repeat(text_labels, words.counts[words.counts > 0])
    num_labels = max(len(languages), 1)
    weights = np.zeros((1 << _FEATURE_BITS, num_labels), np.float32, order="F")
    transitions = np.zeros((num_labels, num_labels))
    model = LanguageModel(
        languages.tolist(),
        *_build_lexicon(vocabulary, word_ids, word_labels, num_labels),
        weights,
        transitions,
    )

    word_ids = word_ids[np.argsort(word_labels, kind="stable")]
    language_offsets = counts_to_offsets(np.bincount(word_labels))
    rng = np.random.default_rng(seed)
    chain_offsets = np.arange(_CHAINS_PER_STEP + 1) * _CHAIN_WORDS
    squared_grad_sums = [np.full_like(params, 1.0) for params in (weights, transitions)]
    for _ in range(steps_per_language * len(languages)):
        positions, targets = _sample_spliced_sequence(
            language_offsets, chain_offsets[-1], rng
        )
        unique_ids, inverse_indices = np.unique(
            word_ids[positions], return_inverse=True
        )
        features, offsets = model.features(vocabulary.take(unique_ids))
        lattice = Lattice(
            model.potentials(features, offsets)[inverse_indices],
            chain_offsets,
            transitions,
        )
        errors = lattice.marginals() - np.eye(num_labels)[targets]
        feature_errors = (
            np.repeat(np.bincount(inverse_indices, column), np.diff(offsets))
            for column in errors.T
        )
        chain_labels = targets.reshape(-1, _CHAIN_WORDS)
        observed_transitions = np.bincount(
            (chain_labels[:, :-1] * num_labels + chain_labels[:, 1:]).ravel(),
            minlength=num_labels**2,
        )
        gradients = (
            np.stack(
                [
                    np.bincount(features, column, len(weights))
                    for column in feature_errors
                ]
            ).T,
            lattice.expected_transitions()
            - observed_transitions.reshape(num_labels, num_labels),
        )
        for params, gradient, squared_grad_sum in zip(
            (weights, transitions), gradients, squared_grad_sums
        ):
            squared_grad_sum += gradient**2
            params -= 0.3 * gradient / np.sqrt(squared_grad_sum)
    return model


def _build_lexicon(
    vocabulary: pa.Array, word_ids: np.ndarray, labels: np.ndarray, num_labels: int
) -> tuple[pd.Index, np.ndarray]:
    """Return hashes of the top words seen at least 5 times, and the language where each is relatively most frequent."""
    word_counts = np.bincount(word_ids, minlength=len(vocabulary))
    top_ids = np.argsort(-word_counts, kind="stable")[
        : min(_LEXICON_WORDS, np.count_nonzero(word_counts >= 5))
    ]
    lexicon_indices = pd.Index(top_ids).get_indexer(word_ids)
    counts = np.bincount(
        (lexicon_indices * num_labels + labels)[lexicon_indices >= 0],
        minlength=len(top_ids) * num_labels,
    )
    frequencies = counts.reshape(-1, num_labels) / np.bincount(
        labels, minlength=num_labels
    )
    data, offsets = flatten_bytes(vocabulary)
    return pd.Index(
        hash_spans(data, offsets[top_ids], offsets[top_ids + 1]).view(np.int64)
    ), frequencies.argmax(axis=1)


def _sample_spliced_sequence(
    language_offsets: np.ndarray, num_words: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample ``num_words`` word positions and labels in runs, each with a random language and start position."""
    run_ids, positions_in_run = ragged_indices(
        np.diff(find_run_offsets(np.cumsum(rng.random(num_words) < 1 / _RUN_WORDS)))
    )
    labels = rng.integers(len(language_offsets) - 1, size=run_ids[-1] + 1)[run_ids]
    starts = rng.integers(2**40, size=run_ids[-1] + 1)[run_ids]
    return (
        language_offsets[labels]
        + (starts + positions_in_run) % np.diff(language_offsets)[labels],
        labels,
    )


def _hash_features(values: np.ndarray, feature_type: int) -> np.ndarray:
    return (values + (feature_type << 32)).view(
        np.uint64
    ) * GOLDEN_RATIO_64 >> np.uint64(64 - _FEATURE_BITS)
