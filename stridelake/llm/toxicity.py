"""Toxicity classification using multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's score is a logistic function of its words and their stems, and a document's score is the
noisy-OR of its sentence scores. Labels are document-level; the model learns which sentences are toxic.

The logistic curve is rescaled to start at 0, so non-toxic sentences never add up to a toxic document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    counts_to_offsets,
    flatten_bytes,
    hash_spans,
    list_array,
    mix64,
    row_sums,
)
from stridelake.llm.batches import Columns, map_values, iter_slices, sanitize_text
from stridelake.llm.sampling import LabelledSample, sample_examples
from stridelake.llm.words import split_letter_words

THRESHOLD = 0.3

# Intercept: the logit of a sentence with no toxic features.
_BIAS = -3.5

# Noisy-OR leak: the probability that a document is labelled toxic for reasons its words do not explain.
_LEAK = 0.003

_NUM_FEATURES = 2**22
_STEM_BYTES = (4, 5, 6, 7, 8)
_SENTENCE_ENDS = bytes(byte in b".!?\n" for byte in range(256))

_SCORE_DDL = (
    "score double, offending array<struct<start: int, length: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding the hashed ``features`` that indicate toxicity and their ``weights``."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array, threshold: float) -> Columns:
        sentences = _Sentences(texts)
        word_scores = self._weight_table[sentences.features].sum(axis=0)
        hazards = _hazards(
            row_sums(word_scores[sentences.codes], sentences.word_bounds, np.float64)
        )
        sentence_scores = -np.expm1(-hazards)
        toxic_idx = np.flatnonzero(sentence_scores >= threshold)
        fields = [*sentences.spans(toxic_idx), sentence_scores[toxic_idx]]
        spans = pa.StructArray.from_arrays(fields, ["start", "length", "score"])
        doc_scores = -np.expm1(-row_sums(hazards, sentences.bounds))
        return doc_scores, list_array(
            spans, np.searchsorted(toxic_idx, sentences.bounds)
        )

    @cached_property
    def _weight_table(self) -> np.ndarray:
        table = np.zeros(_NUM_FEATURES, np.float32)
        table[self.features] = self.weights
        return table


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 24 * 2**20,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_rows`` texts and ``max_bytes`` in total.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored. If there are no
    toxic examples, the model classifies everything as non-toxic.
    """
    labels_df = labels.select("doc_id", F.col("toxic").cast("boolean").alias("label"))
    return train(sample_examples(docs, labels_df, max_rows, max_bytes))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    keep: Iterable[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, ``score`` and ``offending`` sentences scoring at least ``threshold``.

    Sentence spans use zero-based code point offsets. Text without letters scores 0. Duplicate rows and
    null ids are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_values(
        docs,
        sanitize_text(),
        lambda texts: broadcast_model.value.score(texts, threshold),
        _SCORE_DDL,
        keep,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    scored_df = score_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, threshold, ["row"]
    )
    return scored_df.filter(F.col("score") < threshold).select("row.*")


def train(
    examples: LabelledSample,
    l2_penalty: float = 2,
    min_llr: float = 4,
    num_steps: int = 200,
) -> ToxicityModel:
    """Fit the noisy-OR model by maximum likelihood with L2 regularization of strength ``l2_penalty``.

    Toxic terms tend to co-occur, so a few of them explain nearly all labels. L2 regularization spreads
    the weight across all of them, so each is also detected on its own.
    """
    is_toxic = examples.labels.astype(bool)
    if not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    sample_weights = examples.weights / examples.weights[is_toxic].mean()
    features = _select_toxic_features(examples, min_llr)
    sentence_idx, feature_idx, sentence_counts = _collect_occurrences(
        examples, features
    )
    candidate_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
    doc_idx = (
        np.searchsorted(
            counts_to_offsets(sentence_counts), candidate_sentences, "right"
        )
        - 1
    )

    # Adam optimizer, with weights clipped to be non-negative.
    weights = np.ones(len(features))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(num_steps):
        raw_scores = np.bincount(
            sentence_idx, weights[feature_idx], len(candidate_sentences)
        )
        doc_hazards = (
            _LEAK + np.bincount(doc_idx, _hazards(raw_scores), len(is_toxic))
        ).clip(max=50)
        sentence_gradient = (
            sample_weights * np.where(is_toxic, -1 / np.expm1(doc_hazards), 1)
        )[doc_idx] / (1 + np.exp(-_BIAS - raw_scores))
        gradient = (
            np.bincount(feature_idx, sentence_gradient[sentence_idx], len(features))
            + l2_penalty * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        weights = (
            weights
            - 0.4
            * (1 - step / num_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-6)
        ).clip(0)
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def _hazards(raw_scores: np.ndarray) -> np.ndarray:
    """Return the negative log probability that each sentence is non-toxic. These are additive under noisy-OR."""
    return np.logaddexp(0, _BIAS + raw_scores) - np.logaddexp(0, _BIAS)


def _iter_sentence_batches(
    examples: LabelledSample,
) -> Iterator[tuple[_Sentences, np.ndarray]]:
    for batch in iter_slices(
        [
            pa.record_batch(
                {"text": examples.texts, "toxic": examples.labels.astype(int)}
            )
        ],
        "text",
    ):
        yield _Sentences(batch["text"]), batch["toxic"].to_numpy()


def _select_toxic_features(examples: LabelledSample, min_llr: float) -> np.ndarray:
    """Select features overrepresented in toxic texts, with a log-likelihood ratio of at least ``min_llr``.

    Expected counts are proportional to each class's share of all words. Without feature selection, the
    model would overfit to rare words unique to each toxic text.
    """
    doc_freqs = np.zeros((2, _NUM_FEATURES), np.int32)
    class_word_counts = np.ones(2)
    for sentences, labels in _iter_sentence_batches(examples):
        doc_idx = np.repeat(np.arange(len(labels)), sentences.words.counts)
        class_word_counts += np.bincount(labels[doc_idx], minlength=2)
        for word_features in sentences.features:
            feature_doc_keys = np.sort(
                word_features[sentences.codes] * np.int64(len(labels)) + doc_idx
            )
            feature_ids, feature_doc_idx = np.divmod(
                feature_doc_keys[np.diff(feature_doc_keys, prepend=-1) > 0], len(labels)
            )
            np.add.at(
                doc_freqs.ravel(),
                labels[feature_doc_idx] * _NUM_FEATURES + feature_ids,
                np.int32(1),
            )
    features = np.flatnonzero(doc_freqs[1] > 1)
    observed = doc_freqs[:, features]
    expected = np.outer(
        class_word_counts / class_word_counts.sum(), observed.sum(axis=0)
    )
    llr = (observed * np.log(observed.clip(1) / expected)).sum(axis=0)
    return features[(observed[1] > expected[1]) & (llr >= min_llr)]


def _collect_occurrences(
    examples: LabelledSample, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return :meth:`_Sentences.occurrences` across all examples, plus the sentence count of each example."""
    batch_results, sentence_offset = [], 0
    for sentences, _ in _iter_sentence_batches(examples):
        sentence_idx, feature_idx = sentences.occurrences(features)
        batch_results.append(
            (sentence_offset + sentence_idx, feature_idx, np.diff(sentences.bounds))
        )
        sentence_offset += sentences.bounds[-1]
    return tuple(map(np.concatenate, zip(*batch_results)))


class _Sentences:
    """Texts split into sentences. Text ``t`` has sentences ``bounds[t]:bounds[t + 1]``, each with at least one word."""

    def __init__(self, texts: pa.Array):
        self.words = split_letter_words(texts)
        delimiter_positions = np.flatnonzero(
            np.frombuffer(self.words.data.tobytes().translate(_SENTENCE_ENDS), bool)
        )
        ends = np.searchsorted(self.words.starts, delimiter_positions)
        self.word_bounds = np.append(0, ends[np.diff(ends, prepend=0) > 0])
        self.bounds = np.searchsorted(self.word_bounds, self.words.bounds)
        unique_words, self.codes = self.words.distinct()
        self.features = _word_features(unique_words)

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and the index into ``features`` for each occurrence of those features."""
        feature_lookup = np.full(_NUM_FEATURES, -1, np.int32)
        feature_lookup[features] = np.arange(len(features))
        word_feature_idx = feature_lookup[self.features]
        matched_word_idx = np.flatnonzero(
            (word_feature_idx >= 0).any(axis=0)[self.codes]
        )
        feature_idx = word_feature_idx[:, self.codes[matched_word_idx]]
        return (
            np.searchsorted(
                self.word_bounds,
                matched_word_idx[np.nonzero(feature_idx >= 0)[1]],
                "right",
            )
            - 1,
            feature_idx[feature_idx >= 0],
        )

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the given sentences in code points, from first letter to last."""
        words = self.words
        continuation_positions = np.flatnonzero(words.data & 0xC0 == 0x80)
        text_starts = words.text_bounds[
            np.searchsorted(self.bounds, sentence_idx, "right") - 1
        ]
        first_word = self.word_bounds[sentence_idx]
        last_word = self.word_bounds[sentence_idx + 1] - 1
        byte_offsets = np.stack(
            [text_starts, words.starts[first_word], words.ends[last_word]]
        )
        return tuple(
            np.diff(
                byte_offsets - np.searchsorted(continuation_positions, byte_offsets),
                axis=0,
            ).astype(np.int32)
        )


def _word_features(words: pa.Array) -> np.ndarray:
    """Return a matrix of hashed features, with one row for whole words and one per stem length."""
    data, offsets = flatten_bytes(words)
    starts, ends = offsets[:-1], offsets[1:]
    ends_by_type = [
        ends,
        *(np.minimum(starts + length, ends) for length in _STEM_BYTES),
    ]
    hashes = [
        mix64(hash_spans(data, starts, span_ends) + np.uint64(feature_type))
        for feature_type, span_ends in enumerate(ends_by_type)
    ]
    return (np.stack(hashes) & np.uint64(_NUM_FEATURES - 1)).astype(np.int32)
