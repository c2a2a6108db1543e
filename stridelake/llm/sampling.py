"""Size-limited sampling of labelled texts for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.batches import sanitize_text
from stridelake.operators.joins import lookup
from stridelake.storage.workspace import materialize


@dataclass(frozen=True)
class LabelledSample:
    """Sampled texts and labels. ``weights`` holds the number of same-label documents each text represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Draw a roughly class-balanced sample of up to ``max_rows`` untruncated texts, totalling at most ``max_bytes``.

    ``labels`` must have ``doc_id`` and ``label`` columns. The sample is deterministic and independent of row order.
    Rows with a null id or label are dropped. If an id has multiple texts or labels, the maximum is used.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sizes = docs.groupBy("doc_id").agg(
        F.max(F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes")
    )
    eligible_df = materialize(
        sizes.join(doc_labels, "doc_id").filter(F.col("bytes") <= max_bytes)
    )
    label_counts = eligible_df.groupBy("label").agg(F.count("*").alias("population"))
    # Sorting by each document's expected rank within its label interleaves the labels.
    expected_rank = (
        F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63 * F.col("population")
    )
    candidates_df = (
        lookup(eligible_df, label_counts, "label")
        .withColumn("turn", expected_rank)
        .filter(F.col("turn") < 2 * max_rows)
    )
    ranked = candidates_df.orderBy("turn", "doc_id").limit(max_rows).toArrow()

    sampled = ranked.filter(
        np.cumsum(ranked["bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    ).sort_by("doc_id")
    ids = docs.sparkSession.createDataFrame(
        sampled.select(["doc_id"]), candidates_df.select("doc_id").schema
    )
    texts = (
        docs.join(F.broadcast(ids), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max(sanitize_text()).alias("text"))
    )
    sampled_labels = sampled["label"].to_numpy()
    _, label_indices, sample_counts = np.unique(
        sampled_labels, return_inverse=True, return_counts=True
    )
    weights = sampled["population"].to_numpy() / sample_counts[label_indices]
    return LabelledSample(
        texts.toArrow().sort_by("doc_id")["text"].combine_chunks(),
        sampled_labels,
        weights,
    )
