"""Exact substring deduplication of a corpus using relative Lempel-Ziv (RLZ) parsing.

Parsing every document against the entire corpus would take quadratic time. Reference blocks are
therefore partitioned by content, so each passage only needs to be matched against one block:

1. A window's anchor (minimizer) is its n-gram with the minimum hash, where n is a third of the window
   size. Identical windows have identical anchors. Adjacent windows usually share an anchor, and each
   such run of windows forms a passage.
2. Passages with a unique anchor cannot match and are dropped. The rest are grouped into blocks by anchor.
3. Each block is indexed, and its passages are factorized against it by comparing words, not hashes.

For frequent anchors, identical passages are deduplicated before any text is shuffled, since an exact
duplicate is a single factor. If an anchor is too frequent for one block, its remaining passages are
split and repartitioned by progressively longer anchors, up to the full window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stridelake.functions.quoting import column
from stridelake.llm.arrays import (
    counts_to_offsets,
    hash_sequences,
    list_array,
    row_sums,
    find_run_offsets,
    ragged_indices,
)
from stridelake.llm.batches import (
    Columns,
    map_groups,
    map_slices,
    passthrough_columns,
    sanitize_text,
)
from stridelake.llm.rlz import ReferenceBlock
from stridelake.llm.words import Words, split_words
from stridelake.operators.frames import union_all
from stridelake.operators.joins import lookup_sparse, prefilter_by_key
from stridelake.storage.workspace import materialize, materialize_result

# Maximum number of passages per anchor in a reference block.
BLOCK_PASSAGES = 4096

_FREQUENT_ANCHOR_THRESHOLD = 64

_DOC_DDL = "doc struct<id: bigint, checksum: bigint>"
_PASSAGE_DDL = f"{_DOC_DDL}, start int, length int, lead int, anchor bigint"
_RESULT_DDL = "text string, n_words bigint, n_removed bigint, spans array<struct<start: int, length: int>>"


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    keep: Iterable[str] = ("doc_id",),
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including the first and any within the same document. Each output row has
    the ``keep`` columns, the remaining ``text``, the original ``n_words``, ``n_removed``, and the removed
    ``spans`` as zero-based word offsets. Whitespace outside the spans is preserved, and null text stays null.

    Each row is a separate document, even with a null or duplicate id, so duplicate rows match each other.
    """
    result_schema = StructType.fromDDL(_RESULT_DDL)
    keep_cols = passthrough_columns(keep, result_schema.names)
    factors_df = materialize_result(
        docs.sparkSession, lambda: find_repeated_factors(docs, window, block_passages)
    )
    aliased_cols = [column(name).alias(f"_{i}") for i, name in enumerate(keep_cols)]
    text = F.when(F.col("text").isNotNull(), sanitize_text()).alias("text")
    joined_df = lookup_sparse(
        docs.select(*aliased_cols, text, _document_key().alias("doc")),
        factors_df,
        "doc",
    ).drop("doc")

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        return [
            *batch.columns[: len(keep_cols)],
            *_remove_factors(batch["text"], batch["factors"]),
        ]

    schema = StructType(
        joined_df.schema.fields[: len(keep_cols)] + result_schema.fields
    )
    return map_slices(joined_df, "text", deduplicate_batch, schema).toDF(
        *keep_cols, *result_schema.names
    )


def find_repeated_factors(
    docs: DataFrame, window: int = 35, block_passages: int = BLOCK_PASSAGES
) -> DataFrame:
    """Return the ``factors`` of each ``doc``: spans of at least ``window`` words that also occur elsewhere.

    Factors may overlap. Documents with no factors are omitted.
    """
    if window < 1:
        raise ValueError("window must be positive")
    processor = _WindowProcessor(window)
    factor = F.struct("start", "length")
    texts_df = docs.select(_document_key().alias("doc"), "text")
    anchored_df = map_slices(
        texts_df.withColumn("text", sanitize_text()),
        "text",
        processor.passages,
        f"{_PASSAGE_DDL}, digest bigint",
    )
    passage_to_parse = F.when(
        F.col("to_parse"), F.struct("start", "length", "lead", "anchor", "crowded")
    )
    duplicate_factor = F.when(F.col("has_equal"), factor)
    # collect_set bounds each array by the size of one text, no matter how many duplicate rows there are.
    agg_exprs = F.collect_set(passage_to_parse).alias("passages"), F.collect_set(
        duplicate_factor
    ).alias("factors")
    per_doc_df = materialize(
        _filter_repeated_anchors(materialize(anchored_df), block_passages)
        .groupBy("doc")
        .agg(*agg_exprs)
    )
    candidates_df = per_doc_df.select("doc", "passages").filter("size(passages) > 0")
    source_df = (
        prefilter_by_key(texts_df, "doc", candidates_df, "doc")
        .withColumn("text", sanitize_text())
        .join(candidates_df, "doc")
    )
    passages_df = materialize(
        map_slices(
            source_df,
            "text",
            _extract_passage_texts,
            f"{_PASSAGE_DDL}, crowded boolean, words string",
        )
    )

    block_dfs, duplicate_dfs = [], []
    for bucket_width in (math.isqrt(processor.anchor_places), 1, None):
        block_dfs.append(
            passages_df.filter("NOT crowded").select("anchor", "doc", "start", "words")
        )
        skewed_df = passages_df.filter("crowded")
        if bucket_width is None or skewed_df.isEmpty():
            break
        split_df = materialize(
            _filter_repeated_anchors(
                materialize(_split_by_anchor_offset(skewed_df, window, bucket_width)),
                block_passages,
            )
        )
        duplicate_dfs.append(split_df.filter("has_equal"))
        passages_df = split_df.filter("to_parse")
    parsed_df = map_groups(
        union_all(block_dfs),
        "anchor",
        processor.parse,
        f"{_DOC_DDL}, start int, length int",
    )
    single_factor_dfs = (
        df.select("doc", F.array(factor).alias("factors"))
        for df in (parsed_df, *duplicate_dfs)
    )
    factors_df = union_all(
        [
            per_doc_df.select("doc", "factors").filter("size(factors) > 0"),
            *single_factor_dfs,
        ]
    )
    return factors_df.groupBy("doc").agg(
        F.flatten(F.collect_set("factors")).alias("factors")
    )


def _document_key() -> Column:
    """Build a composite key of id and text checksum to distinguish documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("checksum")
    )


def _filter_repeated_anchors(passages_df: DataFrame, block_passages: int) -> DataFrame:
    """Keep passages with a repeated anchor, flagging only one per group of known duplicates as ``to_parse``."""
    # Materializing the counts gives them their own exchange, so AQE can split a skewed anchor.
    repeated_anchors_df = materialize(
        passages_df.groupBy("anchor").count().filter("count > 1")
    )
    frequent_anchors_df = repeated_anchors_df.filter(
        F.col("count") > min(_FREQUENT_ANCHOR_THRESHOLD, block_passages)
    )
    frequent_passages_df = prefilter_by_key(
        passages_df, "anchor", frequent_anchors_df, "anchor"
    ).join(frequent_anchors_df, "anchor", "semi")
    tiebreaker = F.xxhash64("doc", "start")
    digest_counts_df = frequent_passages_df.groupBy("anchor", "digest").agg(
        F.min(tiebreaker).alias("first"), F.count("*").alias("copies")
    )
    return (
        passages_df.join(repeated_anchors_df, "anchor")
        .join(
            materialize(digest_counts_df.filter("copies > 1").drop("copies")),
            ["anchor", "digest"],
            "left",
        )
        .withColumns(
            {
                "crowded": F.col("count") > block_passages,
                "has_equal": F.isnotnull("first"),
            }
        )
        .withColumn("to_parse", F.coalesce("first", tiebreaker) == tiebreaker)
        .drop("count", "first")
    )


def _split_by_anchor_offset(
    passages_df: DataFrame, window: int, bucket_width: int
) -> DataFrame:
    """Split passages by bucketing their windows on anchor offset, with ``bucket_width`` offsets per bucket.

    All windows in a bucket share ``window - bucket_width + 1`` words, which become their new anchor.
    """
    anchor_offset = F.col("lead")
    bucket_start = F.col("cut") * bucket_width
    last_offset = anchor_offset - (F.col("length") - window)
    new_offset = F.least(anchor_offset, bucket_start + bucket_width - 1)
    length = window + new_offset - F.greatest(last_offset, bucket_start)
    buckets = F.sequence(
        F.floor(last_offset / bucket_width).cast("int"),
        F.floor(anchor_offset / bucket_width).cast("int"),
    )
    return (
        passages_df.withColumn("words", F.split("words", " "))
        .withColumn("cut", F.explode(buckets))
        .select(
            "doc",
            (F.col("start") + anchor_offset - new_offset).alias("start"),
            length.alias("length"),
            new_offset.alias("lead"),
            F.xxhash64(
                "cut",
                F.slice(
                    "words", anchor_offset - bucket_start + 1, window - bucket_width + 1
                ),
            ).alias("anchor"),
            F.array_join(
                F.slice("words", anchor_offset - new_offset + 1, length), " "
            ).alias("words"),
        )
        .withColumn("digest", F.xxhash64("words"))
    )


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side operations on sliding windows of ``size`` words."""

    size: int

    @property
    def anchor_words(self) -> int:
        return math.ceil(self.size / 3)

    @property
    def anchor_places(self) -> int:
        return self.size - self.anchor_words + 1

    def passages(self, docs: pa.RecordBatch) -> Columns:
        """Merge consecutive windows that share an anchor into passages. ``lead`` is the anchor's word offset."""
        words = split_words(docs["text"])
        positions = np.arange(max(len(words.starts) - self.anchor_words + 1, 0))
        word_hashes = words.hashes()
        ngram_hashes = hash_sequences(
            word_hashes, positions, positions + self.anchor_words
        )
        # Pack the position into the low 32 bits, so the minimum also gives the argmin and ties go to the leftmost.
        rolling_min = (ngram_hashes.view(np.int64) & -(1 << 32)) | positions
        covered = 1
        while covered < self.anchor_places:
            step = min(covered, self.anchor_places - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered += step
        doc_idx, starts = ragged_indices(np.maximum(words.counts - self.size + 1, 0))
        window_positions = words.bounds[doc_idx] + starts
        anchor_positions = rolling_min[window_positions] & 0xFFFFFFFF
        run_offsets = find_run_offsets(anchor_positions)
        run_starts = run_offsets[:-1]
        lengths = np.diff(run_offsets) + self.size - 1
        anchor_positions = anchor_positions[run_starts]
        window_positions = window_positions[run_starts]
        keys = np.stack(
            [
                ngram_hashes[anchor_positions],
                hash_sequences(
                    word_hashes, window_positions, window_positions + lengths
                ),
            ]
        ).view(np.int64)
        return (
            docs["doc"].take(doc_idx[run_starts]),
            starts[run_starts],
            lengths,
            anchor_positions - window_positions,
            *keys,
        )

    def parse(self, passages: pa.RecordBatch, _: np.ndarray) -> Columns:
        words = split_words(passages["words"])
        passage_idx, offsets, lengths = ReferenceBlock(
            words.distinct()[1], words.bounds
        ).long_factors(self.size)
        return (
            passages["doc"].take(passage_idx),
            passages["start"].to_numpy()[passage_idx] + offsets,
            lengths,
        )


def _extract_passage_texts(docs: pa.RecordBatch) -> Columns:
    """Explode each document's passages and attach their text as space-separated words."""
    words = split_words(docs["text"])
    doc_idx, passages = _flatten_lists(docs["passages"])
    lengths = passages.field("length").to_numpy()
    passage_idx, word_offsets = ragged_indices(lengths)
    passage_words = words.values().take(
        (words.bounds[doc_idx] + passages.field("start").to_numpy())[passage_idx]
        + word_offsets
    )
    passage_texts = pc.binary_join(
        list_array(passage_words.cast(pa.binary()), counts_to_offsets(lengths)),
        pa.scalar(b" "),
    )
    return docs["doc"].take(doc_idx), *passages.flatten(), passage_texts


def _remove_factors(texts: pa.Array, factors: pa.ListArray) -> Columns:
    words = split_words(texts.fill_null(""))
    doc_idx, flat_factors = _flatten_lists(factors)
    # Pad each document by one position so spans never merge across document boundaries.
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    starts = doc_offsets[doc_idx] + flat_factors.field("start").to_numpy()
    ends = starts + flat_factors.field("length").to_numpy()
    is_covered = (
        np.cumsum(
            np.bincount(starts, minlength=doc_offsets[-1])
            - np.bincount(ends, minlength=doc_offsets[-1])
        )
        > 0
    )
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    span_offsets = np.searchsorted(starts, doc_offsets)
    lengths, starts = ends - starts, starts - np.repeat(
        doc_offsets[:-1], np.diff(span_offsets)
    )

    has_spans = np.diff(span_offsets) > 0
    cleaned_texts = [
        _remove_word_spans(words, doc_idx, starts[start:end], lengths[start:end])
        for doc_idx, (start, end) in enumerate(pairwise(span_offsets))
        if start < end
    ]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), lengths.astype(np.int32)], ["start", "length"]
    )
    combined_texts = pa.concat_arrays([texts, pa.array(cleaned_texts, texts.type)])
    output_idx = np.where(
        has_spans, len(texts) + np.cumsum(has_spans) - 1, np.arange(len(texts))
    )
    return (
        combined_texts.take(output_idx),
        words.counts,
        row_sums(lengths, span_offsets),
        list_array(spans, span_offsets),
    )


def _remove_word_spans(
    words: Words, doc_idx: int, starts: np.ndarray, lengths: np.ndarray
) -> str:
    """Return a document's text with the given word spans and their trailing whitespace removed."""
    text_end = words.text_bounds[doc_idx + 1] - 1
    word_starts = np.append(
        words.starts[words.bounds[doc_idx] : words.bounds[doc_idx + 1]], text_end
    )
    retained_ranges = zip(
        [words.text_bounds[doc_idx], *word_starts[starts + lengths]],
        [*word_starts[starts], text_end],
    )
    return b"".join(
        words.data[start:end].tobytes() for start, end in retained_ranges
    ).decode()


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.StructArray]:
    """Flatten a list array into its elements' parent row indices and the elements themselves."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )
