"""Near-duplicate document detection by Jaccard similarity of word shingles.

1. Sketch every shingle set and deduplicate identical sets to one representative.
2. Bucket representatives that match on a band of registers (locality-sensitive hashing, LSH).
3. Compare each bucket member with the member that has the minimum id. This resolves a near-duplicate
   cluster of any size in linear time.
4. If a bucket still spans multiple components, compare all pairs from different components.

Comparisons run in tiles of bounded size, first on the sketches and then, for documents in candidate
pairs, on the full sets. Each tile emits a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm import setsketch
from stridelake.llm.arrays import (
    binary_array,
    counts_to_offsets,
    hash_sequences,
    row_sums,
    find_run_offsets,
    ragged_indices,
)
from stridelake.llm.batches import Columns, map_groups, map_values, sanitize_text
from stridelake.llm.words import split_words
from stridelake.operators.components import connected_components
from stridelake.operators.joins import lookup_large, lookup_sparse, prefilter_by_key
from stridelake.storage.workspace import materialize, materialize_result

# A tile has two blocks. A document's load is its shingle count plus a fixed overhead that limits documents per block.
BLOCK_LOAD, _DOCUMENT_LOAD = 2**19, 2**10

_PAIRS_PER_STEP = 2**11

_TILE_ASSIGNMENT_DDL = "tile bigint, band int, doc_id bigint, part bigint, side int"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (minimum id in its component) and ``kept`` flag.

    Words are compared after ASCII lowercasing. A text with fewer than ``shingle_words`` words forms one
    shingle. Links are verified on the full sets of 64-bit shingle hashes, so none falls below the threshold.
    The false negative rate is under 1 in 100,000 at the threshold, and far lower for more similar pairs.

    Texts without words have no links. Rows with a null id also have none; they are kept with a null component.
    Rows with the same id each produce an output row, but are treated as one document with all of their texts.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    matcher = _ShingleMatcher(shingle_words, threshold)
    return materialize_result(
        docs.sparkSession, lambda: _cluster_documents(texts, matcher, block_load)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that :func:`find_near_duplicate_groups` marks as kept.

    Rows with the same id are deduplicated to one whose text sorts first. All rows with a null id are preserved.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, threshold).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = materialize(
        groups.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    flagged_docs = lookup_sparse(
        docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row")),
        duplicate_ids,
        "doc_id",
    )
    unaffected_docs = flagged_docs.filter("kept IS NULL").select("row.*")
    if duplicate_ids.filter("kept").isEmpty():
        return unaffected_docs
    deduplicated = (
        flagged_docs.filter("kept")
        .groupBy("doc_id")
        .agg(F.min_by("row", sanitize_text("row.text")).alias("row"))
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array (values, offsets)."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    text_indices, positions = ragged_indices(counts)
    starts = words.bounds[text_indices] + positions
    hashes = hash_sequences(
        words.hashes(),
        starts,
        np.minimum(starts + shingle_words, words.bounds[text_indices + 1]),
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = positions == 0
    is_first_occurrence[1:] |= hashes[1:] != hashes[:-1]
    return hashes[is_first_occurrence], counts_to_offsets(
        row_sums(is_first_occurrence, offsets, np.int64)
    )


def _cluster_documents(
    texts: DataFrame, matcher: _ShingleMatcher, block_load: int
) -> DataFrame:
    sketch_schema = "n_shingles bigint, digest binary, registers binary"
    sketches = materialize(
        map_values(texts, sanitize_text(), matcher.describe, sketch_schema, ["doc_id"])
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize(
        valid_sketches.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.first("registers").alias("registers"),
            F.count("*").alias("copies"),
        )
    )
    representatives = distinct_sets.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("least")
    )
    exact_duplicates = lookup_large(
        valid_sketches.select("doc_id", "digest"), representatives, "digest"
    ).select("doc_id", "least")

    bucket_members = materialize(
        _find_colliding_buckets(
            distinct_sets, setsketch.choose_band_width(matcher.threshold)
        )
    )
    candidate_sketches = distinct_sets.drop("digest", "copies").join(
        bucket_members.select("doc_id").distinct(), "doc_id", "semi"
    )
    candidate_texts = prefilter_by_key(
        texts, "doc_id", bucket_members, "doc_id"
    ).withColumn("text", sanitize_text())
    candidates = materialize(
        candidate_texts.join(candidate_sketches, "doc_id").distinct()
    )

    def find_cross_part_links(groups: DataFrame) -> DataFrame:
        tiles = _assign_tiles(groups, block_load).join(
            candidates.drop("text"), "doc_id"
        )
        shortlisted = materialize(
            map_groups(tiles, "tile", matcher.shortlist, _TILE_ASSIGNMENT_DDL)
        )
        shortlisted = shortlisted.join(candidates.select("doc_id", "text"), "doc_id")
        return map_groups(
            shortlisted, "tile", matcher.confirm, "node bigint, least bigint"
        )

    initial_components = connected_components(
        find_cross_part_links(_build_star_groups(bucket_members))
    )
    member_components = bucket_members.join(
        initial_components.toDF("doc_id", "least"), "doc_id", "left"
    )
    buckets = member_components.selectExpr(
        "bucket AS `group`", "band", "doc_id", "coalesce(least, doc_id) AS part", "load"
    )
    components = connected_components(
        initial_components.union(find_cross_part_links(buckets)).union(exact_duplicates)
    )

    clustered = sketches.select("doc_id", "n_shingles").join(
        components.toDF("doc_id", "least"), "doc_id", "left"
    )
    component_id = F.coalesce("least", "doc_id").alias("component_id")
    return clustered.select(
        "doc_id", "n_shingles", component_id, F.col("least").isNull().alias("kept")
    )


def _find_colliding_buckets(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return the members of each LSH ``bucket`` with multiple documents, with the minimum id as ``leader``."""
    band_bytes = band_width * setsketch.REGISTER_TYPE.itemsize
    bands = range(setsketch.NUM_REGISTERS // band_width)
    bucket_keys = F.array(
        *(
            F.xxhash64(
                F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
            )
            for band in bands
        )
    )
    load = (F.col("n_shingles") + _DOCUMENT_LOAD).alias("load")
    banded = sketches.select(
        "doc_id", load, F.posexplode(bucket_keys).alias("band", "bucket")
    )
    id_ranges = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return lookup_large(
        banded, id_ranges.filter("leader < last").drop("last"), "bucket"
    )


def _build_star_groups(bucket_members: DataFrame) -> DataFrame:
    """Build one group per leader, with the leader in one part and the remaining members of its buckets in the other."""
    star_groups = bucket_members.selectExpr(
        "leader AS `group`",
        "0 AS band",
        "doc_id",
        "bigint(doc_id = leader) AS part",
        "load",
    )
    return star_groups.distinct()


def _assign_tiles(groups: DataFrame, block_load: int) -> DataFrame:
    """Assign tiles so that any two members of a ``group`` with different ``part`` values share exactly one tile.

    Each group is split into blocks, and a tile is a pair of blocks. The largest part gets dedicated blocks,
    which need not be paired with each other. Two members of a tile are compared if their sides sum to 0.
    """
    part_loads = groups.groupBy("group", "part").agg(F.sum("load").alias("load"))
    layouts = part_loads.groupBy("group").agg(
        F.max(F.struct("load", "part"))["part"].alias("largest"),
        F.ceil(F.max("load") / block_load).alias("own_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_load).alias("mixed_blocks"),
    )
    in_largest = F.col("part") == F.col("largest")
    num_dedicated = F.col("own_blocks")
    num_mixed = F.col("mixed_blocks")
    id_hash = F.xxhash64("doc_id")
    return (
        lookup_large(groups, layouts.filter(num_mixed > 0), "group")
        .withColumn(
            "block",
            F.when(in_largest, num_mixed + F.pmod(id_hash, num_dedicated)).otherwise(
                F.pmod(id_hash, num_mixed)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest, num_mixed).otherwise(num_mixed + num_dedicated)
                    - 1,
                )
            ),
        )
        .select(
            F.xxhash64(
                "group", F.least("block", "other"), F.greatest("block", "other")
            ).alias("tile"),
            "band",
            "doc_id",
            "part",
            F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
        )
    )


@dataclass(frozen=True)
class _ShingleMatcher:
    """Executor-side sketching, candidate filtering and exact Jaccard verification."""

    shingle_words: int
    threshold: float

    def describe(self, texts: pa.Array) -> Columns:
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        registers = setsketch.compute_sketches(shingles, offsets).ravel()
        return (
            np.diff(offsets),
            digests,
            binary_array(registers, np.arange(len(offsets)) * setsketch.NUM_REGISTERS),
        )

    def shortlist(self, batch: pa.RecordBatch, tile_offsets: np.ndarray) -> Columns:
        """Return the rows that belong to a candidate pair within their tile."""
        registers = np.frombuffer(
            b"".join(batch["registers"].to_pylist()), setsketch.REGISTER_TYPE
        )
        is_candidate = np.zeros(len(batch), bool)
        for pairs in self._likely_pairs(
            batch,
            tile_offsets,
            registers.reshape(len(batch), -1),
            batch["n_shingles"].to_numpy(),
        ):
            is_candidate[pairs] = True
        return (
            batch.select(["tile", "band", "doc_id", "part", "side"])
            .filter(is_candidate)
            .columns
        )

    def confirm(self, batch: pa.RecordBatch, tile_offsets: np.ndarray) -> Columns:
        """Return a spanning forest of the candidate pairs whose exact Jaccard similarity meets the threshold."""
        shingles, offsets = build_shingle_sets(batch["text"], self.shingle_words)
        sizes = np.diff(offsets)
        parts = batch["part"].to_numpy()
        min_jaccard = Fraction(self.threshold).limit_denominator()
        encoded = pa.array(shingles).dictionary_encode()
        shingle_sets = np.split(encoded.indices.to_numpy(), offsets[1:-1])
        in_left_set = np.zeros(len(encoded.dictionary), bool)
        roots = np.arange(len(parts))
        for left_rows, right_rows in self._likely_pairs(
            batch, tile_offsets, setsketch.compute_sketches(shingles, offsets), sizes
        ):
            for start, end in pairwise(find_run_offsets(left_rows)):
                left, candidates = left_rows[start], right_rows[start:end]
                candidates = candidates[roots[candidates] != roots[left]]
                if not len(candidates):
                    continue
                in_left_set[shingle_sets[left]] = True
                candidate_shingles = np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates]
                )
                overlaps = row_sums(
                    in_left_set[candidate_shingles],
                    counts_to_offsets(sizes[candidates]),
                    np.int64,
                )
                in_left_set[shingle_sets[left]] = False
                is_match = (
                    overlaps * min_jaccard.denominator
                    >= (sizes[left] + sizes[candidates] - overlaps)
                    * min_jaccard.numerator
                )
                roots[np.isin(roots, roots[candidates[is_match]])] = roots[left]
        non_root_rows = np.flatnonzero(roots != np.arange(len(roots)))
        return batch["doc_id"].take(non_root_rows), batch["doc_id"].take(
            roots[non_root_rows]
        )

    def _likely_pairs(
        self,
        batch: pa.RecordBatch,
        tile_offsets: np.ndarray,
        registers: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield bounded chunks of row pairs that share a tile and whose sketches may meet the threshold.

        Pairs that match on an earlier band are skipped, since that band's tile handles them.
        """
        parts, sides, bands = (
            batch[name].to_numpy() for name in ("part", "side", "band")
        )
        band_width = setsketch.choose_band_width(self.threshold)
        for start, end in pairwise(tile_offsets):
            tile_parts = parts[start:end]
            tile_sides = sides[start:end]
            set_sizes = sizes[start:end]
            size_filter = set_sizes[:, None] / set_sizes.clip(1) >= self.threshold
            pair_mask = (
                (tile_parts[:, None] != tile_parts)
                & (tile_sides[:, None] == -tile_sides)
                & size_filter
                & size_filter.T
            )
            pairs = np.array(np.nonzero(np.triu(pair_mask))) + start
            earlier_bands = registers[:, : bands[start] * band_width]
            for chunk_start in range(0, pairs.shape[1], _PAIRS_PER_STEP):
                chunk = pairs[:, chunk_start : chunk_start + _PAIRS_PER_STEP]
                chunk = chunk[
                    :, ~setsketch.has_matching_band(*earlier_bands[chunk], band_width)
                ]
                if chunk.size:
                    yield chunk[
                        :,
                        setsketch.may_reach_threshold(
                            *registers[chunk], *sizes[chunk], self.threshold
                        ),
                    ]
