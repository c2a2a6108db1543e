"""Find groups of near-duplicate embeddings with a product-quantization index.

1. Deduplicate identical vectors and index every distinct vector.
2. Pack each label's inverted lists into shards. Shards store only PQ codes, so few are needed, and
   every vector is routed as a query to the shards whose lists it probes.
3. Use lookup tables to find which lists contain candidate neighbors of a query, and which codes are candidates.
4. Rerank only the candidate vectors by exact cosine similarity.

Oversized shards are split into tiles. A tile emits link counts and a spanning forest, never all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flatten_bytes,
    label_components,
    list_array,
    find_run_offsets,
)
from stridelake.llm.batches import Columns, map_groups, map_values
from stridelake.llm.quantization import Quantizer, l2_normalize
from stridelake.operators.components import connected_components
from stridelake.operators.frames import union_all
from stridelake.operators.joins import lookup, lookup_large, prefilter_by_key
from stridelake.storage.workspace import materialize, materialize_result

# Approximate total number of elements in a tile's indexed vectors. Larger tiles need more memory but replicate
# each vector fewer times.
TILE_VALUES = 2**19

# Per indexed vector in a tile: the number of queries, and the number of PQ codes that can be stored instead.
_QUERIES_PER_VECTOR, _CODES_PER_VECTOR = 4, 32

# Per-row overhead in a tile, excluding the vector itself, measured in vector elements.
_ROW_VALUES = 64

_QUERIES_PER_STEP, _STORED_PER_STEP = 512, 2048
_SAMPLES_PER_LIST = 8
_DIGEST_COLUMNS = ["digest", "second_digest"]
_VECTOR_KEY_COLUMNS = ["node", "digest"]


def find_embedding_duplicate_groups(
    vectors_df: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.999,
    sample_values: int = 2**22,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Link rows (``vec_id``, ``label``, ``embedding``) with the same label and cosine similarity of at least ``cosine``.

    Returns each row's ``vec_id``, its link count ``n_links``, ``component_id`` (the minimum id in its
    connected component) and whether it is ``kept``. No link has a similarity below ``cosine``; for ``recall`` see
    :meth:`Quantizer.fit`. The index is trained on a sample of ``sample_values`` vector elements in total, and
    contains every vector.

    A row has no links if its id, label or vector is null, or if the vector is zero or has a null or
    non-finite element. Only vectors of the same dimension are linked. Duplicate rows link to each other.
    """
    if not 0 < cosine <= 1 or not 0 < recall <= 1:
        raise ValueError("cosine and recall must be above 0 and at most 1")
    rows = vectors_df.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    digests = {
        name: F.when(
            _is_valid_embedding(), F.xxhash64(F.lit(name), "label", "embedding")
        )
        for name in _DIGEST_COLUMNS
    }
    rows = rows.withColumns(digests)
    grouped = rows.filter("digest IS NOT NULL").groupBy(*_DIGEST_COLUMNS, "label")
    dedup_aggs = (
        F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
    )
    distinct_df = materialize(grouped.agg(*dedup_aggs))
    neighbor_dfs = [
        _search_neighbors(
            df,
            _fit_quantizer(df, count, max(1, sample_values // dim), cosine, recall),
            cosine,
            tile_values,
        )
        for df, count, dim in _group_by_dimension(distinct_df)
    ]
    if not neighbor_dfs:
        return _format_results(
            rows.select(
                "vec_id", F.lit(None).alias("n_links"), F.lit(None).alias("least")
            )
        )

    neighbors_df = materialize(union_all(neighbor_dfs))
    link_counts_df = neighbors_df.groupBy(_VECTOR_KEY_COLUMNS).agg(
        F.sum("links").alias("links")
    )
    components_df = connected_components(neighbors_df.select("node", "partner"))
    summary_df = (
        distinct_df.join(link_counts_df, _VECTOR_KEY_COLUMNS, "left")
        .join(components_df, "node", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(least, node) AS least",
        )
    )
    return _format_results(
        lookup_large(
            rows.select("vec_id", *_DIGEST_COLUMNS), summary_df, _DIGEST_COLUMNS, "left"
        )
    )


def _group_by_dimension(distinct_df: DataFrame) -> Iterator[tuple[DataFrame, int, int]]:
    """Yield each bucket of vectors that share an index, with its row count and dimension.

    Vectors whose dimensions round up to the same power of two are zero-padded to the largest of them, which preserves
    cosine similarity and leaves at most 32 buckets. The original dimension is hashed into the label.
    """
    dim = F.size("embedding")
    bucket_col = F.ceil(F.log2(dim))
    zero = F.lit(0).cast(distinct_df.schema["embedding"].dataType.elementType)
    for bucket, count, max_dim in (
        distinct_df.groupBy(bucket_col).agg(F.count("*"), F.max(dim)).collect()
    ):
        padded = F.concat("embedding", F.array_repeat(zero, max_dim - dim))
        updated_cols = {"label": F.xxhash64("label", dim), "embedding": padded}
        yield distinct_df.filter(bucket_col == bucket).withColumns(
            updated_cols
        ), count, max_dim


def _search_neighbors(
    vectors_df: DataFrame, quantizer: Quantizer, cosine: float, tile_values: int
) -> DataFrame:
    """Index the vectors and query with each one. Return each vector's ``links`` count and one ``partner`` per tile."""
    quantizer_bc = vectors_df.sparkSession.sparkContext.broadcast(quantizer)
    indexed_df = map_values(
        vectors_df,
        F.col("embedding"),
        lambda embeddings: _index_embeddings(quantizer_bc.value, embeddings),
        "home int, probes array<int>, code binary, least_score float",
        ["node", "digest", "copies", "label", "embedding"],
    )
    tile_size = math.ceil(tile_values / (quantizer.centroids.shape[1] + _ROW_VALUES))
    candidates_df = materialize_result(
        vectors_df.sparkSession,
        lambda: _find_candidates(materialize(indexed_df), quantizer_bc, tile_size),
    )
    return map_groups(
        _assign_tiles(
            candidates_df.filter("is_partner"),
            candidates_df.filter("size(probes) > 0"),
            tile_size,
            tile_size,
        ),
        "tile",
        lambda batch, tile_offsets: _rerank(cosine, batch, tile_offsets),
        "node bigint, digest bigint, links bigint, partner bigint",
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return (
        has_id_and_label & is_finite & F.exists("embedding", lambda value: value != 0)
    )


def _format_results(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(least, vec_id) AS component_id",
        "coalesce(least = vec_id, true) AS kept",
    )


def _fit_quantizer(
    distinct_df: DataFrame,
    num_vectors: int,
    sample_size: int,
    cosine: float,
    recall: float,
) -> Quantizer:
    oversampled_df = distinct_df.filter(
        F.shiftrightunsigned("digest", 1) / 2.0**63 * num_vectors < 2 * sample_size + 64
    )
    sample = (
        oversampled_df.orderBy("second_digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    num_lists = max(1, min(math.isqrt(num_vectors), len(sample) // _SAMPLES_PER_LIST))
    return Quantizer.fit(
        _to_normalized_matrix(sample.combine_chunks()), num_lists, cosine, recall
    )


def _index_embeddings(quantizer: Quantizer, embeddings: pa.ListArray) -> Columns:
    list_ids, probe_mask, codes, min_scores = quantizer.encode(
        _to_normalized_matrix(embeddings)
    )
    # Probe each pair of lists in one direction only, so a vector pair is compared once and counted for both vectors.
    list_id_deltas = np.arange(probe_mask.shape[1]) - list_ids[:, None]
    probe_mask &= (list_id_deltas > 0) == (list_id_deltas % 2 == 1)
    probes = list_array(
        np.nonzero(probe_mask)[1].copy(), counts_to_offsets(probe_mask.sum(axis=1))
    )
    return (
        list_ids,
        probes,
        binary_array(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]),
        min_scores,
    )


def _find_candidates(
    indexed_df: DataFrame, quantizer_bc: Broadcast[Quantizer], tile_size: int
) -> DataFrame:
    """Return the vectors in candidate pairs, with their matching ``probes`` and ``is_partner`` (matched by a query)."""
    codes_df = indexed_df.select(
        *_VECTOR_KEY_COLUMNS, "label", "home", "code", "least_score"
    )
    queries_df = indexed_df.select(
        *_VECTOR_KEY_COLUMNS, "label", "home", "probes", "embedding"
    )
    hits_df = map_groups(
        _assign_tiles(codes_df, queries_df, _CODES_PER_VECTOR * tile_size, tile_size),
        "tile",
        lambda batch, tile_offsets: _scan_codes(
            quantizer_bc.value, batch, tile_offsets
        ),
        "node bigint, digest bigint, probe int",
    )
    role_aggs = F.collect_set("probe").alias("probes"), F.bool_or(
        F.isnull("probe")
    ).alias("is_partner")
    candidates_df = materialize(hits_df.groupBy(_VECTOR_KEY_COLUMNS).agg(*role_aggs))
    vectors_df = indexed_df.select(
        *_VECTOR_KEY_COLUMNS, "label", "home", "copies", "embedding"
    )
    return prefilter_by_key(vectors_df, "digest", candidates_df, "digest").join(
        candidates_df, _VECTOR_KEY_COLUMNS
    )


def _assign_tiles(
    stored_df: DataFrame, queries_df: DataFrame, rows_per_shard: int, tile_size: int
) -> DataFrame:
    """Replicate both sides across tiles so each query is paired exactly once with each stored row in its probed lists."""
    shard_counts_df = stored_df.groupBy("label").agg(
        F.ceil(F.count("*") / rows_per_shard).alias("shards")
    )
    tagged_stored_df = stored_df.withColumns(
        {"stored": F.lit(True), "probes": F.array("home")}
    )
    shard_col = F.explode(
        F.array_distinct(F.transform("probes", lambda probe: probe % F.col("shards")))
    )
    combined_df = union_all(
        [tagged_stored_df, queries_df.withColumn("stored", F.lit(False))]
    )
    sharded_df = lookup(combined_df, materialize(shard_counts_df), "label").withColumn(
        "shard", shard_col
    )
    block_counts_df = sharded_df.groupBy("label", "shard").agg(
        F.ceil(F.count_if("stored") / (1.5 * rows_per_shard)).alias("stored_blocks"),
        F.ceil(F.count_if(~F.col("stored")) / (_QUERIES_PER_VECTOR * tile_size)).alias(
            "query_blocks"
        ),
    )

    def select_by_role(stored_col: str, query_col: str) -> Column:
        return F.when(F.col("stored"), F.col(stored_col)).otherwise(F.col(query_col))

    return (
        lookup(
            sharded_df,
            materialize(
                block_counts_df.filter("stored_blocks > 0 AND query_blocks > 0")
            ),
            ["label", "shard"],
        )
        .withColumn(
            "probes",
            F.filter("probes", lambda probe: probe % F.col("shards") == F.col("shard")),
        )
        .withColumn(
            "own", F.pmod("digest", select_by_role("stored_blocks", "query_blocks"))
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), select_by_role("query_blocks", "stored_blocks") - 1
                )
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "label",
                "shard",
                select_by_role("own", "other"),
                select_by_role("other", "own"),
            ),
        )
        .select("tile", *combined_df.drop("label").columns)
    )


def _scan_codes(
    quantizer: Quantizer, rows: pa.RecordBatch, tile_offsets: np.ndarray
) -> Columns:
    """Scan each tile's PQ codes. Return the stored candidates, and each query with every ``probe`` that finds one."""
    is_candidate = np.zeros(len(rows), bool)
    hits = [np.zeros((2, 0), np.int64)]
    for tile in _iter_nonempty_tiles(rows, tile_offsets):
        codes = flatten_bytes(rows["code"].take(tile.stored))[0].reshape(
            len(tile.stored), -1
        )
        min_scores = rows["least_score"].take(tile.stored).to_numpy()
        for query_idx, query_vectors in tile.query_steps():
            lookup_tables = quantizer.tables(query_vectors)
            for list_id, probing_idx, chunk in tile.probed_lists(query_idx):
                hit_mask = (
                    quantizer.scores(
                        query_vectors, lookup_tables, probing_idx, list_id, codes[chunk]
                    )
                    >= min_scores[chunk]
                )
                if hit_mask.any():
                    hit_mask &= tile.counted(query_idx[probing_idx], list_id, chunk)
                    is_candidate[tile.stored[chunk]] |= hit_mask.any(axis=0)
                    hit_query_idx = query_idx[probing_idx[hit_mask.any(axis=1)]]
                    hits.append(
                        np.stack([hit_query_idx, np.full(len(hit_query_idx), list_id)])
                    )
    candidate_idx, (hit_query_idx, probes) = np.flatnonzero(is_candidate), np.unique(
        np.concatenate(hits, axis=1), axis=1
    )
    vector_keys = rows.select(_VECTOR_KEY_COLUMNS).take(
        np.concatenate([candidate_idx, hit_query_idx])
    )
    return *vector_keys.columns, pa.concat_arrays(
        [pa.nulls(len(candidate_idx), pa.int64()), pa.array(probes)]
    )


def _rerank(cosine: float, rows: pa.RecordBatch, tile_offsets: np.ndarray) -> Columns:
    """Link rows by exact cosine. Return each linked row's link count (including duplicates) and component root per tile."""
    copy_counts = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for tile in _iter_nonempty_tiles(rows, tile_offsets):
        stored_vectors = _to_normalized_matrix(rows["embedding"].take(tile.stored))
        for query_idx, query_vectors in tile.query_steps():
            for list_id, probing_idx, chunk in tile.probed_lists(query_idx):
                left_idx = query_idx[probing_idx]
                right_idx = tile.stored[chunk]
                is_match = (
                    query_vectors[probing_idx] @ stored_vectors[chunk].T >= cosine
                ) & tile.counted(left_idx, list_id, chunk)
                link_counts[left_idx] += is_match @ copy_counts[right_idx]
                link_counts[right_idx] += copy_counts[left_idx] @ is_match
                # Skip pairs that are already connected, which is nearly all of them in a large near-duplicate group.
                src, dst = np.nonzero(
                    is_match & (roots[left_idx][:, None] != roots[right_idx])
                )
                if len(src):
                    roots = label_components(
                        len(rows), roots[left_idx[src]], roots[right_idx[dst]]
                    )[roots]
    linked_idx = np.flatnonzero(link_counts)
    return (
        *rows.select(_VECTOR_KEY_COLUMNS).take(linked_idx).columns,
        link_counts[linked_idx],
        rows["node"].take(roots[linked_idx]),
    )


def _iter_nonempty_tiles(
    rows: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[_Tile]:
    """Iterate over the tiles that have stored rows. Rows are hash-partitioned into blocks, so a small one may be empty."""
    tiles = (_Tile(rows, start, end) for start, end in pairwise(tile_offsets))
    return (tile for tile in tiles if len(tile.stored))


class _Tile:
    """The rows of a batch in ``[start, end)``. ``stored`` holds the stored rows' indices, sorted by inverted list."""

    def __init__(self, rows: pa.RecordBatch, start: int, end: int):
        self._rows = rows
        self._homes = rows["home"].to_numpy()
        self._digests = rows["digest"].to_numpy()
        is_stored = rows["stored"][start:end].to_numpy(zero_copy_only=False)
        stored_idx = start + np.flatnonzero(is_stored)
        self._queries = start + np.flatnonzero(~is_stored)
        self.stored = stored_idx[np.argsort(self._homes[stored_idx])]
        self._cuts = np.union1d(
            find_run_offsets(self._homes[self.stored]),
            np.arange(0, len(stored_idx), _STORED_PER_STEP),
        )

    def query_steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the queries' row indices and normalized vectors in batches of bounded size."""
        for start in range(0, len(self._queries), _QUERIES_PER_STEP):
            query_idx = self._queries[start : start + _QUERIES_PER_STEP]
            yield query_idx, _to_normalized_matrix(
                self._rows["embedding"].take(query_idx)
            )

    def probed_lists(
        self, query_idx: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, slice]]:
        """Yield each probed list in bounded chunks: its id, the probing queries' positions and a slice of ``stored``."""
        probes = self._rows["probes"].take(query_idx)
        probed_list_ids = probes.flatten().to_numpy()
        order = np.argsort(probed_list_ids, kind="stable")
        probing_idx = probes.value_parent_indices().to_numpy()[order]
        list_ids = self._homes[self.stored[self._cuts[:-1]]]
        spans = np.searchsorted(probed_list_ids[order], [list_ids, list_ids + 1])
        for list_id, start, end, chunk_bounds in zip(
            list_ids, *spans, pairwise(self._cuts)
        ):
            if start < end:
                yield list_id, probing_idx[start:end], slice(*chunk_bounds)

    def counted(self, query_idx: np.ndarray, list_id: int, chunk: slice) -> np.ndarray:
        """Return a mask of the pairs to count. A pair within one list appears in both directions and is counted once."""
        in_order = self._digests[query_idx][:, None] < self._digests[self.stored[chunk]]
        return (self._homes[query_idx] != list_id)[:, None] | in_order


def _to_normalized_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return l2_normalize(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))
