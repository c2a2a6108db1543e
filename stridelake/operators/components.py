"""Connected components of a large graph.

Alternating large-star and small-star iterations (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) shorten paths geometrically without collecting a component in one partition. Between
iterations, each task also contracts its local edges in blocks of bounded size. This avoids most of the
later iterations and finishes once a single block remains. Every iteration is materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import lookup_large
from stridelake.storage.workspace import materialize, materialize_result

EDGES_PER_BLOCK = 500_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` to the minimum node of its connected component, in the column ``least``.

    ``edges`` must have two non-null columns. The minimum node of a component has no output row of its own.
    """
    src, dst = map(F.col, edges.columns)
    directed_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    stars = materialize_result(
        edges.sparkSession,
        lambda: _contract_to_stars(materialize(directed_edges), edges_per_block),
    )
    return stars.withColumnRenamed("parent", "least")


def _contract_to_stars(edges: DataFrame, edges_per_block: int) -> DataFrame:
    while edges.count() > edges_per_block:
        edges = materialize(_contract_within_partitions(edges, edges_per_block))
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return _contract_within_partitions(edges.coalesce(1), edges_per_block)


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    grandparents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
    joined = lookup_large(edges, grandparents, "parent", "left")
    return joined.select("node", F.coalesce("above", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the minimum of those parents."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = lookup_large(edges, min_parents, "node")
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter("is_child = 1 AND links > 1").isEmpty()


def _contract_within_partitions(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Contract each block of a partition's edges into stars, preserving connectivity.

    The helpers are nested so that they are serialized with the task and executors do not need this package installed.
    """

    def contract_block(block: pa.Table) -> pa.RecordBatch:
        node_ids = pc.unique(
            pa.chunked_array(block["node"].chunks + block["parent"].chunks)
        ).sort()
        endpoints = np.array(
            [pc.index_in(column, node_ids).to_numpy() for column in block.columns]
        )
        root = np.arange(len(node_ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(node_ids)))
        return pa.record_batch(
            [node_ids.take(children), node_ids.take(root[children])],
            schema=block.schema,
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            buffer = pa.Table.from_batches([*pending_batches, batch])
            while len(buffer) >= edges_per_block:
                yield contract_block(buffer[:edges_per_block])
                buffer = buffer[edges_per_block:]
            pending_batches = buffer.to_batches() if len(buffer) else []
        if pending_batches:
            yield contract_block(pa.Table.from_batches(pending_batches))

    return edges.mapInArrow(contract_partition, edges.schema)
