"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). An edge is a row ``(node, parent)``
with ``parent < node``. No step increases the edge count, and the number of steps is logarithmic in the longest path.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from tillgate.plans.joins import lookup_join
from tillgate.plans.workspace import materialize

# Maximum number of Arrow batches (10,000 edges each by default) that a task holds in memory.
_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to its root, the minimum node of its component. Roots have no row of their own."""
    while True:
        edges = materialize(
            edges.filter("parent < node")
            .distinct()
            .mapInArrow(_shorten_chains, edges.schema)
        )
        if _has_converged(edges):
            return edges.distinct()
        edges = _small_star(_large_star(edges))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its parent's minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, "parent").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return lookup_join(edges, _min_parents(edges), "node").select(
        child.alias("node"), col("least").alias("parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    parent_nodes = edges.select(col("parent").alias("node"))
    grouped = edges.unionByName(parent_nodes, allowMissingColumns=True).groupBy("node")
    not_converged = expr(
        "min(parent) < max(parent) OR (count(parent) > 0 AND count(parent) < count(*))"
    )
    return grouped.agg(not_converged.alias("unsettled")).filter("unsettled").isEmpty()


def _shorten_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress paths within a partition into stars to reduce the number of shuffles."""
    while buffered_batches := list(islice(batches, _BATCHES_AT_ONCE)):
        edges = pa.Table.from_batches(buffered_batches)
        node_ids = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        ).sort()
        node_indices, parent_indices = (
            pc.index_in(edges[column], node_ids).to_numpy()
            for column in ("node", "parent")
        )
        roots = local_connected_components(len(node_ids), node_indices, parent_indices)
        child_indices = np.flatnonzero(roots != np.arange(len(node_ids)))
        yield pa.record_batch(
            {
                "node": node_ids.take(child_indices),
                "parent": node_ids.take(roots[child_indices]),
            }
        )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component, given the edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
