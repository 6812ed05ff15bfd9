"""Shared helpers for near-duplicate detection: skew-tolerant bucket self-joins and connected component labelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillgate.plans.components import connected_components
from tillgate.plans.joins import lookup_join
from tillgate.plans.workspace import materialize


def build_self_join_tiles(
    members: DataFrame, bucket_cols: Sequence[str], payload: Column, tile_size: int
) -> DataFrame:
    """Self-join each bucket, returning tiles of two lists with up to roughly ``tile_size`` members each.

    Larger buckets are hash-partitioned on ``node`` into cells, and each pair of cells forms a tile. This spreads
    the comparisons across tasks without missing any pair. Each tile has ``bucket_cols`` and the payload arrays
    ``left`` and ``right``. If ``right`` is empty, the caller should compare ``left`` with itself.
    """
    cell_counts = members.groupBy(*bucket_cols).agg(
        ceil(count("*") / tile_size).alias("cells")
    )
    num_cells = coalesce("cells", lit(1))
    replicated = (
        lookup_join(members, materialize(cell_counts.filter("cells > 1")), bucket_cols)
        .withColumn("cell", pmod(xxhash64("node"), num_cells))
        .withColumn("partner", explode(sequence(lit(0), num_cells - 1)))
    )
    return (
        replicated.groupBy(
            *bucket_cols,
            least("cell", "partner").alias("low"),
            greatest("cell", "partner").alias("high")
        )
        .agg(
            collect_list(when(col("cell") <= col("partner"), payload)).alias("left"),
            collect_list(when(col("cell") > col("partner"), payload)).alias("right"),
        )
        .filter("if(low = high, size(left) > 1, size(left) > 0 AND size(right) > 0)")
        .drop("low", "high")
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component's ``root`` node and minimum id (``component_id``) to each ``(node, least_id)`` row.

    ``edges`` has columns ``(node, parent)``; only rows with ``parent < node`` are used.
    """
    node_roots = connected_components(edges.select("node", "parent")).withColumnRenamed(
        "parent", "root"
    )
    membership = node_roots.unionByName(
        node_roots.select(col("root").alias("node"), "root").distinct()
    )
    component_ids = (
        nodes.join(membership, "node")
        .groupBy("root")
        .agg(F.min("least_id").alias("component_id"))
    )
    return nodes.join(
        materialize(lookup_join(membership, component_ids, "root")), "node", "left"
    ).withColumns(
        {
            "root": coalesce("root", "node"),
            "component_id": coalesce("component_id", "least_id"),
        }
    )
