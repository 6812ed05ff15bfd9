"""Detect near-duplicate embeddings by counting collisions on sorted random projections.

See Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). Two vectors collide on a projection if one lies
in a window centred on the other. Similar vectors collide on most projections, so cosine similarity is computed
only for pairs that reach a calibrated collision count.

A window covers a fixed fraction of the sorted vectors, so counting over a whole table would take quadratic time.
Vectors are therefore first bucketed into regions by random hyperplanes, then sorted and counted per region.
Bucketing is repeated for enough rounds that the two stages together meet the requested recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tillgate.llm.linking import build_self_join_tiles, with_components
from tillgate.llm.udfs import use_small_batches
from tillgate.plans.components import local_connected_components
from tillgate.plans.joins import lookup_join
from tillgate.plans.workspace import materialize

# Half-width of a collision window, as a multiple of the distance between two unit vectors at the threshold.
_COLLISION_RADIUS_FACTOR = 1.5
_IS_VALID_EMBEDDING_SQL = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"


@dataclass(frozen=True)
class SearchParams:
    """LSH search parameters computed by ``calibrate_search``.

    ``deals`` is the number of bucketing rounds, and ``reach`` is the collision radius.
    """

    threshold: float
    seed: int
    deals: int
    planes: int
    projections: int
    reach: float
    min_collisions: int

    def hyperplanes(self, dimension: int) -> np.ndarray:
        return np.random.default_rng([self.seed, 0]).standard_normal(
            (dimension, self.deals * self.planes)
        )

    def directions(self, dimension: int) -> np.ndarray:
        return np.random.default_rng([self.seed, 1]).standard_normal(
            (dimension, self.projections)
        )


def calibrate_search(
    num_vectors: int,
    threshold: float,
    recall: float,
    projections: int,
    region_size: int,
    seed: int,
) -> SearchParams:
    """Compute parameters that find a pair exactly at the threshold with probability ``recall``, for any data.

    The false negative budget is split evenly between bucketing and the collision count, which is binomial for
    such a pair.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and 0 < projections < 256):
        raise ValueError(
            "threshold and recall must lie strictly between 0 and 1, and projections between 1 and 255"
        )
    max_miss_rate = (1 - recall) / 2
    num_planes = math.ceil(math.log2(max(num_vectors / region_size, 1)))
    p_same_region = (1 - math.acos(threshold) / math.pi) ** num_planes
    num_rounds = (
        math.ceil(math.log(max_miss_rate) / math.log1p(-p_same_region))
        if num_planes
        else 1
    )
    p_collision = math.erf(_COLLISION_RADIUS_FACTOR / math.sqrt(2))
    pmf = [
        math.comb(projections, k)
        * p_collision**k
        * (1 - p_collision) ** (projections - k)
        for k in range(projections)
    ]
    min_collisions = int((np.cumsum(pmf) <= max_miss_rate).sum())
    radius = _COLLISION_RADIUS_FACTOR * math.sqrt(2 - 2 * threshold)
    return SearchParams(
        threshold, seed, num_rounds, num_planes, projections, radius, min_collisions
    )


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _with_regions(
    batches: Iterator[pa.RecordBatch], search: SearchParams
) -> Iterator[pa.RecordBatch]:
    """Append each vector's region id for every bucketing round, encoded as one sign bit per hyperplane."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in pc.unique(dimensions):
            rows = batch.filter(pc.equal(dimensions, dimension))
            sign_bits = (
                _normalize_rows(rows["embedding"])
                @ search.hyperplanes(dimension.as_py())
                > 0
            )
            regions = sign_bits.reshape(len(rows), search.deals, search.planes) @ (
                1 << np.arange(search.planes)
            )
            yield rows.append_column(
                "regions", pa.array(list(regions), pa.list_(pa.int64()))
            )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, radius: float
) -> np.ndarray:
    """Count the projections (columns) on which each query and point are within ``radius`` of each other."""
    counts = np.zeros((len(queries), len(points)), np.uint8)
    ranks = np.empty(len(points), np.min_scalar_type(len(points)))
    for centres, values in zip(queries.T, points.T, strict=True):
        order = np.argsort(values)
        ranks[order] = np.arange(len(points))
        starts = np.searchsorted(values[order], centres - radius, "left").astype(
            ranks.dtype
        )
        ends = np.searchsorted(values[order], centres + radius, "right").astype(
            ranks.dtype
        )
        counts += ((starts[:, None] <= ranks) & (ranks < ends[:, None])).view(np.uint8)
    return counts


def _find_similar_pairs(
    members: pa.StructArray,
    split: int,
    round_index: int,
    search: SearchParams,
    directions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of similar pairs with one member on each side of ``split``, or among all members if it is 0."""
    unit_vectors = _normalize_rows(members.field("embedding"))
    projected = unit_vectors @ directions
    counts = count_collisions(
        projected[: split or None], projected[split:], search.reach
    )
    src, dst = np.nonzero(counts >= search.min_collisions)
    dst += split
    # Keep a pair only in the first round in which it shares a region, to avoid double counting.
    is_new_pair = src < dst
    for regions in (
        members.field("regions")
        .flatten()
        .to_numpy()
        .reshape(len(members), -1)
        .T[:round_index]
    ):
        is_new_pair &= regions[src] != regions[dst]
    src, dst = src[is_new_pair], dst[is_new_pair]
    (rows, row_inverse), (columns, column_inverse) = (
        np.unique(indices, return_inverse=True) for indices in (src, dst)
    )
    is_similar = (unit_vectors[rows] @ unit_vectors[columns].T)[
        row_inverse, column_inverse
    ] >= search.threshold
    return src[is_similar], dst[is_similar]


def _search_tiles(
    batches: Iterator[pa.RecordBatch], search: SearchParams
) -> Iterator[pa.RecordBatch]:
    """Emit one row per linked node in each tile, with its degree and the minimum node id of its local component."""
    directions = {}
    for batch in batches:
        for round_index, left, right in zip(
            batch["deal"].to_pylist(), batch["left"], batch["right"], strict=True
        ):
            members = pa.concat_arrays([left.values, right.values])
            dimension = len(members[0]["embedding"])
            if dimension not in directions:
                directions = {dimension: search.directions(dimension)}
            src, dst = _find_similar_pairs(
                members,
                len(left) if len(right) else 0,
                round_index,
                search,
                directions[dimension],
            )
            if len(src):
                nodes = members.field("node").to_numpy()
                copies = members.field("copies").to_numpy()
                degrees = np.bincount(
                    np.r_[src, dst], copies[np.r_[dst, src]], len(nodes)
                ).astype(np.int64)
                node_ids, ranks = np.unique(nodes, return_inverse=True)
                parents = node_ids[
                    local_connected_components(len(node_ids), ranks[src], ranks[dst])
                ][ranks]
                yield pa.record_batch(
                    {"node": nodes, "parent": parents, "partners": degrees}
                ).filter(degrees > 0)


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    projections: int = 32,
    region_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows by linking pairs with a cosine similarity of at least ``threshold``.

    Each output row has ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (minimum id in the
    connected component) and ``kept`` (whether the row has that id). Similarity is computed in double precision, and
    pairs below the threshold are never linked. A pair at the threshold is found with probability ``recall``, and
    closer pairs with higher probability. Identical vectors always link, as they are deduplicated before the search.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Duplicate rows count as separate vectors. A row with a null id can be linked, but
    never supplies the component id and is not kept. Other columns are ignored. Empty input gives an empty result.
    """
    use_small_batches(vectors.sparkSession)
    digest = struct(
        *[xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low")]
    ).alias("digest")
    distinct_vectors = (
        vectors.filter(_IS_VALID_EMBEDDING_SQL)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
        .select("*", digest, monotonically_increasing_id().alias("node"))
    )
    search = calibrate_search(
        vectors.count(), threshold, recall, projections, region_size, seed
    )
    schema = distinct_vectors.withColumn(
        "regions", lit(None).cast("array<bigint>")
    ).schema
    nodes = materialize(
        distinct_vectors.mapInArrow(partial(_with_regions, search=search), schema)
    )

    bucketed = nodes.select(
        "*",
        size("embedding").alias("dimension"),
        posexplode("regions").alias("deal", "region"),
    )
    member = struct("node", "copies", "regions", "embedding")
    tiles = build_self_join_tiles(
        bucketed, ["dimension", "deal", "region"], member, 2 * region_size
    )
    links = materialize(
        tiles.mapInArrow(
            partial(_search_tiles, search=search),
            "node long, parent long, partners long",
        )
    )

    degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_components(nodes, links).join(degrees, "node", "left")
    components = components.selectExpr(
        "digest", "copies - 1 + coalesce(partners, 0) AS n_links", "component_id"
    )
    rows = vectors.select(
        "vec_id", when(expr(_IS_VALID_EMBEDDING_SQL), digest).alias("digest")
    )
    return lookup_join(rows, components, "digest").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(component_id, vec_id), false) AS kept",
    )
