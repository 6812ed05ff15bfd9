"""Near-duplicate text detection using SimHash and pigeonhole blocking.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). When split into ``b`` blocks, two
fingerprints within Hamming distance ``d`` match exactly on at least ``b - d`` blocks. Joining on every combination
of that many blocks therefore finds every such pair. Texts are read once; only fingerprints are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillgate.llm.linking import build_self_join_tiles, with_components
from tillgate.llm.udfs import map_values, text_or_empty
from tillgate.plans.components import local_connected_components
from tillgate.plans.joins import lookup_join
from tillgate.plans.workspace import materialize

BITS = 64
HASH_SEED = 42
# Maximum average number of unrelated fingerprints per bucket. Comparing them is cheaper than adding a hash table.
_BUCKET_LOAD = 64
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit fingerprint in which a bit is set if more than half of the shingle hashes set it."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return int(np.packbits(bit_votes > 0).view(np.int64)[0])


def compute_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return the join key bitmask for each hash table, using the fewest tables that keep the buckets small."""
    num_blocks = max_distance + 1
    while (
        num_blocks < BITS
        and num_fingerprints
        > _BUCKET_LOAD << BITS * (num_blocks - max_distance) // num_blocks
    ):
        num_blocks += 1
    block_masks = [
        (1 << BITS * (block + 1) // num_blocks) - (1 << BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter each tile's pairs by Hamming distance and yield their spanning forest, with at most one edge per node."""
    for batch in batches:
        nodes, parents = [], []
        for left, right in zip(
            *[batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")]
        ):
            diff_bits = np.bitwise_xor.outer(left, right if len(right) else left).view(
                np.uint64
            )
            left_idx, right_idx = np.nonzero(
                np.bitwise_count(diff_bits) <= max_distance
            )
            right_idx += len(left) if len(right) else 0
            if (left_idx != right_idx).any():
                node_ids, ranks = np.unique(
                    np.concatenate([left, right]), return_inverse=True
                )
                roots = node_ids[
                    local_connected_components(
                        len(node_ids), ranks[left_idx], ranks[right_idx]
                    )
                ]
                nodes.append(node_ids[roots < node_ids])
                parents.append(roots[roots < node_ids])
        if nodes:
            yield pa.record_batch(
                {"node": np.concatenate(nodes), "parent": np.concatenate(parents)}
            )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_side: int = 1024
) -> DataFrame:
    """Add ``root`` and ``component_id`` to rows of ``doc_id`` and ``fingerprint``. The input is read twice.

    Fingerprints are deduplicated before the search. ``tile_side`` bounds task memory and does not affect the result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("least_id")
        )
    )
    masks = lit(compute_block_masks(nodes.count(), max_distance)).cast("array<bigint>")
    keyed = nodes.select("node", explode(masks).alias("mask")).withColumn(
        "key", expr("node & mask")
    )
    tiles = build_self_join_tiles(keyed, ["mask", "key"], col("node"), tile_side)
    edges = tiles.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "node long, parent long",
    )
    components = with_components(nodes, edges).select(
        col("node").alias("fingerprint"), "root", "component_id"
    )
    return lookup_join(fingerprints, components, "fingerprint")


def _fingerprint(shingle_words: int) -> Column:
    hash_fn = partial(simhash, shingle_words=shingle_words)
    return map_values(text_or_empty().cast("binary"), lambda: hash_fn, "long").alias(
        "fingerprint"
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within ``max_distance`` bits are connected. Text is ASCII-lowercased and split on ASCII whitespace.
    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0 and is
    matched like any other. Duplicate rows each produce an output row. Rows with null ids are matched too, but never
    supply the component id. Other columns are ignored. Empty input gives empty output.
    """
    fingerprints = materialize(documents.select("doc_id", _fingerprint(shingle_words)))
    return group_fingerprints(fingerprints, max_distance).drop("root")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` component, preserving all columns.

    The row with the minimum ``doc_id`` is kept, with nulls ordered last. Ties are broken by text hash. If rows have
    the same id and text, an arbitrary one is kept.
    """
    key = concat_ws(":", "doc_id", xxhash64("text")).alias("key")
    fingerprints = materialize(
        documents.select("doc_id", key, _fingerprint(shingle_words))
    )
    representative_key = F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"]
    representatives = (
        group_fingerprints(fingerprints, max_distance)
        .groupBy("root")
        .agg(representative_key.alias("key"))
    )
    deduplicated = documents.select(key, struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return deduplicated.join(representatives, "key", "left_semi").select("row.*")
