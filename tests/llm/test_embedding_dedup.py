import math
from collections import Counter

import numpy as np

from tests.comparison import assert_same_rows, collect_spark_rows
from tests.llm.corpus import (
    write_corpus_tables,
    run_duckdb_query,
    with_conflicting_columns,
)
from tillgate.llm.embedding_dedup import (
    calibrate_search,
    count_collisions,
    link_embeddings,
)
from tillgate.llm.queries import EMBEDDING_DUPLICATES_SQL, embedding_duplicates


def make_embeddings_df(spark, rows, element_type="double"):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), f"vec_id long, embedding array<{element_type}>"
        )
    )


def generate_pairs_with_cosine(
    cosine: float, n_pairs: int, seed: int
) -> list[list[float]]:
    """Generate independent pairs of vectors, each pair with the given cosine similarity."""
    bases = np.linalg.qr(np.random.default_rng(seed).standard_normal((n_pairs, 64, 2)))[
        0
    ]
    neighbors = cosine * bases[..., 0] + math.sqrt(1 - cosine**2) * bases[..., 1]
    return np.vstack([bases[..., 0], 3 * neighbors]).tolist()


def test_counts_collisions_in_query_centered_windows():
    queries, points = (
        np.random.default_rng(0).integers(0, 9, (2, 256, 12)).astype(float)
    )
    expected = (np.abs(queries[:, None] - points[None]) <= 2).sum(axis=2)
    assert (count_collisions(queries, points, 2) == expected).all()


def test_cost_per_vector_grows_slowly_with_table_size():
    small, large = (
        calibrate_search(size, 0.95, 0.99, 32, 256, 0) for size in (10**6, 10**9)
    )
    assert 10**9 / 2**large.planes <= 256
    assert large.deals <= 4 * small.deals


def test_clusters_and_edge_case_vectors_match_brute_force(spark, tmp_path):
    vectors = generate_pairs_with_cosine(0.995, 150, 1) + generate_pairs_with_cosine(
        0.94, 50, 2
    )
    vectors += [vectors[0]] * 30 + [
        None,
        [],
        [0.0] * 64,
        [0.0] * 64,
        [1.0, 2.0],
        [2.0, 4.0],
        [-1.0, -2.0],
    ]
    vectors += [
        [invalid, *vectors[1][1:]]
        for invalid in (None, None, math.nan, math.nan, math.inf, -math.inf)
    ]
    df = make_embeddings_df(
        spark, zip(range(len(vectors), 0, -1), vectors, strict=True), "float"
    )
    result = embedding_duplicates(spark, write_corpus_tables(tmp_path, embeddings=df))
    expected = run_duckdb_query(
        EMBEDDING_DUPLICATES_SQL, embeddings=df.select("vec_id", "embedding")
    )
    assert_same_rows(collect_spark_rows(result), expected)


def test_meets_calibrated_recall_with_no_links_below_threshold(spark):
    df = make_embeddings_df(
        spark,
        enumerate(
            generate_pairs_with_cosine(0.95001, 1000, 3)
            + generate_pairs_with_cosine(0.94999, 300, 4)
        ),
    )
    linked_ids = [row.vec_id for row in link_embeddings(df).collect() if row.n_links]
    assert len(linked_ids) >= 0.98 * 2000
    assert max(linked_ids) < 2000


def test_skewed_cluster_is_tiled_without_double_counting_links(spark):
    noise = np.random.default_rng(5).standard_normal((450, 64))
    vectors = np.vstack([noise[0] + 0.02 * noise[1:151], noise[151:]]).tolist()
    rows = (
        link_embeddings(make_embeddings_df(spark, enumerate(vectors)), region_size=16)
        .orderBy("vec_id")
        .collect()
    )
    assert {(row.n_links, row.component_id) for row in rows[:150]} == {(149, 0)}
    assert all(row.kept and not row.n_links for row in rows[150:])


def test_handles_duplicate_rows_null_ids_and_extreme_magnitudes(spark):
    rows = [
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (None, [1e300, -0.0]),
        (3, [1e-300, 0.0]),
        (None, [0.0, 1.0]),
    ]
    expected = [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (None, 3, 2, False),
        (3, 3, 2, False),
        (None, 0, None, False),
    ]
    assert Counter(
        map(tuple, link_embeddings(make_embeddings_df(spark, rows)).collect())
    ) == Counter(expected)


def test_empty_input(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).collect() == []
