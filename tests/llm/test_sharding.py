import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents_df, get_executed_plan, read_table_rows
from tillgate.llm.queries import shard_assignments
from tillgate.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)


def expected_shard_slots(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def collect_communication_matrix(
    spark, sizes: list[int], num_shards: int
) -> np.ndarray:
    matrix_df = sample_communication_matrix(
        spark.createDataFrame(enumerate(sizes), "source long, size long"),
        num_shards,
        seed=3,
    )
    return np.array([row.counts for row in matrix_df.orderBy("source").collect()])


def test_matrix_marginals_are_exact_beyond_32_bits(spark):
    sizes = [3_000_000_000, 1, 2_000_000_003]
    matrix = collect_communication_matrix(spark, sizes, 3)
    assert matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == [1_666_666_668] * 3


def test_counts_follow_hypergeometric_distribution(spark):
    observed = Counter(
        collect_communication_matrix(spark, [6] * 2000, 3)[:, 1].tolist()
    )
    expected = [
        2000 * math.comb(4000, k) * math.comb(8000, 6 - k) / math.comb(12_000, 6)
        for k in range(7)
    ]
    chi_square = sum((observed[k] - expected[k]) ** 2 / expected[k] for k in range(7))
    assert chi_square < 22.5, "the 99.9th percentile for six degrees of freedom"


def test_shuffle_order_is_random_and_reproducible(spark):
    def collect_shuffled_ids(seed: int) -> np.ndarray:
        shuffled_df = shuffle_into_shards(
            spark.range(6000, numPartitions=3), 7, seed
        ).orderBy("shard", "slot")
        return shuffled_df.toArrow()["id"].to_numpy()

    ids = collect_shuffled_ids(1)
    same_seed_ids = collect_shuffled_ids(1)
    other_seed_ids = collect_shuffled_ids(2)
    assert (ids == same_seed_ids).all()
    for comparison_ids in (np.arange(6000), np.roll(ids, 1), other_seed_ids):
        assert abs(np.corrcoef(ids, comparison_ids)[0, 1]) < 0.05


def test_sample_documents_fill_forty_shards_without_python_udfs(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    result_df = shard_assignments(spark, sample_dir)
    rows = result_df.collect()
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_slots(
        len(texts), 40
    )
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    } == expected
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_executed_plan(result_df)
    )


@pytest.mark.parametrize("shards", [1, 4, 64])
def test_shards_null_empty_long_and_duplicate_documents(spark, shards):
    rows = [(None, None), (1, ""), (2, "long " * 200_000), *[(3, "again")] * 20]
    documents_df = make_documents_df(spark, rows)
    sharded_df = shuffle_into_shards(
        documents_df.selectExpr("*", "'old' AS shard"), shards
    )
    assert sharded_df.columns == [*documents_df.columns, "shard", "slot"]
    sharded_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert sorted(
        (row.shard, row.slot) for row in sharded_rows
    ) == expected_shard_slots(len(rows), shards)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(50), 2), str(tmp_path / "out"), rows_per_file=10
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/part=*/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(25))


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 40).collect() == []
