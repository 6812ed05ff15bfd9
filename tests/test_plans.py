"""Tests for the skew-handling plan helpers, compared against standard window functions and plain Python."""

import statistics
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, shiftright, spark_partition_id, struct

from tests.comparison import assert_same_rows, collect_spark_rows
from tillgate.plans import components, tasks, workspace
from tillgate.plans.joins import lookup_join
from tillgate.plans.ordered import (
    with_next,
    with_position,
    with_previous,
    with_running_totals,
)
from tillgate.plans.parallel import run_concurrently
from tillgate.plans.quantiles import (
    compute_medians,
    rank_at_percentile,
    compute_order_statistics,
)

MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def numbers(spark):
    rng = Random(1)
    sort_keys = rng.sample(range(-500, 500), 200)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), sort_key, rng.randint(-9, 9))
        for sort_key in sort_keys
    ]
    return spark.createDataFrame(rows, "key string, place bigint, value bigint")


def test_only_small_tables_are_repartitioned_across_all_cores(spark):
    small_df, large_df = (
        spark.range(num_rows, numPartitions=1) for num_rows in (1000, 10**9)
    )
    partitions = (
        tasks.repartition_if_small(small_df, "id")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partitions) == spark.sparkContext.defaultParallelism
        and sum(row["count"] for row in partitions) == 1000
    )
    assert tasks.repartition_if_small(large_df, "id") is large_df


def test_previous_and_next_match_lag_and_lead_across_sparse_blocks(numbers):
    block = shiftright("place", 4)
    window = Window.partitionBy("key").orderBy("place")
    for helper, window_fn, column in [
        (with_previous, lag, "previous"),
        (with_next, lead, "next"),
    ]:
        expected_df = numbers.withColumn(
            column, window_fn(struct("place", "value")).over(window)
        )
        assert_same_rows(
            collect_spark_rows(helper(numbers, ["key"], ["place"], block, ["value"])),
            collect_spark_rows(expected_df),
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_blocks(numbers, keys):
    window = Window.partitionBy(*keys)
    expected_df = numbers.withColumns(
        {
            "value_so_far": F.sum("value").over(window.orderBy("place")),
            "value_total": F.sum("value").over(window),
        }
    )
    actual_df = with_running_totals(
        numbers, keys, "place", shiftright("place", 5), ["value"]
    )
    assert_same_rows(collect_spark_rows(actual_df), collect_spark_rows(expected_df))


def test_positions_are_consecutive_across_partitions(numbers, configure):
    configure(MULTI_PARTITION_CONF)
    numbered_rows = with_position(numbers, ["place"]).orderBy("place").collect()
    assert [row.position for row in numbered_rows] == list(range(1, 201))


def test_quantiles_are_exact(spark):
    rng = Random(2)
    edge_values = [-1e300, -2.5, 0.0, 1e-9]
    groups = {
        size: [rng.choice([*edge_values, rng.random()]) for _ in range(size)]
        for size in range(1, 42)
    }
    df = spark.createDataFrame(
        [(size, x) for size, values in groups.items() for x in values],
        "size int, x double",
    )
    assert dict(compute_medians(df, ["size"], "x").collect()) == {
        size: statistics.median(xs) for size, xs in groups.items()
    }
    ranks = {"lower": rank_at_percentile(50), "high": rank_at_percentile(95)}
    actual_df = compute_order_statistics(df, ["size"], "x", ranks)
    assert sorted(map(tuple, actual_df.collect())) == [
        (size, size, statistics.median_low(xs), sorted(xs)[-(-size * 95 // 100) - 1])
        for size, xs in groups.items()
    ]


@pytest.mark.parametrize("shortened_in_tasks", [True, False])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, configure, monkeypatch, shortened_in_tasks
):
    configure(MULTI_PARTITION_CONF)
    if not shortened_in_tasks:
        monkeypatch.setattr(components, "_shorten_chains", lambda batches: batches)
    chain = Random(3).sample(range(150), 150)
    edges = [*pairwise(chain), *[(999, leaf) for leaf in range(200, 300)], (500, 500)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node bigint, parent bigint"
    )
    expected = dict.fromkeys(range(1, 150), 0) | dict.fromkeys(
        [*range(201, 300), 999], 200
    )
    assert sorted(
        map(tuple, components.connected_components(edges_df).collect())
    ) == sorted(expected.items())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_between_aggregations_uses_aqe_skew_join(
    spark, configure, capsys, how
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    skewed_df = workspace.materialize(
        spark.range(0, 20_000, numPartitions=4).selectExpr(
            "if(id % 4 > 0, 0, id) AS key", "id"
        )
    )
    joined_df = lookup_join(
        skewed_df, skewed_df.filter("id < 10000").groupBy("key").count(), "key", how
    )
    aggregated_df = joined_df.groupBy("key").agg(
        *[F.sum(column) for column in joined_df.columns]
    )
    aggregated_df.collect()
    aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_materialize_writes_to_checkpoint_dir(spark, numbers):
    checkpoint_dir = workspace.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in workspace.materialize(numbers).inputFiles()
    )


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
