"""Uniform random shuffle into exactly sized shards, using only DataFrame and SQL functions.

See Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (2003). In a uniform permutation,
the row counts sent from each input partition to each shard follow a hypergeometric distribution. This communication
matrix is sampled first. Each partition then permutes its rows and splits them according to its counts, and each
shard permutes the rows it receives.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tillgate.llm.sql import let
from tillgate.plans.tasks import repartition_across_cores
from tillgate.plans.workspace import materialize

# monotonically_increasing_id stores the row position in these low bits and the partition id in the upper bits.
_POSITION_BITS = 33
_MAX_BROADCAST_VALUES = 4_000_000
_LEVELS_PER_STAGE = 6
_RUNS_PER_TASK = 4


def _hypergeometric_sql(good: str, bad: str, draws: str, hash_key: str) -> str:
    """Build SQL that samples the number of good items in ``draws`` draws without replacement, seeded by ``hash_key``.

    Uses weighted reservoir sampling over the outcomes in ascending order, which needs only the ratio of consecutive
    probabilities. The truncated tails have a probability mass under 1e-20, which is below double precision.
    """
    uniform = f"shiftrightunsigned(xxhash64({hash_key}, k), 11) / pow(2, 53)"
    reservoir_step = let(
        f"named_struct('odds', odds, 'pick', if({uniform} * odds < 1, k, seen.pick))",
        odds="1 + seen.odds * k * (bad - draws + k) / (good - k + 1) / (draws - k + 1)",
    )
    outcomes = "sequence(greatest(0, draws - bad, floor(mean - reach)), least(draws, good, ceil(mean + reach)))"
    sample = f"aggregate({outcomes}, named_struct('odds', 0D, 'pick', 0L), (seen, k) -> {reservoir_step}).pick"
    mean = "double(draws) * good / greatest(good + bad, 1)"
    return let(
        sample, good=good, bad=bad, draws=draws, mean=mean, reach="10 * sqrt(mean) + 40"
    )


def _total_rows_sql(partitions: str) -> str:
    return f"aggregate({partitions}, 0L, (total, part) -> total + part.size)"


def _bisect_partition_groups(groups: DataFrame, hash_key: str) -> DataFrame:
    """Split each partition group in two, sampling how many of its rows in each shard come from the first half."""
    sampled_count = _hypergeometric_sql(
        "places",
        "urn.pool - places",
        "urn.draws",
        f"{hash_key}, parts[0].source, size(urn.drawn)",
    )
    initial = f"named_struct('drawn', array_repeat(0L, 0), 'draws', {_total_rows_sql('half')}, 'pool', {_total_rows_sql('parts')})"
    step = "named_struct('drawn', urn.drawn || array(taken), 'draws', urn.draws - taken, 'pool', urn.pool - places)"
    second_half = "slice(parts, size(half) + 1, size(parts)) AS parts, zip_with(counts, drawn, (a, b) -> a - b) AS counts"
    return (
        groups.withColumn("half", expr("slice(parts, 1, int(size(parts) div 2))"))
        .withColumn(
            "drawn",
            expr(
                f"aggregate(counts, {initial}, (urn, places) -> {let(step, taken=sampled_count)}).drawn"
            ),
        )
        .selectExpr(
            f"inline(array(struct(half AS parts, drawn AS counts), struct({second_half})))"
        )
        .filter("size(parts) > 0")
    )


def sample_communication_matrix(
    partition_sizes: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Given each partition's ``(source, size)``, sample the row ``counts`` it sends to each shard.

    A partition's counts sum to its size. Shard totals differ by at most one, with the larger shards first.
    Sampling runs as a tree over the partitions; its root holds only two numbers per partition and no row data.
    """
    shard_sizes = f"transform(sequence(0, {num_shards - 1}), shard -> (total + {num_shards - 1} - shard) div {num_shards})"
    groups = partition_sizes.agg(
        sort_array(collect_list(struct("source", "size"))).alias("parts")
    )
    groups = groups.filter("size(parts) > 0").withColumn(
        "counts", expr(let(shard_sizes, total=_total_rows_sql("parts")))
    )
    for level in range(1, max(partition_sizes.count() - 1, 1).bit_length() + 1):
        groups = _bisect_partition_groups(
            groups if level % _LEVELS_PER_STAGE else repartition_across_cores(groups),
            f"{seed}L, {level}",
        )
    return groups.selectExpr("parts[0].source AS source", "counts")


def _broadcast_if_small(df: DataFrame, num_values: int) -> DataFrame:
    return broadcast(df) if num_values <= _MAX_BROADCAST_VALUES else df


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it. All permutations are equally likely.

    Shard sizes differ by at most one row; with fewer rows than shards, the trailing shards are empty. Assignment
    ignores column values, so nulls, long texts and duplicates are treated like any other row and there are no hot
    keys. Existing ``shard`` and ``slot`` columns are overwritten; other columns are preserved. The result is
    deterministic for the same seed and input partitions. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    # Materialize the row positions so that a retried task routes each row to the same destination.
    indexed = materialize(
        df.drop("shard", "slot")
        .select(
            struct("*").alias("row"),
            xxhash64(lit(seed), monotonically_increasing_id()).alias("key"),
        )
        .sortWithinPartitions("key")
        .select("row", monotonically_increasing_id().alias("place"))
    ).selectExpr(
        "*",
        f"shiftright(place, {_POSITION_BITS}) AS source",
        f"place % {1 << _POSITION_BITS} AS position",
    )
    partition_sizes = materialize(
        indexed.groupBy("source").agg(count("*").alias("size"))
    )
    num_partitions = partition_sizes.count()

    prefix_sums = "aggregate(counts, array(0L), (ends, n) -> ends || array(element_at(ends, -1) + n))"
    boundaries = materialize(
        sample_communication_matrix(partition_sizes, num_shards, seed).selectExpr(
            "source", f"{prefix_sums} AS starts"
        )
    )
    strides = ", ".join(
        str(1 << power) for power in reversed(range(num_shards.bit_length()))
    )
    binary_search = f"aggregate(array({strides}), 0, (at, step) -> if(get(starts, at + step) <= position, at + step, at))"

    # A shard can be far too large for one task, so split it into random runs, permute each and concatenate them.
    num_tasks = max(
        num_partitions, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    runs_per_shard = math.ceil(_RUNS_PER_TASK * num_tasks / num_shards)
    assigned = indexed.join(
        _broadcast_if_small(boundaries, num_partitions * num_shards), "source"
    ).selectExpr(
        "row",
        "place",
        f"{binary_search} AS shard",
        f"pmod(xxhash64({seed}L, 'run', place), {runs_per_shard}) AS run",
    )
    run_offset = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - col(
        "count"
    )
    offsets = materialize(
        assigned.groupBy("shard", "run")
        .count()
        .select("shard", "run", run_offset.alias("offset"))
    )
    run_window = Window.partitionBy("shard", "run").orderBy(
        expr(f"xxhash64({seed}L, 'slot', place)"), "place"
    )
    return (
        assigned.withColumn("rank", row_number().over(run_window))
        .join(
            _broadcast_if_small(offsets, 3 * num_shards * runs_per_shard),
            ["shard", "run"],
        )
        .selectExpr("row.*", "shard", "offset + rank - 1 AS slot")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write sharded rows to a new directory, partitioned as ``shard=S/part=P`` and sorted by slot within each part."""
    if "part" in map(str.lower, sharded.columns):
        raise ValueError("Rename the column 'part', which names the files of a shard")
    partitioned = sharded.withColumn(
        "part", expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
