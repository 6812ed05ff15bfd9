"""Lag/lead, running totals and row numbers without sorting a whole group in one task.

A plain window sends every row of a key to one task. Here the caller supplies a ``block``: an expression that is
non-decreasing in the sort order, such as a timestamp truncated to the hour. Windows are partitioned by key and
block. Cross-block state is computed from one summary row per block and added to each block as a carryover row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from tillgate.functions.times import DAY, interval_seconds, time_bucket
from tillgate.plans.workspace import materialize

_BLOCK_BITS = 14
_MAX_SINGLE_TASK_ROWS = 100_000


def integer_block(column: Column | str) -> Column:
    """Bucket an integer column into blocks of at most 16,384 distinct values."""
    return shiftright(column, _BLOCK_BITS)


def _with_block_carryover(
    blocked_df: DataFrame, carryover_df: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    combined = blocked_df.unionByName(
        carryover_df.withColumn("_carried", lit(True)), allowMissingColumns=True
    )
    return (
        combined.withColumns(columns)
        .filter(isnull("_carried"))
        .drop("_block", "_carried")
    )


def _with_adjacent_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    values: Sequence[str],
    output_col: str,
) -> DataFrame:
    offset_func, boundary_agg = (
        (lag, F.max) if output_col == "previous" else (lead, F.min)
    )
    row_struct = struct(*order, *values)
    blocked_df = rows.withColumn("_block", block)
    carryover_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(boundary_agg(row_struct).alias("_edge"))
        .withColumn(
            "_edge",
            offset_func("_edge").over(Window.partitionBy(*keys).orderBy("_block")),
        )
        .filter(isnotnull("_edge"))
        .select(*keys, "_block", "_edge.*")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    return _with_block_carryover(
        blocked_df,
        carryover_df,
        {output_col: offset_func(row_struct).over(block_window)},
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    values: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``order`` and ``values`` columns, null for a key's first row."""
    return _with_adjacent_row(rows, keys, order, block, values, "previous")


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    values: Sequence[str] = (),
) -> DataFrame:
    """Add a ``next`` struct of the following row's ``order`` and ``values`` columns, null for a key's last row."""
    return _with_adjacent_row(rows, keys, order, block, values, "next")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a cumulative sum ``<name>_so_far`` and a per-key total ``<name>_total`` for each of ``columns``.

    With no ``keys`` the totals cover the whole table. Even then, the single-partition step sees one row per block.
    """
    blocked_df = rows.withColumn("_block", block)
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*[F.sum(name).alias(name) for name in columns])
        .withColumns(
            {name: F.sum(name).over(preceding_blocks) for name in columns}
            | {f"{name}_total": F.sum(name).over(all_blocks) for name in columns}
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc_nulls_last("_carried"), order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {f"{name}_so_far": F.sum(name).over(block_window) for name in columns}
    totals |= {
        f"{name}_total": first(f"{name}_total").over(block_window) for name in columns
    }
    return _with_block_carryover(blocked_df, carryover_df, totals)


def with_position(
    rows: DataFrame, order: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Add ``position``, a global 1-based row number by the ``order`` columns, which must uniquely identify a row.

    Use this when the ordering has no natural block. Each task numbers one sorted range partition; the ranges are
    materialized because their bounds are sampled and would differ between evaluations. If ``row_count`` is known
    and small, a single partition is used.
    """
    if row_count is not None and row_count <= _MAX_SINGLE_TASK_ROWS:
        return (
            rows.coalesce(1)
            .sortWithinPartitions(*order)
            .withColumn("position", monotonically_increasing_id() + 1)
        )
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(
        ranges.withColumns(
            {"_range": spark_partition_id(), "_index": monotonically_increasing_id()}
        )
    )
    # The window and the broadcast hold one row per shuffle partition, regardless of input size.
    cumulative_count = F.sum(count("*")).over(Window.orderBy("_range"))
    offsets = numbered.groupBy("_range").agg(
        (cumulative_count - F.max("_index")).alias("_shift")
    )
    joined = numbered.join(broadcast(offsets), "_range")
    return joined.select(
        *rows.columns, (col("_index") + col("_shift")).alias("position")
    )


def with_time_slices(
    rows: DataFrame, time_col: str, lookback_seconds: int, slice_seconds: int = DAY
) -> DataFrame:
    """Add ``slice`` and ``borrowed`` for windows that look back at most ``lookback_seconds`` (ahead if negative).

    A row near a slice boundary is replicated into the adjacent slice and flagged ``borrowed``. A window
    partitioned by key and slice then sees its full frame; drop the replicated rows afterwards.
    """
    slice_seconds = max(slice_seconds, abs(lookback_seconds))
    base_slice = time_bucket(time_col, slice_seconds)
    overlap_slice = time_bucket(
        col(time_col) + interval_seconds(lookback_seconds), slice_seconds
    )
    sliced = rows.withColumn("slice", explode(sequence(base_slice, overlap_slice)))
    return sliced.withColumn("borrowed", col("slice") != base_slice)
