"""Data quality reports on submissions across files, merchants and time.

Each report first aggregates rows to per-file counts, so all stages after the scan work at file granularity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    elt,
    explode,
    expr,
    floor,
    greatest,
    grouping_id,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillgate.functions.conversion import as_calendar_time
from tillgate.functions.names import merchant_of
from tillgate.functions.rules import RULES, Rule
from tillgate.functions.times import truncate_to_day
from tillgate.functions.values import prevent_inlining
from tillgate.operators.directory import with_merchant
from tillgate.operators.summary import REASON_COUNTERS, reject_rate, row_counters
from tillgate.operators.validation import filter_accepted, clean
from tillgate.plans.groups import top_per_key
from tillgate.plans.joins import lookup_join
from tillgate.plans.ordered import with_position, with_running_totals
from tillgate.plans.workspace import materialize

_RATE_BLOCKS = 4096
_VOLUME_COLUMNS = ("total_rows", "rejected_rows")


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _aggregate_by_merchant(file_counts: DataFrame, *columns: str) -> DataFrame:
    return file_counts.groupBy(merchant_of().alias("merchant_id")).agg(
        count("*").alias("files"), *_sum_columns(*columns)
    )


def count_failure_combinations(
    df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count each combination of rule failures per merchant, evaluating every rule independently."""
    file_counts = (
        clean(df)
        .groupBy("file_id", *[rule.fails().alias(rule.counter) for rule in rules])
        .count()
    )
    return file_counts.groupBy(
        merchant_of().alias("merchant_id"), *[rule.counter for rule in rules]
    ).agg(F.sum("count").alias("row_count"), count("*").alias("files"))


def build_rule_funnel(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count, per file and rule, the rows that fail the rule, are first rejected by it, and remain after it."""
    if not rules:
        raise ValueError("Give at least one rule")
    numbered_rules = list(enumerate(rules, start=1))
    failure_flags = clean(df).select(
        "file_id",
        *[rule.fails().alias(f"fails_{rule_no}") for rule_no, rule in numbered_rules],
    )
    first_failure = coalesce(
        *[when(col(f"fails_{rule_no}"), rule_no) for rule_no, _ in numbered_rules],
        lit(len(rules) + 1),
    )
    steps = [
        struct(
            lit(rule_no).alias("rule_no"),
            lit(rule.name).alias("rule_name"),
            count_if(f"fails_{rule_no}").alias("failing_rows"),
            count_if(col("first_failure") == rule_no).alias("rejected_rows"),
            count_if(col("first_failure") > rule_no).alias("remaining_rows"),
        )
        for rule_no, rule in numbered_rules
    ]
    file_funnels = (
        failure_flags.withColumn("first_failure", first_failure)
        .groupBy("file_id")
        .agg(array(*steps).alias("steps"))
    )
    return file_funnels.select("file_id", inline("steps"))


def build_merchant_scorecard(file_counts: DataFrame, directory: DataFrame) -> DataFrame:
    """Aggregate ``file_counts`` by merchant and rank merchants by descending reject rate."""
    max_reason_count = greatest(*REASON_COUNTERS, lit(1))
    top_reason = coalesce(
        *[when(col(rule.counter) == max_reason_count, rule.reason) for rule in RULES]
    )
    totals = _aggregate_by_merchant(file_counts, *_VOLUME_COLUMNS, *REASON_COUNTERS)
    merchants = materialize(
        totals.withColumns({"reject_rate": reject_rate(), "top_reason": top_reason})
    )

    rate_counts = (
        merchants.filter(isnotnull("reject_rate")).groupBy("reject_rate").count()
    )
    running_counts = with_running_totals(
        rate_counts,
        [],
        "reject_rate",
        floor(col("reject_rate") * _RATE_BLOCKS),
        ["count"],
    )
    ranked_df = lookup_join(
        merchants,
        running_counts.selectExpr(
            "reject_rate", "count_total - count_so_far + 1 AS worst_rank"
        ),
        "reject_rate",
    )
    return with_merchant(ranked_df, directory).select(
        "merchant_id",
        "merchant_name",
        "files",
        *_VOLUME_COLUMNS,
        "reject_rate",
        "top_reason",
        "worst_rank",
    )


def build_reject_rate_cube(file_counts: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute reject rates by business type and merchant state, with both subtotals and the grand total."""
    level = elt(
        grouping_id().cast("int") + 1,
        *map(lit, ("type_state", "type", "state", "total")),
    )
    merchants = with_merchant(
        _aggregate_by_merchant(file_counts, *_VOLUME_COLUMNS), directory
    )
    cube = merchants.cube("business_type", "merchant_state").agg(
        level.alias("level"), *_sum_columns("files", *_VOLUME_COLUMNS)
    )
    return cube.select(
        "level",
        "business_type",
        "merchant_state",
        "files",
        *_VOLUME_COLUMNS,
        reject_rate().alias("reject_rate"),
    )


def compute_daily_trend(validated_df: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute volume, reject rate and trailing reject rate for every day from the first arrival to the last."""
    file_counts = validated_df.groupBy(
        truncate_to_day("arrived_at").alias("day"), "file_id"
    ).agg(*row_counters())
    daily_counts = materialize(
        file_counts.groupBy("day").agg(
            count("*").alias("files"), *_sum_columns(*_VOLUME_COLUMNS)
        )
    )

    calendar = daily_counts.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).select(explode("days").alias("day"))
    window_end = explode(sequence("day", date_add("day", trailing_days - 1)))
    trailing_counts = (
        daily_counts.withColumn("day", window_end)
        .groupBy("day")
        .agg(*_sum_columns(*_VOLUME_COLUMNS))
    )
    return (
        calendar.join(daily_counts, "day", "left")
        .fillna(0)
        .withColumn("reject_rate", reject_rate())
        .join(
            trailing_counts.select("day", reject_rate().alias("week_reject_rate")),
            "day",
            "left",
        )
        .withColumnRenamed("day", "arrival_day")
    )


def detect_reject_spikes(
    validated_df: DataFrame,
    lookback_files: int = 5,
    factor: float = 2.0,
    min_rejects: int = 5,
) -> DataFrame:
    """Compare each file's reject rate with a baseline from the same merchant's preceding files.

    Files are numbered in order, and each file's counts are exploded to the next ``lookback_files`` positions. This
    avoids a per-merchant window, so even a merchant with a third of all files causes no partition skew.
    """
    file_counts = validated_df.groupBy("file_id").agg(
        *row_counters(), F.min("arrived_at").alias("arrived_at")
    )
    files = with_position(
        file_counts.withColumn("merchant_id", merchant_of()),
        ["merchant_id", "arrived_at", "file_id"],
    )

    next_positions = explode(
        sequence(col("position") + 1, col("position") + lookback_files)
    )
    trailing_counts = (
        files.withColumn("position", next_positions)
        .groupBy("merchant_id", "position")
        .agg(*_sum_columns(*_VOLUME_COLUMNS))
    )
    baselines = trailing_counts.select(
        "merchant_id", "position", reject_rate().alias("baseline_rate")
    )

    is_spike = (col("rejected_rows") >= min_rejects) & (
        reject_rate() > col("baseline_rate") * factor
    )
    return files.join(baselines, ["merchant_id", "position"], "left").select(
        "file_id",
        "merchant_id",
        *_VOLUME_COLUMNS,
        "baseline_rate",
        coalesce(is_spike, lit(False)).alias("spike"),
    )


def compute_submission_lag(validated_df: DataFrame) -> DataFrame:
    """Summarize, per merchant, the lag in calendar days from accepted transactions to the arrival of their files."""
    lag = date_diff(
        truncate_to_day("arrived_at"), truncate_to_day(as_calendar_time("date"))
    )
    lags_df = (
        filter_accepted(validated_df)
        .select(merchant_of().alias("merchant_id"), prevent_inlining(lag).alias("lag"))
        .dropna()
    )
    histogram = lags_df.groupBy("merchant_id", "lag").agg(count("*").alias("n"))
    # The window runs over distinct lag values, so it stays small regardless of a merchant's row count.
    merchant_window = Window.partitionBy("merchant_id")
    reached_median = F.sum("n").over(merchant_window.orderBy("lag")) * 2 >= F.sum(
        "n"
    ).over(merchant_window)
    buckets = {
        "future": "lag < 0",
        "week": "lag BETWEEN 0 AND 7",
        "month": "lag BETWEEN 8 AND 30",
        "later": "lag > 30",
    }
    return (
        histogram.withColumn("past_middle", reached_median)
        .groupBy("merchant_id")
        .agg(
            *[
                expr(f"sum(if({condition}, n, 0))").alias(f"{name}_rows")
                for name, condition in buckets.items()
            ],
            F.min(when(col("past_middle"), col("lag"))).alias("median_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def stratified_sample(
    validated_df: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per merchant and outcome, with a ``weight`` that scales to the stratum size.

    Rows are selected by a seeded hash of file id and line number, so row order and task retries do not affect the sample.
    """
    stratum_keys = ["merchant_id", "reject_reason"]
    population = validated_df.select(
        merchant_of().alias("merchant_id"), "reject_reason", "file_id", "line_no"
    )
    row_hash = xxhash64(lit(seed), "file_id", "line_no")
    sampled_df = top_per_key(
        population,
        stratum_keys,
        [row_hash, "file_id", "line_no"],
        sample_size,
        "draw_no",
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_rows")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return sampled_df.join(stratum_sizes, stratum_keys).select(
        *stratum_keys,
        "draw_no",
        "file_id",
        "line_no",
        "stratum_rows",
        weight.alias("weight"),
    )
