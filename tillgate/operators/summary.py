"""Quality counters and the per-file summary built from them.

All counters are computed in one aggregation, so a summary costs one scan and a shuffle of one row per file and task.
The optimizer prunes the counters that a caller does not select.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from tillgate.functions.conversion import load_error
from tillgate.functions.rules import CHECKS, RULES, Check, Rule, is_accepted

ROW_COUNTERS = ("total_rows", "accepted_rows", "rejected_rows")
REASON_COUNTERS = tuple(rule.counter for rule in RULES)
RECORDS_LABEL = "Records"


def row_counters() -> list[Column]:
    return [
        count("*").alias("total_rows"),
        count_if(is_accepted()).alias("accepted_rows"),
        count_if(~is_accepted()).alias("rejected_rows"),
    ]


def reason_counters(rules: Sequence[Rule] = RULES) -> list[Column]:
    return [
        count_if(col("reject_reason") == rule.reason).alias(rule.counter)
        for rule in rules
    ]


def valid_counters(checks: Sequence[Check] = CHECKS) -> list[Column]:
    return [
        count_if(is_accepted() & expr(check.valid_when)).alias(check.valid_counter)
        for check in checks
    ]


def invalid_counters(checks: Sequence[Check] = CHECKS) -> list[Column]:
    return [
        count_if(is_accepted() & expr(check.invalid_when)).alias(check.invalid_counter)
        for check in checks
    ]


def compute_quality_counts(
    validated_df: DataFrame,
    keys: Sequence[str | Column] = ("file_id",),
    rules: Sequence[Rule] = RULES,
    checks: Sequence[Check] = CHECKS,
) -> DataFrame:
    """Compute all counters per group, plus ``unloadable_rows``: accepted rows that cannot be cast to the stored types."""
    unloadable_count = count_if(is_accepted() & load_error().isNotNull()).alias(
        "unloadable_rows"
    )
    counters = [
        *row_counters(),
        *reason_counters(rules),
        *valid_counters(checks),
        *invalid_counters(checks),
    ]
    return validated_df.groupBy(*keys).agg(*counters, unloadable_count)


def with_empty_files(file_counts: DataFrame, files: DataFrame) -> DataFrame:
    """Add a row of zero counts for each empty file in ``files``."""
    return file_counts.join(files.select("file_id"), "file_id", "full").fillna(0)


def reject_rate() -> Column:
    return try_divide("rejected_rows", "total_rows")


def build_summary_lines(
    file_counts: DataFrame,
    rules: Sequence[Rule] = RULES,
    checks: Sequence[Check] = CHECKS,
) -> DataFrame:
    """Unpivot each file's counters into ``label, valid_count, invalid_count`` rows, with their ``position``.

    ``Records`` comes first, with null counts for an empty file. Each reject reason that occurs follows, with its
    count in ``valid_count``. The advisory checks are always included.
    """

    def build_line(label: str, valid_count: Column, invalid_count: Column) -> Column:
        return struct(
            lit(label).alias("label"),
            valid_count.alias("valid_count"),
            invalid_count.alias("invalid_count"),
        )

    has_rows = col("total_rows") > 0
    null_bigint = lit(None).cast("bigint")
    lines = array(
        build_line(
            RECORDS_LABEL,
            when(has_rows, col("accepted_rows")),
            when(has_rows, col("rejected_rows")),
        ),
        *[
            when(
                col(rule.counter) > 0,
                build_line(rule.reason, col(rule.counter), null_bigint),
            )
            for rule in rules
        ],
        *[
            build_line(
                check.label, col(check.valid_counter), col(check.invalid_counter)
            )
            for check in checks
        ],
    )
    exploded_df = file_counts.select(
        "file_id", posexplode(lines).alias("position", "line")
    )
    return exploded_df.filter(isnotnull("line")).select("file_id", "line.*", "position")
