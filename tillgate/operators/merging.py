"""Compare and merge transaction versions: original vs. resubmitted, and submitted vs. stored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillgate.functions.names import merchant_of
from tillgate.functions.times import truncate_to_day, truncate_to_month
from tillgate.functions.values import fingerprint, is_not_blank
from tillgate.operators.validation import (
    filter_accepted,
    get_loadable_rows,
    filter_rejected,
    validate,
)
from tillgate.plans.groups import first_per_key, last_per_key
from tillgate.plans.joins import lookup_join, semi_join, anti_join
from tillgate.plans.workspace import materialize, materialize_with_count
from tillgate.schemas import FIELDS, STORED_COLUMNS

# A submitted row and a stored row with the same id are the same transaction if these columns also match.
_CORE_COLUMNS = ("date", "client_id", "card_id", "amount")

_SUBMISSION_ORDER = ("arrived_at", "resent", "file_id", "line_no")
# An id with more rows than this is a hot key, whose rows are not all shuffled to a single task.
HOT_KEY_ROW_THRESHOLD = 100_000


def diff_file_versions(original_df: DataFrame, resubmitted_df: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed between the original and latest version of each resubmitted file."""
    compare_columns = [name for name in FIELDS if name != "id"]
    latest_arrivals = resubmitted_df.groupBy("file_id").agg(
        F.max("arrived_at").alias("arrived_at")
    )

    def get_last_row_per_id(version_df: DataFrame, alias: str) -> DataFrame:
        last_row = F.max(struct("line_no", *compare_columns))
        return (
            version_df.filter(isnotnull("id"))
            .groupBy("file_id", "id")
            .agg(last_row.alias(alias))
        )

    old_df = get_last_row_per_id(
        semi_join(original_df, latest_arrivals, "file_id"), "old"
    )
    new_df = get_last_row_per_id(
        semi_join(resubmitted_df, latest_arrivals, "file_id", "arrived_at"), "new"
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_columns = array(
        *[
            when(expr(f"old.{name} IS DISTINCT FROM new.{name}"), name)
            for name in compare_columns
        ]
    )
    diff_df = old_df.join(new_df, ["file_id", "id"], "full").select(
        "file_id",
        "id",
        change_type.alias("change"),
        when(change_type == "changed", array_compact(changed_columns))
        .otherwise(array())
        .alias("changed_columns"),
        col("old.line_no").alias("old_line_no"),
        col("new.line_no").alias("new_line_no"),
    )
    return diff_df.filter("change <> 'changed' OR size(changed_columns) > 0")


def track_reject_outcomes(
    original_df: DataFrame, resubmitted_df: DataFrame
) -> DataFrame:
    """Return the outcome of each rejected row in the original submissions.

    Each row is matched to the earliest accepted row with the same merchant and id in any submission. ``outcome`` is
    ``corrected`` if the match arrived later, ``already accepted`` if it did not, ``open`` if there is no match and
    ``untraceable`` if the row has no id. ``waited_days`` counts the days until the correction or, for an open row,
    until the latest arrival across all submissions.
    """
    join_keys = ["merchant_id", "id"]
    submissions = original_df.unionByName(resubmitted_df)
    accepted_df = (
        filter_accepted(validate(submissions))
        .filter(is_not_blank("id"))
        .withColumn("merchant_id", merchant_of())
    )
    matches = first_per_key(
        accepted_df.select(*join_keys, "file_id", "arrived_at"),
        join_keys,
        ["arrived_at", "file_id"],
    )
    rejected_df = filter_rejected(validate(original_df)).withColumn(
        "merchant_id", merchant_of()
    )
    outcome = (
        when(~is_not_blank("id").eqNullSafe(True), "untraceable")
        .when(isnull("match_file_id"), "open")
        .when(col("match_arrived_at") > col("arrived_at"), "corrected")
        .otherwise("already accepted")
    )
    wait_end = coalesce(
        "match_arrived_at", submissions.agg(F.max("arrived_at")).scalar()
    )
    waited_days = when(
        outcome.isin("open", "corrected"),
        datediff(truncate_to_day(wait_end), truncate_to_day("arrived_at")),
    )
    return lookup_join(
        rejected_df,
        matches.toDF(*join_keys, "match_file_id", "match_arrived_at"),
        join_keys,
    ).select(
        *("file_id", "line_no", "id", "merchant_id", "reject_reason"),
        outcome.alias("outcome"),
        *("match_file_id", "match_arrived_at"),
        waited_days.alias("waited_days"),
    )


def compare_files_with_stored(
    validated_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Count each file's loadable rows that have no id, are new, match a stored row or conflict with one."""
    stored_versions = (
        stored_df.filter(isnotnull("id")).select("id", *_CORE_COLUMNS).distinct()
    )
    df = get_loadable_rows(validated_df).select("file_id", "id", *_CORE_COLUMNS)
    df = lookup_join(
        df, stored_versions.withColumn("same", lit(True)), ["id", *_CORE_COLUMNS]
    ).drop(*_CORE_COLUMNS)
    df = lookup_join(
        df, stored_versions.select("id", lit(True).alias("known")).distinct(), "id"
    )
    return df.groupBy("file_id").agg(
        count("*").alias("loadable_rows"),
        expr("count_if(id IS NULL)").alias("no_id_rows"),
        expr("count(id) - count(known)").alias("new_rows"),
        count("same").alias("same_rows"),
        expr("count(known) - count(same)").alias("conflicting_rows"),
    )


def upsert_by_id(
    stored_df: DataFrame, updates_df: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Upsert ``updates_df``, replacing all stored rows with a matching id, and add the ``action`` taken.

    Pass the ids of the updates as ``ids`` so that ``updates_df`` is computed only once.
    """
    unchanged_df = anti_join(
        stored_df, updates_df if ids is None else ids, "id"
    ).withColumn("action", lit("kept"))
    stored_ids = stored_df.select("id", lit("updated").alias("action")).distinct()
    upserted_df = (
        updates_df.select(*STORED_COLUMNS)
        .join(stored_ids, "id", "left")
        .fillna({"action": "inserted"})
    )
    return unchanged_df.unionByName(upserted_df)


def count_submissions_per_id(typed_df: DataFrame) -> DataFrame:
    """Return the ``count`` of submitted rows for each id."""
    return typed_df.groupBy("id").count()


def get_latest_submissions(
    typed_df: DataFrame,
    id_counts: DataFrame | None = None,
    crowd_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return the latest submitted row for each id. Rows marked ``resent`` take precedence on equal arrival times.

    Most ids occur once, so deduplicating before the shuffle would sort and spill whole input splits while removing
    very few rows. It is done only for hot keys: ids with more than ``crowd_rows`` rows in ``id_counts``, the output
    of ``count_submissions_per_id``. The result is partitioned by id, so joining on id needs no further shuffle.
    """
    id_counts = count_submissions_per_id(typed_df) if id_counts is None else id_counts
    hot_keys, _ = materialize_with_count(id_counts.filter(col("count") > crowd_rows))
    latest_hot_key_rows = last_per_key(
        semi_join(typed_df, hot_keys, "id"), ["id"], _SUBMISSION_ORDER
    )
    candidates = anti_join(typed_df, hot_keys, "id").unionByName(latest_hot_key_rows)
    return last_per_key(candidates.repartition("id"), ["id"], _SUBMISSION_ORDER)


def deduplicate_stored_rows(stored_df: DataFrame) -> DataFrame:
    """Return distinct stored rows with ``month``, ``copies`` and an ``id_conflict`` flag for ids with multiple versions."""
    distinct_df = stored_df.groupBy(*STORED_COLUMNS).agg(count("*").alias("copies"))
    fingerprints = stored_df.filter(isnotnull("id")).select(
        "id", fingerprint(STORED_COLUMNS).alias("row")
    )
    has_conflict = expr("min(row.high) < max(row.high) OR min(row.low) < max(row.low)")
    conflicts = materialize(
        fingerprints.groupBy("id").agg(has_conflict.alias("differ")).filter("differ")
    )
    return lookup_join(distinct_df, conflicts, "id").select(
        *STORED_COLUMNS,
        truncate_to_month("date").alias("month"),
        "copies",
        isnotnull("differ").alias("id_conflict"),
    )
