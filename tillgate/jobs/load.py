"""Strategies for loading validated rows into a typed table, plus table compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tillgate.operators.merging import (
    get_latest_submissions,
    upsert_by_id,
    count_submissions_per_id,
    deduplicate_stored_rows,
)
from tillgate.operators.validation import (
    filter_accepted,
    merge_error,
    filter_rejected,
    repair_rejects,
    cast_to_stored_types,
    validate,
    with_load_error,
)
from tillgate.plans.joins import anti_join
from tillgate.plans.parallel import run_concurrently
from tillgate.plans.workspace import save, materialize, materialize_with_count
from tillgate.sources.transactions import TransactionTable


def load_files(
    table: TransactionTable, validated_rows: DataFrame, counts: DataFrame
) -> None:
    """Load each file's accepted rows, skipping files whose ``counts`` show any row that cannot be cast."""
    table.replace_files(*select_loadable_files(validated_rows, counts))


def select_loadable_files(
    validated_rows: DataFrame, counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the typed accepted rows of files with no cast errors, and ``counts`` with those files flagged ``loaded``."""
    files = counts.withColumn("loaded", col("unloadable_rows") == 0)
    # Materialize the few unloadable files, or Spark estimates their size from all files and shuffles the rows to join.
    unloadable_files, _ = materialize_with_count(
        files.filter("NOT loaded").select("file_id")
    )
    return (
        cast_to_stored_types(
            anti_join(filter_accepted(validated_rows), unloadable_files, "file_id")
        ),
        files,
    )


def load_rows(
    validated_rows: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split accepted rows into ``transactions`` and ``quarantine`` tables under ``output_dir``, and return both.

    A row that cannot be cast is quarantined with its raw id and date instead of failing the whole file.
    """
    accepted_rows = with_load_error(filter_accepted(validated_rows))
    loaded_rows, quarantined_rows = run_concurrently(
        validated_rows.sparkSession,
        lambda: save(
            cast_to_stored_types(accepted_rows.filter("load_error IS NULL")).drop(
                "load_error"
            ),
            f"{output_dir}/transactions",
        ),
        lambda: save(
            accepted_rows.filter("load_error IS NOT NULL"), f"{output_dir}/quarantine"
        ),
    )
    return loaded_rows, quarantined_rows


def release_repaired(rows: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Repair rejected rows. Return the ``recovered`` and ``still_rejected`` tables written under ``output_dir``."""
    repaired = materialize(repair_rejects(rows))
    return save(filter_accepted(repaired), f"{output_dir}/recovered"), save(
        filter_rejected(repaired), f"{output_dir}/still_rejected"
    )


def upsert(
    stored_rows: DataFrame,
    first_submissions: DataFrame,
    resends: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Upsert submissions into the stored rows by id. Return the ``transactions`` table written under ``output_dir``.

    Accepted rows that cannot be cast or have no id are written to the ``set_aside`` table.
    """
    submissions = first_submissions.withColumn("resent", lit(False)).unionByName(
        resends.withColumn("resent", lit(True))
    )
    accepted_rows = filter_accepted(validate(submissions)).withColumn(
        "obstacle", merge_error()
    )
    incoming_rows = cast_to_stored_types(accepted_rows.filter("obstacle IS NULL")).drop(
        "obstacle"
    )
    counts, _ = run_concurrently(
        stored_rows.sparkSession,
        lambda: materialize(count_submissions_per_id(incoming_rows)),
        lambda: save(
            accepted_rows.filter("obstacle IS NOT NULL"), f"{output_dir}/set_aside"
        ),
    )
    return save(
        upsert_by_id(
            stored_rows, get_latest_submissions(incoming_rows, counts), ids=counts
        ),
        f"{output_dir}/transactions",
    )


def compact(stored_rows: DataFrame, path: str) -> DataFrame:
    """Deduplicate the stored rows into a new table partitioned by month, and return it."""
    deduplicated = deduplicate_stored_rows(stored_rows)
    # Rebalancing coalesces a small month partition into one file and splits a skewed one across tasks.
    deduplicated.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    compacted = (
        stored_rows.sparkSession.read.schema(deduplicated.schema)
        .parquet(path)
        .select(*deduplicated.columns)
    )
    total_copies = compacted.agg(zeroifnull(F.sum("copies"))).first()[0]
    expected_count = stored_rows.count()
    if total_copies != expected_count:
        raise RuntimeError(
            f"The table at {path} stands for {total_copies} rows, but {expected_count} were stored"
        )
    return compacted
