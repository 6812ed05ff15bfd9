"""Streaming loads. Each micro-batch is compared against the state store, without reading the target tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillgate.operators.validation import merge_error, cast_to_stored_types, validate
from tillgate.plans.groups import first_per_key
from tillgate.plans.joins import semi_join
from tillgate.sources.keyed_table import KeyedTable
from tillgate.streaming.live import Live, held, start_merge_stream

_SUBMISSION_ORDER = ("arrived_at", "file_id", "line_no")
_FILE_VERSION_COLUMNS = ("file_id", "arrived_at")


def load_each_id_once(rows: DataFrame, folder: str, every: str | None = None) -> Live:
    """Maintain a typed table deduplicated by transaction id, keeping the earliest submission even if delivered last.

    Rows that are rejected, fail type conversion or have no id are quarantined in the table ``folder/set_aside``,
    with the reason in the ``obstacle`` column.
    """
    spark = rows.sparkSession
    validated_rows = validate(rows)
    annotated_rows = validated_rows.withColumn("obstacle", merge_error())
    table = KeyedTable(
        spark, f"{folder}/table", cast_to_stored_types(validated_rows).schema, ["id"]
    )
    quarantine_table = KeyedTable(
        spark, f"{folder}/set_aside", annotated_rows.schema, ["file_id", "line_no"]
    )
    deduplicated_rows = first_per_key(
        cast_to_stored_types(annotated_rows.filter("obstacle IS NULL")).drop(
            "obstacle"
        ),
        ["id"],
        _SUBMISSION_ORDER,
    )
    quarantined_rows = annotated_rows.filter("obstacle IS NOT NULL").select(
        struct("*").alias("refused")
    )
    changes = deduplicated_rows.select(struct("*").alias("stored")).unionByName(
        quarantined_rows, allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with held(batch):
            quarantine_table.merge(
                batch.filter("refused IS NOT NULL").select("refused.*"), number=batch_id
            )
            table.merge(
                batch.filter("stored IS NOT NULL").select("stored.*"), number=batch_id
            )

    return start_merge_stream(
        table, changes, process_batch, f"{folder}/checkpoint", every
    )


def keep_newest_versions(
    rows: DataFrame, folder: str, every: str | None = None
) -> Live:
    """Maintain a table of rows and their validation results that exposes only the latest version of each file.

    A version is identified by ``file_id`` and ``arrived_at``, and may span micro-batches or arrive out of order.
    As in the transactions table, a single control table entry atomically hides all rows of a superseded version.
    """
    validated_rows = validate(rows)
    latest_versions = rows.groupBy("file_id").agg(
        F.max("arrived_at").alias("arrived_at")
    )
    table = KeyedTable(
        rows.sparkSession,
        f"{folder}/table",
        validated_rows.schema,
        ["file_id", "line_no"],
    )
    versions_table = KeyedTable(
        rows.sparkSession, f"{folder}/versions", latest_versions.schema, ["file_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with held(batch):
            current_versions = batch.filter("reject_reason IS NULL")
            table.merge(
                semi_join(
                    batch.filter("reject_reason IS NOT NULL"),
                    current_versions,
                    *_FILE_VERSION_COLUMNS,
                ),
                number=batch_id,
            )
            versions_table.merge(current_versions, number=batch_id)

    live = start_merge_stream(
        table,
        validated_rows.unionByName(latest_versions, allowMissingColumns=True),
        process_batch,
        f"{folder}/checkpoint",
        every,
    )
    return live.viewed(
        lambda df: semi_join(df, versions_table.read(), *_FILE_VERSION_COLUMNS)
    )
