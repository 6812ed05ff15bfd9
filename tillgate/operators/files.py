"""File-level audits of CSV structure, sequence numbers and bucket contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    concat,
    count,
    inline,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tillgate import statuses, zones
from tillgate.functions import csv_text
from tillgate.functions.names import (
    build_object_key,
    merchant_of,
    build_output_prefix,
    report_name_of,
    parse_sequence_number,
)
from tillgate.plans.groups import last_per_key
from tillgate.plans.ordered import integer_block, with_previous
from tillgate.sources.submissions import filter_zone_files


def find_structure_issues(files: DataFrame) -> DataFrame:
    """Check the header and per-record field counts of each file, given its CSV text in ``body``."""
    header = csv_text.extract_header("body")
    records = csv_text.split_records(csv_text.strip_header("body"))
    parsed = files.select(
        "file_id",
        when(header == "", array())
        .otherwise(csv_text.parse_header(header))
        .alias("names"),
        transform(records, lambda record: size(csv_text.split_fields(record))).alias(
            "widths"
        ),
    )
    actual_names = col("names")
    expected_names = csv_text.expected_header_names()
    header_status = (
        when(size(actual_names) == 0, "empty")
        .when(actual_names == expected_names, "good")
        .when(sort_array(actual_names) == sort_array(expected_names), "reordered")
        .otherwise("different")
    )
    arrays_to_count = {
        "unknown_columns": F.filter(
            actual_names, lambda name: ~array_contains(expected_names, name)
        ),
        "records": col("widths"),
        "short_records": F.filter(
            "widths", lambda field_count: field_count < size(actual_names)
        ),
        "long_records": F.filter(
            "widths", lambda field_count: field_count > size(actual_names)
        ),
    }
    return parsed.select(
        "file_id",
        header_status.alias("verdict"),
        array_except(expected_names, actual_names).alias("missing_columns"),
        *[
            size(items).cast("bigint").alias(name)
            for name, items in arrays_to_count.items()
        ],
    )


def find_sequence_gaps(files: DataFrame) -> DataFrame:
    """Find the missing ranges between each merchant's lowest and highest file sequence numbers."""
    sequence_numbers = (
        files.select(
            merchant_of().alias("merchant_id"), parse_sequence_number().alias("number")
        )
        .dropna()
        .distinct()
    )
    return (
        with_previous(
            sequence_numbers, ["merchant_id"], ["number"], integer_block("number")
        )
        .filter("number > previous.number + 1")
        .selectExpr(
            "merchant_id",
            "previous.number + 1 AS gap_from",
            "number - 1 AS gap_to",
            "number - previous.number - 1 AS missing_files",
        )
    )


def _parse_output_keys(objects: DataFrame) -> DataFrame:
    """Select and parse ``zone/file_id/name.csv`` keys in the three output zones. A ``file_id`` may contain ``/``."""
    key = col("object_key")
    pattern = r"(?s)^[^/]*/(.*)/[^/]*\.csv\z"
    with_zone = objects.withColumn("zone", substring_index(key, "/", 1))
    part_files = with_zone.filter(
        concat("zone", lit("/")).isin(*zones.OUTPUTS) & key.rlike(pattern)
    )
    return part_files.withColumn("file_id", regexp_extract(key, pattern, 1))


def get_latest_outputs(objects: DataFrame) -> DataFrame:
    """Return the latest CSV in each output folder, with the count and total size of the older files.

    Nested keys, such as uncommitted writes under ``_temporary/``, are ignored.
    """
    folders = (
        _parse_output_keys(objects)
        .filter(~col("file_id").contains("/"))
        .groupBy("zone", "file_id")
        .agg(
            F.max(struct("modified_at", "object_key", "size_bytes")).alias("latest"),
            count("*").alias("pieces"),
            F.sum("size_bytes").alias("bytes"),
        )
    )
    return folders.selectExpr(
        "zone",
        "file_id",
        "latest.object_key",
        "latest.modified_at",
        "latest.size_bytes",
        "pieces - 1 AS older_files",
        "bytes - latest.size_bytes AS older_bytes",
    )


def find_ledger_mismatches(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile each file's latest job with the bucket, reporting missing objects and archived files with no job."""

    def build_expectation(problem: str, key: Column) -> Column:
        return struct(lit(problem).alias("problem"), key.alias("object_key"))

    status = col("status")
    is_processed = status.isin(
        statuses.PROCESSED, statuses.REPORTING, statuses.COMPLETE
    )
    expectations = array(
        build_expectation("no archive", build_object_key(zones.ARCHIVE)),
        *[
            when(
                is_processed,
                build_expectation(f"no {zone.rstrip('/')}", build_output_prefix(zone)),
            )
            for zone in zones.OUTPUTS
        ],
        when(
            status == statuses.COMPLETE,
            build_expectation(
                "no report", build_object_key(zones.REPORTS, report_name_of())
            ),
        ),
    )
    latest_jobs = last_per_key(
        ledger.select("file_id", "job_id", "status"), ["file_id"], ["job_id"]
    )
    expected = latest_jobs.select(
        "file_id", inline(array_compact(expectations)), "job_id", "status"
    )

    key = col("object_key")
    existing_keys = objects.filter(
        key.startswith(zones.ARCHIVE) | key.startswith(zones.REPORTS)
    ).select(key)
    existing_prefixes = (
        _parse_output_keys(objects)
        .select(build_output_prefix(concat("zone", lit("/"))))
        .distinct()
    )
    missing = expected.join(
        existing_keys.union(existing_prefixes), "object_key", "left_anti"
    ).drop("object_key")

    orphaned = filter_zone_files(objects, zones.ARCHIVE).join(
        latest_jobs, "file_id", "left_anti"
    )
    return missing.unionByName(
        orphaned.select("file_id", lit("no job").alias("problem")),
        allowMissingColumns=True,
    )
