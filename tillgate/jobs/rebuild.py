"""Backfill outputs and documents that should exist according to the ledger but are missing from the bucket."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillgate import zones
from tillgate.functions.names import build_object_key, build_output_prefix
from tillgate.jobs.bucket import Bucket
from tillgate.jobs.deliver import write_documents
from tillgate.jobs.process import count_files
from tillgate.operators.files import find_ledger_mismatches
from tillgate.operators.ledger import derive_report_outcomes
from tillgate.operators.summary import build_summary_lines
from tillgate.operators.validation import validate
from tillgate.plans.joins import lookup_join
from tillgate.plans.workspace import materialize
from tillgate.sources.csv_outputs import write_row_outputs, write_summary_outputs
from tillgate.sources.keyed_table import KeyedTable

_ZONE_BY_PROBLEM = {f"no {zone.rstrip('/')}": zone for zone in zones.OUTPUTS} | {
    "no report": zones.REPORTS
}
_BACKFILLS_SCHEMA = "file_id string, problem string, job_id bigint, outcome string, target string, output_rows bigint"


def rebuild_outputs(
    bucket: Bucket, objects: DataFrame, merchant_directory: DataFrame
) -> DataFrame:
    """Write the CSV outputs and PDFs missing from the ``objects`` listing, without loading rows or writing emails.

    Return one row per missing output, also upserted into the ``backfills`` table. ``outcome`` is ``rebuilt`` (with
    ``target`` and ``output_rows`` set), ``input gone``, ``no merchant`` or ``write failed``.
    """
    zone = coalesce(
        *[
            when(col("problem") == problem, prefix)
            for problem, prefix in _ZONE_BY_PROBLEM.items()
        ]
    )
    mismatches = find_ledger_mismatches(bucket.ledger.read(), objects).select(
        "file_id", "problem", "job_id", zone.alias("zone")
    )
    missing_outputs = materialize(mismatches.filter("zone IS NOT NULL"))
    submissions = bucket.submissions(missing_outputs)
    validated_rows = materialize(validate(submissions.rows))
    counts = count_files(validated_rows, submissions.files)
    summary = build_summary_lines(counts)
    pending_outputs = materialize(missing_outputs.join(counts, "file_id"))

    is_report = col("zone") == zones.REPORTS
    reports = materialize(
        derive_report_outcomes(
            pending_outputs.filter(is_report), merchant_directory
        ).filter("report_name IS NOT NULL")
    )
    reports = reports.withColumns(
        {"document_key": build_object_key(zones.REPORTS, "report_name")}
        | dict.fromkeys(("mail_key", "recipient"), lit(""))
    )
    write_failures = (
        write_row_outputs(
            bucket.store, validated_rows, pending_outputs, only_zone="zone"
        )
        .unionByName(
            write_summary_outputs(
                bucket.store, summary, pending_outputs, only_zone="zone"
            )
        )
        .unionByName(
            reports.join(write_documents(bucket.store, reports), "job_id"),
            allowMissingColumns=True,
        )
    )

    summary_line_counts = summary.groupBy("file_id").count()
    row_count = when(col("zone") == zones.VALID, col("accepted_rows"))
    row_count = row_count.when(
        col("zone") == zones.REJECT, col("rejected_rows")
    ).otherwise(col("count"))
    csv_outputs = (
        pending_outputs.filter(~is_report)
        .join(summary_line_counts, "file_id")
        .select("file_id", "zone", build_output_prefix(col("zone")), row_count)
    )
    outputs = csv_outputs.union(
        reports.select("file_id", "zone", "document_key", "total_rows")
    )
    results = lookup_join(
        missing_outputs,
        outputs.toDF("file_id", "zone", "target", "output_rows"),
        ["file_id", "zone"],
    )
    results = lookup_join(
        results, counts.selectExpr("file_id", "true AS readable"), "file_id"
    )
    results = lookup_join(
        results,
        write_failures.selectExpr("file_id", "zone", "true AS failed").distinct(),
        ["file_id", "zone"],
    )
    outcomes = results.selectExpr(
        *("file_id", "problem", "job_id"),
        """CASE WHEN readable IS NULL THEN 'input gone' WHEN target IS NULL THEN 'no merchant'
            WHEN failed THEN 'write failed' ELSE 'rebuilt' END AS outcome""",
        *[
            f"if(failed, NULL, {col_name}) AS {col_name}"
            for col_name in ("target", "output_rows")
        ],
    )
    backfills = KeyedTable(
        bucket.spark,
        bucket.table_path("backfills"),
        _BACKFILLS_SCHEMA,
        ["file_id", "problem"],
    )
    return backfills.merge(outcomes)
