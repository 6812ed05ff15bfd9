"""Render reports as PDFs and emails. Emails are only written to the outbox; a separate relay sends them."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillgate import zones
from tillgate.functions.documents import (
    MAIL_SUBJECT,
    build_report_email,
    render_text_pdf,
)
from tillgate.functions.names import build_object_key
from tillgate.functions.rules import RULES
from tillgate.jobs.bucket import Bucket
from tillgate.operators.directory import get_recipients
from tillgate.plans.joins import lookup_join, anti_join
from tillgate.plans.tasks import flat_map, repartition_across_cores
from tillgate.plans.workspace import materialize, materialize_with_count
from tillgate.sources.objects import ObjectStore

# Placeholder address in the reserved .example domain.
DEFAULT_SENDER = "data-quality@tillgate.example"


class MailConfig(NamedTuple):
    """Report email settings. ``contacts`` may have any number of ``email`` rows per ``merchant_id``."""

    contacts: DataFrame
    sender: str = DEFAULT_SENDER


def deliver_reports(bucket: Bucket, mailing: MailConfig) -> DataFrame:
    """Deliver all undelivered reports and return the full deliveries table."""
    deliver_batch(bucket, bucket.reports.read(), mailing)
    return bucket.deliveries.read()


def deliver_batch(bucket: Bucket, reports: DataFrame, mailing: MailConfig) -> DataFrame:
    """Write and record the PDF and email for each undelivered report. Return the ``job_id`` of each failure.

    Every job whose merchant has an address gets an email with its own PDF. When jobs share a report name, the
    reports zone holds the PDF of the latest job, identified by ``document_job_id``.
    """
    latest_jobs = reports.groupBy("report_name").agg(
        F.max("job_id").alias("document_job_id")
    )
    pending_reports = lookup_join(
        anti_join(reports, bucket.deliveries.read(), "job_id"),
        latest_jobs,
        "report_name",
    )
    has_recipient = isnotnull("recipient")
    deliveries = materialize(
        lookup_join(
            pending_reports, get_recipients(mailing.contacts), "merchant_id"
        ).withColumns(
            {
                "document_key": build_object_key(zones.REPORTS, "report_name"),
                "mail_key": when(
                    has_recipient, format_string(f"{zones.OUTBOX}%d.eml", "job_id")
                ),
                "subject": when(has_recipient, MAIL_SUBJECT),
            }
        )
    )
    key_if_latest = when(col("job_id") == col("document_job_id"), col("document_key"))
    failed_job_ids = write_documents(
        bucket.store,
        deliveries.withColumn("document_key", key_if_latest),
        mailing.sender,
    )
    bucket.deliveries.merge(anti_join(deliveries, failed_job_ids, "job_id"))
    return failed_job_ids


def write_documents(
    store: ObjectStore, reports: DataFrame, sender: str = DEFAULT_SENDER
) -> DataFrame:
    """Write each report's PDF to ``document_key`` and its email to ``mail_key``, skipping null or empty keys.

    Return the ``job_id`` of each report that hit a persistent write error.
    """
    payloads = reports.select(
        "job_id",
        "document_key",
        "mail_key",
        "recipient",
        "report_name",
        _format_report_text(),
    )
    return materialize_with_count(
        flat_map(
            repartition_across_cores(payloads, "job_id"),
            partial(_write_report, store, sender),
            "job_id bigint",
        )
    )[0]


def _format_report_text() -> Column:
    def format_field(label: str, col_name: str) -> Column:
        return concat(lit(f"{label:<16}"), col_name)

    def format_metric(label: str, col_name: str) -> Column:
        percentage = zeroifnull(try_divide(col(col_name) * 100.0, "total_rows"))
        return format_string(f"{label:<40}%,15d %6.1f%%", col_name, percentage)

    return concat_ws(
        "\n",
        lit(f"{MAIL_SUBJECT.upper()}\n"),
        format_field("File", "file_id"),
        format_field("Merchant id", "merchant_id"),
        format_field("Merchant", "merchant_name"),
        format_field("Business type", "business_type"),
        format_field("State", "merchant_state"),
        lit(""),
        format_metric("Records submitted", "total_rows"),
        format_metric("Accepted", "accepted_rows"),
        format_metric("Rejected", "rejected_rows"),
        *[format_metric(f"  {rule.reason}", rule.counter) for rule in RULES],
    ).alias("text")


def _write_report(store: ObjectStore, sender: str, *order) -> Iterator[tuple]:
    job_id, document_key, mail_key, recipient, report_name, text = order
    pdf = render_text_pdf(text.splitlines())

    def write() -> None:
        if document_key:
            store.write(document_key, [pdf])
        if mail_key:
            store.write(
                mail_key, [build_report_email(sender, recipient, report_name, pdf)]
            )

    if store.lasting_error(write):
        yield (job_id,)
