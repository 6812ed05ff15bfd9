"""Command-line interface. Run ``python -m tillgate --help`` for usage."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillgate.jobs.bucket import Bucket
from tillgate.jobs.deliver import DEFAULT_SENDER, MailConfig, deliver_reports
from tillgate.jobs.flow import ingest, resume
from tillgate.jobs.process import process_received
from tillgate.jobs.rebuild import rebuild_outputs
from tillgate.jobs.register import register_landed_files
from tillgate.jobs.report import report_processed_jobs
from tillgate.operators.files import find_ledger_mismatches
from tillgate.operators.monitoring import find_invalid_transitions, find_idle_jobs
from tillgate.plans.workspace import releasing_stages
from tillgate.queries.catalog import QUERIES
from tillgate.schemas import TABLE_SCHEMAS
from tillgate.session import build_session
from tillgate.sources.objects import list_objects
from tillgate.streaming.landing import FILES_PER_POLL, watch_and_report


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<33}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillgate").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tillgate {args.command}")
    with releasing_stages(spark):
        args.run(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillgate", description="Ingest and check merchants' transaction files."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job_parser(
        name: str, handler: Callable, *, merchants: bool = False, dated: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "root", help="the bucket's root folder, which holds rawFiles/"
        )
        if merchants:
            subparser.add_argument(
                "--merchants",
                required=True,
                help="the merchant directory, as a Parquet table",
            )
        if dated:
            subparser.add_argument(
                "--run-date",
                type=date.fromisoformat,
                help="the day of registration; today if unset",
            )
        return subparser

    add_job_parser("register", _register, dated=True)
    add_job_parser("process", _process)
    report_parser = add_job_parser("report", _report, merchants=True)
    ingest_parser = add_job_parser("ingest", _ingest, merchants=True, dated=True)
    resume_parser = add_job_parser("resume", _resume, merchants=True)
    deliver_parser = add_job_parser("deliver", _deliver)
    watch_parser = add_job_parser("watch", _watch, merchants=True)
    add_job_parser("status", _status)
    add_job_parser("audit", _audit)
    add_job_parser("rebuild", _rebuild, merchants=True)
    add_job_parser("merge-loads", _merge_loads)

    for subparser in (
        report_parser,
        ingest_parser,
        resume_parser,
        deliver_parser,
        watch_parser,
    ):
        contacts_help = "merchants' mail addresses, as a Parquet table; with it, PDFs and mails are written"
        subparser.add_argument(
            "--contacts", required=subparser is deliver_parser, help=contacts_help
        )
        subparser.add_argument("--sender", default=DEFAULT_SENDER)
    for subparser in (ingest_parser, watch_parser):
        subparser.add_argument(
            "--backlog",
            action="store_true",
            help="also work off jobs taken over from another ledger",
        )
    watch_parser.add_argument(
        "--every", default="1 minute", help="the time between polls"
    )
    watch_parser.add_argument("--files-per-poll", type=int, default=FILES_PER_POLL)

    subparsers.add_parser("list", help="Name and describe the queries.")
    query_parser = subparsers.add_parser("query", help=_query.__doc__)
    query_parser.set_defaults(run=_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir", help="a folder of Parquet tables")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def _read_merchants(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["merchant_info"]).parquet(args.merchants)


def _load_mail_config(
    spark: SparkSession, args: argparse.Namespace
) -> MailConfig | None:
    if not args.contacts:
        return None
    return MailConfig(
        spark.read.schema(TABLE_SCHEMAS["merchant_contacts"]).parquet(args.contacts),
        args.sender,
    )


def _print_statuses(jobs_df: DataFrame) -> None:
    status_counts = sorted(jobs_df.groupBy("status").count().collect())
    print(
        "\n".join(f"{count:>10} {status}" for status, count in status_counts)
        or "No jobs"
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register landed files in the ledger and archive them."""
    _print_statuses(register_landed_files(spark, args.root, args.run_date))


def _process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, write and load the files of received jobs."""
    _print_statuses(process_received(spark, args.root))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write reports for processed jobs and finalize their status."""
    _print_statuses(
        report_processed_jobs(
            spark,
            args.root,
            _read_merchants(spark, args),
            mailing=_load_mail_config(spark, args),
        )
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register, process and report in one run."""
    options = {"mailing": _load_mail_config(spark, args), "backlog": args.backlog}
    _print_statuses(
        ingest(spark, args.root, _read_merchants(spark, args), args.run_date, **options)
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume interrupted jobs."""
    _print_statuses(
        resume(
            spark,
            args.root,
            _read_merchants(spark, args),
            mailing=_load_mail_config(spark, args),
        )
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the ledger's jobs by status."""
    _print_statuses(Bucket(spark, args.root).ledger.read())


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check for stuck jobs, invalid status transitions and objects missing from the bucket."""
    bucket = Bucket(spark, args.root)
    ledger_df = bucket.ledger.read()
    events_df = bucket.job_events()
    findings = {
        "stuck jobs": find_idle_jobs(events_df, ledger_df),
        "forbidden status changes": find_invalid_transitions(events_df),
        "mismatches between ledger and bucket": find_ledger_mismatches(
            ledger_df, list_objects(spark, bucket.store)
        ),
    }
    for name, issues_df in findings.items():
        count = issues_df.count()
        print(f"{count:>10} {name}")
        if count:
            issues_df.show(truncate=40)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the PDF and email for each undelivered report."""
    deliveries_df = deliver_reports(
        Bucket(spark, args.root), _load_mail_config(spark, args)
    )
    print(f"{deliveries_df.count()} reports have been delivered")


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild outputs and PDFs that are expected from the ledger but missing from the bucket."""
    bucket = Bucket(spark, args.root)
    outcomes_df = rebuild_outputs(
        bucket, list_objects(spark, bucket.store), _read_merchants(spark, args)
    )
    _print_statuses(outcomes_df.withColumnRenamed("outcome", "status"))


def _merge_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the transactions table's small loads into a single load."""
    Bucket(spark, args.root).transactions.merge_loads()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest files as they land, until stopped."""
    options = {"mailing": _load_mail_config(spark, args), "backlog": args.backlog}
    stream = watch_and_report(
        spark,
        args.root,
        _read_merchants(spark, args),
        args.files_per_poll,
        args.every,
        **options,
    )
    stream.query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query against a data directory."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
