"""Tests for job outputs in a bucket, including idempotency and crash recovery at every write. All data is synthetic."""

import email
import email.policy
import logging
import re
from datetime import date
from functools import partial
from itertools import count
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext

from tests.builders import (
    HEADER,
    timestamp_at,
    make_contact,
    make_csv_file,
    make_csv_line,
    make_df,
    make_merchant,
    make_stored_row,
    make_raw_row,
    upload_files,
    make_file_version,
)
from tests.comparison import assert_same_rows, collect_spark_rows
from tests.measuring import count_compiled_classes, stages_run
from tillgate.functions.documents import MAIL_TEXT, build_report_email
from tillgate.jobs import register, resend
from tillgate.jobs.bucket import Bucket
from tillgate.jobs.deliver import MailConfig, deliver_reports
from tillgate.jobs.flow import ingest, resume
from tillgate.jobs.load import load_rows, upsert
from tillgate.jobs.rebuild import rebuild_outputs
from tillgate.operators.files import find_ledger_mismatches
from tillgate.operators.merging import get_latest_submissions, count_submissions_per_id
from tillgate.operators.validation import validate
from tillgate.plans.parallel import run_concurrently
from tillgate.sources.keyed_table import KeyedTable
from tillgate.sources.objects import ObjectStore, list_objects
from tillgate.sources.submissions import filter_zone_files

LONG_NAME = "7_" + "1" * 95 + ".csv"
UPLOADS = {
    "7_1.csv": make_csv_file(
        make_csv_line(id="1"), make_csv_line(id="2"), make_csv_line(amount="n/a")
    ),
    LONG_NAME: make_csv_file(make_csv_line(id="3")),
    "7_2.csv": make_csv_file(make_csv_line(id="4"), make_csv_line(id="TX-5")),
    "7_3.csv": "",
    "7_4.csv": HEADER,
    "drop/9_1.csv": make_csv_file(make_csv_line(id="6")),
}
EXPECTED_OUTCOMES = [
    (1, "7_1.csv", "INGESTION COMPLETE", None),
    (2, LONG_NAME, "MERCHANT_ID INVALID", "name"),
    (3, "7_2.csv", "FAILED DUE TO ERROR", "load"),
    (4, "7_3.csv", "FAILED DUE TO ERROR", "read"),
    (5, "7_4.csv", "INGESTION COMPLETE", None),
    (6, "drop/9_1.csv", "FAILED DUE TO ERROR", "report"),
]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def directory(spark):
    return make_df(spark, "merchant_info", [make_merchant("7", "Café (Nord) 北")])


@pytest.fixture
def mailing(spark):
    addresses = [
        " b@shop.example ",
        "a@shop.example",
        "b@shop.example",
        "no address",
        None,
    ]
    return MailConfig(
        make_df(
            spark,
            "merchant_contacts",
            [make_contact("7", address) for address in addresses],
        )
    )


def inject_store_failure(
    monkeypatch, method_name: str, prefix: str, times: float = float("inf")
) -> None:
    """Fail each task's first ``times`` calls to an ``ObjectStore`` method for keys starting with ``prefix``."""
    original_method = getattr(ObjectStore, method_name)
    failed_keys = []

    def wrapper(store, key, *args):
        if key.startswith(prefix) and TaskContext.get() and len(failed_keys) < times:
            failed_keys.append(key)
            raise OSError("failing on purpose")
        return original_method(store, key, *args)

    monkeypatch.setattr(ObjectStore, method_name, wrapper)


def read_file_contents(folder: Path) -> dict[str, str]:
    return {
        str(path.relative_to(folder)): path.read_bytes().decode()
        for path in folder.rglob("*")
        if path.is_file()
    }


def fail_before_merge(monkeypatch, root: Path, merge_index: int) -> None:
    """Fail the merge at ``merge_index`` (zero-based, across all tables in the bucket) before it writes anything."""
    original_merge = KeyedTable.merge
    call_counter = count()

    def merge_or_crash(table, *args, **kwargs):
        if f"{root}/" in table.path and next(call_counter) == merge_index:
            raise SimulatedCrash
        return original_merge(table, *args, **kwargs)

    monkeypatch.setattr(KeyedTable, "merge", merge_or_crash)


def assert_finished(spark, root: Path) -> None:
    bucket = Bucket(spark, str(root))
    jobs_df = bucket.ledger.read().select("job_id", "file_id", "status", "failed_step")
    assert sorted(map(tuple, jobs_df.collect())) == EXPECTED_OUTCOMES
    assert sorted(row.id for row in bucket.transactions.read().collect()) == [1, 2, 6]
    assert sorted(row.job_id for row in bucket.reports.history().collect()) == [1, 5]
    events = bucket.job_events().filter("job_id = 1").orderBy("seq").collect()
    assert [row.status for row in events] == [
        "RECEIVED",
        "PROCESSING",
        "PROCESSED",
        "GENERATING REPORT",
        "INGESTION COMPLETE",
    ]
    assert read_file_contents(root / "rawFiles") == {}
    assert (
        read_file_contents(root / "inputFiles")
        == read_file_contents(root / "processedFiles")
        == UPLOADS
    )
    expected_keys = {
        f"{name}/part-00000.csv"
        for name in ("7_1.csv", "7_2.csv", "7_4.csv", "drop/9_1.csv")
    }
    for zone in ("validFiles", "rejectFiles", "summaryFiles"):
        assert set(read_file_contents(root / zone)) == expected_keys


def test_second_ingest_reuses_codegen_cache(spark, tmp_path, directory):
    class_counts = []
    for root in (tmp_path / "first", tmp_path / "second"):
        upload_files(root, {"7_1.csv": UPLOADS["7_1.csv"]})
        ingest(spark, str(root), directory)
        class_counts.append(count_compiled_classes(spark))
    assert class_counts[1] - class_counts[0] < 30


def test_ingest_recovers_from_crash_at_each_of_seven_merges(
    spark, tmp_path, directory, monkeypatch
):
    def crash_and_recover(root: Path) -> None:
        upload_files(root, UPLOADS)
        with pytest.raises(SimulatedCrash):
            ingest(spark, str(root), directory)
        ingest(spark, str(root), directory)
        assert_finished(spark, root)

    roots = [tmp_path / f"stopped at {merge_index}" for merge_index in range(7)]
    for merge_index, root in enumerate(roots):
        fail_before_merge(monkeypatch, root, merge_index)
    run_concurrently(spark, *[partial(crash_and_recover, root) for root in roots])


def test_task_retries_after_bucket_writes_are_idempotent(
    spark, tmp_path, directory, monkeypatch
):
    def fail_on_first_attempt(original_method):
        def wrapper(*args):
            original_method(*args)
            if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost on purpose")

        return wrapper

    for method_name in ("write", "copy", "move"):
        monkeypatch.setattr(
            ObjectStore,
            method_name,
            fail_on_first_attempt(getattr(ObjectStore, method_name)),
        )
    upload_files(tmp_path, UPLOADS)
    spark.sparkContext.setJobGroup("lossy", "tasks fail once")
    ingest(spark, str(tmp_path), directory)
    assert_finished(spark, tmp_path)

    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("lossy")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        sum(
            info.numFailedTasks for info in map(tracker.getStageInfo, stage_ids) if info
        )
        >= 4
    )


def test_unarchived_file_is_not_registered_twice(spark, tmp_path, monkeypatch):
    upload_files(tmp_path, UPLOADS)
    with monkeypatch.context() as patch:
        patch.setattr(register, "archive", lambda *_: None)
        assert register.register_landed_files(spark, str(tmp_path)).count() == len(
            UPLOADS
        )
    assert register.register_landed_files(spark, str(tmp_path)).count() == 0
    assert read_file_contents(tmp_path / "rawFiles") == {}


def test_reupload_creates_new_job_and_replaces_rows(spark, tmp_path, directory):
    first_csv = make_csv_file(make_csv_line(id="1"), make_csv_line(amount="n/a"))
    second_csv = make_csv_file(make_csv_line(id="2"))
    for body in (first_csv, second_csv):
        upload_files(tmp_path, {"7_1.csv": body})
        ingest(spark, str(tmp_path), directory)
    bucket = Bucket(spark, str(tmp_path))
    assert sorted(
        (row.job_id, row.rejected_rows) for row in bucket.reports.read().collect()
    ) == [(1, 1), (2, 0)]
    assert [row.id for row in bucket.transactions.read().collect()] == [2]
    assert list(read_file_contents(tmp_path / "rejectFiles").values()) == [
        f"{HEADER},reject_reason\n"
    ]
    assert list(read_file_contents(tmp_path / "earlierUploads").values()) == [first_csv]


def test_persistent_object_error_fails_only_affected_job(
    spark, tmp_path, directory, mailing, monkeypatch
):
    upload_files(
        tmp_path,
        {f"7_{n}.csv": make_csv_file(make_csv_line(id=str(n))) for n in range(5)},
    )
    inject_store_failure(monkeypatch, "copy", "rawFiles/7_1.csv")
    # Fail both read paths: Spark's reader with an invalid checksum file, and the store with an injected error.
    (tmp_path / "inputFiles").mkdir()
    (tmp_path / "inputFiles" / ".7_2.csv.crc").write_bytes(b"crc\0\0\0\2\0" + b"1234")
    inject_store_failure(monkeypatch, "export", "inputFiles/7_2.csv")
    inject_store_failure(monkeypatch, "write", "rejectFiles/7_3.csv")
    inject_store_failure(monkeypatch, "write", "reportPdfs/7_4")
    jobs = (
        ingest(spark, str(tmp_path), directory, mailing=mailing)
        .orderBy("job_id")
        .collect()
    )

    assert [job.failed_step for job in jobs] == [
        None,
        "copy",
        "read",
        "write",
        "deliver",
    ]
    assert [job.status for job in jobs] == [
        "INGESTION COMPLETE",
        *["FAILED DUE TO ERROR"] * 4,
    ]
    assert sorted(
        row.id for row in Bucket(spark, str(tmp_path)).transactions.read().collect()
    ) == [0, 4]
    assert list(read_file_contents(tmp_path / "outbox")) == ["1.eml"]
    assert resume(spark, str(tmp_path), directory).count() == 0


def test_transient_errors_are_retried_and_outage_does_not_fail_jobs(
    spark, tmp_path, directory, monkeypatch
):
    upload_files(tmp_path, UPLOADS)
    for method_name in ("copy", "move", "write"):
        inject_store_failure(monkeypatch, method_name, "", times=2)
    with monkeypatch.context() as outage:
        inject_store_failure(outage, "write", "")
        with pytest.raises(Exception, match="failing on purpose"):
            ingest(spark, str(tmp_path), directory)
    resume(spark, str(tmp_path), directory)
    assert_finished(spark, tmp_path)


def test_upload_overwritten_after_listing_is_not_registered(spark, tmp_path):
    upload_files(tmp_path, {"7_1.csv": HEADER})
    bucket = Bucket(spark, str(tmp_path))
    stale_listing_df = filter_zone_files(list_objects(spark, bucket.store, "rawFiles/"))
    upload_files(tmp_path, {"7_1.csv": make_csv_file(make_csv_line())})
    assert register.register_arrivals(bucket, stale_listing_df).count() == 0
    assert list(read_file_contents(tmp_path)) == ["rawFiles/7_1.csv"]


def test_resends_handle_duplicate_and_out_of_order_versions(spark, tmp_path):
    root = str(tmp_path)

    def apply_versions(job, *versions):
        job(
            spark,
            root,
            make_df(
                spark, "resent_transactions", [row for rows in versions for row in rows]
            ),
        )
        return sorted(
            row.id for row in Bucket(spark, root).transactions.read().collect()
        )

    partly_invalid = make_file_version(
        "a", timestamp_at(9), {"id": "1"}, {"amount": None}
    )
    unchanged = make_file_version("b", timestamp_at(0), {"id": "9"})
    assert apply_versions(
        resend.apply_first_submissions, partly_invalid, unchanged
    ) == [1, 9]
    original_mtime = (tmp_path / "validFiles/b/part-00000.csv").stat().st_mtime_ns
    corrected = make_file_version("a", timestamp_at(1), {"id": "2"}, {"id": "3"})
    unloadable = make_file_version("a", timestamp_at(2), {"id": "TX-4"})
    assert apply_versions(resend.apply_resends, unloadable) == [1, 9]
    assert (
        apply_versions(resend.apply_resends, corrected)
        == apply_versions(resend.apply_resends, corrected, unloadable)
        == [2, 3, 9]
    )
    assert sorted(
        map(tuple, resend.get_file_version_summary(spark, root).collect())
    ) == [("a", 2, 1, 0, 2), ("b", 0, 1, 0, 1)]
    assert "TX-4" in read_file_contents(tmp_path / "validFiles")["a/part-00000.csv"]
    assert (
        read_file_contents(tmp_path / "rejectFiles")["a/part-00000.csv"].count("\n")
        == 1
    )
    assert (
        tmp_path / "validFiles/b/part-00000.csv"
    ).stat().st_mtime_ns == original_mtime


def test_version_selection_does_not_shuffle_rows(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    raw_df = make_df(
        spark, "raw_transactions", make_file_version("a", timestamp_at(0), *[{}] * 1000)
    )
    stages = []
    with stages_run(spark, stages):
        resend.apply_first_submissions(spark, str(tmp_path), raw_df)
    assert list(
        map(tuple, resend.get_file_version_summary(spark, str(tmp_path)).collect())
    ) == [("a", 0, 1000, 0, 1000)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2500


def test_delivery_creates_one_pdf_and_one_email_per_report(
    spark, tmp_path, directory, mailing
):
    upload_files(tmp_path, UPLOADS)
    ingest(spark, str(tmp_path), directory)
    bucket = Bucket(spark, str(tmp_path))
    assert deliver_reports(bucket, mailing).count() == 2
    emails = read_file_contents(tmp_path / "outbox")
    assert deliver_reports(bucket, mailing).count() == 2
    assert read_file_contents(tmp_path / "outbox") == emails

    pdf = (tmp_path / "reportPdfs" / "7_1.pdf").read_bytes()
    assert "Café_\\(Nord\\)".encode("cp1252") in pdf
    assert re.search(rb"Rejected due to Invalid Amount +1 +33.3%", pdf)
    offsets = re.findall(rb"(\d{10}) 00000 n", pdf[int(pdf.split()[-2]) :])
    assert [pdf[int(offset) :].split(b" 0 obj")[0] for offset in offsets] == [
        b"1",
        b"2",
        b"3",
        b"4",
        b"5",
    ]

    message = email.message_from_string(emails["1.eml"], policy=email.policy.default)
    assert (message["To"], message["Subject"]) == (
        "a@shop.example, b@shop.example",
        "Data Submission Report",
    )
    assert [
        (part.get_filename(), part.get_content()) for part in message.iter_attachments()
    ] == [("7_1.pdf", pdf)]
    assert (
        find_ledger_mismatches(
            bucket.ledger.read(), list_objects(spark, bucket.store)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "name",
    ["7_1.pdf", 'a "b"; c\\d 100%.pdf', "北é" * 50, "x" * 1200, "a\r\nBcc: b.pdf"],
)
def test_email_supports_arbitrary_attachment_filenames(name):
    payload = bytes(range(256)) * 3
    raw_message = build_report_email(
        "Quality <q@tillgate.example>", "a@shop.example,\nb@shop.example", name, payload
    )
    message = email.message_from_string(
        raw_message.decode(), policy=email.policy.default
    )
    assert message.keys() == ["From", "Subject", "To", "MIME-Version", "Content-Type"]
    assert (message["From"], message["To"]) == (
        "Quality <q@tillgate.example>",
        "a@shop.example, b@shop.example",
    )
    assert message.get_body().get_content().splitlines() == [MAIL_TEXT]
    attachments = [
        (part.get_filename(), part.get_content()) for part in message.iter_attachments()
    ]
    assert attachments == [(" ".join(name.splitlines()), payload)]
    assert not any(part.defects for part in message.walk())
    assert max(map(len, raw_message.split(b"\r\n"))) <= 998


def test_backfill_rebuilds_only_missing_outputs(spark, tmp_path, directory, mailing):
    upload_files(tmp_path, UPLOADS)
    ingest(spark, str(tmp_path), directory, mailing=mailing)
    keys = [
        "rejectFiles/7_1.csv/part-00000.csv",
        "summaryFiles/7_4.csv/part-00000.csv",
        "reportPdfs/7_1.pdf",
    ]
    deleted_files = {tmp_path / key: (tmp_path / key).read_bytes() for key in keys}
    for path in deleted_files:
        path.unlink()
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*") if path.is_file()
    }

    bucket = Bucket(spark, str(tmp_path))
    for expected in (["rebuilt"] * 3, []):
        outcomes_df = rebuild_outputs(
            bucket, list_objects(spark, bucket.store), directory
        )
        assert [row.outcome for row in outcomes_df.collect()] == expected
    assert {path: path.read_bytes() for path in deleted_files} == deleted_files
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


def make_ledger_df(spark, *statuses: str):
    job = {"time_updated": date(2024, 1, 1), "file_id": "7_1.csv"}
    return make_df(
        spark,
        "job_info",
        [job | {"job_id": n, "status": status} for n, status in enumerate(statuses)],
    )


def test_quarantine_preserves_raw_values_that_fail_to_cast(spark, tmp_path):
    rows = make_file_version(
        "a",
        timestamp_at(0),
        {"id": "1"},
        {"id": "1.0"},
        {"id": "3", "date": "2024-02-30 09:15:00"},
    )
    loaded_df, quarantined_df = load_rows(
        validate(make_df(spark, "raw_transactions", rows)), str(tmp_path)
    )
    assert [row.id for row in loaded_df.collect()] == [1]
    assert sorted(row[row.load_error] for row in quarantined_df.collect()) == [
        "1.0",
        "2024-02-30 09:15:00",
    ]


def test_upsert_is_idempotent(spark, tmp_path):
    initial_df = make_df(
        spark,
        "raw_transactions",
        make_file_version(
            "a", timestamp_at(0), {"id": "1"}, {"id": "2"}, {"id": None}, {"id": "x"}
        ),
    )
    resent_df = make_df(
        spark, "resent_transactions", [make_raw_row("a", id="01", amount="$9")]
    )
    history_df = make_df(
        spark,
        "stored_transactions",
        [make_stored_row(id=1), make_stored_row(id=1), make_stored_row(id=None)],
    )
    first_run_df = upsert(
        history_df, initial_df, resent_df, str(tmp_path / "once")
    ).drop("action")
    second_run_df = upsert(
        first_run_df, initial_df, resent_df, str(tmp_path / "twice")
    ).drop("action")
    assert {(row.id, row.amount) for row in first_run_df.collect()} == {
        (1, 9.0),
        (2, 5.0),
        (None, 5.0),
    }
    assert_same_rows(
        collect_spark_rows(second_run_df), collect_spark_rows(first_run_df)
    )
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "once" / "set_aside")
    ).collect()
    assert sorted(row.obstacle for row in quarantined_rows) == [
        "No id",
        "Unloadable id",
    ]


def test_upsert_shuffles_and_writes_submitted_rows_once(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Use random text (1 MB in total) so compression does not reduce the byte counts.
    overrides = [
        {"id": str(n), "errors": Random(n).randbytes(1000).hex()} for n in range(500)
    ]
    initial_df = make_df(
        spark, "raw_transactions", make_file_version("a", timestamp_at(0), *overrides)
    )
    stages = []
    history_df = make_df(
        spark, "stored_transactions", [make_stored_row(id=1), make_stored_row(id=-1)]
    )
    with stages_run(spark, stages):
        merged_df = upsert(history_df, initial_df, initial_df.limit(0), str(tmp_path))
    assert dict(merged_df.groupBy("action").count().collect()) == {
        "inserted": 499,
        "updated": 1,
        "kept": 1,
    }
    assert (
        sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)
        < 2_500_000
    )


def test_skewed_ids_are_deduplicated_before_shuffle(spark):
    raw_df = make_df(
        spark,
        "raw_transactions",
        make_file_version(
            "a", timestamp_at(0), *[{"id": "1"}] * 1000, *[{"id": "2"}] * 2
        ),
    )
    submissions_df = raw_df.coalesce(2).selectExpr("*", "false AS resent")
    stages = []
    with stages_run(spark, stages):
        latest_rows = get_latest_submissions(
            submissions_df, count_submissions_per_id(submissions_df), crowd_rows=10
        ).collect()
    assert sorted((row.id, row.line_no) for row in latest_rows) == [
        ("1", 1000),
        ("2", 1002),
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 50
