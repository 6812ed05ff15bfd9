"""The streams give the same result however their input is ordered, cut into batches or interrupted."""

import os
from functools import partial
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_csv_file,
    make_csv_line,
    make_df,
    make_merchant,
    make_stored_row,
    make_raw_row,
    upload_files,
)
from tests.comparison import assert_same_rows, collect_spark_rows, fetch_sql_rows
from tests.measuring import records_read
from tillgate.jobs import register
from tillgate.jobs.bucket import Bucket
from tillgate.plans.workspace import new_scratch_dir
from tillgate.queries import streams
from tillgate.sources.keyed_table import KeyedTable
from tillgate.sources.tables import read_table, stream_table
from tillgate.streaming.job_events import track_job_status, track_processing_outcomes
from tillgate.streaming.landing import ingested_rows, watch_and_ingest, watch_and_report
from tillgate.streaming.loads import keep_newest_versions, load_each_id_once
from tillgate.streaming.quality import track_merchant_quality, track_reject_rates
from tillgate.streaming.sessions import track_card_sessions

STREAMS = {
    track_merchant_quality: ("raw_transactions", streams.STREAM_MERCHANT_QUALITY_SQL),
    track_reject_rates: ("raw_transactions", streams.STREAM_REJECT_RATE_WINDOWS_SQL),
    load_each_id_once: ("raw_transactions", streams.STREAM_DEDUPLICATE_LOAD_SQL),
    keep_newest_versions: ("resent_transactions", streams.STREAM_RESENT_FILES_SQL),
    track_card_sessions: ("stored_transactions", streams.STREAM_CARD_SESSIONS_SQL),
    track_job_status: ("job_events", streams.STREAM_JOB_STATUS_SQL),
    track_processing_outcomes: ("job_events", streams.STREAM_PROCESSING_TIMEOUTS_SQL),
}


def fail_after_merge(monkeypatch, n: int) -> None:
    """Fail right after the ``n``-th write to any table, counted from 0, before the batch is checkpointed."""
    merge, calls = KeyedTable.merge, count()

    def merge_and_stop(*args, **options):
        written = merge(*args, **options)
        if next(calls) == n:
            raise RuntimeError("stopped on purpose")
        return written

    monkeypatch.setattr(KeyedTable, "merge", merge_and_stop)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_batches_and_a_replay_do_not_change_the_result(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    table, statement = STREAMS[job]
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    order = Random(4).sample(range(len(rows)), len(rows))
    (tmp_path / f"{table}.parquet").mkdir()
    for n in range(4):
        pq.write_table(
            rows.take(order[n::4]), tmp_path / f"{table}.parquet" / f"{n}.parquet"
        )

    def run():
        ledger = (
            [read_table(spark, awkward_dir, "job_info")]
            if job is track_job_status
            else []
        )
        return job(
            stream_table(spark, str(tmp_path), table, files_per_batch=1),
            *ledger,
            str(tmp_path / "out"),
        ).drain()

    fail_after_merge(monkeypatch, 2)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run()
    expected = fetch_sql_rows(awkward_dir, statement)
    assert_same_rows(collect_spark_rows(run().select(*expected[0])), expected)


def make_unique_rows(table: str, numbers: range) -> list[dict]:
    """Rows that share no file, id, card or job."""
    if table == "job_events":
        return [
            {
                "job_id": n,
                "seq": 0,
                "status": "PROCESSING",
                "changed_at": timestamp_at(n),
            }
            for n in numbers
        ]
    if table == "stored_transactions":
        return [make_stored_row(id=n, card_id=str(n)) for n in numbers]
    return [make_raw_row(f"{n}_1.csv", id=str(n)) for n in numbers]


@pytest.mark.parametrize("job", list(STREAMS)[2:], ids=lambda job: job.__name__)
def test_a_small_batch_reads_no_more_after_the_table_has_grown(
    spark, empty_dir, tmp_path, job
):
    table, read = STREAMS[job][0], []
    (tmp_path / f"{table}.parquet").mkdir()
    ledger = (
        [read_table(spark, empty_dir, "job_info")] if job is track_job_status else []
    )
    for n, numbers in enumerate(
        [range(1, 40_000, 2000), range(0, 40_000, 10), range(2, 40_000, 2000)]
    ):
        pq.write_table(
            make_arrow_table(table, make_unique_rows(table, numbers)),
            tmp_path / f"{table}.parquet" / f"{n}.parquet",
        )
        with records_read(spark, read):
            job(
                stream_table(spark, str(tmp_path), table),
                *ledger,
                str(tmp_path / "out"),
            ).drain()
    assert 20 <= read[2] <= read[0] + 10 < 200


def test_a_job_with_a_flood_of_events_is_not_matched_pair_by_pair(spark, tmp_path):
    """All pairs of starts and outcomes in these few minutes would be a hundred million."""
    events = [
        {
            "job_id": 1,
            "seq": n,
            "status": "PROCESSING",
            "changed_at": timestamp_at(n / 100),
        }
        for n in range(20_000)
    ]
    events[1::2] = [event | {"status": "PROCESSED"} for event in events[1::2]]
    pq.write_table(
        make_arrow_table("job_events", events), tmp_path / "job_events.parquet"
    )
    outcomes = streams.stream_processing_timeouts(spark, str(tmp_path))
    assert (
        outcomes.filter("ended_at = started_at + INTERVAL '0.01' SECOND").count()
        == 10_000
    )


def test_a_stream_refuses_to_go_on_with_a_table_whose_checkpoint_is_gone(
    spark, awkward_dir, tmp_path
):
    KeyedTable(spark, str(tmp_path / "table"), "id bigint", ["id"]).merge(
        spark.range(1)
    )
    with pytest.raises(RuntimeError, match="checkpoint .* is gone"):
        load_each_id_once(
            stream_table(spark, awkward_dir, "raw_transactions"), str(tmp_path)
        )


def upload_in_order(root: Path, *names: str) -> None:
    for n, name in enumerate(names):
        upload_files(root, {name: make_csv_file(make_csv_line(id=str(n)))})
        os.utime(root / "rawFiles" / name, (1_700_000_000 + n,) * 2)


@pytest.mark.parametrize("write", [0, 3])
def test_the_watcher_takes_the_newest_files_first_and_each_once(
    spark, tmp_path, monkeypatch, write
):
    upload_in_order(tmp_path, "7_3.csv", "7_1.csv", "7_2.csv")
    fail_after_merge(monkeypatch, write)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        watch_and_ingest(spark, str(tmp_path), files_per_poll=2).drain()
    files = watch_and_ingest(spark, str(tmp_path), files_per_poll=2).drain()

    assert sorted((row.file_id, row.ingested_rows) for row in files.collect()) == [
        (f"7_{n}.csv", 1) for n in (1, 2, 3)
    ]
    written = ingested_rows(Bucket(spark, str(tmp_path))).history().collect()
    assert sorted((row.batch_no, row.file_id) for row in written) == [
        (0, "7_1.csv"),
        (0, "7_2.csv"),
        (1, "7_3.csv"),
    ]
    assert os.listdir(tmp_path / "rawFiles") == []
    assert len(os.listdir(tmp_path / "processedFiles")) == 3


def test_the_continuous_flow_survives_a_stop_and_takes_a_file_sent_again(
    spark, tmp_path, monkeypatch
):
    def run():
        directory = make_df(spark, "merchant_info", [make_merchant("7")])
        return watch_and_report(
            spark, str(tmp_path), directory, files_per_poll=2
        ).drain()

    upload_in_order(tmp_path, "7_1.csv", "7_2.csv", "7_3.csv")
    fail_after_merge(monkeypatch, 5)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run()
    upload_files(tmp_path, {"7_3.csv": make_csv_file(make_csv_line(id="9"))})
    jobs = run()

    bucket = Bucket(spark, str(tmp_path))
    assert [row.status for row in jobs.collect()] == ["INGESTION COMPLETE"] * 4
    assert sorted(row.id for row in bucket.transactions.read().collect()) == [0, 1, 9]
    assert (bucket.reports.history().count(), bucket.ledger.history().count()) == (
        4,
        4 * 5,
    )


def rerun_after_crash_and_overwrite(root: Path, monkeypatch, run, stop_in: str):
    """Stop a watcher just before it writes to a table, send its file again, and return the next run's result."""
    upload_in_order(root, "7_1.csv")
    merge = KeyedTable.merge
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable,
            "merge",
            lambda t, *a, **k: 1 / 0 if t.path.endswith(stop_in) else merge(t, *a, **k),
        )
        with pytest.raises(StreamingQueryException, match="division by zero"):
            run().drain()
    upload_files(
        root, {"7_1.csv": make_csv_file(make_csv_line(id="8"), make_csv_line(id="9"))}
    )
    return run().drain().collect()


@pytest.mark.parametrize("stop_in", ["ingested_rows", "ingested_files"])
def test_an_upload_overwritten_during_a_stop_is_ingested_once(
    spark, tmp_path, monkeypatch, stop_in
):
    files = rerun_after_crash_and_overwrite(
        tmp_path, monkeypatch, lambda: watch_and_ingest(spark, str(tmp_path)), stop_in
    )
    assert [(row.file_id, row.ingested_rows) for row in files] == [("7_1.csv", 2)]
    assert sorted(
        row.id for row in ingested_rows(Bucket(spark, str(tmp_path))).read().collect()
    ) == ["8", "9"]


def test_an_upload_overwritten_during_a_stop_gets_one_job_and_one_report(
    spark, tmp_path, monkeypatch
):
    bucket = Bucket(spark, str(tmp_path))
    directory = make_df(spark, "merchant_info", [make_merchant("7")])
    workspace = Path(new_scratch_dir(spark).removeprefix("file:")).parent
    staged = set(workspace.glob("stage-*"))
    watch = partial(watch_and_report, spark, bucket.root, directory)
    jobs = rerun_after_crash_and_overwrite(tmp_path, monkeypatch, watch, "ledger")
    assert [(job.status, job.loaded_rows) for job in jobs] == [
        ("INGESTION COMPLETE", 2)
    ]
    assert (bucket.ledger.read().count(), bucket.reports.history().count()) == (1, 1)
    assert set(workspace.glob("stage-*")) == staged


def test_uploads_are_registered_poll_by_poll_and_finished_in_one_pass(spark, tmp_path):
    upload_in_order(tmp_path, *[f"7_{n}.csv" for n in range(5)])
    jobs = watch_and_report(
        spark, str(tmp_path), make_df(spark, "merchant_info", [make_merchant("7")]), 2
    ).drain()

    bucket = Bucket(spark, str(tmp_path))
    assert [(job.status, job.loaded_rows) for job in jobs.collect()] == [
        ("INGESTION COMPLETE", 1)
    ] * 5
    received = (
        bucket.ledger.history()
        .filter("status = 'RECEIVED'")
        .select("batch_no", "job_id", "file_id")
    )
    polls = [
        (0, 1, "7_3.csv"),
        (0, 2, "7_4.csv"),
        (1, 3, "7_1.csv"),
        (1, 4, "7_2.csv"),
        (2, 5, "7_0.csv"),
    ]
    assert sorted(map(tuple, received.collect())) == polls
    assert [report.batch_no for report in bucket.reports.history().collect()] == [0] * 5


def test_more_polls_do_not_read_the_ledger_more_often(spark, tmp_path):
    directory = make_df(spark, "merchant_info", [make_merchant("7")])
    read = []
    for files_per_poll in (3, 1):
        root = tmp_path / str(files_per_poll)
        upload_in_order(root, "7_1.csv", "7_2.csv", "7_3.csv")
        Bucket(spark, str(root)).record(
            spark.range(5000).selectExpr("id AS job_id", "'PENDING' AS status")
        )
        with records_read(spark, read):
            jobs = watch_and_report(spark, str(root), directory, files_per_poll).drain()
        assert sorted(job.job_id for job in jobs.collect()) == [5000, 5001, 5002]
    assert read[1] - read[0] < 5000


def test_the_watcher_only_archives_an_upload_that_has_a_job(
    spark, tmp_path, monkeypatch
):
    upload_files(tmp_path, {"7_1.csv": make_csv_file(make_csv_line())})
    with monkeypatch.context() as patch:
        patch.setattr(register, "archive", lambda *_: None)
        register.register_landed_files(spark, str(tmp_path))
    upload_in_order(tmp_path, "7_2.csv")
    jobs = watch_and_report(
        spark, str(tmp_path), make_df(spark, "merchant_info", [make_merchant("7")]), 1
    ).drain()
    assert sorted((job.job_id, job.file_id) for job in jobs.collect()) == [
        (1, "7_1.csv"),
        (2, "7_2.csv"),
    ]
    assert os.listdir(tmp_path / "rawFiles") == []
