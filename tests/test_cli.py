"""CLI tests against a bucket containing one synthetic file."""

import logging

import pytest

from tests.builders import (
    make_contact,
    make_csv_file,
    make_csv_line,
    make_merchant,
    upload_files,
    write_tables,
)
from tests.measuring import list_working_dirs
from tillgate.cli import main


@pytest.fixture(autouse=True)
def restored_log_level(caplog):
    caplog.set_level(logging.INFO, "tillgate")


def test_audit_flags_missing_report_until_delivered(spark, tmp_path, capsys):
    root = tmp_path / "bucket"
    upload_files(root, {"7_1.csv": make_csv_file(make_csv_line())})
    write_tables(tmp_path, {"merchant_info": [make_merchant("7")]})
    main(
        [
            "ingest",
            str(root),
            "--merchants",
            str(tmp_path / "merchant_info.parquet"),
            "--run-date",
            "2024-04-16",
        ]
    )
    assert capsys.readouterr().out.strip() == "1 INGESTION COMPLETE"
    main(["audit", str(root)])
    assert "no report" in capsys.readouterr().out
    main(
        [
            "deliver",
            str(root),
            "--contacts",
            str(tmp_path / "merchant_contacts.parquet"),
        ]
    )
    main(["audit", str(root)])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "1",
        "0",
        "0",
        "0",
    ]


def test_single_ingest_with_contacts_passes_audit(spark, tmp_path, capsys):
    root = tmp_path / "bucket"
    upload_files(root, {"7_1.csv": make_csv_file(make_csv_line())})
    write_tables(
        tmp_path,
        {
            "merchant_info": [make_merchant("7")],
            "merchant_contacts": [make_contact("7", "a@shop.example")],
        },
    )
    table_args = [
        "--merchants",
        f"{tmp_path}/merchant_info.parquet",
        "--contacts",
        f"{tmp_path}/merchant_contacts.parquet",
    ]
    dirs_before = list_working_dirs(spark)
    main(["ingest", str(root), *table_args, "--backlog"])
    main(["audit", str(root)])
    assert list_working_dirs(spark) == dirs_before
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "1",
        "0",
        "0",
        "0",
    ]
    assert (root / "outbox" / "1.eml").exists()
