"""Tests for validation rules, advisory checks and type conversions. All malformed values are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.builders import make_df, make_raw_row
from tests.comparison import collect_spark_rows
from tillgate.functions import names
from tillgate.functions.cleaning import clean_amount, repair_amount, repair_date
from tillgate.functions.conversion import as_bigint, as_calendar_time
from tillgate.functions.rules import CARD_RULE, CLIENT_RULE, Rule
from tillgate.operators.quality import build_rule_funnel
from tillgate.operators.summary import (
    compute_quality_counts,
    build_summary_lines,
    with_empty_files,
)
from tillgate.operators.validation import validate

FIRST_FAILURES = [
    ({}, None),
    ({"amount": "$0.00"}, None),
    ({"amount": "NaN"}, None),
    ({"amount": None}, "Amount"),
    ({"amount": "$1,234.50"}, "Amount"),
    ({"amount": "$-5.00"}, "Amount"),
    ({"amount": "$-5.00", "errors": "Insufficient Balance"}, None),
    ({"amount": "$-5.00", "errors": "Bad PIN,Insufficient Balance"}, "Amount"),
    ({"amount": None, "errors": "Insufficient Balance"}, "Amount"),
    ({"amount": None, "client_id": None, "date": None, "card_id": None}, "Amount"),
    ({"client_id": None, "date": None, "card_id": None}, "client_id"),
    ({"date": None, "card_id": None}, "Date"),
    ({"card_id": None}, "card_id"),
    ({"client_id": " ", "card_id": " ", "id": "TX-1"}, None),
    ({"date": "2024-01-01T10:00:00"}, "Date"),
    ({"date": "2024-01-01 10:00:00\n"}, "Date"),
    ({"date": "2024-13-45 00:00:00"}, None),
    ({"use_chip": None, "zip": None, "merchant_state": None}, None),
]


def apply_column_function(spark, column_fn, inputs):
    inputs = list(inputs)
    result_df = spark.createDataFrame(
        [(text,) for text in inputs], "text string"
    ).select(column_fn("text").alias("value"))
    return dict(
        zip(
            inputs, [row["value"] for row in collect_spark_rows(result_df)], strict=True
        )
    )


def submissions(spark, *row_overrides):
    return make_df(
        spark,
        "raw_transactions",
        [
            make_raw_row(line_no=n, **overrides)
            for n, overrides in enumerate(row_overrides)
        ],
    )


def summary(counts_df):
    return [
        tuple(line)[1:4]
        for line in build_summary_lines(counts_df).orderBy("position").collect()
    ]


def test_first_failing_rule_sets_reject_reason(spark):
    validated_df = validate(
        submissions(spark, *[overrides for overrides, _ in FIRST_FAILURES])
    ).orderBy("line_no")
    expected = [
        f"Rejected due to Invalid {rule}" if rule else "-" for _, rule in FIRST_FAILURES
    ]
    assert [row.reject_reason for row in validated_df.collect()] == expected


def test_clean_amount_strips_dollar_signs(spark):
    cases = {
        "$$5": 5.0,
        " -$1.5\t": -1.5,
        "$1e3": 1000.0,
        "Infinity": math.inf,
        "$+-5": None,
        "12,30": None,
        "$": None,
    }
    assert apply_column_function(spark, clean_amount, cases) == cases


def test_as_bigint_parses_only_plain_integers(spark):
    cases = {
        " 007 ": 7,
        "+7": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "12.0": None,
        "\t7": None,
        "７": None,
    }
    assert apply_column_function(spark, as_bigint, cases) == cases


def test_as_calendar_time_parses_only_valid_timestamps(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01 00:00:00": datetime.min,
    }
    invalid = dict.fromkeys(
        [
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "0000-01-01 00:00:00",
        ]
    )
    assert (
        apply_column_function(spark, as_calendar_time, valid | invalid)
        == valid | invalid
    )


def test_repairs_change_only_unambiguous_values(spark):
    amounts = {
        "$1,234.50": "$1234.50",
        " -12,345,678 ": " -12345678 ",
        "12,30": "12,30",
        "1234,567": "1234,567",
    }
    dates = {
        " 2024-01-01T10:00:00.99 ": "2024-01-01 10:00:00",
        "2024-01-01T10:00:00Z": "2024-01-01T10:00:00Z",
    }
    assert apply_column_function(spark, repair_amount, amounts) == amounts
    assert apply_column_function(spark, repair_date, dates) == dates


def test_file_name_determines_merchant_report_name_and_status(spark):
    merchant_ids = {
        "20519_1.csv": "20519",
        "a_b_2.csv": "a_b",
        "plain.csv": "plain.csv",
        "_1.csv": "",
    }
    report_names = {
        "7_1.csv": "7_1.pdf",
        "7_1.CSV": "7_1.CSV.pdf",
        "7.csv.csv": "7.csv.pdf",
    }
    arrival_statuses = {
        "\U0001f600" * 100: "RECEIVED",
        "x" * 101: "MERCHANT_ID INVALID",
    }
    assert apply_column_function(spark, names.merchant_of, merchant_ids) == merchant_ids
    assert (
        apply_column_function(spark, names.report_name_of, report_names) == report_names
    )
    assert (
        apply_column_function(spark, names.arrival_status, arrival_statuses)
        == arrival_statuses
    )


def test_check_counts_exclude_rejected_rows_and_null_conditions(spark):
    raw_df = submissions(
        spark,
        {
            "use_chip": None,
            "zip": "1234.0",
            "merchant_state": None,
            "merchant_city": "ONLINE",
        },
        {"zip": "12345-6789", "merchant_state": None, "merchant_city": "online"},
        {"merchant_state": None, "merchant_city": None},
        {"card_id": None, "use_chip": None},
    )
    assert summary(compute_quality_counts(validate(raw_df))) == [
        ("Records", 3, 1),
        ("Rejected due to Invalid card_id", 1, None),
        ("Chip", 2, 1),
        ("ZipCode", 1, 2),
        ("Merchant State", 1, 1),
    ]


def test_empty_file_has_null_record_counts_and_zero_check_counts(spark):
    files_df = spark.range(1).select(lit("7_1.csv").alias("file_id"))
    counts_df = with_empty_files(
        compute_quality_counts(validate(submissions(spark))), files_df
    )
    assert summary(counts_df) == [
        ("Records", None, None),
        ("Chip", 0, 0),
        ("ZipCode", 0, 0),
        ("Merchant State", 0, 0),
    ]


def test_callers_can_add_drop_and_reorder_rules(spark):
    rules = [CARD_RULE, Rule("Size", "amount > 100"), CLIENT_RULE]
    raw_df = submissions(
        spark,
        {"card_id": None, "client_id": None},
        {"amount": "$101"},
        {"amount": None},
    )
    reasons = [
        row.reject_reason
        for row in validate(raw_df, rules).orderBy("line_no").collect()
    ]
    assert reasons == [
        "Rejected due to Invalid card_id",
        "Rejected due to Invalid Size",
        "-",
    ]
    funnel = [
        tuple(step)[1:]
        for step in build_rule_funnel(raw_df, rules).orderBy("rule_no").collect()
    ]
    assert funnel == [
        (1, "card_id", 1, 1, 2),
        (2, "Size", 1, 1, 1),
        (3, "client_id", 1, 0, 1),
    ]
    with pytest.raises(ValueError, match="at least one rule"):
        build_rule_funnel(raw_df, [])
