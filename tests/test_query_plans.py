"""Tests for the physical plan properties that keep the main operators efficient on large tables."""

import logging
import re

import pytest
from pyspark.sql.functions import lit

from tests.comparison import collect_spark_rows
from tests.measuring import plans_run
from tillgate.operators import cards, duplicates
from tillgate.operators.ledger import get_latest_jobs
from tillgate.operators.quality import stratified_sample
from tillgate.operators.summary import compute_quality_counts, build_summary_lines
from tillgate.queries.catalog import QUERIES
from tillgate.queries.inputs import read_tagged_rows
from tillgate.schemas import FIELDS
from tillgate.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_summary_uses_one_scan_one_shuffle_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        build_summary_lines(compute_quality_counts(read_tagged_rows(spark, sample_dir)))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["validate_transactions", "process_received_files"])
def test_jobs_scan_raw_transactions_once_with_logging_enabled(
    spark, sample_dir, configure, caplog, name
):
    configure(
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    caplog.set_level(logging.INFO, "tillgate")
    plans = []
    with plans_run(spark, plans):
        collect_spark_rows(QUERIES[name](spark, sample_dir))
    assert sum(plan.count("raw_transactions.parquet") for plan in plans) == 1
    assert "accepted" in caplog.text


def test_accepted_row_count_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(
        compute_quality_counts(read_tagged_rows(spark, sample_dir)).select(
            "file_id", "accepted_rows"
        )
    )
    scanned_columns = re.findall(r"(\w+):string", plan.split("ReadSchema")[1])
    assert scanned_columns == [
        "file_id",
        "date",
        "client_id",
        "card_id",
        "amount",
        "errors",
    ]


def test_amount_is_parsed_once_when_filtering_on_reject_reason(
    spark, sample_dir, plan_of
):
    assert (
        plan_of(
            read_tagged_rows(spark, sample_dir).filter("reject_reason = '-'")
        ).count("try_cast")
        == 1
    )


def test_get_latest_jobs_pushes_down_filter_and_avoids_full_sort(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        get_latest_jobs(read_table(spark, sample_dir, "job_info"), ["RECEIVED"], 5)
    )
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(status,RECEIVED)" in plan


def test_stratified_sample_applies_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(stratified_sample(read_tagged_rows(spark, sample_dir))),
    )


@pytest.mark.parametrize(
    "operator",
    [
        cards.velocity_alerts,
        cards.repeated_charges,
        cards.state_hops,
        cards.retry_outcomes,
    ],
)
def test_windows_are_not_partitioned_by_card_alone(
    spark, sample_dir, plan_of, operator
):
    plan = plan_of(operator(read_table(spark, sample_dir, "stored_transactions")))
    windows = re.findall(r"windowspecdefinition\([^)]*", plan)
    assert windows
    assert all("slot#" in window or "slice#" in window for window in windows)


def test_shared_boilerplate_generates_no_candidate_pairs(spark):
    """An all-pairs comparison of these files would produce about 200 million pairs."""
    id_expr = "CASE WHEN id % 3 = 0 THEN string(greatest(id, 3)) ELSE 'boilerplate ' || id % 3 END"
    df = spark.range(60_000).selectExpr(
        "string(id div 3) AS file_id", f"{id_expr} AS id"
    )
    df = df.withColumns(dict.fromkeys(FIELDS[1:], lit("")))
    assert collect_spark_rows(duplicates.find_similar_files(df)) == [
        {"file_a": "0", "file_b": "1", "similarity": 1.0}
    ]
