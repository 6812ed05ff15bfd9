"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from tests.comparison import assert_same_rows, collect_spark_rows, fetch_sql_rows
from tillgate.operators import sketches
from tillgate.operators.quality import stratified_sample
from tillgate.queries import estimates
from tillgate.queries import sql_parts as sql
from tillgate.queries.quality import audit_sample


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by(rows: list[dict], *keys: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[key] for key in keys): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_approx_distinct_cards_and_clients_are_within_tolerance(spark, data_dir):
    query = """
        SELECT merchant_id, month, count(*) AS n, count(DISTINCT card_id) AS cards, count(DISTINCT client_id) AS clients
        FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM stored_transactions)
        WHERE merchant_id IS NOT NULL GROUP BY merchant_id, ROLLUP (month)
    """
    expected = index_by(fetch_sql_rows(data_dir, query), "merchant_id", "month")
    actual = index_by(
        collect_spark_rows(estimates.approx_distinct_cards(spark, data_dir)),
        "merchant_id",
        "month",
    )
    assert actual.keys() == expected.keys()
    for key, expected_row in expected.items():
        assert actual[key]["row_count"] == expected_row["n"]
        for column in ("cards", "clients"):
            assert (
                1
                <= actual[key][column]
                == pytest.approx(expected_row[column], rel=0.05, abs=2)
            )


def test_merges_sketches_from_overlapping_batches(spark):
    def build_batch_sketches(start: int, end: int):
        id_exprs = ["string(id) AS card_id", "'' AS client_id", "'7' AS merchant_id"]
        return sketches.build_monthly_card_sketches(
            spark.range(start, end).selectExpr(*id_exprs, "DATE '2024-01-05' AS date")
        )

    for row in sketches.estimate_distinct_cards(
        build_batch_sketches(0, 60_000).union(build_batch_sketches(40_000, 100_000))
    ).collect():
        assert (row.row_count, row.cards, row.clients) == (
            120_000,
            pytest.approx(100_000, rel=0.05),
            1,
        )


def test_approx_quantile_rank_error_is_within_tolerance(spark, data_dir):
    query = f"""
        SELECT ['category', 'all'][grouping(mcc) + 1] AS scope, mcc, list(amount ORDER BY amount) AS amounts
        FROM {sql.ACCEPTED} WHERE isfinite(amount) GROUP BY ROLLUP (mcc)
    """
    expected = index_by(fetch_sql_rows(data_dir, query), "scope", "mcc")
    actual = index_by(
        collect_spark_rows(estimates.approx_amount_quantiles(spark, data_dir)),
        "scope",
        "mcc",
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        amounts = expected[key]["amounts"]
        assert (row["row_count"], row["min_amount"], row["max_amount"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for column, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert bisect_left(amounts, row[column]) / len(amounts) <= quantile + 0.005
            assert bisect_right(amounts, row[column]) / len(amounts) >= quantile - 0.005


def test_finds_all_frequent_invalid_values(spark, data_dir):
    query = f"""
        SELECT column_name, value, count(*) AS n, CAST(sum(count(*)) OVER (PARTITION BY column_name) AS BIGINT) AS total
        FROM (
            SELECT unnest(['amount', 'date', 'zip']) AS column_name, unnest([r.amount, r.date, r.zip]) AS value,
                unnest([t.amount IS NULL, fails_date, fails_zip]) AS invalid
            FROM raw_transactions r JOIN {sql.TAGGED} t USING (file_id, line_no)
        )
        WHERE invalid AND value IS NOT NULL GROUP BY 1, 2
    """
    expected = index_by(fetch_sql_rows(data_dir, query), "column_name", "value")
    actual = index_by(
        collect_spark_rows(estimates.frequent_invalid_values(spark, data_dir)),
        "column_name",
        "value",
    )
    assert {
        key for key, row in expected.items() if row["n"] >= 0.01 * row["total"]
    } <= actual.keys()
    for key, row in actual.items():
        assert (
            row["invalid_rows"] == expected[key]["total"] <= expected[key]["n"] / 0.005
        )
        assert row["estimated_rows"] == pytest.approx(
            expected[key]["n"], abs=0.005 * row["invalid_rows"]
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    date_expr = "CASE WHEN id % 100 = 0 THEN 'unknown' WHEN id % 201 = 1 THEN 'rare' ELSE string(id) END AS date"
    df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        date_expr, "'$1' AS amount", "'12345' AS zip"
    )
    [actual] = sketches.find_frequent_invalid_values(df).collect()
    assert tuple(actual) == ("date", "unknown", pytest.approx(2000, abs=500), 200_000)


def test_screening_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    query = f"""
        SELECT typed_id AS id, count(*) AS n, EXISTS (FROM stored_transactions s WHERE s.id = typed_id) AS stored
        FROM {sql.TAGGED} WHERE typed_id IS NOT NULL GROUP BY typed_id
    """
    expected = index_by(fetch_sql_rows(data_dir, query), "id")
    actual = index_by(
        collect_spark_rows(estimates.screen_already_loaded(spark, data_dir)), "id"
    )
    assert {key: row["occurrences"] for key, row in actual.items()} == {
        key: row["n"] for key, row in expected.items()
    }
    confusion_matrix = Counter(
        (expected[key]["stored"], row["maybe_stored"]) for key, row in actual.items()
    )
    assert confusion_matrix.keys() <= {(True, True), (False, True), (False, False)}
    assert confusion_matrix[False, True] <= max(
        5, 0.01 * confusion_matrix[False, False]
    )


def test_samples_up_to_five_rows_per_stratum(spark, data_dir):
    query = f"SELECT file_id, line_no, {sql.FILE_MERCHANT} AS merchant, reject_reason FROM {sql.TAGGED}"
    rows = fetch_sql_rows(data_dir, query)
    stratum_by_key = {
        (row["file_id"], row["line_no"]): (row["merchant"], row["reject_reason"])
        for row in rows
    }
    stratum_sizes = Counter(stratum_by_key.values())
    sample = collect_spark_rows(audit_sample(spark, data_dir))
    expected = {
        (*stratum, n + 1)
        for stratum, size in stratum_sizes.items()
        for n in range(min(size, 5))
    }
    assert (
        index_by(sample, "merchant_id", "reject_reason", "draw_no").keys() == expected
    )
    for key, sampled_row in index_by(sample, "file_id", "line_no").items():
        size = stratum_sizes[stratum_by_key[key]]
        assert (
            sampled_row["merchant_id"],
            sampled_row["reject_reason"],
        ) == stratum_by_key[key]
        assert (sampled_row["stratum_rows"], sampled_row["weight"]) == (
            size,
            size / min(size, 5),
        )


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    df = spark.range(20_000).selectExpr(
        "string(id div 20) AS file_id", "id % 20 AS line_no", "'-' AS reject_reason"
    )
    sample = collect_spark_rows(stratified_sample(df, seed=1))
    assert (
        list(Counter(row["line_no"] for row in sample).values())
        == [pytest.approx(250, abs=55)] * 20
    )
    assert_same_rows(
        collect_spark_rows(stratified_sample(df.orderBy(desc("line_no")), seed=1)),
        sample,
    )
    assert (
        stratified_sample(df, seed=2).exceptAll(stratified_sample(df, seed=1)).count()
        > 4000
    )
