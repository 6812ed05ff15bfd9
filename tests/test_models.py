"""Tests for the models on held-out data and injected data quality errors."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tests.builders import BASE_TIMESTAMP, make_df, make_stored_row, make_raw_row
from tests.comparison import assert_same_rows, collect_spark_rows, fetch_sql_rows
from tillgate.models import (
    anomalies,
    categories,
    forecast,
    fraud,
    rule_mining,
    segments,
)
from tillgate.operators.validation import validate
from tillgate.queries import learning
from tillgate.queries import sql_parts as sql
from tillgate.sources.tables import read_table, read_tables


def copy_data_with_overrides(
    spark, source_dir: str, target_dir, table_name: str, **overrides: str
) -> str:
    """Mirror the input tables of ``source_dir`` in ``target_dir``, overriding columns of one with SQL expressions."""
    for table in (
        "raw_transactions",
        "stored_transactions",
        "fraud_labels",
        "mcc_codes",
    ):
        if table != table_name:
            (target_dir / f"{table}.parquet").symlink_to(
                f"{source_dir}/{table}.parquet"
            )
    modified_df = read_table(spark, source_dir, table_name).withColumns(
        {column: F.expr(expr) for column, expr in overrides.items()}
    )
    modified_df.write.parquet(str(target_dir / f"{table_name}.parquet"))
    return str(target_dir)


def test_fraud_model_meets_auc_threshold_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_df = learning.fraud_scores(spark, sample_dir)
    scores = collect_spark_rows(scored_df)
    labels = {
        row["id"]: row["is_fraud"]
        for row in fetch_sql_rows(sample_dir, "FROM fraud_labels WHERE id % 5 = 0")
    }
    fraud_scores = [row["score"] for row in scores if labels.get(row["id"]) is True]
    legit_scores = sorted(
        row["score"] for row in scores if labels.get(row["id"]) is False
    )
    auc = sum(
        bisect_left(legit_scores, x) + bisect_right(legit_scores, x)
        for x in fraud_scores
    ) / (2 * len(fraud_scores) * len(legit_scores))
    assert auc > 0.85
    metrics_df = fraud.evaluate_auc(
        scored_df.where("held_out"), read_table(spark, sample_dir, "fraud_labels")
    )
    assert tuple(metrics_df.first()) == (
        len(fraud_scores),
        len(legit_scores),
        pytest.approx(auc),
    )

    flipped_dir = copy_data_with_overrides(
        spark, sample_dir, tmp_path, "fraud_labels", is_fraud="is_fraud <> (id % 5 = 0)"
    )
    assert_same_rows(
        collect_spark_rows(learning.fraud_scores(spark, flipped_dir)), scores
    )


def test_each_id_has_one_finite_fraud_score(spark, awkward_dir):
    scores = collect_spark_rows(learning.fraud_scores(spark, awkward_dir))
    assert all(0 <= row.pop("score") <= 1 for row in scores)
    ids_sql = "SELECT DISTINCT id, id % 5 = 0 AS held_out FROM stored_transactions WHERE id IS NOT NULL"
    assert_same_rows(scores, fetch_sql_rows(awkward_dir, ids_sql))


def test_fraud_weights_save_load_round_trip(spark, tmp_path):
    weights = {fraud.INTERCEPT: -3.5, "night": 1.25}
    fraud.save_weights(spark, weights, str(tmp_path / "model"))
    assert fraud.load_weights(spark, str(tmp_path / "model")) == weights


def test_category_accuracy_meets_merchant_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    baseline_sql = f"""
        WITH listed AS (SELECT mcc_code AS mcc FROM mcc_codes),
        usual AS (
            SELECT merchant_id, mcc AS guess FROM stored_transactions JOIN listed USING (mcc) GROUP BY merchant_id, mcc
            QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY count(*) DESC, mcc) = 1
        )
        SELECT count(*) AS checked, count(*) FILTER (mcc = guess) AS hits
        FROM {sql.ACCEPTED} JOIN listed USING (mcc) LEFT JOIN usual USING (merchant_id)
    """
    [baseline] = fetch_sql_rows(sample_dir, baseline_sql)
    predictions_df = learning.predict_missing_category(spark, sample_dir)
    evaluated_count, accuracy = categories.evaluate_accuracy(predictions_df).first()
    assert evaluated_count == baseline["checked"]
    assert accuracy >= baseline["hits"] / evaluated_count

    masked_dir = copy_data_with_overrides(
        spark, sample_dir, tmp_path, "raw_transactions", mcc="string(NULL)"
    )
    masked_predictions_df = learning.predict_missing_category(spark, masked_dir)
    assert_same_rows(
        *(
            collect_spark_rows(df.drop("mcc", "needs_fill"))
            for df in (masked_predictions_df, predictions_df)
        )
    )


def test_row_without_known_features_falls_back_to_most_frequent_valid_category(spark):
    codes_df = make_df(spark, "mcc_codes", [{"mcc_code": "0742"}])
    validated_df = validate(
        make_df(
            spark,
            "raw_transactions",
            [make_raw_row("x", merchant_id=None, zip=None, use_chip=None)],
        )
    )
    for training_mccs, expected in [(["742", "742", "0742"], "0742"), (["742"], None)]:
        model = categories.train(
            make_df(
                spark,
                "stored_transactions",
                [make_stored_row(mcc=mcc) for mcc in training_mccs],
            ),
            codes_df,
        )
        assert [
            row.predicted_mcc
            for row in categories.predict(validated_df, model, codes_df).collect()
        ] == [expected]


def test_merchants_are_assigned_to_nearest_centroid(spark, sample_dir):
    merchants_pdf = learning.merchant_quality_segments(spark, sample_dir).toPandas()
    rates = merchants_pdf[list(segments.FAILURE_RATE_RULES)].to_numpy()
    labels = merchants_pdf["segment"].to_numpy()
    centroids = np.array([rates[labels == n].mean(axis=0) for n in range(5)])
    distances = ((rates[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((rates - centroids[labels]) ** 2).sum() <= 0.6 * (
        (rates - rates.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("different", [1, 5, 6])
def test_all_segments_are_used_despite_extreme_outlier(spark, different):
    points = [1.0, 1e-9, 2e-9, 3e-9, 4e-9, 0.0][:different] * 3
    rates_df = spark.createDataFrame(
        [(rate, 0.0, 0.0, 0.0, 0.0, 0.0) for rate in points],
        list(segments.FAILURE_RATE_RULES),
    )
    assignments = {
        (row.amount_rate, row.segment)
        for row in segments.with_segment(rates_df).collect()
    }
    assert len(assignments) == different
    assert {segment for _, segment in assignments} == set(range(min(different, 5)))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_dir):
    history_df, codes_df = read_tables(
        spark, sample_dir, "stored_transactions", "mcc_codes"
    )
    forecast_df = forecast.forecast_last_days(history_df, codes_df)
    baseline_sql = """
        WITH daily AS (
            SELECT mcc, CAST(date AS DATE) AS day, count(*) AS n
            FROM (SELECT DISTINCT * FROM stored_transactions) GROUP BY ALL
        ), grid AS (
            SELECT mcc_code, (SELECT max(day) - 27 FROM daily) AS start, CAST(unnest(range(28)) AS INT) AS ahead
            FROM mcc_codes
        )
        SELECT mcc_code AS mcc, start + ahead AS forecast_day,
            coalesce((SELECT n FROM daily WHERE mcc = mcc_code AND day = start + ahead), 0) AS actual_rows,
            coalesce((SELECT n FROM daily WHERE mcc = mcc_code AND day = start - 7 + ahead % 7), 0) AS last_week_rows
        FROM grid
    """
    assert_same_rows(
        collect_spark_rows(forecast_df.drop("forecast_rows")),
        fetch_sql_rows(sample_dir, baseline_sql),
    )
    errors = forecast.compute_forecast_errors(forecast_df).first()
    assert errors.forecast_error < 0.85 * errors.last_week_error

    forecast_start = forecast_df.agg(F.min("forecast_day")).first()[0]
    masked_df = history_df.withColumn(
        "mcc", when(col("date").cast("date") < forecast_start, col("mcc"))
    )
    masked_forecast_df = forecast.forecast_last_days(masked_df, codes_df)
    assert_same_rows(
        *(
            collect_spark_rows(df.drop("actual_rows"))
            for df in (masked_forecast_df, forecast_df)
        )
    )


def test_forecast_repeats_last_week_after_level_shift(spark):
    volumes = [1] * 150 + [30] * 70
    rows = [
        make_stored_row(id=n, date=BASE_TIMESTAMP + timedelta(day))
        for day, volume in enumerate(volumes)
        for n in range(volume)
    ]
    codes_df = make_df(
        spark, "mcc_codes", [{"mcc_code": "5000"}, {"mcc_code": "unused"}]
    )
    forecasts = forecast.forecast_last_days(
        make_df(spark, "stored_transactions", rows), codes_df
    ).collect()
    assert {(row.mcc, row.forecast_rows) for row in forecasts} == {
        ("5000", 30.0),
        ("unused", 0.0),
    }


def test_file_with_amounts_in_cents_is_flagged_with_few_false_positives(
    spark, sample_dir
):
    raw_df, history_df = read_tables(
        spark, sample_dir, "raw_transactions", "stored_transactions"
    )
    largest_file_id = (
        raw_df.groupBy("file_id").count().orderBy(desc("count")).first().file_id
    )
    multiplier = when(col("file_id") == largest_file_id, 100).otherwise(1)
    scaled_df = validate(raw_df).withColumn("amount", col("amount") * multiplier)
    scores = (
        anomalies.score_files(scaled_df, anomalies.build_merchant_profiles(history_df))
        .orderBy(desc("score"))
        .collect()
    )
    assert (scores[0].file_id, scores[0].suspicious) == (largest_file_id, True)
    assert scores[0].signal in ("log_amount", "whole_amounts")
    assert sum(row.suspicious for row in scores) < 0.15 * len(scores)


def test_anomaly_scores_are_finite_on_edge_case_data(spark, awkward_dir):
    scores = learning.file_anomaly_scores(spark, awkward_dir).collect()
    assert scores
    assert all(math.isfinite(row.score) for row in scores)


def test_learned_rules_accept_history_and_detect_violations(spark):
    channels = ["it's", "${spark.app.name}\\"]
    history_rows = [
        make_stored_row(
            id=100 + n, amount=1.0 + n % 9, use_chip=channels[n % 2], zip="12.4"
        )
        for n in range(200)
    ]
    rules = rule_mining.learn_rules(make_df(spark, "stored_transactions", history_rows))
    defaults = {"id": "100", "use_chip": channels[1], "zip": None}
    overrides = [
        {},
        {"amount": "$900"},
        {"use_chip": "tap"},
        {"id": "TX-1"},
        {"mcc": None},
    ]
    raw_df = make_df(
        spark,
        "raw_transactions",
        [
            make_raw_row(line_no=n, **defaults | override)
            for n, override in enumerate(overrides)
        ],
    )

    results = rule_mining.evaluate_rules(validate(raw_df), rules).collect()
    assert {
        (row.column_name, row.kind): row.newly_rejected_rows
        for row in results
        if not row.recommended
    } == {
        ("amount", "range"): 1,
        ("use_chip", "value_set"): 1,
        ("id", "layout"): 1,
        ("mcc", "completeness"): 1,
        ("zip", "completeness"): 5,
    }
    history_results = rule_mining.evaluate_rules(
        make_df(spark, "stored_transactions", history_rows), rules
    ).collect()
    assert {row.failing_rows for row in history_results} == {0}


def test_value_set_rules_allow_high_cardinality_but_require_holdout_coverage(spark):
    history_rows = [
        make_stored_row(id=n, mcc=str(1000 + n % 1000), errors=f"free text {n}")
        for n in range(20_000)
    ]
    rules = rule_mining.learn_rules(
        make_df(spark, "stored_transactions", history_rows), tolerance=0.001
    )
    value_set_sizes = {
        row.column_name: row.allowed_values
        for row in rules.lists.where("kind = 'value_set'").collect()
    }
    assert value_set_sizes == {"use_chip": 1, "merchant_state": 1, "mcc": 1000}
    validated_df = validate(
        make_df(
            spark,
            "raw_transactions",
            [make_raw_row(mcc=code) for code in ("1999", "2000", None)],
        )
    )
    result = (
        rule_mining.evaluate_rules(validated_df, rules)
        .where("column_name = 'mcc' AND kind = 'value_set'")
        .first()
    )
    assert (result.tested_rows, result.failing_rows) == (3, 1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_learned_rules_report_accurate_history_failure_rates(spark, request, folder):
    history_df = read_table(
        spark, request.getfixturevalue(folder), "stored_transactions"
    )
    results = rule_mining.evaluate_rules(
        history_df, rule_mining.learn_rules(history_df)
    ).collect()
    assert {"completeness", "value_set", "layout"} <= {row.kind for row in results}
    assert [row.failure_rate for row in results] == pytest.approx(
        [row.history_failure_rate for row in results]
    )
