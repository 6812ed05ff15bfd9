"""Train models on historical transactions and apply them, persisting the models and their evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillgate.models import (
    anomalies,
    categories,
    forecast,
    fraud,
    rule_mining,
    segments,
)
from tillgate.operators.validation import filter_accepted, validate
from tillgate.plans.workspace import new_output_dir, save, materialize
from tillgate.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _report_model_metrics(metrics: DataFrame, output_dir: str) -> None:
    log.info(
        "Model quality: %s", save(metrics, f"{output_dir}/quality").first().asDict()
    )


def fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored transaction for fraud. Labels for ids divisible by five are held out for evaluation."""
    stored_df, labels = read_tables(
        spark, data_dir, "stored_transactions", "fraud_labels"
    )
    output_dir = new_output_dir(spark, "fraud")
    is_holdout = col("id") % 5 == 0
    features = materialize(fraud.build_transaction_features(stored_df))
    weights = fraud.train(features, labels.filter(~is_holdout))
    fraud.save_weights(spark, weights, f"{output_dir}/model")
    scores = features.select(
        "id", is_holdout.alias("held_out"), fraud.score(weights).alias("score")
    )
    _report_model_metrics(
        fraud.evaluate_auc(scores, labels.filter(is_holdout)), output_dir
    )
    return scores


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of every accepted row, to impute missing or unknown categories."""
    stored_df, raw_df, mcc_codes = read_tables(
        spark, data_dir, "stored_transactions", "raw_transactions", "mcc_codes"
    )
    output_dir = new_output_dir(spark, "categories")
    model = save(categories.train(stored_df, mcc_codes), f"{output_dir}/model")
    predictions = categories.predict(
        filter_accepted(validate(raw_df)), model, mcc_codes
    )
    predictions = save(
        predictions.select("file_id", "line_no", "mcc", "needs_fill", "predicted_mcc"),
        f"{output_dir}/rows",
    )
    _report_model_metrics(categories.evaluate_accuracy(predictions), output_dir)
    return predictions


def merchant_quality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into five segments by their validation failure rates."""
    return segments.with_segment(
        segments.compute_failure_rates(read_table(spark, data_dir, "raw_transactions"))
    )


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily transaction count for the last four weeks from the preceding weeks."""
    output_dir = new_output_dir(spark, "forecast")
    daily_forecast = forecast.forecast_last_days(
        *read_tables(spark, data_dir, "stored_transactions", "mcc_codes")
    )
    daily_forecast = save(daily_forecast, f"{output_dir}/days")
    _report_model_metrics(forecast.compute_forecast_errors(daily_forecast), output_dir)
    return daily_forecast.drop("last_week_rows")


def file_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each file's accepted rows deviate from the merchant's history, and identify what deviates."""
    raw_df, stored_df = read_tables(
        spark, data_dir, "raw_transactions", "stored_transactions"
    )
    profiles = save(
        anomalies.build_merchant_profiles(stored_df),
        new_output_dir(spark, "merchant-profiles"),
    )
    return anomalies.score_files(validate(raw_df), profiles)


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn candidate quality rules from historical transactions and evaluate them against new submissions."""
    raw_df, stored_df = read_tables(
        spark, data_dir, "raw_transactions", "stored_transactions"
    )
    rules = rule_mining.learn_rules(stored_df)
    saved_rules = rules._replace(
        allowed=save(rules.allowed, new_output_dir(spark, "allowed-values"))
    )
    return rule_mining.evaluate_rules(validate(raw_df), saved_rules)
