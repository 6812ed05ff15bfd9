"""Fraud scoring with a logistic regression on transaction and activity features.

Activity features are aggregated per card and hour, per client and merchant, and per merchant, then joined back
to the transactions. No feature depends on the labels, so training and scoring can share one feature table.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    cbrt,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    isnotnull,
    lit,
    log1p,
    when,
    xxhash64,
)

from tillgate.functions.times import HOUR, time_bucket
from tillgate.functions.values import positive_or_zero
from tillgate.operators.cards import filter_rows_with_card
from tillgate.operators.spend import normalized_channel, normalized_state
from tillgate.plans.groups import first_per_key
from tillgate.plans.joins import lookup_join
from tillgate.plans.ordered import with_running_totals
from tillgate.plans.workspace import materialize

FEATURES = {
    "amount": "log_amount",
    "above_merchant": "greatest(log_amount - merchant_log_amount, 0)",
    "night": "hour(date) < 6",
    "online": "online",
    "swiped": "swiped",
    "declined": "declined",
    "visits_to_merchant": "ln(visits)",
    "nearby_uses": "ln(nearby_uses)",
    "nearby_amount": "nearby_log_amount / nearby_uses",
    "nearby_without_chip": "ln(1 + nearby_without_chip)",
    "nearby_declined": "ln(1 + nearby_declined)",
    "nearby_states_differ": "least_state < greatest_state",
}
INTERCEPT = "intercept"

_SCORE_BLOCKS = 4096


def build_transaction_features(transactions: DataFrame) -> DataFrame:
    """Return one row of ``FEATURES`` per id, all finite. Rows are deduplicated by id, keeping the earliest."""
    facts = transactions.filter(isnotnull("id")).select(
        "id",
        "date",
        "client_id",
        "card_id",
        "merchant_id",
        normalized_state().alias("state"),
        log1p(positive_or_zero("amount")).alias("log_amount"),
        normalized_channel().eqNullSafe("online").alias("online"),
        normalized_channel().eqNullSafe("swipe").alias("swiped"),
        isnotnull("errors").alias("declined"),
    )
    facts = materialize(
        first_per_key(facts, ["id"], ["date"]).withColumn(
            "hour", time_bucket("date", HOUR)
        )
    )

    windowed = filter_rows_with_card(facts).withColumn(
        "hour", explode(F.expr("sequence(hour - 1, hour + 1)"))
    )
    card_activity = windowed.groupBy("card_id", "hour").agg(
        count("*").alias("nearby_uses"),
        F.sum("log_amount").alias("nearby_log_amount"),
        F.expr("count_if(online OR swiped)").alias("nearby_without_chip"),
        count_if("declined").alias("nearby_declined"),
        F.min(when(isnotnull("state"), xxhash64("state"))).alias("least_state"),
        F.max(when(isnotnull("state"), xxhash64("state"))).alias("greatest_state"),
    )
    visit_counts = facts.groupBy("client_id", "merchant_id").agg(
        count("*").alias("visits")
    )
    merchant_means = facts.groupBy("merchant_id").agg(
        avg("log_amount").alias("merchant_log_amount")
    )

    joined = lookup_join(facts, card_activity, ["card_id", "hour"])
    joined = lookup_join(
        lookup_join(joined, visit_counts, ["client_id", "merchant_id"]),
        merchant_means,
        "merchant_id",
    )
    return joined.selectExpr(
        "id",
        *[f"coalesce(double({expr}), 0) AS {name}" for name, expr in FEATURES.items()],
    )


def train(features: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Fit the feature weights and ``INTERCEPT``. If either class is missing, return only a base-rate intercept."""
    examples = materialize(features.join(labels, "id"))
    fraud_count, total_count = examples.agg(count_if("is_fraud"), count("*")).first()
    if fraud_count in (0, total_count):
        return {
            INTERCEPT: math.log((fraud_count + 1) / (total_count - fraud_count + 1))
        }
    training_data = examples.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("is_fraud").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5, maxIter=50).fit(training_data)
    weights = zip(
        [INTERCEPT, *FEATURES], [model.intercept, *model.coefficients], strict=True
    )
    # Round to make training reproducible, since the last digits depend on task completion order.
    return {name: round(float(weight), 5) for name, weight in weights}


def score(weights: dict[str, float]) -> Column:
    """Return the fraud probability for a row of ``build_transaction_features``."""
    terms = [
        col(name) * weight for name, weight in weights.items() if name != INTERCEPT
    ]
    return 1 / (1 + exp(-sum(terms, lit(weights[INTERCEPT]))))


def save_weights(spark: SparkSession, weights: dict[str, float], path: str) -> None:
    weights_df = spark.range(1, numPartitions=1).select(
        *[lit(weight).alias(name) for name, weight in weights.items()]
    )
    weights_df.write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> dict[str, float]:
    return spark.read.parquet(path).first().asDict()


def evaluate_auc(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a single row with the label count for each class and the exact area under the ROC curve."""
    by_score = scores.join(labels, "id").groupBy("score")
    by_score = by_score.agg(
        count_if("is_fraud").alias("frauds"), count_if(~col("is_fraud")).alias("honest")
    )
    return with_running_totals(
        by_score, [], "score", floor(cbrt("score") * _SCORE_BLOCKS), ["honest"]
    ).selectExpr(
        "sum(frauds) AS frauds",
        "sum(honest) AS honest",
        "try_divide(sum(frauds * (honest_so_far - honest / 2)), double(sum(frauds)) * sum(honest)) AS area_under_roc",
    )
