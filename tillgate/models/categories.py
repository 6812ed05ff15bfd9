"""Predict a transaction's merchant category code (MCC) from stored history.

The model is a lookup table of the most frequent category for each feature value. Each row uses the most specific
feature whose value was seen in training, falling back to the most frequent category overall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillgate.functions.names import merchant_of
from tillgate.operators.directory import with_category
from tillgate.operators.spend import normalized_channel
from tillgate.plans.groups import mode_per_key
from tillgate.plans.joins import lookup_join
from tillgate.plans.workspace import materialize

# Lookups in priority order, mapped to the model feature each one uses. A row with a missing or unseen merchant
# most likely belongs to the merchant that sent the file.
_FALLBACK_LOOKUPS = {
    "merchant": "merchant",
    "sender": "merchant",
    "zip": "zip",
    "channel": "channel",
}
_DEFAULT_FEATURE = "nothing"


def _feature_columns() -> dict[str, Column]:
    return {
        "merchant": col("merchant_id"),
        "zip": col("zip"),
        "channel": normalized_channel(),
    }


def train(transactions: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Return the most frequent valid ``mcc`` and its ``share`` for each feature (``clue``) and ``value``."""
    features = _feature_columns() | {_DEFAULT_FEATURE: lit("")}
    examples = with_category(transactions, mcc_codes).filter("listed")
    examples = examples.select(
        "mcc", *[expr.alias(name) for name, expr in features.items()]
    )
    return mode_per_key(
        examples.unpivot("mcc", list(features), "clue", "value").dropna(),
        ["clue", "value"],
        "mcc",
    )


def predict(cleaned: DataFrame, model: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Add ``predicted_mcc``, which ignores the row's own MCC, and flag MCCs not in ``mcc_codes`` as ``needs_fill``."""
    features = _feature_columns() | {"sender": merchant_of()}
    keyed = cleaned.withColumns({f"by_{name}": expr for name, expr in features.items()})
    join_keys = [f"by_{name}" for name in features]

    lookup = (
        keyed.select(*join_keys)
        .distinct()
        .withColumn("predicted_mcc", lit(None).cast("string"))
    )
    for name, feature in _FALLBACK_LOOKUPS.items():
        feature_modes = model.filter(col("clue") == feature).selectExpr(
            f"value AS by_{name}", "mcc AS answer"
        )
        lookup = lookup_join(lookup, feature_modes, f"by_{name}")
        lookup = lookup.withColumn(
            "predicted_mcc", coalesce("predicted_mcc", "answer")
        ).drop("answer")
    global_mode = model.filter(col("clue") == _DEFAULT_FEATURE).select("mcc").scalar()
    lookup = lookup.withColumn("predicted_mcc", coalesce("predicted_mcc", global_mode))

    predictions = lookup_join(
        with_category(keyed, mcc_codes), materialize(lookup), join_keys
    )
    return predictions.withColumn("needs_fill", ~col("listed")).drop(
        *join_keys, "listed", "description"
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the count of rows that have a valid MCC and the prediction accuracy on them."""
    labelled = predictions.filter("NOT needs_fill")
    return labelled.selectExpr(
        "count(*) AS checked_rows", "avg(int(mcc <=> predicted_mcc)) AS accuracy"
    )
