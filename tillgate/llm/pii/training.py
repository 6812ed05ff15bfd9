"""Train the span classifier. ``python -m tillgate.llm.pii.training FILE`` rebuilds the bundled model."""

import argparse
from itertools import groupby

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit, xxhash64

from tillgate.llm.pii.candidates import FEATURES, KINDS, build_candidates_sql
from tillgate.llm.pii.examples import generate_synthetic_examples
from tillgate.llm.pii.model import SpanModel
from tillgate.plans.workspace import new_output_dir, materialize
from tillgate.session import build_session

_THRESHOLDS = [step / 20 for step in range(5, 20)]


def _label_candidates(labelled: DataFrame, max_texts: int) -> DataFrame:
    """Return the uncertain candidate spans with their features, label and holdout flag.

    Partial matches are excluded because they provide no training signal. Candidates inside a ``certain`` span or a
    longer ground-truth span are also excluded, since they need no separate prediction.
    """
    sample = labelled.select("text", "spans").orderBy(xxhash64("text")).limit(max_texts)
    is_exact_match = "exists(spans, span -> span.kind = kind AND span.start = start AND span.end = end)"
    has_overlap = "exists(spans, span -> span.kind = kind AND span.start < end AND start < span.end)"
    longer_spans = "filter(spans, span -> span.end - span.start > end - start)"
    contains_candidate = "span -> span.start <= start AND end <= span.end"
    is_covered = f"exists(sure, {contains_candidate}) OR exists({longer_spans}, {contains_candidate})"
    return (
        materialize(sample)
        .selectExpr(
            "spans",
            "pmod(crc32(text), 3) = 0 AS held_back",
            f"{build_candidates_sql()} AS proposals",
        )
        .selectExpr(
            "spans",
            "held_back",
            "filter(proposals, span -> span.certain) AS sure",
            "inline(proposals)",
        )
        .withColumn("label", expr(f"int(coalesce({is_exact_match}, false))"))
        .filter(
            f"({is_covered}) IS NOT TRUE AND (label = 1 OR {has_overlap} IS NOT TRUE)"
        )
        .selectExpr("held_back", "label", "kind", "features AS f")
    )


def _tree_to_sql(nodes: dict[int, Row], node_id: int, weight: float) -> str:
    node = nodes[node_id]
    if node.leftChild < 0:
        return f"{weight * node.prediction:.4f}D"
    condition = f"f.{list(FEATURES)[node.split.featureIndex]} <= {int(node.split.leftCategoriesOrThreshold[0])}"
    left, right = (
        _tree_to_sql(nodes, child, weight)
        for child in (node.leftChild, node.rightChild)
    )
    return left if left == right else f"if({condition}, {left}, {right})"


def _ensemble_to_sql(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> list[str]:
    """Convert each tree to a SQL expression, using the node table of the saved Spark model."""
    model_dir = new_output_dir(spark, "span-trees")
    gbt_model.save(model_dir)
    nodes = (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .orderBy("treeID")
        .collect()
    )
    trees = [
        {node.id: node for node in tree}
        for _, tree in groupby(nodes, lambda node: node.treeID)
    ]
    return [
        _tree_to_sql(tree, 0, weight)
        for tree, weight in zip(trees, gbt_model.treeWeights, strict=True)
    ]


def _select_thresholds(
    holdout: DataFrame, model: SpanModel, target_precision: float
) -> dict[str, float]:
    """Return the lowest probability threshold for each kind that achieves ``target_precision`` on the holdout set."""
    qualifying = (
        holdout.select("kind", "label", expr(model.probability()).alias("probability"))
        .withColumn("least", explode(lit(_THRESHOLDS)))
        .filter("probability >= least")
        .groupBy("kind", "least")
        .agg(avg("label").alias("precision"))
        .filter(col("precision") >= target_precision)
    )
    return dict.fromkeys(KINDS, _THRESHOLDS[-1]) | dict(
        qualifying.groupBy("kind").agg(F.min("least")).collect()
    )


def fit_span_model(
    labelled: DataFrame,
    max_texts: int = 100_000,
    trees: int = 30,
    depth: int = 4,
    target_precision: float = 0.98,
) -> SpanModel:
    """Fit the span classifier on rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    At most ``max_texts`` rows are sampled by hash, and two thirds of them train the trees. The rest are held out to
    calibrate probabilities with Platt scaling and to tune each kind's threshold for ``target_precision``.
    """
    examples = materialize(_label_candidates(labelled, max_texts))
    training = examples.filter("NOT held_back").select("label", "f.*")
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.5,
        minInstancesPerNode=5,
        maxBins=64,
        seed=0,
    )
    gbt_model = gbt.fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            training
        )
    )
    uncalibrated = SpanModel(
        _ensemble_to_sql(labelled.sparkSession, gbt_model), 1.0, 0.0, {}
    )

    holdout = materialize(
        examples.filter("held_back").withColumn("margin", expr(uncalibrated.margin()))
    )
    margins = VectorAssembler(inputCols=["margin"], outputCol="features").transform(
        holdout
    )
    calibrator = LogisticRegression(regParam=1e-3).fit(margins)
    slope = round(float(calibrator.coefficients[0]), 4)
    intercept = round(calibrator.intercept, 4)
    thresholds = _select_thresholds(
        holdout, SpanModel(uncalibrated.trees, slope, intercept, {}), target_precision
    )
    return SpanModel(uncalibrated.trees, slope, intercept, thresholds)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Fit the classifier of personal data and save it as JSON."
    )
    parser.add_argument("output")
    parser.add_argument(
        "--labelled",
        help="a Parquet table of text and spans; by default, invented sentences",
    )
    args = parser.parse_args()
    spark = build_session("tillgate span model")
    labelled = (
        spark.read.parquet(args.labelled)
        if args.labelled
        else generate_synthetic_examples(spark, 12_000)
    )
    fit_span_model(labelled).save(args.output)


if __name__ == "__main__":
    main()
