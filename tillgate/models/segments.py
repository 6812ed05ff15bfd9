"""Cluster merchants by validation failure rates so that those with similar issues can be supported together."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, count, count_if, expr

from tillgate.functions import rules
from tillgate.functions.names import merchant_of
from tillgate.operators.validation import clean
from tillgate.plans.workspace import materialize

FAILURE_RATE_RULES = {
    "amount_rate": rules.AMOUNT_RULE,
    "client_rate": rules.CLIENT_RULE,
    "date_rate": rules.DATE_RULE,
    "card_rate": rules.CARD_RULE,
    "chip_rate": rules.CHIP_CHECK.as_rule(),
    "state_rate": rules.STATE_CHECK.as_rule(),
}


def compute_failure_rates(df: DataFrame) -> DataFrame:
    """Compute the fraction of each merchant's submitted rows that fails each rule."""
    by_merchant = clean(df).groupBy(merchant_of().alias("merchant_id"))
    return by_merchant.agg(
        *[
            (count_if(rule.fails()) / count("*")).alias(name)
            for name, rule in FAILURE_RATE_RULES.items()
        ]
    )


def with_segment(rates: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add each merchant's k-means ``segment``, numbered by ascending total failure rate.

    All segments are used if there are at least ``num_segments`` distinct failure rate vectors.
    """
    merchants = materialize(rates)
    points = merchants.groupBy(*FAILURE_RATE_RULES).count()
    centroids = [
        list(row) for row in points.select(*FAILURE_RATE_RULES).head(num_segments + 1)
    ]
    if len(centroids) > num_segments:
        centroids = _fit_kmeans(points, num_segments, seed)
    centroids.sort(key=lambda centroid: (sum(centroid), centroid))
    return merchants.withColumn(
        "segment",
        _nearest_centroid(centroids or [[0.0] * len(FAILURE_RATE_RULES)])["segment"],
    )


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> list[list[float]]:
    kmeans = KMeans(
        k=num_segments, seed=seed, weightCol="count", initSteps=3, maxIter=100, tol=1e-7
    )
    model = kmeans.fit(
        points.withColumn("features", array_to_vector(array(*FAILURE_RATE_RULES)))
    )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
    centroids = [centroid.tolist() for centroid, size in clusters if size]
    # Sampling-based initialization can yield too few centroids, so add the farthest point until there are enough.
    while len(centroids) < num_segments:
        centroids.append(
            list(
                points.orderBy(_nearest_centroid(centroids).desc(), *FAILURE_RATE_RULES)
                .select(*FAILURE_RATE_RULES)
                .first()
            )
        )
    return centroids


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index as ``segment``."""

    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({name} - {rate!r}D, 2)"
            for name, rate in zip(FAILURE_RATE_RULES, centroid, strict=True)
        )

    candidates = [
        expr(f"struct({squared_distance_sql(centroid)} AS distance, {i} AS segment)")
        for i, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))
