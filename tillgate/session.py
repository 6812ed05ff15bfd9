"""SparkSession builder with the settings that the jobs are tuned for."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Uploads are many small files; by default Spark would launch one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # One pipeline run generates about 200 classes. With a 100-entry codegen cache, every poll would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillgate", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and ``spark.checkpoint.dir`` come from the cluster configuration."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )
