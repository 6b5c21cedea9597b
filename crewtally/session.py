"""Spark performance settings. The jobs also run correctly without them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark broadcasts by file size, but rosters and staff tables are far larger once decoded.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Aggregates shuffle only a few bytes per row, so the 1 MB default idles cores in small jobs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # AQE regenerates the full plan description after every stage, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    # Loading the ICU case tables takes seconds in every JVM, and Latin text does not need them.
    "spark.sql.icu.caseMappings.enabled": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of each expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One daily run or streaming batch generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # These jobs add no classes to a session. With per-session class loaders, executors would make
    # a remote lookup to the driver for every candidate class name in their generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings that are not already set on the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "crewtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a tuned session. The master and resources come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return apply_runtime_settings(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )
