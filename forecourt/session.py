"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    # Long-running streams checkpoint every batch; have Spark delete those files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The application has a single user, so its streams can share class loaders and Python workers with its jobs.
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs with many steps overflow the default codegen cache of 100 classes, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Defaults that apply unless the cluster or the caller has set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # AQE uses runtime sizes, so this can be much higher than the broadcast threshold for estimated sizes.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "128m",
    # Many price files are small. With the 4 MB default, a task would read at most 32 of them.
    "spark.sql.files.openCostInBytes": "256k",
    # The file stream source lists every file in a batch, by default with one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
