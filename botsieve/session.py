"""SparkSession factory with default configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the jobs can run in any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Cleaning and stemming are CPU-intensive, so even small shuffles benefit from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # No job adds artifacts, and disabling per-session class loaders lets Spark reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("botsieve").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
