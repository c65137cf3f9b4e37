"""Default Spark session for standalone use. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Encoded tables compress to a few megabytes per million rows, so split even small files.
    "spark.sql.files.openCostInBytes": "256k",
    # A load runs hundreds of small plans that share generated code; cache it to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName("tallylake")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
