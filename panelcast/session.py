"""Spark session setup with this library's recommended settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # One opponent or game can account for a large share of the rows, so always split skewed join partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("panelcast").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
