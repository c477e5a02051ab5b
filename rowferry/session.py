"""SparkSession setup for the CLI. The jobs themselves work in any session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Only for display; no result depends on it.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has min/max statistics, so scans for recent rows can skip older data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing each column's call site costs several JVM calls in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(app_name: str) -> SparkSession:
    """Return the active session or create one. The master and resources are configured by ``spark-submit``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()
    )
