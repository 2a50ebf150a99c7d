"""A Spark session tuned for these jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The JVM won't JIT-compile larger methods. With many centroids, smaller ones are much faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column operation slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    app_name: str = "tripflow", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with ``SETTINGS`` and ``overrides``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | (overrides or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
