"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session using the master, resources and checkpoint folder from ``spark-submit``.

    ``options`` supplies extra Spark configuration for callers not launched by ``spark-submit``.
    """
    return (
        SparkSession.builder.appName("isotherm")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config(map=dict(options or {}))
        .getOrCreate()
    )
