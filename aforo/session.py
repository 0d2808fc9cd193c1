"""SparkSession defaults tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "aforo",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid recompilation: a load generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing an expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying ``overrides`` on top of `DEFAULTS`."""
    return SparkSession.builder.config(map=DEFAULTS | (overrides or {})).getOrCreate()
