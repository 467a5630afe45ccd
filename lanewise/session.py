"""SparkSession setup for the CLI and tests. The jobs also run on any other session."""

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Recording the Python call site of every Column operation dominates planning of wide queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs need more than the default 100 entries in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving resource sizing to ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("lanewise")
    return builder.config(map=_DEFAULTS | (settings or {})).getOrCreate()


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Return a new session with the config of ``spark`` overridden by ``settings``.

    The original session is not modified.
    """
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session
