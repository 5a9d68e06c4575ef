"""SparkSession factory and default configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Loops and streams repeatedly generate the same code. To avoid recompiling it, keep it in the
    # codegen cache and share a class loader across sessions, which is safe as none adds artifacts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Speculative execution of a lookup task would send duplicate requests.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    name: str = "tripleloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with `SETTINGS`, overridden by ``settings``."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()
