"""SparkSession builder for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# DataFrame debugging captures each column's call site, which makes building a plan several times slower.
_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it comes from ``spark-submit`` or Spark's default."""
    builder = SparkSession.builder.appName("quotehouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_CONFIG, **(config or {})}).getOrCreate()
