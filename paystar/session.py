"""SparkSession factory with the recommended configuration for warehouse jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affect a job's results unless other jobs run concurrently.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs share most of their generated code, but it far exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Disable up front: bucketed reads turn this off, breaking unions just planned by other threads.
    "spark.sql.unionOutputPartitioning": "false",
}


def get_spark_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``conf``."""
    merged_conf = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName("paystar").config(map=merged_conf).getOrCreate()
