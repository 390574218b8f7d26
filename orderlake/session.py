"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes and splits skewed join partitions, which
# matters because every table here grows with the shop (no side is small by
# construction). These are Spark's defaults; they are stated so that a
# session configured otherwise gets them back for local runs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Extra settings for local runs (a ``master`` given): no web UI, and UTC for
# displaying timestamps. Results never depend on the session time zone.
LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "orderlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session.

    With a ``master`` (a local run) the settings above are applied, then
    ``conf``. Without one (under ``spark-submit`` on a cluster) only ``conf``
    is applied, so the cluster's own configuration stays in force.
    """
    builder = SparkSession.builder.appName(app_name)
    settings = dict(conf or {})
    if master:
        builder = builder.master(master)
        settings = {**DEFAULT_CONF, **LOCAL_CONF, **settings}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
