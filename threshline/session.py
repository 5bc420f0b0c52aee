"""SparkSession creation and configuration helpers for the command-line jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(
    app_name: str = "threshline", local_cores: int | None = None
) -> SparkSession:
    """Get the session that ``spark-submit`` configured, or a local one with ``local_cores``."""
    builder = (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
        # Capturing call sites adds several JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.driver.memory", "8g")
            .config("spark.sql.shuffle.partitions", local_cores)
            # Local files are cheap to open, so even small ones are worth reading on every core.
            .config("spark.sql.files.openCostInBytes", "512k")
        )
    return builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
