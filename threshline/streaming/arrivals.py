"""Stream incoming files from a landing directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threshline.config import MIB
from threshline.sources import schemas
from threshline.sources.publishing import get_partition_path, write_partitioned

# Cap each micro-batch's input bytes per core so a restart reprocesses little of a large backlog.
BATCH_BYTES_PER_CORE = 512 * MIB


def read_arrivals(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str = schemas.ARRIVING,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files under ``inbox``, oldest first. Files must be complete when they appear.

    Micro-batches are limited by ``max_files_per_batch`` if set, otherwise by size in bytes, but
    always include at least one file.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, mode="FAILFAST"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        n_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", n_cores * BATCH_BYTES_PER_CORE)
    # By default Spark skips files over a week older than the newest, which can affect copied files.
    return reader.load(inbox, format=file_format, maxFileAge="36500d")


def backfill(
    df: DataFrame,
    inbox: str,
    job: Callable[[DataFrame], DataFrame],
    n_deliveries: int = 3,
) -> DataFrame:
    """Replay historical records through a streaming job and return its final result.

    Records are split at ``arrived_at`` quantiles into up to ``n_deliveries`` partitions and written
    to the new directory ``inbox`` without a shuffle. The job runs once per delivery, oldest first,
    on a stream of all deliveries up to and including that one, until it has caught up.
    """
    if n_deliveries < 1:
        raise ValueError(f"there must be at least one delivery, got {n_deliveries}")
    spark = df.sparkSession
    arrival_micros = F.unix_micros("arrived_at")
    quantiles = [(i + 1) / n_deliveries for i in range(n_deliveries)]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_micros, quantiles, accuracy=100)).first()[0]
        or []
    )
    delivery_id = sum(
        ((arrival_micros > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    partition_values = [str(i) for i in range(n_deliveries)]

    writer = df.withColumn("delivery", delivery_id).write.format("parquet")
    write_partitioned(spark, writer, "delivery", partition_values, inbox)
    for n_delivered in range(1, n_deliveries + 1):
        input_glob = get_partition_path(
            inbox, "delivery", "{" + ",".join(partition_values[:n_delivered]) + "}"
        )
        result_df = job(read_arrivals(spark, input_glob, df.schema))
    return result_df
