"""Save and compare model responses from before and after fine-tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.operators.evaluation import (
    COMPARED_MODELS,
    get_latest_responses,
    side_by_side,
)
from threshline.sources.jsonl import create_jsonl_writer, read_jsonl_output
from threshline.sources.publishing import (
    publishing,
    get_partition_path,
    write_partitioned,
)


def _save_per_model(
    responses: DataFrame, destination: str, models: Sequence[str]
) -> DataFrame:
    """Publish the responses partitioned by model and read them back."""
    spark = responses.sparkSession
    with publishing(spark, destination) as run:
        writer = create_jsonl_writer(responses.withColumn("model", F.col("model_name")))
        write_partitioned(spark, writer, "model", models, run.folder)
    partition_paths = [
        get_partition_path(run.folder, "model", model) for model in models
    ]
    return read_jsonl_output(spark, partition_paths, responses.schema)


def compare_model_responses(
    questions: DataFrame,
    outputs: DataFrame,
    destination: str,
    models: Sequence[str] = COMPARED_MODELS,
) -> DataFrame:
    """Save the latest logged responses, partitioned by model, and return them side by side.

    Outputs with no matching row in ``questions`` are excluded.
    """
    responses = get_latest_responses(outputs, models).join(
        questions, "question_id", "left_semi"
    )
    return side_by_side(
        questions, _save_per_model(responses, destination, models), models
    )
