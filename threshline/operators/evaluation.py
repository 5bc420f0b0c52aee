"""Build evaluation prompts and analyze logged model responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.config import EVAL_TEMPLATE, Template
from threshline.functions.text import after_prompt, in_template

# The model before and after fine-tuning.
COMPARED_MODELS = ("base", "tuned")

COMPLETION_CHARS = 200


def build_eval_prompts(
    df: DataFrame, col: str = "text", template: Template = EVAL_TEMPLATE
) -> DataFrame:
    """Add ``prompt`` by wrapping the unmodified question in the inference template."""
    return df.withColumn("prompt", in_template(col, template))


def extract_completion(
    df: DataFrame,
    prompt_col: str = "prompt",
    response_col: str = "response",
    max_chars: int = COMPLETION_CHARS,
) -> DataFrame:
    """Add ``completion``: up to ``max_chars`` characters of the response after the echoed prompt.

    The prompt is skipped by length, whether or not the response repeats it.
    """
    return df.withColumn(
        "completion", after_prompt(prompt_col, response_col, max_chars)
    )


def compute_completion_stats(outputs: DataFrame) -> DataFrame:
    """Compute prompt echo counts and mean completion length for each model.

    Duplicate log entries count once. Each output is reduced to two metrics before the shuffle.
    """
    echoes_prompt = F.startswith("response", "prompt")
    metrics = outputs.select(
        "output_id",
        "model_name",
        echoes_prompt.alias("echoed"),
        F.when(echoes_prompt, F.length("response") - F.length("prompt")).alias("chars"),
    )
    return (
        metrics.distinct()
        .groupBy("model_name")
        .agg(
            F.count("*").alias("n_outputs"),
            F.count_if(F.isnull("echoed")).alias("n_missing"),
            F.count_if("echoed").alias("n_echoed"),
            F.count_if(~F.col("echoed")).alias("n_not_echoed"),
            F.count_if(F.col("chars") == 0).alias("n_empty"),
            F.avg("chars").alias("mean_completion_chars"),
        )
    )


def get_latest_responses(
    outputs: DataFrame, models: Sequence[str] = COMPARED_MODELS
) -> DataFrame:
    """Return the latest output with a non-null prompt and response for each question and model.

    Null timestamps sort as oldest, and ties go to the highest ``output_id``. Outputs are grouped
    only by ``question_id``, so joining the result to the questions does not shuffle it again.
    """
    output = F.struct("model_name", "generated_at", "output_id", "prompt", "response")
    latest = [F.max(F.when(F.col("model_name") == model, output)) for model in models]
    return (
        outputs.filter(F.col("model_name").isin(*models))
        .dropna(subset=["question_id", "prompt", "response"])
        .groupBy("question_id")
        .agg(F.array(*latest).alias("latest"))
        .select("question_id", F.inline(F.array_compact("latest")))
    )


def side_by_side(
    questions: DataFrame, responses: DataFrame, models: Sequence[str] = COMPARED_MODELS
) -> DataFrame:
    """Return each question with one completion column per model, given at most one response each."""
    model_name = F.col("model_name")
    completion = F.col("completion")
    completion_cols = [
        F.max(F.when(model_name == model, completion)).alias(f"{model}_completion")
        for model in models
    ]
    pivoted = extract_completion(responses).groupBy("question_id").agg(*completion_cols)
    question_texts = questions.select("question_id", F.col("text").alias("question"))
    return question_texts.join(pivoted, "question_id", "left")
