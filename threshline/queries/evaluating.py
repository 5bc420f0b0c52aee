"""Queries that build evaluation prompts and analyze model responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threshline.operators import evaluation
from threshline.plans import compare
from threshline.sources.scratch import create_scratch_path
from threshline.sources.tables import read_table

_COMPLETION_SQL = "substr(response, length(prompt) + 1, 200) AS completion"


def build_eval_prompts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each evaluation question with the inference prompt template."""
    questions = read_table(spark, sf_dir, "eval_questions")
    return evaluation.build_eval_prompts(questions).select("question_id", "prompt")


BUILD_EVAL_PROMPTS_SQL = r"""
SELECT question_id,
       E'Below is a tech support question. Write a clear and helpful response.\n\n### Question:\n'
           || text || E'\n\n### Answer:' AS prompt
FROM eval_questions
"""


def extract_completions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip the echoed prompt from each logged response and truncate the completion."""
    completions = evaluation.extract_completion(
        read_table(spark, sf_dir, "model_outputs")
    )
    return completions.select("output_id", "question_id", "model_name", "completion")


EXTRACT_COMPLETIONS_SQL = f"""
SELECT output_id, question_id, model_name, {_COMPLETION_SQL} FROM model_outputs
"""


def completion_stats_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many responses echo the prompt, and the mean completion length, per model."""
    return evaluation.compute_completion_stats(
        read_table(spark, sf_dir, "model_outputs")
    )


COMPLETION_STATS_BY_MODEL_SQL = """
SELECT model_name, count(*) AS n_outputs,
       count(*) FILTER (prompt IS NULL OR response IS NULL) AS n_missing,
       count(*) FILTER (starts_with(response, prompt)) AS n_echoed,
       count(*) FILTER (NOT starts_with(response, prompt)) AS n_not_echoed,
       count(*) FILTER (response = prompt) AS n_empty,
       avg(length(response) - length(prompt)) FILTER (starts_with(response, prompt))
           AS mean_completion_chars
FROM (SELECT DISTINCT ON (output_id) * FROM model_outputs)
GROUP BY model_name
"""


def compare_model_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each question to its latest completions from the base and tuned models."""
    questions = read_table(spark, sf_dir, "eval_questions")
    outputs = read_table(spark, sf_dir, "model_outputs")
    return compare.compare_model_responses(
        questions, outputs, create_scratch_path(spark, "responses")
    )


COMPARE_MODEL_RESPONSES_SQL = f"""
WITH newest AS (
    SELECT question_id, model_name, {_COMPLETION_SQL}
    FROM model_outputs
    WHERE prompt IS NOT NULL AND response IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY question_id, model_name ORDER BY generated_at DESC NULLS LAST, output_id DESC
    ) = 1
)
SELECT question_id, text AS question,
       base.completion AS base_completion, tuned.completion AS tuned_completion
FROM eval_questions
LEFT JOIN (SELECT * FROM newest WHERE model_name = 'base') AS base USING (question_id)
LEFT JOIN (SELECT * FROM newest WHERE model_name = 'tuned') AS tuned USING (question_id)
"""
