"""Queries that select and tokenize training texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline.operators import tokenization, training
from threshline.operators.preparation import prepare_corpus
from threshline.operators.profiling import with_site
from threshline.operators.tokenization import SubwordTokenizer
from threshline.plans.feed import write_training_feed, write_training_texts
from threshline.queries import sql
from threshline.sources.scratch import materialize, create_scratch_path
from threshline.sources.tables import read_table, get_table_path


def load_tokenizer(spark: SparkSession, data_dir: str) -> SubwordTokenizer:
    """Load the tokenizer from the merge and vocabulary tables in ``data_dir``."""
    merges = read_table(spark, data_dir, "tokenizer_merges")
    return SubwordTokenizer.from_tables(
        merges, read_table(spark, data_dir, "tokenizer_vocab")
    )


def select_training_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the first 500,000 texts over 50 characters, truncated to 600 characters."""
    source = get_table_path(sf_dir, "upstream_posts")
    return write_training_texts(spark, source, create_scratch_path(spark, "texts"))


SELECT_TRAINING_TEXTS_SQL = f"""
SELECT seq, left(text, 600) AS text
FROM (SELECT * FROM upstream_posts WHERE {sql.EXCEEDS_MIN_CHARS} ORDER BY seq LIMIT 500000)
"""


def select_train_split_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select training texts from the stored train split only, to avoid val and test leakage."""
    train_df = read_table(spark, sf_dir, "stored_examples").filter(
        F.col("folder") == "train"
    )
    return training.select_training_texts(train_df.select("id", "text"), cap=None)


SELECT_TRAIN_SPLIT_TEXTS_SQL = f"""
SELECT id, left(text, 600) AS text
FROM (SELECT * FROM stored_examples WHERE folder = 'train' AND {sql.EXCEEDS_MIN_CHARS})
"""


def truncation_loss_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much training text each site loses to truncation at 600 characters."""
    return training.compute_truncation_loss(
        with_site(read_table(spark, sf_dir, "upstream_posts")), "site"
    )


TRUNCATION_LOSS_BY_SITE_SQL = f"""
SELECT metadata.site AS site, count(*) AS n_texts, count(*) FILTER (length(text) > 600) AS n_cut,
       CAST(sum(length(text)) AS BIGINT) AS chars_in,
       CAST(sum(least(length(text), 600)) AS BIGINT) AS chars_kept,
       chars_kept / chars_in AS kept_share
FROM upstream_posts
WHERE {sql.EXCEEDS_MIN_CHARS}
GROUP BY site
"""


def build_training_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select, truncate and tokenize 31,077 texts for a short training run."""
    source = get_table_path(sf_dir, "upstream_posts")
    tokenizer = load_tokenizer(spark, sf_dir)
    return write_training_feed(
        spark, source, create_scratch_path(spark, "feed"), tokenizer
    )


def training_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-step costs for one epoch over all training texts, at 16 texts per step."""
    posts = read_table(spark, sf_dir, "upstream_posts").select("seq", "text")
    texts = training.select_training_texts(posts, cap=None)
    tokenized = tokenization.tokenize_corpus(texts, load_tokenizer(spark, sf_dir))
    return training.compute_step_costs(
        training.assign_batches(materialize(tokenized.select("seq", "n_tokens")))
    )


def tokenize_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each text as at most 512 token ids with the supplied tokenizer."""
    posts = read_table(spark, sf_dir, "upstream_posts")
    tokenized = tokenization.tokenize_corpus(posts, load_tokenizer(spark, sf_dir))
    return tokenized.select("seq", "input_ids", "n_tokens")


def tokenize_prepared_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize formatted examples, flagging those truncated despite an in-range token estimate."""
    examples = prepare_corpus(read_table(spark, sf_dir, "upstream_posts"), split=False)
    tokenizer = load_tokenizer(spark, sf_dir)
    tokenized = tokenization.tokenize_corpus(examples, tokenizer, "formatted_text")
    return tokenized.select("id", "total_tokens", "input_ids", "truncated")


def token_estimate_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare estimated and actual token counts to measure length filter misclassification."""
    tokenizer = SubwordTokenizer.from_tables(
        read_table(spark, sf_dir, "tokenizer_merges")
    )
    return tokenization.token_estimate_error(
        read_table(spark, sf_dir, "upstream_posts"), tokenizer
    )


def fit_token_factor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit tokens per word for this corpus and tokenizer, to compare with the assumed 1.3."""
    tokenizer = SubwordTokenizer.from_tables(
        read_table(spark, sf_dir, "tokenizer_merges")
    )
    return tokenization.fit_token_factor(
        read_table(spark, sf_dir, "upstream_posts"), tokenizer
    )
