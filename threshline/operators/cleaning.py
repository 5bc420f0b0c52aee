"""Row-level cleaning transformations. All are shuffle-free and support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshline.config import (
    FEED_MIN_CHARS_EXCLUSIVE,
    FEED_MAX_CHARS,
    MAX_TOKENS,
    MIN_TOKENS,
    TOKEN_FACTOR,
    TRAIN_TEMPLATE,
    Template,
    Whitespace,
)
from threshline.functions.columns import ColumnNames, as_list
from threshline.functions.text import (
    estimated_tokens,
    has_content,
    in_template,
    is_longer_than,
    strip,
)


def project_raw(df: DataFrame, keep: ColumnNames = ()) -> DataFrame:
    """Select the columns in ``keep``, then ``id``, ``text`` and ``created`` as strings."""
    raw_cols = [F.col(name).cast("string") for name in ("id", "text", "created")]
    return df.select(*as_list(keep), *raw_cols)


def drop_null_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Drop rows whose text is null."""
    return df.filter(F.isnotnull(col))


def drop_blank_text(
    df: DataFrame, col: str = "text", whitespace: Whitespace = "space"
) -> DataFrame:
    """Drop rows whose text is null, empty or only whitespace."""
    return drop_null_text(df, col).filter(has_content(col, whitespace))


def normalize_text(
    df: DataFrame, col: str = "text", whitespace: Whitespace = "space"
) -> DataFrame:
    """Trim leading and trailing whitespace, preserving case and internal whitespace."""
    return df.withColumn(col, strip(col, whitespace))


def estimate_tokens(
    df: DataFrame,
    col: str = "text",
    whitespace: Whitespace = "space",
    factor: float = TOKEN_FACTOR,
) -> DataFrame:
    """Add ``total_tokens``, a token count estimated without a tokenizer; null for blank text."""
    return df.withColumn("total_tokens", estimated_tokens(col, whitespace, factor))


def clean_texts(df: DataFrame, whitespace: Whitespace = "space") -> DataFrame:
    """Drop blank texts, then trim whitespace and estimate token counts."""
    return (
        df.transform(drop_blank_text, whitespace=whitespace)
        .transform(normalize_text, whitespace=whitespace)
        .transform(estimate_tokens, whitespace=whitespace)
    )


def filter_token_range(
    df: DataFrame, low: int = MIN_TOKENS, high: int = MAX_TOKENS
) -> DataFrame:
    """Keep rows whose ``total_tokens`` is between ``low`` and ``high``, inclusive."""
    return df.filter(F.col("total_tokens").between(low, high))


def filter_min_chars(
    df: DataFrame, longer_than: int = FEED_MIN_CHARS_EXCLUSIVE, col: str = "text"
) -> DataFrame:
    """Keep rows whose stripped text is strictly longer than the limit. The text is unchanged."""
    return df.filter(is_longer_than(col, longer_than))


def truncate_chars(
    df: DataFrame, max_chars: int = FEED_MAX_CHARS, col: str = "text"
) -> DataFrame:
    """Truncate the text to ``max_chars`` code points, including any leading whitespace."""
    return df.withColumn(col, F.substring(col, 1, max_chars))


def apply_template(df: DataFrame, template: Template = TRAIN_TEMPLATE) -> DataFrame:
    """Add ``formatted_text`` by wrapping the text in the training prompt template."""
    return df.withColumn("formatted_text", in_template("text", template))


def project_output(df: DataFrame, keep: ColumnNames = "id") -> DataFrame:
    """Select the final output columns, including ``split`` if present."""
    split_cols = ["split"] if "split" in df.columns else []
    return df.select(
        *as_list(keep), "text", "formatted_text", "total_tokens", *split_cols
    )
