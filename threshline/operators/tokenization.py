"""Tokenize texts with a supplied subword tokenizer and evaluate the token count estimate."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline.config import MAX_TOKENS, MIB, REPRODUCIBLE, TOKEN_FACTOR, PrepareConfig
from threshline.functions.subwords import BatchEncoder, PretrainedEncoder
from threshline.functions.words import slice_batches
from threshline.operators.cleaning import drop_blank_text, drop_null_text
from threshline.operators.preparation import estimate_record_tokens
from threshline.sources import filesystem as fs

# Every task loads the tokenizer into memory. The largest published tokenizers are about a quarter
# of these limits.
MAX_TOKENIZER_ROWS = 1_000_000
MAX_TOKENIZER_BYTES = 128 * MIB


def _collect_bounded(table: DataFrame) -> list[tuple]:
    rows = table.limit(MAX_TOKENIZER_ROWS + 1).collect()
    if len(rows) > MAX_TOKENIZER_ROWS:
        raise ValueError(
            f"a tokenizer table may have at most {MAX_TOKENIZER_ROWS:,} rows"
        )
    return rows


class Tokenizer(ABC):
    """Base class for tokenizers that encode a text column as token ids."""

    @abstractmethod
    def encoder_factory(self) -> Callable[[], BatchEncoder | PretrainedEncoder]:
        """Return a picklable factory that each task calls to build its encoder."""

    def encode(self, text: Column | str, max_length: int) -> Column:
        """Return a struct of the first ``max_length`` token ids and the word and subword counts.

        The full text is tokenized in Arrow batches, without a shuffle. Only the text column is
        sent from the JVM to the Python workers.
        """
        create_encoder = self.encoder_factory()

        @F.arrow_udf("n_words bigint, n_pieces bigint, input_ids array<bigint>")
        def encode_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = create_encoder()
            for texts in slice_batches(batches):
                yield encoder.encode(texts, max_length)

        return encode_subwords(text)

    def measure(self, text: Column | str) -> Column:
        """Count words and subwords like :meth:`encode`, without building token ids."""
        return self.encode(text, max_length=0)


@dataclass(frozen=True)
class SubwordTokenizer(Tokenizer):
    """A BPE tokenizer with merges in rank order and a vocabulary. Unknown subwords get id 0."""

    merges: list[tuple[str, str]]
    vocabulary: dict[str, int]

    @classmethod
    def from_tables(
        cls, merges: DataFrame, vocabulary: DataFrame | None = None
    ) -> SubwordTokenizer:
        """Load ``(merge_rank, left_token, right_token)`` and ``(token_id, token)`` rows.

        The vocabulary is not needed to count subwords. Duplicate tokens keep their lowest id.
        """
        merge_rows = sorted(
            _collect_bounded(merges.select("merge_rank", "left_token", "right_token"))
        )
        vocab_rows = (
            []
            if vocabulary is None
            else _collect_bounded(vocabulary.select("token", "token_id"))
        )
        return cls(
            [(left, right) for _, left, right in merge_rows],
            dict(sorted(vocab_rows, reverse=True)),
        )

    def encoder_factory(self) -> Callable[[], BatchEncoder]:
        return partial(BatchEncoder, self.merges, self.vocabulary)


@dataclass(frozen=True)
class PretrainedTokenizer(Tokenizer):
    """The ``tokenizer.json`` that comes with a published model."""

    definition: str

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> PretrainedTokenizer:
        """Load the tokenizer definition from any file system that Spark can access."""
        if fs.get_total_bytes(spark, path) > MAX_TOKENIZER_BYTES:
            raise ValueError(
                f"a tokenizer file may have at most {MAX_TOKENIZER_BYTES:,} bytes"
            )
        return cls(fs.read_text(spark, path))

    def encoder_factory(self) -> Callable[[], PretrainedEncoder]:
        return partial(PretrainedEncoder, self.definition)


def tokenize_corpus(
    df: DataFrame, tokenizer: Tokenizer, col: str = "text", max_length: int = MAX_TOKENS
) -> DataFrame:
    """Add ``input_ids``, their count ``n_tokens``, and a ``truncated`` flag.

    Rows with null text are dropped. Sequences are truncated to ``max_length`` and not padded.
    """
    encoded = F.col("_encoded")
    return (
        drop_null_text(df, col)
        .withColumn("_encoded", tokenizer.encode(col, max_length))
        .select(
            *df.columns,
            encoded["input_ids"].alias("input_ids"),
            F.size(encoded["input_ids"]).alias("n_tokens"),
            (encoded["n_pieces"] > max_length).alias("truncated"),
        )
    )


def token_estimate_error(
    records: DataFrame, tokenizer: Tokenizer, config: PrepareConfig = REPRODUCIBLE
) -> DataFrame:
    """Compare estimated and actual token counts, grouped by the length filter band of each."""

    def classify_length(name: str) -> Column:
        return (
            F.when(F.col(name) < config.min_tokens, "short")
            .when(F.col(name) > config.max_tokens, "long")
            .otherwise("in_range")
            .alias(f"{name}_band")
        )

    lengths = drop_blank_text(records, whitespace=config.whitespace).select(
        estimate_record_tokens(config).alias("estimate"),
        tokenizer.measure("text")["n_pieces"].alias("actual"),
    )
    return lengths.groupBy(classify_length("estimate"), classify_length("actual")).agg(
        F.count("*").alias("n_texts"),
        F.sum("estimate").alias("estimated_tokens"),
        F.sum("actual").alias("actual_tokens"),
        F.avg(F.abs(F.col("estimate") - F.col("actual"))).alias("mean_abs_error"),
    )


def fit_token_factor(
    records: DataFrame, tokenizer: Tokenizer, baseline_factor: float = TOKEN_FACTOR
) -> DataFrame:
    """Fit subwords per word by least squares through the origin.

    Also reports the RMSE of the fitted factor and of ``baseline_factor``. All results derive from
    four sums, so the corpus is tokenized only once.
    """
    counts = drop_blank_text(records, whitespace="unicode").select(
        tokenizer.measure("text").alias("counts")
    )
    words, subwords = (
        F.col("counts")[name].cast("double") for name in ("n_words", "n_pieces")
    )
    factor = F.sum(words * subwords) / F.sum(words * words)
    baseline_sse = F.sum((subwords - baseline_factor * words) ** 2)
    fitted_sse = F.sum(subwords * subwords) - factor * F.sum(words * subwords)
    # Clamp to guard against floating-point error: the true minimum is in [0, baseline_sse].
    fitted_sse = F.least(F.greatest(fitted_sse, F.lit(0.0)), baseline_sse)
    return counts.agg(
        F.count("*").alias("n_texts"),
        factor.alias("factor"),
        F.sqrt(F.try_divide(fitted_sse, F.count("*"))).alias("rmse_fitted"),
        F.sqrt(F.try_divide(baseline_sse, F.count("*"))).alias("rmse_default"),
    )
