"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after one escape from each longer context (method C, with
exclusion). The model is static, so a text's code length is an exact sum over its bytes. The
predicted language is the one that encodes the text in the fewest bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline.config import MIB
from threshline.llm.arrays import (
    find_sorted,
    group_indices,
    row_sums,
    run_offsets,
    take_or_default,
)
from threshline.llm.tasks import (
    Columns,
    CachedBroadcast,
    to_ragged_bytes,
    map_batches,
    iter_slices,
    make_text_udf,
)
from threshline.llm.words import LOW_BYTE_MASKS, sliding_uint64
from threshline.sources.scratch import temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_NGRAM_BATCH_SIZE = 2**22
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class _Level(NamedTuple):
    """The contexts of one length. An n-gram is a context plus one byte, packed little-endian."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A static PPM model for one language, with levels from the empty context to the longest."""

    levels: list[_Level]

    @classmethod
    def from_counts(
        cls, counts_by_depth: list[tuple[np.ndarray, np.ndarray]]
    ) -> ContextTree:
        """Build the tree from the sorted n-grams and their counts at each depth.

        Bytes observed in a context are excluded from the lower-order context that it escapes to.
        This scales all probabilities there by one factor, which is folded into the escape cost.
        """
        levels = []
        for depth, (ngrams, counts) in enumerate(counts_by_depth):
            contexts, context_ids = np.unique(
                ngrams & LOW_BYTE_MASKS[depth], return_inverse=True
            )
            n_distinct = np.bincount(context_ids)
            totals = np.bincount(context_ids, counts) + n_distinct
            if depth == 0:
                suffix_totals = 256
                excluded = np.minimum(n_distinct, 255)
            else:
                lower_ngrams, lower_counts = counts_by_depth[depth - 1]
                suffix_indices = np.searchsorted(lower_ngrams, ngrams >> 8)
                excluded = np.bincount(context_ids, lower_counts[suffix_indices])
                suffix_totals = lower_totals[
                    np.searchsorted(levels[-1].contexts, contexts >> 8)
                ]
            escape_weights = (
                n_distinct / totals * suffix_totals / (suffix_totals - excluded)
            )
            bits = np.log2(totals[context_ids] / counts)
            levels.append(_Level(ngrams, bits, contexts, -np.log2(escape_weights)))
            lower_totals = totals
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost in bits of each sorted n-gram's last byte, given its context."""
        if not self.levels:
            return np.full(len(ngrams), 8.0)
        *lower_levels, level = self.levels
        indices = find_sorted(level.grams, ngrams)
        unseen = ngrams[indices < 0]
        context_ids = find_sorted(
            level.contexts, unseen & LOW_BYTE_MASKS[len(lower_levels)]
        )
        offsets = run_offsets(unseen >> 8)
        lower_bits = ContextTree(lower_levels).code_lengths(unseen[offsets[:-1]] >> 8)
        bits = take_or_default(level.gram_bits, indices, 0)
        bits[indices < 0] = take_or_default(
            level.escape_bits, context_ids, 0
        ) + lower_bits.repeat(np.diff(offsets))
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, with one column per language."""
        ngrams, offsets = _extract_max_order_ngrams(texts, self.order)
        bits = np.zeros((len(texts), len(self.trees)))
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            encoded = pa.array(
                ngrams[start : start + _NGRAM_BATCH_SIZE]
            ).dictionary_encode()
            unique_ngrams, ranks = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            indices = pa.array(ranks).take(encoded.indices).to_numpy()
            batch_offsets = np.clip(offsets - start, 0, len(indices))
            for column, tree in zip(bits.T, self.trees.values()):
                column += row_sums(
                    tree.code_lengths(unique_ngrams).take(indices), batch_offsets
                )
        return bits

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for a text column.

        The score is the predicted language's posterior probability under a uniform prior. Ties go
        to the first language by name. Texts that are null or have no letters get ``und`` with a
        score of 0 and null ``bits_per_byte``, as do all texts if the model has no languages.
        """
        broadcast = CachedBroadcast(spark, self)
        return make_text_udf(
            lambda texts: broadcast.value._predict(texts), _PREDICTION_SCHEMA
        )(text)

    def _predict(self, texts: pa.Array) -> Columns:
        if not self.trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        n_bytes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
        return (
            pc.if_else(
                has_letter,
                pa.array(self.trees.keys()).take(bits.argmin(1)),
                UNDETERMINED,
            ),
            pc.if_else(
                has_letter, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1), 0.0
            ),
            pc.if_else(has_letter, min_bits / n_bytes, None),
        )


def _extract_max_order_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with its ``order`` preceding bytes, padding with 0xFF (invalid in UTF-8)."""
    data, offsets = to_ragged_bytes(pc.ascii_lower(texts))
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    ngrams = sliding_uint64(padded)[: len(data)] & LOW_BYTE_MASKS[order + 1]
    for pos in range(order):
        ngrams[offsets[:-1][np.diff(offsets) > pos] + pos] |= LOW_BYTE_MASKS[
            order - pos
        ]
    return ngrams, offsets


def fit_language_identifier(
    train_df: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 * MIB,
    max_grams: int = 2_000_000,
) -> LanguageIdentifier:
    """Fit a model on the ``text`` and ``lang`` columns, skipping null labels and empty texts.

    Each language is trained on a deterministic, deduplicated sample of about ``sample_bytes`` of
    whole texts. The ``max_grams`` budget is split equally between languages, and each keeps its
    most frequent n-grams, so a tree is deep only where the data is dense. This limits the model,
    which is broadcast to every executor, to 32 bytes per n-gram.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"order must be from 0 to 6, not {order}")
    valid_df = train_df.select("lang", "text").filter("lang IS NOT NULL AND text != ''")
    lang_sizes = (
        valid_df.groupBy("lang")
        .agg(F.sum(F.octet_length("text")))
        .head(MAX_LANGUAGES + 1)
    )
    if len(lang_sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_sizes:
        return LanguageIdentifier(order, {})

    languages, n_bytes = zip(*sorted(lang_sizes))
    lang_id = (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast("int")
    sample_rate = F.lit([sample_bytes / n for n in n_bytes])[lang_id]
    sample_df = (
        valid_df.filter(F.pmod(F.xxhash64("text"), F.lit(2**53)) < sample_rate * 2**53)
        .select(lang_id.alias("language"), "text")
        .distinct()
    )
    with temporary_tables(train_df.sparkSession) as materialize:
        counts_df = materialize(_count_ngrams(sample_df, order))
        pruned_table = (
            _prune_ngrams(counts_df, len(languages), max_grams)
            .toArrow()
            .sort_by("gram")
        )
    lang_ids, depths, ngrams, counts = (
        column.to_numpy() for column in pruned_table.columns
    )
    trees = {}
    for lang_index, rows in group_indices(lang_ids):
        levels = (rows[depths[rows] == depth] for depth in range(order + 1))
        counts_by_depth = [
            (ngrams[level].astype(np.uint64), counts[level]) for level in levels
        ]
        trees[languages[lang_index]] = ContextTree.from_counts(counts_by_depth)
    return LanguageIdentifier(order, trees)


def _count_ngrams(sample_df: DataFrame, order: int) -> DataFrame:
    """Count the n-grams at every depth, returning rows of ``language, depth, gram, n``."""

    def count_partition(batches):
        for lang_ids, texts in iter_slices(batches):
            for lang_id, rows in group_indices(lang_ids.to_numpy()):
                ngrams, _ = _extract_max_order_ngrams(texts.take(rows), order)
                ngrams, counts = np.unique(ngrams, return_counts=True)
                yield np.full(len(ngrams), lang_id), ngrams.view(np.int64), counts

    max_order_df = (
        map_batches(sample_df, count_partition, "language int, gram bigint, n bigint")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    suffixes = F.array(
        [F.shiftright("gram", 8 * (order - depth)) for depth in range(order + 1)]
    )
    return (
        max_order_df.select(
            "language", F.posexplode(suffixes).alias("depth", "gram"), "n"
        )
        .groupBy("language", "depth", "gram")
        .agg(F.sum("n").alias("n"))
    )


def _prune_ngrams(counts_df: DataFrame, n_languages: int, max_grams: int) -> DataFrame:
    """Keep each language's top n-gram buckets that fit within its share of ``max_grams``.

    Buckets are ranked by log-scaled count and then by depth, so an n-gram's suffixes rank above it.
    """
    bucket_col = 8 * F.floor(16 * F.log2("n")) - F.col("depth")
    budgets = [max_grams // n_languages] * n_languages
    min_buckets = [2**31 - 1] * n_languages
    for lang_id, bucket, size in sorted(
        counts_df.groupBy("language", bucket_col).count().collect()
    )[::-1]:
        budgets[lang_id] -= size
        if budgets[lang_id] >= 0:
            min_buckets[lang_id] = bucket
    return counts_df.filter(bucket_col >= F.lit(min_buckets)[F.col("language")])


def identify_languages(docs_df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return each row's ``doc_id`` and :meth:`LanguageIdentifier.predict` fields without a shuffle.

    Predictions depend only on ``text``. Null and duplicate ids pass through.
    """
    prediction = identifier.predict(docs_df.sparkSession, "text").alias("prediction")
    return docs_df.select("doc_id", prediction).select("doc_id", "prediction.*")


def filter_by_language(
    docs_df: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = 0.65,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to every language in the model. Rows are returned unchanged.
    """
    prediction = identifier.predict(docs_df.sparkSession, "text")
    allowed = set(identifier.trees if languages is None else languages) - {UNDETERMINED}
    return docs_df.filter(
        prediction.lang_pred.isin(sorted(allowed)) & (prediction.score >= min_score)
    )
