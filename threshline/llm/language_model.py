"""Train an n-gram language model on a corpus and score documents by their log probability.

The model is a directory with two sharded tables: the vocabulary, with each word's id and exact
count, and the tries. Windows of ``order`` tokens are sharded across tries by their first word. To
limit skew, windows with a frequent first word are also sharded by the second, those with a frequent
bigram by the third, and so on. Scores do not depend on the sharding.

Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. The
end token also serves as the context of a document's first word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline.config import MIB
from threshline.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    mix64,
    downcast_unsigned,
    row_sums,
    take_or_default,
)
from threshline.llm.frequent_contexts import (
    ContextLevel,
    FrequentContexts,
    with_probabilities,
)
from threshline.llm.ngram_trie import NO_WORD, PROBABILITIES, NgramTrie
from threshline.llm.sharded_tables import (
    Arrays,
    Batches,
    BlockSource,
    ShardedTable,
    aggregate_into_shards,
    join_by_shuffle,
    join_map_side,
    serialize_blocks,
    sum_counts_by_key,
    deserialize_blocks,
)
from threshline.llm.tasks import Columns, map_batches, iter_slices
from threshline.llm.words import split_on_whitespace
from threshline.operators.joins import BROADCAST_LIMIT_BYTES
from threshline.session import get_shuffle_partitions
from threshline.sources import filesystem as fs
from threshline.sources.publishing import list_published_runs, publishing
from threshline.sources.scratch import (
    Materializer,
    materialize,
    temporary_shuffles,
    temporary_tables,
)

_END_TOKEN = 0
_BLOCK_BYTES = 4 * MIB
_MAX_FREQUENT_PER_LEVEL = 2**20
# Skew thresholds, in multiples of shard size. Higher for longer contexts, which cost an extra pass.
_SPREAD_WORDS_FROM, _SPREAD_LONGER_FROM = 1 / 8, 8
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """A persisted model. ``n_tokens`` and ``n_words`` count total and distinct training tokens."""

    folder: str
    order: int
    n_tokens: int = 0
    n_words: int = 0
    word_shards: int = 1
    word_bytes: int = 0
    trie_shards: int = 1
    trie_bytes: int = 0
    frequent: list[ContextLevel] = field(default_factory=list)

    def vocabulary(self) -> ShardedTable:
        """Return the table that maps each distinct word in a block to its id and count."""
        return ShardedTable(
            f"{self.folder}/words",
            self.word_shards,
            keys_of=lambda block: [_DocumentBlock(*block).words],
            hash_of=lambda keys: mix64(keys[0]),
            reader=_make_word_lookup,
        )

    def tries(self) -> ShardedTable:
        """Return the table of probability codes for the window starting just before each token."""
        frequent_contexts = FrequentContexts(self.frequent)
        order = self.order

        def make_trie_lookup(trie_arrays: Arrays) -> Callable[[Arrays], Arrays]:
            trie = NgramTrie(trie_arrays)
            return lambda windows: frequent_contexts.corrected(
                trie.look_up(windows), windows
            )

        return ShardedTable(
            f"{self.folder}/trie",
            self.trie_shards,
            keys_of=lambda block: _DocumentBlock(*block).windows(order),
            hash_of=frequent_contexts.shard_hashes,
            reader=make_trie_lookup,
        )


def load_ngram_model(spark: SparkSession, model_path: str) -> NgramModel:
    """Load the latest model published by :func:`fit_ngram_model`."""
    if not (runs := list_published_runs(spark, model_path)):
        raise FileNotFoundError(f"there is no model at {model_path}")
    return NgramModel(
        **runs[0].facts | {"folder": fs.qualify_path(spark, runs[0].folder)}
    )


class _DocumentBlock:
    """Named access to a block's arrays. Each join with a table appends more arrays."""

    def __init__(self, *arrays: np.ndarray) -> None:
        self.doc_ids, self.lacks_id, self.n_tokens, self.places, self.words = arrays[:5]
        self.word_ids, self.word_counts = arrays[5:7] or (None, None)
        self.codes = arrays[7:]
        self.bounds = lengths_to_offsets(self.n_tokens)

    def windows(self, order: int) -> Arrays:
        """Return a window of ``order`` word ids per token, starting at the previous token."""
        token_ids = downcast_unsigned(self.word_ids)[self.places]
        windows = [np.roll(token_ids, 1), token_ids]
        for _ in range(order - 2):
            windows.append(np.roll(windows[-1], -1))
            windows[-1][self.bounds[1:] - 1] = NO_WORD
        return windows


def _build_blocks(docs: DataFrame) -> BlockSource:
    def tokenize(batches: Batches) -> Iterator[Arrays]:
        for doc_ids, texts in iter_slices(batches, _BLOCK_BYTES):
            words = split_on_whitespace(texts)
            tokens = pa.array(np.insert(words.hashes, words.bounds[1:], _END_TOKEN))
            encoded = tokens.dictionary_encode()
            yield [
                doc_ids.fill_null(0).to_numpy(),
                doc_ids.is_null().cast(pa.uint8()).to_numpy(),
                np.diff(words.bounds) + 1,
                encoded.indices.to_numpy(),
                encoded.dictionary.to_numpy(),
            ]

    return BlockSource(docs.select(F.col("doc_id").cast("bigint"), "text"), tokenize)


def _make_word_lookup(arrays: Arrays) -> Callable[[Arrays], Arrays]:
    word_hashes, ids, counts = arrays

    def look_up(keys: Arrays) -> Arrays:
        sort_order = np.argsort(keys[0])
        indices = np.empty_like(sort_order)
        indices[sort_order] = find_sorted(word_hashes, keys[0][sort_order])
        return [
            take_or_default(ids, indices, NO_WORD),
            take_or_default(counts, indices, 0),
        ]

    return look_up


def _clear_word_hashes(blocks: BlockSource) -> BlockSource:
    """Clear the word hashes, which take up a third of a block and are redundant once it has ids."""
    df, read = blocks
    return BlockSource(
        df, lambda batches: ([*b[:4], b[4][:0], *b[5:]] for b in read(batches))
    )


def _build_word_id_blocks(
    docs: DataFrame, model: NgramModel, mapped_bytes: int, materializer: Materializer
) -> BlockSource:
    blocks = _build_blocks(docs)
    table = model.vocabulary()
    if model.word_bytes <= mapped_bytes:
        return _clear_word_hashes(join_map_side(blocks, table))
    joined_df = join_by_shuffle(
        blocks,
        table,
        lambda joined: serialize_blocks(_clear_word_hashes(joined)),
        materializer,
    )
    return deserialize_blocks(joined_df)


def fit_ngram_model(
    docs: DataFrame,
    model_path: str,
    order: int = 3,
    discount: float = 0.9,
    min_count: int = 2,
    shard_entries: int = 2**21,
    mapped_bytes: int = BROADCAST_LIMIT_BYTES,
) -> NgramModel:
    """Count all words and n-grams in ``text``, treating null as empty, and publish the model.

    Rows are not deduplicated. N-grams seen fewer than ``min_count`` times are pruned, and their
    probability mass backs off to the shorter context; unigrams are never pruned. ``shard_entries``
    sets the trie shard size; see :func:`score_documents` for ``mapped_bytes``. Neither affects
    the scores.
    """
    if order < 2 or not 0 < discount < min_count:
        raise ValueError(
            "order must be 2 or more, and discount between 0 and min_count"
        )
    spark = docs.sparkSession
    texts_df = docs.select(F.lit(None).alias("doc_id"), "text")
    with (
        publishing(spark, model_path) as run,
        temporary_tables(spark) as materializer,
        temporary_shuffles(spark),
    ):
        run_dir = fs.qualify_path(spark, run.folder)
        model = NgramModel(run_dir, order, word_shards=get_shuffle_partitions(spark))
        skew_threshold = max(_SPREAD_WORDS_FROM * shard_entries, min_count)
        model = _build_vocabulary(
            model, _build_blocks(texts_df), skew_threshold, materializer
        )
        model = replace(
            model, trie_shards=max(math.ceil(model.n_tokens / shard_entries), 1)
        )
        blocks = _build_word_id_blocks(texts_df, model, mapped_bytes, materializer)
        skew_threshold = max(_SPREAD_LONGER_FROM * shard_entries, min_count)
        model = _extend_frequent_contexts(model, blocks, skew_threshold)
        model = _build_tries(model, blocks, discount, min_count)
        run.facts.update(asdict(model))
    return model


def _with_context_level(model: NgramModel, counts_df: DataFrame) -> NgramModel:
    """Append a level of frequent contexts from the ``key, n`` rows, if there are any."""
    rows = sorted(counts_df.orderBy(F.desc("n"), "key").head(_MAX_FREQUENT_PER_LEVEL))
    level = ContextLevel([row.key for row in rows], [row.n for row in rows], [], [])
    return replace(model, frequent=[*model.frequent, level]) if rows else model


def _build_vocabulary(
    model: NgramModel,
    blocks: BlockSource,
    skew_threshold: float,
    materializer: Materializer,
) -> NgramModel:
    """Write the vocabulary. Shards interleave ids by frequency, so common words get small ids."""
    table = model.vocabulary()

    def count_words(block: Arrays) -> Arrays:
        doc_block = _DocumentBlock(*block)
        return [doc_block.words, downcast_unsigned(np.bincount(doc_block.places))]

    def write_shard(shard: int, keys: Arrays, counts: np.ndarray) -> Columns:
        ids = np.empty(len(counts), np.int64)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(len(ids)) * table.n_shards + shard + 1
        )
        n_bytes = table.save(
            shard,
            [
                keys[0].astype(np.uint64),
                downcast_unsigned(ids),
                downcast_unsigned(counts),
            ],
        )
        frequent_words = np.column_stack([ids, counts])[
            counts >= skew_threshold
        ].tolist()
        return [counts.sum()], [len(ids)], [n_bytes], [list(map(tuple, frequent_words))]

    totals_schema = "n_tokens bigint, n_words bigint, word_bytes bigint"
    schema = f"{totals_schema}, frequent array<struct<key: bigint, n: bigint>>"
    stats_df = materializer(
        aggregate_into_shards(blocks, table, 1, count_words, write_shard, schema)
    )
    totals = stats_df.agg(
        *[F.sum(name).alias(name) for name in stats_df.columns[:-1]]
    ).first()
    return _with_context_level(
        replace(model, **totals.asDict()), stats_df.select(F.inline("frequent"))
    )


def _extend_frequent_contexts(
    model: NgramModel, blocks: BlockSource, skew_threshold: float
) -> NgramModel:
    """Recursively add frequent contexts that are one word longer, until no more can qualify."""
    if not 0 < len(model.frequent) < model.order - 1:
        return model
    if max(model.frequent[-1].counts) < skew_threshold:
        return model
    frequent_contexts = FrequentContexts(model.frequent)
    table = model.tries()

    def count_candidates(block: Arrays) -> Arrays:
        keys = frequent_contexts.longer_candidates(table.keys_of(block)).view(np.uint64)
        return sum_counts_by_key([keys], np.ones(len(keys), np.uint8))

    def filter_frequent(_shard: int, keys: Arrays, counts: np.ndarray) -> Columns:
        return (
            keys[0][counts >= skew_threshold].astype(np.int64),
            counts[counts >= skew_threshold],
        )

    counts_df = aggregate_into_shards(
        blocks,
        model.vocabulary(),
        1,
        count_candidates,
        filter_frequent,
        "key long, n long",
    )
    extended = _with_context_level(model, counts_df)
    return (
        model
        if extended is model
        else _extend_frequent_contexts(extended, blocks, skew_threshold)
    )


def _build_tries(
    model: NgramModel, blocks: BlockSource, discount: float, min_count: int
) -> NgramModel:
    """Write the tries and sum each frequent context's successor probability mass across shards."""
    frequent_contexts = FrequentContexts(model.frequent)
    table = model.tries()

    def count_windows(block: Arrays) -> Arrays:
        windows = table.keys_of(block)
        return sum_counts_by_key(windows, np.ones(len(windows[0]), np.uint8))

    def write_shard(shard: int, windows: Arrays, counts: np.ndarray) -> Columns:
        global_counts = frequent_contexts.whole_counts(windows)
        trie_arrays, contexts = NgramTrie.encode(
            windows, counts, global_counts, discount, min_count
        )
        rows = [(-1, -1, 0.0, table.save(shard, trie_arrays))]
        for depth, (indices, (starts, masses)) in enumerate(
            zip(frequent_contexts.locate(windows), contexts)
        ):
            is_frequent = indices[starts] >= 0
            rows += [
                (depth, *pair, 0)
                for pair in zip(indices[starts[is_frequent]], masses[is_frequent])
            ]
        return list(zip(*rows))

    schema = "depth int, place bigint, given double, n_bytes bigint"
    stats_df = aggregate_into_shards(
        blocks, table, model.order, count_windows, write_shard, schema
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    agg_exprs = F.sum(F.col("given").cast("decimal(20, 18)")), F.sum("n_bytes")
    (*_, n_bytes), *context_totals = sorted(
        stats_df.groupBy("depth", "place").agg(*agg_exprs).collect()
    )
    masses = [np.zeros(len(level.keys)) for level in model.frequent]
    for depth, index, mass, _ in context_totals:
        masses[depth][index] = mass
    levels = with_probabilities(model.frequent, masses, discount)
    return replace(model, trie_bytes=n_bytes, frequent=levels)


def score_documents(
    docs: DataFrame, model: NgramModel, mapped_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for each ``doc_id, text`` row.

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same under the
    unigram model, which uses add-one smoothing and a single entry for all out-of-vocabulary words.
    Null or empty text is scored as just the end token. A model trained on an empty corpus gives 0
    for both scores. Null and duplicate ids pass through, and other columns are ignored.

    A vocabulary or single-shard trie of at most ``mapped_bytes`` uses a map-side join, avoiding a
    shuffle. Anything else uses a shuffle join, so that a task holds one trie at a time. The scores
    are the same, but they are then computed and materialized eagerly.
    """

    def score_blocks(blocks: BlockSource) -> DataFrame:
        df, read = blocks
        return map_batches(
            df,
            lambda batches: (_score_block(b, model) for b in read(batches)),
            _SCORES_SCHEMA,
        )

    if model.trie_shards == 1 and model.trie_bytes <= mapped_bytes:
        blocks = _build_word_id_blocks(docs, model, mapped_bytes, materialize)
        return score_blocks(join_map_side(blocks, model.tries()))
    with temporary_tables(docs.sparkSession) as materializer:
        blocks = _build_word_id_blocks(docs, model, mapped_bytes, materializer)
        return join_by_shuffle(blocks, model.tries(), score_blocks, materialize)


def _score_block(block: Arrays, model: NgramModel) -> Columns:
    doc_block = _DocumentBlock(*block)
    word_indices = doc_block.places
    offsets = doc_block.bounds
    unigram_probs = (doc_block.word_counts + 1.0) / (model.n_tokens + model.n_words + 1)
    token_probs = unigram_probs[word_indices]
    # Windows stop at the document boundary; beyond it, the probability is 0 and the backoff is 1.
    for shift in range(model.order - 1):
        backoff_codes, prob_codes = (
            np.roll(codes, shift) for codes in doc_block.codes[2 * shift :][:2]
        )
        token_probs = (
            PROBABILITIES[prob_codes] + PROBABILITIES[backoff_codes] * token_probs
        )
    return (
        pa.array(doc_block.doc_ids, mask=doc_block.lacks_id > 0),
        doc_block.n_tokens,
        row_sums((doc_block.word_counts > 0)[word_indices], offsets),
        row_sums(np.log10(unigram_probs)[word_indices], offsets),
        row_sums(np.log10(token_probs), offsets),
    )
