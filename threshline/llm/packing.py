"""Pack tokenized documents into as few training sequences as possible, without unnecessary splits.

Packing is global, but only the histogram of piece lengths is collected to the driver. The resulting
plan assigns a slot to the n-th piece of each length. Spark then ranks the pieces and joins them to
the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threshline.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from threshline.llm.bin_packing import PackingPattern, plan_bins
from threshline.llm.encoding import SLICE_BYTES, TextEncoder
from threshline.llm.tasks import Columns, CachedBroadcast, to_binary_column, map_slices
from threshline.session import get_shuffle_partitions
from threshline.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)
_SALT_BUCKETS_PER_PARTITION = 8


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int = 0,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, with token ids encoded as little-endian uint32.
    Every piece of a document except the last is full. A null or empty text yields only the EOS
    token. Null and duplicate document ids pass through, and other columns are ignored.
    """
    encoder = CachedBroadcast(docs.sparkSession, TextEncoder(tokenizer_json))

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        token_ids, offsets = encoder.value.encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], eos_id).astype("<u4", copy=False)
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        row_indices = parent_indices(n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        starts = piece_indices * capacity
        lengths = np.minimum(n_tokens[row_indices] - starts, capacity)
        return (
            doc_ids.take(row_indices),
            piece_indices,
            starts,
            lengths,
            to_binary_column(token_ids, lengths_to_offsets(lengths)),
        )

    return map_slices(
        docs.select("doc_id", "text"), chunk_batch, _PIECES_SCHEMA, SLICE_BYTES
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in a
    deterministic order, and each duplicate row gets its own slot. Other columns pass through;
    existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every length must be from 1 to {capacity}")

    slots = np.array(
        list(_iter_slots(plan_bins(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    plan = F.broadcast(
        spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T))))
    )
    relative_rank = "(rank - first_rank)"
    return (
        _rank_within_size(pieces, histogram)
        .join(plan, "size")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            f"first_sequence + {relative_rank} div copies AS sequence_id",
            f"first_offset + {relative_rank} % copies * size AS offset",
        )
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and the starting sequence and offset for each size in each pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for size, copies in pattern.content:
            first_rank = assigned_counts[size]
            assigned_counts[size] += copies * pattern.repeats
            yield size, first_rank, assigned_counts[size], copies, sequence_id, offset
            offset += size * copies
        sequence_id += pattern.repeats


def _rank_within_size(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Return each ``row`` with its ``size`` and its zero-based ``rank`` among rows of that size.

    To avoid skew, frequent sizes are salted into buckets that are ranked separately. There are at
    most a few buckets per partition plus one per size, which bounds both broadcast tables.
    """
    spark = pieces.sparkSession
    sizes, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    rows_per_bucket = (
        counts.sum() // (_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))
        + 1
    )
    buckets_per_size = spark.createDataFrame(
        pa.table({"size": sizes, "lanes": -(-counts // rows_per_bucket)})
    )
    salted = (
        pieces.select(F.struct("*").alias("row"), F.col("length").alias("size"))
        .join(F.broadcast(buckets_per_size), "size")
        .withColumn("lane", F.pmod(F.xxhash64("row.doc_id", "row.piece"), "lanes"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("size", "lane").count().withColumn("earlier", preceding_count)
    )
    bucket_window = Window.partitionBy("size", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        salted.withColumn("place", F.row_number().over(bucket_window) - 1)
        .join(F.broadcast(bucket_offsets), ["size", "lane"])
        .select("row", "size", (F.col("earlier") + F.col("place")).alias("rank"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.

    A trainer needs the offsets to mask attention across document boundaries.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
