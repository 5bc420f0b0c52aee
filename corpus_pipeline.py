"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output documents, and the data directory.
Its result is materialized as Parquet on shared storage and read back, so no stage is recomputed
and losing an executor only requires retrying its running tasks.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from threshline.llm.decontamination import drop_contaminated
from threshline.llm.encoding import read_tokenizer
from threshline.llm.language_id import fit_language_identifier, filter_by_language
from threshline.llm.near_duplicates import drop_near_duplicates
from threshline.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from threshline.llm.queries import PACKING_TOKENIZER, table
from threshline.session import get_session
from threshline.sources.publishing import publishing
from threshline.sources.scratch import materialize, temporary_tables
from threshline.sources.tables import save_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the labelled data."""
    return filter_by_language(docs, fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a training sequence."""
    return pack_pieces(tokenize_and_chunk(docs, read_tokenizer(PACKING_TOKENIZER)))


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed chunks."""
    docs = table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_tables(spark) as write_temp_table:
        for stage in filter_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    """Build training sequences from a data directory's documents and publish them as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("destination", help="folder for the sequences")
    args = parser.parse_args(argv)
    spark = get_session("corpus pipeline")
    with publishing(spark, args.destination) as output:
        n_sequences = save_parquet(
            assemble_sequences(run(spark, args.data_dir)), output.folder
        )
    print(f"Wrote {n_sequences:,} sequences to {output.folder}")


if __name__ == "__main__":
    main()
