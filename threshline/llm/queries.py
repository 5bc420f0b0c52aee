"""Predefined curation queries over a directory of Parquet tables.

Each query takes ``(spark, sf_dir)`` and applies one operator to a whole table. A constant ending in
``_SQL`` holds the DuckDB reference SQL used to test the query above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline.llm.decontamination import contamination_report
from threshline.llm.encoding import read_tokenizer
from threshline.llm.html_text import extract_main_text
from threshline.llm.impact_search import build_impact_index, quantize, top_k
from threshline.llm.language_id import fit_language_identifier, identify_languages
from threshline.llm.language_model import fit_ngram_model, score_documents
from threshline.llm.licenses import scan_licenses
from threshline.llm.near_duplicates import NearDuplicateConfig, cluster_near_duplicates
from threshline.llm.packing import tokenize_and_chunk, pack_pieces
from threshline.sources.scratch import create_scratch_path
from threshline.sources.tables import get_table_path

PACKING_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, with all its columns."""
    return spark.read.parquet(get_table_path(sf_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds and holding out the rest."""
    docs = table(spark, sf_dir, "documents")
    is_held_out = _in_fold(0, 5)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of three-word shingles."""
    config = NearDuplicateConfig(shingle_words=3, similarity=0.85)
    return cluster_near_duplicates(table(spark, sf_dir, "documents"), config)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which."""
    docs = table(spark, sf_dir, "documents")
    benchmark = table(spark, sf_dir, "benchmark")
    return contamination_report(docs, benchmark)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its character count."""
    return extract_main_text(table(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 inner-product matches for every 20th embedding, quantized to 1/64 steps."""
    vectors = table(spark, sf_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantize("embedding", 64).alias("vector")
    )
    matches = top_k(build_impact_index(vectors), vectors.filter("id % 20 = 0"), k=20)
    return matches.withColumnRenamed("id", "vec_id")


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per license match, or a row with null match fields if a document has none."""
    scanned = scan_licenses(table(spark, sf_dir, "documents"))
    return scanned.select("doc_id", F.inline_outer("matches"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an unpruned trigram model.

    The model is trained on six of seven folds of the documents.
    """
    docs = table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, 7)
    model = fit_ngram_model(
        docs.filter(~is_held_out), create_scratch_path(spark, "model"), min_count=1
    )
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_chunk(
        table(spark, sf_dir, "documents"), read_tokenizer(PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
