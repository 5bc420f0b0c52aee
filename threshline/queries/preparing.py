"""End-to-end preparation queries, plus standalone cleaning and deduplication steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threshline.config import ORDERED, PrepareConfig
from threshline.operators import cleaning
from threshline.operators.dedup import dedup_any, dedup_first
from threshline.operators.preparation import prepare_corpus
from threshline.operators.profiling import with_site
from threshline.plans import prepare
from threshline.plans.merge import (
    create_prepared_table,
    merge_delivery,
    read_prepared_table,
)
from threshline.queries import sql
from threshline.queries.ingestion import restore_raw_folder
from threshline.sources.scratch import create_scratch_path
from threshline.sources.tables import read_table, get_table_path


def prepare_corpus_reproducible(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare the full corpus with examples and splits reproducible across runs and engines."""
    source = get_table_path(sf_dir, "upstream_posts")
    return prepare.prepare_upstream(
        spark, source, create_scratch_path(spark, "prepared")
    ).examples


PREPARE_CORPUS_REPRODUCIBLE_SQL = f"""
SELECT id, text, {sql.FORMATTED}, total_tokens, {sql.split_of("id")} AS split
FROM {sql.DEDUPLICATED_POSTS}
WHERE {sql.IN_TOKEN_RANGE}
"""


def prepare_raw_jsonl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare raw JSON Lines files, keeping an arbitrary record per id and splitting randomly."""
    raw_path = restore_raw_folder(spark, sf_dir)
    return prepare.prepare_raw_jsonl(
        spark, raw_path, create_scratch_path(spark, "prepared")
    ).examples


def prepare_raw_in_file_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare raw JSON Lines files with the ``ORDERED`` config, keeping the first line per id."""
    raw_path = restore_raw_folder(spark, sf_dir, in_order=True)
    return prepare.prepare_raw_jsonl(
        spark, raw_path, create_scratch_path(spark, "prepared"), ORDERED
    ).examples


_NUMBERED_RECORDS_SQL = f"""(
    SELECT line_no AS seq, doc ->> 'id' AS id, doc ->> 'text' AS text, doc ->> 'created' AS created
    FROM {sql.PARSED_LINES}
)"""
PREPARE_RAW_IN_FILE_ORDER_SQL = f"""
SELECT id, created, text, {sql.FORMATTED}, total_tokens, {sql.exact_split_of("id")} AS split
FROM {sql.first_records_unicode(_NUMBERED_RECORDS_SQL)}
WHERE {sql.IN_TOKEN_RANGE}
"""


def prepare_capped_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare the first 500,000 posts with Unicode whitespace handling and exact split sizes."""
    source = get_table_path(sf_dir, "upstream_posts")
    examples = prepare.prepare_capped(
        spark, source, create_scratch_path(spark, "prepared")
    ).examples
    return examples.select(
        "id", "text", "created", "total_tokens", "formatted_text", "split"
    )


PREPARE_CAPPED_CORPUS_SQL = f"""
SELECT id, text, {sql.CREATED}, total_tokens, {sql.FORMATTED}, {sql.exact_split_of("id")} AS split
FROM {sql.first_records_unicode("(SELECT * FROM upstream_posts ORDER BY seq LIMIT 500000)")}
WHERE {sql.IN_TOKEN_RANGE}
"""


def ingest_and_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the corpus and prepare the raw output in a single restartable job."""
    source = get_table_path(sf_dir, "upstream_posts")
    raw_path = create_scratch_path(spark, "raw")
    output_path = create_scratch_path(spark, "prepared")
    return prepare.ingest_and_prepare(spark, source, raw_path, output_path).examples


INGEST_AND_PREPARE_SQL = f"""
SELECT id, text, {sql.FORMATTED}, total_tokens, {sql.split_of("id")} AS split
FROM {sql.first_records(order="created NULLS LAST, text")}
WHERE {sql.IN_TOKEN_RANGE}
"""


def prepare_by_site_and_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare posts using the composite key (site, id) to avoid cross-site id collisions."""
    posts = with_site(read_table(spark, sf_dir, "upstream_posts"))
    return prepare_corpus(
        posts, PrepareConfig(keys=("site", "id"), carry=("seq",)), split=False
    )


PREPARE_BY_SITE_AND_ID_SQL = f"""
SELECT metadata.site AS site, id, seq, text, {sql.FORMATTED}, total_tokens
FROM {sql.first_records(key="metadata.site, id")}
WHERE {sql.IN_TOKEN_RANGE}
"""


def prepare_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare ``documents`` keyed by ``doc_id``, passing through ``lang`` and ``source``."""
    config = PrepareConfig(
        keys=("doc_id",),
        keys_are_unique=True,
        carry=("lang", "source"),
        whitespace="unicode",
    )
    documents = read_table(spark, sf_dir, "documents")
    return prepare.write_prepared(
        documents, create_scratch_path(spark, "prepared"), config
    ).examples


PREPARE_DOCUMENTS_SQL = f"""
SELECT doc_id, lang, source, text, {sql.FORMATTED}, total_tokens, {sql.split_of("doc_id")} AS split
FROM (
    SELECT * REPLACE ({sql.STRIPPED} AS text), {sql.UNICODE_TOKENS} AS total_tokens FROM documents
)
WHERE {sql.IN_TOKEN_RANGE}
"""


def merge_new_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the prepared table, then insert incoming posts with previously unseen ids."""
    table_path = create_scratch_path(spark, "prepared")
    create_prepared_table(read_table(spark, sf_dir, "upstream_posts"), table_path)
    merge_delivery(read_table(spark, sf_dir, "arriving_posts"), table_path)
    return read_prepared_table(spark, table_path)


_COMBINED_POSTS_SQL = """(
    SELECT id, text, false AS added, NULL AS arrived_at, seq AS place FROM upstream_posts
    UNION ALL
    SELECT id, text, true, arrived_at, record_no FROM arriving_posts
)"""
MERGE_NEW_POSTS_SQL = f"""
SELECT id, text, {sql.FORMATTED}, total_tokens, added
FROM {sql.first_records(_COMBINED_POSTS_SQL, order="added, arrived_at, place")}
WHERE {sql.IN_TOKEN_RANGE}
"""


def clean_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop blank posts, trim text and estimate tokens, treating only ASCII space as whitespace."""
    posts = read_table(spark, sf_dir, "upstream_posts").select("seq", "id", "text")
    return cleaning.clean_texts(posts, "space")


CLEAN_TEXTS_SQL = f"""
SELECT seq, id, {sql.TRIMMED} AS text, {sql.TOKENS} AS total_tokens
FROM upstream_posts
WHERE {sql.NON_BLANK}
"""


def clean_texts_unicode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop blank posts, trim text and estimate tokens, handling all Unicode whitespace."""
    posts = read_table(spark, sf_dir, "upstream_posts").select("seq", "id", "text")
    return cleaning.clean_texts(posts, "unicode")


CLEAN_TEXTS_UNICODE_SQL = f"""
SELECT seq, id, {sql.STRIPPED} AS text, {sql.UNICODE_TOKENS} AS total_tokens
FROM upstream_posts
WHERE {sql.WORD_COUNT} > 0
"""


def dedup_any_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate incoming posts without cleaning, keeping an arbitrary record per id."""
    posts = read_table(spark, sf_dir, "arriving_posts")
    return dedup_any(posts.select("id", "record_no", "text", "created"))


def dedup_first_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate upstream posts without cleaning, keeping the first record per id."""
    posts = read_table(spark, sf_dir, "upstream_posts")
    return dedup_first(posts.select("id", "seq", "text", "created"))


DEDUP_FIRST_BY_ID_SQL = """
SELECT id, seq, text, created
FROM upstream_posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
"""
