"""Queries that ingest a corpus and validate the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threshline.config import RECORD_CAP
from threshline.operators.cleaning import project_raw
from threshline.operators.raw_lines import infer_fields
from threshline.plans.importing import import_raw_shards
from threshline.plans.ingest import ingest_corpus
from threshline.plans.validate import quarantine_bad_lines
from threshline.queries import sql
from threshline.sources.jsonl import read_jsonl, read_lines
from threshline.sources.line_files import (
    build_named_file_manifest,
    original_name,
    write_lines,
    write_named_files,
)
from threshline.sources.scratch import create_scratch_path
from threshline.sources.shards import write_shards
from threshline.sources.tables import read_table, get_table_path


def restore_raw_folder(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> str:
    """Rebuild the JSON Lines folder from the ``raw_lines`` table and return its path."""
    lines = read_table(spark, data_dir, "raw_lines")
    path = create_scratch_path(spark, "raw")
    write_lines(lines.orderBy("line_no") if in_order else lines, path)
    return path


def import_downloaded_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import gzipped shards of raw lines, numbering their records in file and line order."""
    download_path = create_scratch_path(spark, "download")
    write_named_files(read_table(spark, sf_dir, "raw_lines"), download_path, "gzip")
    return import_raw_shards(
        spark, download_path, create_scratch_path(spark, "imported"), original_name
    )


IMPORT_DOWNLOADED_SHARDS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, file_line) - 1 AS seq, file_name, file_line,
       doc ->> 'id' AS id, doc ->> 'text' AS text, doc ->> 'created' AS created
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS file_line
    FROM {sql.PARSED_LINES}
)
WHERE doc IS NOT NULL
"""


def ingest_full_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all upstream posts as raw JSON Lines and read the output back."""
    source = get_table_path(sf_dir, "upstream_posts")
    return ingest_corpus(spark, source, create_scratch_path(spark, "raw")).read(spark)


INGEST_FULL_CORPUS_SQL = f"SELECT id, text, {sql.CREATED} FROM upstream_posts"


def ingest_capped_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the first 500,000 upstream posts without cleaning and read the output back."""
    source = get_table_path(sf_dir, "upstream_posts")
    return ingest_corpus(
        spark, source, create_scratch_path(spark, "raw"), RECORD_CAP
    ).read(spark)


INGEST_CAPPED_CORPUS_SQL = f"{INGEST_FULL_CORPUS_SQL} ORDER BY seq LIMIT 500000"


def write_sized_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus in order as shards of about 50 MiB and return each record's shard."""
    records = project_raw(read_table(spark, sf_dir, "upstream_posts"), keep="seq")
    return write_shards(records, create_scratch_path(spark, "sharded"))


WRITE_SIZED_SHARDS_SQL = """
SELECT *, byte_offset // 52428800 AS shard
FROM (
    SELECT seq, line_bytes,
           CAST(sum(line_bytes) OVER (ORDER BY seq) - line_bytes AS BIGINT) AS byte_offset
    FROM (
        SELECT seq,
               strlen(json_object('id', id, 'text', text, 'created', created)) + 1 AS line_bytes
        FROM upstream_posts
    )
)
"""


def read_raw_jsonl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read raw JSON Lines files with the declared schema; malformed lines become all-null rows."""
    return read_jsonl(spark, restore_raw_folder(spark, sf_dir))


READ_RAW_JSONL_SQL = f"""
SELECT doc ->> 'id' AS id, doc ->> 'text' AS text, doc ->> 'created' AS created
FROM {sql.PARSED_LINES}
WHERE NOT is_blank
"""


def infer_raw_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the schema of raw JSON Lines files, with each field's type and non-null count."""
    return infer_fields(read_lines(spark, restore_raw_folder(spark, sf_dir)))


INFER_RAW_SCHEMA_SQL = f"""
WITH typed AS (
    SELECT field,
           CASE json_type(doc -> field)
               WHEN 'NULL' THEN NULL WHEN 'UBIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
               WHEN 'OBJECT' THEN 'struct' ELSE lower(json_type(doc -> field))
           END AS kind
    FROM (SELECT doc, unnest(json_keys(doc)) AS field FROM {sql.PARSED_LINES})
)
SELECT field,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(kind) AS n_values
FROM typed
GROUP BY field
"""


def validate_raw_jsonl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine lines that are blank, malformed or missing a key, and list them with reasons."""
    lines = read_table(spark, sf_dir, "raw_lines")
    rejected = quarantine_bad_lines(lines, create_scratch_path(spark, "validated"))
    return rejected.select("line_no", "file_name", "reason", "line")


VALIDATE_RAW_JSONL_SQL = f"""
SELECT line_no, file_name,
       CASE WHEN is_blank THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN NOT list_contains(json_keys(doc), 'id') THEN 'missing_id'
            WHEN NOT list_contains(json_keys(doc), 'text') THEN 'missing_text'
            WHEN NOT list_contains(json_keys(doc), 'created') THEN 'missing_created'
       END AS reason,
       line
FROM {sql.PARSED_LINES}
WHERE reason IS NOT NULL
"""


def landed_file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the raw lines by file name and report each output file's line count and size."""
    path = create_scratch_path(spark, "landed")
    write_named_files(read_table(spark, sf_dir, "raw_lines"), path)
    return build_named_file_manifest(spark, path)


LANDED_FILE_MANIFEST_SQL = """
SELECT file_name, count(*) AS n_lines, CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes,
       sum(strlen(line) + 1) / 1048576 AS size_mib
FROM raw_lines
GROUP BY file_name
"""
