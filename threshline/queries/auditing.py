"""Queries that audit, repair, republish and trace the provenance of existing splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshline.config import SPLITS
from threshline.operators import audits, lengths, provenance
from threshline.operators.cleaning import estimate_tokens
from threshline.operators.training import select_training_texts
from threshline.plans import repair, republish
from threshline.queries import sql
from threshline.sources.scratch import create_scratch_path
from threshline.sources.split_folders import write_splits
from threshline.sources.tables import read_table, get_table_path

_ROWS_PER_SPLIT_SQL = """
    count(*) FILTER (folder = 'train') AS n_train,
    count(*) FILTER (folder = 'val') AS n_val,
    count(*) FILTER (folder = 'test') AS n_test
"""


def read_stored_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored examples whose folder is train, val or test."""
    examples = read_table(spark, data_dir, "stored_examples").filter(
        F.col("folder").isin(*SPLITS)
    )
    return examples.select("id", "text", F.col("folder").alias("split"))


def split_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the row count and percentage of each stored split."""
    return audits.split_distribution(read_stored_splits(spark, sf_dir))


SPLIT_DISTRIBUTION_SQL = f"""
SELECT split, count(folder) AS n_examples,
       100 * count(folder) / nullif(sum(count(folder)) OVER (), 0) AS percent
FROM {sql.SPLIT_NAMES} LEFT JOIN stored_examples ON folder = split
GROUP BY split
"""


def split_length_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report token length statistics and out-of-range counts for each stored split."""
    return lengths.profile_split_lengths(
        estimate_tokens(read_stored_splits(spark, sf_dir))
    )


SPLIT_LENGTH_PROFILE_SQL = f"""
SELECT split, count(n) AS n_examples, count(*) FILTER (n < 10 OR n > 512) AS n_out_of_range,
       min(n) AS min_tokens, max(n) AS max_tokens, avg(n) AS mean_tokens, median(n) AS median_tokens
FROM {sql.SPLIT_NAMES}
LEFT JOIN (SELECT folder, {sql.TOKENS} AS n FROM stored_examples WHERE {sql.NON_BLANK}) AS measured
       ON folder = split
GROUP BY split
"""


def split_leakage_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the ids that occur in more than one stored split."""
    return audits.find_split_leakage(read_stored_splits(spark, sf_dir), "id")


SPLIT_LEAKAGE_IDS_SQL = f"""
SELECT id, {_ROWS_PER_SPLIT_SQL}
FROM stored_examples
WHERE {sql.IN_SPLIT_FOLDER} AND id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT folder) > 1
"""


def split_leakage_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the texts that occur in more than one stored split, regardless of id."""
    return audits.find_text_leakage(read_stored_splits(spark, sf_dir))


SPLIT_LEAKAGE_TEXTS_SQL = f"""
SELECT text, {_ROWS_PER_SPLIT_SQL}, count(DISTINCT id) AS n_ids
FROM stored_examples
WHERE {sql.IN_SPLIT_FOLDER} AND text IS NOT NULL
GROUP BY text
HAVING count(DISTINCT folder) > 1
"""


def holdout_seen_in_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure val and test leakage when training text selection ignores the splits."""
    training_texts = select_training_texts(read_table(spark, sf_dir, "upstream_posts"))
    return audits.holdout_seen_in_training(
        read_stored_splits(spark, sf_dir), training_texts
    )


HOLDOUT_SEEN_IN_TRAINING_SQL = f"""
WITH feed AS (
    SELECT left(text, 600) AS cut FROM upstream_posts WHERE {sql.EXCEEDS_MIN_CHARS}
    ORDER BY seq LIMIT 500000
)
SELECT split, count(text) AS n_examples,
       count(*) FILTER (left(text, 600) IN (SELECT cut FROM feed)) AS n_seen,
       count(*) FILTER (left(text, 600) IN (SELECT cut FROM feed)) / nullif(count(text), 0)
           AS seen_share
FROM (VALUES ('val'), ('test')) AS splits(split) LEFT JOIN stored_examples ON folder = split
GROUP BY split
"""


def repair_split_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the stored split folders so each id is in only one split, and read them back."""
    root = create_scratch_path(spark, "splits")
    write_splits(read_stored_splits(spark, sf_dir), root)
    return repair.repair_split_folders(spark, root, "id string, text string")


REPAIR_SPLIT_FOLDERS_SQL = f"""
SELECT id, text, folder AS split
FROM stored_examples
WHERE {sql.IN_SPLIT_FOLDER} AND {sql.NON_BLANK}
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY list_position(['test', 'val', 'train'], folder), text
) = 1
"""


def republish_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the stored splits with newly prepared ones and report the changes per id."""
    root = create_scratch_path(spark, "splits")
    write_splits(read_stored_splits(spark, sf_dir), root)
    return republish.republish_splits(
        spark, get_table_path(sf_dir, "upstream_posts"), root
    )


REPUBLISH_SPLITS_SQL = f"""
WITH old AS (
    SELECT id, list_sort(list(DISTINCT folder)) AS folders, list(text) AS texts
    FROM stored_examples WHERE {sql.IN_SPLIT_FOLDER} GROUP BY id
), new AS (
    SELECT id, text, {sql.split_of("id")} AS split FROM {sql.DEDUPLICATED_POSTS} WHERE {sql.IN_TOKEN_RANGE}
)
SELECT coalesce(old.id, new.id) AS id, coalesce(folders, []) AS old_splits, split AS new_split,
       NOT list_contains(texts, text) AS text_changed
FROM old FULL JOIN new ON old.id IS NOT DISTINCT FROM new.id
"""


def trace_examples_to_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each stored example to its source post, with the site and URL for attribution."""
    examples = read_table(spark, sf_dir, "stored_examples").select(
        "id", "text", "folder"
    )
    return provenance.trace_to_posts(
        examples, read_table(spark, sf_dir, "upstream_posts")
    )


TRACE_EXAMPLES_TO_POSTS_SQL = f"""
WITH by_both AS (
    SELECT id, nullif({sql.STRIPPED}, '') AS bare, count(*) AS n, min(seq) AS first
    FROM upstream_posts GROUP BY ALL
), by_text AS (
    SELECT bare, CAST(sum(n) AS BIGINT) AS n, min(first) AS first FROM by_both GROUP BY bare
)
SELECT example.id, example.text, folder,
       CASE WHEN by_both.n > 0 THEN 'id_and_text' WHEN by_text.n > 0 THEN 'text' ELSE 'none' END
           AS matched_by,
       coalesce(by_both.n, by_text.n, 0) AS n_posts, seq, metadata.site, metadata.url
FROM (SELECT *, {sql.STRIPPED} AS bare FROM stored_examples) AS example
LEFT JOIN by_both ON by_both.bare = example.bare AND by_both.id IS NOT DISTINCT FROM example.id
LEFT JOIN by_text ON by_text.bare = example.bare
LEFT JOIN upstream_posts ON seq = coalesce(by_both.first, by_text.first)
"""
