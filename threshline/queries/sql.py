"""DuckDB SQL fragments shared by the expected-result queries."""

from __future__ import annotations

# The 29 whitespace characters, as the body of a regex character class.
_WHITESPACE_CHARS = r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

TRIMMED = "trim(text, ' ')"
NON_BLANK = f"{TRIMMED} <> ''"
TOKENS = f"CAST(len(string_split({TRIMMED}, ' ')) * 13 // 10 AS INTEGER)"

STRIPPED = (
    f"regexp_replace(text, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"
)
WORD_COUNT = f"len(regexp_extract_all(text, '[^{_WHITESPACE_CHARS}]+'))"
UNICODE_TOKENS = f"CAST({WORD_COUNT} * 13 // 10 AS INTEGER)"

IN_TOKEN_RANGE = "total_tokens BETWEEN 10 AND 512"
EXCEEDS_MIN_CHARS = f"length({STRIPPED}) > 50"
CREATED = "strftime(created, '%Y-%m-%d') AS created"
SPLIT_NAMES = "(VALUES ('train'), ('val'), ('test')) AS splits(split)"
IN_SPLIT_FOLDER = "folder IN ('train', 'val', 'test')"


def first_records(
    table: str = "upstream_posts", order: str = "seq", key: str = "id"
) -> str:
    """Build a subquery for the first non-blank record per key, trimmed, with ``total_tokens``."""
    return f"""(
        SELECT * REPLACE ({TRIMMED} AS text), {TOKENS} AS total_tokens
        FROM (SELECT * FROM {table} WHERE {NON_BLANK}
              QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)
    )"""


def first_records_unicode(table: str = "upstream_posts") -> str:
    """Build a subquery like :func:`first_records` that handles Unicode whitespace."""
    return f"""(
        SELECT * REPLACE ({STRIPPED} AS text), {UNICODE_TOKENS} AS total_tokens
        FROM (SELECT * FROM {table} WHERE {WORD_COUNT} > 0
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
    )"""


def digest(key: str) -> str:
    """Return SQL for the seeded MD5 digest of a key."""
    return f"md5('42:' || coalesce(CAST({key} AS VARCHAR), ''))"


def bucket(key: str) -> str:
    """Return SQL for the hash bucket of a key."""
    return (
        f"CAST(CAST('0x' || substr({digest(key)}, 1, 8) AS BIGINT) % 10000 AS INTEGER)"
    )


def split_of(key: str) -> str:
    """Return SQL that assigns a split based on a key's hash bucket."""
    return (
        f"CASE WHEN {bucket(key)} < 8000 THEN 'train' "
        f"WHEN {bucket(key)} < 9000 THEN 'val' ELSE 'test' END"
    )


def position(key: str) -> str:
    """Return SQL for a row's zero-based position in the seeded shuffle."""
    return f"row_number() OVER (ORDER BY {digest(key)}, {key} NULLS FIRST) - 1"


def exact_split_of(key: str) -> str:
    """Return SQL that assigns a split based on a row's position in the seeded shuffle."""
    return (
        f"CASE WHEN {position(key)} < count(*) OVER () * 8 // 10 THEN 'train' "
        f"WHEN {position(key)} < count(*) OVER () * 9 // 10 THEN 'val' ELSE 'test' END"
    )


DEDUPLICATED_POSTS = first_records()
FORMATTED = (
    r"E'Below is a tech support question. Write a helpful response.\n\n### Question:\n' || text"
    r" || E'\n\n### Answer:\n' AS formatted_text"
)
STAGE_COUNTS = f"""(
    SELECT (SELECT count(*) FROM upstream_posts) AS n_raw,
           (SELECT count(*) FROM upstream_posts WHERE {NON_BLANK}) AS n_non_blank,
           count(*) AS n_first,
           count(*) FILTER ({IN_TOKEN_RANGE}) AS n_kept
    FROM {DEDUPLICATED_POSTS}
)"""

# DuckDB accepts a trailing comma before the closing brace, even though it is invalid JSON.
PARSED_LINES = r"""(
    SELECT *, trim(line, E' \t') = '' AS is_blank,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{')
                     AND NOT regexp_matches(line, ',\s*\}\s*$') THEN line END AS doc
    FROM raw_lines
)"""
