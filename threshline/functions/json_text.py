"""Recover the raw text of values in a JSON line.

Spark's parser re-serializes non-string values when reading them as strings, so ``1.10`` and ``1.1``
would become the same id. The few lines that may be affected are parsed a second time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parser's serialized form of a number with a fraction or an exponent.
_DOUBLE = r'\A(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'
_LONGEST_DOUBLE = 32
_NEGATIVE_ZERO_PATTERN = r":\s*-0\s*[,}]"

# Maximum nesting depth that the parser can serialize.
_MAX_SERIALIZABLE_DEPTH = 1000

_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}:,]++|.'
_DEPTH_AFTER_SQL = "seen.depth + int(token IN ('[', '{')) - int(token IN (']', '}'))"

# Aggregate a line's tokens into its top-level keys and their raw values, in reverse order.
_MEMBERS_SQL = r"""
aggregate(
    {tokens},
    named_struct('depth', 0, 'start', 1, 'at', 1, 'keys', {none}, 'texts', {none}),
    (seen, token) -> named_struct(
        'depth', {depth_after},
        'start', if(seen.depth = 0 OR seen.depth = 1 AND token IN (':', ','),
                    seen.at + length(token), seen.start),
        'at', seen.at + length(token),
        'keys', if(seen.depth = 1 AND token = ':',
                   array(get_json_object({passed}, '$')) || seen.keys, seen.keys),
        'texts', if(seen.depth = 1 AND token IN (',', '}}'),
                    array(btrim({passed}, ' \t\r\n')) || seen.texts, seen.texts)))
"""

# Keep the top-level tokens of the line's first object, dropping nested content.
_TOP_LEVEL_SQL = """
aggregate(
    {tokens},
    named_struct('depth', 0, 'ended', false, 'text', ''),
    (seen, token) -> named_struct(
        'depth', {depth_after},
        'ended', seen.ended OR seen.depth = 1 AND token = '}}' OR seen.depth = 0 AND token = '[',
        'text', if(seen.ended OR least(seen.depth, {depth_after}) > 1,
                   seen.text, seen.text || token)),
    seen -> seen.text)
"""


def _aggregate_tokens(template: str, line: str, **kwargs: str) -> Column:
    tokens = f"regexp_extract_all({line}, r'{_TOKEN_PATTERN}', 0)"
    return F.expr(
        template.format(
            line=line, tokens=tokens, depth_after=_DEPTH_AFTER_SQL, **kwargs
        )
    )


def may_exceed_max_depth(line: str) -> Column:
    """Check whether a line has enough brackets to exceed the parser's serialization depth."""
    stripped = F.replace(F.replace(line, F.lit("[")), F.lit("{"))
    n_bytes = F.octet_length(line)
    return (n_bytes > 2 * _MAX_SERIALIZABLE_DEPTH) & (
        n_bytes - F.octet_length(stripped) > _MAX_SERIALIZABLE_DEPTH
    )


def strip_nested_values(line: str) -> Column:
    """Empty the nested arrays and objects of a valid JSON object."""
    return _aggregate_tokens(_TOP_LEVEL_SQL, line)


def may_differ_from_raw(parsed: Column, line: str) -> Column:
    """Check whether a parsed string may differ from its raw text in the line."""
    return (
        parsed.startswith("[")
        | parsed.startswith("{")
        | ((F.octet_length(parsed) <= _LONGEST_DOUBLE) & parsed.rlike(_DOUBLE))
        | ((parsed == "0") & F.col(line).rlike(_NEGATIVE_ZERO_PATTERN))
    )


def extract_raw_members(line: str) -> Column:
    """Extract the top-level keys and raw values for :func:`restore_raw_value`.

    The line must be a single valid JSON object.
    """
    span_sql = f"substr({line}, seen.start, seen.at - seen.start)"
    return _aggregate_tokens(
        _MEMBERS_SQL, line, passed=span_sql, none="CAST(array() AS array<string>)"
    )


def restore_raw_value(parsed: Column, members: Column, key: str) -> Column:
    """Return the raw text of a key's non-string value if available, otherwise ``parsed``."""
    raw_value = F.get(
        members["texts"], F.array_position(members["keys"], key).cast("int") - 1
    )
    return F.when(parsed.isNotNull() & ~raw_value.startswith('"'), raw_value).otherwise(
        parsed
    )
