"""Strict parsing of a ``line`` column of JSON Lines.

Spark's JSON reader is permissive: it explodes a top-level array into multiple rows, and ignores
anything after the first value on a line, such as a second record after a missing newline. To handle
files of unknown quality, this module accepts a line only if it is exactly one complete JSON object.
"""

from __future__ import annotations

import operator
import secrets
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from threshline.functions.columns import ColumnNames, as_list
from threshline.functions.json_text import (
    restore_raw_value,
    strip_nested_values,
    may_exceed_max_depth,
    may_differ_from_raw,
    extract_raw_members,
)
from threshline.sources import schemas

REQUIRED_KEYS = ("id", "text", "created")

# By default the parser treats a line with a very long or deeply nested value as malformed.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

# Randomly generated per process to avoid collisions with input data.
_SENTINEL = f"_mark_{secrets.token_hex(8)}"
_CHECKED_SENTINEL = f"{_SENTINEL}_checked"
_JSON_OBJECT_TYPE = MapType(StringType(), StringType())
_STRICT_JSON_OPTIONS = {
    **UNLIMITED_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}


def _is_blank() -> Column:
    return F.ltrim("line", F.lit(" \t")) == ""


def _with_record(lines: DataFrame, record_type: StructType | MapType) -> DataFrame:
    """Add ``record``: the line parsed as ``record_type``, or null if it is not exactly one object.

    The line is wrapped in an array that ends with a sentinel. The sentinel is the second and last
    element only if the parser consumed the whole line as a single value. ``record_type`` must be
    able to hold the sentinel key.

    The parser can skip a value of any depth, but cannot serialize it to a string. A line with very
    many brackets is therefore only validated by skipping its values, and its record is parsed from
    a copy with nested values stripped.
    """

    def wrap_with_sentinel(name: str, line: Column | str) -> Column:
        return F.concat(F.lit(f'"{name}":['), line, F.lit(f',{{"{_SENTINEL}":"end"}}]'))

    def is_single_value(name: str) -> Column:
        elements = F.col("_envelope")[name]
        return (F.size(elements) == 2) & F.get(elements, 1)[_SENTINEL].isNotNull()

    envelope_type = (
        StructType()
        .add(_SENTINEL, ArrayType(record_type))
        .add(_CHECKED_SENTINEL, ArrayType(StructType().add(_SENTINEL, "string")))
        .add("_damaged", "string")
    )
    raw_and_stripped = F.concat(
        wrap_with_sentinel(_CHECKED_SENTINEL, "line"),
        F.lit(","),
        wrap_with_sentinel(_SENTINEL, strip_nested_values("line")),
    )
    members = F.when(may_exceed_max_depth("line"), raw_and_stripped).otherwise(
        wrap_with_sentinel(_SENTINEL, "line")
    )
    envelope_json = F.concat(F.lit("{"), members, F.lit("}"))
    values = F.col("_envelope")[_SENTINEL]
    passes_check = F.col("_envelope")[_CHECKED_SENTINEL].isNull() | is_single_value(
        _CHECKED_SENTINEL
    )
    is_valid = (
        F.isnull("_envelope._damaged") & is_single_value(_SENTINEL) & passes_check
    )
    return (
        lines.withColumn(
            "_envelope", F.from_json(envelope_json, envelope_type, _STRICT_JSON_OPTIONS)
        )
        .withColumn("record", F.when(is_valid, values[0]))
        .drop("_envelope")
    )


def parse_lines(
    lines: DataFrame, schema: str = schemas.RAW, keep: ColumnNames = ()
) -> DataFrame:
    """Return the ``keep`` columns and the parsed fields (null if malformed) of each non-blank line.

    A non-string value in a string field is returned as its raw JSON text, exactly as written.
    """
    return with_parsed_record(lines.filter(~_is_blank()), schema).select(
        *as_list(keep), "record.*"
    )


def with_parsed_record(lines: DataFrame, schema: str = schemas.RAW) -> DataFrame:
    """Add ``record``, a struct of the fields of :func:`parse_lines`; null for an invalid line."""
    fields = StructType.fromDDL(schema)
    values = {name: F.col("record")[name] for name in fields.names}
    string_fields = [field.name for field in fields if field.dataType == StringType()]
    may_differ_flags = (
        may_differ_from_raw(values[name], "line") for name in string_fields
    )
    raw_members = F.when(
        reduce(operator.or_, may_differ_flags, F.lit(False)),
        extract_raw_members("line"),
    )
    values |= {
        name: restore_raw_value(values[name], F.col("_members"), name)
        for name in string_fields
    }
    restored_record = F.struct(*[value.alias(name) for name, value in values.items()])
    return (
        _with_record(lines, fields.add(_SENTINEL, "string"))
        .withColumn("_members", raw_members)
        .select(
            *lines.columns,
            F.when(F.isnotnull("record"), restored_record).alias("record"),
        )
    )


def validate_lines(
    lines: DataFrame, required_keys: Sequence[str] = REQUIRED_KEYS
) -> DataFrame:
    """Add ``reason``: blank, malformed or missing_<key>, or null for a valid line.

    A key with a null value counts as present.
    """
    reason = F.when(_is_blank(), "blank").when(F.isnull("record"), "malformed")
    for key in required_keys:
        reason = reason.when(~F.map_contains_key("record", key), f"missing_{key}")
    return _with_record(lines, _JSON_OBJECT_TYPE).select(
        *lines.columns, reason.alias("reason")
    )


def _extract_field_types(lines: DataFrame) -> DataFrame:
    """Return one row per key of each valid line, with its type as ``kind``; null for a JSON null.

    ``"1"`` and ``1`` are identical when parsed as strings, so a space is inserted after each quote.
    It is ignored between tokens, and makes strings the only values that start with a space. Escapes
    are normalized first so that every quote is literal and keys can be restored exactly.

    A line without keys yields a null ``field``. Those rows are not filtered here because Spark
    would push the predicate below the parser and parse every line several times.
    """
    line = F.col("line")
    for old, new in ((r"\\", r"\u005c"), (r"\u0022", r"\""), ('"', '" ')):
        line = F.replace(line, F.lit(old), F.lit(new))
    padded_lines = lines.select(line.alias("line"))
    entries = _with_record(padded_lines, _JSON_OBJECT_TYPE).select(
        F.map_keys("record").alias("keys"), F.posexplode_outer("record")
    )
    # If a line has duplicate keys, use the last value.
    is_last = F.col("pos") == F.size("keys") - F.array_position(
        F.reverse("keys"), F.col("key")
    )
    value = F.col("value")
    value_type = (
        F.when(value.startswith(" "), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )
    field = F.replace(F.substr("key", F.lit(2)), F.lit('" '), F.lit('"'))
    return entries.select(
        field.alias("field"), F.when(is_last, value_type).alias("kind")
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the data type and count the non-null values of each top-level key in the valid lines.

    A mix of integers and floating-point numbers widens to double. Any other mix falls back to
    string, as does a key that is always null.
    """
    data_type = (
        F.when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(F.bool_and(F.col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return (
        _extract_field_types(lines)
        .groupBy("field", "kind")
        .agg(F.count("kind").alias("n_values"), F.count("field").alias("n_keys"))
        .filter(F.col("n_keys") > 0)
        .groupBy("field")
        .agg(data_type.alias("data_type"), F.sum("n_values").alias("n_values"))
    )
