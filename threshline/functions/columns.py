"""Helpers for normalizing column arguments and building sort keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampType

ColumnNames = str | Sequence[str]


def as_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning expressions unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_sortable_long(df: DataFrame, name: str) -> Column:
    """Convert an integer, date or timestamp column to a bigint that preserves sort order."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, IntegralType):
        return F.col(name).cast("bigint")
    if isinstance(data_type, TimestampType):
        return F.unix_micros(name)
    if isinstance(data_type, DateType):
        return F.unix_date(name).cast("bigint")
    raise TypeError(
        f"{name} must be an integer, date or timestamp, not {data_type.simpleString()}"
    )


def nulls_last_sort_fields(names: ColumnNames) -> list[Column]:
    """Return struct fields that sort by the given columns with nulls last."""
    return [
        field
        for name in as_list(names)
        for field in (F.isnull(name).alias(f"_{name}_is_null"), F.col(name))
    ]
