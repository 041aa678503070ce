"""Helpers for composing column expressions."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    nullif,
    sequence,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [when(condition, label) for label, condition in cases.items()]
    return coalesce(*labels, lit(None).cast("string"))


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(operator.or_, [col(name).isNull() for name in columns])


def explode_range(limit: Column | int) -> Column:
    """Generate one row per integer from 0 to `limit` - 1; `limit` must be positive."""
    return explode(sequence(lit(0).cast("long"), lit(limit) - 1))


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(ASCII_WHITESPACE)), lit(""))


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Spark inlines a regular column's expression into every filter on it. Generator output is not
    inlined, so the value is produced by exploding a single-element array.
    """
    return rows.select("*", explode_outer(array(value)).alias(name))
