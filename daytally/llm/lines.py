"""Column expressions for line-level text processing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from daytally.llm.frames import evaluate_once


def split_lines(text: Column) -> Column:
    """Split `text` on line feeds. Null or empty text yields a single empty line."""
    return split(coalesce(text, lit("")), "\n")


def remove_lines(text: Column, indices: Column) -> Column:
    """Remove the lines at the zero-based `indices`. Null `indices` leave `text` unchanged."""

    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(indices.isNull(), text).otherwise(
        evaluate_once(split_lines(text), join_remaining)
    )


def array_size_or_zero(items: Column) -> Column:
    """Return the array length as a long, or 0 if the array is null."""
    return coalesce(array_size(items), lit(0)).cast("long")
