"""Consecutive row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, xxhash64

from daytally.llm.frames import unique_column_name

ROWS_PER_RANGE = 20_000
MIN_RANGE_BITS = 10


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    key: Sequence[str | Column],
    num_rows: int,
    group_cols: Sequence[str] = (),
    width: Column | int = 1,
) -> DataFrame:
    """Add zero-based row numbers per group as `output_col`, ordered by a 128-bit hash of `key`.

    The hash space is split into range buckets, which stay balanced regardless of key or group skew.
    Each bucket is numbered independently and offset by the total size of the preceding buckets.
    `num_rows` is only used to size the buckets. Rows with equal keys are adjacent and
    interchangeable. Each row occupies `width` numbers (at least one) and is assigned the first.
    """
    temp_cols = [
        unique_column_name(df, name) for name in ("a", "b", "span", "start", "taken")
    ]
    hash_high, hash_low, bucket, offset, row_width = temp_cols
    bucket_bits = max(MIN_RANGE_BITS, (num_rows // ROWS_PER_RANGE).bit_length())
    hashed = df.withColumns(
        {hash_high: xxhash64(*key), hash_low: xxhash64(lit(1), *key)}
    )
    bucketed = hashed.withColumns(
        {bucket: shiftright(hash_high, 64 - bucket_bits), row_width: lit(width)}
    )

    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sizes = bucketed.groupBy(*group_cols, bucket).agg(
        F.sum(row_width).alias(offset)
    )
    offsets = bucket_sizes.withColumn(
        offset, coalesce(F.sum(offset).over(offset_window), lit(0))
    )

    bucket_window = Window.partitionBy(*group_cols, bucket).orderBy(
        hash_high, hash_low, row_width
    )
    running_total = F.sum(row_width).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_number = col(offset) + running_total - col(row_width)
    return (
        bucketed.join(offsets, [*group_cols, bucket])
        .withColumn(output_col, row_number)
        .drop(*temp_cols)
    )
