"""Skew-tolerant lag, lead and running sums for keys that may be too large for one task.

A standard window sorts all rows of a key in one task. Here each key is split into blocks of
adjacent sort values. Blocks are processed independently, and only their first and last rows
are shuffled to a shared partition per key. The results match those of a standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    when,
)

from daytally.functions.dates import epoch_seconds

IDS_PER_BLOCK_BITS = 16
SECONDS_PER_BLOCK = 600
_TEMP_COLUMNS = ("_block", "_position", "_is_last")


@dataclass(frozen=True)
class BlockedOrder:
    """A window per `key`, sorted by `order`. `block` must be non-decreasing in `order`."""

    key: Sequence[str]
    order: str
    block: Column

    @classmethod
    def by_id(cls, key: Sequence[str], order: str) -> "BlockedOrder":
        """Order by an integer column, with at most 65,536 distinct values per block."""
        return cls(key, order, shiftright(order, IDS_PER_BLOCK_BITS))

    @classmethod
    def by_time(cls, key: Sequence[str], order: str) -> "BlockedOrder":
        """Order by a timestamp column, in ten-minute blocks."""
        return cls(key, order, floor(epoch_seconds(col(order)) / SECONDS_PER_BLOCK))

    def with_previous(
        self, df: DataFrame, output_col: str, value: Column, keep: Column | None = None
    ) -> DataFrame:
        """Add `output_col` with the previous row's `value`, or null on each key's first row.

        `keep` filters the result and may reference `output_col`. Most rows that fail it are
        dropped before the second shuffle.
        """
        keep = lit(True) if keep is None else keep
        blocks = self._in_blocks(df, output_col, lag(value).over(self._within_block()))
        boundary_lag = when(_is_first(), lag(value).over(self._across_blocks()))
        return (
            blocks.filter(_is_block_boundary() | keep)
            .withColumn(output_col, boundary_lag.otherwise(col(output_col)))
            .filter(keep)
            .drop(*_TEMP_COLUMNS)
        )

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column, **leads: Column
    ) -> DataFrame:
        """Add `output_col` with the per-key running sum of `value`, which must be non-null.

        Each entry in `leads` adds a column with its value on the next row, with no extra shuffle.
        """
        running_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_sum = F.sum(when(col("_is_last"), col(output_col))).over(
            preceding_window
        )
        block_offset = F.max("_carried").over(Window.partitionBy(*self.key, "_block"))
        block_leads = {
            name: lead(expr).over(self._within_block()) for name, expr in leads.items()
        }
        boundary_leads = {
            name: lead(expr).over(self._across_blocks()) for name, expr in leads.items()
        }
        is_last = col("_is_last")
        merged_leads = {
            name: when(is_last, boundary_leads[name]).otherwise(col(name))
            for name in leads
        }
        return (
            self._in_blocks(df, output_col, F.sum(value).over(running_window))
            .withColumns(block_leads)
            .withColumns({"_carried": when(_is_first(), preceding_sum), **merged_leads})
            .withColumn(output_col, col(output_col) + coalesce(block_offset, lit(0)))
            .drop("_carried", *_TEMP_COLUMNS)
        )

    def _in_blocks(
        self, df: DataFrame, output_col: str, block_expr: Column
    ) -> DataFrame:
        block_window = self._within_block()
        return df.withColumn("_block", self.block).withColumns(
            {
                output_col: block_expr,
                "_position": row_number().over(block_window),
                "_is_last": lead(lit(False), 1, True).over(block_window),
            }
        )

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.key, "_block").orderBy(self.order)

    def _across_blocks(self) -> WindowSpec:
        """Return a window partitioning boundary rows by key, and interior rows by key and block."""
        interior_block = when(~_is_block_boundary(), col("_block"))
        return Window.partitionBy(*self.key, interior_block).orderBy(
            "_block", "_position"
        )


def _is_first() -> Column:
    return col("_position") == 1


def _is_block_boundary() -> Column:
    return _is_first() | col("_is_last")
