"""Compaction of the small files created by frequent appends."""

import math
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from daytally.functions.dates import as_utc, format_month_key
from daytally.sources import folders
from daytally.sources.schema import PLACEHOLDER_COLUMN, Table
from daytally.sources.warehouse import Periods, Warehouse

FILE_BYTES = 64 * 2**20


class CompactionError(RuntimeError):
    """Raised when the compacted rows do not match the originals. The original data is kept."""


def compact_finished_months(
    warehouse: Warehouse, table: Table, as_of: datetime
) -> list[str]:
    """Compact the months before the `as_of` month, which no longer receive appends."""
    current_month = format_month_key(as_utc(as_of))
    finished_months = [
        month for month in warehouse.periods(table) if month < current_month
    ]
    return compact_periods(warehouse, table, finished_months)


def compact_periods(
    warehouse: Warehouse, table: Table, periods: Periods = None
) -> list[str]:
    """Compact each partition to at most one file per FILE_BYTES; return the rewritten periods.

    Partitions already within the limit are skipped. Compacted files compress better, which can
    lower the target file count and trigger another pass; a later run is then a no-op.
    """
    rewritten_periods = set()
    while target_file_counts := _get_target_file_counts(warehouse, table, periods):
        _rewrite_periods(warehouse, table, target_file_counts)
        rewritten_periods.update(target_file_counts)
    return sorted(rewritten_periods)


def file_sizes(
    warehouse: Warehouse, table: Table, periods: Periods = None
) -> dict[str, list[int]]:
    """Return the size in bytes of each data file, grouped by period."""
    partitions = warehouse.partitions(table, periods).items()
    return {
        period: folders.list_data_file_sizes(warehouse.spark, path)
        for period, path in partitions
    }


def _get_target_file_counts(
    warehouse: Warehouse, table: Table, periods: Periods
) -> dict[str, int]:
    """Return the target file count for each period that exceeds it."""
    sizes_by_period = file_sizes(warehouse, table, periods)
    targets = {
        period: math.ceil(sum(sizes) / FILE_BYTES)
        for period, sizes in sizes_by_period.items()
    }
    return {
        period: count
        for period, count in targets.items()
        if len(sizes_by_period[period]) > count
    }


def _rewrite_periods(
    warehouse: Warehouse, table: Table, file_counts: dict[str, int]
) -> None:
    """Rewrite the given periods in a single job, with one task per output file.

    The same job computes the source checksums, avoiding an extra scan of the small files.
    """
    source_metrics = Observation()
    rows = warehouse.read(table, file_counts).observe(
        source_metrics, *_checksum_columns(table)
    )

    def verify_checksums(written_df: DataFrame) -> None:
        new_checksums = _checksums(
            table, written_df.filter(col(PLACEHOLDER_COLUMN).isNull())
        )
        if new_checksums["row_count"] and new_checksums == source_metrics.get:
            return
        # Observed metrics may double-count retried tasks or be missing for empty input, so fall
        # back to the original rows. During verification, reads are served from the backup.
        if new_checksums != _checksums(table, warehouse.read(table, file_counts)):
            raise CompactionError(
                f"merging the files of {table.name} lost or doubled rows"
            )

    def lookup_by_period(values: list[int]) -> Column:
        return map_from_arrays(lit(list(file_counts)), lit(values))[table.period()]

    *start_ids, num_partitions = accumulate(file_counts.values(), initial=0)
    partition_id = lookup_by_period(start_ids) + pmod(
        F.hash(*table.key), lookup_by_period(list(file_counts.values()))
    )
    warehouse.replace(
        table,
        rows.repartitionById(num_partitions, partition_id),
        file_counts,
        verify_checksums,
    )


def _checksums(table: Table, rows: DataFrame) -> dict:
    return rows.agg(*_checksum_columns(table)).first().asDict()


def _checksum_columns(table: Table) -> list[Column]:
    """Return order-independent checksum aggregates: the row count and the sum of row hashes."""
    hash_total = F.sum(xxhash64(*table.columns).cast("decimal(38,0)"))
    return [F.count("*").alias("row_count"), hash_total.alias("hash_total")]
