"""Parquet table storage: read-only snapshots, warehouses, and working copies."""

import logging
import time
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error

from daytally.operators.keyed import (
    fits_broadcast,
    merge,
    merge_batch,
    null_safe_anti_join,
)
from daytally.session import (
    cached,
    enable_skew_handling,
    run_concurrently,
    scratch_folder,
    repartition_if_small,
)
from daytally.sources import folders
from daytally.sources.publishing import TableFolder
from daytally.sources.schema import PLACEHOLDER_COLUMN, PERIOD_COLUMN, Table

Periods = Collection[str] | None

log = logging.getLogger(__name__)


class Snapshot:
    """A folder that stores each table as the file or folder `<name>.parquet`.

    Creating an instance enables skew handling on the session, which jobs and queries rely on.
    """

    def __init__(self, spark: SparkSession, root: str):
        enable_skew_handling(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in storage."""
        return folders.exists(self.spark, self.path(table))

    def read(
        self, table: Table, periods: Periods = None, skip: Collection[str] = ()
    ) -> DataFrame:
        """Read a table with its declared schema, limited to `periods` if given, excluding `skip`."""
        folder = self.folder(table)
        if folder.backups:
            return Warehouse(self.spark, self.root).read(table, periods, skip)
        if folder.partitions():
            df = self._scan(table, [folder.path], f"{PERIOD_COLUMN} string")
            in_periods = _period_filter
        else:
            df = self._scan(table, [folder.path])
            in_periods = table.in_periods
        if periods is not None:
            df = df.filter(in_periods(periods))
        return (df.filter(~in_periods(skip)) if skip else df).drop(PERIOD_COLUMN)

    def read_as_given(self, table: Table) -> DataFrame:
        """Read a table, dropping declared columns that are missing from all of its files."""
        file_columns = self.spark.read.parquet(
            self.path(table), mergeSchema=True
        ).columns
        return self.read(table).drop(*table.columns.keys() - set(file_columns))

    def read_for_parsing(self, table: Table) -> DataFrame:
        """Read a table, repartitioning it if small to parallelize expensive per-row work."""
        return repartition_if_small(self.read(table), *table.key)

    def folder(self, table: Table) -> TableFolder:
        """Return a fresh listing of the table's folder."""
        return TableFolder(self.spark, table, self.path(table))

    def _scan(
        self, table: Table, paths: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        df = self.spark.read.schema(
            ", ".join([table.stored_ddl, *extra_columns])
        ).parquet(*paths)
        return df.filter(col(PLACEHOLDER_COLUMN).isNull()).drop(PLACEHOLDER_COLUMN)


class Warehouse(Snapshot):
    """A writable folder of tables. A table that was never written reads as empty.

    Writes either append or overwrite whole period partitions, and a failed overwrite leaves the
    table unchanged. Opening and reading change nothing on disk. A table must have one writer at a
    time, and a DataFrame read before a write is stale after it.
    """

    def read(
        self, table: Table, periods: Periods = None, skip: Collection[str] = ()
    ) -> DataFrame:
        """Read like `Snapshot.read`, but prune partitions before listing their files."""
        partitions = self.partitions(table, periods)
        paths = [path for period, path in partitions.items() if period not in skip]
        if not paths:
            return table.conform(self.spark.range(0)).filter(lit(False))
        return self._scan(table, paths)

    def periods(self, table: Table) -> list[str]:
        """Return the sorted periods for which the table has a partition."""
        return sorted(self.partitions(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        self._write(table, _with_period(table, df), "append")

    def insert_missing(
        self, table: Table, df: DataFrame, periods: Periods = None
    ) -> None:
        """Insert rows whose key does not exist yet; `periods` limits the partitions checked."""
        self.append(
            table, null_safe_anti_join(df, self.read(table, periods), table.key)
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        periods: Periods = None,
        update: Sequence[str] | None = None,
        when: Column | None = None,
    ) -> None:
        """Upsert rows by key, rewriting only `periods`, which must cover every row of `df`.

        Keys must be unique in `df`. See `keyed.merge` for `update` and `when`. A small batch does
        not trigger a shuffle of large partitions.
        """
        if periods is not None and not periods:
            return
        existing = self.read(table, periods)
        incoming = table.conform(df)
        if fits_broadcast(existing):
            self.replace(
                table, merge(existing, incoming, table.key, update, when), periods
            )
            return
        with cached(incoming):
            self.replace(
                table, merge_batch(existing, incoming, table.key, update, when), periods
            )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        periods: Periods = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the given periods, or the whole table, with `df`.

        `validate` receives the new data of the periods that had rows, and may raise to abort.
        """
        self._write(
            table, _with_period(table, df, periods), "overwrite", periods, validate
        )

    def partitions(self, table: Table, periods: Periods = None) -> dict[str, str]:
        """Map each written period to its partition path, optionally limited to `periods`."""
        paths = self.folder(table).partitions()
        root = self.path(table)
        if not paths and folders.list_names(self.spark, root, "*.parquet"):
            raise ValueError(f"{root} has no periods; import it into a warehouse first")
        return {
            period: paths[period]
            for period in paths
            if periods is None or period in periods
        }

    def _write(self, table: Table, df: DataFrame, mode: str, *overwrite_args) -> None:
        start_time = time.monotonic()
        if mode == "append":
            self.folder(table).append(df)
        else:
            self.folder(table).overwrite(df, *overwrite_args)
        log.info(
            "%s of %s took %.1f s", mode, table.name, time.monotonic() - start_time
        )


class WorkingCopy(Warehouse):
    """A sandbox warehouse for running jobs against a snapshot without modifying it.

    `linked` tables are not copied: they are read in place and unioned with rows appended here.
    """

    def __init__(self, source: Snapshot, root: str, linked: Collection[Table] = ()):
        super().__init__(source.spark, root)
        self.source = source
        self.linked = tuple(linked)

    @classmethod
    def of(
        cls,
        source: Snapshot,
        copy: Collection[Table] = (),
        link: Collection[Table] = (),
    ) -> "WorkingCopy":
        """Create a working copy in shared scratch space; unlisted tables start empty."""
        warehouse = cls(source, scratch_folder(source.spark, "warehouse"), link)
        run_concurrently(
            source.spark,
            *[partial(warehouse.append, table, source.read(table)) for table in copy],
        )
        return warehouse

    def read(
        self, table: Table, periods: Periods = None, skip: Collection[str] = ()
    ) -> DataFrame:
        """Read like `Warehouse.read`, including the source's rows for a linked table."""
        if table not in self.linked:
            return super().read(table, periods, skip)
        df = self.source.read(table, periods, skip)
        return (
            df.union(super().read(table, periods, skip)) if self.exists(table) else df
        )

    def appended(self, table: Table) -> DataFrame:
        """Return only the rows appended to a linked table."""
        return super().read(table)

    def _write(self, table: Table, df: DataFrame, mode: str, *overwrite_args) -> None:
        if table in self.linked and mode != "append":
            raise ValueError(
                f"{table.name} is linked, not copied, so it can only be appended to"
            )
        super()._write(table, df, mode, *overwrite_args)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read each of the given tables in full from a folder."""
    return list(map(Snapshot(spark, folder).read, tables))


def collect_periods(table: Table, df: DataFrame) -> list[str]:
    """Collect the distinct periods of `table` found in `df`: at most one per calendar month."""
    return sorted(row[0] for row in df.select(table.period()).distinct().collect())


def _period_filter(periods: Collection[str]) -> Column:
    return col(PERIOD_COLUMN).isin(list(periods))


def _with_period(table: Table, df: DataFrame, allowed: Periods = None) -> DataFrame:
    """Conform `df` to the table's schema and add the period partition column.

    A row outside the `allowed` periods fails the write, as it would overwrite its whole partition.
    """
    period = table.period()
    if allowed is not None:
        error_msg = concat(
            lit(f"a row of {table.name} lies in the unnamed period "), period
        )
        period = F.when(period.isin(list(allowed)), period).otherwise(
            raise_error(error_msg)
        )
    return table.conform(df).withColumn(PERIOD_COLUMN, period)
