"""Fault-tolerant partition writes that never lose or duplicate rows.

Spark overwrites a partition by deleting it and then renaming the new one into place, and it drops
the new one if that fails. Existing rows are therefore first backed up to a hidden directory under
the table. While a backup is *active*, all readers read its periods from the backup. A successful
write removes its own backup; any backup left active is restored by the table's next write.
"""

import logging
import secrets
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from daytally.sources import folders
from daytally.sources.schema import PERIOD_COLUMN, Table

_BACKUP_PREFIX = "_backup-"
_SUCCESS_MARKER = "_SUCCESS"
_SETTLED = "_SETTLED"
# One sample file per period. File names are unique, so it shows whether the period was overwritten.
FirstFiles = dict[str, str | None]

log = logging.getLogger(__name__)


def write_partitions(df: DataFrame, path: str, mode: str) -> None:
    """Append to or overwrite only the partitions present in `df`.

    By default, all writes to a directory stage their committed tasks under attempt ID 0, so an
    append would also publish output left by a killed write. Each write therefore gets its own ID.
    The other two options pin defaults: publish only on job commit, and write a success marker.
    """
    (
        df.write.option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
        .option("mapreduce.fileoutputcommitter.algorithm.version", 1)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .parquet(path, mode, partitionBy=PERIOD_COLUMN)
    )


class TableFolder:
    """A table's directory and the backups that were active when this instance was created."""

    def __init__(self, spark: SparkSession, table: Table, path: str):
        self.spark = spark
        self.table = table
        self.path = path
        all_backups = [
            f"{path}/{name}/rows"
            for name in folders.list_names(spark, path, f"{_BACKUP_PREFIX}*")
        ]
        self.backups = [backup for backup in all_backups if self._stands(backup)]

    def partitions(self) -> dict[str, str]:
        """Return the read path for each period, preferring active backups. Has no side effects."""
        partition_paths = self._live()
        for backup in self.backups:
            partition_paths |= self._periods_in(backup)
        return partition_paths

    def append(self, df: DataFrame) -> None:
        """Append `df`, which must include the period column."""
        self._restore_standing()
        write_partitions(df, self.path, "append")

    def overwrite(
        self,
        df: DataFrame,
        periods: Collection[str] | None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the given periods (all if None) with `df`, rolling back on failure.

        `validate` runs on the new files while the backup is active, and may raise to reject them.
        """
        self._restore_standing()
        old_paths = self._live(periods)
        old_files = self._first_files(old_paths)
        with (
            self._backup_of(old_paths, old_files, periods)
            if old_paths
            else nullcontext()
        ):
            self._replace(df, old_files)
            if validate:
                validate(self._read(self.path, list(old_paths.values())))

    @contextmanager
    def _backup_of(
        self,
        old_paths: dict[str, str],
        old_files: FirstFiles,
        periods: Collection[str] | None,
    ) -> Iterator[None]:
        backup_root = f"{self.path}/{_BACKUP_PREFIX}{secrets.token_hex(8)}"
        backup = f"{backup_root}/rows"
        write_partitions(
            self._read(self.path, list(old_paths.values())), backup, "errorifexists"
        )
        try:
            yield
        except Exception:
            if (current_files := self._first_files(self._live(periods))) != old_files:
                self._replace(self._read(backup, [backup]), current_files)
            self._discard(backup_root)
            raise
        self._discard(backup_root)

    def _replace(self, df: DataFrame, old_files: FirstFiles) -> None:
        """Overwrite with `df`. A period whose old file remains had no new rows and is truncated."""
        write_partitions(df, self.path, "overwrite")
        stale_periods = [
            period
            for period, file in old_files.items()
            if file and folders.exists(self.spark, file)
        ]
        if stale_periods:
            write_partitions(
                self.table.fillers(self.spark, stale_periods), self.path, "overwrite"
            )

    def _restore_standing(self) -> None:
        for backup in self.backups:
            log.warning(
                "restoring %s from %s, which can be cleared afterwards",
                self.path,
                backup,
            )
            write_partitions(self._read(backup, [backup]), self.path, "overwrite")
            folders.write_new_file(self.spark, f"{backup}/{_SETTLED}", b"")

    def _discard(self, backup_root: str) -> None:
        """Delete this write's backup, deactivating it before any of its data is removed."""
        folders.remove(self.spark, f"{backup_root}/rows/{_SUCCESS_MARKER}")
        folders.remove(self.spark, backup_root)

    def _stands(self, backup: str) -> bool:
        markers = folders.list_names(self.spark, backup, "_*")
        return _SUCCESS_MARKER in markers and _SETTLED not in markers

    def _live(self, periods: Collection[str] | None = None) -> dict[str, str]:
        paths = self._periods_in(self.path)
        return {
            period: paths[period]
            for period in paths
            if periods is None or period in periods
        }

    def _periods_in(self, folder: str) -> dict[str, str]:
        names = folders.list_names(self.spark, folder, f"{PERIOD_COLUMN}=*")
        return {unquote(name.partition("=")[2]): f"{folder}/{name}" for name in names}

    def _first_files(self, partitions: dict[str, str]) -> FirstFiles:
        return {
            period: folders.find_any_file(self.spark, path)
            for period, path in partitions.items()
        }

    def _read(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.table.stored_ddl}, {PERIOD_COLUMN} string"
        )
        return reader.option("basePath", base_path).parquet(*paths)
