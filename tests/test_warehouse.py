"""Tests for table reads and writes, and for the session helpers."""

from datetime import date, datetime
from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, date_add, lit, raise_error, when

from daytally import Snapshot, Warehouse
from daytally.session import enable_skew_handling, run_concurrently, scratch_folder
from daytally.sources import publishing
from daytally.sources.publishing import write_partitions
from daytally.sources.schema import Table
from daytally.sources.warehouse import WorkingCopy
from tests.support import make_df, rows, append_rows, write_tables

COUNTS_TABLE = Table(
    "counts", {"day": "date", "count": "int"}, key=("day",), dated_by="day"
)
MAY = date(2026, 5, 31)
JUNE = date(2026, 6, 1)
ANCIENT = date(33, 1, 1)


def list_partition_files(warehouse, period):
    return set(Path(warehouse.path(COUNTS_TABLE), f"period={period}").glob("*.parquet"))


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(COUNTS_TABLE).dtypes == [("day", "date"), ("count", "int")]
    assert warehouse.read(COUNTS_TABLE).isEmpty()


def test_reading_snapshot_as_warehouse_raises(spark, tmp_path):
    snapshot_dir = write_tables(tmp_path / "snapshot", {COUNTS_TABLE: [(MAY, 1)]})
    with pytest.raises(ValueError, match="import it"):
        Warehouse(spark, snapshot_dir).read(COUNTS_TABLE)


def test_period_filters_match_for_snapshot_and_warehouse(spark, warehouse, tmp_path):
    counts = [(ANCIENT, 1), (MAY, 2), (JUNE, 3), (None, 4)]
    append_rows(warehouse, COUNTS_TABLE, counts)
    snapshot = Snapshot(
        spark, write_tables(tmp_path / "snapshot", {COUNTS_TABLE: counts})
    )

    assert warehouse.periods(COUNTS_TABLE) == ["003301", "202605", "202606", "undated"]
    for reader in (warehouse, snapshot):
        assert rows(reader.read(COUNTS_TABLE, ["003301", "undated"]), "count") == [
            (1,),
            (4,),
        ]
        assert rows(reader.read(COUNTS_TABLE, skip=["202605"]), "count") == [
            (1,),
            (3,),
            (4,),
        ]
        assert reader.read(COUNTS_TABLE, []).isEmpty()


def test_upsert_does_not_rewrite_other_partitions(warehouse):
    append_rows(warehouse, COUNTS_TABLE, [(MAY, 1), (JUNE, 2)])
    may_files = list_partition_files(warehouse, "202605")
    warehouse.upsert(COUNTS_TABLE, make_df(COUNTS_TABLE, [(JUNE, 5)]), ["202606"])
    assert rows(warehouse.read(COUNTS_TABLE)) == [(MAY, 1), (JUNE, 5)]
    assert list_partition_files(warehouse, "202605") == may_files


def test_replace_can_clear_and_repopulate_partition(warehouse):
    append_rows(warehouse, COUNTS_TABLE, [(ANCIENT, 0), (MAY, 1), (JUNE, 2)])
    warehouse.replace(
        COUNTS_TABLE, make_df(COUNTS_TABLE, [(JUNE, 5)]), ["202605", "202606"]
    )
    assert rows(warehouse.read(COUNTS_TABLE)) == [(ANCIENT, 0), (JUNE, 5)]
    warehouse.replace(COUNTS_TABLE, make_df(COUNTS_TABLE, [(MAY, 7)]))
    assert rows(warehouse.read(COUNTS_TABLE)) == [(MAY, 7)]


def test_row_outside_target_partitions_is_rejected_without_data_loss(warehouse):
    append_rows(warehouse, COUNTS_TABLE, [(MAY, 1), (JUNE, 2)])
    for write in (warehouse.upsert, warehouse.replace):
        with pytest.raises(Exception, match="unnamed period 202605"):
            write(
                COUNTS_TABLE, make_df(COUNTS_TABLE, [(date(2026, 5, 1), 9)]), ["202606"]
            )
    assert rows(warehouse.read(COUNTS_TABLE)) == [(MAY, 1), (JUNE, 2)]


def test_unusual_month_keys_round_trip_as_partition_values(spark, warehouse):
    table = Table(
        "keys", {"month_date": "string"}, key=("month_date",), dated_by="month_date"
    )
    keys = [("",), ("000101",), ("20/5*%",)]
    append_rows(warehouse, table, keys)
    assert rows(warehouse.read(table, ["20/5*%"])) == keys[2:]
    assert (
        rows(warehouse.read(table))
        == rows(Snapshot(spark, warehouse.root).read(table))
        == keys
    )


def test_failure_in_last_write_task_leaves_table_unchanged(spark, warehouse):
    append_rows(warehouse, COUNTS_TABLE, [(MAY, 1), (JUNE, 2)])
    row_id = col("id").cast("int")
    failing_df = spark.range(8, numPartitions=8).select(
        date_add(lit(MAY), row_id).alias("day"),
        when(row_id == 7, raise_error("made to fail")).otherwise(9).alias("count"),
    )
    for write in (warehouse.append, warehouse.replace, warehouse.upsert):
        with pytest.raises(Exception, match="made to fail"):
            write(COUNTS_TABLE, failing_df)
        assert rows(warehouse.read(COUNTS_TABLE)) == [(MAY, 1), (JUNE, 2)]


def test_append_does_not_commit_task_output_from_killed_append(warehouse):
    append_rows(warehouse, COUNTS_TABLE, [(MAY, 1)])
    table_dir = Path(warehouse.path(COUNTS_TABLE))
    copytree(
        table_dir / "period=202605",
        table_dir / "_temporary/0/task_1_m_000000/period=202606",
    )
    append_rows(warehouse, COUNTS_TABLE, [(JUNE, 2)])
    assert rows(warehouse.read(COUNTS_TABLE)) == [(MAY, 1), (JUNE, 2)]


def inject_overwrite_failure(monkeypatch, tmp_path, error):
    """Make the next overwrite raise `error` after writing its partitions and removing May's."""

    def write_then_fail(df, path, mode):
        write_partitions(df, path, mode)
        if mode == "overwrite":
            monkeypatch.undo()
            Path(path, "period=202605").rename(tmp_path / "lost")
            raise error

    monkeypatch.setattr(publishing, "write_partitions", write_then_fail)


def test_failed_overwrite_rolls_back_all_partitions(
    spark, warehouse, monkeypatch, tmp_path
):
    append_rows(warehouse, COUNTS_TABLE, [(MAY, 1), (JUNE, 2)])
    inject_overwrite_failure(monkeypatch, tmp_path, OSError("made to fail"))
    with pytest.raises(OSError, match="made to fail"):
        warehouse.upsert(
            COUNTS_TABLE,
            make_df(COUNTS_TABLE, [(MAY, 7), (JUNE, 8), (date(2026, 7, 1), 9)]),
        )
    parquet_df = spark.read.parquet(warehouse.path(COUNTS_TABLE)).dropna(subset="day")
    assert rows(parquet_df, "day", "count") == [(MAY, 1), (JUNE, 2)]
    assert not list(Path(warehouse.path(COUNTS_TABLE)).glob("_backup*"))


def test_reads_after_killed_overwrite_return_old_rows_without_moving_files(
    spark, warehouse, monkeypatch, tmp_path
):
    append_rows(warehouse, COUNTS_TABLE, [(MAY, 1), (JUNE, 2)])
    inject_overwrite_failure(monkeypatch, tmp_path, SystemExit())
    with pytest.raises(SystemExit):
        warehouse.upsert(COUNTS_TABLE, make_df(COUNTS_TABLE, [(MAY, 7), (JUNE, 8)]))

    paths_before = set(Path(warehouse.root).rglob("*"))
    for reader_cls in (Warehouse, Snapshot):
        assert rows(reader_cls(spark, warehouse.root).read(COUNTS_TABLE)) == [
            (MAY, 1),
            (JUNE, 2),
        ]
    assert set(Path(warehouse.root).rglob("*")) == paths_before

    warehouse.upsert(
        COUNTS_TABLE, make_df(COUNTS_TABLE, [(date(2026, 5, 1), 3)]), ["202605"]
    )
    assert not warehouse.folder(COUNTS_TABLE).backups
    assert rows(warehouse.read(COUNTS_TABLE), "count") == [(1,), (2,), (3,)]


def test_working_copy_does_not_modify_source(spark, tmp_path):
    source = Snapshot(
        spark, write_tables(tmp_path / "source", {COUNTS_TABLE: [(MAY, 1)]})
    )
    copied = WorkingCopy.of(source, copy=[COUNTS_TABLE])
    copied.upsert(COUNTS_TABLE, make_df(COUNTS_TABLE, [(MAY, 2)]))
    linked = WorkingCopy.of(source, link=[COUNTS_TABLE])
    append_rows(linked, COUNTS_TABLE, [(JUNE, 3)])
    with pytest.raises(ValueError, match="linked"):
        linked.upsert(COUNTS_TABLE, make_df(COUNTS_TABLE, [(MAY, 2)]))

    assert rows(copied.read(COUNTS_TABLE)) == [(MAY, 2)]
    assert rows(linked.read(COUNTS_TABLE)) == [(MAY, 1), (JUNE, 3)]
    assert rows(source.read(COUNTS_TABLE)) == [(MAY, 1)]


def test_timestamps_are_partitioned_by_utc_month(spark, tmp_path):
    table = Table("moments", {"at": "timestamp_ntz"}, key=("at",), dated_by="at")
    may_end = datetime(2026, 5, 31, 23, 59, 59, 999_999)
    june_start = datetime(2026, 6, 1)
    source = Snapshot(
        spark, write_tables(tmp_path / "source", {table: [(may_end,), (june_start,)]})
    )
    for reader in (source, WorkingCopy.of(source, copy=[table])):
        assert rows(reader.read(table, ["202605"])) == [(may_end,)]


def test_scratch_folder_on_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "work")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch_folder(cluster_session, "work").startswith(
        "hdfs:///shared/daytally/work-"
    )


def test_skew_handling_preserves_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    enable_skew_handling(session)
    assert session.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
