"""Tests for small-file compaction. All messages are synthetic."""

from datetime import datetime
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import Observation

from daytally import Warehouse
from daytally.jobs import compact
from daytally.sources.tables import RAW_EVENTS
from tests.support import raw_row, rows, run_with_interruptions, append_rows, update

AS_OF = datetime(2026, 3, 31)


@pytest.fixture
def warehouse(warehouse):
    for run in range(4):
        arrivals = enumerate(["2025-12-31", "2026-02-01", "2026-03-01"] * 5, run * 100)
        events = [
            raw_row(
                update(n, 1, n, Random(n).randbytes(2_000).hex()), f"run-{run}", day
            )
            for n, day in arrivals
        ]
        append_rows(
            warehouse, RAW_EVENTS, [{**events[0], "payload": None}, *events[1:]]
        )
    return warehouse


def list_partition_files(warehouse, month="*"):
    return set(Path(warehouse.path(RAW_EVENTS)).glob(f"period={month}/*.parquet"))


def test_compacts_only_finished_months_and_is_idempotent(warehouse):
    original_rows = rows(warehouse.read(RAW_EVENTS))
    march_files = list_partition_files(warehouse, "202603")
    job = partial(compact.compact_finished_months, table=RAW_EVENTS, as_of=AS_OF)
    assert run_with_interruptions(warehouse, job) == 1

    files_after = list_partition_files(warehouse)
    assert march_files < files_after and len(files_after - march_files) == 2
    assert rows(warehouse.read(RAW_EVENTS)) == original_rows
    assert job(warehouse) == [] and list_partition_files(warehouse) == files_after


def test_large_partition_is_split_by_target_file_size(warehouse, monkeypatch):
    get_file_sizes = partial(compact.file_sizes, warehouse, RAW_EVENTS)
    monkeypatch.setattr(
        compact, "FILE_BYTES", int(sum(get_file_sizes()["202602"]) / 2.5)
    )
    assert compact.compact_periods(warehouse, RAW_EVENTS, ["202602"]) == ["202602"]
    compacted_sizes = get_file_sizes()["202602"]
    assert (
        1 < len(compacted_sizes) <= -(-sum(compacted_sizes) // compact.FILE_BYTES) < 4
    )


def test_row_loss_aborts_compaction_and_preserves_original_data(spark, warehouse):
    class LossyWarehouse(Warehouse):
        def _write(self, table, df, *args):
            super()._write(table, df.filter("message_id <> '1'"), *args)

    original_rows = rows(warehouse.read(RAW_EVENTS))
    with pytest.raises(compact.CompactionError):
        compact.compact_finished_months(
            LossyWarehouse(spark, warehouse.root), RAW_EVENTS, AS_OF
        )
    assert rows(warehouse.read(RAW_EVENTS)) == original_rows


def test_duplicate_in_one_partition_does_not_mask_row_loss_in_another(spark, warehouse):
    class CorruptingWarehouse(Warehouse):
        def _write(self, table, df, *args):
            copy_count_sql = (
                "CASE message_id WHEN '0' THEN 0 WHEN '1' THEN 2 ELSE 1 END"
            )
            corrupted_df = df.selectExpr(
                "*", f"explode(array_repeat(0, {copy_count_sql})) AS copy"
            )
            super()._write(table, corrupted_df.drop("copy"), *args)

    original_rows = rows(warehouse.read(RAW_EVENTS))
    with pytest.raises(compact.CompactionError):
        compact.compact_finished_months(
            CorruptingWarehouse(spark, warehouse.root), RAW_EVENTS, AS_OF
        )
    assert rows(warehouse.read(RAW_EVENTS)) == original_rows


def test_checksum_scan_reads_only_compacted_files(warehouse, monkeypatch):
    def spy_checksums(table, df):
        scanned_files.extend(Path(file).name for file in df.inputFiles())
        return original_checksums(table, df)

    original_checksums = compact._checksums
    scanned_files = []
    files_before = list_partition_files(warehouse)
    monkeypatch.setattr(compact, "_checksums", spy_checksums)
    compact.compact_finished_months(warehouse, RAW_EVENTS, AS_OF)
    assert sorted(scanned_files) == sorted(
        file.name for file in list_partition_files(warehouse) - files_before
    )


def test_compaction_tolerates_metrics_double_counted_by_task_retries(
    warehouse, monkeypatch
):
    get_metrics = Observation.get.fget
    doubled_metrics = property(
        lambda observation: {
            name: 2 * value for name, value in get_metrics(observation).items()
        }
    )
    monkeypatch.setattr(Observation, "get", doubled_metrics)
    original_rows = rows(warehouse.read(RAW_EVENTS))
    assert compact.compact_finished_months(warehouse, RAW_EVENTS, AS_OF) == [
        "202512",
        "202602",
    ]
    assert rows(warehouse.read(RAW_EVENTS)) == original_rows


def test_compaction_preserves_duplicates_and_all_null_rows(warehouse):
    for _ in range(2):
        append_rows(
            warehouse,
            RAW_EVENTS,
            [{}, {"received_at": AS_OF}, raw_row(update(1, 1, 1, ""))],
        )
    original_rows = rows(warehouse.read(RAW_EVENTS))
    assert compact.compact_periods(warehouse, RAW_EVENTS) == warehouse.periods(
        RAW_EVENTS
    )
    assert (
        rows(warehouse.read(RAW_EVENTS)) == original_rows
        and len(list_partition_files(warehouse)) == 4
    )


def test_compacts_partition_with_only_empty_files(spark, warehouse):
    for _ in range(2):
        warehouse.folder(RAW_EVENTS).append(RAW_EVENTS.fillers(spark, ["202601"]))
    assert compact.compact_periods(warehouse, RAW_EVENTS, ["202601"]) == ["202601"]
    assert (
        warehouse.read(RAW_EVENTS, ["202601"]).isEmpty()
        and len(list_partition_files(warehouse, "202601")) == 1
    )
