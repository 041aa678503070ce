"""Recovery drill: inject failures at the two most critical points of the daily load, then retry."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame

from daytally.jobs.daily import load_feed
from daytally.sources.schema import Table
from daytally.sources.tables import OFFSETS
from daytally.sources.warehouse import Periods, WorkingCopy


class SimulatedFailure(Exception):
    """Raised to abort an attempt at a fault injection point."""


class FailBeforeOffsetCommit(WorkingCopy):
    """Fails the load after the raw append, just before the offset is committed."""

    def append(self, table: Table, rows: DataFrame) -> None:
        if table is OFFSETS:
            raise SimulatedFailure("before the offset was saved")
        super().append(table, rows)


class FailDuringFactUpsert(WorkingCopy):
    """Commits alternate months of the fact upsert, then fails the load."""

    def upsert(
        self, table: Table, rows: DataFrame, periods: Periods = None, **policy
    ) -> None:
        periods_to_commit = sorted(periods, reverse=True)[1::2]
        super().upsert(
            table,
            rows.filter(table.in_periods(periods_to_commit)),
            periods_to_commit,
            **policy
        )
        raise SimulatedFailure("midway through the facts")


def run_recovery_drill(
    warehouse: WorkingCopy, responses: DataFrame, as_of: datetime
) -> None:
    """Run the real load three times, failing the first two. Attempts share only on-disk state."""
    for failing_warehouse_cls in (FailBeforeOffsetCommit, FailDuringFactUpsert):
        with suppress(SimulatedFailure):
            load_feed(
                failing_warehouse_cls(
                    warehouse.source, warehouse.root, warehouse.linked
                ),
                responses,
                as_of,
            )
    load_feed(warehouse, responses, as_of)
