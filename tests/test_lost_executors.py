"""Tests that simulate executor loss by clearing caches and failing each write task once."""

from functools import partial

from pyspark import TaskContext

from daytally import Snapshot
from daytally.jobs import facts
from daytally.jobs.habits import load_habit_edits
from daytally.jobs.monthly import backfill_report, run_month_end
from daytally.plans.defaults import MONTH_END_RUN
from daytally.session import run_concurrently
from daytally.sources import tables as t
from daytally.sources.warehouse import WorkingCopy
from tests.support import snapshot_warehouse


class ExecutorLossWarehouse(WorkingCopy):
    def _write(self, table, df, *how):
        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made to fail")

        self.spark.catalog.clearCache()
        super()._write(table, df.mapInArrow(fail_first_attempt, df.schema), *how)


def run_jobs(warehouse):
    read_source = warehouse.source.read
    load_habit_edits(warehouse, read_source(t.HABIT_EDITS))
    facts.load_staged_records(warehouse, read_source(t.STAGED_LOGS))
    facts.rerun_runs(
        warehouse, [run.run_id for run in read_source(t.JOB_RUNS).collect()]
    )
    backfill_report(warehouse, MONTH_END_RUN)
    run_month_end(
        warehouse, read_source(t.POLL_RESPONSES), read_source(t.CHATS), MONTH_END_RUN
    )


def test_jobs_produce_same_output_after_executor_loss(spark, odd_tables):
    source = Snapshot(spark, odd_tables)
    baseline, working_copy = (
        WorkingCopy.of(source, copy=t.LAYER_TABLES) for _ in range(2)
    )
    fault_injected = ExecutorLossWarehouse(source, working_copy.root)
    run_concurrently(
        spark, partial(run_jobs, baseline), partial(run_jobs, fault_injected)
    )
    assert snapshot_warehouse(fault_injected, "raw_event_id") == snapshot_warehouse(
        baseline, "raw_event_id"
    )
