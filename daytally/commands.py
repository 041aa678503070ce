"""CLI commands. Each function's parameters define its command-line options.

`inputs` is the directory of externally managed tables, such as `poll_responses.parquet`.
Naive timestamps are treated as UTC. A scheduler should pass the run's logical time as `as_of`,
so that a late retry still targets the same month.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daytally.functions.dates import monthly_target_month
from daytally.jobs import facts, named_run, progress
from daytally.jobs.compact import compact_finished_months, compact_periods
from daytally.jobs.create import create_warehouse
from daytally.jobs.daily import run_daily
from daytally.jobs.habits import load_habit_edits
from daytally.jobs.monthly import (
    amend_closed_months,
    backfill_report,
    fill_outbox,
    get_mail_statuses,
    run_month_end,
    run_monthly,
)
from daytally.jobs.purge import purge_closed_chats
from daytally.sources import exports, landing
from daytally.sources import tables as t
from daytally.sources.dumps import CsvDump
from daytally.sources.offsets import FEED_STAGE, save_offset, read_offset
from daytally.sources.schema import Table
from daytally.sources.warehouse import Snapshot, Warehouse
from daytally.streaming.runner import Stream


def create(
    warehouse: Warehouse,
    source: Snapshot,
    csv: bool = False,
    chat_id: int | None = None,
    offset: int | None = None,
    load_time: datetime | None = None,
) -> None:
    """Create the tables from Parquet or CSV sources, optionally setting the initial feed offset.

    Missing columns use their defaults; missing arrival and creation times use the load time.
    """
    tables = CsvDump(source.spark, source.root) if csv else source
    create_warehouse(warehouse, tables, chat_id, load_time)
    if offset is not None:
        save_offset(warehouse, FEED_STAGE, offset)


def next_offset(warehouse: Warehouse) -> None:
    """Print the next offset for the feed client, or an empty line before the first load."""
    offset = read_offset(warehouse, FEED_STAGE)
    print("" if offset is None else offset)


def load_habits(
    warehouse: Warehouse, inputs: Snapshot, keep_fraction: bool = False
) -> None:
    """Apply manual habit edits, then retry the quarantined messages for those habits."""
    load_habit_edits(warehouse, inputs.read(t.HABIT_EDITS))
    facts.retry_quarantine(warehouse, keep_fraction)


def load_staged(warehouse: Warehouse, inputs: Snapshot) -> None:
    """Validate the staged records and upsert them into the fact table."""
    facts.load_staged_records(warehouse, inputs.read(t.STAGED_LOGS))


def daily(
    warehouse: Warehouse,
    inputs: Snapshot,
    as_of: datetime,
    run_id: str | None = None,
    response_files: str | None = None,
    keep_fraction: bool = False,
) -> None:
    """Load saved responses into the raw log, facts and month-to-date progress.

    Responses are read from `poll_responses`, optionally filtered by `run_id`, or from a
    `response_files` directory with one response body per file.
    """
    run_daily(
        warehouse,
        _read_responses(inputs, run_id, response_files, as_of),
        as_of,
        keep_fraction,
    )


def monthly(warehouse: Warehouse, inputs: Snapshot, as_of: datetime) -> None:
    """Close the month, write each chat's report and populate the outbox."""
    run_monthly(warehouse, as_of)
    fill_outbox(warehouse, inputs.read(t.CHATS), as_of)
    _print_month_summary(warehouse, monthly_target_month(as_of))


def month_end(
    warehouse: Warehouse,
    inputs: Snapshot,
    as_of: datetime,
    run_id: str | None = None,
    response_files: str | None = None,
    keep_fraction: bool = False,
) -> None:
    """Run the daily job, then the monthly job, so the report includes the latest messages."""
    responses = _read_responses(inputs, run_id, response_files, as_of)
    run_month_end(warehouse, responses, inputs.read(t.CHATS), as_of, keep_fraction)
    _print_month_summary(warehouse, monthly_target_month(as_of))


def rerun(
    warehouse: Warehouse,
    inputs: Snapshot,
    run_id: str | None = None,
    keep_fraction: bool = False,
) -> None:
    """Repair the facts affected by the given run, defaulting to all failed runs."""
    run_ids = (
        facts.get_failed_run_ids(inputs.read(t.JOB_RUNS))
        if run_id is None
        else [run_id]
    )
    facts.rerun_runs(warehouse, run_ids, keep_fraction).groupBy("action").count().show()


def load_run(warehouse: Warehouse, run_id: str, as_of: datetime) -> None:
    """Load one run's stored raw rows into facts and progress, and print counts by outcome."""
    counts = (
        named_run.load_run(warehouse, run_id, as_of)
        .groupBy("outcome")
        .count()
        .collect()
    )
    summary = ", ".join(f"{count} {outcome}" for outcome, count in sorted(counts))
    print(f"{run_id}: {summary or 'no raw rows'}")


def transform(warehouse: Warehouse) -> None:
    """Split the full raw log into `clean_records` and the quarantine without modifying facts."""
    facts.transform_raw_log(warehouse)


def rebuild(
    warehouse: Warehouse, publish: bool = False, keep_fraction: bool = False
) -> None:
    """Reprocess the full raw log into `rebuilt_logs`, optionally overwriting the facts with it."""
    facts.rebuild_facts(warehouse, publish, keep_fraction)


def amend(warehouse: Warehouse, as_of: datetime) -> None:
    """Apply late-arriving facts to all closed months, using the targets in effect at close."""
    amend_closed_months(warehouse, as_of).groupBy("month_date").count().orderBy(
        "month_date"
    ).show()


def backfill(warehouse: Warehouse, as_of: datetime) -> None:
    """Recompute both marts for all months using the current targets."""
    progress.backfill_progress(warehouse, as_of)
    backfill_report(warehouse, as_of)


def purge(warehouse: Warehouse, inputs: Snapshot, before: datetime) -> None:
    """Rewrite the tables to remove chats whose accounts were closed before the cutoff."""
    for table, row_count in purge_closed_chats(
        warehouse, inputs.read(t.CHATS), before
    ).items():
        print(f"{table}: {row_count} rows taken out")


def compact(warehouse: Warehouse, table: Table, as_of: datetime | None = None) -> None:
    """Compact a table's small files, optionally only for months that ended by `as_of`."""
    if as_of is None:
        compacted_periods = compact_periods(warehouse, table)
    else:
        compacted_periods = compact_finished_months(warehouse, table, as_of)
    print(
        f"{table.name}: merged the files of {', '.join(compacted_periods) or 'no period'}"
    )


def export_statement(warehouse: Warehouse, month: str, to: str) -> None:
    """Export a month's facts as JSON Lines to a new directory."""
    exports.export_statement(warehouse, month, to)


def export_pages(
    warehouse: Warehouse, month: str, to: str, chat_id: int | None = None
) -> None:
    """Export a month's reports as JSON Lines, or one chat's report as HTML, to a new directory."""
    if chat_id is None:
        exports.export_pages(warehouse, month, to)
    else:
        exports.export_page(warehouse, month, chat_id, to)


def export_mails(warehouse: Warehouse, month: str, to: str, sender: str) -> None:
    """Export a month's outbox as MIME messages to a new directory."""
    exports.export_mails(warehouse, month, to, sender, datetime.now(UTC))


def stream(
    warehouse: Warehouse,
    job: Stream,
    folder: str,
    json_lines: bool = False,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Stream a landing directory, either once for the available files or on a trigger interval."""
    if not json_lines:
        source = landing.stream_rows(
            warehouse.spark, folder, job.reads, files_per_batch
        )
    elif job.reads is t.BOT_UPDATES:
        source = landing.stream_update_lines(warehouse.spark, folder, files_per_batch)
    else:
        raise ValueError(
            f"the stream {job.name} reads raw rows from Parquet, not JSON lines"
        )
    job.start(source, warehouse, every).awaitTermination()


COMMANDS = (
    create,
    next_offset,
    load_habits,
    load_staged,
    daily,
    monthly,
    month_end,
    rerun,
    load_run,
    transform,
    rebuild,
    amend,
    backfill,
    purge,
    compact,
    export_statement,
    export_pages,
    export_mails,
    stream,
)


def _read_responses(
    inputs: Snapshot, run_id: str | None, response_dir: str | None, as_of: datetime
) -> DataFrame:
    if response_dir is not None:
        run_id = run_id or f"daily__{as_of:%Y-%m-%dT%H:%M}"
        return landing.read_response_files(inputs.spark, response_dir, run_id)
    responses = inputs.read_for_parsing(t.POLL_RESPONSES)
    return responses if run_id is None else responses.filter(col("run_id") == run_id)


def _print_month_summary(warehouse: Warehouse, month: str) -> None:
    failed_count = (
        warehouse.read(t.CLOSE_FAILURES, [month]).select("chat_id").distinct().count()
    )
    print(f"{month}: the close failed for {failed_count} chats")
    get_mail_statuses(warehouse, month).groupBy("status").count().orderBy(
        "status"
    ).show()
