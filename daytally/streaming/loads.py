"""Micro-batch handlers that run the daily load as a stream.

Updates and raw events may arrive in any order, with one exception. The raw log is append-only, so
a message that arrives after its own resend cannot replace it. It is quarantined in
`rejected_updates` as `overtaken_by_resend`.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daytally.jobs.extract import (
    read_unsealed_raw_rows,
    seal_finished_months,
    store_deliveries,
)
from daytally.jobs.facts import load_raw_rows, write_screened_rows
from daytally.jobs.progress import refresh_touched_progress
from daytally.operators.constraints import filter_accepted
from daytally.operators.feed import (
    parse_landed_deliveries,
    find_out_of_order_deliveries,
)
from daytally.operators.screening import screened_rows
from daytally.session import cached
from daytally.sources.offsets import LANDED_STAGE, save_offset, read_offset
from daytally.sources.tables import HABITS, RAW_EVENTS, REJECTED_UPDATES
from daytally.sources.warehouse import Warehouse


def ingest_updates(warehouse: Warehouse, updates: DataFrame, batch_id: int) -> None:
    """Append a batch of landed updates to the raw log, deduplicating on write."""
    now = datetime.now(UTC)
    _append_landed_updates(warehouse, updates, _run_id(batch_id), now)
    seal_finished_months(warehouse, now)


def upsert_facts(warehouse: Warehouse, raw_events: DataFrame, _batch_id: int) -> None:
    """Upsert facts from a batch of raw events. An older message never overwrites a newer one."""
    load_raw_rows(warehouse, raw_events)


def load_updates(warehouse: Warehouse, updates: DataFrame, batch_id: int) -> None:
    """Load a batch of landed updates into the raw log, facts and progress of any affected month.

    Facts are built from the raw log rows with this batch's run id. That excludes resends and
    includes rows written by an interrupted attempt at the same batch.
    """
    now, run_id = datetime.now(UTC), _run_id(batch_id)
    _append_landed_updates(warehouse, updates, run_id, now)
    raw_events = read_unsealed_raw_rows(warehouse).filter(col("run_id") == run_id)
    with screened_rows(raw_events, warehouse.read(HABITS)) as screened:
        months = write_screened_rows(warehouse, screened)
        refresh_touched_progress(warehouse, filter_accepted(screened), months, now)
    seal_finished_months(warehouse, now)


def _append_landed_updates(
    warehouse: Warehouse, updates: DataFrame, run_id: str, now: datetime
) -> None:
    """Append updates to the raw log and advance the offset.

    The out-of-order check runs only if the batch contains an id below the saved offset.
    """
    update_id = col("update_id")
    offset = read_offset(warehouse, LANDED_STAGE)
    with cached(parse_landed_deliveries(updates, run_id)) as deliveries:
        min_id, max_id = deliveries.agg(F.min(update_id), F.max(update_id)).first()
        if None not in (min_id, offset) and min_id < offset:
            later_events = warehouse.read(RAW_EVENTS).filter(update_id > min_id)
            out_of_order = find_out_of_order_deliveries(
                deliveries.filter(update_id < offset), later_events
            )
            warehouse.insert_missing(REJECTED_UPDATES, out_of_order)
        store_deliveries(warehouse, deliveries, now)
    if max_id is not None and (offset is None or max_id >= offset):
        save_offset(warehouse, LANDED_STAGE, max_id + 1)


def _run_id(batch_id: int) -> str:
    return f"stream__{batch_id}"
