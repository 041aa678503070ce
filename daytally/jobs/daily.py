"""Daily job: load saved feed responses into the raw log, daily facts and month-to-date progress."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set

from daytally.jobs.extract import (
    extract_responses,
    read_unsealed_raw_rows,
    seal_finished_months,
)
from daytally.jobs.facts import load_raw_rows
from daytally.jobs.progress import refresh_progress
from daytally.sources.offsets import FACTS_STAGE, save_offset, read_offset
from daytally.sources.tables import RAW_EVENTS
from daytally.sources.warehouse import Warehouse, collect_periods


def run_daily(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    keep_fraction: bool = False,
) -> None:
    """Load the feed, refresh progress for the target month of `as_of` and seal finished months."""
    load_feed(warehouse, responses, as_of, keep_fraction)
    refresh_progress(warehouse, as_of)
    seal_finished_months(warehouse, as_of)


def load_feed(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    keep_fraction: bool = False,
) -> None:
    """Append new messages to the raw log, then load the facts up to the same offset.

    The fact load tracks its own offset and reads from the raw log rather than the responses, so
    any later run picks up messages stored by an interrupted attempt. Payloads are read only from
    the months and runs that contain pending messages.
    """
    feed_offset = extract_responses(warehouse, responses, as_of)
    facts_offset = read_offset(warehouse, FACTS_STAGE)
    update_id = col("update_id")
    run_id = col("run_id")
    is_pending = (
        update_id.isNotNull() if facts_offset is None else update_id >= facts_offset
    )
    pending_df = read_unsealed_raw_rows(warehouse).filter(is_pending)
    observation = Observation()
    if months := collect_periods(
        RAW_EVENTS, pending_df.observe(observation, collect_set(run_id).alias("runs"))
    ):
        # Filtering on `run_id` lets Parquet skip imported files. They have no `update_id` to prune
        # on, and Spark does not push down predicates on `timestamp_ntz` columns.
        run_filter = run_id.isNull() | run_id.isin(observation.get["runs"])
        raw_df = warehouse.read(RAW_EVENTS, months).filter(is_pending & run_filter)
        load_raw_rows(warehouse, raw_df, keep_fraction)
    if feed_offset != facts_offset:
        save_offset(warehouse, FACTS_STAGE, feed_offset)
