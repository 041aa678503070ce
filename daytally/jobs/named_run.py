"""Loading the stored raw rows of one run, and telling what became of each."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from daytally.jobs.facts import FACT_KEY, upsert_entries
from daytally.jobs.progress import refresh_progress
from daytally.operators.constraints import filter_accepted, rejected
from daytally.operators.entries import build_facts_with_lineage
from daytally.operators.keyed import lookup_join
from daytally.operators.marts import MONTH_KEY
from daytally.operators.screening import screened_rows
from daytally.session import cached, materialize
from daytally.sources.tables import (
    HABITS,
    HABITS_LOGS,
    MONTHLY_PROGRESS,
    RAW_EVENTS,
    REJECTED_MESSAGES,
)
from daytally.sources.warehouse import Warehouse, collect_periods

log = logging.getLogger(__name__)


def load_run(warehouse: Warehouse, run_id: str, as_of: datetime) -> DataFrame:
    """Take one run's raw rows into facts and quarantine, and refresh the progress as of a moment.

    Any run id will do, whether or not a scheduler knows it; no other run's payloads are parsed. A
    fact that a later message has set stays. A run without rows is logged and changes nothing, and
    loading a run again changes nothing either.

    Returns each raw row's `outcome`: `loaded` for the run's last entry of a habit and day,
    `superseded` for its other entries, else `rejected`. An entry also has its `habit_id`, `date`
    and `value`, and the `fact_value` and `mtd_value` that its day and month have afterwards.
    """
    raw = warehouse.read(RAW_EVENTS).filter(col("run_id") == run_id)
    with (
        screened_rows(raw, warehouse.read(HABITS)) as screened,
        cached(build_facts_with_lineage(filter_accepted(screened))) as winners,
    ):
        months = collect_periods(HABITS_LOGS, winners)
        if arrival_months := collect_periods(REJECTED_MESSAGES, screened):
            warehouse.insert_missing(
                REJECTED_MESSAGES, rejected(screened), arrival_months
            )
            upsert_entries(warehouse, winners, months)
            refresh_progress(warehouse, as_of)
        else:
            log.warning("the raw log has no rows of the run %r", run_id)
        return materialize(
            _build_load_outcomes(warehouse, screened, winners, months), "run-outcomes"
        )


def _build_load_outcomes(
    warehouse: Warehouse, screened: DataFrame, winners: DataFrame, months: list[str]
) -> DataFrame:
    fact_value = col("value").alias("fact_value")
    facts = warehouse.read(HABITS_LOGS, months).select(*FACT_KEY, fact_value)
    days = (
        winners.select(*FACT_KEY, col("raw_event_id").alias("winner"))
        .join(facts, FACT_KEY)
        .withColumn("month_date", HABITS_LOGS.period())
        .join(warehouse.read(MONTHLY_PROGRESS, months), MONTH_KEY, "left")
    )
    won = col("raw_event_id").eqNullSafe(col("winner"))
    entries = lookup_join(
        filter_accepted(screened), days, FACT_KEY, ["raw_event_id"]
    ).select(
        "raw_event_id",
        when(won, "loaded").otherwise("superseded").alias("outcome"),
        "habit_id",
        "date",
        "value",
        "fact_value",
        "mtd_value",
    )
    rejects = rejected(screened).select(
        "raw_event_id", lit("rejected").alias("outcome")
    )
    return entries.unionByName(rejects, allowMissingColumns=True)
