"""Monthly job: close the month, write each chat's report and prepare its email."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from daytally.functions.dates import monthly_target_month, year_to_date_months
from daytally.functions.goals import RATIO_TYPE
from daytally.jobs.daily import run_daily
from daytally.operators import marts, reports
from daytally.operators.constraints import filter_accepted, rejected
from daytally.operators.keyed import merge
from daytally.operators.mails import add_recipients
from daytally.session import cached, materialize, run_concurrently
from daytally.sources.tables import (
    CLOSE_FAILURES,
    HABITS,
    HABITS_LOGS,
    HELD_MAILS,
    MONTHLY_REPORT,
    OUTBOX,
    REPORT_DOCUMENTS,
)
from daytally.sources.warehouse import Snapshot, Warehouse, collect_periods

# Columns updated when a month is closed again; the original `created_at` is preserved.
REPORT_METRIC_COLUMNS = ("final_value", "target_value", "compliance_ratio")
AMEND_FAILURE_PREFIX = "amend_"


def run_monthly(warehouse: Warehouse, as_of: datetime) -> None:
    """Close the month containing `as_of` minus five days and write each chat's report."""
    close_month(warehouse, as_of)
    write_html_reports(warehouse, monthly_target_month(as_of))


def run_month_end(
    warehouse: Warehouse,
    responses: DataFrame,
    chats: DataFrame,
    as_of: datetime,
    keep_fraction: bool = False,
) -> None:
    """Load the feed, close the month and fill the outbox.

    The feed is loaded first so that the report includes messages sent after the month's
    last scheduled daily run.
    """
    run_daily(warehouse, responses, as_of, keep_fraction)
    run_monthly(warehouse, as_of)
    fill_outbox(warehouse, chats, as_of)


def close_month(warehouse: Warehouse, as_of: datetime) -> None:
    """Upsert the month's results into the report mart, all or nothing per chat.

    A habit with a zero target or an overflowing ratio is recorded in `close_failures`, and its
    chat's existing rows are left unchanged. Other chats are unaffected.
    """
    months = [monthly_target_month(as_of)]
    facts = warehouse.read(HABITS_LOGS, months)
    with cached(
        marts.compute_monthly_results(facts, warehouse.read(HABITS))
    ) as results:
        warehouse.replace(CLOSE_FAILURES, rejected(results), months)
        valid_results = results.join(
            warehouse.read(CLOSE_FAILURES, months), "chat_id", "left_anti"
        )
        report_rows = marts.build_report_rows(valid_results, as_of)
        warehouse.upsert(
            MONTHLY_REPORT, report_rows, months, update=REPORT_METRIC_COLUMNS
        )


def amend_closed_months(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Apply late-arriving facts to all closed months, preserving the targets used at close.

    Returns the amended rows with old and new metrics; only their months are rewritten. A row
    whose new ratio cannot be stored is left unchanged and recorded in `close_failures`, with
    its reason prefixed by `amend_`. Emails already sent are not updated.
    """
    last_closed_month = monthly_target_month(as_of)
    report = warehouse.read(MONTHLY_REPORT).filter(
        col("month_date") <= last_closed_month
    )
    changes = marts.find_report_amendments(
        report, warehouse.read(HABITS_LOGS), warehouse.read(HABITS)
    )
    changes = materialize(changes, "amendments")

    reason = col("reason")
    amend_failures = rejected(changes).withColumns(
        {
            "reason": concat(lit(AMEND_FAILURE_PREFIX), reason),
            "monthly_target": col("monthly_target").try_cast("int"),
        }
    )
    close_failures = warehouse.read(CLOSE_FAILURES).filter(
        ~reason.startswith(AMEND_FAILURE_PREFIX)
    )
    warehouse.replace(
        CLOSE_FAILURES, close_failures.union(CLOSE_FAILURES.conform(amend_failures))
    )

    ratio = col("ratio").cast(RATIO_TYPE).alias("compliance_ratio")
    metric_columns = ["old_value", "final_value", "old_ratio", ratio]
    amended = filter_accepted(changes).select(*marts.MONTH_KEY, *metric_columns)
    months = collect_periods(MONTHLY_REPORT, amended)
    warehouse.upsert(
        MONTHLY_REPORT, amended, months, update=["final_value", "compliance_ratio"]
    )
    return amended


def backfill_report(warehouse: Warehouse, as_of: datetime) -> None:
    """Rebuild the report mart for all months, rejecting only invalid rows, not whole chats."""
    all_results = marts.compute_monthly_results(
        warehouse.read(HABITS_LOGS), warehouse.read(HABITS)
    )
    with cached(all_results) as results:
        recomputed = marts.build_report_rows(results, as_of)
        existing = warehouse.read(MONTHLY_REPORT).join(
            recomputed, marts.MONTH_KEY, "left_semi"
        )
        report_rows = merge(
            existing, recomputed, marts.MONTH_KEY, update=REPORT_METRIC_COLUMNS
        )
        warehouse.replace(CLOSE_FAILURES, rejected(results))
        warehouse.replace(MONTHLY_REPORT, report_rows)


def compare_with_ytd_average(snapshot: Snapshot, month: str) -> DataFrame:
    """Compare each habit's stored compliance for `month` with its year-to-date average."""
    report = snapshot.read(MONTHLY_REPORT, year_to_date_months(month))
    return marts.build_ytd_comparison(report, snapshot.read(HABITS), month)


def write_html_reports(warehouse: Warehouse, month: str) -> None:
    """Write one HTML report per chat for `month` from the current report mart."""
    documents = reports.render_documents(
        compare_with_ytd_average(warehouse, month), month
    )
    warehouse.replace(REPORT_DOCUMENTS, documents, [month])


def fill_outbox(warehouse: Warehouse, chats: DataFrame, as_of: datetime) -> None:
    """Append ready emails to `outbox`, one per chat and month, and write the rest to `held_mails`.

    Emails in the outbox are never updated or duplicated. A held email is queued by the first
    run after its chat has an address.
    """
    months = [monthly_target_month(as_of)]
    documents = warehouse.read(REPORT_DOCUMENTS, months)
    pending_documents = documents.join(
        warehouse.read(OUTBOX, months), "chat_id", "left_anti"
    )
    mails = add_recipients(pending_documents, chats, as_of)
    is_ready = col("status") == "ready"
    run_concurrently(
        warehouse.spark,
        partial(warehouse.append, OUTBOX, mails.filter(is_ready)),
        partial(warehouse.replace, HELD_MAILS, mails.filter(~is_ready), months),
    )


def get_mail_statuses(warehouse: Warehouse, month: str) -> DataFrame:
    """Return each chat's ready or held email for `month`, excluding the body."""
    ready_mails = warehouse.read(OUTBOX, [month]).withColumn("status", lit("ready"))
    mails = HELD_MAILS.conform(ready_mails).union(warehouse.read(HELD_MAILS, [month]))
    return mails.select("chat_id", "month_date", "recipient", "subject", "status")
