"""Queries for the month-end close and monthly reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daytally.functions.dates import monthly_target_month
from daytally.jobs import monthly
from daytally.operators import mails, marts, reports
from daytally.operators.constraints import rejected
from daytally.operators.entries import read_messages
from daytally.plans.defaults import (
    MONTH_END_RUN,
    MONTHLY_RUN,
    REPORT_MONTH,
    SAVED_OFFSET,
    SENDER,
)
from daytally.session import scratch_folder
from daytally.sources import exports
from daytally.sources import tables as t
from daytally.sources.offsets import FEED_STAGE, save_offset
from daytally.sources.warehouse import Snapshot, WorkingCopy


def messages_to_report(
    spark: SparkSession, folder: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Compute each habit's monthly and year-to-date compliance directly from raw messages."""
    source = Snapshot(spark, folder)
    messages = read_messages(source.read_for_parsing(t.RAW_EVENTS))
    return marts.build_ytd_comparison_from_messages(
        messages, source.read(t.HABITS), month
    )


def ytd_vs_current(
    spark: SparkSession, folder: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Compute each habit's monthly and year-to-date compliance from the stored report mart."""
    return monthly.compare_with_ytd_average(Snapshot(spark, folder), month)


def report_layout(
    spark: SparkSession, folder: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Return the report title, labels and bar heights for each habit."""
    layout = reports.with_layout_columns(ytd_vs_current(spark, folder, month))
    return layout.drop("name", "ytd_ratio", "current_ratio")


def month_close_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the habits and months whose zero or very small target would fail the close."""
    source = Snapshot(spark, folder)
    return rejected(
        marts.compute_monthly_results(source.read(t.HABITS_LOGS), source.read(t.HABITS))
    )


def load_monthly_report(
    spark: SparkSession, folder: str, as_of: datetime = MONTHLY_RUN
) -> DataFrame:
    """Close a month and return the report mart."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(
        source, copy=[t.MONTHLY_REPORT], link=[t.HABITS_LOGS, t.HABITS]
    )
    monthly.close_month(warehouse, as_of)
    return warehouse.read(t.MONTHLY_REPORT)


def amend_closed_reports(
    spark: SparkSession, folder: str, as_of: datetime = MONTHLY_RUN
) -> DataFrame:
    """Return closed report rows amended for late-arriving facts, using each row's own target."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(
        source, copy=[t.MONTHLY_REPORT], link=[t.HABITS_LOGS, t.HABITS]
    )
    return monthly.amend_closed_months(warehouse, as_of)


def backfill_monthly_report(
    spark: SparkSession, folder: str, as_of: datetime = MONTH_END_RUN
) -> DataFrame:
    """Rebuild the report mart for all months from the fact table."""
    warehouse = WorkingCopy.of(Snapshot(spark, folder), link=[t.HABITS_LOGS, t.HABITS])
    monthly.backfill_report(warehouse, as_of)
    return warehouse.read(t.MONTHLY_REPORT).drop("created_at")


def monthly_report_run(
    spark: SparkSession, folder: str, as_of: datetime = MONTHLY_RUN
) -> DataFrame:
    """Run the full monthly job and return the metrics shown in its reports."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(
        source, copy=[t.MONTHLY_REPORT], link=[t.HABITS_LOGS, t.HABITS]
    )
    monthly.run_monthly(warehouse, as_of)
    return monthly.compare_with_ytd_average(warehouse, monthly_target_month(as_of))


def report_documents(
    spark: SparkSession, folder: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Render each chat's HTML report and plain-text summary."""
    warehouse = WorkingCopy.of(
        Snapshot(spark, folder), link=[t.MONTHLY_REPORT, t.HABITS]
    )
    monthly.write_html_reports(warehouse, month)
    return warehouse.read(t.REPORT_DOCUMENTS, [month]).drop("month_date")


def report_outbox(
    spark: SparkSession, folder: str, as_of: datetime = MONTHLY_RUN
) -> DataFrame:
    """Return each chat's report email status: ready in the outbox, or held with a reason."""
    warehouse = _prepare_outbox_warehouse(Snapshot(spark, folder), as_of)
    return monthly.get_mail_statuses(warehouse, monthly_target_month(as_of))


def report_mail_messages(
    spark: SparkSession,
    folder: str,
    as_of: datetime = MONTHLY_RUN,
    sender: str = SENDER,
) -> DataFrame:
    """Build a complete MIME message for each outbox email, ready for any mail relay."""
    outbox = _prepare_outbox_warehouse(Snapshot(spark, folder), as_of).read(t.OUTBOX)
    return mails.build_mime_messages(outbox, sender, as_of)


def feed_to_mailbox(
    spark: SparkSession,
    folder: str,
    as_of: datetime = MONTH_END_RUN,
    offset: int = SAVED_OFFSET,
) -> DataFrame:
    """Run the month-end pipeline from feed to outbox and return each chat's email and report.

    `close_failed` flags chats whose report is based on stale rows because their close failed.
    """
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(
        source, copy=t.HABIT_CHILD_TABLES, link=[t.RAW_EVENTS, t.HABITS]
    )
    save_offset(warehouse, FEED_STAGE, offset)
    responses = source.read_for_parsing(t.POLL_RESPONSES)
    monthly.run_month_end(warehouse, responses, source.read(t.CHATS), as_of)

    month = monthly_target_month(as_of)
    failures = warehouse.read(t.CLOSE_FAILURES, [month])
    failed_chats = failures.select(
        "chat_id", lit(True).alias("close_failed")
    ).distinct()
    return (
        monthly.get_mail_statuses(warehouse, month)
        .join(failed_chats, "chat_id", "left")
        .fillna({"close_failed": False})
        .join(warehouse.read(t.REPORT_DOCUMENTS, [month]).drop("month_date"), "chat_id")
    )


def month_statement(
    spark: SparkSession, folder: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Export a month's facts with their habit settings as JSON Lines and read them back."""
    export_path = scratch_folder(spark, "statement")
    exports.export_statement(Snapshot(spark, folder), month, export_path)
    return exports.read_statement(spark, export_path)


def _prepare_outbox_warehouse(source: Snapshot, as_of: datetime) -> WorkingCopy:
    warehouse = WorkingCopy.of(source, link=[t.MONTHLY_REPORT, t.HABITS])
    monthly.write_html_reports(warehouse, monthly_target_month(as_of))
    monthly.fill_outbox(warehouse, source.read(t.CHATS), as_of)
    return warehouse
