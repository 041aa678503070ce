"""Queries that analyse habits, chats and traffic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.analytics import consistency, peers, progress, sleep, traffic
from daytally.functions.dates import format_month_key
from daytally.operators import habit_edits, moves
from daytally.plans.defaults import LATEST_DAY
from daytally.sources.tables import (
    CHATS,
    HABIT_EDITS,
    HABITS,
    HABITS_LOGS,
    MONTHLY_REPORT,
    RAW_EVENTS,
)
from daytally.sources.warehouse import Snapshot, read_tables


def month_to_date_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each habit's daily month-to-date progress toward its target."""
    return progress.compute_month_to_date_progress(
        *read_tables(spark, folder, HABITS_LOGS, HABITS)
    )


def goal_pace(spark: SparkSession, folder: str, as_of: date = LATEST_DAY) -> DataFrame:
    """Classify monthly goals as reached, on pace or behind on the given date."""
    snapshot = Snapshot(spark, folder)
    facts = snapshot.read(HABITS_LOGS, [format_month_key(as_of)])
    return progress.goal_pace(facts, snapshot.read(HABITS), as_of)


def ytd_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the year-to-date mean and month-over-month change for each reported month."""
    return progress.compute_ytd_history(*read_tables(spark, folder, MONTHLY_REPORT))


def year_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot compliance to one row per habit and year, with a column per month."""
    return progress.pivot_report_by_month(
        *read_tables(spark, folder, MONTHLY_REPORT, HABITS)
    )


def target_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity period of each monthly target."""
    return habit_edits.build_target_periods(*read_tables(spark, folder, HABIT_EDITS))


def compliance_at_past_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each month's compliance against the target in effect at the time."""
    inputs = read_tables(spark, folder, HABITS_LOGS, HABITS, HABIT_EDITS)
    return habit_edits.compliance_at_past_targets(*inputs)


def habit_streaks(
    spark: SparkSession, folder: str, as_of: date = LATEST_DAY
) -> DataFrame:
    """Compute each habit's longest and current streak of completed days."""
    return consistency.compute_streaks(
        *read_tables(spark, folder, HABITS_LOGS, HABITS), as_of
    )


def habit_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled calendar per habit, distinguishing missed days from unreported days."""
    return consistency.build_habit_calendar(*read_tables(spark, folder, HABITS_LOGS))


def lapsed_habits(
    spark: SparkSession, folder: str, as_of: date = LATEST_DAY
) -> DataFrame:
    """Find active habits with no entries for a week, for use in reminders."""
    inputs = read_tables(spark, folder, HABITS_LOGS, HABITS, CHATS)
    return consistency.find_lapsed_habits(*inputs, as_of)


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate logging activity and success by habit name and weekday."""
    return consistency.compute_weekday_profile(
        *read_tables(spark, folder, HABITS_LOGS, HABITS)
    )


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the chats in each monthly cohort that are still logging in later months."""
    return consistency.retention_cohorts(
        *read_tables(spark, folder, HABITS_LOGS, HABITS)
    )


def rolling_sleep_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seven-day rolling sleep average and shortfall for each night."""
    return sleep.compute_rolling_average(
        *read_tables(spark, folder, HABITS_LOGS, HABITS)
    )


def sleep_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers in each chat's sleep hours, such as typos or values entered in minutes."""
    return sleep.find_outliers(*read_tables(spark, folder, HABITS_LOGS, HABITS))


def sleep_vs_gym(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate sleep duration with subsequent gym activity for each chat."""
    return sleep.correlate_sleep_with_gym(
        *read_tables(spark, folder, HABITS_LOGS, HABITS)
    )


def monthly_leaderboard(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Rank the top chats by compliance for each month and standard habit."""
    return peers.build_leaderboard(
        *read_tables(spark, folder, MONTHLY_REPORT, HABITS), top
    )


def approx_peer_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each habit's monthly percentile rank among its peers."""
    return peers.compute_peer_percentiles(
        *read_tables(spark, folder, MONTHLY_REPORT, HABITS)
    )


def compliance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up compliance across chats by month and habit, with subtotals and a grand total."""
    return peers.compute_compliance_rollup(
        *read_tables(spark, folder, MONTHLY_REPORT, HABITS)
    )


def approx_active_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and 30-day active chat counts."""
    return traffic.estimate_active_chats(*read_tables(spark, folder, RAW_EVENTS))


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly percentiles of the lag between send time and ingestion."""
    return traffic.estimate_arrival_lag(
        Snapshot(spark, folder).read_for_parsing(RAW_EVENTS)
    )


def flooding_chats(spark: SparkSession, folder: str, percent: int = 1) -> DataFrame:
    """Find chats that send a disproportionate share of a month's messages."""
    return traffic.flooding_chats(*read_tables(spark, folder, RAW_EVENTS), percent)


def resolve_moved_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each chat to the current chat that should receive its history and reports."""
    return moves.resolve_moves(*read_tables(spark, folder, CHATS))


def inherited_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily facts that current chats inherit from chats that moved to them."""
    return moves.get_inherited_facts(
        *read_tables(spark, folder, HABITS_LOGS, HABITS, CHATS)
    )
