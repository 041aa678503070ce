"""Queries that train a model on the tables and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.models import (
    abandonment,
    free_text,
    goal_attainment,
    segments,
    sleep_forecast,
)
from daytally.plans.defaults import FORECAST_START, REPORT_MONTH, RISK_DAY
from daytally.sources.tables import HABITS, HABITS_LOGS, MESSAGE_LABELS, RAW_EVENTS
from daytally.sources.warehouse import Snapshot, read_tables


def chat_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster chats into four segments by logging time and success rate."""
    return segments.segment_chats(*read_tables(spark, folder, HABITS_LOGS, HABITS))


def predict_goal_attainment(
    spark: SparkSession, folder: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Predict each habit's probability of reaching its monthly target, as of day ten."""
    facts, habits = read_tables(spark, folder, HABITS_LOGS, HABITS)
    return goal_attainment.predict_attainment(facts, habits, month)


def predict_abandonment(
    spark: SparkSession, folder: str, as_of: date = RISK_DAY
) -> DataFrame:
    """Predict the risk that each active chat stops logging within a month."""
    facts, habits = read_tables(spark, folder, HABITS_LOGS, HABITS)
    return abandonment.predict_abandonment(facts, habits, as_of)


def classify_free_text(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the most likely habit for each message without a keyword."""
    source = Snapshot(spark, folder)
    raw_events = source.read_for_parsing(RAW_EVENTS)
    return free_text.classify_free_text(raw_events, source.read(MESSAGE_LABELS))


def forecast_sleep(
    spark: SparkSession, folder: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each chat's hours of sleep for the next fifteen days."""
    facts, habits = read_tables(spark, folder, HABITS_LOGS, HABITS)
    return sleep_forecast.forecast_sleep(facts, habits, start)
