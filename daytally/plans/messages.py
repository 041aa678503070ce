"""Queries that show how the feed and its messages are parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from daytally.audits import payloads, texts
from daytally.functions.texts import SLEEP_HABIT
from daytally.jobs.extract import quarantine_failed_responses
from daytally.operators import feed
from daytally.operators.entries import (
    build_daily_facts,
    prefilter_by_keyword,
    max_by_update_id,
    read_messages,
)
from daytally.operators.keyboards import build_keyboard_requests
from daytally.operators.message_edits import apply_latest_edits
from daytally.sources import tables as t
from daytally.sources.warehouse import Snapshot, WorkingCopy, read_tables


def unnest_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid poll responses into one row per delivered update."""
    responses = Snapshot(spark, folder).read_for_parsing(t.POLL_RESPONSES)
    return feed.parse_polled_deliveries(feed.explode_responses(responses)).select(
        "response_id",
        "position",
        "run_id",
        "update_id",
        "kind",
        "chat_id",
        "message_id",
        "text",
    )


def failed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine failed poll responses and read them back from the quarantine table."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(source)
    parsed_responses = feed.parse_responses(source.read_for_parsing(t.POLL_RESPONSES))
    quarantine_failed_responses(warehouse, parsed_responses)
    return warehouse.read(t.REJECTED_RESPONSES).drop("body")


def message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw messages into typed columns, including their local date and month."""
    return payloads.extract_message_fields(
        Snapshot(spark, folder).read_for_parsing(t.RAW_EVENTS)
    )


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON payload fields and their types by month."""
    return payloads.profile_payload_fields(
        Snapshot(spark, folder).read_for_parsing(t.RAW_EVENTS)
    )


def parse_message_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct message text with its frequency and parse result."""
    return texts.text_readings(Snapshot(spark, folder).read_for_parsing(t.RAW_EVENTS))


def unrecognised_texts(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Return each month's most widely used texts that the parser does not recognise."""
    return texts.unrecognised_phrases(
        Snapshot(spark, folder).read_for_parsing(t.RAW_EVENTS), top
    )


def missing_habits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the habits that chats log but have never configured."""
    source = Snapshot(spark, folder)
    return texts.missing_habits(
        source.read_for_parsing(t.RAW_EVENTS), source.read(t.HABITS)
    )


def sleep_with_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Return sleep facts with fractional hours alongside the whole hours that are loaded."""
    source = Snapshot(spark, folder)
    messages = read_messages(
        prefilter_by_keyword(source.read_for_parsing(t.RAW_EVENTS), SLEEP_HABIT)
    )
    habits = source.read(t.HABITS)
    facts = build_daily_facts(
        messages, habits, max_by_update_id("number"), keep_fraction=True
    )
    return facts.filter(col("keyword") == SLEEP_HABIT).select(
        "habit_id",
        "date",
        col("value").alias("hours"),
        coalesce(col("number").cast("int"), lit(0)).alias("whole_hours"),
    )


def apply_message_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Build facts from the typed updates after applying the latest message edits."""
    source = Snapshot(spark, folder)
    messages = apply_latest_edits(
        feed.parse_landed_deliveries(source.read(t.BOT_UPDATES))
    )
    facts = build_daily_facts(
        messages, source.read(t.HABITS), max_by_update_id("was_edited")
    )
    return facts.select("habit_id", "date", "value", "was_edited")


def reply_keyboards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a reply keyboard request for each open chat, with buttons for its habits."""
    return build_keyboard_requests(*read_tables(spark, folder, t.HABITS, t.CHATS))
