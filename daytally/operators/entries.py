"""Parse messages into entries and deduplicate them into daily facts.

A *message* row has `chat_id`, `update_id`, `sent` (epoch seconds) and `text`. It is an *entry*
if it has a date and a storable value, and its keyword matches one of its chat's habits. A *fact*
is the latest entry for a habit on a local date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, max_by, when
from pyspark.sql.types import LongType, StringType, StructType

from daytally.functions import texts
from daytally.functions.columns import first_matching_label, with_costly_column
from daytally.functions.dates import local_date
from daytally.functions.json_objects import get_string_field, with_json_object
from daytally.operators.keyed import first_per_key
from daytally.sources.tables import VALUE_LIMIT

PAYLOAD_SCHEMA = (
    StructType()
    .add("update_id", LongType())
    .add("message", StructType().add("date", LongType()).add("text", StringType()))
)
# Habit names are unique per chat, so these natural keys identify habits and facts without a lookup.
HABIT_KEY = ["chat_id", "keyword"]
DAY_KEY = [*HABIT_KEY, "date"]
FACT_VALUE_TYPE = "decimal(5,2)"
# Validation errors that apply only if the habit lookup succeeds.
_POST_LOOKUP_ERRORS = ("non_finite", "value_out_of_range", "date_out_of_range")
_MIN_UPDATE_ID = -(2**63)


def prefilter_by_keyword(raw: DataFrame, keyword: str) -> DataFrame:
    """Drop rows whose payload has neither the keyword nor an escaped letter, to skip parsing them."""
    payload = col("payload")
    has_escaped_letter = payload.contains(r"\u006") | payload.contains(r"\u007")
    return raw.filter(payload.contains(keyword) | has_escaped_letter)


def read_messages(raw: DataFrame) -> DataFrame:
    """Add `is_message`, `update_id`, `sent` and `text` from each raw row's payload."""
    fields = {
        "is_message": col("update.message").isNotNull(),
        "update_id": col("update.update_id"),
        "sent": col("update.message.date"),
    }
    return (
        with_json_object(raw, "payload", "update", PAYLOAD_SCHEMA)
        .withColumns(fields)
        .transform(
            with_costly_column,
            "text",
            get_string_field("payload", "update", "message.text"),
        )
        .drop("update")
    )


def parse_texts(df: DataFrame, keep_fraction: bool = False) -> DataFrame:
    """Parse the `text` column into `keyword`, `number`, `value` and `outcome`.

    `number` is the hours of a sleep message as written. `value` is 1 or 0 for a boolean habit;
    for sleep it is the whole hours (two decimals with `keep_fraction`), or 0 if no number is
    given. `outcome` is `ok` or `zero_fallback` if there is a value, and otherwise
    `unrecognised`, `non_finite` or `value_out_of_range`.
    """
    text, keyword, token, number = (
        col(name) for name in ("text", "keyword", "token", "number")
    )
    is_sleep = keyword == texts.SLEEP_HABIT
    if keep_fraction:
        hours = texts.token_as_hundredths(token, number)
    else:
        hours = when(F.abs(number) < VALUE_LIMIT.high + 1, number).cast("int")
    value = (
        when(~is_sleep, texts.is_marked_done(text).cast("int"))
        .when(number.isNotNull(), hours)
        .when(is_sleep, 0)
    )
    outcome = first_matching_label(
        {
            "unrecognised": keyword.isNull(),
            "non_finite": texts.is_non_finite(number),
            "value_out_of_range": col("value").isNull(),
            "zero_fallback": is_sleep & number.isNull(),
            "ok": lit(True),
        }
    )
    return (
        df.transform(with_costly_column, "keyword", texts.extract_keyword(text))
        .withColumn("token", when(is_sleep, texts.extract_number_token(text)))
        .transform(with_costly_column, "number", texts.token_as_double(token))
        .transform(with_costly_column, "value", value)
        .withColumn("outcome", outcome)
        .drop("token")
    )


def parse_messages(messages: DataFrame, keep_fraction: bool = False) -> DataFrame:
    """Add each message's local `date` and the columns from `parse_texts`."""
    dated = with_costly_column(messages, "date", local_date(col("sent")))
    return parse_texts(dated, keep_fraction)


def parse_candidate_entries(
    messages: DataFrame, keep_fraction: bool = False
) -> DataFrame:
    """Parse messages and keep those with a date and a value, without checking the habit exists."""
    parsed = parse_messages(messages, keep_fraction)
    return parsed.filter(col("date").isNotNull() & col("value").isNotNull())


def unrecognised(messages: DataFrame) -> DataFrame:
    """Return the messages with non-null (possibly blank) text but no keyword."""
    return messages.filter(
        col("text").isNotNull() & texts.extract_keyword(col("text")).isNull()
    )


def join_habits(
    df: DataFrame, habits: DataFrame, *extra: str, how: str = "inner"
) -> DataFrame:
    """Join the habit dimension on `chat_id` and `keyword`, adding `habit_id` and `extra` columns.

    The dimension grows with the number of chats, so broadcasting is left to Spark's size threshold.
    """
    return df.join(build_habit_lookup(habits, *extra), HABIT_KEY, how)


def build_habit_lookup(habits: DataFrame, *extra: str) -> DataFrame:
    """Return `habit_id` and `extra` columns for habits with a known keyword, keyed by HABIT_KEY."""
    return habits.filter(col("name").isin(*texts.KEYWORDS)).select(
        "chat_id", col("name").alias("keyword"), "habit_id", *extra
    )


def with_validation_error(parsed: DataFrame) -> DataFrame:
    """Add `fault`: the first validation error detectable without the habit dimension.

    A date outside the years 1 to 9999 has no month key and is `date_out_of_range`. The keyword is
    nulled when the error takes precedence over a missing habit, so those rows need no lookup.
    """
    error, outcome = col("fault"), col("outcome")
    error_conditions = {
        "non_message": ~col("is_message"),
        "no_text": col("text").isNull(),
        "no_date": col("sent").isNull(),
        **{
            name: outcome == name
            for name in ("unrecognised", "non_finite", "value_out_of_range")
        },
        "date_out_of_range": col("date").isNull(),
    }
    keyword = when(error.isNull() | error.isin(*_POST_LOOKUP_ERRORS), col("keyword"))
    checked = parsed.withColumn("fault", first_matching_label(error_conditions))
    return checked.withColumn("keyword", keyword)


def rejection_reason() -> Column:
    """Derive the rejection reason from `fault` and the joined `habit_id`; null for a valid entry."""
    is_missing_habit = col("keyword").isNotNull() & col("habit_id").isNull()
    return when(is_missing_habit, "missing_dimension").otherwise(col("fault"))


def max_by_update_id(column: str) -> Column:
    """Return an aggregate that selects `column` from the entry with the highest update id."""
    return max_by(column, _update_order()).alias(column)


def get_latest_entries(
    entries: DataFrame, key: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return the highest `update_id` and its `value` for each `key`, plus `extra_aggs`."""
    return (
        entries.groupBy(*key)
        .agg(
            F.max("update_id").alias("update_id"),
            max_by_update_id("value"),
            *extra_aggs
        )
        .withColumn("value", col("value").cast(FACT_VALUE_TYPE))
    )


def build_daily_facts(
    messages: DataFrame,
    habits: DataFrame,
    *extra_aggs: Column,
    keep_fraction: bool = False
) -> DataFrame:
    """Build daily facts from messages, computing `extra_aggs` over each day's entries.

    Entries are deduplicated before the habit join to limit skew: even the most active chat
    contributes only one row per keyword and day.
    """
    return join_habits(
        get_latest_entries(
            parse_candidate_entries(messages, keep_fraction), DAY_KEY, *extra_aggs
        ),
        habits,
    )


def build_facts_with_lineage(entries: DataFrame) -> DataFrame:
    """Build facts from validated entries, keeping each fact's source `raw_event_id`."""
    candidates = entries.select(
        "habit_id", "date", "chat_id", "value", "update_id", "raw_event_id"
    )
    latest_first = bitwise_not(_update_order())
    return first_per_key(candidates, ["habit_id", "date"], latest_first, "raw_event_id")


def _update_order() -> Column:
    return coalesce(col("update_id"), lit(_MIN_UPDATE_ID))
