"""Transform the feed's two landing sources into rows for the raw log.

Both sources are normalised to a common *delivery* schema: `run_id`, `update_id`, `kind`,
`chat_id`, `message_id`, `sent` (epoch seconds), `text` and the full update as a JSON `payload`.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from daytally.functions.columns import first_matching_label, trim_to_null
from daytally.functions.dates import utc_literal
from daytally.functions.json_objects import get_string_field, with_json_object
from daytally.operators import message_ids
from daytally.operators.keyed import broadcast_if_small, first_per_key, lookup_join

# The name of the feed in the raw log.
DATA_SOURCE = "telegram"
MESSAGE_KEY = ["chat_id", "message_id"]

MESSAGE_SCHEMA = (
    StructType()
    .add("message_id", LongType())
    .add("date", LongType())
    .add("text", StringType())
    .add("chat", StructType().add("id", LongType()))
)
UPDATE_SCHEMA = (
    StructType()
    .add("update_id", LongType())
    .add("message", MESSAGE_SCHEMA)
    .add("edited_message", MESSAGE_SCHEMA)
)
RESPONSE_SCHEMA = (
    StructType()
    .add("ok", BooleanType())
    .add("error_code", LongType())
    .add("result", ArrayType(StringType()))
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse response bodies into a failure `reason` (null on success), `error_code` and `updates`."""
    parsed_body = col("answer")
    reason = first_matching_label(
        {
            "no_body": trim_to_null(col("body")).isNull(),
            "bad_json": parsed_body.isNull(),
            "not_ok": ~parsed_body["ok"].eqNullSafe(True),
        }
    )
    return (
        with_json_object(responses, "body", "answer", RESPONSE_SCHEMA)
        .withColumns(
            {
                "reason": reason,
                "error_code": parsed_body["error_code"],
                "updates": when(parsed_body["ok"], parsed_body["result"]),
            }
        )
        .drop("answer")
    )


def get_failed_responses(parsed: DataFrame) -> DataFrame:
    """Return the failed responses from the output of `parse_responses` or `explode_responses`."""
    return parsed.filter(col("reason").isNotNull())


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per update, with its `position`.

    A response with no updates yields one row with a null `position`. A failed response keeps
    its `body`, so a single pass yields both deliveries and failures.
    """
    payloads = (
        parse_responses(responses)
        .withColumn("body", when(col("reason").isNotNull(), col("body")))
        .select("*", posexplode_outer("updates").alias("position", "payload"))
        .drop("updates")
    )
    return read_updates(payloads)


def parse_polled_deliveries(exploded: DataFrame) -> DataFrame:
    """Extract deliveries from exploded responses, keeping `response_id` and `position`."""
    updates = exploded.filter(col("position").isNotNull())
    return updates.drop("polled_at", "body", "reason", "error_code")


def parse_landed_deliveries(updates: DataFrame, run_id: str | None = None) -> DataFrame:
    """Parse individual updates, given as a JSON `payload` or `bot_updates` rows, into deliveries."""
    parse = read_updates if "payload" in updates.columns else _parse_typed_updates
    return parse(updates).withColumn("run_id", lit(run_id).cast("string"))


def read_updates(payloads: DataFrame) -> DataFrame:
    """Add the delivery columns by parsing the single update in each row's JSON `payload`."""
    message = col("update.message")
    edit = col("update.edited_message")
    text = get_string_field("payload", "update", "message.text")
    edited_text = get_string_field("payload", "update", "edited_message.text")
    fields = {
        "update_id": col("update.update_id"),
        "chat_id": coalesce(message, edit)["chat"]["id"],
        **_delivery_fields(message, edit, text, edited_text),
    }
    parsed = with_json_object(payloads, "payload", "update", UPDATE_SCHEMA)
    return parsed.withColumns(fields).drop("update")


def filter_chat_messages(deliveries: DataFrame) -> DataFrame:
    """Keep messages with a `chat_id`, excluding edits and service updates."""
    return deliveries.filter((col("kind") == "message") & col("chat_id").isNotNull())


def parse_landed_messages(updates: DataFrame) -> DataFrame:
    """Parse chat messages from individual updates, requiring an update id for deduplication."""
    return filter_chat_messages(parse_landed_deliveries(updates)).filter(
        col("update_id").isNotNull()
    )


def filter_from_offset(deliveries: DataFrame, offset: int | None) -> DataFrame:
    """Drop updates below the offset. Updates with a null id are kept, to be rejected downstream."""
    if offset is None:
        return deliveries
    return deliveries.filter(col("update_id").isNull() | (col("update_id") >= offset))


def next_offset(deliveries: DataFrame, offset: int | None) -> int | None:
    """Return the next offset: the highest update id plus one, but never less than `offset`."""
    current_offset = lit(offset).cast("bigint")
    return deliveries.agg(greatest(F.max("update_id") + 1, current_offset)).first()[0]


def get_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the updates rejected from the raw log, deduplicated and with their `reason`."""
    rejected = deliveries.withColumn("reason", _delivery_rejection_reason()).filter(
        col("reason").isNotNull()
    )
    return rejected.groupBy("update_id", "chat_id", "payload", "reason").agg(
        F.min("run_id").alias("run_id")
    )


def build_new_raw_rows(
    deliveries: DataFrame,
    raw: DataFrame,
    older_id_bitmaps: DataFrame | None,
    received_at: datetime,
    *tie_breakers: str,
) -> DataFrame:
    """Build the raw log rows to append for messages not already in `raw` or `older_id_bitmaps`.

    Deliveries are deduplicated per message, keeping the lowest update id and then the lowest
    `tie_breakers`. Only the log's two key columns are read. When the batch's id blocks are few
    enough to broadcast, they filter both scans, so shuffle size scales with the batch rather than
    the full history.
    """
    messages = deliveries.filter(_delivery_rejection_reason().isNull()).select(
        "chat_id",
        col("message_id").alias("id"),
        "update_id",
        "run_id",
        "payload",
        *tie_breakers,
    )
    blocks = broadcast_if_small(message_ids.get_distinct_blocks(messages))
    filter_to_blocks = partial(
        DataFrame.join, other=blocks, on=message_ids.BLOCK_KEY, how="left_semi"
    )
    stored_bitmaps = filter_to_blocks(
        message_ids.to_bitmaps(message_ids.with_numeric_id(raw))
    )
    if older_id_bitmaps is not None:
        stored_bitmaps = message_ids.union_bitmaps(
            stored_bitmaps, filter_to_blocks(older_id_bitmaps)
        )
    deduplicated = first_per_key(
        messages, ["chat_id", "id"], "update_id", *tie_breakers
    )
    return (
        message_ids.with_membership_flag(deduplicated, "is_stored", stored_bitmaps)
        .filter(~col("is_stored"))
        .select(
            utc_literal(received_at).alias("received_at"),
            lit(DATA_SOURCE).alias("data_source"),
            "chat_id",
            col("id").cast("string").alias("message_id"),
            "run_id",
            "payload",
            "update_id",
        )
    )


def find_out_of_order_deliveries(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Return deduplicated deliveries whose message is already stored under a higher update id."""
    messages = deliveries.filter(_delivery_rejection_reason().isNull()).dropDuplicates(
        ["update_id"]
    )
    stored = raw.select(
        "chat_id",
        col("message_id").try_cast("bigint").alias("message_id"),
        col("update_id").alias("stored_id"),
    )
    joined = lookup_join(messages, stored, ["chat_id", "message_id"], ["update_id"])
    out_of_order = joined.filter(col("update_id") < col("stored_id"))
    return out_of_order.withColumn("reason", lit("overtaken_by_resend"))


def _parse_typed_updates(updates: DataFrame) -> DataFrame:
    """Convert typed updates to deliveries, nesting the chat in the message as polled payloads do."""
    message = col("message")
    edit = col("edited_message")
    chat = struct(col("chat_id").alias("id"))
    update = struct(
        "update_id",
        "chat_id",
        message.withField("chat", chat).alias("message"),
        edit.withField("chat", chat).alias("edited_message"),
    )
    fields = {
        "payload": to_json(update),
        **_delivery_fields(message, edit, message["text"], edit["text"]),
    }
    return updates.withColumns(fields).drop("message", "edited_message")


def _delivery_fields(
    message: Column, edit: Column, text: Column, edited_text: Column
) -> dict[str, Column]:
    is_message = message.isNotNull()
    kinds = {
        "message": is_message,
        "edited_message": edit.isNotNull(),
        "other": lit(True),
    }
    return {
        "kind": first_matching_label(kinds),
        "message_id": when(is_message, message["message_id"]).otherwise(
            edit["message_id"]
        ),
        "sent": when(is_message, message["date"]).otherwise(edit["date"]),
        "text": when(is_message, text).otherwise(edited_text),
    }


def _delivery_rejection_reason() -> Column:
    return first_matching_label(
        {
            "no_update_id": col("update_id").isNull(),
            "non_message": col("kind") != "message",
            "no_key": col("chat_id").isNull() | col("message_id").isNull(),
        }
    )
