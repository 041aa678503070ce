"""Apply message edits, which the standard load ignores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when

from daytally.functions.columns import any_null
from daytally.operators.feed import MESSAGE_KEY


def apply_latest_edits(deliveries: DataFrame) -> DataFrame:
    """Return each original message with the text of its latest edit and a `was_edited` flag.

    The original update id and date are preserved. Edits without an original are dropped.
    """
    kind = col("kind")
    update_id = col("update_id")
    original, edit = col("original"), col("edit")
    message_order = when(kind == "message", update_id)
    edit_order = when(kind == "edited_message", update_id)
    versions = (
        deliveries.filter(~any_null(MESSAGE_KEY))
        .groupBy(*MESSAGE_KEY)
        .agg(
            min_by(struct(update_id, "sent", "text"), message_order).alias("original"),
            max_by(struct("text"), edit_order).alias("edit"),
        )
    )
    return versions.filter(original.isNotNull()).select(
        "chat_id",
        "original.update_id",
        "original.sent",
        when(edit.isNull(), original["text"]).otherwise(edit["text"]).alias("text"),
        edit.isNotNull().alias("was_edited"),
    )
