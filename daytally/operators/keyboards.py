"""Build the reply keyboards that let chats log their habits with one tap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat_ws,
    flatten,
    lit,
    size,
    struct,
    to_json,
    when,
)

from daytally.functions.goals import is_active
from daytally.functions.texts import DONE_MARK, KEYWORDS, SLEEP_HABIT, BOOLEAN_HABITS

# The icon on each habit's buttons, and the mark for "not done".
ICONS = {"gym": "🏋️", "leer": "📚", "ingles": "🗣️"}
NOT_DONE_MARK = "❌"

BUTTON_HINT = "Marcá cada hábito del día con su botón."
SLEEP_HINT = f"Para anotar tus horas de sueño, enviá por ejemplo: {SLEEP_HABIT} 8"


def build_keyboard_requests(habits: DataFrame, chats: DataFrame) -> DataFrame:
    """Return each chat's number of `buttons` and the JSON `request` for a feed client to post.

    Button pairs are generated only for a chat's own active habits, so no tap is rejected as
    `missing_dimension`. Closed and migrated chats are excluded.
    """
    inactive_chats = chats.filter(
        col("left_at").isNotNull() | col("moved_to").isNotNull()
    )
    habit_flags = (
        habits.filter(col("name").isin(*KEYWORDS) & is_active(col("is_active")))
        .groupBy("chat_id")
        .agg(*[bool_or(col("name") == keyword).alias(keyword) for keyword in KEYWORDS])
        .join(inactive_chats, "chat_id", "left_anti")
    )
    button_pairs = [
        when(col(keyword), _button_pair(keyword)) for keyword in BOOLEAN_HABITS
    ]
    has_buttons = size("keyboard") > 0
    hints = concat_ws(
        "\n", when(has_buttons, BUTTON_HINT), when(col(SLEEP_HABIT), SLEEP_HINT)
    )
    markup = struct(
        "keyboard", lit(True).alias("resize_keyboard"), lit(True).alias("is_persistent")
    )
    request = struct(
        "chat_id", hints.alias("text"), when(has_buttons, markup).alias("reply_markup")
    )
    return habit_flags.withColumn(
        "keyboard", array_compact(array(*button_pairs))
    ).select(
        "chat_id",
        size(flatten("keyboard")).alias("buttons"),
        to_json(request).alias("request"),
    )


def _button_pair(keyword: str) -> Column:
    labels = [
        f"{ICONS[keyword]} {keyword} {mark}" for mark in (DONE_MARK, NOT_DONE_MARK)
    ]
    return array(*[struct(lit(label).alias("text")) for label in labels])
