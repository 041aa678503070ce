"""Column expressions that parse habit keywords and reported values from message text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    isnan,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from daytally.functions.columns import first_matching_label

# Habit keywords in priority order, and the marker for "done".
BOOLEAN_HABITS = ("gym", "leer", "ingles")
SLEEP_HABIT = "dormir"
KEYWORDS = (*BOOLEAN_HABITS, SLEEP_HABIT)
DONE_MARK = "✅"

_DIGIT_SEPARATOR = r"(?<=[0-9])_(?=[0-9])"
_NUMBER_PATTERN = (
    r"(?i)\A\s*+([+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|infinity|inf))\s*+\z"
)


def extract_keyword(text: Column) -> Column:
    """Return the highest-priority keyword in the text (case-sensitive), or null if none match."""
    return first_matching_label(
        {keyword: text.contains(keyword) for keyword in KEYWORDS}
    )


def is_marked_done(text: Column) -> Column:
    """Return whether the text contains the done marker."""
    return text.contains(DONE_MARK)


def extract_number_token(text: Column) -> Column:
    """Return the second space-separated token if it is numeric, otherwise an empty string.

    The regex is applied before any cast because Spark would also accept `6.5d` and `0x1p2`.
    """
    token = coalesce(get(split(text, " ", 3), 1), lit(""))
    return regexp_extract(
        regexp_replace(token, _DIGIT_SEPARATOR, ""), _NUMBER_PATTERN, 1
    )


def token_as_double(token: Column) -> Column:
    """Cast a numeric token to double; null if empty. A signed `nan` also parses as NaN."""
    return when(token != "", coalesce(token.try_cast("double"), lit(float("nan"))))


def token_as_hundredths(token: Column, number: Column) -> Column:
    """Round a token to two decimal places, half away from zero; null beyond ±999.99.

    `number` is the token as a double, used to guard the decimal cast against extreme exponents.
    """
    magnitude = F.abs(number)
    bounded_token = when(magnitude < 0.001, "0").when(magnitude < 1000, token)
    return bounded_token.try_cast("decimal(5,2)")


def is_non_finite(number: Column) -> Column:
    """Return whether a double is NaN or infinite."""
    return isnan(number) | (F.abs(number) == float("inf"))
