"""Goal metrics in exact decimals. Results are rounded to two places, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when

from daytally.functions.texts import SLEEP_HABIT

AMOUNT_TYPE = "decimal(12,2)"
RATIO_TYPE = "decimal(5,2)"
MAX_RATIO = Decimal("999.99")


def is_averaged(habit_name: Column) -> Column:
    """Return whether a habit's goal is a monthly mean rather than a sum."""
    return habit_name.eqNullSafe(SLEEP_HABIT)


def is_active(flag: Column) -> Column:
    """Return whether a habit is active, treating a null flag as true."""
    return coalesce(flag, lit(True))


def divide_and_round(amount: Column, divisor: Column) -> Column:
    """Divide two numbers with up to two decimal places and round; null if the divisor is zero.

    The operand precisions give the quotient enough scale for the final rounding to be exact.
    """
    quotient = try_divide(amount.cast("decimal(20,2)"), divisor.cast("decimal(18,2)"))
    return F.round(quotient, 2).cast(AMOUNT_TYPE)


def mean_ratio(ratio: Column) -> Column:
    """Return an aggregate expression for the mean of the non-null ratios."""
    return divide_and_round(F.sum(ratio), count(ratio)).cast(RATIO_TYPE)


def goal_divisor(habit_name: Column, day_count: Column) -> Column:
    """Return the divisor for a habit's total: `day_count` if it is averaged, otherwise 1."""
    return when(is_averaged(habit_name), day_count).otherwise(1).cast("bigint")


def goal_value(habit_name: Column, total: Column, day_count: Column) -> Column:
    """Return the value to compare with the target: the total, or the mean for sleep."""
    return divide_and_round(total, goal_divisor(habit_name, day_count))


def percent_of_target(
    habit_name: Column, total: Column, day_count: Column, target: Column
) -> Column:
    """Express the unrounded goal value as a percentage of the target; null for a zero target."""
    return divide_and_round(total * 100, goal_divisor(habit_name, day_count) * target)
