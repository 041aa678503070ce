"""Database-style constraint checks that flag invalid rows with a rejection `reason`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from daytally.functions.columns import any_null, first_matching_label
from daytally.operators.keyed import prepare_skew_lookup, lookup_join
from daytally.sources.schema import Limit


def check_rows(
    df: DataFrame, required_cols: Sequence[str], limits: Sequence[Limit]
) -> DataFrame:
    """Add `reason`: `null_key`, otherwise the first violated limit's reason, or null if valid."""
    violations = {
        "null_key": any_null(required_cols),
        **{limit.reason: limit.broken() for limit in limits},
    }
    return df.withColumn("reason", first_matching_label(violations))


def check_habit_exists(checked: DataFrame, habits: DataFrame) -> DataFrame:
    """Flag otherwise valid rows as `unknown_habit` if their `habit_id` is not in `habits`."""
    habit_ids = habits.select("habit_id", lit(True).alias("found"))
    joined = lookup_join(checked, habit_ids, ["habit_id"], checked.columns, "left")
    return _mark_rejected(joined, col("found").isNull(), "unknown_habit").drop("found")


def check_unique(
    checked: DataFrame, duplicate_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Flag otherwise valid rows as `repeated_key` if their key is in `duplicate_keys`."""
    joined = checked.join(prepare_skew_lookup(duplicate_keys), list(key), "left")
    return _mark_rejected(joined, col("row_count").isNotNull(), "repeated_key").drop(
        "row_count"
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`, ignoring keys that contain a null."""
    key_counts = (
        df.filter(~any_null(key)).groupBy(*key).agg(count("*").alias("row_count"))
    )
    return key_counts.filter(col("row_count") > 1)


def filter_accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed every check."""
    return checked.filter(col("reason").isNull()).drop("reason")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the rows that failed a check, with their rejection reason."""
    return checked.filter(col("reason").isNotNull())


def _mark_rejected(checked: DataFrame, condition: Column, reason: str) -> DataFrame:
    return checked.withColumn("reason", coalesce("reason", when(condition, reason)))
