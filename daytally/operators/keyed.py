"""Key-based operators: deduplication, skew-tolerant joins, upserts and comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from daytally.functions.columns import any_null, explode_range

MAX_BROADCAST_KEYS = 2_000_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
ROWS_PER_SALT = 100


def first_per_key(
    df: DataFrame, key: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the first row per key by `order_by`. Partial aggregation keeps hot keys cheap."""
    values = struct(*_non_key_columns(df, key))
    first_rows = df.groupBy(*key).agg(min_by(values, struct(*order_by)).alias("picked"))
    return first_rows.select(*key, "picked.*")


def last_per_key(
    df: DataFrame, key: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Return the last row per key by `order_by`, aggregating as in `first_per_key`."""
    values = struct(*_non_key_columns(df, key))
    last_rows = df.groupBy(*key).agg(max_by(values, struct(*order_by)).alias("picked"))
    return last_rows.select(*key, "picked.*")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `other`, using null-safe equality."""
    return _filter_by_keys(df, other, key, "left_anti")


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `other`, using null-safe equality."""
    return _filter_by_keys(df, other, key, "left_semi")


def prepare_skew_lookup(aggregated: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to potentially skewed data.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate on the join key would reuse its partitioning, so force an extra shuffle.
    """
    return aggregated.hint("rebalance")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a narrow DataFrame if it is small; otherwise prepare it for a shuffle join.

    May trigger a count: Spark estimates a filtered DataFrame at the size of its source, and
    would shuffle a large table to join it with only a few rows.
    """
    is_small = fits_broadcast(keys) or keys.count() <= MAX_BROADCAST_KEYS
    return broadcast(keys) if is_small else prepare_skew_lookup(keys)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's file size is within the session's broadcast threshold."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `table` is small enough, falling back to `salted_join`."""
    if fits_broadcast(table):
        return df.join(broadcast(table), list(key), how)
    return salted_join(df, table, key, salt_by, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `table`, salting hot and null keys to distribute them across tasks.

    The most frequent keys are salted by the `salt_by` columns in proportion to their row counts,
    and only their rows in `table` are replicated. Any other key has at most 1/MAX_HOT_KEYS of
    the rows. Detecting hot keys requires a second scan of the key columns of `df`.
    """
    salt_count = least(ceil(count("*") / ROWS_PER_SALT), lit(MAX_SALTS))
    counts = df.groupBy(*key).agg(count("*").alias("_rows"), salt_count.alias("_salts"))
    hot_keys = (
        counts.filter(col("_salts") > 1)
        .orderBy(desc("_rows"), *key)
        .limit(MAX_HOT_KEYS)
    )
    salt_lookup = broadcast(hot_keys.drop("_rows"))
    num_buckets = coalesce("_salts", lit(1))
    salt = pmod(
        xxhash64(*salt_by), when(any_null(key), MAX_SALTS).otherwise(num_buckets)
    )
    left = df.join(salt_lookup, list(key), "left").withColumn("_salt", salt)
    right = table.join(salt_lookup, list(key), "left").withColumn(
        "_salt", explode_range(num_buckets)
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*key, "_salt"], how)
        .drop("_salt")
    )


def full_outer_join_versions(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join two versions into `old` and `new` structs; a missing side is null."""
    left = old.select(*key, struct(*_non_key_columns(old, key)).alias("old"))
    right = new.select(*key, struct(*_non_key_columns(new, key)).alias("new"))
    return left.join(right, list(key), "full_outer")


def upsert_action(column: str) -> Column:
    """Classify an upsert's effect on `column` of a `full_outer_join_versions` row (null-safe)."""
    return (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old")[column].eqNullSafe(col("new")[column]), "unchanged")
        .otherwise("updated")
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    update: Sequence[str] | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Return `target` with `source` upserted. Source nulls overwrite values; no rows are deleted.

    New keys are inserted with all columns. For matched keys, the `update` columns (all by default)
    are overwritten if `condition` holds; it can refer to `old.<column>` and `new.<column>`.
    """
    old, new = col("old"), col("new")
    is_insert = old.isNull()
    use_source = (
        new.isNotNull()
        if condition is None
        else is_insert | (new.isNotNull() & condition)
    )
    merged_columns = [
        when(use_source if update is None or name in update else is_insert, new[name])
        .otherwise(old[name])
        .alias(name)
        for name in _non_key_columns(target, key)
    ]
    return full_outer_join_versions(target, source, key).select(*key, *merged_columns)


def merge_batch(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    update: Sequence[str] | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Upsert like `merge`, but shuffle only the matched target rows when `source` is small.

    Both sides are read more than once, so `source` should be cached.
    """
    if source.count() > MAX_BROADCAST_KEYS:
        return merge(target, source, key, update, condition)
    keys = broadcast(source.select(*key))
    matched, unmatched = (
        target.join(keys, list(key), how) for how in ("left_semi", "left_anti")
    )
    return merge(matched, source, key, update, condition).unionByName(unmatched)


def _filter_by_keys(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select([col(name).alias(f"known_{name}") for name in key])
    return df.join(
        other_keys, [col(name).eqNullSafe(col(f"known_{name}")) for name in key], how
    )


def _non_key_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in key]
