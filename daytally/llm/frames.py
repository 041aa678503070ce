"""DataFrame helpers for joining results to input rows, skew-safe joins and materialization."""

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)

from daytally.operators.keyed import estimate_size_bytes, salted_join
from daytally.session import materialize

MOST_BROADCAST_ROWS = 100_000
LEAST_DEALT_BYTES = 4 << 20
MOST_DEALT_BYTES = 64 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key(id_column: str = "doc_id", *content_columns: str | Column) -> Column:
    """Build a row key from the id and a content hash, allowing for null or duplicate ids.

    Only duplicate rows share a key. The key is never null, so it needs no null-safe join.
    """
    content_hash = xxhash64(*(content_columns or ["text"]))
    return struct(col(id_column).alias("id"), content_hash.alias("content"))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that is not in `df`, compared case-insensitively."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]] | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Left join the non-key columns of `results`, which has at most one row per `key`, to `df`.

    If given, `derive_columns` builds the new columns from the result struct, which is null for
    unmatched rows. `drop_repeats` deduplicates by key without an additional shuffle.
    """
    key_col = unique_column_name(df, "key")
    result_col = unique_column_name(df, "found")
    value_cols = [name for name in results.columns if name != "key"]
    packed = results.select(
        col("key").alias(key_col), struct(*value_cols).alias(result_col)
    )
    new_cols = (
        derive_columns(col(result_col))
        if derive_columns
        else {name: col(result_col)[name] for name in value_cols}
    )
    joined = df.withColumn(key_col, key).join(packed, key_col, "left")
    if drop_repeats:
        joined = joined.dropDuplicates([key_col])
    return joined.withColumns(dict(new_cols)).drop(key_col, result_col)


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup `table`, by broadcast if its row count is small, else by `salted_join`."""
    table = stored(table, "lookup")
    if table.count() <= MOST_BROADCAST_ROWS:
        return df.join(broadcast(table), list(key), how)
    return salted_join(df, table, key, salt_columns, how)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough."""
    return broadcast(table) if table.count() <= MOST_BROADCAST_ROWS else table


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition an input of a few small files, which would otherwise leave most cores idle."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    in_size_range = LEAST_DEALT_BYTES < estimate_size_bytes(docs) < MOST_DEALT_BYTES
    if in_size_range and len(docs.inputFiles()) < parallelism:
        return docs.repartition(parallelism, "doc_id")
    return docs


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared folder and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_ids(df: DataFrame, name: str, label: str) -> DataFrame:
    """Materialize `df` with a unique, non-negative id in column `name`.

    Ids are assigned while reading materialized files, so they are stable across task retries.
    """
    return stored(
        stored(df, label).withColumn(name, monotonically_increasing_id()), label
    )


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row even if it is used in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def integer_divide(number: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact even for values beyond double precision."""
    return call_function("div", number, lit(divisor))
