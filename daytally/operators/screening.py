"""Classify raw rows as valid entries or rejects while avoiding shuffles of their payloads.

Only quarantined rows need their payload, but rejection can depend on the habit lookup. A small
lookup is broadcast, so nothing is shuffled. Otherwise, unmatched habit keys are first hashed into
a fixed-size bitmap (a single-hash Bloom filter); only rows that match it or have an invalid value
keep their payload through the join.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from daytally.operators import entries
from daytally.operators.entries import HABIT_KEY
from daytally.operators.keyed import fits_broadcast, salted_join
from daytally.session import cached

BITMAP_WORDS = 2**21
_PASSTHROUGH_COLUMNS = [
    "raw_event_id",
    "received_at",
    "run_id",
    "update_id",
    *entries.DAY_KEY,
    "value",
]
_SALT_COLUMNS = ["raw_event_id", "update_id"]


@contextmanager
def screened_rows(
    raw: DataFrame, habits: DataFrame, keep_fraction: bool = False
) -> Iterator[DataFrame]:
    """Yield all raw rows as valid entries (null `reason`) or rejects that keep their payload.

    The result is cached within the context, so each payload is parsed only once.
    """
    messages = entries.parse_messages(entries.read_messages(raw), keep_fraction)
    parsed = entries.with_validation_error(messages).select(
        *_PASSTHROUGH_COLUMNS, "fault", "payload"
    )
    habit_lookup = entries.build_habit_lookup(habits)
    with ExitStack() as stack:
        if fits_broadcast(habit_lookup):
            validated = _finalize_validation(
                parsed.join(broadcast(habit_lookup), HABIT_KEY, "left")
            )
        else:
            parsed = stack.enter_context(cached(parsed))
            habit_keys = parsed.select(HABIT_KEY).dropna(subset="keyword").distinct()
            habit_ids = stack.enter_context(
                cached(habit_keys.join(habit_lookup, HABIT_KEY, "left"))
            )
            validated = validate_with_shuffle_join(parsed, habit_ids)
        yield stack.enter_context(cached(validated))


def validate_with_shuffle_join(parsed: DataFrame, habit_ids: DataFrame) -> DataFrame:
    """Validate parsed rows against a mapping of each chat and keyword to a `habit_id` or null."""
    word_index, bit_position = _bitmap_address()
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    unmatched_keys = habit_ids.filter(col("habit_id").isNull())
    bitmap = unmatched_keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )

    has_keyword = col("keyword").isNotNull()
    indexed = parsed.filter(has_keyword).withColumn("word", word_index)
    probed = indexed.join(broadcast(bitmap), "word", "left")
    may_be_rejected = col("fault").isNotNull() | getbit(
        "bits", bit_position
    ).eqNullSafe(1)
    valid = salted_join(
        probed.filter(~may_be_rejected).drop("payload"),
        habit_ids,
        HABIT_KEY,
        _SALT_COLUMNS,
    )
    reject_candidates = salted_join(
        probed.filter(may_be_rejected), habit_ids, HABIT_KEY, _SALT_COLUMNS, "left"
    )
    joined = reject_candidates.unionByName(valid, allowMissingColumns=True)
    return _finalize_validation(
        joined.unionByName(parsed.filter(~has_keyword), allowMissingColumns=True)
    )


def _bitmap_address() -> tuple[Column, Column]:
    """Return the bitmap word index and bit position for a chat and keyword."""
    key_hash = xxhash64(*HABIT_KEY)
    return pmod(shiftright(key_hash, 6), BITMAP_WORDS), pmod(key_hash, 64).cast("int")


def _finalize_validation(df: DataFrame) -> DataFrame:
    payload = when(col("reason").isNotNull(), col("payload")).alias("payload")
    validated = df.withColumn("reason", entries.rejection_reason())
    return validated.select(*_PASSTHROUGH_COLUMNS, "habit_id", "reason", payload)
