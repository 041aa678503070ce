"""Sets of message ids, packed into bitmaps.

Ids are sequential within a chat, so a *bitmap* row (`chat_id`, `block`, `bits`) represents up to
64 messages: bit n of `bits` is set if the chat has the id `block * 64 + n`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    col,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

BLOCK_KEY = ["chat_id", "block"]
IDS_PER_BITMAP = 64
_BLOCK_SHIFT = 6


def with_numeric_id(df: DataFrame) -> DataFrame:
    """Cast `message_id` to a numeric `id`, keeping only rows where it is a canonical integer."""
    parsed = df.withColumn("id", col("message_id").try_cast("bigint"))
    return parsed.filter(col("id").cast("string") == col("message_id"))


def to_bitmaps(ids: DataFrame, *by: str | Column) -> DataFrame:
    """Pack (`chat_id`, `id`) rows into bitmaps for each `by` group, deduplicating the ids."""
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), _bit_position())
    return _with_block(ids).groupBy(*by, *BLOCK_KEY).agg(bit_or(bit_mask).alias("bits"))


def get_distinct_blocks(ids: DataFrame) -> DataFrame:
    """Return the distinct blocks that contain the given ids."""
    return _with_block(ids).select(*BLOCK_KEY).distinct()


def with_membership_flag(
    ids: DataFrame, output_col: str, bitmaps: DataFrame
) -> DataFrame:
    """Flag in `output_col` whether each id is in `bitmaps`, which must have one row per block."""
    is_set = getbit("bits", _bit_position()).eqNullSafe(1)
    joined = _with_block(ids).join(bitmaps, BLOCK_KEY, "left")
    return joined.withColumn(output_col, is_set).drop("block", "bits")


def union_bitmaps(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the union of two bitmap sets, with one row per block."""
    combined = left.select(*BLOCK_KEY, "bits").union(right.select(*BLOCK_KEY, "bits"))
    return combined.groupBy(*BLOCK_KEY).agg(bit_or("bits").alias("bits"))


def bitmaps_to_id_ranges(bitmaps: DataFrame) -> DataFrame:
    """Decode each bitmap into ranges of consecutive ids, from `first_id` to `last_id`."""
    bits = col("bits")

    def get_boundary_ids(neighbour_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(bitwise_not(neighbour_bits))
        positions = sequence(lit(0), lit(IDS_PER_BITMAP - 1))
        set_positions = F.filter(positions, lambda pos: getbit(boundary_bits, pos) == 1)
        return transform(set_positions, lambda pos: col("block") * IDS_PER_BITMAP + pos)

    boundaries = bitmaps.select(
        "chat_id",
        get_boundary_ids(shiftleft(bits, 1)).alias("first_id"),
        get_boundary_ids(shiftrightunsigned(bits, 1)).alias("last_id"),
    )
    return boundaries.select("chat_id", inline(arrays_zip("first_id", "last_id")))


def _with_block(ids: DataFrame) -> DataFrame:
    return ids.withColumn("block", shiftright("id", _BLOCK_SHIFT))


def _bit_position() -> Column:
    return pmod("id", lit(IDS_PER_BITMAP)).cast("int")
