"""Interleave sources so that every prefix of the mix matches the target weights.

Each source is shuffled and split into blocks. Block k of a source with weight w is released at slot
floor(k / w) and due at slot ceil((k + 1) / w). Each slot takes the released block with the earliest
deadline, so after t slots the source has contributed more than w * t - 1 and fewer than w * t + 1
blocks (Baruah et al., "Proportionate Progress", 1996). With integer weights the schedule is
periodic, so tasks compute ranges of at most one period and each row's slot is derived from those.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from itertools import islice
from math import ceil, fsum, inf, lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    rint,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from daytally.llm.frames import lookup, integer_divide, stored, unique_column_name
from daytally.llm.numbering import with_row_numbers
from daytally.llm.pfair import iter_pfair_slots
from daytally.llm.workers import prepare_workers

LEAST_SLOTS_PER_TASK = 1 << 16
TASKS_PER_WINDOW = 64
SLOTS_PER_BATCH = 1 << 14
SHARE_DIGITS = 38
# Stream names sort in deadline tie-break order: named sources, then the null source, then the rest.
_NAMED, _NULL, _REST = "0", "1", "2"


@dataclass(frozen=True)
class Mixture:
    """Relative target `weights` per source, and the `length` of the mix in documents.

    `weights` is a mapping, or a DataFrame with one row per `source` and an integer `weight`.
    All unlisted sources share the weight `rest`. The key None refers to the null source.
    `measure` optionally names a document size column, such as a token count. Shares, length,
    blocks and positions then use that unit instead of documents. Null sizes and sizes below 1
    count as 1.
    """

    weights: Mapping[str | None, float] | DataFrame
    length: int
    rest: float = 0
    measure: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.weights, DataFrame):
            if not isinstance(self.weights.schema["weight"].dataType, IntegralType):
                raise ValueError("the weights in a table must be whole numbers")
            weights = [self.weights.agg(F.min("weight")).first()[0] or 0]
        else:
            weights = self.weights.values()
        if not all(0 <= value < inf for value in (*weights, self.rest, self.length)):
            raise ValueError("weights and length must be finite and not negative")


def build_tempered_mixture(
    docs: DataFrame,
    exponent: float = 0.5,
    max_epochs: int = 1,
    measure: str | None = None,
) -> Mixture:
    """Weight each source by its size raised to `exponent`, so that large sources dominate less.

    Each source's quota is capped at `max_epochs` passes over its documents. The returned mixture
    has a DataFrame of these quotas as its weights and their sum as its length.
    """
    sizes = stored(_compute_source_sizes(docs, measure), "source-sizes")
    # There are few distinct sizes, and summing on the driver makes the scale partition-independent.
    size_counts = sizes.groupBy("size").count().collect()
    total_size = sum(size * count for size, count in size_counts)
    scale = total_size / (
        fsum(size**exponent * count for size, count in size_counts) or 1
    )
    tempered = greatest(rint(scale * F.pow("size", lit(exponent))).cast("long"), lit(1))
    quotas = sizes.select(
        "source", least(max_epochs * col("size"), tempered).alias("weight")
    )
    return Mixture(quotas, quotas.agg(F.sum("weight")).first()[0] or 0, measure=measure)


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    block_size: int = 8,
    max_epochs: int = 1,
    seed: int = 0,
    key: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign each document a position in a weighted interleaving by `source`.

    Adds `weight`, `epoch`, `block`, the block's `release`, `deadline` and `slot`, the document's
    `position`, and `in_mix` (whether the position is below the mixture's length). An exhausted
    source repeats, adding rows with a higher `epoch`; after `max_epochs` its positions are left
    empty. Deadline ties are broken by source name. With a `measure`, these values describe a
    document's first unit, and its remaining units occupy the source's next positions.

    The weight of a listed source with no documents is redistributed. Documents from a source with
    no weight are returned once, with nulls and `in_mix` false. Null keys are treated as ordinary
    values, duplicate rows count as separate documents, and empty input gives an empty result.
    """
    if block_size < 1 or max_epochs < 1:
        raise ValueError("block_size and max_epochs must be at least 1")
    base_names = ("source", "stream", "share", "size", "rank", "epoch", "turn", "times")
    temp_cols = [unique_column_name(docs, name) for name in base_names]
    source, stream, share, size, rank, epoch, period_block, timing = temp_cols

    sources = stored(_assign_source_shares(docs, mixture), "sources")
    streams = sources.groupBy("stream", "share").agg(F.sum("size").alias("size"))
    num_docs = sources.agg(F.sum("documents")).first()[0] or 0
    period = int(streams.agg(F.sum("share")).first()[0] or 1)
    schedule = _build_schedule_table(
        streams, period, mixture.length, block_size, max_epochs
    )

    stream_offset = when(col(share).isNotNull(), col(epoch) * col(size) + col(rank))
    block = integer_divide(stream_offset, block_size)
    period_start = (integer_divide(block, col(share)) * lit(Decimal(period))).cast(
        "long"
    )
    slot = period_start + col(timing)["slot"]
    position = slot * block_size + stream_offset % block_size
    output_cols = {
        "weight": col(share).cast("double") / float(period),
        "epoch": col(epoch),
        "block": block,
        "release": period_start + col(timing)["release"],
        "deadline": period_start + col(timing)["deadline"],
        "slot": slot,
        "position": position,
        "in_mix": coalesce(position < mixture.length, lit(False)),
    }
    source_streams = sources.select("source", "stream").join(streams, "stream")
    source_streams = source_streams.select(_source_key(), "stream", "share", "size")
    keyed_docs = docs.withColumn(source, _source_key())
    stream_docs = _left_join(
        keyed_docs, source_streams.toDF(source, stream, share, size), [source], key
    )
    doc_size = _document_size(mixture.measure)
    epoch_docs = (
        with_row_numbers(
            stream_docs, rank, [lit(seed), *key], num_docs, [stream], doc_size
        )
        .withColumn(epoch, explode(lit(list(range(max_epochs)))))
        .withColumn(
            period_block, coalesce((block % col(share)).cast("long"), col(rank))
        )
    )
    return (
        _left_join(
            epoch_docs,
            schedule.toDF(stream, period_block, timing),
            [stream, period_block],
            [rank],
        )
        .withColumns(output_cols)
        .filter(col("in_mix") | (col("epoch") == 0))
        .drop(*temp_cols)
    )


def sort_by_mix_position(mixed: DataFrame, mixture: Mixture) -> DataFrame:
    """Filter the output of `mix_sources` to `in_mix` rows and sort them globally by position.

    The position range is known, so this avoids the sampling pass of a regular sort.
    """
    num_partitions = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = integer_divide(
        col("position"), mixture.length // num_partitions + 1
    ).cast("int")
    return (
        mixed.filter("in_mix")
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("position")
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers with exactly the same ratio as `weights`."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    proportions = [weight / total for weight in exact_weights]
    period = lcm(*(proportion.denominator for proportion in proportions))
    if period >= 10**SHARE_DIGITS:
        raise ValueError(
            f"the ratio of the weights needs more than {SHARE_DIGITS} digits"
        )
    return [int(proportion * period) for proportion in proportions]


def schedule_pfair_period(shares: Sequence[int]) -> list[tuple[int, int]]:
    """Return the earliest-deadline-first (stream, block) for each slot of one period."""
    period = sum(shares)
    jobs_by_release = defaultdict(list)
    for stream, share in enumerate(shares):
        for block in range(share):
            deadline = -(-(block + 1) * period // share)
            jobs_by_release[block * period // share].append((deadline, stream, block))
    ready_queue, slots = [], []
    for slot in range(period):
        for job in jobs_by_release.pop(slot, ()):
            heapq.heappush(ready_queue, job)
        slots.append(heapq.heappop(ready_queue)[1:])
    return slots


def _compute_source_sizes(docs: DataFrame, measure: str | None) -> DataFrame:
    by_source = docs.groupBy(_source_as_string().alias("source"))
    return by_source.agg(
        F.sum(_document_size(measure)).alias("size"), F.count("*").alias("documents")
    )


def _assign_source_shares(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each source's sizes, its `stream` and that stream's `share` (null if zero)."""
    named_shares, rest_share = _build_share_table(docs.sparkSession, mixture)
    named_shares = named_shares.select(_source_key().alias("stream"), "share")
    sizes = _compute_source_sizes(docs, mixture.measure)
    share = coalesce("share", lit(Decimal(rest_share)))
    return sizes.join(named_shares, _source_key() == col("stream"), "left").withColumns(
        {"stream": coalesce("stream", lit(_REST)), "share": when(share > 0, share)}
    )


def _build_share_table(spark: SparkSession, mixture: Mixture) -> tuple[DataFrame, int]:
    """Return the integer `share` of each listed `source`, and the combined share of the rest."""
    if isinstance(mixture.weights, DataFrame):
        rest_share, scale = Fraction(str(mixture.rest)).as_integer_ratio()
        share = col("weight").cast(f"decimal({SHARE_DIGITS})") * lit(Decimal(scale))
        return (
            mixture.weights.select("source", share.alias("share")).dropna(
                subset="share"
            ),
            rest_share,
        )
    *shares, rest_share = to_integer_shares([*mixture.weights.values(), mixture.rest])
    columns = {
        "source": pa.array(list(mixture.weights), pa.string()),
        "share": pa.array(map(Decimal, shares), pa.decimal128(SHARE_DIGITS)),
    }
    return spark.createDataFrame(pa.table(columns)), rest_share


def _build_schedule_table(
    streams: DataFrame, period: int, length: int, block_size: int, max_epochs: int
) -> DataFrame:
    """Build the first period's schedule by `stream` and `block`, limited to the blocks needed."""
    spark = streams.sparkSession

    def count_blocks(epochs: int) -> Column:
        return integer_divide(epochs * col("size") + block_size - 1, block_size)

    streams = streams.filter(col("share").isNotNull()).withColumn(
        "blocks", count_blocks(max_epochs)
    )
    period_aggs = [
        F.max(count_blocks(epochs) / col("share").cast("double"))
        for epochs in (1, max_epochs)
    ]
    num_streams, min_share, *period_counts = streams.agg(
        F.count("*"), F.min("share"), *period_aggs
    ).first()
    # The margin absorbs floating-point error. Later epochs only matter within the mix length.
    first_epoch_end, last_epoch_end = (
        ceil((count or 0) * period * (1 + 1e-12)) for count in period_counts
    )
    stop = min(
        period,
        max(first_epoch_end, min(last_epoch_end, int(length // block_size) + 1), 1),
    )
    # Each task reads all shares and looks back over the longest window, so ranges scale with both.
    max_window = min(period // int(min_share or 1), stop)
    slots_per_task = max(
        LEAST_SLOTS_PER_TASK, num_streams, max_window // TASKS_PER_WINDOW
    )
    num_partitions = -(-stop // slots_per_task)

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches).sort_by("stream")
        stream_names = table["stream"].combine_chunks()
        block_counts = table["blocks"].to_pylist()
        start = table["id"][0].as_py() * slots_per_task
        shares = [int(share.as_py()) for share in table["share"]]
        slots = iter_pfair_slots(shares, start, min(start + slots_per_task, stop))
        used_slots = (row for row in slots if row[2] < block_counts[row[1]])
        while batch_rows := list(islice(used_slots, SLOTS_PER_BATCH)):
            slot, stream_index, *other_cols = (
                pa.array(values, pa.int64()) for values in zip(*batch_rows)
            )
            columns = [
                slot,
                stream_names.take(stream_index).cast(pa.string()),
                *other_cols,
            ]
            yield pa.record_batch(
                columns, ["slot", "stream", "block", "release", "deadline"]
            )

    prepare_workers(spark)
    return (
        streams.select("stream", "share", "blocks")
        .crossJoin(broadcast(spark.range(num_partitions)))
        .repartitionById(num_partitions, col("id").cast("int"))
        .mapInArrow(
            schedule_partition,
            "slot long, stream string, block long, release long, deadline long",
        )
        .select("stream", "block", struct("release", "deadline", "slot"))
    )


def _left_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left join via `lookup`, preserving columns of `df` that collide with its salt columns."""
    conflicting_cols = [
        name for name in df.columns if name.lower() in ("_salt", "_salts")
    ]
    temp_names = {
        name: unique_column_name(df, name.lower()) for name in conflicting_cols
    }
    joined = lookup(df.withColumnsRenamed(temp_names), table, key, salt_by, "left")
    return joined.withColumnsRenamed({new: old for old, new in temp_names.items()})


def _document_size(measure: str | None) -> Column:
    return greatest(col(measure).cast("long"), lit(1)) if measure else lit(1)


def _source_as_string() -> Column:
    return col("source").cast("string")


def _source_key() -> Column:
    return coalesce(concat(lit(_NAMED), _source_as_string()), lit(_NULL))
