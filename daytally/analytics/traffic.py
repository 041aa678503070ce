"""Raw log traffic metrics: active chats, arrival lag and high-volume chats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    try_subtract,
    when,
)

from daytally.functions.dates import epoch_seconds, month_key
from daytally.operators.entries import read_messages

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
LAG_PERCENTILES = (50, 90, 99)


def estimate_active_chats(raw: DataFrame) -> DataFrame:
    """Estimate distinct chats per UTC day and over a trailing 30-day window.

    Scans the log once to build daily HyperLogLog sketches, then unions them for the 30-day counts.
    """
    daily_sketches = raw.groupBy(col("received_at").cast("date").alias("day")).agg(
        count("*").alias("rows"), hll_sketch_agg("chat_id", SKETCH_BITS).alias("chats")
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("raw_rows"),
            F.max(when(is_same_day, hll_sketch_estimate("chats"))).alias("daily_chats"),
            hll_sketch_estimate(hll_union_agg("chats")).alias("chats_30d"),
        )
        .filter(col("raw_rows").isNotNull())
    )


def estimate_arrival_lag(raw: DataFrame) -> DataFrame:
    """Estimate percentiles of send-to-ingestion lag, in seconds, per arrival month."""
    quantiles = [percent / 100 for percent in LAG_PERCENTILES]
    lag = try_subtract(epoch_seconds(col("received_at")), col("sent"))
    monthly_stats = (
        read_messages(raw)
        .filter(col("sent").isNotNull())
        .select(month_key(col("received_at")).alias("month_date"), lag.alias("lag"))
        .groupBy("month_date")
        .agg(
            count("*").alias("messages"),
            F.max("lag").alias("max_lag"),
            percentile_approx("lag", quantiles, PERCENTILE_ACCURACY).alias("lags"),
        )
    )
    percentile_cols = [
        col("lags")[index].alias(f"p{percent}_lag")
        for index, percent in enumerate(LAG_PERCENTILES)
    ]
    return monthly_stats.select("month_date", "messages", "max_lag", *percentile_cols)


def flooding_chats(raw: DataFrame, percent: int = 1) -> DataFrame:
    """Find chats that account for at least `percent` percent of a month's rows.

    Map-side partial aggregation keeps exact counts cheap even for heavily skewed chats.
    """
    month = month_key(col("received_at")).alias("month_date")
    chat_counts = raw.groupBy(month, "chat_id").agg(count("*").alias("est_rows"))
    month_totals = chat_counts.groupBy(col("month_date").alias("month")).agg(
        F.sum("est_rows").alias("month_rows")
    )
    # One row per calendar month is small enough to broadcast at any scale.
    return (
        chat_counts.join(
            broadcast(month_totals), col("month_date").eqNullSafe(col("month"))
        )
        .filter(col("est_rows") * 100 >= col("month_rows") * percent)
        .select("month_date", "chat_id", "month_rows", "est_rows")
    )
