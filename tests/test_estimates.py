"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, date_from_unix_date, floor

from daytally.analytics.traffic import estimate_active_chats
from daytally.plans.equivalent_sql import load_equivalent_sql
from daytally.plans.insights import approx_active_chats, approx_arrival_lag
from tests.support import connect_duckdb, rows


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables"])
def test_active_chat_estimates_are_within_five_percent(request, spark, tables):
    tables_dir = request.getfixturevalue(tables)
    daily_chats_sql = (
        "SELECT received_at::DATE, list(chat_id) FROM raw_events GROUP BY ALL"
    )
    chats_by_day = dict(connect_duckdb(tables_dir).sql(daily_chats_sql).fetchall())
    actual = rows(approx_active_chats(spark, tables_dir))

    assert [day for day, *_ in actual] == sorted(chats_by_day)
    for day, raw_row_count, daily_active, monthly_active in actual:
        recent_chats = {
            chat
            for days_ago in range(30)
            for chat in chats_by_day.get(day - timedelta(days_ago), ())
        }
        assert raw_row_count == len(chats_by_day[day])
        assert daily_active == pytest.approx(
            len(set(chats_by_day[day])), rel=0.05, abs=2
        )
        assert monthly_active == pytest.approx(len(recent_chats), rel=0.05, abs=2)


def test_active_chat_estimates_are_within_five_percent_at_high_cardinality(spark):
    day = col("id") % 40
    raw_df = spark.range(2_000_000).select(
        date_from_unix_date(day.cast("int")).cast("timestamp_ntz").alias("received_at"),
        (floor(col("id") / 40) + day * 10_000).alias("chat_id"),
    )
    for day_index, (_, _, daily_active, monthly_active) in enumerate(
        rows(estimate_active_chats(raw_df))
    ):
        assert daily_active == pytest.approx(50_000, rel=0.05)
        assert monthly_active == pytest.approx(
            50_000 + min(day_index, 29) * 10_000, rel=0.05
        )


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables"])
def test_lag_percentiles_are_observed_values_within_rank_tolerance(
    request, spark, tables
):
    tables_dir = request.getfixturevalue(tables)
    exact_lags_sql = f"""
        SELECT strftime(received_at, '%Y%m'), epoch_us(received_at) // 1000000 - sent AS lag
        FROM ({load_equivalent_sql("shared/raw_messages")}) WHERE sent IS NOT NULL ORDER BY lag
    """
    lags_by_month = defaultdict(list)
    for month, lag in connect_duckdb(tables_dir).sql(exact_lags_sql).fetchall():
        lags_by_month[month].append(lag)
    actual = rows(approx_arrival_lag(spark, tables_dir))

    assert [month for month, *_ in actual] == sorted(lags_by_month)
    for month, count, max_lag, *estimates in actual:
        lags = lags_by_month[month]
        tolerance = 0.002 * count + 1
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(lags, estimate) + 1
            max_rank = bisect_right(lags, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
