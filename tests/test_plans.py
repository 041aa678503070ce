"""Tests for the physical plan properties that determine query scalability."""

import json
import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, spark_partition_id, when

from daytally import Snapshot
from daytally.audits.messages import count_timezone_shifts
from daytally.jobs.extract import read_unsealed_raw_rows, seal_finished_months
from daytally.jobs.monthly import compare_with_ytd_average
from daytally.operators import feed, screening
from daytally.operators.keyed import merge, merge_batch, salted_join
from daytally.operators.ordered import BlockedOrder
from daytally.plans import audits, insights, messages, reports
from daytally.plans.catalog import QUERIES
from daytally.plans.equivalent_sql import load_equivalent_sql
from daytally.session import cached, enable_skew_handling
from daytally.sources import exports, publishing
from daytally.sources import tables as t
from daytally.sources.publishing import write_partitions
from daytally.sources.warehouse import WorkingCopy
from tests.support import connect_duckdb, sort_nulls_last, rows, write_tables

READ_ONLY_MODULES = {audits.__name__, insights.__name__, messages.__name__}
# These queries only broadcast, or shuffle to a single partition, data of bounded size: a fixed
# number of hot keys, a few rows per month, one maximum, or one row per run.
BROADCAST_ALLOWLIST = {
    "approx_peer_percentile",
    "flooding_chats",
    "monthly_leaderboard",
}
SINGLE_PARTITION_ALLOWLIST = {"retention_cohorts", "run_offsets"}


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast disabled and skew thresholds lowered for small data."""
    session = spark.newSession()
    enable_skew_handling(session)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def flooded_log(cluster):
    """Return skewed synthetic raw events with identical text, a third of them from one chat."""
    row_id = col("id")
    payload_template = (
        '{"update_id": %d, "message": {"date": 1773154800, "text": "gym"}}'
    )
    return t.RAW_EVENTS.conform(
        cluster.range(60_000, numPartitions=16).select(
            when(row_id % 3 == 0, -1).otherwise(row_id % 5000).alias("chat_id"),
            (row_id * 100).alias("update_id"),
            format_string(payload_template, row_id).alias("payload"),
        )
    )


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ in READ_ONLY_MODULES],
)
def test_read_only_plans_avoid_unscalable_operators(
    cluster, small_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](cluster, small_tables))
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)
    assert "BroadcastExchange" not in plan or name in BROADCAST_ALLOWLIST
    assert "SinglePartition" not in plan or name in SINGLE_PARTITION_ALLOWLIST


@pytest.mark.parametrize(
    "name", ["missing_habits", "redelivered_messages", "unrecognised_texts"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, small_tables, capsys, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    QUERIES[name](session, small_tables).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_direct_report_parses_once_and_shuffles_only_aggregates(
    cluster, small_tables, plan_of
):
    plan = plan_of(reports.messages_to_report(cluster, small_tables))
    assert plan.count("from_json") == 1
    assert len(re.findall(r"Exchange hashpartitioning\((?!raw_event_id)", plan)) == 3
    assert "partial_max_by" in plan


def test_top_n_limit_is_applied_before_shuffle(cluster, small_tables, plan_of):
    plan = plan_of(messages.unrecognised_texts(cluster, small_tables))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_ytd_comparison_reads_only_required_months(cluster, small_tables, plan_of):
    source = Snapshot(cluster, small_tables)
    warehouse = WorkingCopy.of(source, [t.MONTHLY_REPORT], [t.HABITS])
    input_files = " ".join(compare_with_ytd_average(warehouse, "202602").inputFiles())
    assert set(re.findall(r"period=(\d+)", input_files)) == {"202601", "202602"}
    unpartitioned_plan = plan_of(compare_with_ytd_average(source, "202601"))
    assert re.search("PushedFilters: .*month_date,202601", unpartitioned_plan)


def test_load_reads_only_key_columns_from_raw_log(spark, small_tables, plan_of):
    source = Snapshot(spark, small_tables)
    deliveries_df = feed.parse_landed_deliveries(source.read(t.BOT_UPDATES))
    new_rows_df = feed.build_new_raw_rows(
        deliveries_df, source.read(t.RAW_EVENTS), None, datetime(2026, 3, 1)
    )
    pre_shuffle_plan = plan_of(new_rows_df).partition("partial_bit_or")[2]
    assert (
        "ReadSchema: struct<chat_id:bigint,message_id:string,is_filler:"
        in pre_shuffle_plan
    )
    assert re.search("BroadcastHashJoin.*LeftSemi, BuildRight", pre_shuffle_plan)


def test_load_prefilters_sealed_ids_by_batch_before_shuffle(
    cluster, small_tables, plan_of
):
    source = Snapshot(cluster, small_tables)
    warehouse = WorkingCopy.of(source, [t.RAW_EVENTS])
    seal_finished_months(warehouse, datetime(2026, 5, 1))
    deliveries_df = feed.parse_landed_deliveries(source.read(t.BOT_UPDATES))
    sealed_ids_df = warehouse.read(t.STORED_IDS)
    plan = plan_of(
        feed.build_new_raw_rows(
            deliveries_df,
            read_unsealed_raw_rows(warehouse),
            sealed_ids_df,
            datetime.max,
        )
    )
    plan_above_scan, _ = re.split(r"FileScan parquet \[[^\]]*bits#", plan)
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_above_scan.rpartition("Exchange")[2]
    )


def test_small_upsert_shuffles_only_matched_existing_rows(cluster, plan_of):
    existing_df = cluster.range(5000).selectExpr("nullif(id, 0) AS k", "id AS value")
    batch_df = cluster.sql(
        "FROM VALUES (7L, 8L), (9L, 1L), (-1L, 2L), (NULL, 3L) AS t(k, value)"
    )
    merge_args = (["k"], None, col("new.value") > col("old.value"))
    merged_df = merge_batch(existing_df, batch_df, *merge_args)
    matched_plan, unmatched_plan, _ = plan_of(merged_df).split("Range (0, 5000")
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", matched_plan.rpartition("Exchange")[2]
    )
    assert re.search(
        "BroadcastHashJoin.*LeftAnti", unmatched_plan.rpartition("Exchange")[2]
    )
    assert rows(merged_df) == rows(merge(existing_df, batch_df, *merge_args))


def test_habit_lookup_avoids_skew_and_shuffles_only_rejected_payloads(
    cluster, flooded_log, monkeypatch
):
    shuffled_chat_ids = []

    def spy_salted_join(df, *args):
        shuffled_chat_ids.extend(rows(df, "chat_id") if "payload" in df.columns else [])
        return salted_join(df, *args)

    monkeypatch.setattr(screening, "salted_join", spy_salted_join)
    raw_df = flooded_log.withColumn(
        "payload", expr("if(chat_id = 4998, '{}', payload)")
    )
    habits_df = cluster.range(-1, 4999).selectExpr(
        "id AS habit_id", "id AS chat_id", "'gym' AS name"
    )
    cluster.conf.set("spark.sql.adaptive.skewJoin.enabled", False)
    try:
        with screening.screened_rows(raw_df, habits_df) as screened_df:
            assert max_partition_share(screened_df) < 2 / 32
            reason_counts = rows(
                screened_df.groupBy("reason").agg(F.count("*"), F.count("payload"))
            )
    finally:
        cluster.conf.set("spark.sql.adaptive.skewJoin.enabled", True)
    assert reason_counts == [
        ("missing_dimension", 8, 8),
        ("non_message", 8, 8),
        (None, 59_984, 0),
    ]
    assert shuffled_chat_ids == [(4999,)] * 8


@pytest.mark.parametrize(
    "name",
    [
        "daily_run",
        "load_core_logs",
        "load_named_run",
        "monthly_report_run",
        "quarantine_raw_events",
        "rerun_failed_runs",
    ],
)
def test_jobs_match_sql_and_use_scalable_plans_without_auto_broadcast(
    spark, odd_tables, plan_of, monkeypatch, name
):
    def spy_write_partitions(df, *args):
        plans.append(plan_of(df))
        write_partitions(df, *args)

    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(publishing, "write_partitions", spy_write_partitions)
    expected = sort_nulls_last(
        connect_duckdb(odd_tables).sql(load_equivalent_sql(name)).fetchall()
    )
    assert rows(QUERIES[name](session, odd_tables)) == expected
    assert plans and not re.search(
        "Python|CartesianProduct|NestedLoopJoin", "".join(plans)
    )


@pytest.mark.parametrize(
    ("name", "month"), [("ytd_vs_current", "202601"), ("goal_pace", "202606")]
)
def test_warehouse_query_prunes_partitions(spark, small_tables, plan_of, name, month):
    tables_to_copy = [t.HABITS, t.HABITS_LOGS, t.MONTHLY_REPORT]
    result_df = QUERIES[name](
        spark, WorkingCopy.of(Snapshot(spark, small_tables), tables_to_copy).root
    )
    assert re.search(
        rf"PartitionFilters: \[[^\]]*period[^\]]*{month}", plan_of(result_df)
    )
    assert rows(result_df) == rows(QUERIES[name](spark, small_tables))


def test_timezone_lookup_aggregates_hot_key_before_join(cluster, flooded_log, plan_of):
    chats_df = cluster.range(5000).selectExpr(
        "id AS chat_id", "'Europe/Madrid' AS time_zone"
    )
    shifts_df = count_timezone_shifts(flooded_log, chats_df)
    assert shifts_df.filter("chat_id = -1").first().messages == 20_000
    pre_join_plan = plan_of(shifts_df).partition("SortMergeJoin")[2]
    assert (
        "partial_count"
        in pre_join_plan.partition("from_json")[0].rpartition("Exchange")[2]
    )


def test_blocked_order_distributes_hot_key_across_partitions(flooded_log):
    order = BlockedOrder.by_id(["chat_id"], "update_id")
    with cached(
        order.with_previous(flooded_log, "previous", col("update_id"))
    ) as ordered_df:
        assert max_partition_share(ordered_df) < 0.1


def test_statement_export_writes_globally_sorted_balanced_files_with_index(
    cluster, tmp_path
):
    tables = {
        t.HABITS: [(n, n // 6 if n % 3 else -1) for n in range(3000)],
        t.HABITS_LOGS: [(date(2026, 3, day), n) for n in range(3000) for day in (1, 2)],
    }
    source = Snapshot(cluster, write_tables(tmp_path / "tables", tables))
    output_dir = tmp_path / "out"
    exports.export_statement(source, "202603", str(output_dir))

    lines_by_file = {
        path.name: path.read_text().splitlines()
        for path in sorted(output_dir.glob("rows/*.json"))
    }
    exported_rows = [
        (json.loads(line), filename)
        for filename, lines in lines_by_file.items()
        for line in lines
    ]
    sort_keys = [
        [row[column] for column in exports.STATEMENT_ORDER] for row, _ in exported_rows
    ]
    assert len(sort_keys) == 6000 and sort_keys == sorted(sort_keys)
    assert max(map(len, lines_by_file.values())) < 2 * 6000 / 32
    row_counts = Counter((row["chat_id"], filename) for row, filename in exported_rows)
    index = rows(exports.read_statement_index(cluster, str(output_dir)))
    assert index == sorted(
        (*index_key, count) for index_key, count in row_counts.items()
    )
