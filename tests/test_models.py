"""Tests for model accuracy on held-out data, absence of data leakage, and reproducibility."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from daytally.models.abandonment import predict_abandonment
from daytally.models.free_text import classify_free_text
from daytally.models.goal_attainment import predict_attainment
from daytally.models.segments import RATE_COLUMNS, segment_chats
from daytally.models.sleep_forecast import forecast_sleep
from daytally.sources import tables as t
from daytally.sources.warehouse import read_tables
from tests.support import connect_duckdb, make_df, raw_row, rows, update


@pytest.fixture(scope="module")
def history(spark, large_tables):
    return read_tables(spark, large_tables, t.HABITS_LOGS, t.HABITS)


def perturb_future_facts(facts_df, cutoff_date):
    """Subsample and alter the facts after the cutoff date, then repartition the result."""
    is_historical = col("date") <= cutoff_date
    perturbed_df = facts_df.withColumn(
        "value", when(is_historical, col("value")).otherwise(3)
    )
    return perturbed_df.filter(is_historical | (col("habit_id") % 3 == 0)).repartition(
        5
    )


def test_goal_attainment_beats_base_rate(history, large_tables):
    facts_df, habits_df = history
    ((base_rate,),) = connect_duckdb(large_tables).sql("""
        SELECT avg(reached::INTEGER) FROM (
            SELECT coalesce(sum(value), 0) >= monthly_target AS reached
            FROM habits_logs JOIN habits USING (habit_id)
            WHERE name IS DISTINCT FROM 'dormir' AND monthly_target > 0 AND date < '2026-05-01'
            GROUP BY habit_id, monthly_target, date_trunc('month', date)
            HAVING min(day(date)) <= 10
        )
    """).fetchall()
    predictions = rows(predict_attainment(facts_df, habits_df, "202605"))
    _, reached, probability = np.array(predictions, dtype=float).T
    assert np.mean((probability - reached) ** 2) <= 0.6 * np.mean(
        (base_rate - reached) ** 2
    )

    perturbed_predictions_df = predict_attainment(
        perturb_future_facts(facts_df, date(2026, 5, 10)), habits_df, "202605"
    )
    assert rows(perturbed_predictions_df, "habit_id", "probability") == [
        row[::2] for row in predictions
    ]


def test_goal_attainment_defaults_to_fifty_percent_without_history(spark):
    habits_df = make_df(
        t.HABITS, [(1, 1, None, "", 2), (2, 1, "dormir", "", 2), (3, 1, "late", "", 2)]
    )
    habit_days = [(1, 10), (1, 31), (2, 1), (3, 11)]
    facts_df = make_df(
        t.HABITS_LOGS,
        [(date(2026, 5, day), habit_id, 1) for habit_id, day in habit_days],
    )
    predictions_df = predict_attainment(facts_df, habits_df, "202605")
    assert rows(predictions_df) == [(1, True, 0.5)]


def test_abandoned_chats_get_higher_risk_scores(history, large_tables):
    facts_df, habits_df = history
    as_of = date(2026, 5, 18)
    outcomes = connect_duckdb(large_tables).sql("""
        SELECT chat_id, NOT bool_or(date BETWEEN '2026-06-02' AND '2026-06-15')
        FROM habits_logs JOIN habits USING (habit_id)
        GROUP BY chat_id HAVING bool_or(date BETWEEN '2026-05-05' AND '2026-05-18') ORDER BY chat_id
    """)
    predictions = rows(predict_abandonment(facts_df, habits_df, as_of))
    assert [row[:2] for row in predictions] == outcomes.fetchall()

    _, abandoned, risk = np.array(predictions, dtype=float).T
    assert np.greater.outer(risk[abandoned == 1], risk[abandoned == 0]).mean() >= 0.85
    perturbed_predictions_df = predict_abandonment(
        perturb_future_facts(facts_df, as_of), habits_df, as_of
    )
    assert rows(perturbed_predictions_df, "chat_id", "risk") == [
        row[::2] for row in predictions
    ]


def test_sleep_forecast_beats_global_mean(history, large_tables):
    facts_df, habits_df = history
    start_date = date(2026, 6, 1)
    ((global_mean, active_habit_count),) = connect_duckdb(large_tables).sql("""
        SELECT avg(value)::DOUBLE, count(DISTINCT habit_id) FILTER (date >= '2026-05-01')
        FROM habits_logs JOIN habits USING (habit_id)
        WHERE name = 'dormir' AND value > 0 AND value <= 14 AND date < '2026-06-01'
    """).fetchall()
    forecast_df = forecast_sleep(facts_df, habits_df, start_date)
    nights = rows(forecast_df.dropna(), "actual_hours", "forecast_hours")
    actual, predicted = np.array(nights, dtype=float).T
    assert (
        np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - global_mean).mean()
    )
    assert (
        forecast_df.filter(col("forecast_hours").between(0, 14)).count()
        == active_habit_count * 15
    )

    perturbed_forecast_df = forecast_sleep(
        perturb_future_facts(facts_df, date(2026, 5, 31)), habits_df, start_date
    )
    assert rows(perturbed_forecast_df.drop("actual_hours")) == rows(
        forecast_df.drop("actual_hours")
    )


def test_segments_converge_and_are_independent_of_partitioning(history):
    facts_df, habits_df = history
    assignments = rows(
        segment_chats(facts_df, habits_df), "chat_id", *RATE_COLUMNS, "segment"
    )
    points = np.array([row[1:4] for row in assignments])
    labels = np.array([row[4] for row in assignments])
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.01
    assert (assigned_distances**2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        rows(segment_chats(facts_df.repartition(7), habits_df.repartition(3)))
        == assignments
    )


def test_single_chat_forms_one_segment(spark):
    facts_df = make_df(
        t.HABITS_LOGS, [(date(2026, 5, day), 1, 1) for day in range(1, 15)]
    )
    assert rows(segment_chats(facts_df, make_df(t.HABITS, [(1, 9, "gym")]))) == [
        (9, 1.0, 1.0, 1.0, 0)
    ]


def test_free_text_classifier_is_accurate_without_label_leakage(spark, medium_tables):
    raw_df, labels_df = read_tables(
        spark, medium_tables, t.RAW_EVENTS, t.MESSAGE_LABELS
    )
    predictions_df = classify_free_text(raw_df, labels_df)
    holdout_df = predictions_df.filter("withheld").join(
        labels_df.dropna(), "raw_event_id"
    )
    is_correct = [
        label == prediction
        for label, prediction in rows(holdout_df, "label", "predicted")
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.9

    corrupted_labels_df = labels_df.join(predictions_df, "raw_event_id").withColumn(
        "label",
        when(col("withheld") & col("label").isNotNull(), "gym").otherwise(col("label")),
    )
    assert rows(
        classify_free_text(raw_df, t.MESSAGE_LABELS.conform(corrupted_labels_df))
    ) == rows(predictions_df)


@pytest.mark.parametrize(
    ("labels", "guess"), [([], "none"), ([(1, "event-0", "leer")], "leer")]
)
def test_free_text_with_fewer_than_two_classes(spark, labels, guess):
    # Synthetic messages.
    texts = ["libro", "", "gym ✅", None]
    raw_df = make_df(
        t.RAW_EVENTS, [raw_row(update(n, 1, n, text)) for n, text in enumerate(texts)]
    )
    predictions_df = classify_free_text(raw_df, make_df(t.MESSAGE_LABELS, labels))
    assert rows(predictions_df) == [
        ("event-0", False, guess),
        ("event-1", False, guess),
    ]
