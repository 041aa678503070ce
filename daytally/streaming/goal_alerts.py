"""Emit one alert per habit and month when the logged total first reaches its target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit

from daytally.functions.texts import BOOLEAN_HABITS
from daytally.operators.entries import DAY_KEY, parse_candidate_entries, join_habits
from daytally.operators.feed import parse_landed_messages
from daytally.operators.keyed import prepare_skew_lookup, first_per_key, last_per_key
from daytally.operators.marts import MONTH_KEY
from daytally.operators.ordered import BlockedOrder
from daytally.session import cached
from daytally.sources.tables import GOAL_ALERTS, GOAL_DAYS, GOAL_MARKS, HABITS
from daytally.sources.warehouse import Warehouse


def emit_goal_alerts(warehouse: Warehouse, updates: DataFrame, _batch_id: int) -> None:
    """Record a batch of landed updates and append alerts for newly reached targets.

    `goal_days` holds the latest mark per habit and day, so only the batch needs sorting. A month
    that receives an out-of-order `update_id` is instead recomputed from `goal_marks`, so arrival
    order does not matter. The marks are written last: a replayed batch is then either skipped, or
    treated as late data and produces the same result.
    """
    with cached(_extract_goal_marks(updates, warehouse.read(HABITS))) as batch:
        months, min_id = batch.agg(
            collect_set("month_date"), F.min("update_id")
        ).first()
        if not months:
            return
        stored_marks = _with_month(warehouse.read(GOAL_MARKS, months))
        unseen = batch.join(
            stored_marks.filter(col("update_id") >= min_id), "update_id", "left_anti"
        )
        with cached(unseen) as new_marks:
            _update_alerts(warehouse, new_marks, stored_marks, months)
            latest_marks = last_per_key(new_marks, GOAL_DAYS.key, "update_id")
            is_newer = col("new.update_id") > col("old.update_id")
            warehouse.upsert(GOAL_DAYS, latest_marks, months, when=is_newer)
            warehouse.append(GOAL_MARKS, new_marks)


def find_first_target_crossings(marks: DataFrame) -> DataFrame:
    """Return the first mark per habit and month at which the total reaches the target.

    Each mark changes the total by its difference from the same day's previous mark, so the total
    is a running sum of these deltas.
    """
    value = col("value")
    delta = value - coalesce("previous", lit(0))
    day_order = BlockedOrder.by_id(["habit_id", "date"], "update_id")
    month_order = BlockedOrder.by_id(MONTH_KEY, "update_id")
    changes = day_order.with_previous(marks, "previous", value, keep=delta != 0)
    totals = month_order.with_running_sum(changes, "total", delta)
    target_reached = totals.filter(col("total") >= col("monthly_target"))
    return first_per_key(GOAL_ALERTS.conform(target_reached), MONTH_KEY, "update_id")


def _update_alerts(
    warehouse: Warehouse,
    new_marks: DataFrame,
    stored_marks: DataFrame,
    months: list[str],
) -> None:
    min_ids = new_marks.groupBy(MONTH_KEY).agg(F.min("update_id").alias("lowest"))
    daily_marks = _with_month(warehouse.read(GOAL_DAYS, months)).join(
        min_ids, MONTH_KEY
    )
    late_keys = (
        daily_marks.filter(col("update_id") >= col("lowest"))
        .select(MONTH_KEY)
        .distinct()
    )
    alerts = warehouse.read(GOAL_ALERTS, months)
    crossings = find_first_target_crossings(
        daily_marks.drop("lowest").unionByName(new_marks)
    )
    new_alerts = crossings.join(alerts, MONTH_KEY, "left_anti")
    if late_keys.isEmpty():
        warehouse.append(GOAL_ALERTS, new_alerts)
        return
    history = stored_marks.unionByName(new_marks).join(
        prepare_skew_lookup(late_keys), MONTH_KEY, "left_semi"
    )
    in_order_alerts = alerts.unionByName(new_alerts).join(
        late_keys, MONTH_KEY, "left_anti"
    )
    warehouse.replace(
        GOAL_ALERTS,
        in_order_alerts.unionByName(find_first_target_crossings(history)),
        months,
    )


def _with_month(marks: DataFrame) -> DataFrame:
    return marks.withColumn("month_date", GOAL_MARKS.period())


def _extract_goal_marks(updates: DataFrame, habits: DataFrame) -> DataFrame:
    """Return deduplicated marks for boolean habits with a goal, joined to the current target."""
    goals = habits.filter(
        col("name").isin(*BOOLEAN_HABITS) & (col("monthly_target") > 0)
    )
    messages = parse_candidate_entries(parse_landed_messages(updates)).select(
        *DAY_KEY, "update_id", "value"
    )
    return _with_month(
        GOAL_MARKS.conform(join_habits(messages.distinct(), goals, "monthly_target"))
    )
