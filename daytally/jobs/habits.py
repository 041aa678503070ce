"""Load manual edits into the habit dimension."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from daytally.operators.constraints import rejected
from daytally.operators.habit_edits import apply_edits, check_edits
from daytally.session import run_concurrently
from daytally.sources.tables import HABITS, REJECTED_EDITS
from daytally.sources.warehouse import Warehouse


def load_habit_edits(warehouse: Warehouse, edits: DataFrame) -> int:
    """Apply valid edits and quarantine the rest. Existing habits keep their ids.

    Returns the maximum habit id before the load (at least 0). New habits get ids above it.
    """
    habits = warehouse.read(HABITS)
    max_habit_id = habits.agg(greatest(F.max("habit_id"), lit(0))).first()[0]
    run_concurrently(
        warehouse.spark,
        partial(warehouse.insert_missing, REJECTED_EDITS, rejected(check_edits(edits))),
        partial(warehouse.replace, HABITS, apply_edits(habits, edits, max_habit_id)),
    )
    return max_habit_id
