"""Feed offset tracking for each stage of the daily load.

An offset is the lowest update ID that a stage has not processed. The offsets table is append-only
and readers take the maximum, so a retry can never move an offset backwards.
"""

from pyspark.sql.functions import col, desc, lit

from daytally.sources.tables import OFFSETS
from daytally.sources.warehouse import Warehouse

FEED_STAGE = "feed"
FACTS_STAGE = "facts"
LANDED_STAGE = "landed"


def read_offset(warehouse: Warehouse, stage: str) -> int | None:
    """Return a stage's offset, or None before its first run."""
    if not warehouse.exists(OFFSETS):
        return None
    stage_offsets = warehouse.read(OFFSETS).filter(col("stage") == stage)
    max_offset_row = stage_offsets.orderBy(desc("next_offset")).first()
    return max_offset_row.next_offset if max_offset_row else None


def save_offset(warehouse: Warehouse, stage: str, offset: int) -> None:
    """Record that a stage has processed every update below `offset`."""
    offset_df = warehouse.spark.range(1, numPartitions=1).select(
        lit(stage).alias("stage"), lit(offset).alias("next_offset")
    )
    warehouse.append(OFFSETS, offset_df)
