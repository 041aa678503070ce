"""Spark session settings, shared scratch space, and helpers to reuse intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_REPARTITION_COUNT = 8

# Joins keyed by chat rely on adaptive query execution to split a high-volume chat's partition,
# even if that adds a shuffle or the result is cached. Such a chat's rows compress well, so the
# skew threshold is lowered to twice the median partition size.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A single streaming micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "daytally", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, leaving master and sizing to the cluster."""
    settings = {**STARTUP_SETTINGS, **(extra_conf or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def enable_skew_handling(spark: SparkSession) -> None:
    """Apply the skew settings that are not already set on the session."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder that every executor can reach, under `spark.checkpoint.dir`.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not checkpoint_dir:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="daytally-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/daytally/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch space and read them back.

    This truncates lineage, so the result survives executor loss and later changes to its sources.
    """
    folder = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def repartition_if_small(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition file-based input that has too few partitions to use most cores.

    Large inputs are returned without a shuffle. Passing a `unique_key` avoids the sort that Spark
    needs to make round-robin partitioning deterministic.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = rows.rdd.getNumPartitions()
    if num_partitions == 0 or num_partitions * 2 > num_cores:
        return rows
    return rows.repartition(
        min(num_cores, num_partitions * MAX_REPARTITION_COUNT), *unique_key
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in memory or on disk within the context; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before this returns or raises. No two actions may write to the same table.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
