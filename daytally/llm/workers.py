"""Python worker utilities: shipping this package to executors and slicing Arrow data by size."""

import io
import zipfile
from collections.abc import Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from daytally.session import scratch_folder
from daytally.sources import folders

SLICE_BYTES = 2 << 20
SLICE_ITEMS = 1 << 19
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed.

    Also caps the Arrow batch size, unless the session already sets a limit.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark, 'package')}.zip"
    folders.write_new_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a few megabytes over texts or numeric lists, never splitting a value.

    Releases unused Arrow memory afterwards, since idle workers would otherwise retain it.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    slice_ids //= SLICE_ITEMS if is_list else SLICE_BYTES
    starts = np.flatnonzero(run_start_mask(slice_ids)).tolist()
    yield from map(slice, starts, [*starts[1:], len(values)])
    pa.default_memory_pool().release_unused()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and zero-based offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split `values` into one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of numeric lists, treating null lists as empty.

    This is the inverse of `to_list_array`.
    """
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
