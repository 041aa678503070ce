"""Count private shingles, those that occur in only one set, for prefix filtering.

A set can only match another if they share a shingle from its prefix (its rarest shingles). A set
with enough private shingles to fill that prefix cannot match anything and need not be indexed.
This holds for most documents and can be proven from only a fraction of the hash range.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from daytally.llm.frames import integer_divide
from daytally.llm.workers import (
    flatten_list_array,
    run_start_mask,
    iter_slices,
    get_text_buffers,
)

NO_OWNER = -1
POSTINGS_PER_BUCKET = 1_000_000
BUCKETS_PER_CORE = 8
SetReader = Callable[[pa.RecordBatch], tuple[np.ndarray, pa.Array]]


def prefix_length(set_size: Column, threshold_percent: int) -> Column:
    """Return how many shingles of a set guarantee an overlap with any sufficiently similar set."""
    return integer_divide(set_size * (100 - threshold_percent), 100) + 1


def count_private_shingles(
    df: DataFrame, read_sets: SetReader, num_shingles: int, share: float
) -> DataFrame:
    """Return `n_private`, a lower bound on the number of shingles unique to each `owner`.

    `read_sets` converts a batch of rows, whose size is dominated by `content`, into owners and
    shingle sets. `num_shingles` is the approximate total across all sets. Shingles of `NO_OWNER`
    are never counted as private. The count is exact within the lowest `share` of the hash range.
    Shingles are shuffled in packed blocks, each at most once per slice of rows regardless of its
    frequency.
    """
    max_hash = int(share * 2**64) - 2**63 - 1
    min_buckets = BUCKETS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(int(share * num_shingles) // POSTINGS_PER_BUCKET, min_buckets)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["content"])
        ):
            owners, shingle_sets = read_sets(sub_batch)
            hashes, offsets = flatten_list_array(shingle_sets)
            in_range = hashes <= max_hash
            hashes, hash_owners = _deduplicate_hashes(
                hashes[in_range], np.repeat(owners, np.diff(offsets))[in_range]
            )
            order = np.argsort(hash_owners)
            yield _pack_blocks(
                num_buckets, hashes=hashes[order], owners=hash_owners[order]
            )

    def count_by_owner(blocks: pa.Table) -> pa.Table:
        _, hash_owners = _deduplicate_hashes(
            _unpack_blocks(blocks["hashes"]), _unpack_blocks(blocks["owners"])
        )
        owners, counts = np.unique(
            hash_owners[hash_owners != NO_OWNER], return_counts=True
        )
        return pa.table(_pack_blocks(num_buckets, owners=owners, counts=counts))

    def sum_partial_counts(blocks: pa.Table) -> pa.Table:
        owners, owner_index = np.unique(
            _unpack_blocks(blocks["owners"]), return_inverse=True
        )
        counts = np.bincount(owner_index, _unpack_blocks(blocks["counts"])).astype(
            np.int64
        )
        return pa.table({"owner": owners, "n_private": counts})

    return (
        df.mapInArrow(emit_postings, "bucket long, hashes binary, owners binary")
        .groupBy("bucket")
        .applyInArrow(count_by_owner, "bucket long, owners binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(sum_partial_counts, "owner long, n_private long")
    )


def _deduplicate_hashes(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct hash with its owner, or `NO_OWNER` if it has multiple owners."""
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    is_first = run_start_mask(hashes)
    hash_owners = owners[is_first]
    hash_owners[np.cumsum(is_first)[run_start_mask(owners) & ~is_first] - 1] = NO_OWNER
    return hashes[is_first], hash_owners


def _pack_blocks(num_buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Bucket int64 columns by the first and pack each bucket into one row, preserving order."""
    bucket = next(iter(columns.values())) % num_buckets
    order = np.argsort(bucket.astype(np.min_scalar_type(num_buckets)), kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket[order]))
    offsets = pa.py_buffer(8 * np.append(starts, len(order)).astype(np.int32))

    def pack_column(values: np.ndarray) -> pa.Array:
        buffers = [None, offsets, pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    blocks = {name: pack_column(values) for name, values in columns.items()}
    return pa.record_batch({"bucket": bucket[order[starts]], **blocks})


def _unpack_blocks(blocks: pa.ChunkedArray) -> np.ndarray:
    return get_text_buffers(blocks.combine_chunks())[0].view(np.int64)
