"""Compute any range of an earliest-deadline-first Pfair schedule without replaying it from slot 0.

At the start of a range, every block that was due has been scheduled, and each stream has at most
one more released block. These have lower priority than all due blocks, so they can only have used
slots that the due blocks left free. Counting releases finds those slots and recovers the exact
scheduler state.
"""

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

SLOTS_PER_COUNT = 1 << 16


def iter_pfair_slots(
    shares: Sequence[int], start: int, stop: int
) -> Iterator[tuple[int, ...]]:
    """Yield (slot, stream, block, release, deadline) for each slot in [`start`, `stop`).

    All `shares` must be positive. Deadline ties are broken by the lower stream index.
    """
    period = sum(shares)
    next_block = [start * share // period for share in shares]
    release_queue = [
        (next_block[stream] * period // share, stream)
        for stream, share in enumerate(shares)
    ]
    heapify(release_queue)
    ready_queue = []

    def schedule_slot(slot: int) -> tuple[int, ...]:
        while release_queue and release_queue[0][0] <= slot:
            release, stream = heappop(release_queue)
            deadline = -(-(next_block[stream] + 1) * period // shares[stream])
            heappush(ready_queue, (deadline, stream, release))
        deadline, stream, release = heappop(ready_queue)
        next_block[stream] += 1
        heappush(release_queue, (next_block[stream] * period // shares[stream], stream))
        return slot, stream, next_block[stream] - 1, release, deadline

    for slot in _iter_free_slots(shares, release_queue[0][0], start):
        schedule_slot(slot)
    yield from map(schedule_slot, range(start, stop))


def _iter_free_slots(shares: Sequence[int], start: int, stop: int) -> Iterator[int]:
    """Yield slots before `stop` left free by the blocks due by then. None may precede `start`."""
    period = sum(shares)
    dtype = np.int64 if (stop + 1) * period < 2**63 else object
    unique_shares, stream_counts = np.unique(
        np.array(shares, dtype), return_counts=True
    )
    due_counts = stop * unique_shares // period
    num_free = 0
    for low in range(start, stop, SLOTS_PER_COUNT):
        high = min(low + SLOTS_PER_COUNT, stop)
        block_starts, block_ends = (
            np.minimum(-(-bound * unique_shares // period), due_counts)
            for bound in (low, high)
        )
        block_counts = (block_ends - block_starts).astype(np.int64)
        share_index = np.repeat(np.arange(len(unique_shares)), block_counts)
        blocks = (block_ends - block_counts.cumsum())[share_index] + np.arange(
            len(share_index)
        )
        release_offsets = (blocks * period // unique_shares[share_index] - low).astype(
            np.int64
        )
        release_counts = np.bincount(
            release_offsets, stream_counts[share_index], high - low
        ).astype(np.int64)
        slack = (
            low
            - int((block_starts * stream_counts).sum())
            + (1 - release_counts).cumsum()
        )
        cumulative_free = np.maximum.accumulate(np.append(num_free, slack))
        yield from (low + np.flatnonzero(np.diff(cumulative_free))).tolist()
        num_free = cumulative_free[-1]
