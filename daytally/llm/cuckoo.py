"""A scalable cuckoo filter with vectorized operations on arrays of keys.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). Each key is stored as a
16-bit fingerprint in one of two candidate buckets. Either bucket index can be computed from the
other index and the fingerprint.
"""

from collections.abc import Iterable

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.9
MAX_KICKS = 500
MIN_BUCKETS = 16


class CuckooFilter:
    """An approximate set of 64-bit hashes with possible false positives but no false negatives.

    Fingerprints cannot be rehashed, so a full filter appends a table at least twice the size of
    the last one. Each key must be added at most once, and removed only if it is in the filter.
    """

    def __init__(self, tables: Iterable[bytes] = ()) -> None:
        self.tables = [
            np.frombuffer(table, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
            for table in tables
        ]

    def to_bytes(self) -> list[bytes]:
        return [table.tobytes() for table in self.tables]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints = _fingerprints(keys)
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            for buckets in _candidate_buckets(keys, table):
                found |= (table[buckets] == fingerprints[:, None]).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        if self.tables and _try_insert_keys(keys, table_copy := self.tables[-1].copy()):
            self.tables[-1] = table_copy
            return
        num_buckets = 2 * len(self.tables[-1]) if self.tables else MIN_BUCKETS
        while not _try_insert_keys(
            keys, table := np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2")
        ):
            num_buckets *= 2
        self.tables.append(table)

    def remove(self, keys: np.ndarray) -> None:
        """Clear one matching slot per key, in the largest table with a match.

        The slot may belong to a colliding key. This is safe because keys that collide in one table
        also collide in all smaller tables, so the other key still matches the remaining slot.
        """
        for table in reversed(self.tables):
            for candidate_idx in (0, 1):
                while True:
                    buckets = _candidate_buckets(keys, table)[candidate_idx]
                    matches = table[buckets] == _fingerprints(keys)[:, None]
                    match_idx = np.flatnonzero(matches.any(axis=1))
                    if not len(match_idx):
                        break
                    remove_idx = match_idx[_first_index_per_bucket(buckets[match_idx])]
                    table[buckets[remove_idx], matches[remove_idx].argmax(axis=1)] = 0
                    keys = np.delete(keys, remove_idx)


def _try_insert_keys(keys: np.ndarray, table: np.ndarray) -> bool:
    """Insert keys in place, evicting as needed. Failure returns False and may corrupt `table`."""
    if np.count_nonzero(table) + len(keys) > MAX_LOAD_FACTOR * table.size:
        return False
    fingerprints = _fingerprints(keys)
    buckets = _candidate_buckets(keys, table)[0]
    rng = np.random.default_rng(0)
    for _ in range(MAX_KICKS):
        insert_idx = _first_index_per_bucket(buckets)
        is_empty = table[buckets[insert_idx]] == 0
        eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(insert_idx))
        slots = buckets[insert_idx], np.where(
            is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
        )
        fingerprints[insert_idx], table[slots] = table[slots], fingerprints[insert_idx]
        fingerprints, buckets = (
            fingerprints[fingerprints != 0],
            buckets[fingerprints != 0],
        )
        if not len(fingerprints):
            return True
        buckets = _alternate_bucket(buckets, fingerprints, table)
    return False


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Compute fingerprints from the high bits, unused by the bucket index; 0 means empty slot."""
    return ((keys >> 40) % 0xFFFF + 1).astype(np.uint16)


def _candidate_buckets(
    keys: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    primary_buckets = keys & (len(table) - 1)
    return primary_buckets, _alternate_bucket(
        primary_buckets, _fingerprints(keys), table
    )


def _alternate_bucket(
    buckets: np.ndarray, fingerprints: np.ndarray, table: np.ndarray
) -> np.ndarray:
    return (buckets ^ (fingerprints.astype(np.int64) * 0x5BD1E995 >> 8 | 1)) & (
        len(table) - 1
    )


def _first_index_per_bucket(buckets: np.ndarray) -> np.ndarray:
    return np.unique(buckets, return_index=True)[1]
