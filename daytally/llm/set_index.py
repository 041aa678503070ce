"""Inverted index for the similarity join, with block-level skipping of posting lists.

Shingles are ordered from rare to common. If a set has `rest` shingles from the first shared one
onward, the overlap is at most `rest`. Each posting list is split into blocks by set size, and each
block is sorted by position. All sets in a block need the same minimum overlap with a probe, so the
scan stops at the first posting whose position is too high, and a block is skipped entirely if the
probe cannot reach that overlap.
"""

from collections.abc import Iterator
from itertools import groupby, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from daytally.functions.columns import explode_range
from daytally.llm.frames import stored
from daytally.operators.keyed import lookup_join

ENTRIES_PER_PART = 500
MAX_PENDING_PAIRS = 200_000


class Posting(NamedTuple):
    """The earliest position of a shingle among a family's sets of a given size."""

    size: int
    position: int
    family: int


def find_candidate_family_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return the family pairs (`left` < `right`) whose sets may meet the similarity threshold.

    `sets` must have `set_id`, `family`, `size` and `hashes`. There are no false negatives.
    """

    def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_pairs = set()
        for batch in batches:
            for indexed, probes in zip(batch["indexed"], batch["probes"], strict=True):
                pending_pairs.update(
                    skip_join(
                        _postings_from_arrow(indexed),
                        _postings_from_arrow(probes),
                        percent,
                    )
                )
                if len(pending_pairs) > MAX_PENDING_PAIRS:
                    yield _pairs_to_record_batch(pending_pairs)
                    pending_pairs = set()
        yield _pairs_to_record_batch(pending_pairs)

    posting_lists = _split_posting_lists(
        stored(_build_prefix_postings(sets, percent), "prefixes")
    )
    return posting_lists.mapInArrow(probe_index, "left long, right long").distinct()


def skip_join(
    indexed: list[Posting], probes: list[Posting], percent: int
) -> Iterator[tuple[int, int]]:
    """Yield candidate family pairs from one posting list; a probe skips sets larger than itself."""
    blocks = [
        (size, list(block))
        for size, block in groupby(sorted(indexed), lambda p: p.size)
    ]
    for probe in probes:
        for size, block in blocks:
            min_overlap = -(-percent * (probe.size + size) // (100 + percent))
            if size > probe.size or min_overlap > probe.size - probe.position:
                break
            for posting in takewhile(
                lambda p, max_position=size - min_overlap: p.position <= max_position,
                block,
            ):
                if posting.family != probe.family:
                    yield min(posting.family, probe.family), max(
                        posting.family, probe.family
                    )


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Build prefix postings for shingles in multiple families; all other shingles sort first."""
    shingles = sets.select(
        "set_id", "family", "size", explode("hashes").alias("shingle")
    )
    family_counts = shingles.groupBy("shingle").agg(
        count_distinct("family").alias("families")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("families"), "shingle")
    return (
        lookup_join(
            shingles, family_counts.filter(col("families") > 1), ["shingle"], ["set_id"]
        )
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(100 * col("rest") >= percent * col("size"))
        .groupBy("shingle", "family", "size")
        .agg((col("size") - F.max("rest")).alias("position"))
    )


def _split_posting_lists(postings: DataFrame) -> DataFrame:
    """Return one row per posting list; long lists are split, with one row per pair of parts."""
    num_parts = ceil(count("*") / ENTRIES_PER_PART).alias("parts")
    has_multiple_families = (F.min("family") < F.max("family")).alias("mixed")
    list_stats = postings.groupBy("shingle").agg(num_parts, has_multiple_families)
    part = pmod(xxhash64("family", "size"), "parts")
    other_part = col("other")
    part_pairs = array(array(part, other_part), array(other_part, part))
    posting = struct(*Posting._fields)
    return (
        lookup_join(
            postings, list_stats.filter("mixed"), ["shingle"], ["family", "size"]
        )
        .withColumn("other", explode_range(col("parts")))
        .select("*", posexplode(part_pairs).alias("side", "cell"))
        .groupBy("shingle", "cell")
        .agg(
            collect_list(when(col("side") == 0, posting)).alias("indexed"),
            collect_list(when(col("side") == 1, posting)).alias("probes"),
        )
    )


def _postings_from_arrow(posting_list: pa.ListScalar) -> list[Posting]:
    return list(
        map(Posting, *(field.to_pylist() for field in posting_list.values.flatten()))
    )


def _pairs_to_record_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    pair_type = pa.struct({"left": pa.int64(), "right": pa.int64()})
    return pa.RecordBatch.from_struct_array(pa.array(list(pairs), pair_type))
