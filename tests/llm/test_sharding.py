"""Tests for shuffling rows into shards."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from daytally.llm import queries
from daytally.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    get_row_number_at,
    write_shards,
)
from tests.llm.support import (
    make_documents,
    make_numbered_documents,
    passthrough_columns_preserved,
    select_sorted,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.mark.parametrize("size", [1, 2, 3, 10, 17, 64, 1_025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    ids, positions, recovered_ids = zip(
        *rows(permuted_df.withColumn("back", permutation.inverse(col("position")))),
        strict=True,
    )
    assert tuple(sorted(positions)) == recovered_ids == ids
    assert size < 1_000 or abs(np.corrcoef(ids, positions)[0, 1]) < 0.1


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_numbered_documents(map(str, range(200)))
    sharded_dfs = [assign_shards(docs_df, 7), assign_shards(docs_df.repartition(5), 7)]
    sharded_dfs.append(assign_shards(docs_df, 7, seed=1))
    baseline, repartitioned, reseeded = (
        rows(df, "doc_id", "shard", "slot") for df in sharded_dfs
    )
    assert baseline == repartitioned != reseeded
    recovered_row_number = get_row_number_at(col("shard"), col("slot"), 200, 7)
    assert sharded_dfs[0].filter(recovered_row_number != col("row_number")).isEmpty()


def test_sample_shards_are_balanced_with_contiguous_slots(spark, medium_tables):
    texts = dict(
        rows(spark.read.parquet(f"{medium_tables}/documents.parquet"), "doc_id", "text")
    )
    actual = queries.shard_places(spark, medium_tables).collect()
    sizes = Counter(row.shard for row in actual)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    expected_slots = {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in actual} == expected_slots
    expected = {
        doc_id: (len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in actual} == expected


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_numbered_documents(map(str, range(60))), 3),
        f"{tmp_path}/shards",
    )
    for shard in range(3):
        files = sorted(Path(tmp_path, f"shards/shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(20))


def test_edge_case_rows_get_unique_slots(spark):
    docs_df = make_documents(
        [(1, "same"), (1, "same"), (None, None), (2, ""), (3, "long " * 200_000)]
    )
    actual = assign_shards(
        with_conflicting_columns(docs_df, "shard", "row_number"), 2
    ).collect()
    assert select_sorted(actual, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
    assert passthrough_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert assign_shards(make_documents([]), 3).collect() == []
