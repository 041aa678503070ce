"""Tests for salted joins and connected components."""

from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from daytally.llm import frames
from daytally.llm.components import connected_components
from tests.llm.support import components
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast and AQE (partition coalescing and splitting) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_spreads_hot_key_and_matches_plain_join(
    cluster, monkeypatch, how
):
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", 10)
    skewed_df = cluster.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 999, 5)) AS k"
    )
    lookup_df = cluster.range(500).selectExpr("id AS k", "-id AS value")
    joined_df = frames.lookup(skewed_df, lookup_df, ["k"], ["id"], how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "k", how))
    assert (
        max(size for _, size in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 6_000
    )


def test_connected_components_handles_chains_and_stars_across_partitions(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr("daytally.llm.components.EDGES_AT_ONCE", 200)
    rng = Random(1)
    path = rng.sample(range(600), 600)
    edges = [*zip(path, path[1:], strict=False), *((n, n + 1) for n in range(600, 900))]
    edges += [(1_999, n) for n in range(1_000, 1_500)]
    edges += [
        (rng.randrange(2_000, 2_500), rng.randrange(2_000, 2_500)) for _ in range(300)
    ]
    make_df("node long, root long", edges).repartition(8).write.parquet(
        f"{tmp_path}/links"
    )
    result_df = connected_components(cluster.read.parquet(f"{tmp_path}/links"))
    expected = components(range(2_500), edges)
    assert rows(result_df) == [
        (node, root) for node, root in expected.items() if node != root
    ]
