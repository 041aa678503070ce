"""Tests for mixing sources to target weights."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from daytally.llm import frames, mixing
from daytally.llm.mixing import (
    Mixture,
    mix_sources,
    schedule_pfair_period,
    build_tempered_mixture,
    to_integer_shares,
)
from daytally.llm.pfair import iter_pfair_slots
from tests.llm.support import (
    make_documents,
    passthrough_columns_preserved,
    with_conflicting_columns,
)
from tests.support import rows


def make_corpus(**sizes):
    sources = [None if name == "null" else name for name in Counter(sizes).elements()]
    return make_documents(
        (doc_id, "text", None, source) for doc_id, source in enumerate(sources)
    )


def max_lag(schedule, weights):
    counts, lag = Counter(), 0
    for step, source in enumerate(schedule, 1):
        counts[source] += 1
        lag = max(
            lag,
            *(abs(counts[name] - weight * step) for name, weight in weights.items()),
        )
    return lag


@given(st.lists(st.integers(0, 30), min_size=1, max_size=6).filter(any))
def test_pfair_lag_stays_below_one_block(shares):
    schedule = [stream for stream, _ in schedule_pfair_period(shares)]
    weights = {
        stream: Fraction(share, sum(shares)) for stream, share in enumerate(shares)
    }
    assert max_lag(schedule * 2, weights) < 1


def test_weights_reduce_to_smallest_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0, 0.2]) == [5, 3, 0, 2]
    assert to_integer_shares([1e-9, 1]) == [1, 10**9]
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1}, 5)


def test_every_mix_prefix_matches_target_weights(spark):
    docs = make_corpus(big=400, small=30, null=70, unwanted=5)
    mixture = Mixture({"big": 5, "small": 3, None: 2, "absent": 9}, length=283)
    mixed_df = mix_sources(docs, mixture, block_size=4, max_epochs=3)
    result = mixed_df.collect()
    selected = sorted(
        (row for row in result if row.in_mix), key=lambda row: row.position
    )

    assert [row.position for row in selected] == list(range(283))
    assert (
        max_lag([row.source for row in selected], {"big": 0.5, "small": 0.3, None: 0.2})
        < 4
    )
    assert all(
        row.release <= row.slot == row.position // 4 < row.deadline for row in selected
    )
    assert sorted(row.doc_id for row in result if row.epoch == 0) == list(range(505))
    assert set(
        Counter(row.doc_id for row in selected if row.source == "small").values()
    ) == {2, 3}
    excluded = {
        (row.position, row.in_mix) for row in result if row.source == "unwanted"
    }
    assert excluded == {(None, False)}

    repartitioned_df = mix_sources(
        docs.repartition(7), mixture, block_size=4, max_epochs=3
    )
    reseeded_df = mix_sources(docs, mixture, block_size=4, max_epochs=3, seed=1)
    positions = [
        rows(df, "doc_id", "position")
        for df in (mixed_df, repartitioned_df, reseeded_df)
    ]
    assert positions[0] == positions[1] != positions[2]


def test_tempering_downsamples_large_sources(spark):
    docs = make_corpus(a=400, b=100, c=16, d=9)
    mixture = build_tempered_mixture(docs)
    quotas = [("a", 284), ("b", 100), ("c", 16), ("d", 9)]
    assert (rows(mixture.weights), mixture.length, mixture.rest) == (quotas, 409, 0)
    counts_df = (
        mix_sources(docs, mixture, block_size=1)
        .filter("in_mix")
        .groupBy("source")
        .count()
    )
    assert rows(counts_df) == quotas


def test_many_equal_sources_are_fully_included_in_separate_blocks(spark):
    docs = make_corpus(**{f"s{i:04}": 4 for i in range(2_500)})
    result = mix_sources(docs, build_tempered_mixture(docs), block_size=2).collect()
    assert sum(row.in_mix for row in result) == 10_000
    assert sorted(row.position for row in result) == list(range(10_000))
    assert {(row.weight, row.block, row.release, row.deadline) for row in result} == {
        (1 / 2_500, 0, 0, 2_500),
        (1 / 2_500, 1, 2_500, 5_000),
    }
    assert all(row.slot == row.release + int(row.source[1:]) for row in result)


@given(
    st.lists(st.integers(1, 60), min_size=1, max_size=9), st.sampled_from([1, 10**20])
)
def test_schedule_can_resume_from_any_slot(shares, scale):
    full_schedule = schedule_pfair_period([2 * share for share in shares])
    for start in range(0, sum(shares), 3):
        stop = min(start + 20, len(full_schedule))
        result = iter_pfair_slots([share * scale for share in shares], start, stop)
        assert [row[1:3] for row in result] == full_schedule[start:stop]


def test_mix_is_independent_of_task_count_and_join_strategy(spark, monkeypatch):
    docs = make_corpus(
        a=700, null=90, b=1, **{f"s{size}": size for size in range(2, 20)}
    )
    docs = with_conflicting_columns(docs)
    mixture = build_tempered_mixture(docs, max_epochs=2)
    single_task_rows = mix_sources(docs, mixture, block_size=1, max_epochs=2).collect()
    monkeypatch.setattr(mixing, "LEAST_SLOTS_PER_TASK", 100)
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", 0)
    multi_task_rows = mix_sources(docs, mixture, block_size=1, max_epochs=2).collect()
    assert Counter(multi_task_rows) == Counter(single_task_rows)
    assert sorted(row.position for row in multi_task_rows if row.in_mix) == list(
        range(mixture.length)
    )


def test_large_mix_meets_every_quota_exactly(spark):
    source = when(col("id") < 4, "a").when(col("id") < 224, "b").otherwise("c")
    docs = spark.range(300_001).select(
        col("id").alias("doc_id"), source.alias("source")
    )
    quotas = {"a": 4, "b": 220, "c": 299_777}
    mixed_df = mix_sources(docs, Mixture(quotas, 300_001), block_size=1, key=["doc_id"])
    result = mixed_df.filter("in_mix").toArrow().sort_by("position").to_pydict()
    assert Counter(result["source"]) == quotas
    assert result["position"] == list(range(300_001))
    assert result["source"] == [
        "abc"[stream] for stream, _ in schedule_pfair_period([*quotas.values()])
    ]
    assert set(result["weight"]) == {quota / 300_001 for quota in quotas.values()}


def test_high_precision_weights_give_exact_releases_and_deadlines(spark):
    weights = {"a": 1 / 3, "b": 1 / 7_000, "c": 2}
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    result = mix_sources(
        make_corpus(a=20, b=9, c=90), Mixture(weights, 70), block_size=1
    ).collect()
    assert sorted(row.position for row in result if row.in_mix) == list(range(70))
    for row in result:
        interval = sum(exact_weights.values()) / exact_weights[row.source]
        assert (row.release, row.deadline) == (
            floor(row.block * interval),
            ceil((row.block + 1) * interval),
        )
        assert row.release <= row.slot < row.deadline


def test_unlisted_sources_share_remaining_weight(spark):
    docs = make_corpus(a=400, b=100, c=16, d=9)
    mixture = Mixture({"a": 300, "b": 100}, length=425, rest=25)
    counts_df = (
        mix_sources(docs, mixture, block_size=1)
        .filter("in_mix")
        .groupBy("source")
        .count()
    )
    assert rows(counts_df) == [("a", 300), ("b", 100), ("c", 16), ("d", 9)]


def test_size_weighted_mix_packs_documents_contiguously_at_target_weights(spark):
    sizes = [("books", 40 + i % 9) for i in range(30)]
    sizes += [("posts", size) for size in [None, 0, -3, 2, 5] * 90]
    docs = make_documents(
        (doc_id, "text", None, *source_and_size)
        for doc_id, source_and_size in enumerate(sizes)
    )
    mixture = Mixture({"books": 3, "posts": 2}, length=2_000, measure="n_chars")
    result = mix_sources(docs, mixture, block_size=16).collect()

    slots = [
        ("books", "posts")[stream] for stream, _ in schedule_pfair_period([3, 2])
    ] * 40
    source_by_position = [source for source in slots for _ in range(16)]
    assert max_lag(source_by_position, {"books": 0.6, "posts": 0.4}) < 16
    for source in mixture.weights:
        free_positions = [
            position
            for position, owner in enumerate(source_by_position)
            if owner == source
        ]
        placements = sorted(
            (row.position, row.n_chars) for row in result if row.source == source
        )
        for position, size in placements:
            assert position == free_positions[0]
            del free_positions[: max(size or 1, 1)]
    assert len(result) == len(sizes)
    proportional = build_tempered_mixture(docs, exponent=1, measure="n_chars")
    assert rows(proportional.weights) == [("books", 1_311), ("posts", 900)]
    assert (proportional.length, proportional.rest, proportional.measure) == (
        2_211,
        0,
        "n_chars",
    )


def test_assigns_position_to_every_edge_case_row(spark):
    docs = make_documents(
        [(1, "same"), (1, "same"), (None, None), (2, ""), (3, "long " * 200_000)]
    )
    docs = with_conflicting_columns(docs, "position", "epoch", "block")
    result = mix_sources(docs, build_tempered_mixture(docs)).collect()
    assert sorted(row.position for row in result) == [0, 1, 2, 3, 4]
    assert passthrough_columns_preserved(result)


def test_handles_empty_input(spark):
    assert (
        mix_sources(make_corpus(), build_tempered_mixture(make_corpus())).collect()
        == []
    )
