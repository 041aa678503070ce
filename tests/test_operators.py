"""Tests that compare the generic operators with simple reference implementations."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit, nullif

from daytally.operators import keyed, message_ids
from daytally.operators.moves import resolve_moves
from daytally.operators.ordered import BlockedOrder
from tests.support import make_df, rows

PAIRS_SCHEMA = "key int, a int, b string"


def test_first_and_last_per_key_return_whole_rows(spark):
    input_df = make_df(
        PAIRS_SCHEMA, [(1, 2, "x"), (1, 1, None), (1, 3, None), (None, 5, "y")]
    )
    assert rows(keyed.first_per_key(input_df, ["key"], "a")) == [
        (1, 1, None),
        (None, 5, "y"),
    ]
    assert rows(keyed.last_per_key(input_df, ["key"], "a")) == [
        (1, 3, None),
        (None, 5, "y"),
    ]


def test_null_safe_anti_join_matches_null_keys(spark):
    existing_df = make_df(PAIRS_SCHEMA, [(None,), (1,)])
    incoming_df = make_df(PAIRS_SCHEMA, [(None,), (1,), (2,)])
    assert rows(
        keyed.null_safe_anti_join(incoming_df, existing_df, ["key"]), "key"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("policy", "second", "third"),
    [
        ({}, (2, 9, None), (3, 0, "new")),
        ({"update": ["a"]}, (2, 9, "old"), (3, 0, None)),
        ({"when": "new.a > old.a"}, (2, 9, None), (3, 3, None)),
    ],
)
def test_merge(spark, policy, second, third):
    existing_df = make_df(PAIRS_SCHEMA, [(1, 1, "old"), (2, 2, "old"), (3, 3, None)])
    incoming_df = make_df(PAIRS_SCHEMA, [(2, 9, None), (3, 0, "new"), (4, 4, "new")])
    update_condition = expr(policy["when"]) if "when" in policy else None
    merged_df = keyed.merge(
        existing_df, incoming_df, ["key"], policy.get("update"), update_condition
    )
    assert rows(merged_df) == [(1, 1, "old"), second, third, (4, 4, "new")]


@pytest.mark.parametrize("by", ["id", "at"])
def test_blocked_order_matches_native_window_functions(spark, by):
    rng = Random(5)
    ids = rng.sample(range(-400_000, 2_000_000), 500)
    start = datetime(2026, 1, 1)
    events_df = make_df(
        "key int, id bigint, at timestamp_ntz, amount int",
        [
            (
                rng.choice([None, 1, 2, *[3] * 12]),
                n,
                start + timedelta(seconds=n / 100),
                n % 7 - 3,
            )
            for n in ids
        ],
    )
    order = (
        BlockedOrder.by_id(["key"], by)
        if by == "id"
        else BlockedOrder.by_time(["key"], by)
    )
    amount = col("amount")
    actual_df = order.with_previous(events_df, "before", nullif(amount, lit(0)))
    actual_df = order.with_running_sum(actual_df, "total", amount, after=amount)
    window = Window.partitionBy("key").orderBy(by)
    expected_df = events_df.select(
        "*",
        lag(nullif(amount, lit(0))).over(window).alias("before"),
        F.sum(amount).over(window),
        lead(amount).over(window),
    )
    assert rows(actual_df) == rows(expected_df)

    is_increase = amount > col("before")
    filtered_df = order.with_previous(
        events_df, "before", nullif(amount, lit(0)), keep=is_increase
    )
    assert rows(filtered_df, "id", "before") == rows(
        expected_df.filter(is_increase), "id", "before"
    )


def test_bitmaps_contain_exactly_the_encoded_ids(spark):
    boundary_ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    encoded_keys = {
        (1, n)
        for n in [
            *boundary_ids,
            *range(128, 192),
            *Random(2).sample(range(200, 600), 250),
        ]
    }
    lookup_keys = {
        (chat_id, n) for chat_id in (1, 2) for n in [*boundary_ids, *range(-70, 610)]
    }
    batch_dfs = [
        make_df("chat_id bigint, id bigint", sorted(encoded_keys)[start::2] * 2)
        for start in (0, 1)
    ]
    bitmaps_df = message_ids.union_bitmaps(*map(message_ids.to_bitmaps, batch_dfs))

    string_keys = [(chat_id, str(n)) for chat_id, n in lookup_keys] + [
        (1, "01"),
        (1, " 1"),
        (1, "x"),
        (1, None),
    ]
    ids_df = message_ids.with_numeric_id(
        make_df("chat_id bigint, message_id string", string_keys)
    )
    flagged_df = message_ids.with_membership_flag(ids_df, "found", bitmaps_df)
    assert rows(flagged_df, "chat_id", "id", "found") == [
        (*key, key in encoded_keys) for key in sorted(lookup_keys)
    ]

    id_ranges = rows(message_ids.bitmaps_to_id_ranges(bitmaps_df))
    assert [
        (chat_id, n) for chat_id, low, high in id_ranges for n in range(low, high + 1)
    ] == sorted(encoded_keys)


def test_resolve_moves_handles_long_chains_and_cycles(spark):
    rng = Random(3)
    moves = {n: n + 1 for n in range(300)} | {300: None}
    moves |= {n: n + 1 for n in range(400, 470)}
    moves |= {500 + n: 500 + (n + 1) % 37 for n in range(37)} | {600: 600}
    moves |= {n: rng.choice([None, rng.randrange(1200)]) for n in range(700, 1000)}

    def traverse_moves(chat_id):
        current_id, hops = chat_id, 0
        while (
            current_id in moves and moves[current_id] is not None and hops <= len(moves)
        ):
            current_id, hops = moves[current_id], hops + 1
        if current_id not in moves or hops > len(moves):
            return chat_id, "loop" if current_id in moves else "dead_end", None, None
        return chat_id, "moved" if hops else "current", current_id, hops

    resolved_df = resolve_moves(
        make_df("chat_id bigint, moved_to bigint", moves.items())
    )
    assert rows(resolved_df) == [traverse_moves(chat_id) for chat_id in sorted(moves)]
