"""Tests for preference pair formatting. All chat turns are synthetic."""

from itertools import groupby
from os.path import commonprefix
from random import Random

from daytally.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preferences,
    format_preferences_by_side,
)
from tests.llm.support import select_sorted, with_conflicting_columns
from tests.support import make_df, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("[", ":", "]", " ")


def table(conversations):
    turns = [
        (conv_id, pos, *turn)
        for conv_id, conv in enumerate(conversations)
        for pos, turn in enumerate(conv)
    ]
    return make_df(TURNS_SCHEMA, Random(0).sample(turns, len(turns)))


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_formatted_pairs_match_brute_force_rendering(spark):
    rng = Random(1)

    def make_turns(num_turns):
        texts = ["yes", "no", "", "é🙂\n"]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(num_turns)
        ]

    prefixes = [
        *(make_turns(rng.randrange(1, 5)) for _ in range(150)),
        make_turns(1_024),
        make_turns(2_500),
    ]
    pairs = [
        [prefix + make_turns(rng.randrange(4)) for _ in SIDES] for prefix in prefixes
    ]
    long_suffix = make_turns(2_100)
    pairs.append(
        ([("user", "a"), *long_suffix], [("user", "b" * 500_000), *long_suffix])
    )
    formatted_df = format_preferences(*map(table, zip(*pairs, strict=True)))
    parts_by_conv = groupby(
        formatted_df.orderBy("conv_id", "part").collect(), lambda row: row.conv_id
    )

    for pair, (_, parts) in zip(pairs, parts_by_conv, strict=True):
        parts, prompt_turns = list(parts), commonprefix(pair)
        assert "".join(part.prompt for part in parts) == render_chatml(prompt_turns)
        assert sum(part.n_prompt_turns for part in parts) == len(prompt_turns)
        for side, turns in zip(SIDES, pair, strict=True):
            completion_turns = turns[len(prompt_turns) :]
            assert "".join(part[side] for part in parts) == render_chatml(
                completion_turns
            )
            training_targets = [
                part[side][slice(*span)]
                for part in parts
                for span in part[f"{side}_spans"]
            ]
            assert training_targets == [
                f"{text}<|im_end|>"
                for role, text in completion_turns
                if role == "assistant"
            ]


def test_handles_edge_case_rows_and_every_status(spark):
    question = ("user", "q")
    good = ("assistant", "good")
    bad = ("assistant", "bad")
    shared_turns = [(n, 0, *question) for n in (1, 3, 5, None)] + [
        (6, 0, "user", "]"),
        (7, None, None, None),
    ]
    chosen = [
        *shared_turns,
        *[(1, 5, *good)] * 2,
        (2, 0, *question),
        (4, 0, *good),
        (7, 1, *bad),
    ]
    chosen += [(n, 1, *good) for n in (5, 6, 7, None)]
    rejected = [
        *shared_turns,
        (1, 5, *bad),
        (4, 0, *bad),
        *((n, 1, *bad) for n in (6, 7, None)),
    ]
    side_dfs = (
        with_conflicting_columns(make_df(TURNS_SCHEMA, turns), "side")
        for turns in (chosen, rejected)
    )
    result_df = format_preferences(*side_dfs, SHORT_TEMPLATE)
    assert rows(result_df, "conv_id", "status", "prompt", "chosen", "rejected") == [
        (1, "ok", "[user:q] ", "[assistant:good] ", "[assistant:bad] "),
        (2, "one_sided", "", "[user:q] ", ""),
        (3, "identical", "[user:q] ", "", ""),
        (4, "no_prompt", "", "[assistant:good] ", "[assistant:bad] "),
        (5, "nothing_to_learn", "[user:q] ", "[assistant:good] ", ""),
        (6, "marker_in_text", "[user:]] ", "[assistant:good] ", "[assistant:bad] "),
        (
            7,
            "ok",
            "[unknown:] ",
            "[assistant:bad] [assistant:good] ",
            "[assistant:bad] ",
        ),
        (None, "ok", "[user:q] ", "[assistant:good] ", "[assistant:bad] "),
    ]


def test_combined_table_is_scanned_and_shuffled_once(spark, tmp_path):
    turns = [(1, 0, "user", "q", side) for side in SIDES]
    turns += [(1, 1, "assistant", str(side), side) for side in (*SIDES, "draft", None)]
    make_df(f"{TURNS_SCHEMA}, side string", turns).write.parquet(f"{tmp_path}/turns")
    result_df = format_preferences_by_side(
        spark.read.parquet(f"{tmp_path}/turns"), SHORT_TEMPLATE
    )
    assert select_sorted(
        result_df.collect(), "status", "prompt", "chosen", "rejected"
    ) == [("ok", "[user:q] ", "[assistant:chosen] ", "[assistant:rejected] ")]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("FileScan") == 1


def test_handles_empty_input(spark):
    assert (
        format_preferences(
            make_df(TURNS_SCHEMA, []), make_df(TURNS_SCHEMA, [])
        ).collect()
        == []
    )
