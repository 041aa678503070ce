"""Formatting chosen and rejected conversations for preference training, with built-in functions.

The turns that both share from the start are rendered once, as the prompt. What follows is rendered
for each side as its completion, with the spans of it on which a loss is taken.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from daytally.functions.columns import first_matching_label, with_costly_column

TURNS_PER_PART_BITS = 10
SIDES = ("chosen", "rejected")
_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `start`, its role, `after_role`, its text, `end` and `after_turn`."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Pair two tables of turns (`conv_id`, `turn`, `role`, `text`) that number their turns alike.

    Each pair gives `n_prompt_turns`, `prompt`, the completions `chosen` and `rejected`, and their
    masks `chosen_spans` and `rejected_spans`: the code points from `start` up to `end` that hold a
    trained turn's text and end marker. Prompt plus completion is the whole conversation. Turns from
    1024 on continue in rows with a higher `part`, so that no row holds an endless conversation;
    each text is then the parts' texts in order, and spans count within their part.

    `status` is `ok`, or else the first that applies of `one_sided`, `identical`, `no_prompt`,
    `nothing_to_learn` (a completion has no trained turn) and `marker_in_text` (a text or role could
    pass for a turn boundary). No pair is dropped. A null text is empty, a null role is `unknown`,
    a null turn comes first, and a null `conv_id` is an id like any other. Repeated rows count once.
    Different rows with one number go by role and text, and are shared only if all of them are.
    Other columns are ignored, and empty tables give an empty result.
    """
    chosen, rejected = (
        rows.select("conv_id", "turn", "role", "text", lit(side).alias("side"))
        for rows, side in zip((chosen, rejected), SIDES, strict=True)
    )
    return format_preferences_by_side(chosen.union(rejected), template)


def format_preferences_by_side(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """`format_preferences` for one table, whose `side` is `chosen` or `rejected`.

    Turns of a null or other side belong to neither. Where both sides of a pair lie in one file,
    they are shuffled in one row, in which their shared turns compress to one copy.
    """
    gathered = _group_turns_by_part(turns)

    def is_shared(turn: Column) -> Column:
        return col("fork").isNull() | (turn["turn"] < col("fork"))

    parts = gathered.join(_find_divergence_points(gathered, template), "place")
    for side in SIDES:
        parts = with_costly_column(
            parts, f"{side}_rest", F.filter(side, lambda t: ~is_shared(t))
        )
    prompt = F.filter("chosen", is_shared)
    return parts.select(
        "place.*",
        "status",
        size(prompt).alias("n_prompt_turns"),
        _render_turns(prompt, template).alias("prompt"),
        *(_render_turns(col(f"{side}_rest"), template).alias(side) for side in SIDES),
        *(
            _loss_spans(col(f"{side}_rest"), template).alias(f"{side}_spans")
            for side in SIDES
        ),
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    """One row for each part of a pair: its `place`, and each side's distinct turns in order."""
    number = col("turn").cast("long")
    part = shiftright(greatest(number, lit(0)), TURNS_PER_PART_BITS)
    entry = struct(
        coalesce(number, lit(_MIN_LONG)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    of_side = {side: collect_set(when(col("side") == side, entry)) for side in SIDES}
    parts = turns.groupBy(struct("conv_id", part.alias("part")).alias("place"))
    return parts.agg(*(sort_array(own).alias(side) for side, own in of_side.items()))


def _find_divergence_points(gathered: DataFrame, template: ChatTemplate) -> DataFrame:
    """For each part, its pair's `status` and `fork`: the first turn that the sides do not share."""

    def differing(left: Column, right: Column) -> Column:
        return when(~left.eqNullSafe(right), least(left["turn"], right["turn"]))

    def trained(turn: Column) -> Column:
        return when(turn["role"] == template.trained_role, turn["turn"])

    def is_marked(turn: Column) -> Column:
        written = concat_ws(" ", turn["role"], turn["text"])
        return written.contains(template.start) | written.contains(template.end)

    lowest = {
        "first": least(*(get(side, 0)["turn"] for side in SIDES)),
        "fork": array_min(zip_with(*SIDES, differing)),
    }
    highest = {
        "marked": exists(concat(*SIDES), is_marked),
        **{side: size(side) > 0 for side in SIDES},
        **{f"{side}_trained": array_max(transform(side, trained)) for side in SIDES},
    }
    parts = gathered.select(
        "place", *(own.alias(name) for name, own in (lowest | highest).items())
    )
    pair = Window.partitionBy("place.conv_id")
    pairs = parts.select(
        "place",
        *(F.min(name).over(pair).alias(name) for name in lowest),
        *(F.max(name).over(pair).alias(name) for name in highest),
    )

    fork = col("fork")
    both_trained = (col("chosen_trained") >= fork) & (col("rejected_trained") >= fork)
    faults = {
        "one_sided": ~(col("chosen") & col("rejected")),
        "identical": fork.isNull(),
        "no_prompt": fork == col("first"),
        "nothing_to_learn": ~coalesce(both_trained, lit(False)),
        "marker_in_text": col("marked"),
    }
    status = coalesce(first_matching_label(faults), lit("ok"))
    return pairs.select("place", "fork", status.alias("status"))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        head = concat(lit(template.start), turn["role"], lit(template.after_role))
        return concat(head, turn["text"], lit(template.end + template.after_turn))

    return array_join(transform(turns, render), "")


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = (
            state["at"]
            + len(template.start + template.after_role)
            + length(turn["role"])
        )
        end = start + length(turn["text"]) + len(template.end)
        more = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, more).otherwise(
            state["spans"]
        )
        return struct(
            (end + len(template.after_turn)).alias("at"), spans.alias("spans")
        )

    none = array().cast("array<struct<start: int, end: int>>")
    return aggregate(turns, struct(lit(0).alias("at"), none.alias("spans")), advance)[
        "spans"
    ]
