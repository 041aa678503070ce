"""Resolve chains of moved chats to their final destination."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from daytally.operators.keyed import prepare_skew_lookup, first_per_key, lookup_join
from daytally.session import materialize


def resolve_moves(chats: DataFrame) -> DataFrame:
    """Resolve each chat's `status` (current, moved, dead_end or loop), `final_chat_id` and `hops`.

    Uses pointer jumping: each iteration replaces an unresolved chat's pointer with its target's,
    so a chain of n moves takes about log2(n) iterations, over the moved chats only.
    If an iteration resolves nothing, all remaining chats lead into a cycle.
    """
    status = col("status")
    pointers = materialize(_init_pointers(chats), "moves")
    previous_count = None
    unresolved_count = pointers.filter(status.isNull()).count()
    while unresolved_count not in (0, previous_count):
        pointers = materialize(_jump_pointers(pointers), "moves")
        previous_count = unresolved_count
        unresolved_count = pointers.filter(status.isNull()).count()

    moved = pointers.select(
        "chat_id",
        coalesce(status, lit("loop")).alias("status"),
        when(status == "moved", col("target")).alias("final_chat_id"),
        when(status == "moved", col("hops")).cast("int").alias("hops"),
    )
    current = chats.filter(col("moved_to").isNull())
    return moved.union(current.select("chat_id", lit("current"), "chat_id", lit(0)))


def get_inherited_facts(
    facts: DataFrame, habits: DataFrame, chats: DataFrame
) -> DataFrame:
    """Return the facts each current chat inherits, by habit name, from chats that moved to it.

    Conflicts on the same day are resolved by fewest hops, then lowest habit id. A chat's own
    facts therefore always take precedence, and are excluded from the result.
    """
    resolved = resolve_moves(chats)
    destinations = (
        resolved.filter(col("status") == "moved").select("final_chat_id").distinct()
    )
    linked_chats = resolved.join(
        prepare_skew_lookup(destinations), "final_chat_id", "left_semi"
    )
    linked_habits = habits.filter(col("name").isNotNull()).join(linked_chats, "chat_id")
    candidates = facts.join(linked_habits, "habit_id").select(
        col("final_chat_id").alias("chat_id"),
        "name",
        "date",
        "value",
        col("chat_id").alias("from_chat_id"),
        "hops",
        "habit_id",
    )
    deduplicated = first_per_key(
        candidates, ["chat_id", "name", "date"], "hops", "habit_id"
    )
    return deduplicated.filter(col("hops") > 0).drop("habit_id")


def _init_pointers(chats: DataFrame) -> DataFrame:
    """Create one pointer per moved chat, with a null `status` if its `target` has also moved."""
    targets = chats.select(
        col("chat_id").alias("target"), col("moved_to").isNull().alias("stays")
    )
    status = when(col("stays").isNull(), "dead_end").when(col("stays"), "moved")
    moved = chats.select("chat_id", col("moved_to").alias("target")).dropna(
        subset="target"
    )
    return lookup_join(moved, targets, ["target"], ["chat_id"], "left").select(
        "chat_id", "target", lit(1).cast("bigint").alias("hops"), status.alias("status")
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    is_resolved = col("status").isNotNull()
    successors = pointers.select(
        col("chat_id").alias("target"), struct("target", "hops", "status").alias("next")
    )
    advanced = lookup_join(
        pointers.filter(~is_resolved), successors, ["target"], ["chat_id"]
    ).select("chat_id", "next.target", col("hops") + col("next.hops"), "next.status")
    return pointers.filter(is_resolved).union(advanced)
