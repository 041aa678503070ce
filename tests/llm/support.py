"""Helpers for building small test corpora. All test texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df, sort_nulls_last

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names the operators use for temporary columns, plus a mixed-case name and a dotted name.
CONFLICTING_COLUMNS = (
    "key",
    "_key0",
    "_found0",
    "_a0",
    "_salt",
    "size",
    "content",
    "count",
    "Host",
    "a.b",
)


def make_documents(values: Iterable) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows; omitted columns are null."""
    return make_df(DOCUMENTS_SCHEMA, values)


def make_numbered_documents(texts: Iterable[str | None]) -> DataFrame:
    return make_documents(enumerate(texts))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add passthrough columns to be preserved and `output_columns` to be overwritten."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def passthrough_columns_preserved(records: Iterable) -> bool:
    return all(row[name] == "mine" for row in records for name in CONFLICTING_COLUMNS)


def select_sorted(records: Iterable, *columns: str) -> list[tuple]:
    """Select `columns` from collected rows and sort with nulls last."""
    return sort_nulls_last(tuple(row[name] for name in columns) for row in records)


def random_words(rng: Random, num_words: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
