"""Compare exact queries with their DuckDB SQL and check the built-in operators' query plans."""

import re

import pytest

from daytally.llm import frames, queries
from daytally.llm.equivalent_sql import get_equivalent_sql
from daytally.llm.preferences import format_preferences
from tests.support import connect_duckdb, sort_nulls_last, rows


@pytest.mark.parametrize(
    "name", ["deduplicated_lines", "quality_verdicts", "similar_documents"]
)
def test_query_matches_equivalent_sql(spark, medium_tables, name):
    expected = connect_duckdb(medium_tables).sql(get_equivalent_sql(name))
    actual = getattr(queries, name)(spark, medium_tables)
    assert actual.columns == expected.columns
    assert rows(actual) == sort_nulls_last(expected.fetchall())


def test_plans_have_no_python_udfs_or_cross_joins(
    spark, small_tables, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "materialize", lambda df, label: df)
    turns_df = spark.read.parquet(f"{small_tables}/conversations.parquet")
    queries.quality_verdicts(spark, small_tables).explain()
    queries.shard_places(spark, small_tables).explain()
    format_preferences(turns_df, turns_df).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
