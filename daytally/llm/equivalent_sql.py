"""DuckDB SQL equivalents of the exact queries, used to verify their results independently."""

from importlib.resources import files


def get_equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL for the named query. The SQL references its input tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
