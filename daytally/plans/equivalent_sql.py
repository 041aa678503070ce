"""Equivalent DuckDB SQL used to verify the query results independently.

`sql/<name>.sql` reads the tables by name and uses the queries' default dates. A `{{step}}`
placeholder expands to `sql/shared/step.sql` as a subquery.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_SUBQUERY_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def load_equivalent_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its subquery placeholders."""
    sql = _SQL_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _SUBQUERY_PLACEHOLDER.sub(
        lambda match: "(\n" + load_equivalent_sql(f"shared/{match[1]}") + ")", sql
    )
