"""Relational database table dumps, used as a source for the initial import."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daytally.sources.schema import Table
from daytally.sources.warehouse import Snapshot

# Quotes are escaped by doubling, and quoted fields may span lines. The null marker never occurs in
# the data, so only an unquoted empty field is null, and a quoted one is the empty string.
_CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"}


class CsvDump(Snapshot):
    """A snapshot that stores each table as a `<name>.csv` file or directory, with a header row.

    Columns are matched by name, and missing ones take their default. Each file is read by a single
    task, so a large table should be split across many files.
    """

    def path(self, table: Table) -> str:
        """Return the path of the table's CSV dump."""
        return f"{self.root}/{table.name}.csv"

    def read_as_given(self, table: Table) -> DataFrame:
        """Read a table, omitting declared columns that are missing from the CSV header."""
        csv_df = self.spark.read.csv(self.path(table), mode="FAILFAST", **_CSV_OPTIONS)
        return table.conform(csv_df).drop(*table.columns.keys() - set(csv_df.columns))

    def _scan(
        self, table: Table, paths: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        return table.conform(self.read_as_given(table))
