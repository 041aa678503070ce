"""Classes for defining a table's columns, key, monthly partitioning, constraints and defaults."""

import operator
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    nullif,
)

from daytally.functions.dates import month_key, month_start, utc_literal

PERIOD_COLUMN = "period"
WHOLE_TABLE_PERIOD = "all"
UNDATED_PERIOD = "undated"
# Dynamic partition overwrite only replaces partitions that receive rows. To truncate a partition,
# write one all-null placeholder row with this flag set; readers filter it out.
PLACEHOLDER_COLUMN = "is_filler"
# Sentinel column default that resolves to the row's load timestamp.
LOAD_TIME = "load time"


@dataclass(frozen=True)
class Limit:
    """Inclusive bounds on a column's value (`range`) or character count (`length`)."""

    column: str
    rule: Literal["range", "length"]
    low: int
    high: int

    @property
    def reason(self) -> str:
        """The quarantine reason for a row that violates this limit."""
        return (
            f"{self.column}_{'too_long' if self.rule == 'length' else 'out_of_range'}"
        )

    def found(self) -> Column:
        """Return the expression checked against the bounds: the column's length or value."""
        return length(self.column) if self.rule == "length" else col(self.column)

    def broken(self) -> Column:
        """Return a predicate for rows that violate the limit; nulls are not violations."""
        return coalesce(~self.found().between(self.low, self.high), lit(False))


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table partitioned by period.

    The period is the `yyyyMM` month of the `dated_by` column, or `undated` if the value is null or
    empty. A table without such a column has the single period `all`.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    dated_by: str | None = None
    once_per_chat: str | None = None
    limits: tuple[Limit, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def stored_ddl(self) -> str:
        """The file schema as a DDL string, including the optional placeholder flag."""
        return f"{self.ddl}, {PLACEHOLDER_COLUMN} boolean"

    def period(self) -> Column:
        """Return an expression for a row's partition period."""
        if self.dated_by is None:
            return lit(WHOLE_TABLE_PERIOD)
        date_col = col(self.dated_by)
        month = (
            nullif(date_col, lit(""))
            if self._has_month_column()
            else month_key(date_col)
        )
        return coalesce(month, lit(UNDATED_PERIOD))

    def in_periods(self, periods: Collection[str]) -> Column:
        """Build a filter for the given periods that supports Parquet predicate pushdown."""
        return reduce(operator.or_, map(self._in_period, periods), lit(False))

    def default(self, column: str, load_time: datetime | None = None) -> Column:
        """Return the value for a missing column: its declared SQL default, otherwise null."""
        default_expr = self.defaults.get(column, "NULL")
        if default_expr == LOAD_TIME:
            return utc_literal(load_time or datetime.now(UTC))
        return expr(default_expr)

    def conform(self, df: DataFrame, load_time: datetime | None = None) -> DataFrame:
        """Project and cast `df` to the declared schema. Missing columns take their default, but
        nulls in existing columns are preserved. `load_time` defaults to the current time.
        """
        input_columns = set(df.columns)
        exprs = {
            name: col(name) if name in input_columns else self.default(name, load_time)
            for name in self.columns
        }
        return df.select(
            [exprs[name].cast(self.columns[name]).alias(name) for name in exprs]
        )

    def fillers(self, spark: SparkSession, periods: Collection[str]) -> DataFrame:
        """Build the placeholder rows used to truncate the given periods."""
        return spark.range(1, numPartitions=1).select(
            *[
                lit(None).cast(dtype).alias(name)
                for name, dtype in self.columns.items()
            ],
            lit(True).alias(PLACEHOLDER_COLUMN),
            explode(lit(list(periods))).alias(PERIOD_COLUMN),
        )

    def quarantine(self, prefix: str = "rejected") -> "Table":
        """Return the quarantine table for rejected rows: all original columns plus `reason`."""
        columns = {**self.columns, "reason": "string"}
        return Table(f"{prefix}_{self.name}", columns, (*self.key, "reason"))

    def _has_month_column(self) -> bool:
        return self.columns[self.dated_by] == "string"

    def _in_period(self, period: str) -> Column:
        if self.dated_by is None or period == UNDATED_PERIOD:
            return self.period() == period
        date_col = col(self.dated_by)
        if self._has_month_column():
            return date_col.eqNullSafe(period)
        first_day = lit(month_start(period).isoformat()).cast("date")
        return (
            date_col.isNotNull()
            & (date_col >= first_day)
            & (date_col < add_months(first_day, 1))
        )
