"""A reproducible shuffle into equal shards, by a Feistel permutation of the row numbers.

The construction is the generalised Feistel cipher with cycle walking of Black and Rogaway,
"Ciphers with Arbitrary Finite Domains" (2002). It uses built-in functions only.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from daytally.functions.columns import with_costly_column
from daytally.llm.frames import evaluate_once, integer_divide, unique_column_name
from daytally.llm.numbering import with_row_numbers

DOUBLE_ROUNDS = 4


@dataclass(frozen=True)
class FeistelPermutation:
    """A one-to-one map of the numbers 0 to `size` - 1 onto themselves, chosen by `seed`."""

    size: int
    seed: int = 0

    @property
    def width(self) -> int:
        """Numbers are cells of a nearly square grid, so fewer than `width` cells are spare."""
        return isqrt(max(self.size - 1, 0)) + 1

    @property
    def height(self) -> int:
        return max(-(-self.size // self.width), 1)

    def forward(self, number: Column) -> Column:
        """The position to which a row number moves."""
        return self._walk(number, self._encrypt)

    def inverse(self, position: Column) -> Column:
        """The row number that moved to a position."""
        return self._walk(position, self._decrypt)

    def _walk(self, number: Column, step: Callable[[Column], Column]) -> Column:
        """Step until the cell is in range. No walk meets a spare cell twice, which bounds it."""
        spare_cells = array_repeat(lit(0), self.width * self.height - self.size)

        def onward(cell: Column, _: Column) -> Column:
            return when(cell < self.size, cell).otherwise(step(cell))

        def settle(cell: Column) -> Column:
            return when(cell < self.size, cell).otherwise(
                aggregate(spare_cells, cell, onward)
            )

        return evaluate_once(step(number.cast("long")), settle)

    def _encrypt(self, number: Column) -> Column:
        def double_round(cell: Column, turn: Column) -> Column:
            x = pmod(cell["x"] + self._noise(2 * turn, cell["y"]), self.width)
            return _xy_struct(
                x, pmod(cell["y"] + self._noise(2 * turn + 1, x), self.height)
            )

        return self._rounds(number, range(DOUBLE_ROUNDS), double_round)

    def _decrypt(self, number: Column) -> Column:
        def double_round(cell: Column, turn: Column) -> Column:
            y = pmod(cell["y"] - self._noise(2 * turn + 1, cell["x"]), self.height)
            return _xy_struct(pmod(cell["x"] - self._noise(2 * turn, y), self.width), y)

        return self._rounds(number, range(DOUBLE_ROUNDS)[::-1], double_round)

    def _rounds(self, number: Column, turns: range, double_round: Callable) -> Column:
        start = _xy_struct(number % self.width, integer_divide(number, self.width))
        return aggregate(
            lit(list(turns)),
            start,
            double_round,
            lambda cell: cell["y"] * self.width + cell["x"],
        )

    def _noise(self, turn: Column, half: Column) -> Column:
        """The round function; two bits are shifted out so that no sum overflows."""
        return shiftright(xxhash64(lit(self.seed).cast("long"), turn, half), 2)


def assign_shards(
    rows: DataFrame, shards: int, seed: int = 0, key: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Add `row_number`, `shard` and `slot`, which depend only on the rows' keys and the seed.

    Shards differ by at most one row, and slots count from 0 without gaps. Null keys are values
    like any other. Rows with equal keys each get a place of their own, among which they are
    interchangeable. An empty table gives an empty result.
    """
    total = rows.count()
    return assign_shard_slots(
        with_row_numbers(rows, "row_number", key, total), total, shards, seed
    )


def assign_shard_slots(
    rows: DataFrame, total: int, shards: int, seed: int = 0
) -> DataFrame:
    """Set `shard` and `slot` from `row_number`. A new epoch's order thus needs no shuffle."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    position = unique_column_name(rows, "position")
    moved = FeistelPermutation(total, seed).forward(col("row_number"))
    place = {
        "shard": (col(position) % shards).cast("int"),
        "slot": integer_divide(col(position), shards),
    }
    return with_costly_column(rows, position, moved).withColumns(place).drop(position)


def get_row_number_at(
    shard: Column, slot: Column, total: int, shards: int, seed: int = 0
) -> Column:
    """The number of the row in a given place, for resuming a reader or tracing a batch back."""
    return FeistelPermutation(total, seed).inverse(slot * shards + shard)


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write a new folder with a part `shard=N` per shard, whose files follow `slot` by name.

    A large shard is written by many tasks, each with one range of slots.
    """
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _xy_struct(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))
