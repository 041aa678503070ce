"""Delta encoding of similar sets, so the similarity join can share work between them.

A family consists of a pivot set and the sets stored as deltas from it: the shingles `added` and
`removed`. Index probes and pivot comparisons run once per pair of families. The overlap of any two
members is then computed from the small deltas alone. MinHash sketches are used only to choose
candidate pivots, so they affect performance but never the result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    mode,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from daytally.functions.columns import explode_range, with_costly_column
from daytally.llm.components import contract_to_stars
from daytally.llm.frames import stored
from daytally.llm.shingles import combine_hashes
from daytally.llm.workers import to_list_array, flatten_list_array
from daytally.operators.keyed import lookup_join

BANDS = 10
BAND_WIDTH = 4
MIN_PIVOT_PERCENT = 50
TILE_MEMBERS = 512
TILE_SHINGLES = 200_000
COLUMNS_PER_BATCH = 4_096
_BIN_STARTS = np.linspace(
    -(2.0**63), 2.0**63, BANDS * BAND_WIDTH, endpoint=False
).astype(np.int64)


class Tile(NamedTuple):
    """A block of family members, with their deltas as sparse rows of +1 (added), -1 (removed)."""

    ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    rows: np.ndarray
    shingles: np.ndarray
    signs: np.ndarray

    @classmethod
    def read(cls, members: pa.StructArray) -> "Tile":
        *scalar_columns, added, removed = members.flatten()
        shingles, offsets = flatten_list_array(pa.concat_arrays([added, removed]))
        list_indices = np.repeat(np.arange(2 * len(members)), np.diff(offsets))
        is_removed, rows = np.divmod(list_indices, len(members))
        return cls(
            *(column.to_numpy() for column in scalar_columns),
            rows,
            shingles,
            1 - 2 * is_removed,
        )

    def own_distances(
        self, pivot_added: np.ndarray, pivot_removed: np.ndarray
    ) -> np.ndarray:
        """Return each member's distance to another pivot, minus the distance between the pivots.

        The other pivot is this tile's pivot plus `pivot_added` minus `pivot_removed`.
        """
        pivot_signs = np.isin(self.shingles, pivot_added).astype(np.int64) - np.isin(
            self.shingles, pivot_removed
        )
        return np.bincount(self.rows, 1 - 2 * self.signs * pivot_signs, len(self.ids))

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.ids), len(columns)), np.float32)
        mask = np.isin(self.shingles, columns)
        indices = self.rows[mask], np.searchsorted(columns, self.shingles[mask])
        matrix[indices] = self.signs[mask]
        return matrix


def compute_minhash_bands(sets: pa.ListArray) -> pa.ListArray:
    """Compute banded one-permutation MinHash signatures for sorted, non-empty sets."""
    hashes, offsets = flatten_list_array(sets)
    hashes_by_set = np.split(hashes, offsets[1:-1])
    minima = np.array(
        [
            values.take(np.searchsorted(values, _BIN_STARTS), mode="wrap")
            for values in hashes_by_set
        ]
    )
    bands = combine_hashes(np.hsplit(minima ^ _BIN_STARTS, BAND_WIDTH))
    return to_list_array(bands.ravel(), np.arange(len(sets) + 1) * BANDS)


def assign_families(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's `family`, its delta from the pivot, and whether the two link (`near`).

    A set's pivot is the lower-id set it shares the most bands with, unless their similarity is
    below MIN_PIVOT_PERCENT.
    """
    bands = sets.select("set_id", explode("bands").alias("band"))
    band_pivots = bands.groupBy("band").agg(
        F.min("set_id").alias("pivot"), count("*").alias("sets")
    )
    candidate_pivots = (
        lookup_join(bands, band_pivots.filter(col("sets") > 1), ["band"], ["set_id"])
        .filter(col("pivot") < col("set_id"))
        .groupBy("set_id")
        .agg(mode("pivot", deterministic=True).alias("pivot"))
    )
    candidate_members = sets.drop("bands").join(
        stored(candidate_pivots, "pivots"), "set_id"
    )
    pivots = sets.select(col("set_id").alias("pivot"), col("hashes").alias("base"))
    delta = struct(
        array_except("hashes", "base").alias("added"),
        array_except("base", "hashes").alias("removed"),
    )
    with_pivots = lookup_join(candidate_members, pivots, ["pivot"], ["set_id"])
    overlap = col("size") - size("added")
    union_size = col("size") + size("removed")
    accepted_members = (
        with_costly_column(with_pivots, "difference", delta)
        .select("set_id", "size", "pivot", "difference.*")
        .filter(100 * overlap >= MIN_PIVOT_PERCENT * union_size)
        .drop("size")
    )
    return (
        sets.select("set_id", "size", "copies")
        .join(accepted_members, "set_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("added", "removed")})
        .withColumn("near", 100 * overlap >= percent * union_size)
        .withColumn("family", coalesce("pivot", "set_id"))
        .drop("pivot")
    )


def find_family_links(
    sets: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    percent: int,
    count_links: bool,
) -> DataFrame:
    """Find links within families and between `candidates`, without emitting one row per link.

    Returns spanning edges (`node`, `root`), each with a partial count of the node's `n_links`.
    Unless `count_links` is set, members already connected through their pivot are not compared.
    """
    layout = stored(_compute_tile_layout(members), "tile-layout")
    tiles = _tiles(members, layout)
    tile_pairs = _build_tile_pairs(sets, layout, candidates)
    if not count_links:
        tile_pairs = tile_pairs.filter(~col("both_near"))
    tile_pairs = stored(tile_pairs, "tile-pairs")
    for side, other_side in (("left", "right"), ("right", "left")):
        side_tiles = tiles.toDF(side, f"{side}_tile", f"{side}_members")
        tile_pairs = lookup_join(
            tile_pairs,
            side_tiles,
            [side, f"{side}_tile"],
            [other_side, f"{other_side}_tile"],
        )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _compute_tile_pair_links(pair, percent)
                for pair in batch.to_struct_array()
            ]
            yield pa.record_batch(list(np.hstack(edges)), ["node", "root", "n_links"])

    near_members = members.filter(col("near") & (col("family") != col("set_id")))
    tile_edges = tile_pairs.mapInArrow(
        compare_tiles, "node long, root long, n_links long"
    )
    return tile_edges.union(near_members.select("set_id", "family", lit(0)))


def compute_tile_overlaps(
    left: Tile, right: Tile, pivot_added: np.ndarray, pivot_removed: np.ndarray
) -> np.ndarray:
    """Compute the exact pairwise intersection sizes between the members of two tiles.

    The right pivot is the left pivot plus `pivot_added` minus `pivot_removed`.
    """
    distances = (
        len(pivot_added)
        + len(pivot_removed)
        + left.own_distances(pivot_added, pivot_removed)[:, None]
        + right.own_distances(pivot_removed, pivot_added)[None, :]
    ).astype(np.int64)
    common_shingles = np.intersect1d(left.shingles, right.shingles)
    for start in range(0, len(common_shingles), COLUMNS_PER_BATCH):
        columns = common_shingles[start : start + COLUMNS_PER_BATCH]
        distances -= 2 * (left.dense(columns) @ right.dense(columns).T).astype(np.int64)
    return (left.sizes[:, None] + right.sizes[None, :] - distances) // 2


def _compute_tile_layout(members: DataFrame) -> DataFrame:
    """Compute the tile count per family; its `near` members fill the first `near_tiles` tiles."""
    delta_size = size("added") + size("removed")
    tile_fraction = greatest(lit(1 / TILE_MEMBERS), delta_size / TILE_SHINGLES)
    near_tiles = ceil(F.sum(when(col("near"), tile_fraction).otherwise(0)))
    far_tiles = ceil(F.sum(when(~col("near"), tile_fraction).otherwise(0)))
    return members.groupBy("family").agg(
        near_tiles.alias("near_tiles"),
        (near_tiles + far_tiles).alias("tiles"),
        count("*").alias("members"),
    )


def _tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    id_hash = xxhash64("set_id")
    near_tiles = col("near_tiles")
    far_tile = near_tiles + pmod(id_hash, col("tiles") - near_tiles)
    tile = when(col("near"), pmod(id_hash, near_tiles)).otherwise(far_tile)
    member = struct("set_id", "size", "copies", "added", "removed")
    tiles = (
        lookup_join(members, layout, ["family"], ["set_id"])
        .groupBy("family", tile.alias("tile"))
        .agg(collect_list(member).alias("members"))
    )
    return stored(tiles, "tiles")


def _build_tile_pairs(
    sets: DataFrame, layout: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build the tile pairs to compare, each with the delta between its two pivots."""
    by_family = sets.withColumnRenamed("set_id", "family")
    pivots = layout.join(by_family, "family").select("family", "tiles", "hashes")
    cross_family_pairs = candidates
    for side, other_side in (("left", "right"), ("right", "left")):
        side_pivots = pivots.toDF(side, f"{side}_tiles", f"{side}_set")
        cross_family_pairs = lookup_join(
            cross_family_pairs, side_pivots, [side], [other_side]
        )
    cross_family_pairs = cross_family_pairs.select(
        "left",
        "right",
        "left_tiles",
        "right_tiles",
        lit(0).alias("near_tiles"),
        array_except("right_set", "left_set").alias("gained"),
        array_except("left_set", "right_set").alias("lost"),
    )
    same_family_pairs = layout.filter(col("members") > 1).select(
        "family", "family", "tiles", "tiles", "near_tiles", array(), array()
    )
    return (
        cross_family_pairs.union(same_family_pairs)
        .withColumn("left_tile", explode_range(col("left_tiles")))
        .withColumn("right_tile", explode_range(col("right_tiles")))
        .filter((col("left") != col("right")) | (col("left_tile") <= col("right_tile")))
        .withColumn("both_near", col("right_tile") < col("near_tiles"))
        .drop("left_tiles", "right_tiles", "near_tiles")
    )


def _compute_tile_pair_links(pair: pa.StructScalar, percent: int) -> np.ndarray:
    """Compute the `node`, `root` and `n_links` columns for one pair of tiles."""
    left = Tile.read(pair["left_members"].values)
    right = Tile.read(pair["right_members"].values)
    overlaps = compute_tile_overlaps(
        left, right, pair["gained"].values.to_numpy(), pair["lost"].values.to_numpy()
    )
    is_linked = 100 * overlaps >= percent * (
        left.sizes[:, None] + right.sizes[None, :] - overlaps
    )
    is_linked &= left.ids[:, None] != right.ids[None, :]

    rows, columns = np.nonzero(is_linked)
    nodes, roots = contract_to_stars(left.ids[rows], right.ids[columns])
    edges = [
        [nodes, roots, np.zeros_like(nodes)],
        [left.ids, left.ids, is_linked @ right.copies],
    ]
    if (pair["left"], pair["left_tile"]) != (pair["right"], pair["right_tile"]):
        edges.append([right.ids, right.ids, left.copies @ is_linked])
    edges = np.hstack(edges)
    return edges[:, (edges[0] != edges[1]) | (edges[2] > 0)]
