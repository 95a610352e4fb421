"""Tiled pairwise comparison within groups, so that no task holds a whole group or materializes all its pairs."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.corpus import stored
from smeltery.operators.skew import get_shuffle_partitions, skew_join


def compare_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    tile_rows: int,
    level: Column | None = None,
    reach: int = 0,
) -> DataFrame:
    """Apply ``compare`` to the tile pairs of each group. On the diagonal, it receives the same table twice.

    Rows need a ``node`` that is unique within their group. Each group is split into tiles of about ``tile_rows``
    rows, ordered by ``level``, which should be a low-cardinality integer. Two rows are compared exactly once if
    their levels differ by at most ``reach``. Tiles further apart than that are never paired.
    """
    # Hash the group columns into a single column for hot key detection.
    df = df.withColumns(
        {
            "level": F.lit(0) if level is None else level,
            "group_hash": F.xxhash64(*group_cols),
        }
    )
    group_cols = ["group_hash", *group_cols]
    level_window = Window.partitionBy(*group_cols).orderBy("level")

    def cumulative_count(level_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("count").over(
                level_window.rangeBetween(Window.unboundedPreceding, level_offset)
            )
        )

    level_counts_df = df.groupBy(*group_cols, "level").count()
    layout_df = level_counts_df.withColumns(
        {
            "rows_before": cumulative_count(-1),
            "first_partner": F.floor(cumulative_count(-reach - 1) / tile_rows),
            "last_partner": F.floor((cumulative_count(reach) - 1) / tile_rows),
        }
    )
    tiled_df = skew_join(df, stored(layout_df), [*group_cols, "level"]).select(
        *df.columns,
        F.floor(
            (F.col("rows_before") + F.pmod(F.xxhash64("node"), "count")) / tile_rows
        ).alias("tile"),
        F.explode(F.sequence("first_partner", "last_partner")).alias("partner"),
    )
    paired_df = tiled_df.withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )

    def compare_pair(pair: pa.Table) -> pa.Table:
        if pair["low"][0] == pair["high"][0]:
            return compare(pair, pair)
        in_low_tile = pc.equal(pair["tile"], pair["low"])
        return compare(pair.filter(in_low_tile), pair.filter(pc.invert(in_low_tile)))

    # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing by size.
    pair_key = [*group_cols, "low", "high"]
    repartitioned_df = paired_df.repartition(
        get_shuffle_partitions(df.sparkSession), *pair_key
    )
    return repartitioned_df.groupBy(*pair_key).applyInArrow(compare_pair, schema)


class UnionFind:
    """Union-find over the rows of two tiles, which reduces any number of edges to one per row."""

    def __init__(self, left: pa.Table, right: pa.Table):
        self.right_start = 0 if left is right else len(left)
        self.nodes = np.concatenate(
            [left["node"].to_numpy()[: self.right_start], right["node"].to_numpy()]
        )
        self._parents = np.arange(len(self.nodes))

    def link(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        left_roots = self._parents[left_indices]
        right_roots = self._parents[right_indices + self.right_start]
        while (is_disjoint := left_roots != right_roots).any():
            left_roots = left_roots[is_disjoint]
            right_roots = right_roots[is_disjoint]
            np.minimum.at(
                self._parents,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while (
                (grandparents := self._parents[self._parents]) != self._parents
            ).any():
                self._parents = grandparents
            left_roots = self._parents[left_roots]
            right_roots = self._parents[right_roots]

    def roots(self) -> np.ndarray:
        return self.nodes[self._parents]
