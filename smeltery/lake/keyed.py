"""Tables range-partitioned by key, so that an update reads and rewrites only the affected ranges."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from smeltery.lake.releases import NO_LABEL, TableSnapshot
from smeltery.lake.warehouse import Warehouse
from smeltery.operators.frames import union_with_label
from smeltery.operators.lookup import anti_join
from smeltery.operators.skew import estimated_bytes
from smeltery.operators.versions import get_latest_versions

KEY_RANGE_COLUMN = "key_range"
RANGE_BYTES = 4 << 20
TARGET_RANGES = 4096
MIN_LONG = -(1 << 63)


class _RangeStats(NamedTuple):
    """The number of keys in a range, and the minimum and maximum positions of the non-null keys."""

    keys: int
    lowest: int
    highest: int


class KeyedTable:
    """The warehouse table ``name``, stored as one folder per range of ``key``, labelled with its lower bound.

    Range boundaries depend on data size, regardless of gaps between keys. A range is split when it exceeds
    twice the target size: ``RANGE_BYTES`` or the table size divided by ``TARGET_RANGES``, whichever is larger.
    Integer and date keys keep their order, which co-locates the recent keys that change most often.
    Other key types are range-partitioned by their hash.

    Changes apply to the ``pinned`` snapshot if one is given, otherwise to the current snapshot.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: str,
        pinned: TableSnapshot | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self.key = key
        self._pinned = pinned

    def state(self) -> TableSnapshot | None:
        return self._pinned or self.warehouse.table(self.name)

    def ranges_of(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows in the ranges that cover the keys in ``keys_df``."""
        affected_ranges, _ = self._touched(self.state(), keys_df)
        return self.warehouse.read(affected_ranges)

    def stage_whole(self, df: DataFrame) -> TableSnapshot:
        """Stage a full overwrite of the table with ``df``."""
        return self._with_large_ranges_split(
            self.warehouse.stage(self._pinned or self.name, df)
        )

    def stage_upsert(
        self, changes_df: DataFrame, order_by: Sequence[str]
    ) -> TableSnapshot:
        """Stage an upsert: insert new keys and update existing rows unless the change is older by ``order_by``."""
        if self.state() is None:
            return self.stage_whole(get_latest_versions(changes_df, self.key, order_by))

        def merge(existing_df: DataFrame) -> DataFrame:
            combined_df = union_with_label(
                "_is_change", {False: existing_df, True: changes_df}
            )
            return get_latest_versions(
                combined_df, self.key, [*order_by, "_is_change"]
            ).drop("_is_change")

        return self.stage_ranges(changes_df, merge)

    def stage_replacement(
        self, keys_df: DataFrame, new_df: DataFrame, growth: int = 0
    ) -> TableSnapshot:
        """Stage a delete of the rows matching ``keys_df`` and an insert of ``new_df``.

        Every key in ``new_df`` must be in ``keys_df``. See ``stage_ranges`` for ``growth``.
        """
        return self.stage_ranges(
            keys_df,
            lambda df: anti_join(df, keys_df, self.key).unionByName(new_df),
            growth,
        )

    def stage_ranges(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        growth: int = 0,
    ) -> TableSnapshot:
        """Stage a rewrite of the ranges that cover ``keys_df``, applying ``transform`` to their rows.

        ``growth`` estimates the number of bytes added. A range that its share of those bytes would make
        oversized is split in two during the write, which avoids a second read and write.
        """
        table = self._pinned or self.warehouse.require(self.name)
        affected_ranges, range_stats = self._touched(table, keys_df)
        lower_bounds = sorted(
            {*_starts(table), *self._middles_of_overfilled(table, range_stats, growth)}
        )
        staged = self._exchanged(
            table,
            affected_ranges,
            transform(self.warehouse.read(affected_ranges)),
            lower_bounds,
        )
        return self._with_large_ranges_split(staged)

    def _touched(
        self, table: TableSnapshot, keys_df: DataFrame
    ) -> tuple[TableSnapshot, dict[str, _RangeStats]]:
        """Return the ranges that cover ``keys_df`` and key statistics by label (empty for a single-range table)."""
        if len(lower_bounds := _starts(table)) == 1:
            return table, {}
        position = self._position(keys_df)
        min_position = F.coalesce(
            F.min(F.when(F.isnotnull(self.key), position)), F.lit(MIN_LONG)
        )
        stats_df = keys_df.groupBy(self._range_start(keys_df, lower_bounds)).agg(
            F.count("*"), min_position, F.max(position)
        )
        range_stats = {
            str(lower_bound): _RangeStats(*metrics)
            for lower_bound, *metrics in stats_df.collect()
        }
        return table.part({NO_LABEL, *range_stats}.__contains__), range_stats

    def _middles_of_overfilled(
        self, table: TableSnapshot, range_stats: Mapping[str, _RangeStats], growth: int
    ) -> list[int]:
        if not (growth and range_stats):
            return []
        bytes_per_key = growth / sum(stats.keys for stats in range_stats.values())
        projected_sizes = {
            range_stats[label]: self.warehouse.files.size(folder)
            + range_stats[label].keys * bytes_per_key
            for folder, label in table.folders.items()
            if label in range_stats
        }
        if max(projected_sizes.values(), default=0) <= 2 * RANGE_BYTES:
            return []
        target_size = self._target_bytes(table)
        return [
            (stats.lowest + stats.highest) // 2
            for stats, size in projected_sizes.items()
            if size > 2 * target_size
        ]

    def _target_bytes(self, table: TableSnapshot) -> int:
        return max(
            RANGE_BYTES, estimated_bytes(self.warehouse.read(table)) // TARGET_RANGES
        )

    def _exchanged(
        self,
        table: TableSnapshot,
        outdated: TableSnapshot,
        df: DataFrame,
        lower_bounds: list[int],
    ) -> TableSnapshot:
        retained = {
            folder: label
            for folder, label in table.folders.items()
            if folder not in outdated.folders
        }
        if len(lower_bounds) == 1:
            return self.warehouse.stage(
                table, df, keep=replace(table, folders=retained)
            )
        partitioned_df = df.withColumn(
            KEY_RANGE_COLUMN, self._range_start(df, lower_bounds)
        ).hint("rebalance", KEY_RANGE_COLUMN)
        return self.warehouse.stage(
            table,
            partitioned_df,
            keep=replace(table, folders=retained),
            label_column=KEY_RANGE_COLUMN,
        )

    def _with_large_ranges_split(self, staged: TableSnapshot) -> TableSnapshot:
        sizes = {
            folder: self.warehouse.files.size(folder)
            for folder in staged.added().folders
        }
        if max(sizes.values()) <= 2 * RANGE_BYTES:
            return staged
        target_size = self._target_bytes(staged)
        oversized = replace(
            staged,
            folders={
                folder: NO_LABEL
                for folder, size in sizes.items()
                if size > 2 * target_size
            },
        )
        if not oversized.folders:
            return staged
        df = self.warehouse.read(oversized)
        num_ranges = sum(map(sizes.get, oversized.folders)) // target_size
        fractions = F.lit(",".join(str(i / num_ranges) for i in range(1, num_ranges)))
        quantiles = F.percentile_approx(
            self._position(df),
            F.split(fractions, ",").cast("array<double>"),
            10 * num_ranges,
        )
        lower_bounds = sorted({*_starts(staged), *(df.agg(quantiles).first()[0] or ())})
        return replace(
            self._exchanged(staged, oversized, df, lower_bounds), base=staged.base
        )

    def _position(self, df: DataFrame) -> Column:
        key_type = df.schema[self.key].dataType
        key = F.col(self.key)
        if not isinstance(key_type, IntegralType):
            key = (
                F.unix_date(key) if isinstance(key_type, DateType) else F.xxhash64(key)
            )
        return F.coalesce(key.cast("long"), F.lit(MIN_LONG))

    def _range_start(self, df: DataFrame, lower_bounds: list[int]) -> Column:
        """Binary search ``lower_bounds`` for the largest bound at or below each row's key position."""
        bounds = F.split(F.lit(",".join(map(str, lower_bounds))), ",").cast(
            "array<long>"
        )
        position = self._position(df)

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step) <= position, index + step
            ).otherwise(index)

        steps = F.lit(
            [1 << power for power in reversed(range(len(lower_bounds).bit_length()))]
        )
        return F.get(bounds, F.aggregate(steps, F.lit(0), advance))


def upsert(
    warehouse: Warehouse,
    name: str,
    changes_df: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> None:
    """Idempotently merge changes into a table with one row per key, creating the table if needed."""
    warehouse.publish(
        KeyedTable(warehouse, name, key).stage_upsert(changes_df, order_by)
    )


def _starts(table: TableSnapshot) -> list[int]:
    return sorted(
        {
            MIN_LONG,
            *(int(label) for label in table.folders.values() if label != NO_LABEL),
        }
    )
