"""Time-ordered window functions per key that avoid processing a hot key's history in a single task.

A hot key's rows are bucketed into blocks at timestamp quantiles. The window is evaluated within each
block, then combined with the contribution of the other blocks from a summary with one row per block.
"""

from collections.abc import Callable, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.times import epoch_seconds
from smeltery.model import INGESTED_AT
from smeltery.operators.skew import find_hot_keys, null_safe_isin, get_salt_bucket_count
from smeltery.operators.versions import get_latest_versions

MAX_BLOCKS = 4096

AggregateFn = Callable[[Column], Column]


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


class Timeline:
    """A skew-aware window partitioned by ``key`` and ordered by ``time_col``, then the tiebreakers ``ties``.

    ``profile`` is any cheap-to-compute DataFrame with the key and timestamp columns. It is only used to
    detect hot keys and choose block boundaries.
    """

    def __init__(
        self, profile: DataFrame, key: str, time_col: str, ties: Sequence[str] = ()
    ):
        self.key = key
        self.time = time_col
        self.ties = ties
        self.order = [time_col, *ties]
        self.hot = find_hot_keys(profile, key)
        self.cuts = self._quantiles(profile) if self.hot else []

    def one_per_moment(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key and timestamp, keeping the most recently ingested row."""
        df = df if self.hot else df.repartition(self.key)
        return get_latest_versions(df, [self.key, self.time], [INGESTED_AT])

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous non-null ``value`` within each key as ``output_col``."""
        last_in_block = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._accumulate(
            df, output_col, value, _last_non_null, last_in_block, F.coalesce, F.asc
        )

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next non-null ``value`` within each key as ``output_col``."""
        first_in_block = F.min_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._accumulate(
            df, output_col, value, _last_non_null, first_in_block, F.coalesce, F.desc
        )

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each key as ``output_col``."""

        def add_counts(block_count: Column, carried_count: Column) -> Column:
            return F.zeroifnull(block_count) + F.zeroifnull(carried_count)

        counted = self._accumulate(
            df, output_col, F.lit(1), F.sum, F.count("*"), add_counts, F.asc
        )
        return counted.withColumn(output_col, F.zeroifnull(output_col) + 1)

    def _quantiles(self, profile: DataFrame) -> list[float]:
        num_blocks = min(MAX_BLOCKS, get_salt_bucket_count(profile.sparkSession))
        hot_df = profile.where(null_safe_isin(self.key, self.hot))
        seconds_df = hot_df.select(
            epoch_seconds(self.time).cast("double").alias("seconds")
        )
        quantiles = seconds_df.fillna(0).approxQuantile(
            "seconds", [n / num_blocks for n in range(num_blocks)], 0.2 / num_blocks
        )
        return sorted(set(quantiles))

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        """Add ``_block``, which increases with the sort order for hot keys and is constant for all other keys."""
        is_hot = null_safe_isin(self.key, self.hot)
        splits = [-inf, *self.cuts, inf]
        seconds = F.coalesce(
            F.when(is_hot, epoch_seconds(self.time).cast("double")), F.lit(-inf)
        )
        bucketizer = Bucketizer(splits=splits, inputCol="_seconds", outputCol="_block")
        bucketed = bucketizer.transform(df.withColumn("_seconds", seconds))
        if self.ties:
            # A timestamp with many rows always falls on a quantile boundary, so split it into a block per tiebreaker.
            on_boundary = is_hot & F.col("_seconds").isin(splits)
            bucketed = bucketed.withColumn(
                "_block",
                F.struct(
                    "_block", ~on_boundary, F.when(on_boundary, F.struct(*self.order))
                ),
            )
        return bucketed.drop("_seconds")

    def _accumulate(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_fn: AggregateFn,
        block_summary: Column,
        combine_fn: Callable[[Column, Column], Column],
        sort_direction: Callable[[str], Column],
    ) -> DataFrame:
        """Add ``agg_fn(value)`` over each row's preceding rows within its key, ordered by ``sort_direction``."""

        def preceding_window(partition_by: list[str], order_by: list[str]):
            window = Window.partitionBy(partition_by).orderBy(
                *map(sort_direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        if not self.cuts:
            return df.withColumn(
                output_col, agg_fn(value).over(preceding_window([self.key], self.order))
            )

        block_keys = [self.key, "_block"]
        bucketed = self._in_blocks(df)
        summaries = (
            bucketed.where(null_safe_isin(self.key, self.hot))
            .groupBy(block_keys)
            .agg(block_summary.alias("_own"))
        )
        carryover_df = summaries.select(
            *block_keys,
            agg_fn(F.col("_own"))
            .over(preceding_window([self.key], ["_block"]))
            .alias("_carried")
        )
        within_block_df = bucketed.withColumn(
            output_col, agg_fn(value).over(preceding_window(block_keys, self.order))
        )
        joined = within_block_df.join(carryover_df, block_keys, "left")
        return joined.select(
            *df.columns,
            combine_fn(F.col(output_col), F.col("_carried")).alias(output_col)
        )
