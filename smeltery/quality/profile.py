"""Profiling of newly loaded tables using fixed-size sketches, without shuffling the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.sketches import distinct_sketch
from smeltery.model import FOREIGN_KEYS
from smeltery.operators.frames import union_with_label
from smeltery.quality.constraints import aggregate_per_column
from smeltery.sources.bronze import Bronze


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count for each column."""

    def build_metrics(column: Column) -> list[Column]:
        # Hash first so the sketch supports every data type and counts empty strings, which it would otherwise skip.
        sketch = distinct_sketch(F.when(column.isNotNull(), F.xxhash64(column)))
        return [
            F.count(column).alias("value_count"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        ]

    return aggregate_per_column(df, df.columns, build_metrics)


def find_skewed_join_keys(bronze: Bronze) -> DataFrame:
    """Run ``find_heavy_hitters`` on each foreign key."""
    heavy_hitters = {
        fk.name: find_heavy_hitters(bronze.table(fk.child), fk.column)
        for fk in FOREIGN_KEYS
    }
    return union_with_label("foreign_key", heavy_hitters)


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Return the values found in at least ``min_share`` of the rows with a non-null ``key``. These cause join skew.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives.
    A second scan counts each candidate and puts all other values in a single group.
    """
    keys_df = df.select(F.col(key).alias("key_value")).dropna()
    candidates = keys_df.freqItems(["key_value"], min_share / 2).first()[0]
    counts = keys_df.groupBy(
        F.when(F.col("key_value").isin(candidates), F.col("key_value")).alias(
            "key_value"
        )
    ).agg(F.count("*").alias("approx_rows"))
    summary = counts.agg(
        F.collect_list(F.struct("*")).alias("counts"),
        F.sum("approx_rows").alias("total_rows"),
    )
    counts_with_total = summary.select(F.inline("counts"), "total_rows")
    return counts_with_total.where(
        F.col("key_value").isNotNull()
        & (F.col("approx_rows") / F.col("total_rows") >= min_share)
    )
