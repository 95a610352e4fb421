"""Ranks and running totals that avoid the single-task bottleneck of a global window or a hot key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.frames import create_status_df
from smeltery.operators.skew import find_hot_keys, null_safe_isin
from smeltery.session import materialize


def with_rank_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each ``key``.

    ``order_by`` must define a total order, and ``df`` should be materialized. Rows with hot keys are
    ranked globally, then each key's ranks are offset to start at 1.
    """
    window_rank = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("long")
    )
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.withColumn("rank", window_rank)
    globally_ranked = with_rank(
        df.where(null_safe_isin(key, hot_keys)), [key, *order_by]
    )
    min_ranks = globally_ranked.groupBy(F.col(key).alias("_hot_key")).agg(
        F.min("rank").alias("_first")
    )
    joined = globally_ranked.join(
        F.broadcast(min_ranks), F.col(key).eqNullSafe(F.col("_hot_key"))
    )
    hot_df = joined.select(
        *df.columns, (F.col("rank") - F.col("_first") + 1).alias("rank")
    )
    return (
        df.where(~null_safe_isin(key, hot_keys))
        .withColumn("rank", window_rank)
        .unionByName(hot_df)
    )


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global ``rank``. ``order_by`` must define a total order."""
    return with_running_total(df.withColumn("_one", F.lit(1)), order_by, "_one").select(
        *df.columns, "rank"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a 1-based ``rank``, plus the ``running_total`` and ``grand_total`` of the non-null ``value_col``.

    ``order_by`` must define a total order. Rows are range-partitioned on it, which also splits long
    runs of equal values. Each partition is ranked independently and offset by the preceding ones.
    Only one summary row per shuffle partition is collected and broadcast.
    """
    # Range boundaries are sampled, so materialize to keep them stable across both passes.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    summaries = partitioned.groupBy("_range").agg(
        F.count("*"), F.sum(value_col).alias("total")
    )
    total_type = summaries.schema["total"].dataType.simpleString()

    offsets, running_count, running_total = [], 0, 0
    for partition_id, count, total in sorted(summaries.collect()):
        offsets.append(
            {
                "_range": partition_id,
                "_rows_before": running_count,
                "_total_before": running_total,
            }
        )
        running_count = running_count + count
        running_total = running_total + total
    offsets_df = create_status_df(
        df.sparkSession,
        offsets,
        f"_range int, _rows_before bigint, _total_before {total_type}",
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets_df), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(window)).alias("rank"),
        (F.col("_total_before") + F.sum(value_col).over(window))
        .cast(total_type)
        .alias("running_total"),
        F.lit(running_total).cast(total_type).alias("grand_total"),
    )
