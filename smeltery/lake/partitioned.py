"""Catalog tables partitioned by the month of a date column, for efficient date range queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import month_start


def _month_column_name(date_column: str) -> str:
    return f"{date_column}_month"


def create_monthly_table(table_name: str, df: DataFrame, date_column: str) -> None:
    """Write ``df`` partitioned by the month of ``date_column``, with a separate partition for null dates.

    Rebalancing produces a few evenly sized files per month and spreads skewed months across multiple tasks.
    """
    month_column = _month_column_name(date_column)
    partitioned_df = df.withColumn(month_column, month_start(date_column)).hint(
        "rebalance", month_column
    )
    partitioned_df.write.format("parquet").partitionBy(month_column).saveAsTable(
        table_name
    )


def read_date_range(
    spark: SparkSession, table_name: str, date_column: str, start: date, end: date
) -> DataFrame:
    """Read the rows from ``start`` to ``end`` inclusive, pruning partitions outside that range."""
    month_column = _month_column_name(date_column)
    in_range = F.col(month_column).between(start.replace(day=1), end) & F.col(
        date_column
    ).between(start, end)
    return spark.table(table_name).where(in_range).drop(month_column)
