"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    label_col: str, dfs_by_label: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames, adding each one's label as the leading column ``label_col``."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def get_max_value(df: DataFrame, column: str):
    """Return the maximum of a column, or None if it has no non-null values."""
    return df.agg(F.max(column)).first()[0]


def limit_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of a Parquet table.

    A plain limit would open every file; this opens few more than needed.
    """
    files, num_files = df.inputFiles(), 1
    while num_files < len(files):
        limited_df = (
            df.sparkSession.read.schema(df.schema)
            .parquet(*map(unquote, files[:num_files]))
            .limit(num_rows)
        )
        if limited_df.count() == num_rows:
            return limited_df
        num_files *= 8
    return df.limit(num_rows)


def create_status_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a job's status records. Using Arrow makes it a local relation of known size."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
