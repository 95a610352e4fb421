"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.model import BRONZE_SCHEMAS, LISTING_SCHEMA, SOURCE_SCHEMAS

EXPORT_COLUMNS = {
    **{f"src_{name}": ddl for name, ddl in SOURCE_SCHEMAS.items()},
    **{f"bronze_{name}": ddl for name, ddl in BRONZE_SCHEMAS.items()},
    "product_listings": LISTING_SCHEMA,
}

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Prevent AQE from coalescing small test data into a single partition.
FIXED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=number)


def create_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(EXPORT_COLUMNS[name], rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    rows_per_partition = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(rows_per_partition.values()) / rows_per_partition.total()


def files_under(location: str) -> set[Path]:
    return set(Path(location.removeprefix("file:")).rglob("*.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    context, tag = spark.sparkContext, uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context._jsc.sc().statusTracker().getJobIdsForTag(tag))


def _open_relation(query: str, data_dir: str):
    connection = duckdb.connect()
    for name in EXPORT_COLUMNS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection, connection.sql(query)


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    connection, relation = _open_relation(query, data_dir)
    with connection:
        return relation.fetchall()


def fetch_sql_pandas_df(query: str, data_dir: str) -> pd.DataFrame:
    connection, relation = _open_relation(query, data_dir)
    with connection:
        return pd.DataFrame(relation.fetchall(), columns=relation.columns, dtype=object)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected_pdf = fetch_sql_pandas_df(query, data_dir)
    assert df.columns == list(expected_pdf.columns)
    actual = collect_row_counts(df)
    expected = Counter(expected_pdf.itertuples(index=False, name=None))
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"
