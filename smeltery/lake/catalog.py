"""Manage the Spark catalog schemas and tables that expose the warehouse to SQL users and BI tools."""

import os
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.operators.frames import create_status_df, union_all

INVENTORY_SCHEMA = "catalog_name string, schema_name string, table_name string, column_names string, row_count bigint"
# Table property that identifies tables created by ``register_external_table`` and stores their schema checksum.
SCHEMA_CHECKSUM_PROPERTY = "smeltery.columns"


def quote_identifier(*parts: str) -> str:
    """Build a qualified SQL identifier, quoting and escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema at ``location`` if it does not already exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} LOCATION {quote_literal(location)}"
    )


def declare_table(
    spark: SparkSession, table_name: str, schema_ddl: str, location: str | None = None
) -> None:
    """Create a table from DDL column definitions at ``location``, or under its schema's directory by default."""
    location_clause = f"LOCATION {quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {location_clause}"
    )


def create_table_as(table_name: str, df: DataFrame) -> None:
    """Create a table from ``df``, failing without side effects if it already exists."""
    df.write.format("parquet").mode("errorifexists").saveAsTable(table_name)


def insert_rows(table_name: str, df: DataFrame) -> None:
    """Append to an existing table, matching columns by name and casting values to the declared types.

    Casting a timezone-naive timestamp to a date preserves its calendar day.
    """
    df.select(*df.sparkSession.table(table_name).columns).write.insertInto(table_name)


def register_external_table(
    spark: SparkSession, table_name: str, schema: StructType, folders: Sequence[str]
) -> None:
    """Create or update an external table over ``folders``. The update is atomic if the schema is unchanged."""
    location = quote_literal(_build_glob_pattern(folders))
    checksum = str(zlib.crc32(schema.simpleString().encode()))
    _suppress_glob_warnings(spark)
    existing_checksum = get_schema_checksum(spark, table_name)
    if existing_checksum == checksum:
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
        return
    if existing_checksum:
        # Dropping an external table removes its catalog entry but keeps the data files.
        spark.sql(f"DROP TABLE {table_name}")
    properties_clause = f"TBLPROPERTIES ('{SCHEMA_CHECKSUM_PROPERTY}' = '{checksum}')"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet LOCATION {location} {properties_clause}"
    )


def get_schema_checksum(spark: SparkSession, table_name: str) -> str | None:
    """Return the checksum stored by ``register_external_table``, or None if the table does not exist.

    Raises ``ValueError`` for a table or view that the warehouse did not register.
    """
    if not spark.catalog.tableExists(table_name):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())
    if SCHEMA_CHECKSUM_PROPERTY not in properties:
        raise ValueError(
            f"{table_name} is taken by a table or view that the warehouse doesn't own"
        )
    return properties[SCHEMA_CHECKSUM_PROPERTY]


def _suppress_glob_warnings(spark: SparkSession) -> None:
    """Suppress the stack trace that Spark logs when it checks a glob location for streaming metadata."""
    configurator = getattr(
        spark._jvm, "org.apache.logging.log4j.core.config.Configurator"
    )
    configurator.setLevel(
        "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink", "ERROR"
    )


def _build_glob_pattern(folders: Sequence[str]) -> str:
    """Build a single glob pattern that matches exactly ``folders``."""
    parent = os.path.commonprefix(folders).rpartition("/")[0] + "/"
    return (
        parent + "{" + ",".join(folder.removeprefix(parent) for folder in folders) + "}"
    )


def run_sql(
    spark: SparkSession, statement: str, default_schema: str | None = None
) -> DataFrame:
    """Run a SQL statement, resolving unqualified names in ``default_schema`` for this statement only."""
    if default_schema is None:
        return spark.sql(statement)
    previous_schema = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(default_schema)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_schema)


def list_catalogs(spark: SparkSession) -> list[str]:
    return [row.catalog for row in spark.sql("SHOW CATALOGS").collect()]


def list_schemas(spark: SparkSession, catalog: str, pattern: str = "*") -> list[str]:
    schemas_df = spark.sql(
        f"SHOW SCHEMAS IN {quote_identifier(catalog)} LIKE {quote_literal(pattern)}"
    )
    return [row.namespace for row in schemas_df.collect()]


def list_tables(spark: SparkSession, catalog: str, schema: str) -> list[str]:
    tables_df = spark.sql(f"SHOW TABLES IN {quote_identifier(catalog, schema)}")
    return [row.tableName for row in tables_df.collect() if not row.isTemporary]


def build_table_inventory(spark: SparkSession, schema_pattern: str = "*") -> DataFrame:
    """List the tables in matching schemas across all catalogs, with their columns and row counts."""
    inventory_dfs = [create_status_df(spark, [], INVENTORY_SCHEMA)]
    for catalog in list_catalogs(spark):
        for schema in list_schemas(spark, catalog, schema_pattern):
            for table in list_tables(spark, catalog, schema):
                table_df = spark.table(quote_identifier(catalog, schema, table))
                metadata_columns = map(
                    F.lit, (catalog, schema, table, ",".join(table_df.columns))
                )
                inventory_dfs.append(
                    table_df.select(*metadata_columns, F.count("*")).toDF(
                        *inventory_dfs[0].columns
                    )
                )
    return union_all(inventory_dfs)
