"""Load and build the layers as standard Spark catalog tables, readable by any client of that catalog."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import stamp
from smeltery.lake.catalog import quote_literal, quote_identifier
from smeltery.lake.warehouse import LAYERS
from smeltery.model import INGESTED_AT
from smeltery.operators.frames import get_max_value
from smeltery.plans.build import GOLD_TABLES, SILVER_TABLES
from smeltery.plans.load import (
    ALREADY_LOADED,
    LOADED,
    NO_NEW_DATA,
    LoadResult,
    bronze_name,
)
from smeltery.session import run_concurrently
from smeltery.sources.base import Source
from smeltery.sources.bronze import Bronze


@dataclass(frozen=True)
class CatalogLayers:
    """One schema per layer, named ``prefix`` + layer, in the catalog ``name``, with tables stored as ``format``.

    Data is written under ``location``, or the catalog's default location. Atomicity depends on the format:
    transactional formats overwrite and append atomically, while plain files can expose partial writes to readers.
    """

    spark: SparkSession
    name: str = "spark_catalog"
    format: str = "parquet"
    prefix: str = ""
    location: str | None = None

    def run(
        self, source: Source, run_timestamp: datetime, *, newest_versions: bool = False
    ) -> list[LoadResult]:
        """Load all source tables, then build silver and gold.

        With ``newest_versions``, only the latest version of each id is used.
        """
        results = self.load(source, run_timestamp)
        self.build(self.bronze().current() if newest_versions else self.bronze())
        return results

    def load(
        self,
        source: Source,
        run_timestamp: datetime,
        tables: Sequence[str] | None = None,
    ) -> list[LoadResult]:
        """Append the rows changed since each bronze table's last load, writing one partition per load."""
        self._create_schemas()
        return run_concurrently(
            self.spark,
            lambda table: self._load(source, table, run_timestamp),
            tables or source.tables(),
        )

    def build(self, bronze: Bronze) -> list[str]:
        """Overwrite the silver tables, rebuild the gold tables from them, and return the table names."""

        def build_silver_table(name: str) -> None:
            self._replace(name, SILVER_TABLES[name](bronze))

        def build_gold_table(name: str) -> None:
            self._replace(
                name, GOLD_TABLES[name].build(*map(self.read, GOLD_TABLES[name].inputs))
            )

        self._create_schemas()
        run_concurrently(self.spark, build_silver_table, SILVER_TABLES)
        run_concurrently(self.spark, build_gold_table, GOLD_TABLES)
        return [*SILVER_TABLES, *GOLD_TABLES]

    def bronze(self) -> Bronze:
        return Bronze.in_catalog(self.spark, self.sql_name("bronze"))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(name))

    def sql_name(self, name: str) -> str:
        """Return the quoted, fully qualified identifier for a layer or ``layer.table``."""
        return quote_identifier(self.name, *(self.prefix + name).split("."))

    def _create_schemas(self) -> None:
        for layer in LAYERS:
            location_clause = (
                f"LOCATION {quote_literal(f'{self.location}/{layer}')}"
                if self.location
                else ""
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.sql_name(layer)} {location_clause}"
            )

    def _load(self, source: Source, table: str, run_timestamp: datetime) -> LoadResult:
        bronze_table = bronze_name(table)

        def append_batch(df: DataFrame) -> None:
            timestamped_df = df.withColumn(INGESTED_AT, stamp(run_timestamp))
            timestamped_df.write.saveAsTable(
                self.sql_name(bronze_table),
                self.format,
                "append",
                partitionBy=INGESTED_AT,
            )

        table_exists = self.spark.catalog.tableExists(self.sql_name(bronze_table))
        watermark = (
            get_max_value(self.read(bronze_table), INGESTED_AT)
            if table_exists
            else None
        )
        if watermark is not None and watermark >= run_timestamp:
            return LoadResult(table, ALREADY_LOADED)
        batch_df = source.batch(table, changed_after=watermark)
        if batch_df is None:
            if not table_exists:
                append_batch(source.read(table).limit(0))
            return LoadResult(table, NO_NEW_DATA, watermark=watermark)
        append_batch(batch_df)
        appended_df = self.read(bronze_table).where(
            F.col(INGESTED_AT) == stamp(run_timestamp)
        )
        return LoadResult(table, LOADED, appended_df.count(), watermark)

    def _replace(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(self.sql_name(name), self.format, "overwrite")
