"""Read tables exported to a folder, each as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass
from datetime import datetime
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from smeltery.files import Files
from smeltery.model import LISTING_SCHEMA, SOURCE_SCHEMAS
from smeltery.sources.base import Source, filter_changed_rows

SUFFIX = ".parquet"
SOURCE_PREFIX = "src_"


def table_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}{SUFFIX}"


def read_source_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the database export of one of the shop's four tables."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
        table_path(folder, SOURCE_PREFIX + table)
    )


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manually maintained product listings."""
    return spark.read.schema(LISTING_SCHEMA).parquet(
        table_path(folder, "product_listings")
    )


@dataclass(frozen=True)
class FolderSource(Source):
    """A source backed by the Parquet files whose names start with ``prefix``.

    The table name is the file name without its prefix and suffix, and must match an ``include`` pattern.
    """

    spark: SparkSession
    folder: str
    prefix: str = SOURCE_PREFIX
    include: tuple[str, ...] = ("*",)

    def tables(self) -> list[str]:
        files = Files(self.spark).names(str(self.folder))
        export_files = [
            file
            for file in files
            if file.startswith(self.prefix) and file.endswith(SUFFIX)
        ]
        table_names = [
            file.removeprefix(self.prefix).removesuffix(SUFFIX) for file in export_files
        ]
        return [
            name
            for name in table_names
            if any(fnmatchcase(name, pattern) for pattern in self.include)
        ]

    def read(self, table: str, changed_after: datetime | None = None) -> DataFrame:
        df = self.spark.read.parquet(table_path(self.folder, self.prefix + table))
        return filter_changed_rows(df, table, changed_after)
