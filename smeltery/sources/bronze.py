"""Access to the shop's four bronze tables, the input to every build, check and report."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.times import stamp
from smeltery.lake.releases import TableSnapshot
from smeltery.lake.warehouse import Warehouse
from smeltery.model import BRONZE_SCHEMAS, INGESTED_AT, PRIMARY_KEYS, TABLES, ForeignKey
from smeltery.operators.frames import union_with_label
from smeltery.operators.skew import skew_join
from smeltery.operators.versions import get_latest_versions
from smeltery.sources.folder import table_path


class Bronze:
    """A lazy view of the bronze tables; ``read`` is called once per table, on first access.

    A view exposes either all stored rows or, if created by ``current``, one row per primary key. A
    deduplicated view keeps the raw one as ``stored``, which is cheaper for profiling and key lookups.
    ``states`` holds snapshots of the unfiltered warehouse tables, whose folders record the append history.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        current_of: Bronze | None = None,
        states: Mapping[str, TableSnapshot] | None = None,
    ):
        self.table = cache(read)
        self.is_current = current_of is not None
        self.stored = current_of or self
        self.states = states or {}

    @classmethod
    def of(cls, **tables: DataFrame) -> Bronze:
        return cls(tables.__getitem__)

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Bronze:
        """Create a view of the tables exported as ``bronze_<table>.parquet``."""
        return cls(
            lambda name: spark.read.schema(BRONZE_SCHEMAS[name]).parquet(
                _export_path(folder, name)
            )
        )

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> Bronze:
        """Create a view pinned to the current table snapshots; loads published later are not visible."""
        snapshots = warehouse.layer("bronze")
        return cls(
            lambda name: _conform_to_schema(
                _read_or_empty(warehouse, snapshots.get(name), name), name
            ),
            states=snapshots,
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, schema: str) -> Bronze:
        """Read externally loaded tables from ``schema`` (e.g. ``lake.bronze``), in any Spark catalog and format."""
        return cls(
            lambda name: _conform_to_schema(spark.table(f"{schema}.{name}"), name)
        )

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    def current(self) -> Bronze:
        """Return a view with each table deduplicated to the latest version per primary key."""
        if self.is_current:
            return self
        return Bronze(
            lambda name: get_latest_versions(self.table(name), PRIMARY_KEYS[name]),
            current_of=self,
        )

    def loaded_before(self, cutoff: datetime) -> Bronze:
        """Return a view of the stored rows ingested before ``cutoff``."""
        return Bronze(
            lambda name: self.stored.table(name).where(
                F.col(INGESTED_AT) < stamp(cutoff)
            )
        )

    def with_tables(self, **tables: DataFrame) -> Bronze:
        """Return a view with the given tables overridden."""
        snapshots = {
            name: snapshot
            for name, snapshot in self.states.items()
            if name not in tables
        }
        return Bronze(
            lambda name: tables[name] if name in tables else self.table(name),
            states=snapshots,
        )

    def after_folders(self, name: str, offset: int) -> DataFrame:
        """Read the rows appended to a table in ``states`` after its first ``offset`` folders."""
        snapshot = self.states[name]
        reader = self.table(name).sparkSession.read
        return _conform_to_schema(
            reader.schema(snapshot.schema).parquet(*list(snapshot.folders)[offset:]),
            name,
        )

    def per_table(self, func: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
        """Apply ``func(df, primary_key)`` to each table and union the results with a ``table_name`` column."""
        return union_with_label(
            "table_name",
            {name: func(self.table(name), key) for name, key in PRIMARY_KEYS.items()},
        )

    def ids(self, name: str) -> DataFrame:
        """Return a table's distinct primary keys, which is cheaper than finding their latest versions."""
        return self.stored.table(name).select(PRIMARY_KEYS[name]).distinct()

    def join(
        self,
        child_df: DataFrame,
        foreign_key: ForeignKey,
        parent_df: DataFrame,
        how: str = "inner",
    ) -> DataFrame:
        """Run a skew join on a foreign key, detecting hot keys from the stored child table."""
        return skew_join(
            child_df,
            parent_df,
            foreign_key.column,
            how,
            profile=self.stored.table(foreign_key.child),
        )

    def with_parent(self, child_df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
        """Keep the child rows whose foreign key exists in the parent table."""
        return self.join(
            child_df, foreign_key, self.ids(foreign_key.parent), "left_semi"
        )

    def flag_parent(
        self, child_df: DataFrame, foreign_key: ForeignKey
    ) -> tuple[DataFrame, Column]:
        """Return the flagged child rows and a predicate that is true for null or orphaned foreign keys."""
        flag = f"_in_{foreign_key.parent}"
        flagged_df = self.join(
            child_df,
            foreign_key,
            self.ids(foreign_key.parent).withColumn(flag, F.lit(True)),
            "left",
        )
        return flagged_df, F.col(flag).isNull()


def copy_to_scratch_warehouse(
    spark: SparkSession, folder: str, tables: Iterable[str] = TABLES
) -> Warehouse:
    """Create a scratch warehouse whose bronze layer is a writable copy of the tables exported to ``folder``."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(
        {
            f"bronze.{name}": (
                _export_path(folder, name),
                StructType.fromDDL(BRONZE_SCHEMAS[name]),
            )
            for name in tables
        }
    )
    return warehouse


def _export_path(folder: str, name: str) -> str:
    return table_path(folder, f"bronze_{name}")


def _read_or_empty(
    warehouse: Warehouse, snapshot: TableSnapshot | None, name: str
) -> DataFrame:
    """Read the snapshot or return an empty DataFrame; the loader only creates a table once its source has rows."""
    return (
        warehouse.read(snapshot)
        if snapshot
        else warehouse.spark.read.schema(BRONZE_SCHEMAS[name]).parquet()
    )


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the bronze schema, since a source may have extra columns or 32-bit ids."""
    schema = StructType.fromDDL(BRONZE_SCHEMAS[name])
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )
