"""A warehouse of bronze, silver and gold Parquet tables, updated by staging and then publishing snapshots."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import replace
from threading import Lock
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.files import Files
from smeltery.lake import catalog
from smeltery.lake.releases import NO_LABEL, ReleaseLog, TableSnapshot
from smeltery.session import new_scratch_path

LAYERS = ("bronze", "silver", "gold")
# Tables named ``state.*`` hold internal job state and are not registered in the catalog.
STATE_LAYER = "state"
MAIN_BRANCH = "main"


class Warehouse:
    """One branch of the tables stored under ``root``, addressed as ``layer.table``.

    Each layer is a catalog schema named ``prefix`` + layer, stored in ``root/layer`` unless
    ``locations`` overrides it. Data files are immutable and never deleted, so a DataFrame always
    reflects the snapshot it was read from. The tables are read-only from SQL. On storage that cannot
    isolate concurrent publishers, set ``single_writer`` to declare that there is only one.

    ``create``, ``replace`` and ``append`` update one table. To update several atomically, or to validate
    a table first, call ``stage`` or ``stage_append`` for each and ``publish`` the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        prefix: str = "",
        locations: Mapping[str, str] | None = None,
        branch: str = MAIN_BRANCH,
        single_writer: bool = False,
    ):
        if not re.fullmatch(r"\w+", prefix + branch, re.ASCII) or not branch:
            raise ValueError(
                "a prefix or branch name holds only letters, digits and underscores"
            )
        self.spark = spark
        self.prefix = prefix
        self.branch = branch
        self.single_writer = single_writer
        self.files = Files(spark)
        self.root = self.files.qualified(root)
        self.locations = {
            layer: f"{self.root}/{layer}" for layer in (*LAYERS, STATE_LAYER)
        }
        self.locations.update(
            {
                layer: self.files.qualified(path)
                for layer, path in (locations or {}).items()
            }
        )
        self.releases = ReleaseLog(
            self.files, f"{self.root}/_releases/{branch}", single_writer
        )
        self._publishing = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with unique schema names in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark), prefix=f"run_{uuid4().hex[:12]}_")

    @property
    def settings(self) -> dict:
        """The constructor arguments needed to reopen this warehouse."""
        return {
            name: getattr(self, name)
            for name in ("root", "prefix", "locations", "branch", "single_writer")
        }

    def on_branch(self, branch: str) -> Warehouse:
        """Return a new instance for ``branch`` on the same storage."""
        return Warehouse(self.spark, **self.settings | {"branch": branch})

    def branches(self) -> list[str]:
        return self.files.subfolders(f"{self.root}/_releases")

    # Reading

    def tables(self, release: int | None = None) -> dict[str, TableSnapshot]:
        """Return table snapshots by name as of ``release``, which defaults to the latest."""
        latest = self.releases.latest()
        if release is not None and not 1 <= release <= latest:
            raise LookupError(f"there is no release {release} on branch {self.branch}")
        return self.releases.tables(release or latest)

    def layer(self, layer: str) -> dict[str, TableSnapshot]:
        """Return a layer's current snapshots, keyed by unqualified table name."""
        prefix = f"{layer}."
        return {
            name.removeprefix(prefix): table
            for name, table in self.tables().items()
            if name.startswith(prefix)
        }

    def table(self, name: str) -> TableSnapshot | None:
        return self.tables().get(name)

    def require(self, name: str, release: int | None = None) -> TableSnapshot:
        table = self.tables(release).get(name)
        if table is None:
            raise LookupError(
                f"there is no table {name} on branch {self.branch} of {self.root}"
            )
        return table

    def read(self, table: str | TableSnapshot) -> DataFrame:
        """Read a table's current snapshot by name, or any given snapshot, including a staged or historical one."""
        snapshot = self.require(table) if isinstance(table, str) else table
        return self.spark.read.schema(snapshot.schema).parquet(*snapshot.folders)

    # Writing

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Create a table and return the stored data. Fails without changes if the table already exists."""
        if self.table(name):
            raise FileExistsError(f"table {name} exists already")
        staged = replace(self.stage(name, df), base=None)
        self.publish(staged)
        return self.read(staged)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return the stored data."""
        staged = self.stage(name, df)
        self.publish(staged)
        return self.read(staged)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. New columns extend the schema without rewriting existing data."""
        self.publish(self.stage_append(name, df))

    def stage(
        self,
        table: str | TableSnapshot,
        df: DataFrame,
        *,
        keep: TableSnapshot | None = None,
        label: str = NO_LABEL,
        label_column: str | None = None,
    ) -> TableSnapshot:
        """Write ``df`` to a new folder and return the table's next snapshot, which is not visible until published.

        The snapshot holds the new rows plus ``keep``, the part of the existing table to retain. The new
        folder is tagged with ``label``; with ``label_column``, the data is partitioned by that column and
        each partition is labelled with its value instead. Pass the snapshot that ``df`` was derived from
        as ``table``, so that publishing detects concurrent modifications.
        """
        name, base = (
            (table, self.table(table))
            if isinstance(table, str)
            else (table.name, table)
        )
        schema = (df.drop(label_column) if label_column else df).schema.toNullable()
        if keep and keep.folders:
            schema = _merge_schemas(name, keep.schema, schema)

        folder = f"{self.locations[_parse_layer(name)]}/{name.partition('.')[2]}/v{uuid4().hex[:12]}"
        df.write.parquet(folder, partitionBy=label_column)
        partitions = self.files.names(folder) if label_column else []
        new_folders = {
            f"{folder}/{part}": part.partition("=")[2] for part in partitions
        } or {folder: label}
        if keep:
            return TableSnapshot(
                name, schema, {**keep.folders, **new_folders}, keep.notes, base
            )
        return TableSnapshot(name, schema, new_folders, base=base)

    def stage_append(
        self, table: str | TableSnapshot, df: DataFrame, label: str = NO_LABEL
    ) -> TableSnapshot:
        """Stage an append: like ``stage``, but retaining all existing rows."""
        existing = self.table(table) if isinstance(table, str) else table
        # Pin the base snapshot so that publishing detects a table created concurrently by another writer.
        return replace(
            self.stage(existing or table, df, keep=existing, label=label), base=existing
        )

    def publish(
        self, *staged: TableSnapshot, notes: Mapping[str, str] | None = None
    ) -> None:
        """Atomically publish the staged snapshots, adding ``notes`` to each."""
        with self._publishing:
            self._refuse_taken_names(staged)
            self.releases.add([table.with_notes(notes or {}) for table in staged])
            self._register(staged)

    def adopt(self, tables: Mapping[str, tuple[str, StructType]]) -> None:
        """Create tables from existing Parquet data, given as ``{name: (location, schema)}``.

        Data on the layer's file system is referenced in place. Because data files are immutable, this
        gives a writable zero-copy clone. Data on other file systems is copied.
        """
        staged = []
        for name, (location, schema) in tables.items():
            table = TableSnapshot(
                name, schema.toNullable(), {self.files.qualified(location): NO_LABEL}
            )
            filesystems = {
                urlsplit(path)[:2]
                for path in (*table.folders, self.locations[_parse_layer(name)])
            }
            staged.append(
                table
                if len(filesystems) == 1
                else replace(self.stage(name, self.read(table)), base=None)
            )
        self.publish(*staged)

    def restore(self, release: int) -> list[str]:
        """Roll back the tables in ``release`` to that release and return the names of those that changed."""
        current = self.tables()
        changed = {
            name: table
            for name, table in self.tables(release).items()
            if table != current[name]
        }
        self.publish(
            *(replace(table, base=current[name]) for name, table in changed.items())
        )
        return sorted(changed)

    # Catalog

    def schema_name(self, layer: str) -> str:
        return self.prefix + (
            layer if self.branch == MAIN_BRANCH else f"{self.branch}_{layer}"
        )

    def sql_name(self, name: str) -> str:
        """Return the quoted, schema-qualified SQL identifier for ``layer.table``."""
        layer, table = name.split(".", 1)
        return catalog.quote_identifier(self.schema_name(layer), table)

    def create_schemas(self, *layers: str) -> None:
        """Create the catalog schemas for ``layers``.

        Each has a location separate from the published tables, because dropping a schema deletes everything in it.
        """
        for layer in layers:
            catalog.create_schema(
                self.spark,
                self.schema_name(layer),
                f"{self.locations[layer]}/sql-{self.branch}",
            )

    def attach(self) -> None:
        """Register the current tables in this session's catalog."""
        self._register(self.tables().values())

    def _refuse_taken_names(self, staged: Iterable[TableSnapshot]) -> None:
        for table in staged:
            if table.base is None and _parse_layer(table.name) in LAYERS:
                catalog.get_schema_checksum(self.spark, self.sql_name(table.name))

    def _register(self, tables: Iterable[TableSnapshot]) -> None:
        catalog_tables = [
            table for table in tables if _parse_layer(table.name) in LAYERS
        ]
        self.create_schemas(*{_parse_layer(table.name) for table in catalog_tables})
        for table in catalog_tables:
            # Spark rejects writes to multi-path tables, so an extra empty folder makes each table read-only.
            read_only_marker = f"{self.locations[_parse_layer(table.name)]}/read-only"
            self.files.make_folder(read_only_marker)
            catalog.register_external_table(
                self.spark,
                self.sql_name(table.name),
                table.schema,
                [*table.folders, read_only_marker],
            )


def _parse_layer(name: str) -> str:
    layer, _, table = name.partition(".")
    if layer not in (*LAYERS, STATE_LAYER) or not re.fullmatch(r"[a-z0-9_]+", table):
        raise LookupError(
            f"{name} is not a layer, a dot, and a name of small letters, digits and underscores"
        )
    return layer


def _merge_schemas(name: str, existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Names are matched case-insensitively, as in Spark."""
    types = {column.name.lower(): column.dataType for column in existing}
    for column in incoming:
        if types.get(column.name.lower(), column.dataType) != column.dataType:
            raise TypeError(
                f"column {column.name} of {name} cannot change to {column.dataType.simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name.lower() not in types),
        ]
    )
