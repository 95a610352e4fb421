"""A transaction log that tracks the Parquet folders belonging to each table.

Spark cannot atomically overwrite a Parquet table or update multiple tables. Instead, jobs write new
folders and then commit a release: a small numbered manifest that lists the folders of every table.
Orphan files from an interrupted job are not part of any release and are never read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructType

from smeltery.files import Files

NO_LABEL = ""


class PublishConflict(RuntimeError):
    """Raised when a concurrent writer has modified a table since this writer read it."""


@dataclass(frozen=True)
class TableSnapshot:
    """A snapshot of the table ``layer.name``.

    ``folders`` maps each folder to a label, such as its load timestamp, that jobs use to retain or drop it.
    ``notes`` stores progress metadata for the jobs that write the table. ``base`` is the snapshot that
    a staged table was derived from, and the only one that it may replace.
    """

    name: str
    schema: StructType
    folders: Mapping[str, str]
    notes: Mapping[str, str] = field(default_factory=dict)
    base: TableSnapshot | None = field(default=None, compare=False, repr=False)

    def part(self, predicate: Callable[[str], bool]) -> TableSnapshot:
        """Return a snapshot with only the folders whose label satisfies ``predicate``."""
        return replace(
            self,
            folders={
                folder: label
                for folder, label in self.folders.items()
                if predicate(label)
            },
        )

    def with_notes(self, notes: Mapping[str, str]) -> TableSnapshot:
        return replace(self, notes={**self.notes, **notes})

    def added(self) -> TableSnapshot:
        """Return a snapshot with only the folders added since ``base``."""
        base_folders = self.base.folders if self.base else {}
        return replace(
            self,
            folders={
                folder: label
                for folder, label in self.folders.items()
                if folder not in base_folders
            },
        )


class ReleaseLog:
    """The release history of one branch, with versions numbered from 1."""

    def __init__(self, files: Files, folder: str, single_writer: bool = False):
        self._files = files
        self._folder = folder
        self._contested = not single_writer
        self._seen = 0

    def latest(self) -> int:
        """Return the latest version, or 0 if there is none. Exponential search avoids a large directory listing."""
        version, step = self._seen, 1
        while step:
            if self._files.exists(self._location(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen = version
        return version

    def recent(self, count: int) -> range:
        """Return the versions of the last ``count`` releases."""
        latest_version = self.latest()
        return range(max(1, latest_version - count + 1), latest_version + 1)

    def tables(self, version: int) -> dict[str, TableSnapshot]:
        manifest = (
            json.loads(self._files.read_text(self._location(version)))
            if version
            else {}
        )
        return {
            name: TableSnapshot(
                name,
                StructType.fromJson(entry["schema"]),
                entry["folders"],
                entry["notes"],
            )
            for name, entry in manifest.items()
        }

    def changed_in(self, version: int) -> list[str]:
        """Return the names of the tables changed in the given release."""
        previous_tables = self.tables(version - 1)
        return sorted(
            name
            for name, table in self.tables(version).items()
            if table != previous_tables.get(name)
        )

    def add(self, staged_tables: list[TableSnapshot]) -> None:
        """Commit the staged tables atomically, preserving concurrent changes to other tables."""
        while True:
            version = self.latest()
            tables = self.tables(version)
            for table in staged_tables:
                if tables.get(table.name) not in (table.base, table):
                    raise PublishConflict(f"{table.name} was changed by another writer")
                tables[table.name] = table
            manifest = {
                name: {
                    "schema": table.schema.jsonValue(),
                    "folders": table.folders,
                    "notes": table.notes,
                }
                for name, table in tables.items()
            }
            location = self._location(version + 1)
            try:
                return self._files.create_text(
                    location, json.dumps(manifest), contested=self._contested
                )
            except FileExistsError:
                continue

    def _location(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
