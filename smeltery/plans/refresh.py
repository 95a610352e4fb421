"""Incremental refresh of a gold table from unprocessed bronze loads."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.files import Files
from smeltery.functions.times import stamp, format_timestamp
from smeltery.lake.releases import TableSnapshot
from smeltery.lake.warehouse import Warehouse
from smeltery.model import INGESTED_AT
from smeltery.plans.marts import Mart, stage_build, stage_update
from smeltery.session import run_concurrently, freeing_materialized
from smeltery.sources.bronze import Bronze

BUILT = "built"
REFRESHED = "refreshed"
UP_TO_DATE = "up_to_date"


@dataclass(frozen=True)
class RefreshProgress:
    """The result of comparing bronze tables with a ledger's checkpoints.

    ``continues`` is false if there is no ledger, or if previously processed rows were removed or replaced.
    ``now`` is a snapshot of the tables at comparison time, unaffected by later loads. ``arrived`` holds the
    new rows of each table that has any. ``notes`` holds the checkpoints that mark those rows as processed,
    and must be published with the updated ledger.
    """

    continues: bool
    now: Bronze
    arrived: Mapping[str, DataFrame]
    notes: Mapping[str, str]


class TableCheckpoint(NamedTuple):
    """The processed state of one table: last load timestamp, sum of row hashes, and folder or file digests."""

    last_load: str = ""
    checksum: int | None = None
    folders: int = 0
    folder_digest: str = ""
    file_digest: str = ""


def refresh_mart(warehouse: Warehouse, mart: Mart, bronze: Bronze) -> str:
    """Refresh ``mart.table`` from ``bronze`` and return the status. Nothing is written if it is already up to date."""
    snapshots = warehouse.tables()
    progress = get_refresh_progress(
        snapshots.get(mart.ledger), bronze, [mart.facts, *mart.lookups]
    )
    if progress.continues and not progress.arrived:
        return UP_TO_DATE
    with freeing_materialized(warehouse.spark):
        if progress.continues:
            new_facts = progress.arrived.get(
                mart.facts, bronze.table(mart.facts).limit(0)
            )
            staged = stage_update(
                warehouse, mart, snapshots, new_facts, progress.now, progress.arrived
            )
        else:
            staged = stage_build(warehouse, mart, progress.now)
    warehouse.publish(*staged, notes=progress.notes)
    return REFRESHED if progress.continues else BUILT


def get_refresh_progress(
    ledger: TableSnapshot | None, bronze: Bronze, tables: Sequence[str]
) -> RefreshProgress:
    """Compare ``tables`` with the checkpoints stored in the ledger's notes.

    If a warehouse table still has its checkpointed folders, only newer folders are read. Plain Parquet files
    are skipped if their names, sizes and modification times are unchanged. Any other table is fully scanned,
    and a checksum distinguishes a compaction from a load that was rolled back or replaced.
    """
    previous_notes = ledger.notes if ledger else {}
    pinned_tables = {}
    new_rows_by_table = {}
    notes = {}

    def check_table(name: str) -> bool:
        previous = TableCheckpoint(
            *json.loads(previous_notes.get(f"seen.{name}", "[]"))
        )
        folders = list(bronze.states[name].folders) if name in bronze.states else []
        file_digest = "" if folders else _compute_file_digest(bronze.table(name))
        if file_digest and file_digest == previous.file_digest:
            notes[f"seen.{name}"] = json.dumps(previous)
            pinned_tables[name] = bronze.table(name).where(
                _is_ingested_as_of(previous.last_load)
            )
            return True
        if (
            folders
            and previous.folders
            and _compute_digest(folders[: previous.folders]) == previous.folder_digest
        ):
            if len(folders) == previous.folders:
                notes[f"seen.{name}"] = json.dumps(previous)
                return True
            df = bronze.after_folders(name, previous.folders)
            is_processed = F.lit(False)
            base_checksum = previous.checksum
        else:
            df = bronze.table(name)
            is_processed = _is_ingested_as_of(previous.last_load)
            base_checksum = 0

        agg_exprs = (
            F.count_if(~is_processed),
            F.max(INGESTED_AT),
            _checksum(df, is_processed),
            _checksum(df, ~is_processed),
        )
        new_row_count, max_ingested_at, processed_checksum, new_checksum = df.agg(
            *agg_exprs
        ).first()
        last_load = max(
            format_timestamp(max_ingested_at) if max_ingested_at else "",
            previous.last_load if base_checksum else "",
        )
        updated = TableCheckpoint(
            last_load,
            base_checksum + int(processed_checksum) + int(new_checksum),
            len(folders),
            _compute_digest(folders),
            file_digest,
        )
        notes[f"seen.{name}"] = json.dumps(updated)
        if not folders:
            # Unlike a warehouse snapshot, an external catalog's table may grow while it is being read.
            df = pinned_tables[name] = df.where(_is_ingested_as_of(last_load))
        if new_row_count:
            new_rows_by_table[name] = df.where(~is_processed)
        return base_checksum + int(processed_checksum) == previous.checksum

    incremental_flags = run_concurrently(
        bronze.table(tables[0]).sparkSession, check_table, tables
    )
    return RefreshProgress(
        all(incremental_flags),
        bronze.with_tables(**pinned_tables),
        new_rows_by_table,
        notes,
    )


def _checksum(df: DataFrame, condition: Column) -> Column:
    """Sum the hashes of rows matching ``condition``. Null flags are hashed too, because xxhash64 ignores nulls."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28,0)")
    return F.zeroifnull(F.sum(F.when(condition, row_hash)))


def _compute_digest(entries: Sequence[str]) -> str:
    return sha256("\n".join(entries).encode()).hexdigest()


def _compute_file_digest(df: DataFrame) -> str:
    """Return a digest of the files backing ``df``, or an empty string if they alone don't determine its rows."""
    if not _is_plain_parquet(df):
        return ""
    files = Files(df.sparkSession)
    paths = sorted(map(unquote, df.inputFiles()))
    folders = sorted({path.rpartition("/")[0] for path in paths})
    entries = [entry for folder in folders for entry in files.listing(f"{folder}/")]
    return _compute_digest([df.schema.json(), *paths, *entries])


def _is_plain_parquet(df: DataFrame) -> bool:
    """Return whether ``df`` reads Parquet files directly, with no filter, catalog or table format in between."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString() == "parquet"
        and plan.relation().location().getClass().getSimpleName() == "InMemoryFileIndex"
    )


def _is_ingested_as_of(last_load: str) -> Column:
    return (
        F.col(INGESTED_AT) <= stamp(datetime.fromisoformat(last_load))
        if last_load
        else F.lit(False)
    )
