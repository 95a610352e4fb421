"""Bronze ingestion: append each source table's changed rows, with the run timestamp as their ingestion time."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.functions.times import stamp, format_timestamp
from smeltery.lake.releases import NO_LABEL, TableSnapshot
from smeltery.lake.warehouse import Warehouse
from smeltery.model import CREATED_AT, INGESTED_AT, UPDATED_AT
from smeltery.operators.frames import get_max_value, union_all
from smeltery.session import run_concurrently, materialize
from smeltery.sources.base import Source, none_if_empty

log = logging.getLogger(__name__)

LOADED = "loaded"
NO_NEW_DATA = "no_new_data"
ALREADY_LOADED = "already_loaded"
FAILED = "failed"

# Unbounded lookback: every source row is compared with the bronze table.
FULL_LOOKBACK = timedelta.max


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    status: str
    rows_appended: int = 0
    watermark: datetime | None = None
    error: str | None = None


@dataclass(frozen=True)
class Backlog:
    """A table's watermark and the number of rows pending for its next load."""

    table_name: str
    watermark: datetime | None
    rows_waiting: int


def bronze_name(table: str) -> str:
    """Return a source table's bronze name. The catalog allows only lowercase letters, digits and underscores."""
    return "bronze." + re.sub(
        r"[^a-z0-9_]", lambda match: f"_{ord(match[0]):x}_", table.lower()
    )


def load_schema(
    source: Source,
    warehouse: Warehouse,
    run_stamp: datetime,
    *,
    tables: Sequence[str] | None = None,
    look_back: timedelta | None = None,
    at_once: int = 4,
    keep_going: bool = False,
) -> list[LoadResult]:
    """Load every table in the source schema, or only ``tables``, with up to ``at_once`` concurrent loads.

    Errors are raised unless ``keep_going`` is set, which reports them and continues with the other tables.
    To resume an interrupted run, rerun it with the same ``run_stamp``.
    """

    def load(table: str) -> LoadResult:
        try:
            result = load_table(
                source, table, warehouse, run_stamp, look_back=look_back
            )
        except Exception as error:
            if not keep_going:
                raise
            result = LoadResult(table, FAILED, error=_summarize_error(error))
        log.info("%s: %s, %d rows", table, result.status, result.rows_appended)
        return result

    tables = source.tables() if tables is None else tables
    if len(set(map(bronze_name, tables))) < len(tables):
        raise ValueError(
            f"some of the tables {tables} differ only in case, and would share a bronze table"
        )
    warehouse.create_schemas("bronze")
    return run_concurrently(warehouse.spark, load, tables, at_once)


def load_table(
    source: Source,
    table: str,
    warehouse: Warehouse,
    run_stamp: datetime,
    *,
    look_back: timedelta | None = None,
) -> LoadResult:
    """Append a source table's changes to its bronze table, creating the table on the first batch.

    Change detection depends on ``look_back``:

    * None: load rows updated after the last ingestion timestamp. This is the cheapest mode, but it
      misses late-arriving rows that reach the source after their own ``updated_at``.
    * A duration: reread from that long before the latest stored ``updated_at``, and append the
      versions that are not stored yet.
    * ``FULL_LOOKBACK``: reread everything, which also detects rows with a null ``updated_at`` and
      changes that did not advance it. A backdated row is stored but is not the latest version of
      its ID; ``maintenance.write_corrected_table`` builds a table in which it takes precedence.

    Each batch is published atomically and labelled with its run timestamp, so a partial write cannot
    advance the watermark and a batch cannot be stored twice. An empty batch writes nothing.
    """
    target_name = bronze_name(table)
    batch_label = format_timestamp(run_stamp)
    target = warehouse.table(target_name)
    watermark = None
    if target is None:
        batch_df = source.batch(table)
    elif look_back == FULL_LOOKBACK:
        batch_df = none_if_empty(
            _find_changed_rows(source.read(table), warehouse.read(target))
        )
    elif look_back is not None:
        max_updated_at = _get_max_updated_at(warehouse, target)
        watermark = max_updated_at - look_back if max_updated_at else None
        batch_df = none_if_empty(
            _read_new_versions(source, table, warehouse.read(target), watermark)
        )
    elif batch_label in target.folders.values():
        return LoadResult(table, ALREADY_LOADED)
    else:
        watermark = _get_last_ingestion_time(warehouse, target)
        batch_df = source.batch(table, changed_after=watermark)
    if batch_df is None:
        return LoadResult(table, NO_NEW_DATA, watermark=watermark)

    write_metrics = Observation()
    output_df = batch_df.withColumn(INGESTED_AT, stamp(run_stamp)).observe(
        write_metrics, F.count("*").alias("rows")
    )
    warehouse.publish(
        warehouse.stage_append(target or target_name, output_df, batch_label)
    )
    return LoadResult(table, LOADED, write_metrics.get["rows"], watermark)


def preview_load(source: Source, warehouse: Warehouse) -> list[Backlog]:
    """Dry-run a load, returning each source table's watermark and pending row count without writing."""

    def get_backlog(table: str) -> Backlog:
        target = warehouse.table(bronze_name(table))
        watermark = _get_last_ingestion_time(warehouse, target) if target else None
        return Backlog(
            table, watermark, source.read(table, changed_after=watermark).count()
        )

    return run_concurrently(warehouse.spark, get_backlog, source.tables())


def get_run_batch(table: TableSnapshot, run_stamp: datetime) -> TableSnapshot:
    """Return the batch that the given run appended to a bronze table."""
    return table.part(lambda label: label == format_timestamp(run_stamp))


def with_default_timestamps(df: DataFrame, run_stamp: datetime) -> DataFrame:
    """Fill null ``created_at`` and ``updated_at`` with the run timestamp, matching the source's column defaults."""
    return df.withColumns(
        {name: F.coalesce(name, stamp(run_stamp)) for name in (CREATED_AT, UPDATED_AT)}
    )


def _get_last_ingestion_time(
    warehouse: Warehouse, table: TableSnapshot
) -> datetime | None:
    """Return the latest ingestion timestamp, skipping the folders of earlier loads where possible."""
    latest_label = max(table.folders.values())
    recent_df = warehouse.read(
        table.part(lambda label: label in (NO_LABEL, latest_label))
    )
    return _get_max_since(recent_df, INGESTED_AT, latest_label) or get_max_value(
        warehouse.read(table), INGESTED_AT
    )


def _get_max_updated_at(warehouse: Warehouse, table: TableSnapshot) -> datetime | None:
    """Return the maximum ``updated_at``, scanning from a week before the last load and falling back to a full scan."""
    df = warehouse.read(table)
    latest_label = max(table.folders.values())
    return _get_max_since(
        df, UPDATED_AT, latest_label, margin=timedelta(days=7)
    ) or get_max_value(df, UPDATED_AT)


def _get_max_since(
    df: DataFrame, column: str, label: str, margin: timedelta = timedelta(0)
) -> datetime | None:
    """Return the maximum at or after the label's timestamp minus ``margin``, if any. The bound enables file skipping."""
    if label == NO_LABEL:
        return None
    return get_max_value(
        df.where(F.col(column) >= stamp(datetime.fromisoformat(label) - margin)), column
    )


def _read_new_versions(
    source: Source, table: str, target_df: DataFrame, since: datetime | None
) -> DataFrame:
    """Read source rows whose (ID, ``updated_at``) is not in the target, from ``since`` inclusive if it is given."""
    if since is None:
        source_df = source.read(table)
    else:
        source_df = source.read(table, changed_after=since - timedelta(microseconds=1))
        target_df = target_df.where(F.col(UPDATED_AT) >= stamp(since))
    key = source_df.columns[0]
    existing_versions = target_df.select(
        F.col(key).alias("_id"), F.col(UPDATED_AT).alias("_updated")
    ).distinct()
    is_same_version = F.col(key).eqNullSafe(F.col("_id")) & F.col(
        UPDATED_AT
    ).eqNullSafe(F.col("_updated"))
    return materialize(source_df.join(existing_versions, is_same_version, "left_anti"))


def _find_changed_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return source rows that are new or differ from the last ingested row with the same ID and ``updated_at``."""
    row_struct = F.struct(*source_df.columns)
    version_key = [source_df.columns[0], UPDATED_AT]
    comparison_df = (
        union_all([source_df, target_df])
        .groupBy(version_key)
        .agg(
            F.max(F.when(F.isnull(INGESTED_AT), row_struct)).alias("_offered"),
            F.max_by(row_struct, INGESTED_AT).alias("_stored"),
        )
    )
    is_changed = F.col("_offered").isNotNull() & ~F.col("_offered").eqNullSafe(
        F.col("_stored")
    )
    return materialize(comparison_df.where(is_changed).select("_offered.*"))


def _summarize_error(error: Exception) -> str:
    """Return the error type and the first line of its message, using the Java exception's message for JVM errors."""
    message = (
        error.java_exception.toString()
        if hasattr(error, "java_exception")
        else str(error)
    )
    return f"{type(error).__name__}: {message.strip().partition('\n')[0]}"
