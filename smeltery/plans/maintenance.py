"""Bronze layer repairs. Writes are staged and published atomically, so a failure leaves existing tables intact."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.times import stamp, format_timestamp
from smeltery.lake.releases import NO_LABEL, TableSnapshot
from smeltery.lake.warehouse import Warehouse
from smeltery.model import INGESTED_AT, PRIMARY_KEYS, UPDATED_AT
from smeltery.operators.skew import skew_join
from smeltery.operators.timeline import Timeline
from smeltery.operators.versions import VERSION_ORDER, get_latest_versions
from smeltery.session import run_concurrently, materialize
from smeltery.sources.base import Source
from smeltery.sources.bronze import Bronze


def drop_consecutive_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Keep each key's first row and every later row that differs from the previous one in ingestion order."""
    timeline = Timeline(df, key, INGESTED_AT)
    payload = F.struct(*df.drop(key, INGESTED_AT).columns)
    lagged_df = timeline.with_previous(
        timeline.one_per_moment(df), "_previous", payload
    )
    return lagged_df.where(~payload.eqNullSafe(F.col("_previous"))).drop("_previous")


def remove_repeats(warehouse: Warehouse, table: str) -> None:
    """Rewrite a bronze table without the duplicate rows added by double or repeated loads."""
    snapshot = warehouse.require(f"bronze.{table}")
    df = warehouse.read(snapshot)
    warehouse.publish(
        warehouse.stage(snapshot, drop_consecutive_duplicates(df, df.columns[0])),
        notes=snapshot.notes,
    )


def roll_back(warehouse: Warehouse, cutoff: datetime) -> dict[str, int]:
    """Atomically remove all bronze loads at or after ``cutoff``, and return the removed row count per table.

    Folders written by the loader hold one batch each and are kept or dropped by label. Only folders
    with mixed batches, from adopted or repaired tables, are rewritten, and only if they hold affected rows.
    """
    cutoff_label = format_timestamp(cutoff)
    should_remove = F.col(INGESTED_AT) >= stamp(cutoff)

    def stage_rollback(table: TableSnapshot) -> tuple[TableSnapshot, int]:
        unlabelled_df = warehouse.read(table.part(lambda label: label == NO_LABEL))
        dropped = table.part(lambda label: label >= cutoff_label)
        retained = table.part(lambda label: label < cutoff_label)
        unlabelled_removed = unlabelled_df.where(should_remove).count()
        labelled_removed = warehouse.read(dropped).count() if dropped.folders else 0
        if unlabelled_removed or not retained.folders:
            staged = warehouse.stage(
                table,
                unlabelled_df.where(~should_remove),
                keep=retained.part(lambda label: label != NO_LABEL),
            )
        else:
            staged = replace(retained, base=table)
        return staged, unlabelled_removed + labelled_removed

    tables = warehouse.layer("bronze")
    results = run_concurrently(warehouse.spark, stage_rollback, tables.values())
    if changed_tables := [staged for staged, removed_count in results if removed_count]:
        warehouse.publish(*changed_tables)
    return {name: removed_count for name, (_, removed_count) in zip(tables, results)}


def with_deleted_flag(
    versions_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest version of each key, setting ``is_deleted`` if the key is no longer in the source.

    Timestamp-based incremental loads cannot detect hard deletes. Only the key column is read from the source.
    """
    source_keys = source_df.select(key, F.lit(False).alias("is_deleted"))
    return (
        get_latest_versions(versions_df, key)
        .drop(INGESTED_AT)
        .join(source_keys, key, "left")
        .fillna({"is_deleted": True})
    )


def mark_deletes(
    warehouse: Warehouse, bronze: Bronze, source: Source, table: str
) -> DataFrame:
    """Apply ``with_deleted_flag`` to a shop table, write it to ``silver.marked_<table>``, and return it."""
    flagged_df = with_deleted_flag(
        bronze.table(table), source.read(table), PRIMARY_KEYS[table]
    )
    return warehouse.replace(_marked_table_name(table), flagged_df)


def without_deleted(warehouse: Warehouse, bronze: Bronze) -> Bronze:
    """Return a view of bronze that excludes the IDs flagged as deleted by ``mark_deletes``."""
    tables = warehouse.tables()

    def read_active_rows(name: str) -> DataFrame:
        df = bronze.stored.table(name)
        marked_table = tables.get(_marked_table_name(name))
        if marked_table is None:
            return df
        deleted_keys = materialize(
            warehouse.read(marked_table).where("is_deleted").select(PRIMARY_KEYS[name])
        )
        return skew_join(df, deleted_keys, PRIMARY_KEYS[name], "left_anti")

    return Bronze(read_active_rows)


def write_corrected_table(
    warehouse: Warehouse, bronze: Bronze, source: Source, table: str
) -> DataFrame:
    """Write and return ``silver.corrected_<table>`` with each ID's source row, or else its latest bronze version.

    ``is_corrected`` flags rows that are missing from bronze or differ from its latest version. Reloading cannot
    fix a change with a backdated or null ``updated_at``, because an older version still ranks as the latest.
    """
    key = PRIMARY_KEYS[table]
    latest_df = bronze.current().table(table).drop(INGESTED_AT)
    bronze_df = latest_df.select(key, F.struct("*").alias("stored"))
    source_df = (
        source.read(table)
        .to(latest_df.schema)
        .select(key, F.struct("*").alias("offered"))
    )
    joined_df = bronze_df.join(source_df, key, "full").withColumn(
        "row", F.coalesce("offered", "stored")
    )
    is_corrected = ~F.col("row").eqNullSafe(F.col("stored"))
    return warehouse.replace(
        _corrected_table_name(table),
        joined_df.select("row.*", is_corrected.alias("is_corrected")),
    )


def with_corrections(warehouse: Warehouse, bronze: Bronze) -> Bronze:
    """Return a view of bronze in which any ``write_corrected_table`` output replaces that table's version history."""
    tables = warehouse.tables()
    null_timestamp = F.lit(None).cast("timestamp_ntz")

    def read_table(name: str) -> DataFrame:
        if corrected_table := tables.get(_corrected_table_name(name)):
            return (
                warehouse.read(corrected_table)
                .drop("is_corrected")
                .withColumn(INGESTED_AT, null_timestamp)
            )
        return bronze.stored.table(name)

    return Bronze(read_table)


def get_catch_up_outcome(
    source_df: DataFrame, bronze_df: DataFrame, key: str, run_stamp: datetime
) -> DataFrame:
    """Report source rows that the run ``appended`` or that still differ, and whether each ``is_current`` in bronze."""
    latest_row = F.max_by(F.struct(*source_df.columns), F.struct(*VERSION_ORDER)).alias(
        "newest"
    )
    latest_df = bronze_df.groupBy(key).agg(
        latest_row, F.max(F.col(INGESTED_AT) == stamp(run_stamp)).alias("appended")
    )
    outcomes = source_df.join(latest_df, key, "left").select(
        F.col(key).alias("row_id"),
        UPDATED_AT,
        F.coalesce("appended", F.lit(False)).alias("appended"),
        F.struct(*source_df.columns).eqNullSafe(F.col("newest")).alias("is_current"),
    )
    return outcomes.where(F.col("appended") | ~F.col("is_current"))


def _corrected_table_name(table: str) -> str:
    return f"silver.corrected_{table}"


def _marked_table_name(table: str) -> str:
    return f"silver.marked_{table}"
