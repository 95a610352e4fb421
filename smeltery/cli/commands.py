"""CLI command handlers. Each handler's docstring is its help text, and its return value is the exit code."""

from argparse import Namespace
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

from smeltery.cli.analyses import ANALYSES, AnalysisInputs
from smeltery.cli.streams import STREAMS
from smeltery.lake import catalog, upkeep
from smeltery.lake.branches import create_branch, merge_branch
from smeltery.lake.sql_session import SqlSession
from smeltery.lake.warehouse import MAIN_BRANCH, Warehouse
from smeltery.model import BRONZE_SCHEMAS, SOURCE_SCHEMAS
from smeltery.plans import maintenance
from smeltery.plans.build import build_warehouse, run_source_to_gold
from smeltery.plans.catalog_layers import CatalogLayers
from smeltery.plans.load import FAILED, LoadResult, load_schema, preview_load
from smeltery.plans.marts import MARTS
from smeltery.plans.refresh import refresh_mart
from smeltery.quality.quarantine import write_quarantine
from smeltery.quality.sampling import write_customer_sample
from smeltery.settings import SettingsError
from smeltery.streaming import layers
from smeltery.streaming.sink import Sink, read_landing

WRITE_MODES = {
    "create": Warehouse.create,
    "append": Warehouse.append,
    "replace": Warehouse.replace,
}


def load(warehouse: Warehouse, args: Namespace) -> int:
    """Append the source's changes to bronze."""
    source = args.settings.open_source(warehouse.spark)
    print(f"run stamp: {args.stamp.isoformat()}")
    if catalog_layers := _resolve_catalog(warehouse, args):
        return _report_results(catalog_layers.load(source, args.stamp, args.table))
    return _report_results(
        load_schema(
            source,
            warehouse,
            args.stamp,
            tables=args.table,
            look_back=args.look_back,
            keep_going=True,
        )
    )


def preview(warehouse: Warehouse, args: Namespace) -> None:
    """Show pending row counts for the next load, without writing."""
    for backlog in preview_load(args.settings.open_source(warehouse.spark), warehouse):
        print(
            f"{backlog.table_name}: {backlog.rows_waiting} rows waiting, last loaded {backlog.watermark or 'never'}"
        )


def build(warehouse: Warehouse, args: Namespace) -> None:
    """Build silver and gold from bronze."""
    bronze = args.settings.open_bronze(warehouse)
    if args.corrected:
        bronze = maintenance.with_corrections(warehouse, bronze)
    if args.without_deleted:
        bronze = maintenance.without_deleted(warehouse, bronze)
    bronze_view = bronze.current() if args.newest_versions else bronze
    if catalog_layers := _resolve_catalog(warehouse, args):
        built_tables = catalog_layers.build(bronze_view)
    else:
        built_tables = build_warehouse(
            warehouse, bronze_view, run_id=args.run_id, audit=args.audit
        )
    for name in built_tables:
        print(f"{name}: built")


def run(warehouse: Warehouse, args: Namespace) -> int:
    """Load bronze, then build silver and gold."""
    if args.settings.bronze:
        raise SettingsError(
            "the [bronze] section says that another loader fills bronze; use build instead of run"
        )
    source = args.settings.open_source(warehouse.spark)
    print(f"run stamp: {args.stamp.isoformat()}")
    if catalog_layers := _resolve_catalog(warehouse, args):
        return _report_results(
            catalog_layers.run(source, args.stamp, newest_versions=args.newest_versions)
        )
    options = {
        "look_back": args.look_back,
        "newest_versions": args.newest_versions,
        "audit": args.audit,
    }
    return _report_results(run_source_to_gold(source, warehouse, args.stamp, **options))


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally refresh gold.daily_sales, customer_ltv and product_sales from unprocessed loads."""
    bronze = args.settings.open_bronze(warehouse)
    for mart in MARTS:
        print(f"{mart.table}: {refresh_mart(warehouse, mart, bronze)}")


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Stream the source rows in a landing folder into a bronze table."""
    source_df = read_landing(warehouse.spark, args.folder, SOURCE_SCHEMAS[args.table])
    layers.ingest_to_bronze(
        source_df, args.table, Sink(warehouse, f"ingest_{args.table}", args.every)
    ).awaitTermination()


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Stream bronze rows from landing folders into a silver or gold table."""
    job = STREAMS[args.name]
    if len(args.folders) != len(job.tables):
        raise SettingsError(
            f"{args.name} needs one folder for each of: {', '.join(job.tables)}"
        )
    input_streams = [
        read_landing(warehouse.spark, folder, BRONZE_SCHEMAS[table])
        for table, folder in zip(job.tables, args.folders)
    ]
    sink = Sink(warehouse, args.name, args.every)
    job.start(
        *input_streams, lambda: args.settings.open_bronze(warehouse), sink
    ).awaitTermination()


def analyse(warehouse: Warehouse, args: Namespace) -> None:
    """Run a check, report or model, and write the result to gold.NAME."""
    result_df = ANALYSES[args.name](AnalysisInputs(warehouse, args.settings, args.day))
    warehouse.replace(f"gold.{args.name}", result_df).show(args.show, truncate=False)


def quarantine(warehouse: Warehouse, args: Namespace) -> None:
    """Quarantine the bronze rows that fail silver validation, with the rules they violate."""
    for name, rejected_df in write_quarantine(
        warehouse, args.settings.open_bronze(warehouse)
    ).items():
        print(f"{name}: {rejected_df.count()} rows rejected")


def sample(warehouse: Warehouse, args: Namespace) -> None:
    """Write a sample of customers, with all their orders and items, to silver.sample_*."""
    write_customer_sample(
        warehouse, args.settings.open_bronze(warehouse), args.fraction, args.seed
    )


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run Spark SQL against the warehouse layers. Any schemas, tables and views it creates are persisted."""
    script = (
        Path(args.file).read_text(encoding="utf-8") if args.file else args.statement
    )
    result_df = SqlSession(warehouse).run(script, args.layer)
    if args.into:
        WRITE_MODES[args.mode](warehouse, args.into, result_df)
    else:
        result_df.show(args.show, truncate=False)


def declare(warehouse: Warehouse, args: Namespace) -> None:
    """Create an empty table from column definitions."""
    warehouse.create(args.name, warehouse.spark.read.schema(args.columns).parquet())


def tables(warehouse: Warehouse, args: Namespace) -> None:
    """List the catalog's tables with their columns and row counts."""
    schema_pattern = "|".join(SqlSession(warehouse).schemas())
    for *name_parts, columns, row_count in catalog.build_table_inventory(
        warehouse.spark, schema_pattern
    ).collect():
        print(f"{'.'.join(name_parts)} ({columns}): {row_count} rows")


def adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Initialize a bronze table from existing Parquet data."""
    warehouse.adopt(
        {
            f"bronze.{args.table}": (
                args.location,
                warehouse.spark.read.parquet(args.location).schema,
            )
        }
    )


def branch(warehouse: Warehouse, args: Namespace) -> None:
    """Create a branch."""
    create_branch(warehouse, args.name)


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a branch's changes atomically."""
    for name in merge_branch(warehouse.on_branch(args.name), into=warehouse):
        print(f"{name}: merged")


def releases(warehouse: Warehouse, args: Namespace) -> None:
    """List the latest releases with the tables that each changed."""
    for release_number in warehouse.releases.recent(args.show):
        print(
            f"{release_number}: {', '.join(warehouse.releases.changed_in(release_number))}"
        )


def restore(warehouse: Warehouse, args: Namespace) -> None:
    """Restore the tables to an earlier release."""
    for name in warehouse.restore(args.release):
        print(f"{name}: restored")


def roll_back(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back all bronze loads at or after a timestamp."""
    for name, removed_count in maintenance.roll_back(warehouse, args.moment).items():
        print(f"{name}: {removed_count} rows removed")


def remove_repeats(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite a bronze table to remove duplicates caused by repeated loads."""
    maintenance.remove_repeats(warehouse, args.table)


def mark_deletes(warehouse: Warehouse, args: Namespace) -> None:
    """Write a table's latest row versions to silver.marked_TABLE, flagging those deleted at the source."""
    source = args.settings.open_source(warehouse.spark)
    bronze = args.settings.open_bronze(warehouse)
    deleted_df = maintenance.mark_deletes(warehouse, bronze, source, args.table).where(
        "is_deleted"
    )
    print(f"{args.table}: {deleted_df.count()} rows deleted at the source")


def correct(warehouse: Warehouse, args: Namespace) -> None:
    """Write a table's latest row versions to silver.corrected_TABLE, preferring the source row where one exists."""
    source = args.settings.open_source(warehouse.spark)
    bronze = args.settings.open_bronze(warehouse)
    corrected_df = maintenance.write_corrected_table(
        warehouse, bronze, source, args.table
    ).where("is_corrected")
    print(f"{args.table}: {corrected_df.count()} rows corrected")


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact each table's small data folders into one."""
    for name in warehouse.tables():
        print(f"{name}: {upkeep.compact(warehouse, name)} folders merged")


def unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that can be deleted because no recent release references them."""
    for folder in upkeep.find_unused_folders(
        warehouse, args.keep_releases, timedelta(days=args.min_age)
    ):
        print(folder)


def _resolve_catalog(warehouse: Warehouse, args: Namespace) -> CatalogLayers | None:
    """Return the configured catalog, or None. Warehouse-only options are rejected when a catalog is configured."""
    if not args.settings.catalog:
        return None
    if args.branch != MAIN_BRANCH or any(
        vars(args).get(option) for option in ("look_back", "audit", "run_id")
    ):
        raise SettingsError(
            "branches, look-backs, audits and run ids don't apply to the tables of a [catalog]"
        )
    return args.settings.open_catalog(warehouse.spark)


def _report_results(results: Sequence[LoadResult]) -> int:
    for result in results:
        print(
            f"{result.table_name}: {result.status}, {result.error or f'{result.rows_appended} rows'}"
        )
    return int(any(result.status == FAILED for result in results))
