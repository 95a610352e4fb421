"""The load, build, refresh and repair jobs, run on a folder of exported tables in a scratch warehouse."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import stamp
from smeltery.lake.releases import TableSnapshot
from smeltery.lake.warehouse import Warehouse
from smeltery.model import CREATED_AT, INGESTED_AT, PRIMARY_KEYS, UPDATED_AT
from smeltery.operators.frames import union_with_label, create_status_df, union_all
from smeltery.operators.versions import get_latest_versions
from smeltery.plans import gold, silver
from smeltery.plans.build import ALL_TABLES, build_warehouse, run_source_to_gold
from smeltery.plans.drills import (
    simulate_crash_during_load,
    simulate_crash_during_write,
)
from smeltery.plans.load import (
    FULL_LOOKBACK,
    get_run_batch,
    load_schema,
    load_table,
    preview_load,
    with_default_timestamps,
)
from smeltery.plans.maintenance import (
    get_catch_up_outcome,
    write_corrected_table,
    mark_deletes,
    remove_repeats,
    roll_back,
    without_deleted,
)
from smeltery.plans.marts import CUSTOMER_LTV, DAILY_SALES, PRODUCT_SALES, Mart
from smeltery.plans.refresh import refresh_mart
from smeltery.reports.facts import get_paid_orders
from smeltery.session import run_concurrently
from smeltery.sources.bronze import Bronze, copy_to_scratch_warehouse
from smeltery.sources.folder import FolderSource, read_source_table

RUN_TIMESTAMP = datetime(2025, 7, 1, 2)
YEAR_START = datetime(2025, 1, 1)
LAST_REFRESH = datetime(2025, 5, 1)
FIRST_BAD_LOAD = datetime(2025, 5, 12)

DAILY_SUMMARY = "gold.gold_daily_sales_summary"


def bronze_first_load(
    spark: SparkSession, data_dir: str, run_stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Load every source table into a new bronze layer, and list the ingested rows."""
    warehouse = Warehouse.scratch(spark)
    load_schema(FolderSource(spark, data_dir), warehouse, run_stamp)
    return _get_rows_loaded_by_run(warehouse, run_stamp)


def bronze_incremental_load(
    spark: SparkSession, data_dir: str, run_stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Append each source table's changes to bronze, and report the load status per table."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir)
    results = load_schema(FolderSource(spark, data_dir), warehouse, run_stamp)
    schema = "table_name string, watermark timestamp_ntz, rows_appended bigint, status string"
    stats_df = _get_bronze_table_stats(warehouse).drop("watermark_after")
    return (
        create_status_df(spark, map(asdict, results), schema)
        .join(stats_df, "table_name", "left")
        .fillna(0)
    )


def bronze_table_load(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders",
    run_stamp: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Load one table's changes, and return the whole bronze table."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, [table])
    load_table(FolderSource(spark, data_dir), table, warehouse, run_stamp)
    return warehouse.read(f"bronze.{table}")


def bronze_load_restart(
    spark: SparkSession, data_dir: str, run_stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Simulate a crash while writing order items, restart the load, and list the rows appended by both attempts."""
    source = FolderSource(spark, data_dir)
    warehouse = copy_to_scratch_warehouse(spark, data_dir)
    simulate_crash_during_load(source, warehouse, run_stamp)
    load_schema(source, warehouse, run_stamp)
    return _get_rows_loaded_by_run(warehouse, run_stamp).drop(CREATED_AT)


def bronze_load_table_failure(
    spark: SparkSession, data_dir: str, run_stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Run two nightly loads where ``product_listings`` has no ``updated_at``, and report the status per table."""
    source = FolderSource(
        spark, data_dir, prefix="", include=("src_*", "product_listings")
    )
    warehouse, reports = Warehouse.scratch(spark), {}
    for run_number, run_time in enumerate(
        (run_stamp, run_stamp + timedelta(days=1)), start=1
    ):
        results = map(
            asdict, load_schema(source, warehouse, run_time, keep_going=True, at_once=5)
        )
        status_df = create_status_df(
            spark,
            results,
            "table_name string, status string, rows_appended bigint, error string",
        )
        reports[run_number] = status_df.join(
            _get_bronze_table_stats(warehouse), "table_name", "left"
        ).select(
            "table_name",
            "status",
            "rows_appended",
            F.zeroifnull("rows_after").alias("rows_after"),
            "error",
        )
    return union_with_label("run_number", reports)


def bronze_lookback_load(
    spark: SparkSession,
    data_dir: str,
    look_back: timedelta = timedelta(days=7),
    run_stamp: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Load orders twice with a lookback window, and return the rows appended by both runs."""
    source = FolderSource(spark, data_dir)
    warehouse = copy_to_scratch_warehouse(spark, data_dir, ["orders"])
    for _ in range(2):
        load_table(source, "orders", warehouse, run_stamp, look_back=look_back)
    return warehouse.read(get_run_batch(warehouse.require("bronze.orders"), run_stamp))


def bronze_catch_up_load(
    spark: SparkSession, data_dir: str, run_stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Backfill source rows missed by the nightly loads, and report whether each mismatch was resolved."""
    source = FolderSource(spark, data_dir)
    warehouse = copy_to_scratch_warehouse(spark, data_dir)
    load_schema(source, warehouse, run_stamp, look_back=FULL_LOOKBACK)
    outcomes = {
        name: get_catch_up_outcome(
            source.read(name), warehouse.read(f"bronze.{name}"), key, run_stamp
        )
        for name, key in PRIMARY_KEYS.items()
    }
    return union_with_label("table_name", outcomes)


def source_corrected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per order, with the source taking precedence over bronze even for backdated changes."""
    return write_corrected_table(
        Warehouse.scratch(spark),
        Bronze.in_folder(spark, data_dir),
        FolderSource(spark, data_dir),
        "orders",
    )


def bronze_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the source tables, and report each table's watermark and pending row count."""
    backlogs = map(
        asdict,
        preview_load(
            FolderSource(spark, data_dir), copy_to_scratch_warehouse(spark, data_dir)
        ),
    )
    return create_status_df(
        spark,
        backlogs,
        "table_name string, watermark timestamp_ntz, rows_waiting bigint",
    )


def default_timestamps(
    spark: SparkSession, data_dir: str, run_stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Return the source orders with null audit timestamps set to the run timestamp."""
    return with_default_timestamps(
        read_source_table(spark, data_dir, "orders"), run_stamp
    )


def latest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order item."""
    return get_latest_versions(
        Bronze.in_folder(spark, data_dir).order_items, "order_item_id"
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned customers, with all their distinct versions."""
    return _write_scratch_table(
        "silver.silver_customers", silver.customers(Bronze.in_folder(spark, data_dir))
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders joined to customers across all stored versions."""
    return _write_scratch_table(
        "silver.silver_orders", silver.orders(Bronze.in_folder(spark, data_dir))
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned products, with all their distinct versions."""
    return _write_scratch_table(
        "silver.silver_products", silver.products(Bronze.in_folder(spark, data_dir))
    )


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order items joined to orders and products across all stored versions."""
    return _write_scratch_table(
        "silver.silver_order_items",
        silver.order_items(Bronze.in_folder(spark, data_dir)),
    )


def gold_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer lifetime value over all stored versions."""
    bronze = Bronze.in_folder(spark, data_dir)
    ltv_df = gold.customer_ltv(
        silver.customers(bronze), silver.orders(bronze, counted=True)
    )
    return _write_scratch_table("gold.gold_customer_ltv", ltv_df)


def gold_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write product sales over all stored versions."""
    bronze = Bronze.in_folder(spark, data_dir)
    sales_df = gold.product_sales(
        silver.products(bronze), silver.order_items(bronze, counted=True)
    )
    return _write_scratch_table("gold.gold_product_sales", sales_df)


def gold_daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sales over all stored versions."""
    orders = silver.orders(Bronze.in_folder(spark, data_dir), counted=True)
    return _write_scratch_table(DAILY_SUMMARY, gold.daily_sales_summary(orders))


def current_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned row per customer."""
    return _write_scratch_table(
        "silver.silver_customers",
        silver.customers(_read_current_bronze(spark, data_dir)),
    )


def current_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per valid order."""
    return _write_scratch_table(
        "silver.silver_orders", silver.orders(_read_current_bronze(spark, data_dir))
    )


def current_silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned row per product."""
    return _write_scratch_table(
        "silver.silver_products", silver.products(_read_current_bronze(spark, data_dir))
    )


def current_silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per valid order item, using the latest product price."""
    return _write_scratch_table(
        "silver.silver_order_items",
        silver.order_items(_read_current_bronze(spark, data_dir)),
    )


def current_gold_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer lifetime value, counting each order once."""
    current = _read_current_bronze(spark, data_dir)
    # Inner joining the totals to customers drops orphaned orders, so no per-order foreign key check is needed.
    return _write_scratch_table(
        "gold.gold_customer_ltv",
        gold.customer_ltv(silver.customers(current), get_paid_orders(current)),
    )


def current_gold_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write product sales, counting each item once."""
    current = _read_current_bronze(spark, data_dir)
    sales_df = gold.product_sales(
        silver.products(current), silver.order_items(current, counted=True)
    )
    return _write_scratch_table("gold.gold_product_sales", sales_df)


def current_gold_daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sales, counting each order once."""
    return _write_scratch_table(
        DAILY_SUMMARY,
        gold.daily_sales_summary(
            silver.orders(_read_current_bronze(spark, data_dir), counted=True)
        ),
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all silver and gold tables, and count their rows."""
    warehouse = Warehouse.scratch(spark)
    build_warehouse(warehouse, Bronze.in_folder(spark, data_dir))
    count_dfs = (
        warehouse.read(name).select(*map(F.lit, name.split(".")), F.count("*"))
        for name in ALL_TABLES
    )
    return union_all(df.toDF("layer", "table_name", "row_count") for df in count_dfs)


def source_to_gold_run(
    spark: SparkSession, data_dir: str, run_stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Load the source's changes, build all layers, and return daily sales."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir)
    run_source_to_gold(FolderSource(spark, data_dir), warehouse, run_stamp)
    return warehouse.read(DAILY_SUMMARY)


def warehouse_rebuild_restart(
    spark: SparkSession, data_dir: str, first_build: datetime = YEAR_START
) -> DataFrame:
    """Return daily sales as seen by readers after a rebuild crashes while writing that table, and after the restart."""
    warehouse = Warehouse.scratch(spark)
    bronze = Bronze.in_folder(spark, data_dir)
    tables = ["silver.silver_orders", DAILY_SUMMARY]
    build_warehouse(warehouse, bronze.loaded_before(first_build), tables=tables)

    def rebuild(target: Warehouse) -> None:
        build_warehouse(target, bronze, tables=tables, run_id="rebuild")

    simulate_crash_during_write(warehouse, DAILY_SUMMARY, rebuild)
    after_crash_df = warehouse.read(DAILY_SUMMARY)
    rebuild(warehouse)
    return union_with_label(
        "stage", {"stopped": after_crash_df, "finished": warehouse.read(DAILY_SUMMARY)}
    )


def incremental_daily_sales(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Build daily sales as of ``last_refresh``, then refresh the dates affected by later loads."""
    return _build_and_refresh_mart(spark, data_dir, DAILY_SALES, last_refresh)


def incremental_customer_ltv(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Build lifetime value as of ``last_refresh``, then refresh the customers affected by later loads."""
    return _build_and_refresh_mart(spark, data_dir, CUSTOMER_LTV, last_refresh)


def incremental_product_sales(
    spark: SparkSession, data_dir: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Build product sales as of ``last_refresh``, then refresh the products affected by later loads."""
    return _build_and_refresh_mart(spark, data_dir, PRODUCT_SALES, last_refresh)


def bronze_remove_repeats(
    spark: SparkSession, data_dir: str, table: str = "order_items"
) -> DataFrame:
    """Deduplicate a bronze table after repeated loads, and return it."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, [table])
    remove_repeats(warehouse, table)
    return warehouse.read(f"bronze.{table}")


def load_rollback(
    spark: SparkSession, data_dir: str, moment: datetime = FIRST_BAD_LOAD
) -> DataFrame:
    """Roll back loads at or after ``moment``, and report removed and remaining row counts per table."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir)
    removed_counts = [
        {"table_name": name, "rows_removed": count}
        for name, count in roll_back(warehouse, moment).items()
    ]
    report_df = create_status_df(
        spark, removed_counts, "table_name string, rows_removed bigint"
    )
    return report_df.join(_get_bronze_table_stats(warehouse), "table_name")


def mark_source_deletes(
    spark: SparkSession, data_dir: str, table: str = "order_items"
) -> DataFrame:
    """Write the latest version of each row, flagging rows that were deleted from the source."""
    source = FolderSource(spark, data_dir)
    bronze = Bronze.in_folder(spark, data_dir)
    return mark_deletes(Warehouse.scratch(spark), bronze, source, table)


def daily_sales_without_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deleted orders and customers, then write daily sales excluding them."""
    source = FolderSource(spark, data_dir)
    bronze = Bronze.in_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda table: mark_deletes(warehouse, bronze, source, table),
        ["orders", "customers"],
    )
    orders = silver.orders(without_deleted(warehouse, bronze).current(), counted=True)
    return warehouse.replace(DAILY_SUMMARY, gold.daily_sales_summary(orders))


def _read_current_bronze(spark: SparkSession, data_dir: str) -> Bronze:
    return Bronze.in_folder(spark, data_dir).current()


def _write_scratch_table(name: str, df: DataFrame) -> DataFrame:
    return Warehouse.scratch(df.sparkSession).replace(name, df)


def _build_and_refresh_mart(
    spark: SparkSession, data_dir: str, mart: Mart, last_refresh: datetime
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    exported_bronze = Bronze.in_folder(spark, data_dir)

    def load_and_refresh(ingestion_filter: Column) -> None:
        def stage_batch(name: str) -> TableSnapshot:
            return warehouse.stage_append(
                f"bronze.{name}", exported_bronze.table(name).where(ingestion_filter)
            )

        warehouse.publish(
            *run_concurrently(spark, stage_batch, [mart.facts, *mart.lookups])
        )
        refresh_mart(warehouse, mart, Bronze.in_warehouse(warehouse))

    load_and_refresh(F.col(INGESTED_AT) < stamp(last_refresh))
    load_and_refresh(F.col(INGESTED_AT) >= stamp(last_refresh))
    return warehouse.read(mart.table)


def _per_bronze_table(
    warehouse: Warehouse,
    empty_schema: str,
    transform: Callable[[TableSnapshot], DataFrame],
) -> DataFrame:
    """Union each bronze table's ``transform`` result, labelled by ``table_name``. Use ``empty_schema`` if there are none."""
    dfs_by_table = {
        name: transform(table) for name, table in warehouse.layer("bronze").items()
    }
    return union_with_label(
        "table_name",
        dfs_by_table or {"": create_status_df(warehouse.spark, [], empty_schema)},
    )


def _get_rows_loaded_by_run(warehouse: Warehouse, run_stamp: datetime) -> DataFrame:
    def read_run_batch(table: TableSnapshot) -> DataFrame:
        batch_df = warehouse.read(get_run_batch(table, run_stamp))
        return batch_df.select(
            F.col(batch_df.columns[0]).alias("row_id"),
            CREATED_AT,
            UPDATED_AT,
            INGESTED_AT,
        )

    timestamp_fields = ", ".join(
        f"{name} timestamp_ntz" for name in (CREATED_AT, UPDATED_AT, INGESTED_AT)
    )
    return _per_bronze_table(
        warehouse, f"row_id bigint, {timestamp_fields}", read_run_batch
    )


def _get_bronze_table_stats(warehouse: Warehouse) -> DataFrame:
    def compute_stats(table: TableSnapshot) -> DataFrame:
        return warehouse.read(table).agg(
            F.count("*").alias("rows_after"),
            F.count_distinct(table.schema.names[0]).alias("ids_after"),
            F.max(INGESTED_AT).alias("watermark_after"),
        )

    return _per_bronze_table(
        warehouse,
        "rows_after bigint, ids_after bigint, watermark_after timestamp_ntz",
        compute_stats,
    )
