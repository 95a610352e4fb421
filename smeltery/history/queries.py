"""History jobs that run against a directory of exported tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.history import as_of, changes, loads
from smeltery.lake.warehouse import Warehouse
from smeltery.model import INGESTED_AT
from smeltery.plans import gold, silver
from smeltery.sources.bronze import Bronze


def load_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, new keys and late-arriving rows in each load of each bronze table."""
    return loads.load_audit(Bronze.in_folder(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of ingestion delays for each table."""
    return Bronze.in_folder(spark, data_dir).per_table(loads.arrival_delays)


def stamp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row versions per table whose update timestamp is missing, invalid or unchanged after an update."""
    return Bronze.in_folder(spark, data_dir).per_table(loads.stamp_anomalies)


def daily_sales_restatements(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Publish daily sales as of ``since``, republish with current data, and return the restated days."""
    warehouse = Warehouse.scratch(spark)
    bronze = Bronze.in_folder(spark, data_dir)
    table_name = "gold.daily_sales"
    for snapshot in (bronze.loaded_before(since), bronze):
        warehouse.replace(
            table_name,
            gold.daily_sales_summary(silver.orders(snapshot.current(), counted=True)),
        )
    previous_df = warehouse.read(warehouse.require(table_name, release=1))
    current_df = warehouse.read(table_name)
    return changes.find_restatements(
        previous_df, current_df, "order_date", ["total_orders", "total_sales"]
    )


def table_version_diff(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return the rows added to or removed from the current orders by loads at or after ``since``."""
    bronze = Bronze.in_folder(spark, data_dir)
    old_df, new_df = (
        snapshot.current().orders.drop(INGESTED_AT)
        for snapshot in (bronze.loaded_before(since), bronze)
    )
    return changes.diff_tables(old_df, new_df)


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of order inserts and updates, including the changed columns."""
    return changes.order_changes(Bronze.in_folder(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension as an SCD Type 2 table."""
    history_df = changes.customer_history(Bronze.in_folder(spark, data_dir))
    return Warehouse.scratch(spark).replace("silver.customer_history", history_df)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product price history as an SCD Type 2 table."""
    history_df = changes.price_history(Bronze.in_folder(spark, data_dir))
    return Warehouse.scratch(spark).replace("silver.product_price_history", history_df)


def sales_as_of_loads(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 4, 1),
    last: date = date(2025, 6, 1),
) -> DataFrame:
    """Return point-in-time monthly sales, using the data ingested before the start of each month."""
    return as_of.sales_by_snapshot(Bronze.in_folder(spark, data_dir), first, last)


def item_cost_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order item's cost from the price in effect when the item was created."""
    return as_of.item_costs_at_order_time(Bronze.in_folder(spark, data_dir))
