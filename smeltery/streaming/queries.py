"""Run the streaming jobs by replaying exported tables in several deliveries, restarting the job for each."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.lake.warehouse import Warehouse
from smeltery.operators.frames import union_all
from smeltery.plans.marts import CUSTOMER_LTV, DAILY_SALES, PRODUCT_SALES, Mart
from smeltery.session import run_concurrently
from smeltery.sources.bronze import Bronze
from smeltery.sources.folder import read_source_table
from smeltery.streaming import layers
from smeltery.streaming.intake import intake_table_name, start_intake_monitor
from smeltery.streaming.item_orders import (
    ITEMS_WITH_ORDERS,
    join_items_to_orders,
    flush_pending_items,
)
from smeltery.streaming.replay import ReplayFeed, assign_delivery_by_load_time, replay
from smeltery.streaming.sink import Sink


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, table: str = "order_items"
) -> DataFrame:
    """Ingest a source table from a landing folder, then restart once more with no new data."""
    feed = ReplayFeed(read_source_table(spark, data_dir, table))
    sink = _create_scratch_sink(spark)
    replay([feed], lambda: layers.ingest_to_bronze(feed.stream, table, sink))
    layers.ingest_to_bronze(feed.stream, table, sink).awaitTermination()
    return sink.warehouse.read(f"bronze.{table}")


def stream_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate customers as bronze rows arrive."""
    feed = ReplayFeed(Bronze.in_folder(spark, data_dir).customers)
    sink = _create_scratch_sink(spark)
    replay([feed], lambda: layers.clean_customers(feed.stream, sink))
    return sink.warehouse.read(layers.LIVE_CUSTOMERS)


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order stream and return the union of accepted and rejected orders."""
    bronze = Bronze.in_folder(spark, data_dir)
    feed = ReplayFeed(bronze.orders)
    sink = _create_scratch_sink(spark)
    replay([feed], lambda: layers.validate_orders(feed.stream, lambda: bronze, sink))
    return sink.warehouse.read(layers.ACCEPTED_ORDERS).unionByName(
        sink.warehouse.read(layers.REJECTED_ORDERS)
    )


def stream_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each product from an out-of-order stream."""
    feed = ReplayFeed(Bronze.in_folder(spark, data_dir).products)
    sink = _create_scratch_sink(spark)
    replay(
        [feed],
        lambda: layers.upsert_latest_records(
            feed.stream, layers.LIVE_PRODUCTS, "product_id", sink
        ),
    )
    return sink.warehouse.read(layers.LIVE_PRODUCTS)


def stream_items_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items to the orders ingested within two days of them, replaying both in ingestion order."""
    bronze = Bronze.in_folder(spark, data_dir)
    sink = _create_scratch_sink(spark)
    delivery_col = assign_delivery_by_load_time(
        union_all([bronze.order_items, bronze.orders])
    )
    item_feed, order_feed = run_concurrently(
        spark,
        lambda df: ReplayFeed(df, delivery_col),
        [bronze.order_items, bronze.orders],
    )
    replay(
        [item_feed, order_feed],
        lambda: join_items_to_orders(item_feed.stream, order_feed.stream, sink),
    )
    flush_pending_items(sink.warehouse)
    return sink.warehouse.read(ITEMS_WITH_ORDERS)


def stream_daily_intake(
    spark: SparkSession, data_dir: str, table: str = "order_items"
) -> DataFrame:
    """Count a bronze table's rows per load date, regardless of arrival order."""
    feed = ReplayFeed(Bronze.in_folder(spark, data_dir).table(table))
    sink = _create_scratch_sink(spark)
    replay([feed], lambda: start_intake_monitor(feed.stream, table, sink))
    return sink.warehouse.read(intake_table_name(table))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily sales from the order stream."""
    return _replay_live_mart(spark, data_dir, DAILY_SALES)


def stream_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute customer lifetime value from the order stream."""
    return _replay_live_mart(spark, data_dir, CUSTOMER_LTV)


def stream_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute quantity and revenue per product from the item stream."""
    return _replay_live_mart(spark, data_dir, PRODUCT_SALES).drop("product_name")


def _create_scratch_sink(spark: SparkSession) -> Sink:
    return Sink(Warehouse.scratch(spark), "replay")


def _replay_live_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    bronze = Bronze.in_folder(spark, data_dir)
    feed = ReplayFeed(bronze.table(mart.facts))
    sink = _create_scratch_sink(spark)
    replay(
        [feed],
        lambda: layers.maintain_live_mart(feed.stream, mart, lambda: bronze, sink),
    )
    return sink.warehouse.read(layers.to_live_mart(mart).table)
