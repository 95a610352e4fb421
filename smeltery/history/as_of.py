"""Point-in-time queries, by ingestion time or source event time."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import line_cost, total
from smeltery.functions.times import month_start
from smeltery.model import CREATED_AT, INGESTED_AT, UPDATED_AT
from smeltery.operators.as_of import as_of_join
from smeltery.operators.skew import aggregate_with_shared_shuffle
from smeltery.operators.versions import VERSION_ORDER, get_latest_versions
from smeltery.plans.silver import is_positive
from smeltery.sources.bronze import Bronze


def sales_by_snapshot(bronze: Bronze, start_date: date, end_date: date) -> DataFrame:
    """Compute monthly sales from the data ingested before each month from ``start_date`` to ``end_date``.

    To avoid duplicating orders per snapshot, each version is assigned the range of snapshots in which it is
    the latest. Versions are aggregated by range, and only the aggregates are exploded into snapshots.
    """
    start_date = start_date.replace(day=1)
    end_date = end_date.replace(day=1)
    first_snapshot = F.greatest(
        F.add_months(month_start(F.col(INGESTED_AT).cast("date")), 1), F.lit(start_date)
    )
    visible_df = bronze.orders.withColumn("seen_from", first_snapshot).where(
        F.col("seen_from") <= end_date
    )
    # Deduplicate to one row per order and snapshot to bound the size of the window partitions below.
    latest_df = aggregate_with_shared_shuffle(
        visible_df,
        "order_id",
        lambda df: get_latest_versions(df, ["order_id", "seen_from"]),
    )

    order_window = Window.partitionBy("order_id").orderBy("seen_from")
    ranges_df = latest_df.select(
        "seen_from",
        F.coalesce(
            F.add_months(F.lead("seen_from").over(order_window), -1), F.lit(end_date)
        ).alias("seen_until"),
        F.max(F.struct(*VERSION_ORDER, "order_date", "amount"))
        .over(order_window)
        .alias("newest"),
    )
    range_totals_df = (
        ranges_df.where(is_positive("newest.amount"))
        .groupBy(
            "seen_from",
            "seen_until",
            month_start("newest.order_date").alias("order_month"),
        )
        .agg(F.count("*").alias("orders"), total("newest.amount").alias("sales"))
    )
    snapshot_dates = F.explode(
        F.sequence("seen_from", "seen_until", F.make_ym_interval(months=F.lit(1)))
    )
    return (
        range_totals_df.withColumn("snapshot_date", snapshot_dates)
        .groupBy("snapshot_date", "order_month")
        .agg(F.sum("orders").alias("total_orders"), total("sales").alias("total_sales"))
    )


def item_costs_at_order_time(bronze: Bronze) -> DataFrame:
    """Compute each current order item's cost using the product price as of the item's creation time."""
    items_df = bronze.current().order_items.where(is_positive("quantity"))
    priced_items_df = as_of_join(
        items_df.select("order_item_id", "product_id", "quantity", CREATED_AT),
        bronze.products.select("product_id", "price", *VERSION_ORDER),
        "product_id",
        CREATED_AT,
        profile=bronze.order_items,
    )
    return priced_items_df.select(
        "order_item_id",
        "product_id",
        "quantity",
        F.col("version")[UPDATED_AT].alias("price_since"),
        F.col("version.price").alias("unit_price"),
        line_cost("quantity", "version.price").alias("total_item_cost"),
    )
