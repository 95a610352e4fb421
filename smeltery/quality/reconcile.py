"""Reconciliation checks that find and measure discrepancies between the source, the layers and the reports."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import TOTAL_TYPE, line_cost, total_or_zero, total
from smeltery.functions.times import month_start, stamp
from smeltery.model import (
    INGESTED_AT,
    ITEM_PRODUCT,
    ORDER_CUSTOMER,
    PRIMARY_KEYS,
    UPDATED_AT,
)
from smeltery.operators.frames import get_max_value, union_with_label
from smeltery.operators.versions import get_latest_versions
from smeltery.plans import silver
from smeltery.reports.facts import get_valid_orders
from smeltery.sources.bronze import Bronze

CURRENT_BUCKETS = ("bad_amount", "unknown_customer", "bad_email", "in_lifetime_value")


def compare_with_source(
    read_source: Callable[[str], DataFrame],
    bronze: Bronze,
    compare: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    """Run ``compare(source_df, bronze_df, primary_key)`` per table and union the results, labeled by ``table_name``."""
    results = {
        name: compare(read_source(name), bronze.table(name), key)
        for name, key in PRIMARY_KEYS.items()
    }
    return union_with_label("table_name", results)


def source_differences(source: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Return the ids where a source table differs from its latest bronze versions.

    ``next_load_takes`` is false for differences that a watermark-based load will never fix.
    """
    row_struct = F.struct(*source.drop(key).columns)
    joined_df = source.select(key, row_struct.alias("source")).join(
        get_latest_versions(versions, key).select(key, row_struct.alias("lake")),
        key,
        "full",
    )
    status = (
        F.when(F.col("lake").isNull(), "not_loaded")
        .when(F.col("source").isNull(), "deleted")
        .otherwise("changed")
    )
    watermark = versions.agg(F.max(INGESTED_AT)).scalar()
    is_in_next_load = F.col("source").isNotNull() & (
        watermark.isNull() | (F.col("source")[UPDATED_AT] > watermark)
    )
    return joined_df.where(~F.col("source").eqNullSafe(F.col("lake"))).select(
        F.col(key).alias("row_id"),
        status.alias("status"),
        F.coalesce(is_in_next_load, F.lit(False)).alias("next_load_takes"),
    )


def look_back_coverage(
    source: DataFrame,
    versions: DataFrame,
    key: str,
    choices: Sequence[int] = (0, 1, 3, 7, 14, 30, 90),
) -> DataFrame:
    """Report the next load's cost and coverage for each lookback window (in days), to help choose one.

    ``rows_read`` counts the rows read from the source, ``versions_found`` those not yet stored,
    and ``versions_missed`` the unstored source versions that fall outside the window.
    """
    max_updated_at = get_max_value(versions, UPDATED_AT)
    labeled_dfs = {
        True: source.select(key, UPDATED_AT),
        False: versions.select(key, UPDATED_AT),
    }
    source_versions = (
        union_with_label("in_source", labeled_dfs)
        .groupBy(key, UPDATED_AT)
        .agg(F.max("in_source").alias("in_source"), F.min("in_source").alias("is_new"))
        .where("in_source")
    )

    def build_coverage_metrics(days: int) -> Column:
        is_in_window = F.lit(True)
        if max_updated_at is not None:
            is_in_window = F.coalesce(
                F.col(UPDATED_AT) >= stamp(max_updated_at - timedelta(days)),
                F.lit(False),
            )
        return F.struct(
            F.lit(days).alias("look_back_days"),
            F.count_if(is_in_window).alias("rows_read"),
            F.count_if(F.col("is_new") & is_in_window).alias("versions_found"),
            F.count_if(F.col("is_new") & ~is_in_window).alias("versions_missed"),
        )

    return source_versions.agg(
        F.array(*map(build_coverage_metrics, choices)).alias("outcomes")
    ).select(F.inline("outcomes"))


def measure_version_fanout(bronze: Bronze) -> DataFrame:
    """Compare monthly orders and sales across all stored versions with the totals that count each order once."""
    labeled_dfs = {
        True: silver.orders(bronze, counted=True),
        False: get_valid_orders(bronze),
    }
    is_raw = F.col("is_raw")
    monthly_totals = (
        union_with_label("is_raw", labeled_dfs)
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.zeroifnull(F.sum(silver.ROW_WEIGHT)).alias("raw_orders"),
            F.count_if(~is_raw).alias("current_orders"),
            total_or_zero(F.sum(F.col("amount") * F.col(silver.ROW_WEIGHT))).alias(
                "raw_sales"
            ),
            total_or_zero(F.sum(F.when(~is_raw, F.col("amount")))).alias(
                "current_sales"
            ),
        )
    )
    return monthly_totals.withColumn(
        "excess_sales", (F.col("raw_sales") - F.col("current_sales")).cast(TOTAL_TYPE)
    )


def reconcile_order_amounts(bronze: Bronze) -> DataFrame:
    """Compare each order's amount with the total cost of its items at current prices."""
    current = bronze.current()
    valid_items = current.order_items.where(silver.is_positive("quantity"))
    order_costs = (
        current.join(
            valid_items, ITEM_PRODUCT, current.products.select("product_id", "price")
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(F.col("price").isNull()).alias("unpriced_items"),
            total(line_cost("quantity", "price")).alias("items_total"),
        )
    )
    return current.orders.join(order_costs, "order_id", "left").select(
        "order_id",
        "amount",
        F.zeroifnull("item_count").alias("item_count"),
        F.zeroifnull("unpriced_items").alias("unpriced_items"),
        total_or_zero("items_total").alias("items_total"),
        (F.col("amount") - total_or_zero("items_total"))
        .cast(TOTAL_TYPE)
        .alias("difference"),
    )


def layer_totals(bronze: Bronze) -> DataFrame:
    """Total the bronze order rows and amounts included in customer lifetime value, and those excluded, by reason.

    Superseded totals are computed as all rows minus current rows, so those rows are never identified individually.
    """
    current = bronze.current()
    customers = current.customers.select(
        "customer_id",
        F.coalesce(silver.is_valid_email(), F.lit(False)).alias("reachable"),
    )
    bucket = (
        F.when(silver.is_null_or_non_positive("amount"), "bad_amount")
        .when(F.col("reachable").isNull(), "unknown_customer")
        .when(~F.col("reachable"), "bad_email")
        .otherwise("in_lifetime_value")
    )
    classified_orders = current.join(
        current.orders, ORDER_CUSTOMER, customers, "left"
    ).select("amount", bucket.alias("bucket"))
    combined_df = classified_orders.unionByName(
        bronze.orders.select("amount", F.lit("stored").alias("bucket"))
    )

    weights = {"superseded": F.when(F.col("bucket") == "stored", 1).otherwise(-1)}
    weights |= {name: F.when(F.col("bucket") == name, 1) for name in CURRENT_BUCKETS}
    totals = [
        F.struct(
            F.lit(name).alias("bucket"),
            F.zeroifnull(F.sum(weight)).alias("row_count"),
            total_or_zero(F.sum(weight * F.col("amount"))).alias("total_amount"),
        )
        for name, weight in weights.items()
    ]
    return combined_df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))
