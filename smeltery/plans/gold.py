"""Gold tables built from the silver layer: customer lifetime value, product sales and daily sales.

Orders and items are pre-aggregated by customer or product, so a skewed key such as a guest account
or best seller is a single row in the dimension join. If silver has several rows with the same ID
and name, the totals are multiplied by that row count to match the fan-out of a row-level join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import TOTAL_TYPE, average, total
from smeltery.plans.silver import get_row_weight


def customer_ltv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return total spend, order count, and first and latest order dates per customer ID and cleaned name."""
    customer_totals = orders.groupBy("customer_id").agg(
        total(F.col("amount") * get_row_weight(orders)).alias("spent"),
        F.sum(get_row_weight(orders)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
    )
    return _join_names_to_totals(customers, customer_totals, "customer_id").select(
        "customer_id",
        F.col("cleaned_name").alias("customer_name"),
        (F.col("spent") * F.col("versions")).cast(TOTAL_TYPE).alias("total_spent"),
        (F.col("orders") * F.col("versions")).alias("total_orders"),
        "first_order_date",
        "most_recent_order_date",
    )


def product_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return quantity sold and revenue per product ID and cleaned name."""
    product_totals = items.groupBy("product_id").agg(
        F.sum(F.col("quantity") * get_row_weight(items)).alias("quantity"),
        total(F.col("total_item_cost") * get_row_weight(items)).alias("revenue"),
    )
    return _join_names_to_totals(products, product_totals, "product_id").select(
        "product_id",
        F.col("cleaned_name").alias("product_name"),
        (F.col("quantity") * F.col("versions")).alias("total_quantity_sold"),
        (F.col("revenue") * F.col("versions")).cast(TOTAL_TYPE).alias("total_revenue"),
    )


def daily_sales_summary(orders: DataFrame) -> DataFrame:
    """Return order count, total sales and average order value per order date, including null dates."""
    daily_totals = orders.groupBy("order_date").agg(
        F.sum(get_row_weight(orders)).alias("total_orders"),
        total(F.col("amount") * get_row_weight(orders)).alias("total_sales"),
    )
    return with_avg_order_value(daily_totals)


def with_avg_order_value(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_order_value", average("total_sales", "total_orders"))


def _join_names_to_totals(
    dimension_df: DataFrame, totals: DataFrame, join_key: str
) -> DataFrame:
    version_counts = dimension_df.groupBy("cleaned_name", join_key).agg(
        F.count("*").alias("versions")
    )
    return version_counts.join(totals, join_key)
