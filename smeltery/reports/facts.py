"""Shared report inputs: valid orders and sold items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import TOTAL_TYPE, total
from smeltery.model import ITEM_ORDER, ORDER_CUSTOMER
from smeltery.plans.silver import is_positive
from smeltery.sources.bronze import Bronze


def get_paid_orders(bronze: Bronze) -> DataFrame:
    """Return current orders with a positive amount, without checking that the customer exists."""
    return bronze.current().orders.where(is_positive("amount"))


def get_valid_orders(bronze: Bronze) -> DataFrame:
    """Return paid orders whose customer exists in bronze."""
    return bronze.with_parent(get_paid_orders(bronze), ORDER_CUSTOMER)


def order_total_aggregates() -> list[Column]:
    return [F.count("*").alias("total_orders"), total("amount").alias("total_sales")]


def filter_known_customers(bronze: Bronze, customer_totals: DataFrame) -> DataFrame:
    """Filter per-customer totals of paid orders to known customers, so they cover only valid orders.

    Running the semi join after aggregation joins a few rows per customer instead of every order.
    """
    return customer_totals.join(bronze.ids("customers"), "customer_id", "left_semi")


def get_ordered_items(bronze: Bronze) -> DataFrame:
    """Return current order items with a positive quantity."""
    return bronze.current().order_items.where(is_positive("quantity"))


def get_priced_products(bronze: Bronze) -> DataFrame:
    return (
        bronze.current()
        .products.where(is_positive("price"))
        .select("product_id", "price")
    )


def aggregate_revenue(
    bronze: Bronze, items: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate quantity and revenue per priced product and ``by`` columns, summing quantities before the price join."""
    quantities = items.groupBy(*by, "product_id").agg(
        F.sum("quantity").alias("total_quantity_sold")
    )
    revenue = (F.col("total_quantity_sold") * F.col("price")).cast(TOTAL_TYPE)
    return quantities.join(get_priced_products(bronze), "product_id").select(
        *quantities.columns, revenue.alias("total_revenue")
    )


def compute_product_revenue(bronze: Bronze) -> DataFrame:
    """Compute quantity and revenue per product from items whose order exists in bronze."""
    return aggregate_revenue(
        bronze, bronze.with_parent(get_ordered_items(bronze), ITEM_ORDER)
    )
