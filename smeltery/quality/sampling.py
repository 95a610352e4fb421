"""Referentially consistent test samples: a fraction of customers with all their orders and items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.lake.warehouse import Warehouse
from smeltery.model import ITEM_ORDER, ORDER_CUSTOMER
from smeltery.operators.frames import union_all
from smeltery.operators.skew import skew_join
from smeltery.sources.bronze import Bronze


def _is_sampled(fraction: float, seed: int) -> Column:
    """Return a sampling predicate that hashes only the customer id and seed, so it is stable across tables and retries."""
    customer_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("customer_id").cast("bigint")), 11
    )
    return customer_hash < int(fraction * 2**53)


def write_customer_sample(
    warehouse: Warehouse, bronze: Bronze, fraction: float = 0.1, seed: int = 0
) -> Bronze:
    """Replace ``silver.sample_customers``, ``sample_orders`` and ``sample_order_items`` in a single publish."""
    sample_filter = _is_sampled(fraction, seed)
    sample = bronze.with_tables(
        customers=bronze.customers.where(sample_filter),
        orders=bronze.orders.where(sample_filter),
    )
    staged_customers = warehouse.stage("silver.sample_customers", sample.customers)
    sample = sample.with_tables(customers=warehouse.read(staged_customers))
    staged_orders = warehouse.stage(
        "silver.sample_orders", sample.with_parent(sample.orders, ORDER_CUSTOMER)
    )
    sample = sample.with_tables(orders=warehouse.read(staged_orders))
    staged_items = warehouse.stage(
        "silver.sample_order_items", sample.with_parent(sample.order_items, ITEM_ORDER)
    )
    warehouse.publish(staged_customers, staged_orders, staged_items)
    return sample.with_tables(order_items=warehouse.read(staged_items))


def count_rows_per_customer(bronze: Bronze) -> DataFrame:
    """Count the customer, order and order item rows for each customer."""
    customer_counts = bronze.customers.groupBy("customer_id").agg(
        F.count("*").alias("customer_rows")
    )
    order_counts = bronze.orders.groupBy("customer_id", "order_id").agg(
        F.count("*").alias("order_rows")
    )
    item_counts = bronze.order_items.groupBy("order_id").agg(
        F.count("*").alias("item_rows")
    )
    counts = union_all(
        [
            customer_counts,
            skew_join(
                order_counts, item_counts, "order_id", "left", profile=bronze.orders
            ),
        ]
    )
    count_columns = ("customer_rows", "order_rows", "item_rows")
    return counts.groupBy("customer_id").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )
