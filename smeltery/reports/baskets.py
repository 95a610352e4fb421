"""Market basket analysis: products that are frequently ordered together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.itemsets import find_frequent_itemsets
from smeltery.reports.facts import get_ordered_items
from smeltery.session import materialize
from smeltery.sources.bronze import Bronze


def build_basket_lines(bronze: Bronze) -> DataFrame:
    """Return distinct (order, product) pairs as ``basket`` and ``item``, materialized for reuse."""
    lines = get_ordered_items(bronze).select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
    return materialize(lines.dropna().distinct())


def find_frequent_product_pairs(bronze: Bronze, min_orders: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_orders`` orders; ``lift`` is the ratio of observed to expected co-occurrence."""
    lines = build_basket_lines(bronze)
    first = F.col("members")[0]
    second = F.col("members")[1]
    product_a = F.when(first["item"] < second["item"], first).otherwise(second)
    product_b = F.when(first["item"] < second["item"], second).otherwise(first)
    pairs = find_frequent_itemsets(lines, min_orders, max_size=2).select(
        product_a["item"].alias("product_a"),
        product_b["item"].alias("product_b"),
        F.col("baskets").alias("orders_together"),
        product_a["baskets"].alias("orders_a"),
        product_b["baskets"].alias("orders_b"),
    )
    total_orders = lines.agg(F.count_distinct("basket")).scalar()
    orders_together = F.col("orders_together").cast("double")
    orders_a = F.col("orders_a").cast("double")
    return pairs.withColumn(
        "lift", orders_together * total_orders / (orders_a * F.col("orders_b"))
    )


def find_frequent_product_sets(bronze: Bronze, min_orders: int = 10) -> DataFrame:
    """Return all sets of two or more products that appear together in at least ``min_orders`` orders."""
    return find_frequent_itemsets(build_basket_lines(bronze), min_orders).select(
        F.array_join(F.sort_array("members.item").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        F.size("members").alias("set_size"),
        F.col("baskets").alias("order_count"),
    )
