"""Pro rata allocation of order amounts to line items, so that product totals reconcile with daily totals."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import AMOUNT_TYPE, line_cost
from smeltery.model import ITEM_ORDER, ITEM_PRODUCT
from smeltery.operators.frames import union_all
from smeltery.operators.ranking import with_rank_per_key
from smeltery.reports.facts import (
    get_ordered_items,
    get_priced_products,
    get_valid_orders,
)
from smeltery.session import materialize
from smeltery.sources.bronze import Bronze

FACT_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_id",
    "order_date",
    "product_id",
    "quantity",
    "total_item_cost",
]


def build_sales_fact(bronze: Bronze) -> DataFrame:
    """Return the line items of valid orders, each with an ``allocated_amount`` proportional to its cost.

    Uses the largest remainder method so that allocations sum to the order amount: shares are rounded
    down to cents, and the leftover cents go to the largest remainders, with ties broken by lowest item id.
    An order without line items produces one row with null item columns.
    """
    priced_items = bronze.join(
        get_ordered_items(bronze), ITEM_PRODUCT, get_priced_products(bronze)
    )
    item_cost = line_cost("quantity", "price").alias("total_item_cost")
    line_items = materialize(
        priced_items.select(
            "order_item_id", "order_id", "product_id", "quantity", item_cost
        )
    )
    order_costs = line_items.groupBy("order_id").agg(
        F.sum(_to_cents("total_item_cost")).alias("order_cost")
    )
    valid_orders = get_valid_orders(bronze).select(
        "order_id", "customer_id", "order_date", "amount"
    )
    orders = materialize(valid_orders.join(order_costs, "order_id", "left"))

    numerator = _to_cents("amount") * _to_cents("total_item_cost")
    share_columns = {
        "share": F.call_function("div", numerator, F.col("order_cost")),
        "remainder": numerator % F.col("order_cost"),
    }
    shares = materialize(
        bronze.join(line_items, ITEM_ORDER, orders).withColumns(share_columns)
    )
    leftover_cents = shares.groupBy("order_id").agg(
        (F.max(_to_cents("amount")) - F.sum("share")).alias("leftover")
    )
    ranked = with_rank_per_key(
        shares, "order_id", [F.desc("remainder"), "order_item_id"]
    )
    allocated_cents = F.col("share") + (F.col("rank") <= F.col("leftover")).cast("int")
    allocated = bronze.join(ranked, ITEM_ORDER, leftover_cents).withColumn(
        "amount", allocated_cents * F.lit(Decimal("0.01"))
    )

    fact_rows = union_all([allocated, orders.where(F.isnull("order_cost"))])
    return fact_rows.select(
        *FACT_COLUMNS, F.col("amount").cast(AMOUNT_TYPE).alias("allocated_amount")
    )


def _to_cents(column: str) -> Column:
    return (F.col(column) * 100).cast("decimal(20,0)")
