"""The silver tables: bronze rows validated, cleaned and joined to their parents.

Raw bronze includes every version and duplicate of a row, so joins fan out.
Given ``bronze.current()``, the same functions return one row per id.

A gold build that doesn't materialize silver can request the joined tables with ``counted=True``. This
drops the columns that gold doesn't use. Rows that are identical on the remaining columns are joined only
once, and the ``ROW_WEIGHT`` column holds the number of rows that each result row represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import line_cost
from smeltery.functions.text import normalize_text
from smeltery.model import (
    CREATED_AT,
    ITEM_ORDER,
    ITEM_PRODUCT,
    ORDER_CUSTOMER,
    UPDATED_AT,
    ForeignKey,
)
from smeltery.operators.skew import many_to_many_join
from smeltery.sources.bronze import Bronze

MIN_EMAIL_LENGTH = 6
ROW_WEIGHT = "copies"

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_name",
    "order_date",
    "amount",
    CREATED_AT,
    UPDATED_AT,
]
ITEM_COLUMNS = [
    "order_item_id",
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "quantity",
    "total_item_cost",
    CREATED_AT,
    UPDATED_AT,
]
WEIGHTED_ORDER_COLUMNS = ["customer_id", "order_date", "amount", ROW_WEIGHT]
WEIGHTED_ITEM_COLUMNS = ["product_id", "quantity", "total_item_cost", ROW_WEIGHT]


def is_valid_email(email: Column | str = "email") -> Column:
    """Return whether the email meets the minimum length, or null if it is null."""
    return F.length(email) >= MIN_EMAIL_LENGTH


def is_positive(column: str) -> Column:
    """Return whether an amount, price or quantity is positive, or null if it is null."""
    return F.col(column) > 0


def is_null_or_non_positive(column: str) -> Column:
    """Return whether the value is null, zero or negative. The result is never null."""
    return F.col(column).isNull() | ~is_positive(column)


def customers(bronze: Bronze) -> DataFrame:
    """Return deduplicated customers that have a valid email, with name and email normalized."""
    df = bronze.customers.where(is_valid_email()).select(
        "customer_id",
        normalize_text("name").alias("cleaned_name"),
        normalize_text("email").alias("cleaned_email"),
        CREATED_AT,
        UPDATED_AT,
    )
    return df if bronze.is_current else df.distinct()


def products(bronze: Bronze) -> DataFrame:
    """Return deduplicated products that have a positive price, with the name normalized."""
    df = bronze.products.where(is_positive("price")).select(
        "product_id",
        normalize_text("name").alias("cleaned_name"),
        "description",
        "price",
        CREATED_AT,
        UPDATED_AT,
    )
    return df if bronze.is_current else df.distinct()


def orders(bronze: Bronze, *, counted: bool = False) -> DataFrame:
    """Return orders with a positive amount, joined to every matching customer row for its raw name."""
    valid_orders = bronze.orders.where(is_positive("amount")).withColumn(
        ROW_WEIGHT, F.lit(1)
    )
    joined_df = _join_parent_rows(
        bronze, valid_orders, ORDER_CUSTOMER, [] if counted else ["name"], counted
    )
    return joined_df.withColumnRenamed("name", "customer_name").select(
        WEIGHTED_ORDER_COLUMNS if counted else ORDER_COLUMNS
    )


def order_items(bronze: Bronze, *, counted: bool = False) -> DataFrame:
    """Return items with a positive quantity, enriched with customer id, product name and total item cost."""
    valid_items = bronze.order_items.where(is_positive("quantity")).withColumn(
        ROW_WEIGHT, F.lit(1)
    )
    items_with_orders = _join_parent_rows(
        bronze, valid_items, ITEM_ORDER, [] if counted else ["customer_id"], counted
    )
    if counted:
        items_with_orders = items_with_orders.groupBy("quantity", "product_id").agg(
            F.sum(ROW_WEIGHT).alias(ROW_WEIGHT)
        )
    return (
        _join_parent_rows(
            bronze,
            items_with_orders,
            ITEM_PRODUCT,
            ["price"] if counted else ["name", "price"],
            counted,
        )
        .withColumnRenamed("name", "product_name")
        .withColumn("total_item_cost", line_cost("quantity", "price"))
        .select(WEIGHTED_ITEM_COLUMNS if counted else ITEM_COLUMNS)
    )


def get_row_weight(df: DataFrame) -> Column:
    """Return the number of silver rows that each row of ``df`` represents."""
    return F.col(ROW_WEIGHT) if ROW_WEIGHT in df.columns else F.lit(1)


def _join_parent_rows(
    bronze: Bronze,
    child_df: DataFrame,
    foreign_key: ForeignKey,
    columns: Sequence[str],
    counted: bool,
) -> DataFrame:
    """Join each child row to every matching parent row, adding the parent's ``columns``."""
    parent_df = bronze.table(foreign_key.parent).select(foreign_key.column, *columns)
    if bronze.is_current:
        return (
            bronze.join(child_df, foreign_key, parent_df)
            if columns
            else bronze.with_parent(child_df, foreign_key)
        )
    if not counted:
        return many_to_many_join(
            child_df,
            parent_df,
            foreign_key.column,
            profile=bronze.table(foreign_key.child),
        )
    parent_counts = parent_df.groupBy(parent_df.columns).agg(
        F.count("*").alias("_repeats")
    )
    joined_df = bronze.join(child_df, foreign_key, parent_counts)
    return joined_df.withColumn(ROW_WEIGHT, F.col(ROW_WEIGHT) * F.col("_repeats")).drop(
        "_repeats"
    )
