"""Quarantine for the bronze rows that silver builds reject, recording the rules each row failed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import true_condition_names
from smeltery.lake.warehouse import Warehouse
from smeltery.model import ITEM_ORDER, ITEM_PRODUCT, ORDER_CUSTOMER, TABLES
from smeltery.plans.silver import is_null_or_non_positive, is_valid_email
from smeltery.session import run_concurrently
from smeltery.sources.bronze import Bronze

FOREIGN_KEY_RULES = {
    "customer_unknown": ORDER_CUSTOMER,
    "order_unknown": ITEM_ORDER,
    "product_unknown": ITEM_PRODUCT,
}


def _get_value_rules(table: str) -> dict[str, Column]:
    return {
        "customers": {
            "email_missing": F.col("email").isNull(),
            "email_too_short": ~is_valid_email(),
        },
        "orders": {"amount_not_positive": is_null_or_non_positive("amount")},
        "products": {"price_not_positive": is_null_or_non_positive("price")},
        "order_items": {"quantity_not_positive": is_null_or_non_positive("quantity")},
    }[table]


def find_rejected_rows(bronze: Bronze, table: str) -> DataFrame:
    """Return the rows of a bronze table that fail validation, listing every failed rule in ``failed_rules``."""
    df = bronze.table(table)
    failure_conditions = _get_value_rules(table)
    for rule, foreign_key in FOREIGN_KEY_RULES.items():
        if foreign_key.child == table:
            df, failure_conditions[rule] = bronze.flag_parent(df, foreign_key)
    flagged_df = df.select(
        *bronze.table(table).columns,
        true_condition_names(failure_conditions).alias("failed_rules"),
    )
    return flagged_df.where(F.col("failed_rules") != "")


def write_quarantine(warehouse: Warehouse, bronze: Bronze) -> dict[str, DataFrame]:
    """Atomically replace the ``silver.quarantine_<table>`` tables and return them keyed by bronze table name."""
    staged = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.stage(
            f"silver.quarantine_{name}", find_rejected_rows(bronze, name)
        ),
        TABLES,
    )
    warehouse.publish(*staged)
    return dict(zip(TABLES, map(warehouse.read, staged)))
