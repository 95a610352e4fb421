"""Shared SQL fragments for the DuckDB reference queries in each package's ``sql`` module.

The reference queries define the expected results as simply as possible, over views named after the
exported tables. They are only used by the tests, which compare the Spark results against them.
"""

import re
from collections.abc import Callable

from smeltery.model import BRONZE_SCHEMAS, PRIMARY_KEYS

RUN_TIMESTAMP = "TIMESTAMP '2025-07-01 02:00:00'"


def clean_text(expr: str) -> str:
    return f"lower(trim({expr}, ' ' || chr(9) || chr(10) || chr(13) || chr(12)))"


def total(expr: str) -> str:
    return f"CAST(sum({expr}) AS DECIMAL(38, 2))"


def sum_or_zero(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(38, 2))"


def truncate_to_month(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


def columns(table: str) -> list[str]:
    return re.findall(r"(\w+) \w", BRONZE_SCHEMAS[table])


def state(table: str) -> str:
    """Pack a row's source columns into a struct for null-safe comparison."""
    return f"struct_pack({', '.join(columns(table)[:-1])})"


def stored(table: str) -> str:
    return f"(SELECT * FROM bronze_{table})"


def current(table: str, where: str = "true") -> str:
    return f"""(
        SELECT * FROM bronze_{table} WHERE {where}
        QUALIFY row_number() OVER (
            PARTITION BY {PRIMARY_KEYS[table]} ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC
        ) = 1
    )"""


def next_load_predicate(table: str, updated_at: str = "updated_at") -> str:
    return f"""(
        {updated_at} > (SELECT max(ingestion_timestamp) FROM bronze_{table})
        OR NOT EXISTS (SELECT 1 FROM bronze_{table})
    )"""


def next_batch_sql(table: str) -> str:
    return f"(SELECT *, {RUN_TIMESTAMP} AS ingestion_timestamp FROM src_{table} WHERE {next_load_predicate(table)})"


def after_load(table: str) -> str:
    return f"(SELECT * FROM bronze_{table} UNION ALL SELECT * FROM {next_batch_sql(table)})"


def per_table(build_query: Callable[[str, str], str]) -> str:
    """Union ``build_query(table, key)`` over the four tables, adding a ``table_name`` column."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, * FROM ({build_query(table, key)})"
        for table, key in PRIMARY_KEYS.items()
    )


ORDER_TOTALS = f"""
    count(*) AS total_orders,
    {total("amount")} AS total_sales,
    CAST((CAST(sum(amount) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(10, 2)) AS avg_order_value
"""

VALID_ORDERS = f"""(
    SELECT * FROM {current("orders")}
    WHERE amount > 0 AND customer_id IN (SELECT customer_id FROM bronze_customers)
)"""

SOLD_ITEMS = f"""(
    SELECT order_id, product_id, quantity, CAST(quantity AS DECIMAL(20, 0)) * price AS revenue
    FROM {current("order_items")} JOIN {current("products")} USING (product_id)
    WHERE quantity > 0 AND price > 0 AND order_id IN (SELECT order_id FROM bronze_orders)
)"""
