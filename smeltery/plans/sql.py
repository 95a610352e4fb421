"""DuckDB SQL for the expected results of the load, build and repair queries."""

from collections.abc import Callable

from smeltery.model import PRIMARY_KEYS, TABLES
from smeltery.sql import (
    ORDER_TOTALS,
    RUN_TIMESTAMP,
    after_load,
    clean_text,
    current,
    next_batch_sql,
    per_table,
    stored,
    total,
)

TableResolver = Callable[[str], str]


def _customers_sql(resolve_table: TableResolver) -> str:
    return f"""
        SELECT DISTINCT customer_id, {clean_text("name")} AS cleaned_name, {clean_text("email")} AS cleaned_email,
            created_at, updated_at
        FROM {resolve_table("customers")} WHERE length(email) > 5
    """


def _products_sql(resolve_table: TableResolver) -> str:
    return f"""
        SELECT DISTINCT product_id, {clean_text("name")} AS cleaned_name, description, price, created_at, updated_at
        FROM {resolve_table("products")} WHERE price > 0
    """


def _orders_sql(resolve_table: TableResolver) -> str:
    return f"""
        SELECT order_id, customer_id, customer_name, order_date, amount, created_at, updated_at
        FROM {resolve_table("orders")}
        JOIN (SELECT customer_id, name AS customer_name FROM {resolve_table("customers")}) USING (customer_id)
        WHERE amount > 0
    """


def _order_items_sql(resolve_table: TableResolver) -> str:
    return f"""
        SELECT order_item_id, order_id, customer_id, product_id, product_name, quantity,
            CAST(CAST(quantity AS DECIMAL(20, 0)) * price AS DECIMAL(20, 2)) AS total_item_cost,
            created_at, updated_at
        FROM {resolve_table("order_items")}
        JOIN (SELECT order_id, customer_id FROM {resolve_table("orders")}) USING (order_id)
        JOIN (SELECT product_id, name AS product_name, price FROM {resolve_table("products")}) USING (product_id)
        WHERE quantity > 0
    """


def customer_ltv(resolve_table: TableResolver) -> str:
    return f"""
        SELECT customer_id, cleaned_name AS customer_name, {total("amount")} AS total_spent,
            count(*) AS total_orders, min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date
        FROM ({_customers_sql(resolve_table)}) JOIN ({_orders_sql(resolve_table)}) USING (customer_id)
        GROUP BY customer_id, cleaned_name
    """


def _product_sales_sql(resolve_table: TableResolver) -> str:
    return f"""
        SELECT product_id, cleaned_name AS product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
            {total("total_item_cost")} AS total_revenue
        FROM ({_products_sql(resolve_table)}) JOIN ({_order_items_sql(resolve_table)}) USING (product_id)
        GROUP BY product_id, cleaned_name
    """


def daily_sales(resolve_table: TableResolver) -> str:
    return f"SELECT order_date, {ORDER_TOTALS} FROM ({_orders_sql(resolve_table)}) GROUP BY order_date"


SILVER_CUSTOMERS = _customers_sql(stored)
SILVER_PRODUCTS = _products_sql(stored)
SILVER_ORDERS = _orders_sql(stored)
SILVER_ORDER_ITEMS = _order_items_sql(stored)
CUSTOMER_LTV = customer_ltv(stored)
PRODUCT_SALES = _product_sales_sql(stored)
DAILY_SALES = daily_sales(stored)

CURRENT_SILVER_CUSTOMERS = _customers_sql(current)
CURRENT_SILVER_PRODUCTS = _products_sql(current)
CURRENT_SILVER_ORDERS = _orders_sql(current)
CURRENT_SILVER_ORDER_ITEMS = _order_items_sql(current)
CURRENT_CUSTOMER_LTV = customer_ltv(current)
CURRENT_PRODUCT_SALES = _product_sales_sql(current)
CURRENT_DAILY_SALES = daily_sales(current)

DAILY_SALES_AT_YEAR_START = daily_sales(
    lambda table: current(table, "ingestion_timestamp < '2025-01-01'")
)

DAILY_SALES_WITHOUT_DELETED = daily_sales(
    lambda table: current(
        table,
        f"{PRIMARY_KEYS[table]} IN (SELECT {PRIMARY_KEYS[table]} FROM src_{table})",
    )
)

DAILY_SALES_AFTER_LOAD = daily_sales(after_load)

DAILY_SALES_AROUND_REBUILD = f"""
    SELECT 'stopped' AS stage, *
    FROM ({daily_sales(lambda table: f"(FROM bronze_{table} WHERE ingestion_timestamp < '2025-01-01')")})
    UNION ALL SELECT 'finished', * FROM ({DAILY_SALES})
"""

BUILT_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{name.split('_')[0]}' AS layer, '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "silver_customers": SILVER_CUSTOMERS,
        "silver_products": SILVER_PRODUCTS,
        "silver_orders": SILVER_ORDERS,
        "silver_order_items": SILVER_ORDER_ITEMS,
        "gold_customer_ltv": CUSTOMER_LTV,
        "gold_product_sales": PRODUCT_SALES,
        "gold_daily_sales_summary": DAILY_SALES,
    }.items()
)

FIRST_LOAD_ROWS = per_table(lambda table, key: f"""
        SELECT {key} AS row_id, created_at, updated_at, {RUN_TIMESTAMP} AS ingestion_timestamp FROM src_{table}
    """)

NEXT_LOAD_ROWS = per_table(
    lambda table, key: f"SELECT {key} AS row_id, updated_at, ingestion_timestamp FROM {next_batch_sql(table)}"
)

NEXT_LOAD_REPORT = per_table(lambda table, key: f"""
        SELECT (SELECT max(ingestion_timestamp) FROM bronze_{table}) AS watermark,
            (SELECT count(*) FROM {next_batch_sql(table)}) AS rows_appended,
            if(EXISTS {next_batch_sql(table)}, 'loaded', 'no_new_data') AS status,
            count(*) AS rows_after, count(DISTINCT {key}) AS ids_after
        FROM {after_load(table)}
    """)

LOAD_BACKLOG = per_table(lambda table, key: f"""
        SELECT (SELECT max(ingestion_timestamp) FROM bronze_{table}) AS watermark, count(*) AS rows_waiting
        FROM {next_batch_sql(table)}
    """)

CATCH_UP_OUTCOMES = per_table(lambda table, key: f"""
        WITH missed AS (
            FROM src_{table}
            EXCEPT
            SELECT * EXCLUDE (ingestion_timestamp) FROM bronze_{table}
            QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY {key}, updated_at)
        ), differing AS (
            FROM src_{table}
            EXCEPT
            SELECT * EXCLUDE (ingestion_timestamp)
            FROM (FROM bronze_{table} UNION ALL SELECT *, {RUN_TIMESTAMP} FROM missed)
            QUALIFY rank() OVER (PARTITION BY {key} ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC) = 1
        )
        SELECT {key} AS row_id, updated_at, {key} IN (SELECT {key} FROM missed) AS appended,
            {key} NOT IN (SELECT {key} FROM differing) AS is_current
        FROM (FROM missed UNION FROM differing)
    """)

CORRECTED_ORDERS = f"""
    WITH newest AS (SELECT * EXCLUDE (ingestion_timestamp) FROM {current("orders")}),
        corrections AS (FROM src_orders EXCEPT FROM newest)
    SELECT *, true AS is_corrected FROM corrections
    UNION ALL SELECT *, false FROM newest WHERE order_id NOT IN (SELECT order_id FROM corrections)
"""

# Excludes the error message, which is free-form text.
NIGHTLY_LOAD_STATUSES = f"""
    WITH sizes AS (
        SELECT 'product_listings' AS table_name, count(*) AS first_batch, NULL AS second_batch FROM product_listings
        UNION ALL
        {" UNION ALL ".join(
            f"SELECT 'src_{table}', count(*), count(*) FILTER (updated_at > {RUN_TIMESTAMP}) FROM src_{table}"
            for table in TABLES
        )}
    ), runs AS (
        SELECT 1 AS run_number, table_name, first_batch AS taken, first_batch AS rows_after FROM sizes
        UNION ALL
        SELECT 2, table_name, if(first_batch = 0, 0, second_batch), first_batch + coalesce(second_batch, 0) FROM sizes
    )
    SELECT run_number, table_name,
        CASE WHEN taken IS NULL THEN 'failed' WHEN taken > 0 THEN 'loaded' ELSE 'no_new_data' END AS status,
        coalesce(taken, 0) AS rows_appended, rows_after
    FROM runs
"""

ORDERS_AFTER_LOAD = f"SELECT * FROM {after_load('orders')}"

ORDERS_WITH_LOOKBACK = f"""
    WITH bound AS (SELECT max(updated_at) - INTERVAL 7 DAYS AS since FROM bronze_orders)
    SELECT s.*, {RUN_TIMESTAMP} AS ingestion_timestamp
    FROM src_orders s, bound
    WHERE (since IS NULL OR s.updated_at >= since) AND NOT EXISTS (
        SELECT 1 FROM bronze_orders b WHERE b.order_id = s.order_id AND b.updated_at IS NOT DISTINCT FROM s.updated_at
    )
"""

ORDERS_WITH_DEFAULT_TIMESTAMPS = f"""
    SELECT * REPLACE (coalesce(created_at, {RUN_TIMESTAMP}) AS created_at, coalesce(updated_at, {RUN_TIMESTAMP}) AS updated_at)
    FROM src_orders
"""

LATEST_ORDER_ITEMS = f"SELECT * FROM {current('order_items')}"

DEDUPLICATED_ORDER_ITEMS = """
    SELECT * EXCLUDE (state)
    FROM (SELECT DISTINCT *, struct_pack(order_id, product_id, quantity, created_at, updated_at) AS state
          FROM bronze_order_items)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_item_id ORDER BY ingestion_timestamp)
"""

ROLLBACK_REPORT = per_table(lambda table, key: f"""
        SELECT (SELECT count(*) FROM bronze_{table}) - count(*) AS rows_removed, count(*) AS rows_after,
            count(DISTINCT {key}) AS ids_after, max(ingestion_timestamp) AS watermark_after
        FROM bronze_{table} WHERE ingestion_timestamp < '2025-05-12'
    """)

ORDER_ITEMS_WITH_DELETES = f"""
    SELECT * EXCLUDE (ingestion_timestamp),
        order_item_id NOT IN (SELECT order_item_id FROM src_order_items) AS is_deleted
    FROM {current("order_items")}
"""
