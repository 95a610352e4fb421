"""DuckDB SQL that defines the expected results of the history queries."""

from smeltery.plans.sql import CURRENT_DAILY_SALES, DAILY_SALES_AT_YEAR_START
from smeltery.sql import clean_text, current, truncate_to_month, per_table, state, total


def _build_scd2_sql(table: str, key: str, tracked_columns: str) -> str:
    return f"""
        WITH versions AS (
            SELECT *, struct_pack({tracked_columns}) AS state FROM {table} WHERE updated_at IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key}, updated_at ORDER BY ingestion_timestamp DESC) = 1
        ), starts AS (
            FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {key} ORDER BY updated_at)
        )
        SELECT {key}, CAST(row_number() OVER periods AS INT) AS version_number, {tracked_columns},
            updated_at AS valid_from, lead(updated_at) OVER periods AS valid_to, valid_to IS NULL AS is_current
        FROM starts WINDOW periods AS (PARTITION BY {key} ORDER BY updated_at)
    """


ARRIVAL_DELAYS = per_table(lambda table, key: f"""
        SELECT CAST(date_diff('day', CAST(updated_at AS DATE), CAST(arrived AS DATE)) AS INT) AS delay_days,
            count(*) AS version_count
        FROM (SELECT updated_at, min(ingestion_timestamp) AS arrived FROM bronze_{table} GROUP BY {key}, updated_at)
        GROUP BY delay_days
    """)

TIMESTAMP_ANOMALIES = per_table(lambda table, key: f"""
        SELECT count(*) AS version_count, count(*) - count(updated_at) AS unstamped,
            count(*) FILTER (before_creation) AS stamped_before_creation, count(*) FILTER (ahead) AS stamped_ahead,
            count(*) FILTER (states > 1) AS changed_silently
        FROM (
            SELECT updated_at, bool_or(updated_at < created_at) AS before_creation,
                bool_or(updated_at > ingestion_timestamp) AS ahead, count(DISTINCT {state(table)}) AS states
            FROM bronze_{table} GROUP BY {key}, updated_at
        )
    """)

RESTATED_DAYS = f"""
    SELECT b.order_date, b.total_orders AS total_orders_before, a.total_orders AS total_orders_after,
        b.total_sales AS total_sales_before, a.total_sales AS total_sales_after
    FROM ({DAILY_SALES_AT_YEAR_START}) b
    LEFT JOIN ({CURRENT_DAILY_SALES}) a ON a.order_date IS NOT DISTINCT FROM b.order_date
    WHERE a.total_orders IS DISTINCT FROM b.total_orders OR a.total_sales IS DISTINCT FROM b.total_sales
"""

LOAD_AUDIT = per_table(lambda table, key: f"""
        SELECT ingestion_timestamp, previous_load, count(*) AS row_count, count(DISTINCT {key}) AS id_count,
            count(DISTINCT {key}) FILTER (ingestion_timestamp = first_load) AS new_ids,
            count(previous_load) FILTER (updated_at IS NULL OR updated_at <= previous_load) AS late_rows
        FROM (SELECT *, min(ingestion_timestamp) OVER (PARTITION BY {key}) AS first_load FROM bronze_{table})
        JOIN (
            SELECT ingestion_timestamp, lag(ingestion_timestamp) OVER (ORDER BY ingestion_timestamp) AS previous_load
            FROM bronze_{table} GROUP BY ingestion_timestamp
        ) USING (ingestion_timestamp)
        GROUP BY ingestion_timestamp, previous_load
    """)

ORDERS_CHANGED_THIS_YEAR = f"""
    WITH old AS (SELECT * EXCLUDE (ingestion_timestamp) FROM {current("orders", "ingestion_timestamp < '2025-01-01'")}),
        new AS (SELECT * EXCLUDE (ingestion_timestamp) FROM {current("orders")})
    SELECT 'removed' AS side, * FROM (FROM old EXCEPT FROM new)
    UNION ALL SELECT 'added', * FROM (FROM new EXCEPT FROM old)
"""

ORDER_CHANGES = """
    WITH compared AS (
        SELECT *, row_number() OVER loads AS place, lag(amount) OVER loads AS previous_amount, concat_ws(',',
            if(amount IS DISTINCT FROM lag(amount) OVER loads, 'amount', NULL),
            if(customer_id IS DISTINCT FROM lag(customer_id) OVER loads, 'customer_id', NULL),
            if(order_date IS DISTINCT FROM lag(order_date) OVER loads, 'order_date', NULL)) AS differing
        FROM (SELECT DISTINCT * FROM bronze_orders)
        WINDOW loads AS (PARTITION BY order_id ORDER BY ingestion_timestamp)
    )
    SELECT order_id, ingestion_timestamp, if(place = 1, 'insert', 'update') AS change_type, customer_id, order_date,
        amount, previous_amount, if(place = 1, NULL, differing) AS changed_columns
    FROM compared WHERE place = 1 OR differing <> ''
"""

CUSTOMER_HISTORY = _build_scd2_sql(
    f"(SELECT *, {clean_text('name')} AS cleaned_name, {clean_text('email')} AS cleaned_email FROM bronze_customers)",
    "customer_id",
    "cleaned_name, cleaned_email",
)

PRICE_HISTORY = _build_scd2_sql("bronze_products", "product_id", "price")

SALES_BY_SNAPSHOT = f"""
    SELECT CAST(snapshot AS DATE) AS snapshot_date, {truncate_to_month("order_date")} AS order_month, count(*) AS total_orders,
        {total("amount")} AS total_sales
    FROM (
        FROM bronze_orders
        JOIN generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) s(snapshot)
            ON ingestion_timestamp < snapshot
        QUALIFY row_number() OVER (
            PARTITION BY snapshot, order_id ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC
        ) = 1
    )
    WHERE amount > 0 GROUP BY snapshot_date, order_month
"""

ITEM_COSTS_AT_ORDER_TIME = f"""
    SELECT order_item_id, i.product_id, quantity, p.updated_at AS price_since, price AS unit_price,
        CAST(CAST(quantity AS DECIMAL(20, 0)) * price AS DECIMAL(20, 2)) AS total_item_cost
    FROM {current("order_items")} i
    LEFT JOIN bronze_products p ON p.product_id = i.product_id AND p.updated_at <= i.created_at
    WHERE quantity > 0
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY p.updated_at DESC, p.ingestion_timestamp DESC) = 1
"""
