"""DuckDB reference queries for the final output of streaming jobs that have no batch equivalent."""

from smeltery.plans.sql import CURRENT_PRODUCT_SALES
from smeltery.sql import current

DAILY_INTAKE = """
    WITH dated AS (SELECT *, CAST(ingestion_timestamp AS DATE) AS load_date FROM bronze_order_items), calendar AS (
        SELECT CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS load_date
        FROM dated
    )
    SELECT load_date, count(ingestion_timestamp) AS row_count,
        count(ingestion_timestamp) - count(updated_at) AS unstamped_rows, max(ingestion_timestamp) AS last_load
    FROM calendar LEFT JOIN dated USING (load_date) GROUP BY load_date
"""

LATEST_PRODUCTS = f"SELECT * FROM {current('products')}"

PRODUCT_TOTALS = f"SELECT * EXCLUDE (product_name) FROM ({CURRENT_PRODUCT_SALES})"

VALIDATED_ORDERS = f"""
    SELECT o.*, c.name AS customer_name, CASE
        WHEN amount IS NULL OR amount <= 0 THEN 'amount_not_positive'
        WHEN c.customer_id IS NULL THEN 'customer_unknown'
        ELSE 'accepted' END AS status
    FROM bronze_orders o LEFT JOIN {current("customers")} c ON o.customer_id = c.customer_id
"""

ITEMS_WITH_TIMELY_ORDERS = """
    SELECT order_item_id, i.order_id, product_id, quantity, i.ingestion_timestamp AS item_ingested_at,
        customer_id, order_date, o.ingestion_timestamp AS order_ingested_at
    FROM bronze_order_items i
    LEFT JOIN bronze_orders o ON o.order_id = i.order_id
        AND o.ingestion_timestamp BETWEEN i.ingestion_timestamp - INTERVAL 48 HOURS
                                      AND i.ingestion_timestamp + INTERVAL 48 HOURS
    WHERE quantity > 0
"""
