"""DuckDB SQL that defines the expected results of the catalog and table management queries."""

from smeltery.sql import after_load, current, stored

ALL_BRONZE_PRODUCTS = "SELECT * FROM bronze_products"

ALL_LISTINGS = "SELECT * FROM product_listings"

CUSTOMERS_WITHOUT_VALUE = """
    SELECT customer_id, min(created_at) AS first_created_at,
        (SELECT count(DISTINCT order_id) FROM bronze_orders o WHERE o.customer_id = c.customer_id) AS rejected_orders
    FROM bronze_customers c
    WHERE length(email) > 5
      AND NOT EXISTS (SELECT 1 FROM bronze_orders o WHERE o.customer_id = c.customer_id AND amount > 0)
    GROUP BY customer_id
"""

ORDERS_IN_DATE_RANGE = (
    "SELECT * FROM bronze_orders WHERE order_date BETWEEN '2024-11-15' AND '2025-01-15'"
)

MERGED_ORDERS = f"""
    WITH target AS (SELECT * EXCLUDE (ingestion_timestamp) FROM {current("orders")}),
    applied AS (
        SELECT * FROM src_orders s WHERE NOT EXISTS (
            SELECT 1 FROM target t WHERE t.order_id = s.order_id AND t.updated_at > coalesce(s.updated_at, '-infinity')
        )
    )
    SELECT * FROM applied UNION ALL SELECT * FROM target ANTI JOIN applied USING (order_id)
"""

TABLE_STATS_AROUND_MERGE = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{ref}' AS ref_name, '{table}' AS table_name,
        count(*) AS row_count, max(ingestion_timestamp) AS last_load
    FROM {stored(table) if (stage, ref) == ("before_merge", "main") else after_load(table)}
    """
    for stage in ("before_merge", "after_merge")
    for ref in ("main", "branch")
    for table in ("orders", "order_items")
)

LISTINGS_BY_LOCATION = """
    SELECT 'test_table' AS table_name, *, 'schema' AS stored_under FROM product_listings WHERE available
    UNION ALL SELECT 'products', *, 'table' FROM product_listings
"""
