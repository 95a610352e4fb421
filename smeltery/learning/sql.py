"""DuckDB SQL for the ground-truth values reported alongside model predictions."""

from smeltery.sql import VALID_ORDERS, clean_text, current, total, sum_or_zero

CUSTOMER_OUTCOMES = f"""
    SELECT customer_id, CAST(-max(if(day < 0, day, NULL)) AS INT) AS recency_days,
        bool_or(day BETWEEN 0 AND 89) AS bought_again, {total("if(day < 0, amount, NULL)")} AS past_spent,
        {sum_or_zero("if(day BETWEEN 0 AND 89, amount, NULL)")} AS actual_spent
    FROM (SELECT *, order_date - DATE '2025-03-01' AS day FROM {VALID_ORDERS})
    GROUP BY customer_id HAVING min(day) < 0
"""

ORDERS_PER_DAY = (
    f"SELECT order_date, count(*) AS orders FROM {VALID_ORDERS} GROUP BY order_date"
)

PRODUCT_LABELS = f"""
    SELECT product_id, listed_category,
        coalesce(listed_category IS NOT NULL AND created_at < '2024-07-01', false) AS is_example
    FROM {current("products")}
    LEFT JOIN (
        SELECT product_id AS listed_id, min(nullif({clean_text("category")}, '')) AS listed_category
        FROM product_listings GROUP BY listed_id
    ) ON listed_id = CAST(product_id AS VARCHAR)
"""

PURCHASES = f"""
    SELECT customer_id, product_id, min(order_date) AS first_ordered
    FROM {current("order_items")} JOIN {current("orders")} USING (order_id)
    WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_id, product_id
"""
