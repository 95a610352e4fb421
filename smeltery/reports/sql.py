"""DuckDB reference SQL for the report queries."""

from smeltery.sql import (
    ORDER_TOTALS,
    SOLD_ITEMS,
    VALID_ORDERS,
    clean_text,
    current,
    truncate_to_month,
    total,
    sum_or_zero,
)

_ITEM_TOTALS = f"CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, {total('revenue')} AS total_revenue"

_BASKET_LINES = f"""
    SELECT DISTINCT order_id, product_id FROM {current("order_items")}
    WHERE quantity > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL
"""


def _explode_periods_sql(orders: str, *levels: str) -> str:
    level_queries = (
        f"""SELECT *, '{level}', CAST(date_trunc('{level}', order_date) AS DATE)
            FROM {orders} WHERE order_date IS NOT NULL""" for level in levels
    )
    return f"(SELECT *, 'total' AS level, NULL AS period_start FROM {orders} UNION ALL {' UNION ALL '.join(level_queries)})"


SALES_BY_PERIOD = f"""
    SELECT level, period_start, {ORDER_TOTALS}, count(DISTINCT customer_id) AS buyers
    FROM {_explode_periods_sql(VALID_ORDERS, "month", "year")} GROUP BY level, period_start
"""

EXACT_BUYERS = f"""
    SELECT level, period_start, count(*) AS total_orders, count(DISTINCT customer_id) AS buyers
    FROM {_explode_periods_sql(current("orders"), "day", "month")}
    WHERE amount > 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY level, period_start
"""

SORTED_AMOUNTS_BY_MONTH = f"""
    SELECT {truncate_to_month("order_date")} AS order_month, list(amount ORDER BY amount) AS amounts
    FROM {current("orders")} WHERE amount > 0 GROUP BY order_month
"""

DAILY_TREND = f"""
    WITH orders AS {VALID_ORDERS},
    calendar AS (
        SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
        FROM orders
    ), days AS (
        SELECT order_date, count(order_id) AS total_orders, {sum_or_zero("amount")} AS total_sales
        FROM calendar LEFT JOIN orders USING (order_date) GROUP BY order_date
    )
    SELECT *, sum(total_sales) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS sales_7_days,
        sum(total_sales) OVER (PARTITION BY {truncate_to_month("order_date")} ORDER BY order_date) AS sales_month_to_date
    FROM days
"""

MONTHLY_TOP_PRODUCTS = f"""
    SELECT order_month,
        CAST(row_number() OVER (PARTITION BY order_month ORDER BY total_revenue DESC, product_id) AS INT) AS sales_rank,
        product_id, total_quantity_sold, total_revenue
    FROM (
        SELECT {truncate_to_month("order_date")} AS order_month, product_id, {_ITEM_TOTALS}
        FROM {SOLD_ITEMS} JOIN {current("orders")} USING (order_id)
        WHERE order_date IS NOT NULL GROUP BY order_month, product_id
    )
    QUALIFY sales_rank <= 10
"""

CATEGORY_SALES = f"""
    SELECT category, count(DISTINCT product_id) AS product_count, {_ITEM_TOTALS}
    FROM {SOLD_ITEMS}
    LEFT JOIN (
        SELECT TRY_CAST(product_id AS BIGINT) AS listed_id, min(nullif({clean_text("category")}, '')) AS category
        FROM product_listings WHERE regexp_full_match(product_id, ' *[0-9]+ *') GROUP BY listed_id
    ) ON listed_id = product_id
    GROUP BY category
"""

ABC_CLASSES = f"""
    SELECT *, row_number() OVER best AS revenue_rank, sum(total_revenue) OVER best AS cumulative_revenue,
        CASE WHEN (cumulative_revenue - total_revenue) * 100 < sum(total_revenue) OVER () * 80 THEN 'A'
             WHEN (cumulative_revenue - total_revenue) * 100 < sum(total_revenue) OVER () * 95 THEN 'B'
             ELSE 'C' END AS revenue_class
    FROM (SELECT product_id, {total("revenue")} AS total_revenue FROM {SOLD_ITEMS} GROUP BY product_id)
    WINDOW best AS (ORDER BY total_revenue DESC, product_id)
"""

COHORT_VALUE = f"""
    WITH orders AS (
        SELECT *, {truncate_to_month("min(order_date) OVER (PARTITION BY customer_id)")} AS cohort_month,
            CAST(date_diff('month', cohort_month, order_date) AS INT) AS months_since
        FROM {VALID_ORDERS} WHERE order_date IS NOT NULL
    )
    SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
        {total("amount")} AS total_sales,
        sum(sum(amount)) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_sales
    FROM orders
    JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY 1) USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_size
"""

RFM_METRICS = f"""
    SELECT customer_id, CAST(DATE '2025-06-01' - max(order_date) AS INT) AS recency_days, count(*) AS total_orders,
        {total("amount")} AS total_spent
    FROM {VALID_ORDERS} WHERE order_date < '2025-06-01' GROUP BY customer_id
"""

RFM_SCORES = f"""
    SELECT *,
        CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT) AS recency_score,
        CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
        CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INT) AS monetary_score
    FROM ({RFM_METRICS})
"""

PRODUCT_PAIRS = f"""
    WITH lines AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM ({_BASKET_LINES}))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
        a.orders AS orders_a, b.orders AS orders_b,
        count(*) * (SELECT count(DISTINCT order_id) FROM lines) / (a.orders * b.orders) AS lift
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY product_a, product_b, orders_a, orders_b HAVING count(*) >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE lines AS ({_BASKET_LINES}),
    found(order_id, products) AS (
        SELECT order_id, [product_id] FROM lines
        UNION ALL
        SELECT order_id, list_append(products, product_id) AS grown
        FROM found JOIN lines USING (order_id) WHERE product_id > products[-1]
        QUALIFY count(*) OVER (PARTITION BY grown) >= 10
    )
    SELECT array_to_string(products, ',') AS product_ids, CAST(len(products) AS INT) AS set_size,
        count(*) AS order_count
    FROM found WHERE len(products) > 1 GROUP BY products
"""

SALES_LINES = f"""
    WITH lines AS (
        SELECT order_id, order_item_id, product_id, quantity, CAST(price * 100 AS HUGEINT) * quantity AS cost
        FROM {current("order_items")} JOIN {current("products")} USING (product_id)
        WHERE quantity > 0 AND price > 0
    ), shares AS (
        SELECT *, CAST(amount * 100 AS HUGEINT) AS cents, sum(cost) OVER (PARTITION BY order_id) AS order_cost
        FROM {VALID_ORDERS} LEFT JOIN lines USING (order_id)
    ), placed AS (
        SELECT *, cents - sum(cents * cost // order_cost) OVER (PARTITION BY order_id) AS leftover,
            row_number() OVER (PARTITION BY order_id ORDER BY cents * cost % order_cost DESC, order_item_id) AS place
        FROM shares
    )
    SELECT order_id, order_item_id, customer_id, order_date, product_id, quantity,
        CAST(cost * 0.01 AS DECIMAL(20, 2)) AS total_item_cost,
        CAST(coalesce(cents * cost // order_cost + if(place <= leftover, 1, 0), cents) * 0.01 AS DECIMAL(10, 2))
            AS allocated_amount
    FROM placed
"""
