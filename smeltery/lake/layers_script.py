"""A Spark SQL script that builds the silver and gold layers, for users who prefer to define them in SQL.

The template placeholders are ``prefix``, ``silver_location`` and ``gold_location``. Both locations must be quoted.
"""

LAYERS_SCRIPT = r"""
    CREATE SCHEMA IF NOT EXISTS {prefix}silver LOCATION {silver_location};
    CREATE SCHEMA IF NOT EXISTS {prefix}gold LOCATION {gold_location};

    -- Strips padding; the two capitals would otherwise not be lower-cased letter by letter.
    CREATE OR REPLACE TEMPORARY FUNCTION cleaned(raw STRING) RETURNS STRING
    RETURN lower(translate(btrim(raw, concat(' \t\n\r', char(12))), 'İΣ', 'iσ'));

    USE {prefix}bronze;

    CREATE TABLE {prefix}silver.silver_customers USING parquet AS
    SELECT DISTINCT customer_id, cleaned(name) AS cleaned_name, cleaned(email) AS cleaned_email, created_at, updated_at
    FROM customers WHERE length(email) >= 6;

    CREATE TABLE {prefix}silver.silver_products USING parquet AS
    SELECT DISTINCT product_id, cleaned(name) AS cleaned_name, description, price, created_at, updated_at
    FROM products WHERE price > 0;

    /* Both sides of these joins come straight from a scan, so adaptive execution splits their hot keys. */
    CREATE TABLE {prefix}silver.silver_orders USING parquet AS
    WITH buyers (customer_id, customer_name) AS (SELECT customer_id, name FROM customers)
    SELECT order_id, customer_id, customer_name, order_date, amount, created_at, updated_at
    FROM orders JOIN buyers USING (customer_id) WHERE amount > 0;

    CREATE TABLE {prefix}silver.silver_order_items USING parquet AS
    WITH buyers AS (SELECT order_id, customer_id FROM orders),
        prices (product_id, product_name, price) AS (SELECT product_id, name, price FROM products)
    SELECT order_item_id, order_id, customer_id, product_id, product_name, quantity,
        CAST(quantity * price AS DECIMAL(20, 2)) AS total_item_cost, created_at, updated_at
    FROM order_items JOIN buyers USING (order_id) JOIN prices USING (product_id) WHERE quantity > 0;

    USE {prefix}silver;

    -- Sales are summed before they meet the names; each of an id's versions then counts all of them.
    CREATE TABLE {prefix}gold.gold_customer_ltv USING parquet AS
    WITH names (customer_id, customer_name, versions) AS (
        SELECT customer_id, cleaned_name, count(*) FROM silver_customers GROUP BY ALL
    ), spending (customer_id, spent, orders, first_order_date, most_recent_order_date) AS (
        SELECT customer_id, sum(amount), count(*), min(order_date), max(order_date) FROM silver_orders GROUP BY ALL
    )
    SELECT customer_id, customer_name, CAST(versions * spent AS DECIMAL(38, 2)) AS total_spent,
        versions * orders AS total_orders, first_order_date, most_recent_order_date
    FROM names JOIN spending USING (customer_id);

    CREATE TABLE {prefix}gold.gold_product_sales USING parquet AS
    WITH names (product_id, product_name, versions) AS (
        SELECT product_id, cleaned_name, count(*) FROM silver_products GROUP BY ALL
    ), sales (product_id, units, revenue) AS (
        SELECT product_id, sum(quantity), sum(total_item_cost) FROM silver_order_items GROUP BY ALL
    )
    SELECT product_id, product_name, versions * units AS total_quantity_sold,
        CAST(versions * revenue AS DECIMAL(38, 2)) AS total_revenue
    FROM names JOIN sales USING (product_id);

    -- Whole-number division rounds the average half up, once.
    CREATE TABLE {prefix}gold.gold_daily_sales_summary USING parquet AS
    SELECT order_date, count(*) AS total_orders, CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales,
        CAST((sum(amount) * 200 + count(*)) DIV (2 * count(*)) * 0.01 AS DECIMAL(10, 2)) AS avg_order_value
    FROM silver_orders GROUP BY ALL;
"""
