"""DuckDB reference SQL for the data quality queries."""

from smeltery.model import FOREIGN_KEYS, PRIMARY_KEYS, ForeignKey
from smeltery.plans.sql import SILVER_ORDERS
from smeltery.sql import (
    VALID_ORDERS,
    clean_text,
    columns,
    current,
    truncate_to_month,
    next_load_predicate,
    per_table,
    state,
    sum_or_zero,
)


def _per_column_sql(aggregates: str) -> str:
    return per_table(
        lambda table, key: " UNION ALL ".join(
            f"SELECT '{name}' AS column_name, {aggregates} FROM (SELECT {name} AS value FROM bronze_{table})"
            for name in columns(table)
        )
    )


def _missing_parent_predicate(parent: str) -> str:
    key = PRIMARY_KEYS[parent]
    return f"({key} IS NULL OR {key} NOT IN (SELECT {key} FROM bronze_{parent}))"


def _orphans_sql(link: ForeignKey) -> str:
    return f"""
        SELECT '{link.name}' AS foreign_key, {link.column} AS missing_id, count(*) AS child_rows,
            count(DISTINCT {PRIMARY_KEYS[link.child]}) AS child_ids, min(ingestion_timestamp) AS first_seen
        FROM bronze_{link.child} WHERE {link.column} IS NOT NULL AND {_missing_parent_predicate(link.parent)}
        GROUP BY {link.column}
    """


_RULES = {
    "customers": "if(email IS NULL, 'email_missing', NULL), if(length(email) <= 5, 'email_too_short', NULL)",
    "orders": f"if(amount > 0, NULL, 'amount_not_positive'), if({_missing_parent_predicate('customers')}, 'customer_unknown', NULL)",
    "products": "if(price > 0, NULL, 'price_not_positive')",
    "order_items": f"""
        if({_missing_parent_predicate("orders")}, 'order_unknown', NULL), if({_missing_parent_predicate("products")}, 'product_unknown', NULL),
        if(quantity > 0, NULL, 'quantity_not_positive')
    """,
}

REJECTED_ROWS = per_table(lambda table, key: f"""
        FROM (SELECT {key} AS row_id, ingestion_timestamp, concat_ws(',', {_RULES[table]}) AS failed_rules
              FROM bronze_{table})
        WHERE failed_rules <> ''
    """)

NULL_COUNTS = _per_column_sql(
    "count(*) AS row_count, count(*) - count(value) AS null_count"
)

EXACT_CARDINALITIES = _per_column_sql(
    "count(value) AS value_count, count(DISTINCT value) AS distinct_values"
)

EXACT_FOREIGN_KEY_COUNTS = " UNION ALL ".join(f"""
    SELECT '{link.name}' AS foreign_key, {link.column} AS key_value, count(*) AS key_rows,
        CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
    FROM bronze_{link.child} WHERE {link.column} IS NOT NULL GROUP BY {link.column}
    """ for link in FOREIGN_KEYS)

DUPLICATE_KEYS = per_table(lambda table, key: f"""
        SELECT {key} AS row_id, count(*) AS row_count, count(DISTINCT ingestion_timestamp) AS load_count,
            count(DISTINCT {state(table)}) AS version_count
        FROM bronze_{table} GROUP BY {key} HAVING count(*) > 1
    """)

DUPLICATE_EMAILS = f"""
    SELECT {clean_text("email")} AS cleaned_email, count(*) AS customer_count, min(customer_id) AS first_customer_id,
        count(DISTINCT email) AS spelling_count
    FROM {current("customers")} WHERE cleaned_email <> ''
    GROUP BY cleaned_email HAVING count(*) > 1
"""

ORPHANS = " UNION ALL ".join(map(_orphans_sql, FOREIGN_KEYS))

TEXT_LENGTHS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS checked_values,
        count(*) FILTER (length({column}) > 255) AS too_long, CAST(max(length({column})) AS INT) AS max_length
    FROM {table}
    """
    for table, column in (
        ("bronze_customers", "name"),
        ("bronze_customers", "email"),
        ("bronze_products", "name"),
        ("product_listings", "product_name"),
    )
)

MISMATCHED_LISTINGS = f"""
    SELECT l.* EXCLUDE (id), p.price AS current_price, concat_ws(',',
        if({clean_text("category")} <> '', NULL, 'category_missing'),
        if(id IS NULL, 'id_not_a_number', NULL),
        if(p.product_id = id AND {clean_text("product_name")} IS DISTINCT FROM {clean_text("name")}, 'name_differs', NULL),
        if(p.product_id = id AND l.price IS DISTINCT FROM p.price, 'price_differs', NULL),
        if(id IS NOT NULL AND p.product_id IS NULL, 'product_unknown', NULL)) AS problems
    FROM (
        SELECT *, if(regexp_full_match(product_id, ' *[0-9]+ *'), TRY_CAST(product_id AS BIGINT), NULL) AS id
        FROM product_listings
    ) l
    LEFT JOIN {current("products")} p ON p.product_id = id
    WHERE problems <> ''
"""

PUBLISH_DECISIONS = f"""
    WITH clean AS (SELECT count(*) AS n FROM {current("orders")} WHERE NOT {_missing_parent_predicate("customers")}),
    raw AS (
        SELECT count(*) AS n,
            (SELECT count(*) FROM (SELECT 1 FROM bronze_orders GROUP BY order_id HAVING count(*) > 1)) AS repeated,
            count(*) FILTER (customer_id IS NULL) AS unnamed,
            count(*) FILTER (customer_id IS NOT NULL AND {_missing_parent_predicate("customers")}) AS orphaned
        FROM bronze_orders
    )
    SELECT 1 AS candidate, n AS candidate_rows, 0 AS repeated_ids, 0 AS null_customers, 0 AS orphan_rows,
        true AS published, n AS live_rows
    FROM clean
    UNION ALL
    SELECT 2, raw.n, repeated, unnamed, orphaned, repeated + unnamed + orphaned = 0 AS passed,
        if(passed, raw.n, clean.n)
    FROM raw, clean
"""

SOURCE_DIFFERENCES = per_table(lambda table, key: f"""
        SELECT coalesce(s.id, b.id) AS row_id,
            CASE WHEN b.id IS NULL THEN 'not_loaded' WHEN s.id IS NULL THEN 'deleted' ELSE 'changed' END AS status,
            coalesce(s.id IS NOT NULL AND {next_load_predicate(table)}, false) AS next_load_takes
        FROM (SELECT {key} AS id, updated_at, {state(table)} AS state FROM src_{table}) s
        FULL JOIN (SELECT {key} AS id, {state(table)} AS state FROM {current(table)}) b ON s.id = b.id
        WHERE s.state IS DISTINCT FROM b.state
    """)

LOOKBACK_COVERAGE = per_table(lambda table, key: f"""
        WITH offered AS (
            SELECT updated_at, (SELECT max(updated_at) FROM bronze_{table}) AS newest, NOT EXISTS (
                SELECT 1 FROM bronze_{table} b
                WHERE b.{key} = s.{key} AND b.updated_at IS NOT DISTINCT FROM s.updated_at
            ) AS is_new
            FROM src_{table} s
        )
        SELECT look_back_days, count(is_new) AS rows_read, count(*) FILTER (is_new) AS versions_found,
            (SELECT count(*) FROM offered WHERE is_new) - count(*) FILTER (is_new) AS versions_missed
        FROM unnest([0, 1, 3, 7, 14, 30, 90]) choices(look_back_days)
        LEFT JOIN offered ON newest IS NULL OR updated_at >= newest - to_days(look_back_days)
        GROUP BY look_back_days
    """)

VERSION_FANOUT = f"""
    SELECT {truncate_to_month("order_date")} AS order_month, count(raw) AS raw_orders, count(newest) AS current_orders,
        {sum_or_zero("raw")} AS raw_sales, {sum_or_zero("newest")} AS current_sales,
        raw_sales - current_sales AS excess_sales
    FROM (
        SELECT order_date, amount AS raw, NULL AS newest FROM ({SILVER_ORDERS})
        UNION ALL SELECT order_date, NULL, amount FROM {VALID_ORDERS}
    )
    GROUP BY order_month
"""

ORDER_AMOUNTS = f"""
    SELECT order_id, amount, count(quantity) AS item_count, count(quantity) - count(price) AS unpriced_items,
        {sum_or_zero("CAST(quantity AS DECIMAL(20, 0)) * price")} AS items_total, amount - items_total AS difference
    FROM {current("orders")}
    LEFT JOIN (
        SELECT order_id, quantity, price
        FROM {current("order_items")} JOIN {current("products")} USING (product_id) WHERE quantity > 0
    ) USING (order_id)
    GROUP BY order_id, amount
"""

LAYER_TOTALS = f"""
    WITH placed AS (
        SELECT order_id, amount, CASE
            WHEN row_number() OVER (
                PARTITION BY order_id ORDER BY o.updated_at DESC NULLS LAST, o.ingestion_timestamp DESC
            ) > 1 THEN 'superseded'
            WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN email IS NULL OR length(email) <= 5 THEN 'bad_email'
            ELSE 'in_lifetime_value' END AS bucket
        FROM bronze_orders o LEFT JOIN {current("customers")} c ON o.customer_id = c.customer_id
    )
    SELECT bucket, count(order_id) AS row_count, {sum_or_zero("amount")} AS total_amount
    FROM (VALUES ('superseded'), ('bad_amount'), ('unknown_customer'), ('bad_email'), ('in_lifetime_value')) b(bucket)
    LEFT JOIN placed USING (bucket) GROUP BY bucket
"""

IDENTITY_GROUPS = f"""
    WITH RECURSIVE held AS (
        SELECT DISTINCT customer_id, {clean_text("email")} AS address FROM bronze_customers WHERE length(address) > 5
    ), reach(customer_id, other) AS (
        SELECT customer_id, customer_id FROM bronze_customers
        UNION
        SELECT reach.customer_id, b.customer_id
        FROM reach JOIN held a ON a.customer_id = reach.other JOIN held b USING (address)
    )
    SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""

ROWS_PER_CUSTOMER = """
    SELECT customer_id, count(*) AS customer_rows,
        (SELECT count(*) FROM bronze_orders o WHERE o.customer_id = c.customer_id) AS order_rows,
        (SELECT count(*)
         FROM bronze_order_items JOIN (SELECT DISTINCT order_id, customer_id FROM bronze_orders) o USING (order_id)
         WHERE o.customer_id = c.customer_id) AS item_rows
    FROM bronze_customers c GROUP BY customer_id
"""
