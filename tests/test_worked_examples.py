"""Tests for reports and reconciliations against small, hand-calculated examples. All customer data is synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

from smeltery.history.loads import load_audit
from smeltery.model import BRONZE_SCHEMAS
from smeltery.quality.quarantine import find_rejected_rows
from smeltery.quality.reconcile import layer_totals
from smeltery.reports.allocation import build_sales_fact
from smeltery.reports.customers import compute_cohort_value, compute_rfm_scores
from smeltery.reports.products import compute_abc_classes
from smeltery.sources.bronze import Bronze
from tests.support import day, create_df, collect_row_counts

EMAIL = "someone@shop.test"


def customer(key, email=EMAIL):
    return key, "Name", email, None, day(0), day(1)


def order(key, customer_id, amount, order_date=None, changed=0, loaded=1):
    decimal_amount = None if amount is None else Decimal(amount)
    updated_at = None if changed is None else day(changed)
    return key, customer_id, order_date, decimal_amount, None, updated_at, day(loaded)


def make_product_row(key, price):
    return (
        key,
        "Name",
        None,
        None if price is None else Decimal(price),
        None,
        day(0),
        day(1),
    )


def make_item_row(key, order_id, product_id, quantity=1):
    return key, order_id, product_id, quantity, None, day(0), day(1)


def shop(spark, **tables) -> Bronze:
    return Bronze(
        lambda name: create_df(spark, BRONZE_SCHEMAS[name], tables.get(name, []))
    )


def test_rfm_scores_use_minimum_rank_for_ties(spark):
    order_amounts = {1: [10], 2: [10], 3: [10], 4: [5, 6], 5: [1, 1, 50]}
    orders = [
        order(10 * key + i, key, amount, date(2025, 5, key))
        for key in order_amounts
        for i, amount in enumerate(order_amounts[key])
    ]
    scores_df = compute_rfm_scores(
        shop(spark, customers=map(customer, order_amounts), orders=orders),
        date(2025, 6, 1),
    )
    actual = sorted(scores_df.drop("total_orders", "total_spent").collect())
    assert actual == [
        (1, 31, 1, 1, 1),
        (2, 30, 2, 1, 1),
        (3, 29, 3, 1, 1),
        (4, 28, 4, 4, 4),
        (5, 27, 5, 5, 5),
    ]


def test_abc_class_ends_when_cumulative_share_equals_threshold(spark):
    prices = {1: 65, 2: 15, 3: 15, 4: 4, 5: 1}
    products = [make_product_row(*entry) for entry in prices.items()]
    items = [make_item_row(key, 1, key) for key in prices]
    classes_df = compute_abc_classes(
        shop(spark, orders=[order(1, 1, 100)], products=products, order_items=items)
    )
    actual = sorted(classes_df.drop("total_revenue").collect())
    assert actual == [
        (1, 1, 65, "A"),
        (2, 2, 80, "A"),
        (3, 3, 95, "B"),
        (4, 4, 99, "C"),
        (5, 5, 100, "C"),
    ]


def test_cohorts_count_calendar_months_across_year_boundary(spark):
    december = date(2024, 12, 1)
    purchases = [
        (1, 10, date(2024, 12, 31)),
        (1, 20, date(2025, 1, 1)),
        (2, 5, december),
        (2, 7, date(2025, 3, 31)),
    ]
    orders = [
        order(key, *row)
        for key, row in enumerate([*purchases, (2, 99, None), (3, 99, december)])
    ]
    cohorts_df = compute_cohort_value(
        shop(spark, customers=[customer(1), customer(2)], orders=orders)
    )
    assert sorted(cohorts_df.collect()) == [
        (december, 0, 2, 2, 15, 15),
        (december, 1, 2, 1, 20, 35),
        (december, 3, 2, 1, 7, 42),
    ]


def test_reconciliation_assigns_each_order_row_to_first_matching_bucket(spark):
    versions = [
        order(1, 1, 1),
        order(1, 1, 2, changed=2, loaded=3),
        order(1, 1, 2, changed=2, loaded=3),
    ]
    orders = [
        *versions,
        order(2, 9, -4),
        order(3, 1, None),
        order(4, 9, 8),
        order(5, None, 16),
        order(6, 2, 32),
    ]
    totals_df = layer_totals(
        shop(spark, customers=[customer(1), customer(2, "a@b.c")], orders=orders)
    )
    assert {bucket: tuple(metrics) for bucket, *metrics in totals_df.collect()} == {
        "superseded": (2, 3),
        "bad_amount": (2, -4),
        "unknown_customer": (2, 24),
        "bad_email": (1, 32),
        "in_lifetime_value": (1, 2),
    }


def test_quarantine_lists_all_failed_rules_and_allows_foreign_keys_to_rejected_rows(
    spark,
):
    bronze = shop(
        spark,
        customers=[customer(1, None), customer(2, "a@b.c"), customer(3, "a@b.c ")],
        orders=[order(1, 1, "0.01"), order(2, None, 0)],
        products=[make_product_row(1, None), make_product_row(2, "0.01")],
        order_items=[make_item_row(1, 2, 1), make_item_row(2, 9, None, quantity=0)],
    )
    failed_rules = {
        name: {
            row[0]: row.failed_rules
            for row in find_rejected_rows(bronze, name).collect()
        }
        for name in BRONZE_SCHEMAS
    }
    assert failed_rules == {
        "customers": {1: "email_missing", 2: "email_too_short"},
        "orders": {2: "amount_not_positive,customer_unknown"},
        "products": {1: "price_not_positive"},
        "order_items": {2: "order_unknown,product_unknown,quantity_not_positive"},
    }


def test_load_audit_counts_row_as_late_unless_updated_after_previous_load(spark):
    second_load = [
        order(key, 1, 1, changed=changed, loaded=2)
        for key, changed in [(1, 1), (1, 1), (2, None), (3, 1.5)]
    ]
    audit_df = load_audit(
        shop(spark, orders=[order(1, 1, 1, changed=None), *second_load])
    )
    assert sorted(audit_df.drop("table_name").collect()) == [
        (day(1), None, 1, 1, 1, 0),
        (day(2), day(1), 4, 3, 2, 3),
    ]


def test_allocates_leftover_cents_by_largest_remainder_including_skewed_orders(
    spark, at_scale
):
    items = [
        make_item_row(1, 1, 1, 2),
        make_item_row(2, 1, 1, 4),
        make_item_row(3, 1, 1),
        make_item_row(4, 2, 2),
    ]
    items += [make_item_row(10 + i, 3, 1) for i in range(300)]
    orders = [
        order(1, 1, "1.00"),
        order(2, 1, "9.99"),
        order(3, 1, "4.00"),
        order(4, 9, "1.00"),
    ]
    products = [make_product_row(1, "99999999.99"), make_product_row(2, 0)]
    sales_df = build_sales_fact(
        shop(
            spark,
            customers=[customer(1)],
            orders=orders,
            products=products,
            order_items=items,
        )
    )
    skewed_order_allocations = {
        10 + i: "0.02" if i < 100 else "0.01" for i in range(300)
    }
    expected = {
        1: "0.29",
        2: "0.57",
        3: "0.14",
        None: "9.99",
    } | skewed_order_allocations
    actual = collect_row_counts(sales_df.select("order_item_id", "allocated_amount"))
    assert actual == Counter((key, Decimal(amount)) for key, amount in expected.items())
