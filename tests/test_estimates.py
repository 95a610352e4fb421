"""Tests that sketches and samples match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest
from pyspark.sql import functions as F

from smeltery.quality import queries as quality
from smeltery.quality import sql as quality_sql
from smeltery.quality.sampling import write_customer_sample
from smeltery.reports import queries as reports
from smeltery.reports import sql as reports_sql
from smeltery.sources.bronze import Bronze
from tests.support import collect_row_counts, fetch_sql_rows


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact) -> None:
    """Assert that keys match exactly and the count in the last column is within 5% or 2, whichever is larger."""
    exact_counts = {tuple(key): count for *key, count in exact}
    assert len(estimated) == len(exact_counts)
    for *key, estimate in estimated:
        count = exact_counts[tuple(key)]
        assert abs(estimate - count) <= max(2, 0.05 * count) and (estimate == 0) == (
            count == 0
        ), key


def test_column_cardinality(spark, folder):
    estimated = quality.approx_column_cardinality(spark, folder).collect()
    assert_close_counts(
        estimated, fetch_sql_rows(quality_sql.EXACT_CARDINALITIES, folder)
    )


def test_distinct_buyers(spark, folder):
    estimated = reports.approx_distinct_buyers(spark, folder).collect()
    assert_close_counts(estimated, fetch_sql_rows(reports_sql.EXACT_BUYERS, folder))


def test_join_key_heavy_hitters(spark, folder):
    counts = fetch_sql_rows(quality_sql.EXACT_FOREIGN_KEY_COUNTS, folder)
    heavy_hitters = [
        (name, key, row_count, total)
        for name, key, row_count, total in counts
        if row_count * 100 >= total
    ]
    assert collect_row_counts(
        quality.approx_heavy_join_keys(spark, folder)
    ) == dict.fromkeys(heavy_hitters, 1)


def test_order_value_quantiles(spark, folder):
    amounts_by_month = dict(fetch_sql_rows(reports_sql.SORTED_AMOUNTS_BY_MONTH, folder))
    estimated = reports.approx_order_value_quantiles(spark, folder).collect()
    assert {row.order_month: row.total_orders for row in estimated} == {
        key: len(amounts_by_month[key]) for key in amounts_by_month
    }
    for month, count, *values in estimated:
        assert values == sorted(values) and set(values) <= set(amounts_by_month[month])
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(amounts_by_month[month], value) + 1
            max_rank = bisect_right(amounts_by_month[month], value)
            tolerance = 0.005 * count + 1
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_sample_contains_ten_percent_of_customers_with_all_their_rows(spark, folder):
    population = set(fetch_sql_rows(quality_sql.ROWS_PER_CUSTOMER, folder))
    sample = collect_row_counts(quality.customer_sample_tables(spark, folder))
    assert set(sample) <= population
    assert abs(sample.total() - len(population) / 10) <= 1.5 * sqrt(len(population)) + 1


def test_full_sample_has_exact_counts_for_every_customer(spark, at_scale, odd_dir):
    population = fetch_sql_rows(quality_sql.ROWS_PER_CUSTOMER, odd_dir)
    assert collect_row_counts(
        quality.customer_sample_tables(spark, odd_dir, fraction=1.0)
    ) == dict.fromkeys(population, 1)


def test_sample_depends_on_seed_not_row_order(spark, warehouse, small_dir):
    bronze = Bronze.in_folder(spark, small_dir)
    reordered = bronze.with_tables(
        customers=bronze.customers.orderBy(F.desc("name")).repartition(3)
    )
    baseline_sample, same_seed_sample, different_seed_sample = (
        collect_row_counts(
            write_customer_sample(warehouse, tables, 0.3, seed).customers
        )
        for tables, seed in ((bronze, 1), (reordered, 1), (bronze, 2))
    )
    assert baseline_sample == same_seed_sample != different_seed_sample
