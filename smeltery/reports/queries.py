"""Entry points that run the reports on a directory of exported tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.lake.warehouse import Warehouse
from smeltery.reports import baskets, customers, products, sales
from smeltery.reports.allocation import build_sales_fact
from smeltery.sources.bronze import Bronze
from smeltery.sources.folder import read_listings

REPORT_DATE = date(2025, 6, 1)


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct buyers per month, per year and in total."""
    return sales.compute_sales_by_period(Bronze.in_folder(spark, data_dir))


def sales_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact table: one row per sold line item, with its allocated share of the order amount."""
    return Warehouse.scratch(spark).replace(
        "gold.sales_fact", build_sales_fact(Bronze.in_folder(spark, data_dir))
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales with rolling and month-to-date totals."""
    return sales.compute_daily_trend(Bronze.in_folder(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of order value per month."""
    return sales.estimate_order_value_quantiles(Bronze.in_folder(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches and use them to estimate distinct buyers per day, per month and in total."""
    sketches = sales.build_daily_buyer_sketches(Bronze.in_folder(spark, data_dir))
    return sales.estimate_buyers_from_sketches(
        Warehouse.scratch(spark).replace("gold.daily_buyer_sketches", sketches)
    )


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month."""
    return products.get_monthly_top_products(Bronze.in_folder(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sales by listing category."""
    return products.compute_category_sales(
        Bronze.in_folder(spark, data_dir), read_listings(spark, data_dir)
    )


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue rank and ABC class of every sold product."""
    return products.compute_abc_classes(Bronze.in_folder(spark, data_dir))


def customer_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity and sales for each first-order cohort."""
    return customers.compute_cohort_value(Bronze.in_folder(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return recency, frequency and monetary scores for each purchasing customer."""
    return customers.compute_rfm_scores(Bronze.in_folder(spark, data_dir), report_date)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear together in at least three orders, with their lift."""
    return baskets.find_frequent_product_pairs(Bronze.in_folder(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two or more products that appear together in at least ten orders."""
    return baskets.find_frequent_product_sets(Bronze.in_folder(spark, data_dir))
