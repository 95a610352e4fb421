"""Entry points that train and apply the models on a folder of exported tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.learning import categories, forecast, outlook, recommendations, segments
from smeltery.reports.queries import REPORT_DATE
from smeltery.sources.bronze import Bronze
from smeltery.sources.folder import read_listings

CUTOFF_DATE = date(2025, 3, 1)


def customer_value_segments(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Assign each customer with a purchase to one of five segments."""
    return segments.segment_customers(Bronze.in_folder(spark, data_dir), report_date)


def repeat_purchase_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return each customer's probability of ordering in the 90 days from ``cutoff``, and the actual outcome."""
    return outlook.repeat_purchases(Bronze.in_folder(spark, data_dir), cutoff)


def customer_future_value(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return each customer's predicted and actual spend in the 90 days from ``cutoff``."""
    return outlook.future_value(Bronze.in_folder(spark, data_dir), cutoff)


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 5, 1)
) -> DataFrame:
    """Return forecast and actual daily order counts for the four weeks from ``start``."""
    return forecast.daily_orders(Bronze.in_folder(spark, data_dir), start)


def product_category_prediction(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Predict categories for products that are unlisted or were created on or after ``train_before``."""
    bronze = Bronze.in_folder(spark, data_dir)
    listings = read_listings(spark, data_dir)
    return categories.predict_categories(bronze, listings, train_before)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer with an order, recommend ten products they have not bought yet."""
    return recommendations.recommend_products(Bronze.in_folder(spark, data_dir))
