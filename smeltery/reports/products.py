"""Product performance reports: monthly top products, category sales and ABC classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import TOTAL_TYPE, total
from smeltery.functions.text import normalize_text_or_null, parse_number
from smeltery.functions.times import month_start
from smeltery.model import ITEM_ORDER
from smeltery.operators.ranking import with_running_total
from smeltery.reports.facts import (
    get_ordered_items,
    compute_product_revenue,
    aggregate_revenue,
)
from smeltery.sources.bronze import Bronze

# A product qualifies for a class if higher-ranked products account for less than this percentage of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def get_monthly_top_products(bronze: Bronze, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` products by revenue; every task keeps only its local top N before the shuffle."""
    order_months = (
        bronze.current()
        .orders.select("order_id", month_start("order_date").alias("order_month"))
        .dropna()
    )
    revenue = aggregate_revenue(
        bronze,
        bronze.join(get_ordered_items(bronze), ITEM_ORDER, order_months),
        by=["order_month"],
    )
    rank_window = Window.partitionBy("order_month").orderBy(
        F.desc("total_revenue"), "product_id"
    )
    return (
        revenue.withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= top_n)
        .select(
            "order_month",
            "sales_rank",
            "product_id",
            "total_quantity_sold",
            "total_revenue",
        )
    )


def compute_category_sales(bronze: Bronze, listings: DataFrame) -> DataFrame:
    """Compute sales per listing category. Listings are deduplicated by product so join fan-out cannot inflate revenue."""
    categories = listings.groupBy(parse_number("product_id").alias("product_id")).agg(
        F.min(normalize_text_or_null("category")).alias("category")
    )
    return (
        compute_product_revenue(bronze)
        .join(categories, "product_id", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("total_quantity_sold").alias("total_quantity_sold"),
            total("total_revenue").alias("total_revenue"),
        )
    )


def compute_abc_classes(bronze: Bronze) -> DataFrame:
    """Rank products by revenue and assign class A, B or C by the cumulative revenue share of higher-ranked products."""
    revenue = compute_product_revenue(bronze).select("product_id", "total_revenue")
    ranked = with_running_total(
        revenue, [F.desc("total_revenue"), "product_id"], "total_revenue"
    )
    scaled_preceding_revenue = (F.col("running_total") - F.col("total_revenue")) * 100
    return ranked.select(
        "product_id",
        "total_revenue",
        F.col("rank").alias("revenue_rank"),
        F.col("running_total").cast(TOTAL_TYPE).alias("cumulative_revenue"),
        F.when(scaled_preceding_revenue < F.col("grand_total") * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < F.col("grand_total") * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )
