"""Sales over time: period totals, the daily trend, order value quantiles and distinct buyers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import TOTAL_TYPE, average, total_or_zero, total
from smeltery.functions.sketches import distinct_sketch
from smeltery.functions.times import month_start
from smeltery.reports.facts import (
    filter_known_customers,
    order_total_aggregates,
    get_paid_orders,
    get_valid_orders,
)
from smeltery.session import materialize
from smeltery.sources.bronze import Bronze

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the order count divided by this value.
QUANTILE_ACCURACY = 2000


def _explode_periods(df: DataFrame, period_starts: dict[str, Column]) -> DataFrame:
    """Explode each row into one per period ``level`` plus the grand total; rows with a null date count only in the total."""
    levels = {**period_starts, "total": F.lit(None).cast("date")}
    periods = [
        F.struct(F.lit(name).alias("level"), start.alias("period_start"))
        for name, start in levels.items()
    ]
    exploded = df.select("*", F.inline(F.array(*periods)))
    return exploded.where(
        F.col("period_start").isNotNull() | (F.col("level") == "total")
    )


def compute_sales_by_period(bronze: Bronze) -> DataFrame:
    """Compute order counts, sales and exact distinct buyers per month, per year and in total."""
    monthly_totals = (
        get_paid_orders(bronze)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(*order_total_aggregates())
    )
    period_starts = {"month": F.col("month"), "year": F.trunc("month", "year")}
    period_totals = (
        _explode_periods(filter_known_customers(bronze, monthly_totals), period_starts)
        .groupBy("level", "period_start")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            total("total_sales").alias("total_sales"),
            F.count_distinct("customer_id").alias("buyers"),
        )
    )
    avg_order_value = average("total_sales", "total_orders").alias("avg_order_value")
    return period_totals.select(
        "level",
        "period_start",
        "total_orders",
        "total_sales",
        avg_order_value,
        "buyers",
    )


def compute_daily_trend(bronze: Bronze) -> DataFrame:
    """Compute sales for every day from the first order to the last, with rolling 7-day and month-to-date totals."""
    dated_orders = get_valid_orders(bronze).where(F.col("order_date").isNotNull())
    daily_totals = materialize(
        dated_orders.groupBy("order_date").agg(*order_total_aggregates())
    )
    date_spine = daily_totals.agg(
        F.sequence(F.min("order_date"), F.max("order_date")).alias("days")
    ).select(F.explode("days").alias("order_date"))
    # Explode each day into the seven rolling 7-day periods that include it, to avoid an unpartitioned window.
    is_same_day = F.col("days_later") == 0
    rolling_totals = (
        daily_totals.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("order_date", "days_later").alias("order_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("total_orders"))).alias("total_orders"),
            F.sum(F.when(is_same_day, F.col("total_sales"))).alias("total_sales"),
            F.sum("total_sales").alias("sales_7_days"),
        )
    )
    month_to_date_window = Window.partitionBy(month_start("order_date")).orderBy(
        "order_date"
    )
    return date_spine.join(rolling_totals, "order_date", "left").select(
        "order_date",
        F.zeroifnull("total_orders").alias("total_orders"),
        total_or_zero("total_sales").alias("total_sales"),
        total_or_zero("sales_7_days").alias("sales_7_days"),
        F.sum(total_or_zero("total_sales"))
        .over(month_to_date_window)
        .cast(TOTAL_TYPE)
        .alias("sales_month_to_date"),
    )


def estimate_order_value_quantiles(bronze: Bronze) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month; each estimate is an actual order amount."""
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_paid_orders(bronze)
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("total_orders"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )


def build_daily_buyer_sketches(bronze: Bronze) -> DataFrame:
    """Return the order count and a fixed-size, mergeable HLL sketch of buyers for each day."""
    orders = get_paid_orders(bronze).dropna(subset=["customer_id", "order_date"])
    return orders.groupBy("order_date").agg(
        F.count("*").alias("total_orders"),
        distinct_sketch("customer_id").alias("buyer_sketch"),
    )


def estimate_buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, per month and in total, using only ``build_daily_buyer_sketches`` output."""
    period_sketches = _explode_periods(
        sketches, {"day": F.col("order_date"), "month": month_start("order_date")}
    )
    return period_sketches.groupBy("level", "period_start").agg(
        F.sum("total_orders").alias("total_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("approx_buyers"),
    )
