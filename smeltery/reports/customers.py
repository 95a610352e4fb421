"""Customer value reports: cohort analysis and RFM (recency, frequency, monetary) scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.money import TOTAL_TYPE, total
from smeltery.functions.times import month_index, month_start
from smeltery.operators.ranking import with_running_total
from smeltery.reports.facts import filter_known_customers, get_paid_orders
from smeltery.session import materialize
from smeltery.sources.bronze import Bronze

NUM_RFM_BUCKETS = 5


def compute_cohort_value(bronze: Bronze) -> DataFrame:
    """Compute monthly active customers and cumulative sales for each first-order cohort."""
    dated_orders = get_paid_orders(bronze).where(F.col("order_date").isNotNull())
    # Pre-aggregate by customer and month, so the window partitions below hold at most one row per month.
    monthly_sales = dated_orders.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(total("amount").alias("sales"))
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_activity = (
        filter_known_customers(bronze, monthly_sales)
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"), total("sales").alias("total_sales")
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        F.first("active_customers").over(cohort_window).alias("cohort_size"),
        "active_customers",
        "total_sales",
        F.sum("total_sales")
        .over(cohort_window)
        .cast(TOTAL_TYPE)
        .alias("cumulative_sales"),
    )


def compute_rfm_metrics(bronze: Bronze, report_date: date) -> DataFrame:
    """Compute days since last order, order count and spend per customer from valid orders before ``report_date``."""
    metrics = (
        get_paid_orders(bronze)
        .where(F.col("order_date") < report_date)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(report_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("total_orders"),
            total("amount").alias("total_spent"),
        )
    )
    return filter_known_customers(bronze, metrics)


def compute_rfm_scores(bronze: Bronze, report_date: date) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the exact fraction of customers ranked strictly lower; ties share a score.

    Only distinct values are ranked. This yields the minimum value for each score (at most 15 thresholds),
    and customers are scored against those thresholds without another shuffle.
    """
    metrics = materialize(compute_rfm_metrics(bronze, report_date))
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("total_spent"),
    }
    unpivoted = metrics.select(
        F.posexplode(F.array(*(m.cast(TOTAL_TYPE) for m in measures.values()))).alias(
            "measure", "merit"
        )
    )
    ranked = with_running_total(
        unpivoted.groupBy("measure", "merit").count(), ["measure", "merit"], "count"
    )

    # Every measure counts each customer once, so its running total is offset by a multiple of the customer count.
    customer_count = F.call_function("div", F.col("grand_total"), F.lit(len(measures)))
    customers_below = (
        F.col("running_total") - F.col("count") - F.col("measure") * customer_count
    )
    score = (
        F.call_function("div", customers_below * NUM_RFM_BUCKETS, customer_count) + 1
    )
    thresholds = (
        ranked.groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def assign_score(measure_index: int, value: Column) -> Column:
        candidate_scores = [
            F.when(value >= row.merit, row.score)
            for row in thresholds
            if row.measure == measure_index
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return metrics.withColumns(
        {
            name: assign_score(i, value)
            for i, (name, value) in enumerate(measures.items())
        }
    )
