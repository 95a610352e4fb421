"""Forecast daily order counts as the recent weekly level times each weekday's seasonal share."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.reports.facts import get_valid_orders
from smeltery.session import materialize
from smeltery.sources.bronze import Bronze

# Weight of each week relative to the following week. The level adapts quickly, the seasonality slowly.
LEVEL_DECAY = 0.7
SEASONAL_DECAY = 0.97


def daily_orders(bronze: Bronze, start: date, days: int = 28) -> DataFrame:
    """Return forecast and actual order counts for ``days`` days from ``start``, fitting on earlier data only.

    Level and seasonality are exponentially weighted means over all earlier weeks, so an outlier date
    decades in the past has negligible weight.
    """
    daily_counts = materialize(
        get_valid_orders(bronze).groupBy("order_date").agg(F.count("*").alias("orders"))
    )
    weeks_back = F.floor((F.datediff(F.lit(start), "order_date") - 1) / 7)
    weighted_orders = F.col("orders") * F.pow(SEASONAL_DECAY, weeks_back)
    # Weeks without orders have no rows but still carry weight, so sum the weights in closed form.
    level_weight = (1 - F.pow(LEVEL_DECAY, F.max(weeks_back) + 1)) / (1 - LEVEL_DECAY)
    weekly_orders = (
        F.sum(F.col("orders") * F.pow(LEVEL_DECAY, weeks_back)) / level_weight
    )
    shares = [
        F.try_divide(
            F.sum(F.when(F.weekday("order_date") == n, weighted_orders)),
            F.sum(weighted_orders),
        )
        for n in range(7)
    ]
    model = daily_counts.where(F.col("order_date") < start).agg(
        F.array(*(F.zeroifnull(weekly_orders * share) for share in shares)).alias(
            "by_weekday"
        )
    )

    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days - 1)))
    return (
        model.withColumn("order_date", F.explode(horizon))
        .join(daily_counts, "order_date", "left")
        .select(
            "order_date",
            F.zeroifnull("orders").alias("actual_orders"),
            F.get("by_weekday", F.weekday("order_date")).alias("forecast_orders"),
        )
    )
