"""Predict each customer's repeat purchase probability and spend after a cutoff date.

Both models train on the period just before the cutoff. Features are computed as of one horizon
earlier and labels cover the time from then to the cutoff, so no later data leaks into training.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import total_or_zero, total
from smeltery.reports.facts import filter_known_customers, get_paid_orders
from smeltery.session import materialize
from smeltery.sources.bronze import Bronze

HORIZON_DAYS = 90
# Pseudo-count of orders used to shrink a customer's mean log order value towards the global mean.
PRIOR_ORDERS = 3


def repeat_purchases(
    bronze: Bronze, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's ``probability`` of ordering within the horizon, along with the actual outcome."""
    train_df, scoring_df = _build_customer_histories(bronze, cutoff, horizon_days)
    bought_again = F.col("next_orders") > 0
    return _fit_and_predict(train_df, scoring_df, bought_again, "binomial").select(
        "customer_id",
        "recency_days",
        bought_again.alias("bought_again"),
        F.col("prediction").alias("probability"),
    )


def future_value(
    bronze: Bronze, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return actual and predicted spend (expected orders times expected order value) within the horizon.

    Expected order value is the mean of a log-normal fit, which limits the effect of a single outlier. That
    fit overestimates when variance is very high, so it is capped at the highest average of any customer.
    """
    train_df, scoring_df = _build_customer_histories(bronze, cutoff, horizon_days)
    moments = (F.sum(name) / F.sum("orders") for name in ("log_sum", "log_squares"))
    max_average = F.max(F.col("past_spent").cast("double") / F.col("orders"))
    mean, mean_square, value_cap = (
        stat or 0.0 for stat in scoring_df.agg(*moments, max_average).first()
    )
    smoothed_mean = (F.col("log_sum") + PRIOR_ORDERS * mean) / (
        F.col("orders") + PRIOR_ORDERS
    )
    order_value = F.least(
        F.exp(smoothed_mean + (mean_square - mean**2) / 2), F.lit(value_cap)
    )
    return _fit_and_predict(
        train_df, scoring_df, F.col("next_orders"), "poisson"
    ).select(
        "customer_id",
        "past_spent",
        "actual_spent",
        (F.col("prediction") * order_value).alias("predicted_spent"),
    )


def _build_customer_histories(
    bronze: Bronze, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return customer features and outcomes for training (one horizon before the cutoff) and scoring (at it)."""
    as_of_dates = F.explode(
        F.array(F.lit(cutoff - timedelta(horizon_days)), F.lit(cutoff))
    )
    age_days = F.datediff("viewpoint", "order_date")
    is_past = age_days > 0
    in_horizon = (age_days <= 0) & (age_days > -horizon_days)
    log_amount = F.log("amount")
    histories = (
        get_paid_orders(bronze)
        .withColumn("viewpoint", as_of_dates)
        .groupBy("customer_id", "viewpoint")
        .agg(
            F.min(F.when(is_past, age_days)).alias("recency_days"),
            F.max(F.when(is_past, age_days)).alias("tenure_days"),
            F.count_if(is_past).alias("orders"),
            F.sum(F.when(is_past, F.exp(-age_days / horizon_days))).alias(
                "recent_orders"
            ),
            F.sum(F.when(is_past, log_amount)).alias("log_sum"),
            F.sum(F.when(is_past, log_amount * log_amount)).alias("log_squares"),
            total(F.when(is_past, F.col("amount"))).alias("past_spent"),
            F.count_if(in_horizon).alias("next_orders"),
            total_or_zero(F.sum(F.when(in_horizon, F.col("amount")))).alias(
                "actual_spent"
            ),
        )
    )
    eligible_df = materialize(
        filter_known_customers(bronze, histories.where(F.col("orders") > 0))
    )
    return eligible_df.where(F.col("viewpoint") < cutoff), eligible_df.where(
        F.col("viewpoint") == cutoff
    )


def _fit_and_predict(
    train_df: DataFrame, scoring_df: DataFrame, label: Column, family: str
) -> DataFrame:
    """Fit a generalized linear model of ``label`` on ``train_df`` and add its ``prediction`` to ``scoring_df``."""
    labelled_df = _with_features(train_df).withColumn("label", label.cast("double"))
    min_label, max_label = labelled_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_df.withColumn("prediction", F.lit(min_label or 0.0))
    model = GeneralizedLinearRegression(family=family, regParam=0.001, tol=0.001).fit(
        labelled_df
    )
    return model.transform(_with_features(scoring_df))


def _with_features(histories: DataFrame) -> DataFrame:
    log_cols = {
        f"log_{name}": F.log1p(name)
        for name in ("recency_days", "tenure_days", "orders", "recent_orders")
    }
    return VectorAssembler(inputCols=list(log_cols), outputCol="features").transform(
        histories.withColumns(log_cols)
    )
