"""Test the models for holdout accuracy, data leakage and valid output on edge-case data."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from smeltery.functions.times import stamp
from smeltery.learning import forecast, outlook, queries, sql
from smeltery.learning.categories import predict_categories
from smeltery.learning.recommendations import recommend_products
from smeltery.model import BRONZE_SCHEMAS
from smeltery.reports.sql import RFM_METRICS
from smeltery.sources.bronze import Bronze
from smeltery.sql import current
from tests.support import (
    assert_matches_sql,
    day,
    create_df,
    collect_row_counts,
    fetch_sql_pandas_df,
    fetch_sql_rows,
)


@pytest.fixture(params=["odd_dir", "empty_dir"])
def unusual_dir(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_have_low_inertia_and_converge(spark, large_dir):
    customers = queries.customer_value_segments(spark, large_dir).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "total_orders", "total_spent"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[customers.index, customers.segment].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95


def test_repeat_purchase_model_beats_recency_baseline_and_is_calibrated(
    spark, large_dir
):
    customers = queries.repeat_purchase_prediction(spark, large_dir).toPandas()
    labels = customers.bought_again
    assert area_under_curve(customers.probability, labels) > area_under_curve(
        -customers.recency_days, labels
    )
    assert abs(customers.probability.mean() - labels.mean()) < 0.1


def test_future_value_model_beats_past_spend_baseline(spark, large_dir):
    customers = queries.customer_future_value(spark, large_dir).toPandas().astype(float)
    rank_correlation = customers.rank().corr().actual_spent
    assert rank_correlation.predicted_spent > rank_correlation.past_spent
    assert 0.5 < customers.predicted_spent.sum() / customers.actual_spent.sum() < 2


def test_forecast_beats_trailing_four_week_mean(spark, large_dir):
    daily = queries.daily_orders_forecast(spark, large_dir).toPandas()
    counts = dict(fetch_sql_rows(sql.ORDERS_PER_DAY, large_dir))
    recent_mean = sum(counts.get(date(2025, 4, n), 0) for n in range(3, 31)) / 28
    assert (daily.forecast_orders - daily.actual_orders).abs().mean() < (
        recent_mean - daily.actual_orders
    ).abs().mean()


def test_category_model_meets_holdout_accuracy_threshold(spark, large_dir):
    labelled = (
        queries.product_category_prediction(spark, large_dir)
        .toPandas()
        .dropna(subset="listed_category")
    )
    assert (labelled.predicted_category == labelled.listed_category).mean() >= 0.7


def test_recommendations_beat_best_seller_baseline(spark, large_dir):
    bronze = Bronze.in_folder(spark, large_dir)
    purchases = fetch_sql_pandas_df(sql.PURCHASES, large_dir).dropna()
    train_items_df = bronze.order_items.where(
        F.col("created_at") < stamp(datetime(2025, 2, 20))
    )
    recs_df = recommend_products(bronze.with_tables(order_items=train_items_df)).select(
        "customer_id", "product_id"
    )

    is_train = purchases.first_ordered < date(2025, 3, 1)
    train, test = (
        set(zip(pdf.customer_id, pdf.product_id))
        for pdf in (purchases[is_train], purchases[~is_train])
    )
    customers = {customer for customer, _ in train}
    best_sellers = purchases[is_train].product_id.value_counts().index[:60]
    baseline = [
        [(customer, key) for key in best_sellers if (customer, key) not in train][:10]
        for customer in customers
    ]
    hits = {
        pair for pair in test & set(collect_row_counts(recs_df)) if pair[0] in customers
    }
    assert len(hits) > 1.2 * sum(pair in test for pairs in baseline for pair in pairs)


@pytest.mark.parametrize(
    ("model", "cutoff", "columns"),
    [
        (outlook.repeat_purchases, date(2025, 3, 1), ["customer_id", "probability"]),
        (outlook.future_value, date(2025, 3, 1), ["customer_id", "predicted_spent"]),
        (forecast.daily_orders, date(2025, 5, 1), ["order_date", "forecast_orders"]),
    ],
    ids=["repeat_purchases", "future_value", "daily_orders"],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, small_dir, model, cutoff, columns
):
    bronze = Bronze.in_folder(spark, small_dir)
    pre_cutoff = bronze.with_tables(
        orders=bronze.current().orders.where(F.col("order_date") < cutoff)
    )
    actual, expected = (
        dict(model(tables, cutoff).select(columns).collect())
        for tables in (bronze, pre_cutoff)
    )
    assert actual == pytest.approx(expected)


def test_segments_on_edge_case_data(spark, unusual_dir):
    segments_df = queries.customer_value_segments(spark, unusual_dir)
    assert_matches_sql(segments_df.drop("segment"), RFM_METRICS, unusual_dir)
    assert {row.segment for row in segments_df.collect()} <= set(range(5))


def test_customer_predictions_on_edge_case_data(spark, unusual_dir):
    for query, upper_bound in (
        (queries.repeat_purchase_prediction, 1),
        (queries.customer_future_value, 1e12),
    ):
        customers_df = query(spark, unusual_dir)
        *base_cols, prediction_col = customers_df.columns
        assert_matches_sql(
            customers_df.select(base_cols),
            f"SELECT {', '.join(base_cols)} FROM ({sql.CUSTOMER_OUTCOMES})",
            unusual_dir,
        )
        assert all(
            0 <= row[prediction_col] <= upper_bound for row in customers_df.collect()
        )


def test_forecast_on_edge_case_data(spark, unusual_dir):
    counts = dict(fetch_sql_rows(sql.ORDERS_PER_DAY, unusual_dir))
    rows = sorted(queries.daily_orders_forecast(spark, unusual_dir).collect())
    assert [row[:2] for row in rows] == [
        (date(2025, 5, n), counts.get(date(2025, 5, n), 0)) for n in range(1, 29)
    ]
    assert all(0 <= row.forecast_orders <= sum(counts.values()) for row in rows)


def test_category_predictions_on_edge_case_data(spark, unusual_dir):
    predictions_df = queries.product_category_prediction(spark, unusual_dir)
    holdout_sql = f"SELECT product_id, listed_category FROM ({sql.PRODUCT_LABELS}) WHERE NOT is_example"
    assert_matches_sql(
        predictions_df.drop("predicted_category"), holdout_sql, unusual_dir
    )
    train_labels = {
        label
        for _, label, is_train in fetch_sql_rows(sql.PRODUCT_LABELS, unusual_dir)
        if is_train
    }
    assert {row.predicted_category for row in predictions_df.collect()} <= (
        train_labels or {None}
    )


def test_predicted_category_is_null_without_training_data(spark, odd_dir):
    predictions_df = queries.product_category_prediction(
        spark, odd_dir, train_before=datetime(1990, 1, 1)
    )
    assert {row.predicted_category for row in predictions_df.collect()} == {None}


def test_recommendations_are_top_ranked_unpurchased_and_sellable(
    spark, at_scale, unusual_dir
):
    bronze = Bronze.in_folder(spark, unusual_dir)
    top_two, all_recs = (
        recommend_products(bronze, per_customer).collect() for per_customer in (2, 1000)
    )
    purchased = {row[:2] for row in fetch_sql_rows(sql.PURCHASES, unusual_dir)}
    sellable = set(
        fetch_sql_pandas_df(
            f"FROM {current('products')} WHERE price > 0", unusual_dir
        ).product_id
    )

    assert sorted(top_two) == sorted(row for row in all_recs if row.rank <= 2)
    assert bool(all_recs) == bool(purchased)
    assert all(
        row.product_id in sellable
        and (row.customer_id, row.product_id) not in purchased
        for row in all_recs
    )


def test_large_uniform_catalog_yields_ten_recommendations_per_customer(spark, at_scale):
    timestamps = (None, None, day(0))
    keys = range(2000)
    tables = {
        "orders": [(key, key, None, Decimal(1), *timestamps) for key in keys],
        "products": [(key, None, None, Decimal(1), *timestamps) for key in keys],
        "order_items": [(key, key, key, 1, *timestamps) for key in keys],
    }
    recs_df = recommend_products(
        Bronze(lambda name: create_df(spark, BRONZE_SCHEMAS[name], tables[name]))
    )
    assert collect_row_counts(
        recs_df.where("customer_id <> product_id").select("customer_id")
    ) == {(key,): 10 for key in keys}


def test_rarest_term_in_large_vocabulary_still_determines_category(spark):
    common_text = " ".join(f"w{number}" for number in range(140_000))
    products = [
        (1, f"{common_text} kettle", 0),
        (2, f"{common_text} spade", 0),
        (3, "kettle", 2),
        (4, "spade", 2),
    ]
    rows = [
        (key, None, text, None, day(created_day), None, day(9))
        for key, text, created_day in products
    ]
    listings_df = create_df(
        spark, "product_id string, category string", [("1", "kitchen"), ("2", "garden")]
    )
    bronze = Bronze.of(products=create_df(spark, BRONZE_SCHEMAS["products"], rows))
    predictions_df = predict_categories(bronze, listings_df, day(1))
    assert dict(predictions_df.drop("listed_category").collect()) == {
        3: "kitchen",
        4: "garden",
    }
