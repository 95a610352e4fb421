"""Registry of quality checks, history queries, reports and models that can be run by name on the bronze layer."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from smeltery.history import as_of, changes, loads
from smeltery.lake.warehouse import Warehouse
from smeltery.learning import categories, forecast, outlook, recommendations, segments
from smeltery.quality import constraints, identity, listings, profile, reconcile
from smeltery.reports import allocation, baskets, customers, products, sales
from smeltery.settings import Settings
from smeltery.sources.base import Source
from smeltery.sources.bronze import Bronze


@dataclass(frozen=True)
class AnalysisInputs:
    """Inputs available to an analysis; ``day`` is the as-of date for reports and predictions."""

    warehouse: Warehouse
    settings: Settings
    day: date

    @property
    def bronze(self) -> Bronze:
        return self.settings.open_bronze(self.warehouse)

    @property
    def source(self) -> Source:
        return self.settings.open_source(self.warehouse.spark)

    @property
    def listings(self) -> DataFrame:
        return self.warehouse.read("bronze.product_listings")


ANALYSES: dict[str, Callable[[AnalysisInputs], DataFrame]] = {
    "null_counts": lambda ctx: ctx.bronze.per_table(
        lambda df, key: constraints.count_nulls(df)
    ),
    "key_duplicates": lambda ctx: ctx.bronze.per_table(constraints.key_duplicates),
    "email_duplicates": lambda ctx: constraints.find_duplicate_emails(ctx.bronze),
    "foreign_key_orphans": lambda ctx: constraints.find_orphaned_keys(ctx.bronze),
    "text_lengths": lambda ctx: constraints.check_text_lengths(
        ctx.bronze, ctx.listings
    ),
    "listing_mismatches": lambda ctx: listings.find_listing_mismatches(
        ctx.bronze, ctx.listings
    ),
    "source_differences": lambda ctx: reconcile.compare_with_source(
        ctx.source.read, ctx.bronze, reconcile.source_differences
    ),
    "look_back_coverage": lambda ctx: reconcile.compare_with_source(
        ctx.source.read, ctx.bronze, reconcile.look_back_coverage
    ),
    "column_cardinality": lambda ctx: ctx.bronze.per_table(
        lambda df, key: profile.estimate_column_cardinality(df)
    ),
    "heavy_join_keys": lambda ctx: profile.find_skewed_join_keys(ctx.bronze),
    "version_fanout": lambda ctx: reconcile.measure_version_fanout(ctx.bronze),
    "order_amounts": lambda ctx: reconcile.reconcile_order_amounts(ctx.bronze),
    "layer_totals": lambda ctx: reconcile.layer_totals(ctx.bronze),
    "identity_groups": lambda ctx: identity.resolve_customer_identities(ctx.bronze),
    "load_audit": lambda ctx: loads.load_audit(ctx.bronze),
    "arrival_delays": lambda ctx: ctx.bronze.per_table(loads.arrival_delays),
    "stamp_anomalies": lambda ctx: ctx.bronze.per_table(loads.stamp_anomalies),
    "order_changes": lambda ctx: changes.order_changes(ctx.bronze),
    "customer_history": lambda ctx: changes.customer_history(ctx.bronze),
    "price_history": lambda ctx: changes.price_history(ctx.bronze),
    "sales_by_snapshot": lambda ctx: as_of.sales_by_snapshot(
        ctx.bronze, ctx.day - timedelta(days=365), ctx.day
    ),
    "item_costs_when_ordered": lambda ctx: as_of.item_costs_at_order_time(ctx.bronze),
    "sales_by_period": lambda ctx: sales.compute_sales_by_period(ctx.bronze),
    "sales_fact": lambda ctx: allocation.build_sales_fact(ctx.bronze),
    "daily_trend": lambda ctx: sales.compute_daily_trend(ctx.bronze),
    "order_value_quantiles": lambda ctx: sales.estimate_order_value_quantiles(
        ctx.bronze
    ),
    "daily_buyer_sketches": lambda ctx: sales.build_daily_buyer_sketches(ctx.bronze),
    "top_products": lambda ctx: products.get_monthly_top_products(ctx.bronze),
    "category_sales": lambda ctx: products.compute_category_sales(
        ctx.bronze, ctx.listings
    ),
    "revenue_classes": lambda ctx: products.compute_abc_classes(ctx.bronze),
    "cohort_value": lambda ctx: customers.compute_cohort_value(ctx.bronze),
    "rfm_scores": lambda ctx: customers.compute_rfm_scores(ctx.bronze, ctx.day),
    "bought_together": lambda ctx: baskets.find_frequent_product_pairs(ctx.bronze),
    "frequent_product_sets": lambda ctx: baskets.find_frequent_product_sets(ctx.bronze),
    "value_segments": lambda ctx: segments.segment_customers(ctx.bronze, ctx.day),
    "repeat_purchases": lambda ctx: outlook.repeat_purchases(ctx.bronze, ctx.day),
    "future_value": lambda ctx: outlook.future_value(ctx.bronze, ctx.day),
    "orders_forecast": lambda ctx: forecast.daily_orders(ctx.bronze, ctx.day),
    "predicted_categories": lambda ctx: categories.predict_categories(
        ctx.bronze, ctx.listings, datetime.combine(ctx.day, time())
    ),
    "recommendations": lambda ctx: recommendations.recommend_products(ctx.bronze),
}
