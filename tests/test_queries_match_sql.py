"""Test every deterministic query against its DuckDB reference SQL on typical, edge-case and empty tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from smeltery.history import queries as history
from smeltery.history import sql as history_sql
from smeltery.lake import queries as lake
from smeltery.lake import sql as lake_sql
from smeltery.plans import queries as plans
from smeltery.plans import sql as plans_sql
from smeltery.quality import queries as quality
from smeltery.quality import sql as quality_sql
from smeltery.reports import queries as reports
from smeltery.reports import sql as reports_sql
from smeltery.session import session_conf
from smeltery.streaming import queries as streaming
from smeltery.streaming import sql as streaming_sql
from tests.support import NO_BROADCAST_CONF, assert_matches_sql

STATEMENTS = {
    plans.bronze_first_load: plans_sql.FIRST_LOAD_ROWS,
    plans.bronze_incremental_load: plans_sql.NEXT_LOAD_REPORT,
    plans.bronze_table_load: plans_sql.ORDERS_AFTER_LOAD,
    plans.bronze_load_restart: plans_sql.NEXT_LOAD_ROWS,
    plans.bronze_lookback_load: plans_sql.ORDERS_WITH_LOOKBACK,
    plans.bronze_catch_up_load: plans_sql.CATCH_UP_OUTCOMES,
    plans.bronze_load_preview: plans_sql.LOAD_BACKLOG,
    plans.default_timestamps: plans_sql.ORDERS_WITH_DEFAULT_TIMESTAMPS,
    plans.silver_customers: plans_sql.SILVER_CUSTOMERS,
    plans.silver_orders: plans_sql.SILVER_ORDERS,
    plans.silver_products: plans_sql.SILVER_PRODUCTS,
    plans.silver_order_items: plans_sql.SILVER_ORDER_ITEMS,
    plans.gold_customer_ltv: plans_sql.CUSTOMER_LTV,
    plans.gold_product_sales: plans_sql.PRODUCT_SALES,
    plans.gold_daily_sales_summary: plans_sql.DAILY_SALES,
    plans.warehouse_build: plans_sql.BUILT_TABLE_SIZES,
    plans.source_to_gold_run: plans_sql.DAILY_SALES_AFTER_LOAD,
    plans.warehouse_rebuild_restart: plans_sql.DAILY_SALES_AROUND_REBUILD,
    plans.latest_order_items: plans_sql.LATEST_ORDER_ITEMS,
    plans.current_silver_customers: plans_sql.CURRENT_SILVER_CUSTOMERS,
    plans.current_silver_orders: plans_sql.CURRENT_SILVER_ORDERS,
    plans.current_silver_products: plans_sql.CURRENT_SILVER_PRODUCTS,
    plans.current_silver_order_items: plans_sql.CURRENT_SILVER_ORDER_ITEMS,
    plans.current_gold_customer_ltv: plans_sql.CURRENT_CUSTOMER_LTV,
    plans.current_gold_product_sales: plans_sql.CURRENT_PRODUCT_SALES,
    plans.current_gold_daily_sales_summary: plans_sql.CURRENT_DAILY_SALES,
    plans.incremental_daily_sales: plans_sql.CURRENT_DAILY_SALES,
    plans.incremental_customer_ltv: plans_sql.CURRENT_CUSTOMER_LTV,
    plans.incremental_product_sales: plans_sql.CURRENT_PRODUCT_SALES,
    plans.bronze_remove_repeats: plans_sql.DEDUPLICATED_ORDER_ITEMS,
    plans.load_rollback: plans_sql.ROLLBACK_REPORT,
    plans.source_corrected_orders: plans_sql.CORRECTED_ORDERS,
    plans.mark_source_deletes: plans_sql.ORDER_ITEMS_WITH_DELETES,
    plans.daily_sales_without_deleted: plans_sql.DAILY_SALES_WITHOUT_DELETED,
    lake.adhoc_table_scan: lake_sql.ALL_BRONZE_PRODUCTS,
    lake.adhoc_sql_across_layers: lake_sql.CUSTOMERS_WITHOUT_VALUE,
    lake.declared_table_load: lake_sql.ALL_LISTINGS,
    lake.sql_script_run: plans_sql.PRODUCT_SALES,
    lake.user_schema_across_runs: lake_sql.LISTINGS_BY_LOCATION,
    lake.partitioned_write_read: lake_sql.ORDERS_IN_DATE_RANGE,
    lake.upsert_orders: lake_sql.MERGED_ORDERS,
    lake.branch_load_and_merge: lake_sql.TABLE_STATS_AROUND_MERGE,
    quality.write_audit_publish: quality_sql.PUBLISH_DECISIONS,
    quality.quarantine_rejected_rows: quality_sql.REJECTED_ROWS,
    quality.null_counts: quality_sql.NULL_COUNTS,
    quality.key_duplicates: quality_sql.DUPLICATE_KEYS,
    quality.email_duplicates: quality_sql.DUPLICATE_EMAILS,
    quality.foreign_key_orphans: quality_sql.ORPHANS,
    quality.length_limit_check: quality_sql.TEXT_LENGTHS,
    quality.listing_mismatches: quality_sql.MISMATCHED_LISTINGS,
    quality.source_bronze_reconcile: quality_sql.SOURCE_DIFFERENCES,
    quality.lookback_coverage: quality_sql.LOOKBACK_COVERAGE,
    quality.version_fanout_audit: quality_sql.VERSION_FANOUT,
    quality.order_amount_reconciliation: quality_sql.ORDER_AMOUNTS,
    quality.layer_totals_reconciliation: quality_sql.LAYER_TOTALS,
    quality.customer_identity_groups: quality_sql.IDENTITY_GROUPS,
    history.load_batch_audit: history_sql.LOAD_AUDIT,
    history.arrival_delay_profile: history_sql.ARRIVAL_DELAYS,
    history.stamp_anomalies: history_sql.TIMESTAMP_ANOMALIES,
    history.daily_sales_restatements: history_sql.RESTATED_DAYS,
    history.table_version_diff: history_sql.ORDERS_CHANGED_THIS_YEAR,
    history.order_change_feed: history_sql.ORDER_CHANGES,
    history.customer_history: history_sql.CUSTOMER_HISTORY,
    history.product_price_history: history_sql.PRICE_HISTORY,
    history.sales_as_of_loads: history_sql.SALES_BY_SNAPSHOT,
    history.item_cost_at_order_time: history_sql.ITEM_COSTS_AT_ORDER_TIME,
    reports.sales_by_period: reports_sql.SALES_BY_PERIOD,
    reports.sales_fact_build: reports_sql.SALES_LINES,
    reports.daily_sales_trend: reports_sql.DAILY_TREND,
    reports.top_products_per_month: reports_sql.MONTHLY_TOP_PRODUCTS,
    reports.category_sales: reports_sql.CATEGORY_SALES,
    reports.product_revenue_classes: reports_sql.ABC_CLASSES,
    reports.customer_cohort_value: reports_sql.COHORT_VALUE,
    reports.customer_rfm_scores: reports_sql.RFM_SCORES,
    reports.products_bought_together: reports_sql.PRODUCT_PAIRS,
    reports.frequent_product_sets: reports_sql.FREQUENT_PRODUCT_SETS,
    streaming.stream_silver_customers: plans_sql.SILVER_CUSTOMERS,
    streaming.stream_silver_orders: streaming_sql.VALIDATED_ORDERS,
    streaming.stream_upsert_products: streaming_sql.LATEST_PRODUCTS,
    streaming.stream_items_with_orders: streaming_sql.ITEMS_WITH_TIMELY_ORDERS,
    streaming.stream_daily_intake: streaming_sql.DAILY_INTAKE,
    streaming.stream_daily_sales: plans_sql.CURRENT_DAILY_SALES,
    streaming.stream_customer_ltv: plans_sql.CURRENT_CUSTOMER_LTV,
    streaming.stream_product_sales: streaming_sql.PRODUCT_TOTALS,
}

# Dataset fixture and Spark config for each run. The edge-case run also covers large-table code paths and DST changes.
RUN_CONFIGS = {
    "shop": ("small_dir", {}),
    "odd": (
        "odd_dir",
        {**NO_BROADCAST_CONF, "spark.sql.session.timeZone": "America/New_York"},
    ),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=list(RUN_CONFIGS))
def comparisons(request, spark) -> dict[Callable, Future]:
    """Return a completed comparison per selected query. They run concurrently since each mostly waits on small jobs."""
    fixture_name, conf = RUN_CONFIGS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(query: Callable) -> None:
        assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)

    with session_conf(spark, conf), ThreadPoolExecutor(6) as pool:
        queries = [
            params["query"]
            for params in selected_params
            if params["comparisons"] == request.param
        ]
        return {query: pool.submit(compare, query) for query in queries}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
