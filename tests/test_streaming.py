"""Tests for incremental streaming results and crash recovery."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.times import stamp
from smeltery.model import BRONZE_SCHEMAS, INGESTED_AT
from smeltery.plans import sql
from smeltery.plans.marts import CUSTOMER_LTV, PRODUCT_SALES
from smeltery.sources.bronze import Bronze
from smeltery.streaming import layers, queries
from smeltery.streaming import sink as sinks
from smeltery.streaming.intake import intake_table_name, start_intake_monitor
from smeltery.streaming.item_orders import (
    ITEMS_WITH_ORDERS,
    SEEN_STATE_TABLE,
    PENDING_STATE_TABLE,
    join_items_to_orders,
    flush_pending_items,
)
from smeltery.streaming.replay import ReplayFeed, replay
from smeltery.streaming.sink import Sink, read_landing
from smeltery.streaming.sql import DAILY_INTAKE, ITEMS_WITH_TIMELY_ORDERS
from tests.odd_shop import LOAD_TIMESTAMPS
from tests.support import (
    EXPORT_COLUMNS,
    assert_matches_sql,
    day,
    create_df,
    collect_row_counts,
    write_tables,
)


@pytest.fixture
def sink(warehouse) -> Sink:
    return Sink(warehouse, "test")


def assign_delivery_by_boundaries(*boundaries: datetime) -> Column:
    """Return each row's delivery index: the number of boundaries before its ingestion time."""
    return sum(
        (F.col(INGESTED_AT) > stamp(boundary)).cast("int") for boundary in boundaries
    )


def run_crashing_stream(start_query, warehouse, *, after_publishing: bool) -> None:
    """Run a stream that fails in its first batch, just before or just after that batch is published."""
    original_publish = warehouse.publish

    def failing_publish(*staged, notes):
        if after_publishing:
            original_publish(*staged, notes=notes)
        raise ConnectionError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(warehouse, "publish", failing_publish)
        start_query().awaitTermination()


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_ingest_writes_each_source_row_once_with_ingestion_timestamp(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    bronze_df = queries.stream_bronze_ingest(spark, data_dir)
    assert_matches_sql(bronze_df.drop(INGESTED_AT), "FROM src_order_items", data_dir)
    assert bronze_df.where(F.col(INGESTED_AT).isNull()).isEmpty()


@pytest.mark.parametrize("after_publishing", [False, True])
def test_accepted_and_rejected_orders_are_written_exactly_once_after_crash(
    spark, sink, odd_dir, after_publishing
):
    bronze = Bronze.in_folder(spark, odd_dir)
    warehouse = sink.warehouse
    feed = ReplayFeed(bronze.orders, F.lit(0))
    feed.deliver(0)

    def start_query():
        return layers.validate_orders(feed.stream, lambda: bronze, sink)

    run_crashing_stream(start_query, warehouse, after_publishing=after_publishing)
    assert len(warehouse.tables()) == (2 if after_publishing else 0)
    start_query().awaitTermination()
    accepted_df = warehouse.read(layers.ACCEPTED_ORDERS)
    rejected_df = warehouse.read(layers.REJECTED_ORDERS)
    assert collect_row_counts(
        accepted_df.union(rejected_df).select(bronze.orders.columns)
    ) == collect_row_counts(bronze.orders)
    assert {row.status for row in accepted_df.collect()} == {"accepted"}


def test_streams_sharing_a_warehouse_track_batches_independently(spark, warehouse):
    feed = ReplayFeed(spark.range(5), F.lit(0))
    feed.deliver(0)
    for sink_name in ("first", "second"):
        layers.ingest_to_bronze(
            feed.stream, "numbers", Sink(warehouse, sink_name)
        ).awaitTermination()
    assert warehouse.read("bronze.numbers").count() == 10


def test_lifetime_value_updates_per_delivery_and_ignores_stale_versions(spark, sink):
    early, late = date(2025, 1, 1), date(2025, 2, 1)
    versions = [
        (1, 1, early, 10, 5, 0),
        (2, 1, late, 20, 5, 0),
        (1, 2, early, 15, 6, 1),
        (1, 1, early, 99, 4, 2),
    ]
    orders = [
        (*row, Decimal(amount), None, day(update_day), day(load_day))
        for *row, amount, update_day, load_day in versions
    ]
    # Synthetic customer data.
    customers = [
        (customer_id, "Name", "someone@shop.test", None, None, day(0))
        for customer_id in (1, 2)
    ]
    static_lookups = Bronze.of(
        customers=create_df(spark, BRONZE_SCHEMAS["customers"], customers)
    )
    feed = ReplayFeed(
        create_df(spark, BRONZE_SCHEMAS["orders"], orders), F.dayofyear(INGESTED_AT) - 1
    )

    snapshots = []
    for delivery in range(3):
        feed.deliver(delivery)
        layers.maintain_live_mart(
            feed.stream, CUSTOMER_LTV, lambda: static_lookups, sink
        ).awaitTermination()
        snapshots.append(
            sorted(
                sink.warehouse.read("gold.live_customer_ltv")
                .drop("customer_name")
                .collect()
            )
        )

    reassigned = [(1, 20, 1, late, late), (2, 15, 1, early, early)]
    assert snapshots == [[(1, 30, 2, early, late)], reassigned, reassigned]


def test_product_sales_reflect_orders_and_prices_loaded_between_batches(
    spark, sink, odd_dir
):
    bronze = Bronze.in_folder(spark, odd_dir)
    feed = ReplayFeed(bronze.order_items)
    for delivery, lookups in enumerate(
        [
            bronze.loaded_before(LOAD_TIMESTAMPS[2]),
            bronze.loaded_before(LOAD_TIMESTAMPS[6]),
            bronze,
        ]
    ):
        feed.deliver(delivery)
        layers.maintain_live_mart(
            feed.stream, PRODUCT_SALES, lambda: lookups, sink
        ).awaitTermination()
    assert_matches_sql(
        sink.warehouse.read("gold.live_product_sales"),
        sql.CURRENT_PRODUCT_SALES,
        odd_dir,
    )


def test_ingests_late_arriving_file_with_old_modification_time(spark, sink, tmp_path):
    for customer_id, mtime in ((1, 1_700_000_000), (2, 1_000_000_000)):
        (tmp_path / str(customer_id)).mkdir()
        data_dir = write_tables(
            tmp_path / str(customer_id),
            {"src_customers": [(customer_id, None, None, None, None)]},
        )
        os.utime(f"{data_dir}/src_customers.parquet", (mtime, mtime))
        layers.ingest_to_bronze(
            read_landing(spark, str(tmp_path), "customer_id bigint"), "customers", sink
        ).awaitTermination()
    assert sink.warehouse.read("bronze.customers").count() == 2


def test_pending_items_survive_crash_and_expire_after_join_tolerance(spark, sink):
    def create_feed(table_name: str, rows) -> ReplayFeed:
        return ReplayFeed(
            create_df(spark, BRONZE_SCHEMAS[table_name], rows),
            assign_delivery_by_boundaries(day(0), day(2)),
        )

    items = create_feed(
        "order_items",
        [
            (item_id, order_id, 1, 1, None, None, day(0))
            for item_id, order_id in enumerate([10, 11, 12, None])
        ],
    )
    arrival_times = {10: day(0), 11: day(2), 12: day(2) + timedelta(microseconds=1)}
    orders = create_feed(
        "orders",
        [
            (order_id, 7, None, None, None, None, ingested_at)
            for order_id, ingested_at in arrival_times.items()
        ],
    )

    def start_query():
        return join_items_to_orders(items.stream, orders.stream, sink)

    snapshots = []
    for delivery in range(3):
        items.deliver(delivery)
        orders.deliver(delivery)
        if delivery == 0:
            run_crashing_stream(start_query, sink.warehouse, after_publishing=True)
        start_query().awaitTermination()
        snapshots.append(
            sorted(
                sink.warehouse.read(ITEMS_WITH_ORDERS)
                .select("order_item_id", "customer_id")
                .collect()
            )
        )

    assert snapshots == [
        [(0, 7)],
        [(0, 7), (1, 7)],
        [(0, 7), (1, 7), (2, None), (3, None)],
    ]


@pytest.mark.parametrize("leader", ["order_items", "orders"])
def test_join_is_correct_and_pending_state_is_bounded_when_one_stream_lags(
    spark, sink, odd_dir, leader
):
    bronze = Bronze.in_folder(spark, odd_dir)
    warehouse = sink.warehouse
    leading = assign_delivery_by_boundaries(LOAD_TIMESTAMPS[4], LOAD_TIMESTAMPS[9])
    lagging = assign_delivery_by_boundaries(LOAD_TIMESTAMPS[0], LOAD_TIMESTAMPS[3])
    items = ReplayFeed(
        bronze.order_items, leading if leader == "order_items" else lagging
    )
    orders = ReplayFeed(bronze.orders, leading if leader == "orders" else lagging)
    replay(
        [items, orders], lambda: join_items_to_orders(items.stream, orders.stream, sink)
    )
    assert all(
        row.item_ingested_at >= LOAD_TIMESTAMPS[-1] - timedelta(days=4)
        for row in warehouse.read(PENDING_STATE_TABLE).collect()
    )

    for _ in range(2):
        flush_pending_items(warehouse)
    assert_matches_sql(
        warehouse.read(ITEMS_WITH_ORDERS), ITEMS_WITH_TIMELY_ORDERS, odd_dir
    )


def test_join_reads_each_delivery_once_and_preserves_edge_case_rows(
    spark, at_scale, sink, tmp_path
):
    boundary_time = day(2) + timedelta(microseconds=120)
    item_rows = [(1, 10, 1, day(0))] * 2 + [
        (2, None, 1, day(0)),
        (3, 10, None, day(0)),
        (4, 11, 1, boundary_time),
    ]
    order_rows = [(10, day(0))] * 2 + [
        (None, day(0)),
        (10, boundary_time),
        (11, boundary_time + timedelta(days=2)),
    ]
    tables = {
        "bronze_order_items": [
            (item_id, order_id, 1, quantity, None, None, ingested_at)
            for item_id, order_id, quantity, ingested_at in item_rows
        ],
        "bronze_orders": [
            (order_id, 7, None, None, None, None, ingested_at)
            for order_id, ingested_at in order_rows
        ],
    }
    data_dir = write_tables(tmp_path, dict.fromkeys(EXPORT_COLUMNS, ()) | tables)
    bronze = Bronze.in_folder(spark, data_dir)
    deliveries_with_gap = assign_delivery_by_boundaries(day(3), day(3))
    items = ReplayFeed(bronze.order_items, deliveries_with_gap)
    orders = ReplayFeed(bronze.orders, deliveries_with_gap)

    input_row_counts = []
    for delivery in range(3):
        items.deliver(delivery)
        orders.deliver(delivery)
        query = join_items_to_orders(items.stream, orders.stream, sink)
        query.awaitTermination()
        input_row_counts.append(query.lastProgress.numInputRows)
    flush_pending_items(sink.warehouse)

    assert_matches_sql(
        sink.warehouse.read(ITEMS_WITH_ORDERS), ITEMS_WITH_TIMELY_ORDERS, data_dir
    )
    assert input_row_counts == [9, 0, 1]


def test_daily_intake_counts_rows_once_after_intraday_crash(spark, sink, odd_dir):
    intraday_boundary = LOAD_TIMESTAMPS[3] - timedelta(minutes=20)
    feed = ReplayFeed(
        Bronze.in_folder(spark, odd_dir).order_items,
        assign_delivery_by_boundaries(intraday_boundary),
    )

    def start_query():
        return start_intake_monitor(feed.stream, "order_items", sink)

    feed.deliver(0)
    run_crashing_stream(start_query, sink.warehouse, after_publishing=True)
    feed.deliver(1)
    start_query().awaitTermination()
    assert_matches_sql(
        sink.warehouse.read(intake_table_name("order_items")), DAILY_INTAKE, odd_dir
    )


def test_backlog_split_into_out_of_order_batches_produces_same_tables(
    spark, monkeypatch, warehouse, odd_dir
):
    monkeypatch.setattr(sinks, "MAX_BATCH_BYTES", 1)
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)

    def create_landing_stream(table_name: str):
        landing_dir = f"{warehouse.root}/landing/{table_name}"
        Bronze.in_folder(spark, odd_dir).table(table_name).repartition(4).write.parquet(
            landing_dir
        )
        return read_landing(spark, landing_dir, BRONZE_SCHEMAS[table_name])

    items = create_landing_stream("order_items")
    orders = create_landing_stream("orders")
    streaming_queries = [
        join_items_to_orders(items, orders, Sink(warehouse, "join")),
        start_intake_monitor(items, "order_items", Sink(warehouse, "intake")),
    ]
    for query in streaming_queries:
        query.awaitTermination()
        assert query.lastProgress.batchId == 3
    assert len(warehouse.require(SEEN_STATE_TABLE).folders) == 2
    flush_pending_items(warehouse)
    assert_matches_sql(
        warehouse.read(ITEMS_WITH_ORDERS), ITEMS_WITH_TIMELY_ORDERS, odd_dir
    )
    assert_matches_sql(
        warehouse.read(intake_table_name("order_items")), DAILY_INTAKE, odd_dir
    )


def test_daily_intake_counts_data_a_month_late_and_zero_fills_missing_days(spark, sink):
    order_rows = [
        (1, None, None, None, None, None, day(load_day)) for load_day in (0, 31, 0)
    ]
    feed = ReplayFeed(
        create_df(spark, BRONZE_SCHEMAS["orders"], order_rows).coalesce(1),
        F.monotonically_increasing_id(),
    )
    replay([feed], lambda: start_intake_monitor(feed.stream, "orders", sink))
    assert [
        row.row_count
        for row in sorted(sink.warehouse.read(intake_table_name("orders")).collect())
    ] == [2, *[0] * 30, 1]
