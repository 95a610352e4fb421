"""Tests for full builds and incremental refreshes of the silver and gold layers."""

from datetime import date
from decimal import Decimal

import pytest

from smeltery.functions.times import format_timestamp
from smeltery.lake import catalog
from smeltery.lake.keyed import KeyedTable
from smeltery.lake.upkeep import compact
from smeltery.model import BRONZE_SCHEMAS
from smeltery.operators import lookup
from smeltery.plans import gold, refresh, silver, sql
from smeltery.plans.build import ALL_TABLES, build_warehouse, run_source_to_gold
from smeltery.plans.catalog_layers import CatalogLayers
from smeltery.plans.drills import simulate_crash_during_write
from smeltery.plans.load import ALREADY_LOADED, LOADED, FULL_LOOKBACK, load_table
from smeltery.plans.maintenance import (
    get_catch_up_outcome,
    write_corrected_table,
    roll_back,
    with_corrections,
)
from smeltery.plans.marts import CUSTOMER_LTV, DAILY_SALES, PRODUCT_SALES, stage_build
from smeltery.plans.refresh import BUILT, REFRESHED, UP_TO_DATE, refresh_mart
from smeltery.quality.gate import AuditFailed
from smeltery.sources.bronze import Bronze, copy_to_scratch_warehouse
from smeltery.sources.folder import FolderSource
from tests.odd_shop import LOAD_TIMESTAMPS
from tests.support import (
    assert_matches_sql,
    day,
    files_under,
    create_df,
    count_spark_jobs,
    collect_row_counts,
    write_tables,
)

ALL_VERSIONS_SQL = {
    "gold.gold_customer_ltv": sql.CUSTOMER_LTV,
    "gold.gold_product_sales": sql.PRODUCT_SALES,
    "gold.gold_daily_sales_summary": sql.DAILY_SALES,
}
LATEST_VERSIONS_SQL = {
    "gold.gold_customer_ltv": sql.CURRENT_CUSTOMER_LTV,
    "gold.gold_product_sales": sql.CURRENT_PRODUCT_SALES,
    "gold.gold_daily_sales_summary": sql.CURRENT_DAILY_SALES,
}
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
FRIDAY = date(2025, 1, 10)


def shop(spark, customers, orders) -> Bronze:
    """Build bronze tables from (id, name, load_day) customers and (id, customer_id, date, amount, load_day) orders."""
    # The email address is synthetic.
    customer_rows = [
        (key, name, "someone@shop.test", None, day(load_day), day(load_day))
        for key, name, load_day in customers
    ]
    order_rows = [
        (*order, Decimal(amount), None, day(load_day), day(load_day))
        for *order, amount, load_day in orders
    ]
    rows_by_table = {"customers": customer_rows, "orders": order_rows}
    return Bronze(
        lambda name: create_df(spark, BRONZE_SCHEMAS[name], rows_by_table[name])
    )


def test_join_fans_out_unless_built_on_latest_versions(spark):
    bronze = shop(
        spark,
        [(1, "Ann", 1), (1, "Anne", 2)],
        [(1, 1, MONDAY, 10, 1), (1, 1, MONDAY, 30, 2)],
    )

    def collect_customer_ltv(view: Bronze):
        ltv_df = gold.customer_ltv(silver.customers(view), silver.orders(view))
        return sorted(
            ltv_df.select("customer_name", "total_orders", "total_spent").collect()
        )

    assert collect_customer_ltv(bronze) == [("ann", 4, 80), ("anne", 4, 80)]
    assert collect_customer_ltv(bronze.current()) == [("anne", 1, 30)]


def test_rebuild_overwrites_previous_build(spark, warehouse, odd_dir):
    bronze = Bronze.in_folder(spark, odd_dir)
    for view, statements in (
        (bronze, ALL_VERSIONS_SQL),
        (bronze.current(), LATEST_VERSIONS_SQL),
    ):
        assert sorted(build_warehouse(warehouse, view)) == sorted(ALL_TABLES)
        for table_name, statement in statements.items():
            assert_matches_sql(
                spark.table(warehouse.sql_name(table_name)), statement, odd_dir
            )


def test_restarted_build_writes_only_missing_tables(spark, warehouse, odd_dir):
    tables = ["silver.silver_orders", "gold.gold_daily_sales_summary"]

    def build(target):
        return build_warehouse(
            target, Bronze.in_folder(spark, odd_dir), tables=tables, run_id="night"
        )

    assert simulate_crash_during_write(warehouse, tables[1], build)
    assert (
        files_under(warehouse.locations["gold"])
        and list(warehouse.tables()) == tables[:1]
    )
    assert build(warehouse) == tables[1:]


def test_audit_failure_on_duplicate_keys_preserves_published_table(
    spark, warehouse, odd_dir
):
    bronze = Bronze.in_folder(spark, odd_dir)
    table_name = "silver.silver_orders"
    build_warehouse(warehouse, bronze.current(), tables=[table_name], audit=True)
    with pytest.raises(AuditFailed, match="order_id more than once"):
        build_warehouse(warehouse, bronze, tables=[table_name], audit=True)
    assert_matches_sql(warehouse.read(table_name), sql.CURRENT_SILVER_ORDERS, odd_dir)


def test_bronze_reads_externally_loaded_catalog_tables(spark, warehouse):
    ddl = "customer_id int, name string, email string, created_at date, updated_at date, ingestion_timestamp date"
    # Synthetic customer record.
    raw_df = create_df(
        spark,
        f"{ddl}, extra int",
        [(1, " Ann", "ann@shop.test", None, MONDAY, MONDAY, 0)],
    )
    warehouse.replace("bronze.customers", raw_df)
    customers_df = silver.customers(
        Bronze.in_catalog(spark, warehouse.schema_name("bronze"))
    )
    assert collect_row_counts(customers_df) == {
        (1, "ann", "ann@shop.test", None, day(5)): 1
    }
    assert customers_df.dtypes[0] == ("customer_id", "bigint")


def test_incomplete_load_blocks_downstream_builds(spark, odd_dir):
    source = FolderSource(spark, odd_dir)
    warehouse = copy_to_scratch_warehouse(spark, odd_dir)
    assert simulate_crash_during_write(
        warehouse,
        "bronze.orders",
        lambda target: run_source_to_gold(source, target, day(400)),
    )
    assert not warehouse.layer("silver") and not warehouse.layer("gold")


@pytest.mark.parametrize(
    ("mart", "statement"),
    [
        pytest.param(DAILY_SALES, sql.CURRENT_DAILY_SALES, id="daily_sales"),
        pytest.param(CUSTOMER_LTV, sql.CURRENT_CUSTOMER_LTV, id="customer_ltv"),
        pytest.param(PRODUCT_SALES, sql.CURRENT_PRODUCT_SALES, id="product_sales"),
    ],
)
def test_incremental_refresh_matches_full_build_and_rerun_is_noop(
    spark, warehouse, odd_dir, mart, statement
):
    bronze = Bronze.in_folder(spark, odd_dir)
    snapshots = [
        bronze.loaded_before(LOAD_TIMESTAMPS[0]),
        bronze.loaded_before(LOAD_TIMESTAMPS[5]),
        bronze,
    ]
    assert [refresh_mart(warehouse, mart, snapshot) for snapshot in snapshots] == [
        BUILT,
        REFRESHED,
        REFRESHED,
    ]
    assert_matches_sql(warehouse.read(mart.table), statement, odd_dir)

    files_before = files_under(warehouse.root)
    assert (
        refresh_mart(warehouse, mart, bronze) == UP_TO_DATE
        and files_under(warehouse.root) == files_before
    )


def test_refresh_is_exact_when_id_filter_is_saturated(
    spark, at_scale, monkeypatch, warehouse, odd_dir
):
    monkeypatch.setattr(lookup, "FILTER_WORDS", 1)
    bronze = Bronze.in_folder(spark, odd_dir)
    for snapshot in (bronze.loaded_before(LOAD_TIMESTAMPS[8]), bronze):
        refresh_mart(warehouse, PRODUCT_SALES, snapshot)
    assert_matches_sql(
        warehouse.read(PRODUCT_SALES.table), sql.CURRENT_PRODUCT_SALES, odd_dir
    )


def test_refresh_applies_net_changes_to_ledger_and_resolves_pending_orders(
    spark, warehouse
):
    unchanged_order = (1, 1, FRIDAY, 7, 1)
    redated_order = (2, 1, MONDAY, 10, 1)
    orphan_order = (3, 2, None, 5, 1)
    bronze = shop(
        spark,
        [(1, "Ann", 1), (2, "Late", 2)],
        [unchanged_order, redated_order, orphan_order, (2, 1, TUESDAY, 10, 2)],
    )
    refresh_mart(warehouse, DAILY_SALES, bronze.loaded_before(day(2)))
    assert warehouse.read(DAILY_SALES.waiting).collect() == [(None, 2, 1, 5)]
    refresh_mart(warehouse, DAILY_SALES, bronze)

    assert collect_row_counts(warehouse.read(DAILY_SALES.ledger)) == {
        (FRIDAY, 1, 7): 1,
        (TUESDAY, 1, 10): 1,
        (None, 1, 5): 1,
    }
    assert warehouse.read(DAILY_SALES.waiting).isEmpty()
    assert {row.order_date for row in warehouse.read(DAILY_SALES.table).collect()} == {
        TUESDAY,
        FRIDAY,
        None,
    }


def test_refresh_reads_only_key_ranges_of_updated_and_inserted_orders(
    spark, at_scale, small_ranges, warehouse
):
    keys = range(12_000)
    history = shop(
        spark,
        [(key, "Ann", 1) for key in keys],
        [(key, key, MONDAY, 10, 1) for key in keys],
    )
    for table_name in ("customers", "orders"):
        warehouse.append(f"bronze.{table_name}", history.table(table_name))
    refresh_mart(warehouse, CUSTOMER_LTV, Bronze.in_warehouse(warehouse))

    pruned_folders = list(warehouse.require("bronze.orders").folders)
    for table_name in (CUSTOMER_LTV.versions, CUSTOMER_LTV.ledger, CUSTOMER_LTV.table):
        folders = warehouse.require(table_name).folders
        pruned_folders += sorted(folders, key=lambda folder: int(folders[folder]))[1:-1]
    for file in set().union(*map(files_under, pruned_folders)):
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"damaged")

    changes_df = shop(
        spark, [], [(0, 0, MONDAY, 15, 2), (12_000, 11_999, FRIDAY, 20, 2)]
    ).orders
    warehouse.append("bronze.orders", changes_df)
    assert (
        refresh_mart(warehouse, CUSTOMER_LTV, Bronze.in_warehouse(warehouse))
        == REFRESHED
        and len(pruned_folders) > 10
    )
    updated_df = (
        KeyedTable(warehouse, CUSTOMER_LTV.table, "customer_id")
        .ranges_of(changes_df)
        .where("total_spent <> 10")
    )
    assert dict(updated_df.select("customer_id", "total_spent").collect()) == {
        0: 15,
        11_999: 30,
    }


def test_reload_with_same_timestamp_triggers_rebuild_but_compaction_does_not(
    spark, warehouse
):
    def load_and_refresh(order_id: int, amount: int, load_day: int) -> str:
        orders_df = shop(spark, [], [(order_id, 1, MONDAY, amount, load_day)]).orders
        warehouse.publish(
            warehouse.stage_append(
                "bronze.orders", orders_df, format_timestamp(day(load_day))
            )
        )
        return refresh_mart(warehouse, DAILY_SALES, Bronze.in_warehouse(warehouse))

    warehouse.append("bronze.customers", shop(spark, [(1, "Ann", 1)], []).customers)
    assert [
        load_and_refresh(1, 10, load_day=1),
        load_and_refresh(2, 9999, load_day=2),
    ] == [BUILT, REFRESHED]
    roll_back(warehouse, day(2))
    assert [
        load_and_refresh(2, 20, load_day=2),
        load_and_refresh(3, 30, load_day=3),
    ] == [BUILT, REFRESHED]
    assert (
        compact(warehouse, "bronze.orders") == 2
        and load_and_refresh(4, 40, load_day=4) == REFRESHED
    )
    assert collect_row_counts(warehouse.read(DAILY_SALES.table)) == {
        (MONDAY, 4, 100, 25): 1
    }


def test_catalog_run_creates_eleven_tables_and_load_is_idempotent(
    spark, warehouse, odd_dir, tmp_path
):
    layers = CatalogLayers(
        spark, format="orc", prefix=warehouse.prefix, location=str(tmp_path)
    )
    assert {
        result.status for result in layers.run(FolderSource(spark, odd_dir), day(400.5))
    } == {LOADED}
    assert {
        result.status
        for result in layers.load(FolderSource(spark, odd_dir), day(400.5))
    } == {ALREADY_LOADED}
    assert catalog.build_table_inventory(spark, f"{warehouse.prefix}*").count() == 11
    orc_df = spark.read.orc(f"{tmp_path}/bronze/order_items").drop(
        "ingestion_timestamp"
    )
    assert_matches_sql(orc_df, "FROM src_order_items", odd_dir)


def test_catch_up_reports_remaining_mismatches_and_corrections_resolve_them(
    spark, odd_dir
):
    source = FolderSource(spark, odd_dir)
    warehouse = copy_to_scratch_warehouse(spark, odd_dir, ["orders"])
    load_table(source, "orders", warehouse, day(400), look_back=FULL_LOOKBACK)
    source_df = source.read("orders")
    bronze = Bronze.in_warehouse(warehouse)

    def get_mismatched_ids(view: Bronze) -> set[int]:
        return {
            row[0]
            for row in collect_row_counts(source_df)
            - collect_row_counts(view.current().orders.select(source_df.columns))
        }

    unresolved_df = get_catch_up_outcome(
        source_df, bronze.orders, "order_id", day(400)
    ).where("NOT is_current")
    assert (
        {row.row_id for row in unresolved_df.collect()}
        == get_mismatched_ids(bronze)
        != set()
    )
    write_corrected_table(warehouse, bronze, source, "orders")
    assert not get_mismatched_ids(with_corrections(warehouse, bronze))


def test_concurrent_load_during_refresh_is_applied_exactly_once(
    spark, monkeypatch, warehouse
):
    bronze = shop(
        spark, [(1, "Ann", 1)], [(1, 1, MONDAY, 10, 1), (2, 1, MONDAY, 10, 2)]
    )
    warehouse.create_schemas("bronze")
    table_name = warehouse.sql_name("bronze.orders")
    catalog.create_table_as(table_name, bronze.orders.where("order_id = 1"))

    def load_then_stage_build(*args):
        catalog.insert_rows(table_name, bronze.orders.where("order_id = 2"))
        return stage_build(*args)

    monkeypatch.setattr(refresh, "stage_build", load_then_stage_build)
    outcomes = [
        refresh_mart(
            warehouse, DAILY_SALES, bronze.with_tables(orders=spark.table(table_name))
        )
        for _ in range(2)
    ]
    assert outcomes == [BUILT, REFRESHED]
    assert collect_row_counts(warehouse.read(DAILY_SALES.table)) == {
        (MONDAY, 2, 20, 10): 1
    }


def test_refresh_rebuilds_after_bronze_rollback(spark, warehouse):
    bronze = shop(
        spark, [(1, "Ann", 1)], [(1, 1, MONDAY, 10, 1), (2, 1, TUESDAY, 10, 2)]
    )
    refresh_mart(warehouse, DAILY_SALES, bronze)
    assert refresh_mart(warehouse, DAILY_SALES, bronze.loaded_before(day(2))) == BUILT
    assert collect_row_counts(warehouse.read(DAILY_SALES.table)) == {
        (MONDAY, 1, 10, 10): 1
    }


def test_exported_files_are_rescanned_only_when_changed(spark, warehouse, tmp_path):
    def write_export(amount: int) -> None:
        # Synthetic customers. The second has a null ingestion timestamp, so it doesn't count as loaded.
        customers = [
            (key, "Ann", "ann@shop.test", None, None, load_ts)
            for key, load_ts in ((1, day(1)), (2, None))
        ]
        orders = [(1, 1, MONDAY, amount, None, None, day(1))] * 2
        write_tables(tmp_path, {"bronze_customers": customers, "bronze_orders": orders})

    def read_export() -> Bronze:
        return Bronze.in_folder(spark, str(tmp_path))

    def get_progress() -> refresh.RefreshProgress:
        return refresh.get_refresh_progress(
            warehouse.require(DAILY_SALES.ledger),
            read_export(),
            ["orders", "customers"],
        )

    write_export(10)
    refresh_mart(warehouse, DAILY_SALES, read_export())
    assert count_spark_jobs(spark, get_progress) == 0
    assert collect_row_counts(get_progress().now.ids("customers")) == {(1,): 1}
    assert refresh_mart(warehouse, DAILY_SALES, read_export()) == UP_TO_DATE

    write_export(20)
    assert refresh_mart(warehouse, DAILY_SALES, read_export()) == BUILT
    assert collect_row_counts(warehouse.read(DAILY_SALES.table)) == {
        (MONDAY, 1, 20, 20): 1
    }
