"""Test the bronze loader and maintenance operations across multiple nightly runs."""

from datetime import timedelta

import pytest

from smeltery.lake.upkeep import compact
from smeltery.lake.warehouse import Warehouse
from smeltery.plans import queries, sql
from smeltery.plans.drills import (
    simulate_crash_during_load,
    simulate_crash_during_write,
)
from smeltery.plans.load import (
    ALREADY_LOADED,
    FAILED,
    LOADED,
    NO_NEW_DATA,
    FULL_LOOKBACK,
    load_schema,
    load_table,
)
from smeltery.plans.maintenance import remove_repeats, roll_back
from smeltery.sources.bronze import copy_to_scratch_warehouse
from smeltery.sources.folder import FolderSource
from tests.support import (
    assert_matches_sql,
    day,
    files_under,
    get_executed_plan,
    collect_row_counts,
    write_tables,
)


@pytest.fixture
def load(spark, warehouse, tmp_path):
    """Return a function that loads customers, given as {id: day last updated}, on a given run day."""

    def run(run_day: float, updated_days: dict[int, float | None], **options):
        rows = [
            (key, None, None, None, None if n is None else day(n))
            for key, n in updated_days.items()
        ]
        source = FolderSource(spark, write_tables(tmp_path, {"src_customers": rows}))
        return load_table(source, "customers", warehouse, day(run_day), **options)

    return run


def stored(warehouse: Warehouse) -> list[tuple[int, int]]:
    """Return sorted (ingestion day, customer ID) pairs for all rows in bronze.customers."""
    rows = warehouse.read("bronze.customers").collect()
    return sorted(
        ((row.ingestion_timestamp - day(0)).days, row.customer_id) for row in rows
    )


def test_first_load_is_full_and_later_loads_are_incremental(load, warehouse):
    assert load(10, {1: 1, 2: None, 3: 2}).rows_appended == 3
    result = load(20, {1: 10, 2: None, 3: 15, 4: 10.001})
    assert (result.status, result.watermark, result.rows_appended) == (
        LOADED,
        day(10),
        2,
    )
    assert stored(warehouse) == [(10, 1), (10, 2), (10, 3), (20, 3), (20, 4)]


def test_empty_batch_writes_nothing(load, warehouse):
    assert load(5, {}).status == NO_NEW_DATA and not warehouse.tables()
    load(10, {1: 1})
    files = files_under(warehouse.root)
    release = warehouse.releases.latest()
    assert load(20, {1: 1}).status == NO_NEW_DATA
    assert (files_under(warehouse.root), warehouse.releases.latest()) == (
        files,
        release,
    )


def test_rerun_does_not_reload_future_dated_rows(load, warehouse):
    load(10, {1: 99})
    assert load(10, {1: 99}).status == ALREADY_LOADED
    assert stored(warehouse) == [(10, 1)]


def test_unreadable_table_raises_instead_of_triggering_full_reload(load, warehouse):
    load(10, {1: 1})
    for file in files_under(warehouse.root):
        # Simulate file corruption.
        file.write_bytes(b"not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(20, {1: 1})
    assert len(warehouse.require("bronze.customers").folders) == 1


def test_load_does_not_read_files_older_than_latest_batch(load, warehouse):
    load(10, {1: 1})
    first_batch_files = files_under(warehouse.root)
    load(20, {1: 15})
    for file in first_batch_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"damaged")
    assert load(30, {1: 25}).watermark == day(20)


def test_lookback_is_relative_to_latest_update_regardless_of_age(load):
    load(100, {1: 9})
    assert load(101, {1: 9}, look_back=timedelta(days=3)).watermark == day(6)


def test_lookback_loads_late_rows_within_window_without_duplicates(load, warehouse):
    load(10, {1: 9})
    late_updates = {1: 9, 2: 6, 3: 5.999, 4: None}
    assert [
        load(run_day, late_updates, look_back=timedelta(days=3)).rows_appended
        for run_day in (11, 12)
    ] == [1, 0]
    assert stored(warehouse) == [(10, 1), (11, 2)]


def test_lookback_compares_all_rows_when_stored_timestamps_are_null(load, warehouse):
    load(10, {1: None})
    load(11, {1: None, 2: None, 3: 1}, look_back=timedelta(days=1))
    assert stored(warehouse) == [(10, 1), (11, 2), (11, 3)]


def test_full_lookback_loads_changes_missed_by_watermark_exactly_once(
    spark, warehouse, tmp_path
):
    def run_full_lookback(run_day: int, *rows) -> int:
        customers = [
            (key, name, None, None, updated_day and day(updated_day))
            for key, name, updated_day in rows
        ]
        source = FolderSource(
            spark, write_tables(tmp_path, {"src_customers": customers})
        )
        return load_table(
            source, "customers", warehouse, day(run_day), look_back=FULL_LOOKBACK
        ).rows_appended

    run_full_lookback(10, (1, "Ann", 1), (2, "Bo", 1))
    missed = (
        (1, "Anne", 1),
        (2, "Bo", 1),
        (3, "Unstamped", None),
        (4, "Backdated", -300),
    )
    assert [
        run_full_lookback(11, *missed),
        run_full_lookback(12, *missed),
        run_full_lookback(13, (1, "Ann", 1)),
    ] == [3, 0, 1]
    assert stored(warehouse) == [(10, 1), (10, 2), (11, 1), (11, 3), (11, 4), (13, 1)]


def test_incremental_filter_is_pushed_down(spark, small_dir):
    plan = get_executed_plan(
        FolderSource(spark, small_dir).read("orders", changed_after=day(0))
    )
    assert "GreaterThan(updated_at" in plan.partition("PushedFilters")[2]


def test_restart_loads_only_unfinished_tables(spark, odd_dir):
    source = FolderSource(spark, odd_dir)
    warehouse = copy_to_scratch_warehouse(spark, odd_dir)
    tables_before = warehouse.tables()
    assert simulate_crash_during_load(source, warehouse, queries.RUN_TIMESTAMP)
    assert files_under(f"{warehouse.root}/bronze/order_items") and not files_under(
        f"{warehouse.root}/bronze/products"
    )
    assert warehouse.table("bronze.order_items") == tables_before["bronze.order_items"]

    statuses = {
        result.table_name: result.status
        for result in load_schema(source, warehouse, queries.RUN_TIMESTAMP)
    }
    assert statuses == dict(
        customers=ALREADY_LOADED,
        orders=ALREADY_LOADED,
        order_items=LOADED,
        products=LOADED,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_table_failure_does_not_block_other_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = queries.bronze_load_table_failure(spark, data_dir)
    assert_matches_sql(report_df.drop("error"), sql.NIGHTLY_LOAD_STATUSES, data_dir)
    assert all(bool(row.error) == (row.status == FAILED) for row in report_df.collect())


def test_rollback_drops_whole_batches_without_rewrite_and_loader_resumes(
    load, warehouse
):
    for run_day in (10, 20, 30):
        load(run_day, {run_day: run_day - 1})
    files = files_under(warehouse.root)
    assert [roll_back(warehouse, day(20)) for _ in range(2)] == [
        {"customers": 2},
        {"customers": 0},
    ]
    assert files_under(warehouse.root) == files
    assert load(40, {10: 9, 20: 19, 30: 29}).watermark == day(10)
    assert stored(warehouse) == [(10, 10), (40, 20), (40, 30)]


def test_rollback_handles_compacted_batches_and_can_empty_table(load, warehouse):
    for run_day in (10, 20, 30):
        load(run_day, {run_day: run_day - 1})
    assert compact(warehouse, "bronze.customers") == 2
    assert roll_back(warehouse, day(15)) == {"customers": 2} and stored(warehouse) == [
        (10, 10)
    ]
    assert roll_back(warehouse, day(0)) == {"customers": 1} and stored(warehouse) == []
    assert load(40, {1: None}).rows_appended == 1


@pytest.mark.parametrize(
    "repair",
    [
        lambda target: roll_back(target, day(0)),
        lambda target: remove_repeats(target, "orders"),
    ],
    ids=["roll_back", "remove_repeats"],
)
def test_interrupted_repair_leaves_tables_unchanged(spark, odd_dir, repair):
    warehouse = copy_to_scratch_warehouse(spark, odd_dir)
    tables_before = warehouse.tables()
    assert simulate_crash_during_write(warehouse, "bronze.orders", repair)
    assert warehouse.tables() == tables_before


def test_deduplication_is_idempotent(spark, odd_dir):
    warehouse = copy_to_scratch_warehouse(spark, odd_dir, ["orders"])
    snapshots = []
    for _ in range(2):
        remove_repeats(warehouse, "orders")
        snapshots.append(collect_row_counts(warehouse.read("bronze.orders")))
    assert snapshots[0] == snapshots[1]
