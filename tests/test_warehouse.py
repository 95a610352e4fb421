"""Tests for warehouse publishing, appends, branching, upserts and compaction."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from smeltery.lake import catalog
from smeltery.lake.branches import create_branch, merge_branch
from smeltery.lake.keyed import KeyedTable, upsert
from smeltery.lake.releases import PublishConflict
from smeltery.lake.upkeep import compact, find_unused_folders
from smeltery.lake.warehouse import MAIN_BRANCH, Warehouse
from smeltery.plans.drills import simulate_crash_during_write
from smeltery.session import run_concurrently, freeing_materialized, materialize
from tests.support import files_under, create_df, collect_row_counts

NAME = "silver.numbers"


def ids(warehouse: Warehouse, table_name: str = NAME) -> list[int]:
    """Return the table's sorted ids, asserting that direct storage reads and catalog reads agree."""
    stored_ids = sorted(
        row.id
        for row in warehouse.on_branch(warehouse.branch).read(table_name).collect()
    )
    assert (
        sorted(
            row.id
            for row in warehouse.spark.table(warehouse.sql_name(table_name)).collect()
        )
        == stored_ids
    )
    return stored_ids


def test_staged_table_is_visible_only_after_publish(spark, warehouse):
    original_df = warehouse.replace(NAME, spark.range(2))
    staged = warehouse.stage(
        NAME, warehouse.read(NAME).withColumn("id", F.col("id") + 10)
    )
    assert ids(warehouse) == [0, 1]
    warehouse.publish(staged)
    assert ids(warehouse) == [10, 11]
    assert collect_row_counts(original_df) == {(0,): 1, (1,): 1}


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(NAME, spark.range(2))
    failing_df = spark.range(100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99, "no room").isNull()
    )
    with pytest.raises(Exception, match="no room"):
        warehouse.replace(NAME, failing_df)
    assert ids(warehouse) == [0, 1]


def test_write_conflict_aborts_entire_publish(spark, warehouse):
    warehouse.replace(NAME, spark.range(1))
    staged_tables = [
        warehouse.stage("gold.other", spark.range(1)),
        warehouse.stage(NAME, spark.range(5)),
    ]
    warehouse.on_branch(MAIN_BRANCH).append(NAME, spark.range(1, 2))
    with pytest.raises(PublishConflict):
        warehouse.publish(*staged_tables)
    assert ids(warehouse) == [0, 1] and warehouse.table("gold.other") is None


def test_writes_to_different_tables_do_not_conflict(spark, warehouse):
    staged = warehouse.stage("gold.other", spark.range(1))
    warehouse.on_branch(MAIN_BRANCH).replace(NAME, spark.range(2))
    warehouse.publish(staged)
    assert set(warehouse.tables()) == {NAME, "gold.other"}


def test_concurrent_publishes_do_not_lose_updates(spark, warehouse):
    staged = warehouse.stage("state.any", spark.range(1))

    def publish_many(writer_id: int) -> None:
        writer_warehouse = warehouse.on_branch(MAIN_BRANCH)
        for i in range(25):
            writer_warehouse.publish(
                replace(staged, name=f"state.table_{writer_id}_{i}")
            )

    run_concurrently(spark, publish_many, range(4))
    assert len(warehouse.tables()) == warehouse.releases.latest() == 100


def test_append_supports_schema_evolution_without_rewriting_files(spark, warehouse):
    warehouse.append(NAME, create_df(spark, "id int, old string", [(1, "a")]))
    original_files = files_under(warehouse.root)
    warehouse.append(NAME, create_df(spark, "new boolean, id int", [(True, 2)]))

    expected = {(1, "a", None): 1, (2, None, True): 1}
    assert (
        collect_row_counts(warehouse.read(NAME))
        == collect_row_counts(spark.table(warehouse.sql_name(NAME)))
        == expected
    )
    assert {file.as_uri() for file in original_files} < set(
        warehouse.read(NAME).inputFiles()
    )


def test_append_rejects_column_type_change(spark, warehouse):
    warehouse.append(NAME, create_df(spark, "id int", [(1,)]))
    with pytest.raises(TypeError, match="cannot change to string"):
        warehouse.append(NAME, create_df(spark, "id string", [("1",)]))


def test_attach_finds_tables_at_custom_locations(spark, tmp_path):
    locations = {"silver": str(tmp_path / "other place")}
    Warehouse(
        spark, str(tmp_path / "root"), prefix="writer_", locations=locations
    ).replace(NAME, spark.range(2))
    reader = Warehouse(
        spark, str(tmp_path / "root"), prefix="reader_", locations=locations
    )
    reader.attach()
    assert ids(reader) == [0, 1]
    assert files_under(locations["silver"]) and not files_under(reader.root)


def test_replace_rejects_managed_table_not_owned_by_warehouse(spark, warehouse):
    warehouse.create_schemas("silver")
    spark.range(3).write.saveAsTable(warehouse.sql_name(NAME))
    with pytest.raises(ValueError, match="doesn't own"):
        warehouse.replace(NAME, spark.range(1))
    assert spark.table(warehouse.sql_name(NAME)).count() == 3 and not warehouse.tables()


def test_replace_rejects_external_table_not_owned_by_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.create_schemas("silver")
    catalog.declare_table(spark, warehouse.sql_name(NAME), "id bigint", str(tmp_path))
    with pytest.raises(ValueError, match="doesn't own"):
        warehouse.replace(NAME, spark.range(1))
    assert spark.table(warehouse.sql_name(NAME)).isEmpty()


def test_earlier_release_can_be_read_and_restored(spark, warehouse):
    for df in (spark.range(1), spark.range(3)):
        warehouse.replace(NAME, df)
    warehouse.replace("gold.later", spark.range(2))
    assert warehouse.read(warehouse.require(NAME, release=1)).count() == 1
    assert warehouse.restore(1) == warehouse.releases.changed_in(4) == [NAME]
    assert (ids(warehouse), ids(warehouse, "gold.later")) == ([0], [0, 1])
    with pytest.raises(LookupError, match="no release 9"):
        warehouse.restore(9)


def test_branch_is_isolated_until_merged_in_a_single_release(spark, warehouse):
    warehouse.replace(NAME, spark.range(1))
    branch = create_branch(warehouse, "trial")
    branch.append(NAME, spark.range(1, 2))
    branch.replace("gold.new", spark.range(1))
    warehouse.replace("gold.meanwhile", spark.range(1))
    assert (ids(warehouse), ids(branch)) == ([0], [0, 1])

    release = warehouse.releases.latest()
    assert merge_branch(branch, into=warehouse) == ["gold.new", NAME]
    assert warehouse.releases.latest() == release + 1
    assert ids(warehouse) == [0, 1] and set(warehouse.tables()) == {
        NAME,
        "gold.new",
        "gold.meanwhile",
    }


def test_merge_conflict_leaves_main_unchanged(spark, warehouse):
    warehouse.replace(NAME, spark.range(1))
    branch = create_branch(warehouse, "trial")
    branch.append(NAME, spark.range(1, 2))
    warehouse.append(NAME, spark.range(2, 3))
    with pytest.raises(PublishConflict):
        merge_branch(branch, into=warehouse)
    assert ids(warehouse) == [0, 2]


def test_create_branch_rejects_duplicate_name(warehouse):
    create_branch(warehouse, "trial")
    with pytest.raises(FileExistsError):
        create_branch(warehouse, "trial")


KEYED_COLUMNS = "id bigint, version int, value string"


def test_upsert_ignores_stale_versions_and_is_idempotent(spark, warehouse):
    initial_rows = [
        (1, 5, "old"),
        (2, 5, "old"),
        (3, 5, "old"),
        (4, None, "old"),
        (5, 5, "old"),
        (6, 5, "old"),
    ]
    changes = [
        (1, 6, None),
        (2, 5, "tie"),
        (3, 4, "stale"),
        (4, None, "tie"),
        (5, None, "stale"),
        (7, 1, "new"),
    ]
    for rows in (initial_rows, changes, changes):
        upsert(
            warehouse, NAME, create_df(spark, KEYED_COLUMNS, rows), "id", ["version"]
        )
    assert [row.value for row in warehouse.read(NAME).orderBy("id").collect()] == [
        *(None, "tie", "old", "tie", "old", "old", "new")
    ]


@pytest.mark.parametrize("spacing", [1, 1 << 40], ids=["dense ids", "wide gaps"])
def test_upsert_splits_large_table_and_rewrites_only_affected_key_ranges(
    spark, small_ranges, warehouse, spacing
):
    def create_versioned_df(start: int, end: int, version: int):
        return spark.range(start * spacing, end * spacing, spacing, 1).withColumn(
            "version", F.lit(version)
        )

    for batch_df in (create_versioned_df(0, 10, 1), create_versioned_df(10, 20_000, 1)):
        upsert(warehouse, NAME, batch_df, "id", ["version"])
    folders_before = warehouse.require(NAME).folders
    upsert(
        warehouse,
        NAME,
        create_versioned_df(-1, 1, 2).union(create_versioned_df(19_999, 20_001, 2)),
        "id",
        ["version"],
    )

    assert (
        len(folders_before) >= 9
        and len(folders_before.keys() - warehouse.require(NAME).folders.keys()) == 2
    )
    assert ids(warehouse) == [i * spacing for i in range(-1, 20_001)]
    assert warehouse.read(NAME).where("version = 2").count() == 4


def test_growth_estimate_splits_key_ranges_in_a_single_write(
    spark, small_ranges, warehouse
):
    table = KeyedTable(warehouse, NAME, "id")
    odd_ids_df = spark.range(1, 24_000, 2, 1)
    warehouse.publish(table.stage_whole(spark.range(0, 24_000, 3, 1)))
    folders_before = table.state().folders
    files_before = files_under(warehouse.root)
    changes_df = odd_ids_df.union(create_df(spark, "id bigint", [(None,)]))
    warehouse.publish(
        table.stage_replacement(
            changes_df,
            changes_df,
            growth=sum(map(warehouse.files.size, folders_before)) * 3 // 2,
        )
    )

    folders_after = table.state().folders
    assert len(folders_after) > len(folders_before) > 1
    assert files_under(warehouse.root) - files_before == set().union(
        *map(files_under, folders_after)
    )
    assert collect_row_counts(warehouse.read(NAME)) == {
        (key,): 1 for key in (None, *range(1, 24_000, 2), *range(0, 24_000, 3))
    }


def test_keyed_table_can_be_emptied_and_repopulated(spark, at_scale, warehouse):
    table = KeyedTable(warehouse, NAME, "id")
    single_row_df = spark.range(1)
    warehouse.publish(table.stage_whole(single_row_df))
    warehouse.publish(table.stage_replacement(single_row_df, single_row_df.limit(0)))
    assert ids(warehouse) == []
    warehouse.publish(table.stage_replacement(single_row_df, single_row_df))
    assert ids(warehouse) == [0]


def test_interrupted_upsert_leaves_table_unchanged(spark, warehouse):
    upsert(warehouse, NAME, spark.range(2), "id", ["id"])
    assert simulate_crash_during_write(
        warehouse,
        NAME,
        lambda target: upsert(target, NAME, spark.range(50), "id", ["id"]),
    )
    assert ids(warehouse) == [0, 1]


def test_compaction_preserves_rows_and_skips_large_folders(spark, warehouse):
    for df in (
        spark.range(3, 20_000),
        spark.range(1),
        spark.range(1, 2),
        spark.range(2, 3),
    ):
        warehouse.append(NAME, df)
    large_folder = next(iter(warehouse.require(NAME).folders))

    assert compact(warehouse, NAME, smaller_than=10_000) == 3
    assert compact(warehouse, NAME, smaller_than=10_000) == 0
    assert large_folder in warehouse.require(NAME).folders and ids(warehouse) == list(
        range(20_000)
    )


def test_find_unused_folders_returns_only_unreferenced_folders_past_retention(
    spark, warehouse
):
    def replace_and_get_folder() -> str:
        warehouse.replace(NAME, spark.range(1))
        return next(iter(warehouse.require(NAME).folders))

    replace_and_get_folder()
    create_branch(warehouse, "trial")
    superseded_folder = replace_and_get_folder()
    _ = replace_and_get_folder()
    upsert(warehouse, "gold.keyed", spark.range(1), "id", ["id"])
    [orphan_folder] = warehouse.stage(NAME, spark.range(1)).folders
    catalog.create_table_as(warehouse.sql_name("silver.by_hand"), spark.range(1))

    assert find_unused_folders(warehouse, 1) == []
    assert find_unused_folders(warehouse, 100, timedelta(0)) == [orphan_folder]
    assert find_unused_folders(warehouse, 1, timedelta(0)) == sorted(
        [superseded_folder, orphan_folder]
    )


def test_freeing_materialized_deletes_only_data_materialized_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with freeing_materialized(spark):
        scoped_files = run_concurrently(
            spark, lambda count: materialize(spark.range(count)).inputFiles()[0], [1, 2]
        )
    assert outer_df.count() == 1 and not any(
        files_under(file.rpartition("/")[0]) for file in scoped_files
    )
