"""Test that objects created by user SQL persist across sessions and that published data cannot be modified."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from smeltery.lake import catalog
from smeltery.lake.branches import create_branch
from smeltery.lake.layers_script import LAYERS_SCRIPT
from smeltery.lake.sql_session import SqlSession, split_statements
from smeltery.lake.warehouse import Warehouse
from smeltery.plans.build import ALL_TABLES, build_warehouse
from smeltery.session import create_isolated_session, session_conf
from smeltery.sources.bronze import Bronze, copy_to_scratch_warehouse
from tests.support import files_under, create_df, collect_row_counts


def create_new_session(warehouse: Warehouse) -> SqlSession:
    return SqlSession(
        Warehouse(create_isolated_session(warehouse.spark), **warehouse.settings)
    )


def test_script_is_split_only_on_top_level_semicolons():
    script = "-- it's; first\nSELECT ';', `a;b` /* ; */ FROM t;;\n SELECT \"\\\";\" -- last;\n; /* end */"
    assert split_statements(script) == [
        "SELECT ';', `a;b` /* ; */ FROM t",
        'SELECT "\\";" -- last;\n',
    ]
    assert split_statements("BEGIN SELECT 1; END") == ["BEGIN SELECT 1; END"]


def test_tables_and_views_persist_across_sessions_until_dropped(
    spark, warehouse, tmp_path
):
    schema = f"{warehouse.prefix}own"
    create_new_session(warehouse).run(f"""
        CREATE SCHEMA {schema} LOCATION '{tmp_path}/schema';
        CREATE TABLE {schema}.parts USING parquet PARTITIONED BY (part) AS SELECT id, id % 2 AS part FROM range(4);
        CREATE TABLE placed (id bigint) USING parquet LOCATION '{tmp_path}/table';
        CREATE VIEW together AS SELECT id FROM placed UNION ALL SELECT id FROM {schema}.parts
    """)
    assert not spark.catalog.databaseExists(schema)

    second_session = create_new_session(warehouse)
    second_session.run(
        "ALTER TABLE placed ADD COLUMN note string; INSERT INTO placed VALUES (9, 'kept')"
    )
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_ALREADY_EXISTS"):
        second_session.run(f"CREATE TABLE {schema}.parts AS SELECT 1 AS id")

    third_session = create_new_session(warehouse)
    assert third_session.run(
        "SELECT sum(id), (SELECT max(note) FROM placed) FROM together"
    ).first() == (15, "kept")
    assert files_under(f"{tmp_path}/schema") and files_under(f"{tmp_path}/table")
    third_session.run(f"DROP TABLE {schema}.parts")
    assert create_new_session(warehouse).run(
        f"CREATE TABLE {schema}.parts AS SELECT 7 AS id; FROM {schema}.parts"
    ).collect() == [(7,)]


def test_sql_on_branch_does_not_modify_published_files(spark, warehouse):
    warehouse.replace("gold.numbers", spark.range(5))
    branch = create_branch(warehouse, "trial")
    files = files_under(warehouse.root)
    session = SqlSession(branch)
    for statement in (
        "INSERT OVERWRITE numbers VALUES (9)",
        "INSERT INTO numbers VALUES (9)",
        "TRUNCATE TABLE numbers",
    ):
        with pytest.raises((PermissionError, AnalysisException)):
            session.run(statement)
    session.run("DROP TABLE numbers; CREATE TABLE numbers AS SELECT 9")
    session.run(f"DROP SCHEMA {branch.schema_name('gold')} CASCADE")
    assert files_under(warehouse.root) == files
    assert (
        SqlSession(branch).run("FROM numbers").count()
        == warehouse.read("gold.numbers").count()
        == 5
    )


def test_layers_script_builds_same_tables_as_library(
    spark, warehouse, odd_dir, tmp_path
):
    script_warehouse = copy_to_scratch_warehouse(spark, odd_dir)
    locations = {
        f"{layer}_location": catalog.quote_literal(f"{tmp_path}/{layer}")
        for layer in ("silver", "gold")
    }
    SqlSession(script_warehouse).run(
        LAYERS_SCRIPT.format(prefix=script_warehouse.prefix, **locations)
    )
    build_warehouse(warehouse, Bronze.in_folder(spark, odd_dir))
    for name in ALL_TABLES:
        script_df = spark.table(script_warehouse.sql_name(name))
        library_df = warehouse.read(name)
        assert script_df.dtypes == library_df.dtypes and collect_row_counts(
            script_df
        ) == collect_row_counts(library_df)
    assert files_under(f"{tmp_path}/silver") and files_under(f"{tmp_path}/gold")


def test_timestamp_inserted_as_date_is_independent_of_session_time_zone(
    spark, warehouse
):
    days = [date(2025, 3, 9), date(1969, 12, 31)]
    timestamps = [(datetime.combine(day, datetime.max.time()),) for day in days] + [
        (None,)
    ]
    warehouse.create_schemas("silver")
    table_name = warehouse.sql_name("silver.days")
    catalog.declare_table(spark, table_name, "day date")
    for time_zone in ("America/New_York", "Asia/Tokyo"):
        with session_conf(spark, {"spark.sql.session.timeZone": time_zone}):
            catalog.insert_rows(
                table_name, create_df(spark, "day timestamp_ntz", timestamps)
            )
    assert collect_row_counts(spark.table(table_name)) == {
        (day,): 2 for day in [*days, None]
    }
