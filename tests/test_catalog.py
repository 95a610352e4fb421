from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from smeltery.lake import catalog, queries
from smeltery.lake.partitioned import create_monthly_table, read_date_range
from smeltery.model import TABLES
from smeltery.sources.bronze import Bronze
from tests.support import (
    files_under,
    create_df,
    collect_row_counts,
    fetch_sql_pandas_df,
    fetch_sql_rows,
)


def test_catalog_browse_lists_all_six_tables(spark, small_dir):
    declared_columns = "product_id,product_name,category,price,available"
    expected = [
        ("silver", "products", declared_columns, 0),
        ("gold", "test_table", declared_columns, 0),
    ]
    for table_name in TABLES:
        bronze_pdf = fetch_sql_pandas_df(f"FROM bronze_{table_name}", small_dir)
        expected.append(
            ("bronze", table_name, ",".join(bronze_pdf.columns), len(bronze_pdf))
        )
    assert collect_row_counts(queries.catalog_browse(spark, small_dir)) == Counter(
        ("spark_catalog", *row) for row in expected
    )


def test_ctas_sample_contains_ten_bronze_rows(spark, odd_dir, empty_dir):
    sample = collect_row_counts(queries.ctas_sample(spark, odd_dir))
    assert sample.total() == 10 and sample <= Counter(
        fetch_sql_rows("FROM bronze_orders", odd_dir)
    )
    assert queries.ctas_sample(spark, empty_dir).count() == 0


def test_creating_existing_table_raises_and_preserves_data(spark, warehouse):
    warehouse.create_schemas("silver")
    table_name = warehouse.sql_name("silver.test")
    catalog.create_table_as(table_name, spark.range(2))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        catalog.create_table_as(table_name, spark.range(5))
    assert spark.table(table_name).count() == 2 and files_under(
        warehouse.locations["silver"]
    )


def test_declared_table_uses_given_location_and_inserts_by_column_name(
    spark, warehouse, tmp_path
):
    warehouse.create_schemas("silver")
    table_name = warehouse.sql_name("silver.declared")
    location = str(tmp_path / "it's here")
    catalog.declare_table(spark, table_name, "a string, b string", location)
    catalog.insert_rows(
        table_name, create_df(spark, "b string, a string", [("second", "first")])
    )
    assert collect_row_counts(spark.table(table_name)) == {
        ("first", "second"): 1
    } and files_under(location)


def test_default_schema_is_scoped_to_one_statement(spark, warehouse):
    warehouse.replace("gold.numbers", spark.range(3))
    assert (
        catalog.run_sql(
            spark, "SELECT * FROM numbers", warehouse.schema_name("gold")
        ).count()
        == 3
    )
    with pytest.raises(AnalysisException):
        catalog.run_sql(spark, "SELECT * FROM missing", warehouse.schema_name("gold"))
    assert spark.catalog.currentDatabase() == "default"


def test_read_date_range_prunes_monthly_partitions(spark, warehouse, odd_dir):
    warehouse.create_schemas("silver")
    table_name = warehouse.sql_name("silver.monthly")
    orders_df = Bronze.in_folder(spark, odd_dir).orders
    create_monthly_table(table_name, orders_df, "order_date")
    assert collect_row_counts(
        spark.table(table_name).select(orders_df.columns)
    ) == collect_row_counts(orders_df)

    for file in files_under(warehouse.root):
        if not file.parent.name.endswith(("2024-11-01", "2024-12-01", "2025-01-01")):
            # Corrupt the file so that any attempt to read it fails.
            file.write_bytes(b"damaged")
    start_date = date(2024, 11, 15)
    end_date = date(2025, 1, 15)
    expected_df = orders_df.where(orders_df.order_date.between(start_date, end_date))
    assert collect_row_counts(
        read_date_range(spark, table_name, "order_date", start_date, end_date)
    ) == collect_row_counts(expected_df)
