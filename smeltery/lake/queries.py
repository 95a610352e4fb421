"""Catalog, SQL and table management jobs that run against a directory of exported tables in a scratch warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.lake import catalog
from smeltery.lake.branches import create_branch, merge_branch
from smeltery.lake.keyed import KeyedTable, upsert
from smeltery.lake.layers_script import LAYERS_SCRIPT
from smeltery.lake.partitioned import create_monthly_table, read_date_range
from smeltery.lake.sql_session import SqlSession
from smeltery.lake.warehouse import Warehouse
from smeltery.model import INGESTED_AT, LISTING_SCHEMA, UPDATED_AT
from smeltery.operators.frames import limit_rows, union_with_label
from smeltery.plans import gold, silver
from smeltery.plans.load import load_schema
from smeltery.plans.queries import RUN_TIMESTAMP
from smeltery.session import new_scratch_path, create_isolated_session
from smeltery.sources.bronze import Bronze, copy_to_scratch_warehouse
from smeltery.sources.folder import FolderSource, read_listings, read_source_table

CUSTOMERS_WITHOUT_VALUE = """
    WITH reachable AS (
        SELECT customer_id, min(created_at) AS first_created_at
        FROM {prefix}silver.silver_customers
        GROUP BY customer_id
    ), ordered AS (
        -- A customer without lifetime value has no order with a positive amount.
        SELECT customer_id, count(DISTINCT order_id) AS rejected_orders
        FROM {prefix}bronze.orders
        WHERE amount IS NULL OR amount <= 0
        GROUP BY customer_id
    )
    SELECT customer_id, first_created_at, coalesce(rejected_orders, 0) AS rejected_orders
    FROM reachable
    ANTI JOIN {prefix}gold.gold_customer_ltv USING (customer_id)
    LEFT JOIN ordered USING (customer_id)
"""


def catalog_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the three layers, create two tables from DDL, and return the catalog's table inventory."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir)
    warehouse.create_schemas("gold")
    catalog.declare_table(spark, warehouse.sql_name("gold.test_table"), LISTING_SCHEMA)
    _declare_products(warehouse)
    inventory_df = catalog.build_table_inventory(spark, f"{warehouse.prefix}*")
    layer = F.replace("schema_name", F.lit(warehouse.prefix))
    return inventory_df.withColumn("schema_name", layer).withColumnRenamed(
        "schema_name", "layer"
    )


def adhoc_table_scan(
    spark: SparkSession, data_dir: str, statement: str = "SELECT * FROM products"
) -> DataFrame:
    """Run a SQL statement against the bronze products table, with bronze as the default schema."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, ["products"])
    return catalog.run_sql(
        spark, statement, default_schema=warehouse.schema_name("bronze")
    )


def adhoc_sql_across_layers(
    spark: SparkSession, data_dir: str, statement: str = CUSTOMERS_WITHOUT_VALUE
) -> DataFrame:
    """Run a SQL statement across all three layers. By default, find contactable customers with no lifetime value."""
    warehouse = copy_to_scratch_warehouse(spark, data_dir, ["customers", "orders"])
    bronze = Bronze.in_warehouse(warehouse)
    customers_df = warehouse.replace(
        "silver.silver_customers", silver.customers(bronze)
    )
    warehouse.replace(
        "gold.gold_customer_ltv",
        gold.customer_ltv(customers_df, silver.orders(bronze, counted=True)),
    )
    return catalog.run_sql(spark, statement.replace("{prefix}", warehouse.prefix))


def declared_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external table for the product listings, load it and read it back by name."""
    table_name = _declare_products(Warehouse.scratch(spark))
    catalog.insert_rows(table_name, read_listings(spark, data_dir))
    return spark.table(table_name)


def ctas_sample(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Create a test table from up to ``num_rows`` arbitrary bronze orders."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_schemas("silver")
    table_name = warehouse.sql_name("silver.test")
    catalog.create_table_as(
        table_name, limit_rows(Bronze.in_folder(spark, data_dir).orders, num_rows)
    )
    return spark.table(table_name)


def sql_script_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver and gold layers with a SQL script, then query product sales by name in a new session."""
    warehouse = copy_to_scratch_warehouse(create_isolated_session(spark), data_dir)
    locations = {
        f"{layer}_location": catalog.quote_literal(f"{warehouse.root}/own-{layer}")
        for layer in ("silver", "gold")
    }
    SqlSession(warehouse).run(
        LAYERS_SCRIPT.format(prefix=warehouse.prefix, **locations)
    )
    return _new_sql_session(warehouse).run("SELECT * FROM gold_product_sales")


def user_schema_across_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load two tables at custom locations, append to one in a second session and read both in a third."""
    warehouse = Warehouse.scratch(spark)
    locations = {"schema": new_scratch_path(spark), "table": new_scratch_path(spark)}
    schema = f"{warehouse.prefix}merchandising"
    setup_script = f"""
        CREATE SCHEMA {schema} LOCATION {catalog.quote_literal(locations["schema"])};
        CREATE TABLE {schema}.test_table ({LISTING_SCHEMA}) USING parquet;
        CREATE TABLE {schema}.products ({LISTING_SCHEMA}) USING parquet LOCATION {catalog.quote_literal(locations["table"])};
        INSERT INTO {schema}.test_table SELECT * FROM listings WHERE available;
        INSERT INTO {schema}.products SELECT * FROM listings WHERE available;
    """
    for script in (
        setup_script,
        f"INSERT INTO {schema}.products SELECT * FROM listings WHERE available IS NOT TRUE",
    ):
        session = _new_sql_session(warehouse)
        read_listings(session.spark, data_dir).createTempView("listings")
        session.run(script)

    reader_spark = _new_sql_session(warehouse).spark
    file_path = F.col("_metadata.file_path")
    location_type = F.coalesce(
        *(
            F.when(file_path.contains(path.rpartition("/")[2]), name)
            for name, path in locations.items()
        )
    )
    tables = {
        name: reader_spark.table(f"{schema}.{name}")
        for name in ("test_table", "products")
    }
    return union_with_label(
        "table_name",
        {
            name: df.withColumn("stored_under", location_type)
            for name, df in tables.items()
        },
    )


def partitioned_write_read(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 11, 15),
    last: date = date(2025, 1, 15),
) -> DataFrame:
    """Write all order rows partitioned by month, then read back a date range."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_schemas("silver")
    table_name = warehouse.sql_name("silver.orders_by_month")
    create_monthly_table(
        table_name, Bronze.in_folder(spark, data_dir).orders, "order_date"
    )
    return read_date_range(spark, table_name, "order_date", first, last)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each bronze order, then upsert the source orders into that table."""
    warehouse = Warehouse.scratch(spark)
    table_name = "silver.orders"
    latest_orders_df = (
        Bronze.in_folder(spark, data_dir).current().orders.drop(INGESTED_AT)
    )
    warehouse.publish(
        KeyedTable(warehouse, table_name, "order_id").stage_whole(latest_orders_df)
    )
    upsert(
        warehouse,
        table_name,
        read_source_table(spark, data_dir, "orders"),
        "order_id",
        [UPDATED_AT],
    )
    return warehouse.read(table_name)


def branch_load_and_merge(
    spark: SparkSession, data_dir: str, run_stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Load orders and items on a branch, merge it into main, and return both refs' table stats before and after."""
    tables = ["orders", "order_items"]
    main = copy_to_scratch_warehouse(spark, data_dir, tables)
    branch = create_branch(main, "nightly")

    def get_table_stats(ref: Warehouse) -> DataFrame:
        metrics = F.count("*").alias("row_count"), F.max(INGESTED_AT).alias("last_load")
        return union_with_label(
            "table_name",
            {name: ref.read(f"bronze.{name}").agg(*metrics) for name in tables},
        )

    def get_stats_by_ref() -> DataFrame:
        return union_with_label(
            "ref_name",
            {"main": get_table_stats(main), "branch": get_table_stats(branch)},
        )

    load_schema(FolderSource(spark, data_dir), branch, run_stamp, tables=tables)
    before_merge_df = get_stats_by_ref()
    merge_branch(branch, into=main)
    return union_with_label(
        "stage", {"before_merge": before_merge_df, "after_merge": get_stats_by_ref()}
    )


def _new_sql_session(warehouse: Warehouse) -> SqlSession:
    return SqlSession(
        Warehouse(create_isolated_session(warehouse.spark), **warehouse.settings)
    )


def _declare_products(warehouse: Warehouse) -> str:
    warehouse.create_schemas("silver")
    table_name = warehouse.sql_name("silver.products")
    catalog.declare_table(
        warehouse.spark,
        table_name,
        LISTING_SCHEMA,
        f"{warehouse.locations['silver']}/products",
    )
    return table_name
