"""Entry points that run the data quality checks on a folder of exported tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.lake.warehouse import Warehouse
from smeltery.model import INGESTED_AT, ORDER_CUSTOMER, PRIMARY_KEYS
from smeltery.operators.frames import union_with_label, create_status_df
from smeltery.quality import constraints, gate, listings, profile, reconcile
from smeltery.quality.identity import resolve_customer_identities
from smeltery.quality.quarantine import write_quarantine
from smeltery.quality.sampling import count_rows_per_customer, write_customer_sample
from smeltery.sources.bronze import Bronze
from smeltery.sources.folder import read_listings, read_source_table


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of every bronze table."""
    return Bronze.in_folder(spark, data_dir).per_table(
        lambda df, key: constraints.count_nulls(df)
    )


def key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys stored more than once, distinguishing new versions from duplicate rows."""
    return Bronze.in_folder(spark, data_dir).per_table(constraints.key_duplicates)


def email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that are duplicates after normalization."""
    return constraints.find_duplicate_emails(Bronze.in_folder(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced parent ids that were never loaded, for each of the three foreign keys."""
    return constraints.find_orphaned_keys(Bronze.in_folder(spark, data_dir))


def length_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the names and emails that exceed the source's column length limit."""
    return constraints.check_text_lengths(
        Bronze.in_folder(spark, data_dir), read_listings(spark, data_dir)
    )


def listing_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that don't match the products table, with the reasons for each mismatch."""
    return listings.find_listing_mismatches(
        Bronze.in_folder(spark, data_dir), read_listings(spark, data_dir)
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine tables and return their rows with the rules each one failed."""
    tables = write_quarantine(
        Warehouse.scratch(spark), Bronze.in_folder(spark, data_dir)
    )
    rejected_by_table = {
        name: df.select(
            F.col(PRIMARY_KEYS[name]).alias("row_id"), INGESTED_AT, "failed_rules"
        )
        for name, df in tables.items()
    }
    return union_with_label("table_name", rejected_by_table)


def write_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run write-audit-publish on a clean and then a raw version of the orders, and report each result."""
    warehouse = Warehouse.scratch(spark)
    bronze = Bronze.in_folder(spark, data_dir)
    name = "silver.orders"
    checks = {
        "repeated_ids": gate.unique("order_id"),
        "null_customers": gate.not_null("customer_id"),
        "orphan_rows": gate.references("customer_id", bronze.ids("customers")),
    }
    warehouse.replace(name, bronze.orders.limit(0))
    results = []
    for number, candidate_df in enumerate(
        (bronze.with_parent(bronze.current().orders, ORDER_CUSTOMER), bronze.orders), 1
    ):
        audit = gate.publish_if_valid(warehouse, name, candidate_df, checks)
        publish_status = {
            "published": audit.passed,
            "live_rows": warehouse.read(name).count(),
        }
        results.append(
            {
                "candidate": number,
                "candidate_rows": audit.rows,
                **audit.violations,
                **publish_status,
            }
        )
    count_fields = ", ".join(
        f"{column} bigint" for column in ("candidate_rows", *checks)
    )
    return create_status_df(
        spark,
        results,
        f"candidate int, {count_fields}, published boolean, live_rows bigint",
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would reread and the missing versions it would find, per table and lookback window."""
    read_source = partial(read_source_table, spark, data_dir)
    return reconcile.compare_with_source(
        read_source, Bronze.in_folder(spark, data_dir), reconcile.look_back_coverage
    )


def source_bronze_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ids where source and bronze differ, and whether the next load will fix them."""
    read_source = partial(read_source_table, spark, data_dir)
    return reconcile.compare_with_source(
        read_source, Bronze.in_folder(spark, data_dir), reconcile.source_differences
    )


def version_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates and superseded versions inflate monthly orders and sales."""
    return reconcile.measure_version_fanout(Bronze.in_folder(spark, data_dir))


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's amount with the total cost of its items."""
    return reconcile.reconcile_order_amounts(Bronze.in_folder(spark, data_dir))


def layer_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all bronze order rows with those included in customer lifetime value."""
    return reconcile.layer_totals(Bronze.in_folder(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every bronze column."""
    return Bronze.in_folder(spark, data_dir).per_table(
        lambda df, key: profile.estimate_column_cardinality(df)
    )


def approx_heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, order and product ids that skew foreign key joins."""
    return profile.find_skewed_join_keys(Bronze.in_folder(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by the emails they have shared."""
    return resolve_customer_identities(Bronze.in_folder(spark, data_dir))


def customer_sample_tables(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write test tables for a sample of customers and return the row counts per customer."""
    bronze = Bronze.in_folder(spark, data_dir)
    return count_rows_per_customer(
        write_customer_sample(Warehouse.scratch(spark), bronze, fraction, seed)
    )
