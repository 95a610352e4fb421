"""Checks of lake tables against the source's constraints: not null, unique, foreign key and length."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_text
from smeltery.model import (
    FOREIGN_KEYS,
    INGESTED_AT,
    MAX_TEXT_LENGTH,
    PRIMARY_KEYS,
    ForeignKey,
)
from smeltery.operators.frames import union_with_label
from smeltery.operators.skew import aggregate_with_shared_shuffle
from smeltery.sources.bronze import Bronze


def aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[Column], list[Column]],
) -> DataFrame:
    """Return one row of aggregate metrics per column, computed in a single scan."""
    summaries = [
        F.struct(F.lit(name).alias("column_name"), *build_metrics(rows[name]))
        for name in columns
    ]
    return rows.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def count_nulls(rows: DataFrame) -> DataFrame:
    """Return the row count and null count for each column."""
    return aggregate_per_column(
        rows,
        rows.columns,
        lambda column: [
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
        ],
    )


def count_length_violations(
    rows: DataFrame, columns: Sequence[str], limit: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Return each text column's non-null count, number of values over ``limit`` characters, and maximum length."""
    return aggregate_per_column(
        rows,
        columns,
        lambda column: [
            F.count(column).alias("checked_values"),
            F.count_if(F.length(column) > limit).alias("too_long"),
            F.max(F.length(column)).alias("max_length"),
        ],
    )


def check_text_lengths(bronze: Bronze, listings: DataFrame) -> DataFrame:
    """Run ``count_length_violations`` on all name and email columns."""
    violations_by_table = {
        "bronze_customers": count_length_violations(
            bronze.customers, ["name", "email"]
        ),
        "bronze_products": count_length_violations(bronze.products, ["name"]),
        "product_listings": count_length_violations(listings, ["product_name"]),
    }
    return union_with_label("table_name", violations_by_table)


def key_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys in a bronze table, with their row, load and distinct version counts.

    A load captures one state per id, so a key's distinct row count equals its load count.
    """
    version_columns = rows.drop(INGESTED_AT).columns

    def count_per_key(df: DataFrame) -> DataFrame:
        loads = df.groupBy(*version_columns, INGESTED_AT).agg(
            F.count("*").alias("_rows")
        )
        versions = loads.groupBy(*version_columns).agg(
            F.sum("_rows").alias("_rows"), F.count("*").alias("_loads")
        )
        return versions.groupBy(F.col(key).alias("row_id")).agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_loads").alias("load_count"),
            F.count("*").alias("version_count"),
        )

    return aggregate_with_shared_shuffle(rows, key, count_per_key).where(
        F.col("row_count") > 1
    )


def find_duplicate_emails(bronze: Bronze) -> DataFrame:
    """Return emails shared by multiple current customers, ignoring case and surrounding whitespace."""
    customer_emails = bronze.current().customers.select(
        "customer_id", "email", normalize_text("email").alias("cleaned_email")
    )
    return (
        customer_emails.where(F.col("cleaned_email") != "")
        .groupBy("cleaned_email")
        .agg(
            F.count("*").alias("customer_count"),
            F.min("customer_id").alias("first_customer_id"),
            F.count_distinct("email").alias("spelling_count"),
        )
        .where(F.col("customer_count") > 1)
    )


def find_orphaned_keys(bronze: Bronze) -> DataFrame:
    """Return the parent ids that are referenced by child rows but were never loaded, per foreign key."""
    return union_with_label(
        "foreign_key",
        {fk.name: _find_missing_parents(bronze, fk) for fk in FOREIGN_KEYS},
    )


def _find_missing_parents(bronze: Bronze, foreign_key: ForeignKey) -> DataFrame:
    child_key = PRIMARY_KEYS[foreign_key.child]
    child_df = bronze.table(foreign_key.child).where(
        F.col(foreign_key.column).isNotNull()
    )
    return (
        bronze.join(child_df, foreign_key, bronze.ids(foreign_key.parent), "left_anti")
        .groupBy(F.col(foreign_key.column).alias("missing_id"))
        .agg(
            F.count("*").alias("child_rows"),
            F.count_distinct(child_key).alias("child_ids"),
            F.min(INGESTED_AT).alias("first_seen"),
        )
    )
