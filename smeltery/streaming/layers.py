"""Streaming jobs that populate the bronze, silver and gold layers.

Rows may arrive out of order and arbitrarily late, so no watermark could bound a state store. Jobs keep
their state in warehouse tables instead, and each micro-batch looks up only the keys it affects.

``lookups`` provides the bronze tables that a job reads as static inputs. It is called for each
micro-batch, so those tables can keep receiving loads while the stream runs.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.times import stamp, format_timestamp, utc_now
from smeltery.lake.keyed import KeyedTable
from smeltery.lake.releases import TableSnapshot
from smeltery.model import INGESTED_AT
from smeltery.operators.lookup import prefilter_by_keys
from smeltery.operators.skew import skew_join
from smeltery.operators.versions import VERSION_ORDER, get_latest_versions
from smeltery.plans import silver
from smeltery.plans.load import bronze_name
from smeltery.plans.marts import Mart, stage_build, stage_update
from smeltery.plans.refresh import get_refresh_progress
from smeltery.session import run_concurrently
from smeltery.sources.bronze import Bronze
from smeltery.streaming.sink import Sink

LIVE_CUSTOMERS = "silver.live_customers"
LIVE_PRODUCTS = "silver.live_products"
ACCEPTED_ORDERS = "silver.accepted_orders"
REJECTED_ORDERS = "silver.rejected_orders"

BronzeProvider = Callable[[], Bronze]


def ingest_to_bronze(stream_df: DataFrame, table: str, sink: Sink) -> StreamingQuery:
    """Append source rows to ``bronze.<table>``, using the batch's processing time as the ingestion timestamp."""

    def stage_batch(batch_df: DataFrame) -> list[TableSnapshot]:
        now = utc_now()
        bronze_df = batch_df.withColumn(INGESTED_AT, stamp(now))
        return [
            sink.warehouse.stage_append(
                bronze_name(table), bronze_df, format_timestamp(now)
            )
        ]

    return sink.start(stream_df, stage_batch)


def clean_customers(customers: DataFrame, sink: Sink) -> StreamingQuery:
    """Clean and deduplicate customers so ``LIVE_CUSTOMERS`` matches a silver build of all bronze rows so far."""
    table = KeyedTable(sink.warehouse, LIVE_CUSTOMERS, "customer_id")

    def stage_batch(batch_df: DataFrame) -> list[TableSnapshot]:
        cleaned_df = silver.customers(Bronze.of(customers=batch_df))
        if table.state() is None:
            return [table.stage_whole(cleaned_df)]
        return [
            table.stage_ranges(
                batch_df,
                lambda existing_df: existing_df.unionByName(cleaned_df).distinct(),
            )
        ]

    return sink.start(customers, stage_batch)


def validate_orders(
    orders: DataFrame, lookups: BronzeProvider, sink: Sink
) -> StreamingQuery:
    """Add the customer name and a ``status`` to each order row, and route it to the accepted or rejected table."""
    warehouse = sink.warehouse
    is_accepted = F.col("status") == "accepted"
    routes = {ACCEPTED_ORDERS: is_accepted, REJECTED_ORDERS: ~is_accepted}

    def stage_batch(batch_df: DataFrame) -> list[TableSnapshot]:
        validated_df = _with_validation_status(batch_df, lookups().customers).persist()
        try:
            return run_concurrently(
                warehouse.spark,
                lambda name: warehouse.stage_append(
                    name, validated_df.where(routes[name])
                ),
                routes,
            )
        finally:
            validated_df.unpersist()

    return sink.start(orders, stage_batch)


def upsert_latest_records(
    stream_df: DataFrame, table_name: str, key: str, sink: Sink
) -> StreamingQuery:
    """Upsert the latest version of each key into ``table_name``, regardless of arrival order."""
    table = KeyedTable(sink.warehouse, table_name, key)
    return sink.start(
        stream_df, lambda batch_df: [table.stage_upsert(batch_df, VERSION_ORDER)]
    )


def to_live_mart(mart: Mart) -> Mart:
    """Return a copy of the mart prefixed with ``live_``, so streaming and batch refreshes write separate tables."""
    return replace(mart, name=f"live_{mart.name}")


def maintain_live_mart(
    facts: DataFrame, mart: Mart, lookups: BronzeProvider, sink: Sink
) -> StreamingQuery:
    """Keep ``to_live_mart(mart).table`` up to date from a stream of the mart's fact rows."""
    warehouse, mart = sink.warehouse, to_live_mart(mart)

    def stage_batch(batch_df: DataFrame) -> list[TableSnapshot]:
        snapshots = warehouse.tables()
        progress = get_refresh_progress(
            snapshots.get(mart.ledger), lookups(), mart.lookups
        )
        if progress.continues:
            staged = stage_update(
                warehouse, mart, snapshots, batch_df, progress.now, progress.arrived
            )
        else:
            existing_df = (
                warehouse.read(snapshots[mart.versions])
                if mart.versions in snapshots
                else batch_df.limit(0)
            )
            staged = stage_build(
                warehouse,
                mart,
                progress.now.with_tables(
                    **{mart.facts: batch_df.unionByName(existing_df)}
                ),
            )
        return [table.with_notes(progress.notes) for table in staged]

    return sink.start(facts.select(mart.fact_columns), stage_batch)


def _with_validation_status(orders: DataFrame, customers: DataFrame) -> DataFrame:
    latest_customers = get_latest_versions(
        prefilter_by_keys(customers, orders, "customer_id"), "customer_id"
    )
    lookup_df = latest_customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.lit(True).alias("is_known"),
    )
    status = (
        F.when(silver.is_null_or_non_positive("amount"), "amount_not_positive")
        .when(F.isnull("is_known"), "customer_unknown")
        .otherwise("accepted")
    )
    return (
        skew_join(orders, lookup_df, "customer_id", "left")
        .withColumn("status", status)
        .drop("is_known")
    )
