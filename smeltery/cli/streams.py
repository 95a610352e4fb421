"""Registry of streaming jobs that can be started by name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from smeltery.model import TABLES
from smeltery.plans.marts import MARTS, Mart
from smeltery.streaming import layers
from smeltery.streaming.intake import start_intake_monitor
from smeltery.streaming.item_orders import join_items_to_orders


class StreamJob(NamedTuple):
    """A streaming job. ``start`` takes one stream per bronze table in ``tables``, then the lookups and the sink."""

    tables: tuple[str, ...]
    start: Callable[..., StreamingQuery]


def _build_mart_job(mart: Mart) -> StreamJob:
    return StreamJob(
        (mart.facts,),
        lambda df, lookups, sink: layers.maintain_live_mart(df, mart, lookups, sink),
    )


def _build_ingestion_monitor_job(table: str) -> StreamJob:
    return StreamJob(
        (table,), lambda df, lookups, sink: start_intake_monitor(df, table, sink)
    )


STREAMS = {
    "live_customers": StreamJob(
        ("customers",), lambda df, lookups, sink: layers.clean_customers(df, sink)
    ),
    "live_products": StreamJob(
        ("products",),
        lambda df, lookups, sink: layers.upsert_latest_records(
            df, layers.LIVE_PRODUCTS, "product_id", sink
        ),
    ),
    "accepted_orders": StreamJob(("orders",), layers.validate_orders),
    "items_with_orders": StreamJob(
        ("order_items", "orders"),
        lambda items_df, orders_df, lookups, sink: join_items_to_orders(
            items_df, orders_df, sink
        ),
    ),
    **{layers.to_live_mart(mart).name: _build_mart_job(mart) for mart in MARTS},
    **{f"{table}_intake": _build_ingestion_monitor_job(table) for table in TABLES},
}
