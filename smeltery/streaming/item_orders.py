"""Join the item stream to the order stream, and emit items with no order within the join tolerance.

Each micro-batch is batch-joined with the state rows that were ingested around the same time. State folders
are labelled with their ingestion time range, so a batch can prune those outside its join window.
Spark's stream-stream join would drop rows that arrive behind the watermark, pass every row through the
state store individually, and offer no way to handle skew from a hot order key.

Predicate pushdown and column pruning don't reach a micro-batch's files, so each use fully scans both inputs.
The batch is therefore scanned once and written to the state table, and the joins read from that copy.
"""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.times import stamp, format_timestamp
from smeltery.lake.releases import NO_LABEL, TableSnapshot
from smeltery.lake.warehouse import STATE_LAYER, Warehouse
from smeltery.model import INGESTED_AT
from smeltery.operators.frames import union_with_label, union_all
from smeltery.operators.skew import many_to_many_join, skew_join
from smeltery.plans.silver import is_positive
from smeltery.session import materialize
from smeltery.streaming.sink import Sink

ITEMS_WITH_ORDERS = "silver.items_with_orders"
SEEN_STATE_TABLE = f"{STATE_LAYER}.items_with_orders_seen"
PENDING_STATE_TABLE = f"{STATE_LAYER}.items_with_orders_waiting"

JOIN_TOLERANCE = timedelta(hours=48)

ITEM_TIME = "item_ingested_at"
ORDER_TIME = "order_ingested_at"
ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", ITEM_TIME]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", ORDER_TIME]
# Unmatched items are stored in separate folders, partitioned by ingestion month.
UNMATCHED_IN = "unmatched_in"


def join_items_to_orders(
    items: DataFrame,
    orders: DataFrame,
    sink: Sink,
    tolerance: timedelta = JOIN_TOLERANCE,
) -> StreamingQuery:
    """Join each item to every row of its order that was ingested within ``tolerance`` of it.

    A match is appended as soon as both rows have arrived. An unmatched item is emitted with null order
    columns once the order stream advances past its tolerance, or by ``flush_pending_items``. A late match
    replaces that unmatched row, so the result does not depend on arrival order.
    """
    warehouse = sink.warehouse

    def stage_batch(batch_df: DataFrame) -> list[TableSnapshot]:
        seen, pending, target = map(
            warehouse.tables().get,
            (SEEN_STATE_TABLE, PENDING_STATE_TABLE, ITEMS_WITH_ORDERS),
        )
        staged_seen, min_ts, max_ts, max_order_ts = _stage_seen_state(
            warehouse, seen, batch_df
        )
        new_df = warehouse.read(staged_seen.added())
        join_window = (
            (format_timestamp(min_ts - tolerance), format_timestamp(max_ts + tolerance))
            if min_ts
            else ("", "")
        )
        watermark = max(
            pending.notes[ORDER_TIME] if pending else "",
            format_timestamp(max_order_ts) if max_order_ts else "",
        )

        def is_affected_month(month: str) -> bool:
            return (
                month != NO_LABEL and join_window[0][:7] <= month <= join_window[1][:7]
            )

        state_df = new_df.limit(0)
        candidate_dfs = [_filter_items(new_df)]
        if seen:
            candidate_dfs += [
                warehouse.read(pending),
                warehouse.read(target.part(is_affected_month)),
            ]
        if seen and min_ts:
            state_df = _read_seen_between(
                warehouse, seen, min_ts - tolerance, max_ts + tolerance
            )
        combined_df = union_with_label("is_new", {True: new_df, False: state_df})
        unmatched_df = materialize(
            _find_unmatched_items(
                union_all(candidate_dfs).select(ITEM_COLUMNS), combined_df, tolerance
            )
        )
        is_expired = (
            F.col(ITEM_TIME) < stamp(datetime.fromisoformat(watermark) - tolerance)
            if watermark
            else F.lit(False)
        )

        unaffected = target and target.part(lambda month: not is_affected_month(month))
        staged_target = warehouse.stage(
            target or ITEMS_WITH_ORDERS,
            _find_new_matches(combined_df, tolerance),
            keep=unaffected,
        )
        return [
            _stage_unmatched_items(
                warehouse, staged_target, unmatched_df.where(is_expired), base=target
            ),
            warehouse.stage(
                pending or PENDING_STATE_TABLE, unmatched_df.where(~is_expired)
            ).with_notes({ORDER_TIME: watermark}),
            staged_seen,
        ]

    streams = [
        items.where(is_positive("quantity"))
        .withColumnRenamed(INGESTED_AT, ITEM_TIME)
        .select(ITEM_COLUMNS),
        orders.withColumnRenamed(INGESTED_AT, ORDER_TIME).select(ORDER_COLUMNS),
    ]
    return sink.start(union_all(streams), stage_batch)


def flush_pending_items(warehouse: Warehouse) -> None:
    """Emit all pending items as unmatched once the streams have ended. This operation is idempotent."""
    pending, target = map(
        warehouse.tables().__getitem__, (PENDING_STATE_TABLE, ITEMS_WITH_ORDERS)
    )
    items = warehouse.read(pending)
    warehouse.publish(
        _stage_unmatched_items(warehouse, target, items, base=target),
        warehouse.stage(pending, items.limit(0)).with_notes(pending.notes),
    )


def _stage_seen_state(
    warehouse: Warehouse, seen: TableSnapshot | None, batch_df: DataFrame
) -> tuple[TableSnapshot, datetime | None, datetime | None, datetime | None]:
    """Stage an append to ``seen``; return the snapshot and the batch's min, max and latest order ingestion times."""
    ingested_at = F.coalesce(ITEM_TIME, ORDER_TIME)
    observation = Observation()
    metrics = (
        F.min(ingested_at).alias("first"),
        F.max(ingested_at).alias("last"),
        F.max(ORDER_TIME).alias("latest_order"),
    )
    staged = warehouse.stage_append(
        seen or SEEN_STATE_TABLE, batch_df.observe(observation, *metrics)
    )
    min_ts, max_ts, max_order_ts = observation.get.values()
    range_label = (
        f"{format_timestamp(min_ts)}/{format_timestamp(max_ts)}" if min_ts else NO_LABEL
    )
    folders = {**staged.folders, **dict.fromkeys(staged.added().folders, range_label)}
    return replace(staged, folders=folders), min_ts, max_ts, max_order_ts


def _read_seen_between(
    warehouse: Warehouse, seen: TableSnapshot, start: datetime, end: datetime
) -> DataFrame:
    """Read the state rows in an ingestion time range. Partially overlapping folders are filtered once for all joins."""
    lower_bound = format_timestamp(start)
    upper_bound = format_timestamp(end)

    def may_overlap(label: str) -> bool:
        folder_start, _, folder_end = label.partition("/")
        return label == NO_LABEL or (
            folder_start <= upper_bound and lower_bound <= folder_end
        )

    def is_contained(label: str) -> bool:
        folder_start, _, folder_end = label.partition("/")
        return (
            label != NO_LABEL
            and lower_bound <= folder_start
            and folder_end <= upper_bound
        )

    df = warehouse.read(seen.part(is_contained))
    partial_overlap = seen.part(
        lambda label: may_overlap(label) and not is_contained(label)
    )
    if not partial_overlap.folders:
        return df
    return df.unionByName(
        materialize(
            warehouse.read(partial_overlap).where(_is_ingested_between(start, end))
        )
    )


def _filter_items(df: DataFrame) -> DataFrame:
    """Keep item rows. The item-only ``quantity`` column lets scans skip order files; a ``timestamp_ntz`` does not."""
    return df.where(F.col("quantity").isNotNull() & F.col(ITEM_TIME).isNotNull())


def _filter_orders(df: DataFrame) -> DataFrame:
    return df.where(F.col("quantity").isNull() & F.col(ORDER_TIME).isNotNull())


def _stage_unmatched_items(
    warehouse: Warehouse,
    target: TableSnapshot,
    items: DataFrame,
    base: TableSnapshot | None,
) -> TableSnapshot:
    labelled_df = items.withColumn(
        UNMATCHED_IN, F.substring(F.col(ITEM_TIME).cast("string"), 1, 7)
    )
    return replace(
        warehouse.stage(target, labelled_df, keep=target, label_column=UNMATCHED_IN),
        base=base,
    )


def _is_ingested_between(start: datetime, end: datetime) -> Column:
    return F.col(ITEM_TIME).between(stamp(start), stamp(end)) | F.col(
        ORDER_TIME
    ).between(stamp(start), stamp(end))


def _is_within_tolerance(tolerance: timedelta) -> Column:
    return F.col(ORDER_TIME).between(
        F.col(ITEM_TIME) - tolerance, F.col(ITEM_TIME) + tolerance
    )


def _find_new_matches(df: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return the item-order matches with at least one new row; earlier batches already appended the rest."""
    items = _filter_items(df).select(
        *ITEM_COLUMNS, F.col("is_new").alias("is_new_item")
    )
    orders = _filter_orders(df).select(
        *ORDER_COLUMNS, F.col("is_new").alias("is_new_order")
    )
    matched_df = many_to_many_join(items, orders, "order_id").where(
        _is_within_tolerance(tolerance)
    )
    return matched_df.where(F.col("is_new_item") | F.col("is_new_order")).drop(
        "is_new_item", "is_new_order"
    )


def _find_unmatched_items(
    items: DataFrame, combined_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    order_times_df = (
        _filter_orders(combined_df).select("order_id", ORDER_TIME).distinct()
    )
    return skew_join(
        items,
        order_times_df,
        "order_id",
        "left_anti",
        condition=_is_within_tolerance(tolerance),
    )
