"""Changes between table versions and between the versions of each row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import cleaned, names_that_hold
from smeltery.model import INGESTED_AT, UPDATED_AT
from smeltery.operators.frames import stacked
from smeltery.operators.timeline import Timeline
from smeltery.sources.bronze import Bronze


def table_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that turn ``old`` into ``new``, with ``side`` 'removed' or 'added'. Repeats count.

    This equals ``exceptAll`` both ways, but shuffles each input once instead of twice.
    """
    net = (
        stacked("_sign", {-1: old, 1: new})
        .groupBy(*new.columns)
        .agg(F.sum("_sign").alias("_net"))
    )
    side = F.when(F.col("_net") > 0, "added").otherwise("removed")
    return net.select(
        F.explode(F.array_repeat(side, F.abs("_net").cast("int"))).alias("side"),
        *new.columns,
    )


def restatements(
    old: DataFrame, new: DataFrame, key: str, figures: Sequence[str]
) -> DataFrame:
    """The keys of a one-row-per-key report whose published ``figures`` no longer hold, before and after.

    The figures after are null if the key has gone. Keys that only ``new`` has restate nothing.
    """
    same_key = F.col(f"before.{key}").eqNullSafe(F.col(f"after.{key}"))
    both = old.alias("before").join(new.alias("after"), same_key, "left")
    before, after = (
        F.struct(*(f"{side}.{name}" for name in figures))
        for side in ("before", "after")
    )
    return both.where(before != after).select(
        f"before.{key}",
        *(
            F.col(f"{side}.{name}").alias(f"{name}_{side}")
            for name in figures
            for side in ("before", "after")
        ),
    )


def change_feed(versions: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Inserts and updates in load order; a row that changes no ``tracked`` column gives nothing.

    An update has the tracked values before it in the struct ``previous``, and names those that
    differ in ``changed_columns``.
    """
    timeline = Timeline(versions, key, INGESTED_AT)
    loads = timeline.one_per_moment(versions.select(key, INGESTED_AT, *tracked))
    compared = timeline.with_previous(loads, "previous", F.struct(*tracked))
    is_update = F.col("previous").isNotNull()
    differences = {
        name: ~F.col(name).eqNullSafe(F.col("previous")[name]) for name in tracked
    }
    return compared.where(~F.struct(*tracked).eqNullSafe(F.col("previous"))).select(
        key,
        INGESTED_AT,
        F.when(is_update, "update").otherwise("insert").alias("change_type"),
        *tracked,
        "previous",
        F.when(is_update, names_that_hold(differences)).alias("changed_columns"),
    )


def order_changes(bronze: Bronze) -> DataFrame:
    """The change feed of the orders' customer, date and amount."""
    feed = change_feed(
        bronze.orders, "order_id", ["customer_id", "order_date", "amount"]
    )
    return feed.withColumn("previous", F.col("previous.amount")).withColumnRenamed(
        "previous", "previous_amount"
    )


def validity_periods(
    versions: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """A slowly changing dimension: per key, the gapless periods in which the ``tracked`` columns held still.

    Periods follow ``updated_at``, the source's own clock; versions without one cannot be placed.
    """
    dated = versions.where(F.col(UPDATED_AT).isNotNull()).select(
        key, UPDATED_AT, INGESTED_AT, *tracked
    )
    timeline = Timeline(dated, key, UPDATED_AT)
    state = F.struct(*tracked)
    compared = timeline.with_previous(timeline.one_per_moment(dated), "previous", state)
    starts = compared.where(~state.eqNullSafe(F.col("previous"))).drop("previous")
    periods = timeline.with_next(
        timeline.with_position(starts, "version_number"), "valid_to", F.col(UPDATED_AT)
    )
    return periods.select(
        key,
        F.col("version_number").cast("int"),
        *tracked,
        F.col(UPDATED_AT).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def customer_history(bronze: Bronze) -> DataFrame:
    """The periods of each customer's cleaned name and email."""
    tracked = {"cleaned_name": cleaned("name"), "cleaned_email": cleaned("email")}
    return validity_periods(
        bronze.customers.withColumns(tracked), "customer_id", list(tracked)
    )


def price_history(bronze: Bronze) -> DataFrame:
    """The periods of each product's price."""
    return validity_periods(bronze.products, "product_id", ["price"])
