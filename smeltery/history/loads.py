"""An audit of the loads that filled the bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.model import CREATED_AT, INGESTED_AT, UPDATED_AT
from smeltery.operators.skew import skew_join
from smeltery.operators.timeline import Timeline
from smeltery.session import materialize
from smeltery.sources.bronze import Bronze


def load_audit(bronze: Bronze) -> DataFrame:
    """Per load of each table: its rows and ids, the ids never seen before, and the late rows.

    A late row is one that a strict watermark would not have taken: it is not stamped after the
    load before.
    """
    load = [INGESTED_AT, "table_name"]
    rows = bronze.per_table(
        lambda table, key: table.select(
            F.col(key).alias("row_id"), UPDATED_AT, INGESTED_AT
        )
    )
    # Once stored, the stamps are known to be few, and join the rows without a shuffle.
    stamps = materialize(rows.select(load).distinct())
    loads = Timeline(stamps, "table_name", INGESTED_AT).with_previous(
        stamps, "previous_load", F.col(INGESTED_AT)
    )

    on_time = F.col("previous_load").isNull() | (
        F.col(UPDATED_AT) > F.col("previous_load")
    )
    sizes = (
        skew_join(rows.select("row_id", UPDATED_AT, *load), loads, load)
        .groupBy(*load, "previous_load")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("row_id").alias("id_count"),
            (F.count("*") - F.count_if(on_time)).alias("late_rows"),
        )
    )
    first_loads = rows.groupBy("table_name", "row_id").agg(
        F.min(INGESTED_AT).alias(INGESTED_AT)
    )
    new_ids = F.zeroifnull("count").alias("new_ids")
    return sizes.join(first_loads.groupBy(load).count(), load, "left").select(
        "table_name",
        INGESTED_AT,
        "previous_load",
        "row_count",
        "id_count",
        new_ids,
        "late_rows",
    )


def arrival_delays(versions: DataFrame, key: str) -> DataFrame:
    """How many versions first reached the lake how many calendar days after their ``updated_at``.

    The delay is negative for rows stamped ahead, and null for rows without a stamp.
    """
    arrivals = versions.groupBy(key, UPDATED_AT).agg(
        F.min(INGESTED_AT).cast("date").alias("arrived")
    )
    delay = F.datediff("arrived", F.col(UPDATED_AT).cast("date"))
    return arrivals.groupBy(delay.alias("delay_days")).agg(
        F.count("*").alias("version_count")
    )


def stamp_anomalies(versions: DataFrame, key: str) -> DataFrame:
    """How far ``updated_at`` can be trusted as a watermark: counts of versions whose stamp misleads the loader.

    A version is an id with one ``updated_at``. It ``changed_silently`` if it was stored with
    differing values, and is ``stamped_ahead`` if it was loaded before the time that it claims.
    """
    state = F.struct(*versions.drop(key, UPDATED_AT, INGESTED_AT).columns)
    anomalies = {
        "unstamped": F.isnull(UPDATED_AT),
        "stamped_before_creation": F.col(UPDATED_AT) < F.max(CREATED_AT),
        "stamped_ahead": F.col(UPDATED_AT) > F.min(INGESTED_AT),
        "changed_silently": F.min(state) != F.max(state),
    }
    judged = versions.groupBy(key, UPDATED_AT).agg(
        *(holds.alias(name) for name, holds in anomalies.items())
    )
    return judged.agg(
        F.count("*").alias("version_count"),
        *(F.count_if(name).alias(name) for name in anomalies)
    )
