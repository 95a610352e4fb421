"""As-of join of events to the version of their key that was valid at event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.model import INGESTED_AT, UPDATED_AT
from smeltery.operators.frames import union_all
from smeltery.operators.skew import get_salt_bucket_count, skew_join
from smeltery.operators.timeline import Timeline
from smeltery.operators.versions import get_latest_versions
from smeltery.session import materialize

SHORT_HISTORY = 64


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    *,
    profile: DataFrame | None = None
) -> DataFrame:
    """Add a ``version`` struct to each event, holding the version of its key valid at ``time_col``.

    The match is the version with the greatest ``updated_at`` at or before the event time, with ties
    broken by latest ingestion, or null if there is none. See ``skew_join`` for ``profile``.

    Keys with at most ``SHORT_HISTORY`` versions use a range join, which compares each event with every
    version of its key. For other keys, events and versions are unioned and sorted into one timeline,
    so the cost never grows with the product of their row counts.
    """
    valid_versions = versions.dropna(subset=[key, UPDATED_AT])
    changes = get_latest_versions(
        valid_versions, [key, UPDATED_AT], [INGESTED_AT]
    ).select(
        key,
        F.col(UPDATED_AT).alias("_time"),
        F.struct(*versions.drop(key, INGESTED_AT).columns).alias("version"),
    )
    version_counts = valid_versions.groupBy(key).agg(
        F.count_distinct(UPDATED_AT).alias("versions")
    )
    profile = events if profile is None else profile
    long_history_keys = materialize(
        version_counts.where(F.col("versions") > SHORT_HISTORY).select(key)
    )
    if long_history_keys.isEmpty():
        return _join_by_validity_period(events, changes, key, time_col, profile)

    def filter_inputs(how: str) -> list[DataFrame]:
        return [
            skew_join(df, long_history_keys, key, how, profile=profile_df)
            for df, profile_df in ((events, profile), (changes, valid_versions))
        ]

    timestamps = profile.select(key, F.col(time_col).alias("_time")).union(
        valid_versions.select(key, UPDATED_AT)
    )
    long_history_df = _join_by_timeline(
        *filter_inputs("left_semi"),
        time_col,
        Timeline(timestamps, key, "_time", ties=["_turn"])
    )
    return _join_by_validity_period(
        *filter_inputs("left_anti"), key, time_col, profile
    ).unionByName(long_history_df)


def _join_by_validity_period(
    events: DataFrame, changes: DataFrame, key: str, time_col: str, profile: DataFrame
) -> DataFrame:
    periods = changes.withColumn(
        "_until", F.lead("_time").over(Window.partitionBy(key).orderBy("_time"))
    )
    in_period = (F.col("_time") <= F.col(time_col)) & (
        F.isnull("_until") | (F.col(time_col) < F.col("_until"))
    )
    return skew_join(
        events, periods, key, "left", condition=in_period, profile=profile
    ).drop("_time", "_until")


def _join_by_timeline(
    events: DataFrame, changes: DataFrame, time_col: str, timeline: Timeline
) -> DataFrame:
    # At equal timestamps the version sorts first (_turn = 0). Event order is irrelevant, so events can be salted.
    tiebreaker = 1 + F.pmod(
        F.hash(events.columns[0]), F.lit(get_salt_bucket_count(events.sparkSession))
    )
    merged = union_all(
        [
            events.withColumns({"_time": F.col(time_col), "_turn": tiebreaker}),
            changes.withColumn("_turn", F.lit(0)),
        ]
    )
    matched = timeline.with_previous(merged, "_in_force", F.col("version"))
    return matched.where(F.col("_turn") > 0).select(
        *events.columns, F.col("_in_force").alias("version")
    )
