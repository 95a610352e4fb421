"""Test skew-aware windows and distributed ranking against pure Python reference results."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from smeltery.operators import as_of
from smeltery.operators.as_of import as_of_join
from smeltery.operators.ranking import with_running_total
from smeltery.operators.timeline import Timeline
from smeltery.session import session_conf
from tests.support import (
    FIXED_PARTITIONS_CONF,
    day,
    create_df,
    get_max_partition_share,
    collect_row_counts,
)


def test_timeline_splits_hot_key_and_preserves_previous_and_next_values(
    spark, at_scale
):
    rng = random.Random(1)
    rows = sorted(
        (rng.choice([0, rng.randrange(50)]), day(n), rng.choice([n] + [None] * 9))
        for n in range(900)
    )
    expected = Counter()
    for _, group in groupby(rows, lambda row: row[0]):
        history = list(group)
        for position, row in enumerate(history):
            preceding = [value for *_, value in history[:position] if value is not None]
            following = [
                value for *_, value in history[position + 1 :] if value is not None
            ]
            expected[
                (
                    *row,
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                    position + 1,
                )
            ] += 1

    df = create_df(spark, "key int, time timestamp_ntz, value int", rows)
    timeline = Timeline(df, "key", "time")
    result_df = timeline.with_next(
        timeline.with_previous(df, "previous", F.col("value")), "next", F.col("value")
    )

    assert timeline.hot == [0] and len(timeline.cuts) > 30
    assert collect_row_counts(timeline.with_position(result_df, "position")) == expected


@pytest.fixture(
    params=[1000, 12, 0], ids=["short_histories", "mixed_histories", "long_histories"]
)
def either_strategy(request, monkeypatch):
    monkeypatch.setattr(as_of, "SHORT_HISTORY", request.param)


def test_as_of_join_matches_latest_version_at_or_before_event_time(
    spark, at_scale, either_strategy
):
    rng = random.Random(2)
    timestamps = [None, *map(day, range(40))]
    versions = [
        (
            rng.choice([1, 1, 2, 3]),
            rng.choice([None, n]),
            rng.choice(timestamps),
            day(n),
        )
        for n in range(60)
    ]
    events = [
        (n, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice(timestamps))
        for n in range(400)
    ]

    def get_version_as_of(key, event_time):
        history = [
            (updated, ingested, price)
            for k, price, updated, ingested in versions
            if k == key and updated
        ]
        candidates = [
            version for version in history if event_time and version[0] <= event_time
        ]
        return (max(candidates)[2], max(candidates)[0]) if candidates else None

    joined_df = as_of_join(
        create_df(spark, "id int, key int, at timestamp_ntz", events),
        create_df(
            spark,
            "key int, price int, updated_at timestamp_ntz, ingestion_timestamp timestamp_ntz",
            versions,
        ),
        "key",
        "at",
    )
    assert collect_row_counts(joined_df) == Counter(
        (*event, get_version_as_of(*event[1:])) for event in events
    )


def test_ranks_and_running_totals_are_correct_across_partitions_and_ties(spark):
    rows = sorted(
        ((n, Decimal(n % 7 if n % 3 else 3) / 4) for n in range(500)),
        key=lambda row: (-row[1], row[0]),
    )
    totals = list(accumulate(value for _, value in rows))
    df = create_df(spark, "id int, value decimal(10,2)", rows)

    partition_conf = {
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, partition_conf):
        ranked = collect_row_counts(
            with_running_total(df, [F.desc("value"), "id"], "value")
        )

    assert ranked == Counter(
        (*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(rows)
    )


def test_as_of_join_distributes_events_with_same_key_and_timestamp(
    spark, at_scale, either_strategy
):
    versions = [(1, n, day(n), day(n)) for n in range(10)]
    with session_conf(spark, FIXED_PARTITIONS_CONF):
        joined_df = as_of_join(
            create_df(
                spark,
                "id int, key int, at timestamp_ntz",
                [(n, 1, day(5)) for n in range(3000)],
            ),
            create_df(
                spark,
                "key int, price int, updated_at timestamp_ntz, ingestion_timestamp timestamp_ntz",
                versions,
            ),
            "key",
            "at",
        )
        assert get_max_partition_share(joined_df) < 0.2
        assert collect_row_counts(joined_df.select("version.price")) == {(5,): 3000}
