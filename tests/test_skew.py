"""Test that hot keys are detected and distributed across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from smeltery.operators import lookup, skew
from smeltery.operators.lookup import prefilter_by_keys, semi_join, anti_join
from smeltery.operators.skew import find_hot_keys, many_to_many_join, skew_join
from smeltery.operators.versions import get_latest_versions, compute_version_changes
from smeltery.quality.constraints import key_duplicates
from smeltery.session import materialize, session_conf
from smeltery.sources.bronze import Bronze
from tests.support import (
    FIXED_PARTITIONS_CONF,
    NO_BROADCAST_CONF,
    day,
    create_df,
    count_spark_jobs,
    get_max_partition_share,
    get_executed_plan,
    collect_row_counts,
)

HOT_KEY = 7


@pytest.fixture
def children(spark):
    key = F.when(F.col("id") % 3 == 0, HOT_KEY).when(
        F.col("id") % 4 != 0, F.col("id") % 500
    )
    return spark.range(6000, numPartitions=4).withColumn("key", key)


@pytest.fixture
def parents(spark):
    return create_df(
        spark,
        "key bigint, label string",
        [*((n, "first") for n in range(400)), (HOT_KEY, "second"), (None, "")],
    )


def test_hot_keys_include_null(at_scale, children):
    assert find_hot_keys(children, "key") == [HOT_KEY, None]


def test_hot_keys_are_detected_despite_inflated_size_estimate(monkeypatch, children):
    monkeypatch.setattr(skew, "estimated_bytes", lambda df: 2**63)
    assert find_hot_keys(children, "key") == [HOT_KEY, None]


def test_small_table_skips_hot_key_detection(children):
    assert find_hot_keys(children, "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(at_scale, children, parents, how):
    joined_df = skew_join(children, parents, "key", how)
    assert "_salt" in get_executed_plan(joined_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        children.join(parents, "key", how).select(joined_df.columns)
    )


def test_salts_match_across_sessions_with_different_configs(spark, at_scale, parents):
    """Join inputs can come from different sessions because a micro-batch uses the stream's cloned session."""
    other_session = spark.newSession()
    with session_conf(
        other_session, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "100"}
    ):
        children_df = other_session.range(500).withColumn("key", F.lit(HOT_KEY))
        assert skew_join(children_df, parents, "key", "left_semi").count() == 500


def test_skew_join_rejects_full_outer_join(children, parents):
    with pytest.raises(ValueError, match="full"):
        skew_join(children, parents, "key", "full")


def test_skew_join_distributes_hot_key_across_partitions(
    spark, at_scale, children, parents
):
    with session_conf(spark, FIXED_PARTITIONS_CONF):
        assert (
            get_max_partition_share(
                skew_join(children, parents.distinct(), "key", "left")
            )
            < 1 / 8
        )


def test_many_to_many_join_distributes_hot_keys_on_either_side(
    spark, at_scale, children, parents
):
    with session_conf(spark, FIXED_PARTITIONS_CONF):
        assert (
            get_max_partition_share(many_to_many_join(children, parents, "key")) < 1 / 8
        )
        assert (
            get_max_partition_share(many_to_many_join(parents, children, "key")) < 1 / 8
        )


def test_many_to_many_join_preserves_all_pairs_when_both_sides_are_skewed(
    spark, at_scale
):
    left_df = create_df(
        spark, "a int, key int", enumerate([1] * 40 + [2] * 30 + [3] * 2 + [None] * 30)
    )
    right_df = create_df(
        spark, "b int, key int", enumerate([1] * 30 + [2] * 2 + [3] * 40 + [None] * 30)
    )
    joined_df = many_to_many_join(left_df, right_df, "key")
    assert "_salt" in get_executed_plan(joined_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        left_df.join(right_df, "key").select(joined_df.columns)
    )


@pytest.mark.parametrize("words", [1 << 21, 2], ids=["exact filter", "overfull filter"])
def test_prefilter_prunes_ids_between_keys_without_false_negatives(
    spark, at_scale, monkeypatch, words
):
    monkeypatch.setattr(lookup, "FILTER_WORDS", words)
    keys_df = create_df(spark, "id bigint", [(-3,), (5,), (900_000,), (900_200,)])
    result_df = prefilter_by_keys(
        materialize(spark.range(-10, 1_000_000)), keys_df, "id"
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        result_df
    ) and "PushedFilters: [Or(" in get_executed_plan(result_df)
    assert collect_row_counts(keys_df) <= collect_row_counts(
        result_df
    ) and result_df.count() == (4 if words > 2 else 8)


def test_prefilter_computes_ranges_only_when_key_set_may_be_small(spark, at_scale):
    id_col = F.nullif(F.col("id"), F.lit(0)).alias("id")
    df = materialize(spark.range(4000).select(id_col))
    even_keys_df = spark.range(0, 4000, 2).select(id_col)
    many_keys_df = materialize(even_keys_df.union(even_keys_df))
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(2,)], 1), "id bigint"
    )

    assert (
        count_spark_jobs(spark, lambda: prefilter_by_keys(df, many_keys_df, "id")) == 0
    )
    assert collect_row_counts(prefilter_by_keys(df, many_keys_df, "id")) == {
        (key,): 1 for key in range(2, 4000, 2)
    }
    assert "LessThanOrEqual(id,2)" in get_executed_plan(
        prefilter_by_keys(df, unknown_size_df, "id")
    )


def test_rare_key_is_hot_when_it_exceeds_advisory_partition_size(spark, at_scale):
    df = spark.range(400_000).withColumn(
        "key", F.when(F.col("id") % 2000 == 0, HOT_KEY).otherwise(F.col("id") + 10)
    )
    assert find_hot_keys(df, "key") == []
    with session_conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"}):
        assert find_hot_keys(df, "key") == [HOT_KEY]


@pytest.mark.parametrize("hot_rows", [0, 6000], ids=["even keys", "hot keys"])
def test_keys_per_task_stay_bounded_as_table_grows(spark, at_scale, hot_rows):
    def get_max_keys_per_task(num_keys: int) -> float:
        df = spark.range(2 * num_keys).selectExpr(
            "id div 2 AS key", "'same' AS name", "id % 2 AS ingestion_timestamp"
        )
        skewed_df = spark.range(hot_rows).selectExpr(
            "if(id % 2 = 0, -1, null)", "string(id % 3)", "id % 30"
        )
        result_df = key_duplicates(df.union(skewed_df), "key")
        expected = {(key, 2, 2, 1): 1 for key in range(num_keys)}
        assert collect_row_counts(result_df) == expected | {
            (key, hot_rows // 2, 15, 3): 1 for key in (-1, None) if hot_rows
        }
        return get_max_partition_share(result_df) * num_keys

    with session_conf(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        assert get_max_keys_per_task(20_000) < 1.5 * get_max_keys_per_task(4000)


def test_prefilter_drops_null_keys_but_semi_and_anti_joins_are_null_safe(
    spark, at_scale
):
    df = create_df(spark, "key int", [(1,), (2,), (None,)])
    keys_df = create_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_row_counts(prefilter_by_keys(df, keys_df, "key")) == {(1,): 1}
    assert collect_row_counts(semi_join(df, keys_df, "key")) == {(1,): 1, (None,): 1}
    assert collect_row_counts(anti_join(df, keys_df, "key")) == {(2,): 1}


def test_only_newer_versions_produce_changes(spark):
    def create_versions(*rows):
        schema = "key int, value string, updated_at timestamp_ntz, ingestion_timestamp timestamp_ntz"
        return create_df(
            spark,
            schema,
            [
                (*row, updated and day(updated), day(ingested))
                for *row, updated, ingested in rows
            ],
        )

    existing_df = create_versions(
        (1, "old", 5, 5),
        (2, "old", 5, 5),
        (3, "old", 5, 5),
        (4, "old", None, 5),
        (5, "old", 5, 5),
    )
    incoming_df = create_versions(
        (1, "new", 6, 6),
        (2, "stale", 4, 6),
        (3, "old", 5, 5),
        (4, None, None, 6),
        (6, "new", 1, 6),
    )
    changes_df = compute_version_changes(existing_df, incoming_df, "key").select(
        "key", "value", "sign"
    )
    assert set(collect_row_counts(changes_df)) == {
        (1, "old", -1),
        (1, "new", 1),
        (4, "old", -1),
        (4, None, 1),
        (6, "new", 1),
    }


def test_latest_versions_reduces_before_shuffle_and_prunes_columns(spark, small_dir):
    latest_df = get_latest_versions(
        Bronze.in_folder(spark, small_dir).products, "product_id"
    )
    plan = get_executed_plan(latest_df.where("price > 0").select("product_id", "price"))
    assert "Partial" in plan.partition("Exchange")[2]
    assert "description" not in plan
