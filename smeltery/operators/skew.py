"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle.
Most joins here have a side that was first reduced to one row per key, so that rule does not apply and
hot keys are salted explicitly. The choice of hot keys affects performance only, never the result.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import stamp
from smeltery.operators.frames import union_with_label

SALT_COLUMN = "_salt"

MAX_HOT_KEYS = 10_000
MIN_SAMPLE_OCCURRENCES = 10
SAMPLE_BYTES = 1 << 20
MIN_SAMPLE_ROWS = 10_000
MIN_SALT_BUCKETS = 64
MAX_SALT_BUCKETS = 16_384
# Each aggregation in a task holds its own copy of the rows, so target a fraction of the advisory partition size.
GROUPED_SHARE = 0.25

_HOT_KEY_CACHE: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold, and so too small for skew to matter."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the salt bucket count, about one per shuffle partition. The cap limits replication of parent rows."""
    return min(MAX_SALT_BUCKETS, max(MIN_SALT_BUCKETS, get_shuffle_partitions(spark)))


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the hot values of ``key``, including null, most frequent first.

    A key is hot if its rows reach a quarter of an average shuffle partition or the advisory partition
    size, whichever is smaller. Frequencies come from a sample of the key column that is large enough to
    detect such keys. Results are cached, so a DataFrame is sampled once for all joins on the same key.
    """
    if is_broadcastable(df):
        return []
    cache_key = (
        key,
        get_shuffle_partitions(df.sparkSession),
        _estimate_rows_per_partition(df),
    )
    cache = _HOT_KEY_CACHE.setdefault(df, {})
    if cache_key not in cache:
        cache[cache_key] = _find_hot_keys_in_sample(df, *cache_key)
    return cache[cache_key]


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Like ``isin``, except that a null among the values matches null keys."""
    literals = [
        stamp(value) if isinstance(value, datetime) else value
        for value in values
        if value is not None
    ]
    return F.when(F.isnull(key), None in values).otherwise(F.col(key).isin(literals))


def skew_join(
    children: DataFrame,
    parents: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that handles key skew in ``children``.

    Rows match if they are equal on the join keys ``on`` and satisfy the optional ``condition``. The
    columns of ``children`` come first.

    ``parents`` is broadcast if it is within the broadcast threshold. Otherwise, hot values of the first
    join key are salted. If ``children`` is expensive to compute, pass its stored source table as
    ``profile`` to detect hot keys from that instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched parents")
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(parents):
        parents = F.broadcast(parents)
    elif hot_keys := find_hot_keys(
        children if profile is None else profile, join_keys[0]
    ):
        children, parents = _add_salt(
            children, parents, join_keys[0], hot_left=hot_keys
        )
    return _join(children, parents, join_keys, how, condition)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, *, profile: DataFrame | None = None
) -> DataFrame:
    """Perform a many-to-many inner join that handles key skew on either side.

    Each hot key is salted on the side where it is more frequent. ``profile`` replaces ``left`` for hot
    key detection, as in ``skew_join``.
    """
    if is_broadcastable(right):
        # Repartition a small left side, or the single task that reads it would produce the whole, much larger result.
        streamed_df = (
            left.repartition(left.columns[0]) if is_broadcastable(left) else left
        )
        return _join(streamed_df, F.broadcast(right), [key], "inner")
    if is_broadcastable(left):
        return _join(F.broadcast(left), right, [key], "inner")

    keys_by_side = union_with_label(
        "side",
        {
            "left": (left if profile is None else profile).select(key),
            "right": right.select(key),
        },
    )
    if hot_keys := find_hot_keys(
        keys_by_side.dropna().select(F.struct(key, "side").alias("sided")), "sided"
    ):
        skewed_side_by_key = dict(reversed(hot_keys))
        hot_left = [
            value for value, side in skewed_side_by_key.items() if side == "left"
        ]
        hot_right = [
            value for value, side in skewed_side_by_key.items() if side == "right"
        ]
        left, right = _add_salt(left, right, key, hot_left, hot_right)
    return _join(left, right, [key], "inner")


def aggregate_with_shared_shuffle(
    df: DataFrame, key: str, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn`` so that its aggregations share one shuffle. Every grouping must include ``key``.

    The partition count scales with the data size, so memory per task stays constant as the table grows.
    Hot keys are processed separately: each grouping partially aggregates them before its own shuffle.
    """
    if is_broadcastable(df):
        return agg_fn(df.repartition(key))
    hot_keys = find_hot_keys(df, key)
    non_hot_df = df.where(~null_safe_isin(key, hot_keys)) if hot_keys else df
    aggregated = agg_fn(
        non_hot_df.repartition(_estimate_grouping_partitions(non_hot_df), key)
    )
    return (
        aggregated.unionByName(agg_fn(df.where(null_safe_isin(key, hot_keys))))
        if hot_keys
        else aggregated
    )


def _estimate_grouping_partitions(df: DataFrame) -> int:
    """Estimate the partition count from measured row sizes, since file size is a poor proxy for in-memory size."""
    spark = df.sparkSession
    byte_lengths = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    total_bytes = (
        df.agg(F.sum(sum(byte_lengths, F.lit(df._jdf.schema().defaultSize())))).first()[
            0
        ]
        or 0
    )
    return max(
        spark.sparkContext.defaultParallelism,
        ceil(total_bytes / (GROUPED_SHARE * _get_advisory_partition_bytes(spark))),
    )


def _find_hot_keys_in_sample(
    df: DataFrame, key: str, num_partitions: int, rows_per_partition: float
) -> list:
    keys_df = df.select(key)
    fraction = min(
        1.0,
        max(
            SAMPLE_BYTES / max(1, estimated_bytes(keys_df)),
            4 * MIN_SAMPLE_OCCURRENCES / rows_per_partition,
        ),
    )
    sample_size, key_counts = _sample_key_frequencies(keys_df, fraction)
    if fraction < 1 and sample_size < MIN_SAMPLE_ROWS:
        # Resample: the size estimate was far too high, as happens with very wide rows or missing table statistics.
        fraction = min(1.0, 2 * MIN_SAMPLE_ROWS / max(1, keys_df.count()))
        sample_size, key_counts = _sample_key_frequencies(keys_df, fraction)
    threshold = min(0.25 * sample_size / num_partitions, fraction * rows_per_partition)
    return [value for value, count in key_counts if count >= threshold]


def _estimate_rows_per_partition(df: DataFrame) -> float:
    """Estimate how many rows of ``df`` fit in a shuffle partition of the advisory size."""
    return (
        _get_advisory_partition_bytes(df.sparkSession) / df._jdf.schema().defaultSize()
    )


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )


def _sample_key_frequencies(
    keys_df: DataFrame, fraction: float
) -> tuple[int, list[tuple]]:
    """Sample the single-column ``keys_df`` and return the sample size and the most frequent (value, count) pairs."""
    [key] = keys_df.columns
    counts = (
        keys_df.sample(fraction, seed=0).rollup(key).agg(F.count("*"), F.grouping(key))
    )
    frequent_keys = counts.toDF("value", "rows", "is_total").where(
        F.col("rows") >= MIN_SAMPLE_OCCURRENCES
    )
    top_rows = frequent_keys.orderBy(F.desc("is_total"), F.desc("rows")).take(
        1 + MAX_HOT_KEYS
    )
    return top_rows[0].rows if top_rows else 0, [
        (row.value, row.rows) for row in top_rows[1:]
    ]


def _add_salt(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_left: Sequence,
    hot_right: Sequence = (),
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a join.

    On the side where a key is hot, each row gets one salt. On the other side, its rows are replicated
    for every salt.

    The salt is a hash of the row's first non-key column, normally its id, and its input partition id, which
    also spreads exact duplicates. A retried task sees the same two values and computes the same salts.
    """
    num_buckets = get_salt_bucket_count(left.sparkSession)

    def with_salt(
        df: DataFrame, salted_keys: Sequence, replicated_keys: Sequence
    ) -> DataFrame:
        id_col = next((name for name in df.columns if name != key), key)
        salt = F.pmod(F.hash(id_col, F.spark_partition_id()), F.lit(num_buckets))
        df = df.withColumn(
            SALT_COLUMN,
            (
                F.when(null_safe_isin(key, salted_keys), salt).otherwise(0)
                if salted_keys
                else F.lit(0)
            ),
        )
        if not replicated_keys:
            return df
        max_salt = F.when(
            null_safe_isin(key, replicated_keys), num_buckets - 1
        ).otherwise(F.col(SALT_COLUMN))
        return df.withColumn(SALT_COLUMN, F.explode(F.sequence(SALT_COLUMN, max_salt)))

    return with_salt(left, hot_left, hot_right), with_salt(right, hot_right, hot_left)


def _join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``join_keys``, plus the salt column if present, keeping the left side's key columns."""
    right_aliases = {
        name: f"_right_{name}"
        for name in (
            [*join_keys, SALT_COLUMN] if SALT_COLUMN in left.columns else join_keys
        )
    }
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        key_conditions if condition is None else [*key_conditions, condition],
        how,
    )
    return joined.drop(SALT_COLUMN, *right_aliases.values())
