"""Key lookups against large stored tables."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.skew import estimated_bytes, is_broadcastable

MAX_ID_RANGES = 32
FILTER_WORDS = 1 << 20
# Range pruning costs as much as three scans of the lookup ids: two to compute the ranges and one to read them.
RANGE_PASSES = 3


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose id ``key`` is not in ``keys_df``, on a best-effort basis and without shuffling ``df``.

    This reduces the input of a downstream join or aggregation, which must tolerate false positives. Up to
    ``MAX_ID_RANGES`` range predicates covering the lookup ids are pushed down to the scan for file skipping,
    and the remaining rows go through a Bloom filter. A table similar in size to ``keys_df`` gets only the
    Bloom filter, since computing the ranges would read more than they can skip. A broadcastable table is
    not worth filtering and is returned unchanged.
    """
    if is_broadcastable(df):
        return df
    ids = keys_df.select(key).dropna()
    # The lower bound excludes ids of unknown size, whose estimate is huge regardless of the row count.
    if (
        estimated_bytes(ids) / RANGE_PASSES
        < estimated_bytes(df.select(key))
        < estimated_bytes(ids) * RANGE_PASSES
    ):
        return _apply_bloom_filter(df, ids, key)
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return df.limit(0)
    id_buckets = ids.groupBy(
        F.call_function(
            "div", F.col(key), F.lit((max_id - min_id) // (MAX_ID_RANGES - 1) + 1)
        )
    )
    range_filters = [
        F.col(key).between(low, high)
        for _, low, high in id_buckets.agg(F.min(key), F.max(key)).collect()
    ]
    return _apply_bloom_filter(df.where(reduce(or_, range_filters)), ids, key)


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``, using null-safe equality."""
    return _compared(df, keys_df, key, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys_df``, using null-safe equality."""
    return _compared(df, keys_df, key, "left_anti")


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    The filter uses one hash function and is broadcast as at most ``FILTER_WORDS`` 64-bit words. The false
    positive rate grows with the number of keys.
    """
    word_index = F.pmod(F.shiftright(key, 6), F.lit(FILTER_WORDS))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int")
    )
    filter_words = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) != 0
    )
    return df.join(F.broadcast(filter_words), is_bit_set, "left_semi")


def _compared(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    distinct_keys = keys_df.select(F.col(key).alias("_wanted")).distinct()
    return df.join(distinct_keys, F.col(key).eqNullSafe(F.col("_wanted")), how)
