"""Exact frequent itemset mining with level-wise self-joins.

Candidates are only generated from two frequent itemsets in the same basket. Three optimizations
limit the pair explosion caused by very large baskets:

* Items below the minimum support are pruned first, and itemsets are extended in ascending order of
  support, so a very frequent item is a suffix rather than a prefix.
* An itemset in ``n`` baskets must occur in at least one outside the ``n - 1`` largest. Those largest
  baskets are therefore excluded from candidate generation. A bitmask per item records which of them
  contain it, and their contribution to the support is counted from the masks.
* Any other large basket is split into tiles, which are joined in separate tasks.

An intermediate itemset is a row with the columns ``item_1``, ``baskets_1``, ``item_2``, ``baskets_2``
and so on: its items, least frequent first, each with its support count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.frames import union_all
from smeltery.operators.skew import skew_join
from smeltery.session import materialize

ITEMS_PER_TILE = 512
MASK_BITS = 63


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    *,
    max_size: int | None = None,
    tile_items: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least ``min_support`` baskets.

    ``basket_items`` must hold distinct, non-null (``basket``, ``item``) rows. It is read several times,
    so it should be materialized. The result has ``baskets``, the exact support count, and ``members``,
    an array of structs with each ``item`` and its own ``baskets``.
    """
    basket_items = basket_items.withColumnRenamed("item", "item_1")
    occurrences = _get_frequent_item_occurrences(basket_items, min_support, tile_items)
    levels, size = [], 2
    while True:
        candidates = _generate_candidates(occurrences, size)
        frequent = _filter_by_min_support(candidates, size, min_support)
        if size != max_size:
            frequent = materialize(frequent)
        levels.append(_to_member_arrays(frequent, size))
        # A frequent itemset at the next level requires size + 1 frequent subsets at this one.
        if size == max_size or frequent.count() <= size:
            return union_all(levels)
        item_cols = _numbered_column_names("item", size)
        occurrences = materialize(
            skew_join(
                candidates,
                frequent.select(item_cols),
                item_cols,
                "left_semi",
                profile=basket_items,
            )
        )
        size += 1


def _numbered_column_names(prefix: str, size: int) -> list[str]:
    return [f"{prefix}_{position}" for position in range(1, size + 1)]


def _get_frequent_item_occurrences(
    basket_items: DataFrame, min_support: int, tile_items: int
) -> DataFrame:
    """Return the rows of frequent items outside the largest baskets, adding ``tiles`` if any other basket is large."""
    large_baskets = (
        basket_items.groupBy("basket").count().where(F.col("count") > tile_items)
    )
    max_masked = min(min_support - 1, MASK_BITS)
    largest_ids = [
        row.basket
        for row in large_baskets.orderBy(F.desc("count"), "basket").take(max_masked + 1)
    ]
    masked_ids = largest_ids[:max_masked]

    unmasked_df = basket_items.where(~F.col("basket").isin(masked_ids))
    if len(largest_ids) > max_masked:
        tile_counts = materialize(
            large_baskets.select(
                "basket", F.ceil(F.col("count") / tile_items).cast("int").alias("tiles")
            )
        )
        unmasked_df = skew_join(unmasked_df, tile_counts, "basket", "left").fillna(
            {"tiles": 1}
        )

    basket_bits = [
        F.when(F.col("basket") == basket, 1 << position)
        for position, basket in enumerate(masked_ids)
    ]
    item_stats = basket_items.groupBy("item_1").agg(
        F.count("*").alias("baskets_1"),
        F.bit_or(F.coalesce(*basket_bits, F.lit(0)).cast("bigint")).alias("mask"),
    )
    return skew_join(
        unmasked_df,
        item_stats.where(F.col("baskets_1") >= min_support),
        "item_1",
        profile=basket_items,
    )


def _generate_candidates(occurrences: DataFrame, size: int) -> DataFrame:
    """Generate candidates of ``size`` items by joining itemsets in a basket that differ only in their last item."""
    last_item_col = f"item_{size - 1}"
    last_count_col = f"baskets_{size - 1}"
    left = occurrences
    right = occurrences
    join_keys = ["basket", *_numbered_column_names("item", size - 2)]
    if "tiles" in occurrences.columns:
        item_tile = F.pmod(F.hash(last_item_col), F.col("tiles"))
        all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        left = occurrences.select(
            "*", item_tile.alias("tile"), all_tiles.alias("other_tile")
        )
        right = occurrences.select(
            "*", all_tiles.alias("tile"), item_tile.alias("other_tile")
        )
        join_keys += ["tile", "other_tile"]

    counts, items = (
        [F.col(f"{side}.{name}") for side in ("one", "other")]
        for name in (last_count_col, last_item_col)
    )
    is_ordered_pair = (counts[0] < counts[1]) | (
        (counts[0] == counts[1]) & (items[0] < items[1])
    )
    return (
        left.alias("one")
        .join(right.alias("other"), join_keys)
        .where(is_ordered_pair)
        .select(
            *(f"one.{name}" for name in occurrences.columns if name != "mask"),
            items[1].alias(f"item_{size}"),
            counts[1].alias(f"baskets_{size}"),
            F.col("one.mask").bitwiseAND(F.col("other.mask")).alias("mask"),
        )
    )


def _filter_by_min_support(
    candidates: DataFrame, size: int, min_support: int
) -> DataFrame:
    """Return the candidates that reach ``min_support``, also counting the baskets tracked in the bitmask."""
    return (
        candidates.groupBy(
            *_numbered_column_names("item", size),
            *_numbered_column_names("baskets", size),
            "mask",
        )
        .agg((F.count("*") + F.bit_count("mask")).alias("baskets"))
        .where(F.col("baskets") >= min_support)
    )


def _to_member_arrays(itemsets: DataFrame, size: int) -> DataFrame:
    members = (
        F.struct(F.col(item_col).alias("item"), F.col(count_col).alias("baskets"))
        for item_col, count_col in zip(
            _numbered_column_names("item", size),
            _numbered_column_names("baskets", size),
        )
    )
    return itemsets.select(F.array(*members).alias("members"), "baskets")
