"""Test connected components and frequent itemsets against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from smeltery.operators import components
from smeltery.operators.components import find_connected_components
from smeltery.operators.itemsets import find_frequent_itemsets
from tests.support import create_df


def get_component_roots(spark, edges) -> dict[int, int]:
    rows = find_connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.fixture(params=[0, 1 << 20], ids=["many tasks", "one task"])
def either_layout(request, monkeypatch):
    monkeypatch.setattr(components, "ONE_TASK_BYTES", request.param)


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_single_component(spark, either_layout, shuffled):
    nodes = random.Random(3).sample(range(300), 300) if shuffled else range(300)
    assert get_component_roots(spark, pairwise(nodes)) == dict.fromkeys(
        range(1, 300), 0
    )


def test_components_with_hub_self_loops_and_duplicate_edges(
    spark, at_scale, either_layout
):
    rng = random.Random(4)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(90)] + [
        (150, n) for n in range(160, 200)
    ]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    expected = {
        node: min(group) for node, group in groups.items() if node != min(group)
    }
    assert get_component_roots(spark, [*edges, *edges[:9], (500, 500)]) == expected


def mine_itemset_counts(spark, baskets, min_baskets, **options) -> dict[tuple, int]:
    df = create_df(
        spark,
        "basket bigint, item bigint",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    rows = (
        find_frequent_itemsets(df, min_baskets, **options)
        .select(F.sort_array("members.item"), "baskets")
        .collect()
    )
    counts = {tuple(items): count for items, count in rows}
    assert len(counts) == len(rows)
    return counts


@pytest.mark.parametrize(("tile_items", "max_size"), [(100, None), (3, None), (3, 2)])
def test_itemset_counts_are_exact_with_and_without_large_baskets(
    spark, tile_items, max_size
):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(12), rng.choice([1, 2, 3, 3, 5, 8]))) for _ in range(40)
    ]
    baskets += [[1, 2, 3, 5, 8]] * 3 + [[1, 2, 3, 5, 8, 11]]
    sizes = range(2, (max_size or 8) + 1)
    counts = Counter(
        items
        for basket in baskets
        for size in sizes
        for items in combinations(basket, size)
    )
    expected = {items: count for items, count in counts.items() if count >= 4}
    assert max(map(len, expected)) >= (max_size or 4)
    assert (
        mine_itemset_counts(spark, baskets, 4, tile_items=tile_items, max_size=max_size)
        == expected
    )


def test_large_baskets_are_counted_without_pairwise_expansion(spark):
    pairs = [(n, n + 1) for n in range(0, 60_000, 2)]
    assert mine_itemset_counts(
        spark, [range(60_000), range(60_000), *pairs], 3, max_size=2
    ) == dict.fromkeys(pairs, 3)
