import re
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from smeltery.llm import queries
from smeltery.llm.simhash_dedup import drop_near_duplicates, find_simhash_duplicates
from smeltery.llm.tiles import compare_tiles
from tests.llm.support import (
    find_connected_components,
    create_corpus_df,
    replace_words,
    generate_text,
)
from tests.support import collect_row_counts

BASE = generate_text(1, 300)
ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two\x0bWORDS"),
    (5, "two words"),
    (6, "two words"),
    (7, "É"),
    (8, "é"),
    (9, generate_text(2)),
    (9, generate_text(2)),
    (9, generate_text(3)),
    (None, generate_text(3)),
    (None, generate_text(4)),
    (10, generate_text(5, 80_000)),
    *((100 + i, replace_words(BASE, i, 299 - i // 2)) for i in range(150)),
]


def compute_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_dedup(rows: list[tuple], radius: int = 3) -> Counter:
    fingerprints = [compute_simhash(text) for _, text in rows]
    edges = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    components = find_connected_components(range(len(rows)), edges)
    component_ids = {
        i: min({rows[member][0] for member in component} - {None}, default=None)
        for i, component in components.items()
    }
    return Counter(
        (doc_id, f"{fingerprints[i]:016x}", component_ids[i])
        for i, (doc_id, _) in enumerate(rows)
    )


@pytest.mark.parametrize("radius, tile_rows", [(3, 8), (5, 4096)])
def test_components_match_brute_force(spark, at_scale, radius, tile_rows):
    components_df = find_simhash_duplicates(
        create_corpus_df(spark, ROWS), radius=radius, tile_rows=tile_rows
    )
    result_df = components_df.select(
        "doc_id", F.format_string("%016x", "fingerprint"), "component_id"
    )
    assert collect_row_counts(result_df) == brute_force_dedup(ROWS, radius)


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_row_counts(
        queries.simhash_near_dedup(spark, small_dir).drop("kept")
    ) == brute_force_dedup(rows)


def test_keeps_one_unmodified_row_per_component(spark):
    docs_df = create_corpus_df(spark, ROWS[:13])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df.select("doc_id", "text")) == Counter(
        ROWS[i] for i in (0, 3, 5, 6, 7, 8, 10, 12)
    )


def test_compares_tile_pairs_once_and_only_within_level_range(spark):
    def generate_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        left_nodes = left["node"].to_pylist()
        right_nodes = right["node"].to_pylist()
        pairs = list(
            combinations(left_nodes, 2)
            if left is right
            else product(left_nodes, right_nodes)
        )
        return pa.table(
            {
                "one": pa.array(map(min, pairs), pa.int64()),
                "other": pa.array(map(max, pairs), pa.int64()),
            }
        )

    nodes_df = spark.range(200).select(
        F.col("id").alias("node"), F.lit("all").alias("group")
    )
    level = F.floor(F.col("node") / 10)
    pair_counts = collect_row_counts(
        compare_tiles(
            nodes_df,
            ["group"],
            generate_pairs,
            "one long, other long",
            tile_rows=15,
            level=level,
            reach=2,
        )
    )
    assert set(pair_counts) >= {
        (a, b) for a, b in combinations(range(200), 2) if b // 10 - a // 10 <= 2
    }
    assert set(pair_counts.values()) == {1} and max(b - a for a, b in pair_counts) < 60


def test_empty_corpus_produces_no_components(spark):
    assert find_simhash_duplicates(create_corpus_df(spark, [])).collect() == []
