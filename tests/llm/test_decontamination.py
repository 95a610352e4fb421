import re
from collections import Counter

import numpy as np
import pytest

from smeltery.llm import decontamination, queries
from smeltery.llm.arrays import ranges
from smeltery.llm.decontamination import (
    HammingIndex,
    SearchConfig,
    SlidingSimHash,
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import create_corpus_df, replace_words, generate_text
from tests.support import create_df, collect_row_counts

ITEM_COLUMNS = "item_id long, text string"
ITEMS = {
    1: generate_text(1, 5),
    2: generate_text(2, 14),
    3: generate_text(3, 59),
    4: generate_text(4, 3000),
    None: generate_text(5),
    6: "yes it is",
    7: None,
}
CASES = [
    (1, ITEMS[1], [1]),
    (
        2,
        f"{generate_text(10)} {ITEMS[2].upper().replace(' ', ',\n')}!! {ITEMS[3]} {ITEMS[2]}",
        [2, 3],
    ),
    (
        3,
        f"{generate_text(11, 4090)} {replace_words(ITEMS[3], 30)} {generate_text(12, 100_000)} {ITEMS[4]}",
        [3, 4],
    ),
    (4, ITEMS[None], []),
    (5, ITEMS[2], [2]),
    (5, ITEMS[2], [2]),
    (None, ITEMS[3], [3]),
    (5, f"yes it is {generate_text(13)}", None),
    (6, " ".join(reversed(ITEMS[3].split())), None),
    (7, ITEMS[3][:190], None),
    (8, ITEMS[3][190:], None),
    (9, None, None),
    (None, "", None),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_df(spark, ITEM_COLUMNS, [*ITEMS.items(), (2, ITEMS[2])])


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(shard_items=2)], ids=["whole", "in shards"]
)
def test_flags_copies_but_not_fragments_or_reordered_text(spark, benchmark, search):
    flagged = flag_contaminated(
        create_corpus_df(spark, [case[:2] for case in CASES]), benchmark, search
    ).collect()
    actual = Counter(
        (row.doc_id, row.text, row.contaminated, tuple(row.item_ids)) for row in flagged
    )
    assert actual == Counter(
        (doc_id, text, item_ids is not None, tuple(item_ids or ()))
        for doc_id, text, item_ids in CASES
    )


def test_drop_contaminated_keeps_only_clean_rows(spark, benchmark):
    clean_df = drop_contaminated(
        create_corpus_df(spark, [case[:2] for case in CASES]), benchmark
    )
    assert collect_row_counts(clean_df) == collect_row_counts(
        create_corpus_df(spark, [case[:2] for case in CASES if case[2] is None])
    )


def test_matches_edited_items_with_exact_similarity(spark):
    items = [generate_text(seed, 50) for seed in range(200)]
    docs_df = create_corpus_df(
        spark,
        [
            (i, f"{generate_text(-i - 900, 7)} {replace_words(item, i % 50)} end")
            for i, item in enumerate(items)
        ],
    )
    matches = find_benchmark_matches(
        docs_df, create_df(spark, ITEM_COLUMNS, enumerate(items))
    ).collect()
    assert len(matches) >= 198
    for match in matches:
        weights = [
            len("".join(items[match.item_id].split()[i : i + 5])) for i in range(46)
        ]
        matched_weight = sum(
            weight
            for i, weight in enumerate(weights)
            if not i <= match.doc_id % 50 < i + 5
        )
        assert match.item_id == match.doc_id and abs(match.first_word - 7) <= 5
        assert match.similarity == pytest.approx(matched_weight / sum(weights))


def compute_shingle_containment(item_words: list[str], doc_words: list[str]) -> float:
    item_shingles, doc_shingles = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (item_words, doc_words)
    )
    return sum(len("".join(shingle)) for shingle in item_shingles & doc_shingles) / sum(
        len("".join(shingle)) for shingle in item_shingles
    )


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_matches_fragments_meeting_threshold_regardless_of_length(spark, threshold):
    items = [
        generate_text(num_words, num_words).split()
        for num_words in (5, 10, 12, 22, 33, 51, 52, 63, 1100)
    ]
    fragments = [
        (item_id, words[start : len(words) - num_removed + start])
        for item_id, words in enumerate(items)
        for num_removed in {
            0,
            1,
            2,
            *(len(words) * percent // 100 for percent in (10, 15, 18, 20, 25, 50)),
        }
        for start in {0, num_removed // 2, num_removed}
    ]
    containment = {
        (doc_id, item_id): compute_shingle_containment(items[item_id], fragment)
        for doc_id, (item_id, fragment) in enumerate(fragments)
    }
    docs_df = create_corpus_df(
        spark, enumerate(" ".join(fragment) for _, fragment in fragments)
    )
    matches_df = find_benchmark_matches(
        docs_df,
        create_df(spark, ITEM_COLUMNS, enumerate(map(" ".join, items))),
        SearchConfig(threshold),
    )
    actual = {
        (match.doc_id, match.item_id): match.similarity
        for match in matches_df.collect()
    }
    assert actual == {
        pair: score for pair, score in containment.items() if score >= threshold
    }


def test_matches_shortened_items_inside_longer_documents(spark):
    items = [generate_text(seed, 78).split() for seed in range(200)]
    fragments = [
        (item_id, fragment)
        for item_id, words in enumerate(items)
        for fragment in (words[:-2], words[6:], words[7:-7], words[:35] + words[43:])
    ]
    docs_df = create_corpus_df(
        spark,
        enumerate(
            " ".join([generate_text(900), *fragment, generate_text(901)])
            for _, fragment in fragments
        ),
    )
    matches = find_benchmark_matches(
        docs_df, create_df(spark, ITEM_COLUMNS, enumerate(map(" ".join, items)))
    ).collect()
    expected = {
        (doc_id, item_id)
        for doc_id, (item_id, fragment) in enumerate(fragments)
        if compute_shingle_containment(items[item_id], fragment) >= 0.8
    }
    assert {(match.doc_id, match.item_id) for match in matches} == expected and len(
        expected
    ) > 600


def test_sliding_fingerprints_match_weighted_majority_vote():
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 64, size=9000, dtype=np.uint64)
    lengths = rng.integers(1, 30, size=9000)
    hash_bits = np.unpackbits(
        SlidingSimHash(hashes, lengths).fingerprints(1).view(np.uint8)
    ).reshape(-1, 64)
    votes = (2 * hash_bits.astype(int) - 1) * np.minimum(lengths, 15)[:, None]
    expected = np.packbits(
        [votes[start : start + 40].sum(axis=0) > 0 for start in range(8961)]
    ).view(np.uint64)
    assert (hash_bits.sum(axis=1) == np.bitwise_count(hashes)).all()
    assert (SlidingSimHash(hashes, lengths).fingerprints(40) == expected).all()


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(1 << 64, size=200, dtype=np.uint64)
    noise = np.packbits(rng.random((4000, 64)) < rng.random((4000, 1)) / 4).view(
        np.uint64
    )
    probes = rng.choice(indexed, 4000) ^ noise
    expected_pairs = np.argwhere(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert (
        HammingIndex(indexed, radius).near(probes)
        == set(map(tuple, expected_pairs.tolist()))
        != set()
    )


def test_hamming_index_generates_few_candidates_per_probe(monkeypatch):
    candidate_counts = []
    monkeypatch.setattr(
        decontamination,
        "ranges",
        lambda counts: candidate_counts.append(counts.sum()) or ranges(counts),
    )
    probes = np.random.default_rng(0).integers(1 << 64, size=50_000, dtype=np.uint64)
    assert HammingIndex(probes[::500].copy(), 11).near(probes) == {
        (500 * entry, entry) for entry in range(100)
    }
    assert sum(candidate_counts) < 0.2 * len(probes)


@pytest.mark.parametrize("count", [2184, 2185, 5000])
def test_fingerprints_are_correct_when_prefix_sums_overflow(count):
    hashes = np.full(count, 0x0123456789ABCDEF, np.uint64)
    lengths = np.full(count, 15)
    [expected] = SlidingSimHash(hashes[:1], lengths[:1]).fingerprints(1)
    assert SlidingSimHash(hashes, lengths).fingerprints(1024).tolist() == [expected] * (
        count - 1023
    )


def test_matches_items_across_chunk_boundaries(spark, benchmark):
    for offset in (
        decontamination._SUMMED_AT_ONCE - 2,
        decontamination._SOUGHT_AT_ONCE - 2,
        140_000,
    ):
        [match] = find_benchmark_matches(
            create_corpus_df(spark, [(1, "word " * offset + ITEMS[1])]), benchmark
        ).collect()
        assert (match.item_id, match.first_word, match.similarity) == (1, offset, 1.0)


def test_query_matches_substring_search(spark, small_dir):
    docs, items = (
        {
            row[0]: " ".join(["", *re.findall(r"\w+", row.text.lower()), ""])
            for row in df.collect()
        }
        for df in (
            queries.read_table(spark, small_dir, table)
            for table in ("documents", "benchmark")
        )
    )
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in docs.items()
    }
    result_df = queries.benchmark_decontamination(spark, small_dir).select(
        "doc_id", "item_ids"
    )
    assert dict(result_df.collect()) == expected and any(expected.values())


def test_empty_tables_produce_no_matches(spark, benchmark):
    assert flag_contaminated(create_corpus_df(spark, []), benchmark).collect() == []
    assert (
        find_benchmark_matches(
            create_corpus_df(spark, [(1, ITEMS[2])]), create_df(spark, ITEM_COLUMNS, [])
        ).collect()
        == []
    )
