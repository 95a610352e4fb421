from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from smeltery.llm import line_dedup
from smeltery.llm.line_dedup import (
    LineSimilarity,
    _buckets,
    _max_shingle_diff,
    dedup_lines,
    drop_repeated_lines,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    find_connected_components,
    create_corpus_df,
    replace_words,
    generate_text,
)
from tests.support import create_df, get_executed_plan, collect_row_counts

PAIR_COLUMNS = "node long, pivot long, crowded boolean"
BASE = generate_text(1, 60)
CHAIN = generate_text(2, 100)
ROWS = [
    (5, f"{BASE}\nshort\n\n  \nshort\n{generate_text(3)}"),
    (3, f"  {BASE}\r\nshorter"),
    (4, f"{replace_words(BASE, 7)}\n{replace_words(BASE, 5, 15, 25, 35, 45, 55)}"),
    (6, "日本語の行です😀 " + generate_text(4)),
    (7, "日本語の行です😁 " + generate_text(4)),
    (8, generate_text(5)),
    (8, generate_text(5)),
    (8, generate_text(6)),
    (None, f"{generate_text(6)}\n{generate_text(7)}"),
    (9, None),
    (10, ""),
    (11, generate_text(8, 30_000)),
    (12, generate_text(8, 30_000) + " and more"),
    (13, "again " * 900 + "\n" + "again " * 5000),
    *(
        (
            100 + i,
            f"{replace_words(BASE, i % 60, word=str(i))}\n{generate_text(100 + i)}",
        )
        for i in range(90)
    ),
    # Transitive chain: each line is a near-duplicate of the next, but not of later ones.
    *((300 + step, replace_words(CHAIN, *range(0, 9 * step, 3))) for step in range(10)),
]


def shingles(line: str) -> set[str]:
    return {line[start : start + 10] for start in range(max(1, len(line) - 9))}


def hash_of(shingle: str) -> int:
    return xxh64_intdigest(shingle.encode("utf-32-be"), 42)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / (len(left) + len(right) - len(left & right))


def brute_force_dedup(rows: list[tuple]) -> Counter:
    first_occurrences = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for line_number, line in enumerate((text or "").split("\n")):
            first_occurrences.setdefault(
                line.strip(), (len(first_occurrences), doc_id, text, line_number)
            )
    shingle_sets = {line: shingles(line) for line in first_occurrences if line}
    components = find_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if jaccard(*map(shingle_sets.get, pair)) >= 0.8
        ),
    )
    representatives = {
        min(map(first_occurrences.get, component))[1:]
        for component in components.values()
    }

    def dedup_document(doc_id: int | None, text: str | None) -> tuple:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if not line.strip() or (doc_id, text, line_number) in representatives
        ]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            sum(bool(line.strip()) for line in lines),
            len(lines) - len(retained_lines),
        )

    return Counter(dedup_document(*row) for row in rows)


@pytest.fixture(scope="module")
def deduplicated(spark):
    return dedup_lines(create_corpus_df(spark, ROWS))


def test_dedup_lines_matches_brute_force(deduplicated):
    assert collect_row_counts(
        deduplicated.select("doc_id", "text", "n_lines", "n_removed")
    ) == brute_force_dedup(ROWS)


def test_preserves_other_columns_and_uses_no_python_udfs(deduplicated):
    assert set(collect_row_counts(deduplicated.select(CONFLICTING_COLUMN_NAMES))) == {
        ("mine",) * len(CONFLICTING_COLUMN_NAMES)
    }
    assert "Python" not in get_executed_plan(deduplicated)


def test_high_recall_and_no_false_positives_near_threshold(spark, at_scale):
    lines = [generate_text(seed, 70) for seed in range(400)]
    variants = [
        replace_words(line, 10, 30, 50) if i % 2 else line[: int(len(line) * 0.81)]
        for i, line in enumerate(lines)
    ]
    duplicate_ids = {
        400 + i
        for i in range(400)
        if jaccard(shingles(lines[i]), shingles(variants[i])) >= 0.8
    }
    docs_df = create_corpus_df(spark, enumerate(lines + variants))
    deduped_df = drop_repeated_lines(docs_df)
    removed_ids = set(range(800)) - {row.doc_id for row in deduped_df.collect()}
    assert deduped_df.columns == docs_df.columns
    assert (
        250 < len(duplicate_ids) < 400
        and removed_ids <= duplicate_ids
        and len(removed_ids) >= 0.98 * len(duplicate_ids)
    )


def get_band_matches(spark, pairs: list[tuple[str, str]]) -> list[list[bool]]:
    lines_df = create_df(
        spark,
        "node long, line string",
        enumerate(line for pair in pairs for line in pair),
    )
    buckets = [
        row.buckets for row in sorted(_buckets(lines_df, LineSimilarity()).collect())
    ]
    return [
        [left == right for left, right in zip(*bucket_pair)]
        for bucket_pair in zip(buckets[::2], buckets[1::2])
    ]


def test_minhash_signature_uses_every_shingle_of_long_lines(spark):
    def compute_bands(line: str) -> list[list[int]]:
        hashes = [
            divmod(xxh64_intdigest(shingle.encode("utf-32-be"), 42), 1 << 32)
            for shingle in shingles(line)
        ]
        signature = [
            min(low for high, low in hashes if high * 24 >> 32 == bin_index)
            for bin_index in range(24)
        ]
        return [signature[band::8] for band in range(8)]

    pairs = [(generate_text(seed, 100), generate_text(seed, 82)) for seed in range(200)]
    expected = [
        [left == right for left, right in zip(*map(compute_bands, pair))]
        for pair in pairs
    ]
    assert get_band_matches(spark, pairs) == expected


def test_short_lines_at_threshold_share_an_lsh_band(spark):
    lines = [generate_text(seed, 10)[:24] for seed in range(5000)]
    assert sum(
        map(any, get_band_matches(spark, [(line, line[:21]) for line in lines]))
    ) >= 0.98 * len(lines)


def test_hashes_exact_duplicates_once_and_preserves_hot_bucket_edges(
    spark, at_scale, monkeypatch
):
    bucket_inputs = []
    monkeypatch.setattr(
        line_dedup,
        "_buckets",
        lambda lines_df, config: bucket_inputs.append(lines_df)
        or _buckets(lines_df, config),
    )
    rows = [*ROWS, *((1000 + i, BASE) for i in range(50))]
    result_df = dedup_lines(create_corpus_df(spark, rows))
    assert set(collect_row_counts(bucket_inputs[0].select("line")).values()) == {1}
    assert collect_row_counts(
        result_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == brute_force_dedup(rows)


def test_scans_text_column_once_to_select_retained_lines(spark, tmp_path, monkeypatch):
    create_corpus_df(spark, ROWS[:10]).write.parquet(str(tmp_path / "docs"))
    plans, original_stored = [], line_dedup.stored
    monkeypatch.setattr(
        line_dedup,
        "stored",
        lambda df, storage: plans.append(get_executed_plan(df))
        or original_stored(df, storage),
    )
    result_df = dedup_lines(spark.read.parquet(str(tmp_path / "docs")))
    assert sum("text:string" in plan for plan in plans) == 1
    assert collect_row_counts(
        result_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == brute_force_dedup(ROWS[:10])


def test_reuses_shuffle_and_selects_same_pivots_for_hot_buckets(spark):
    lines_df = line_dedup._distinct_lines(create_corpus_df(spark, ROWS))

    def collect_pivots(nodes_df) -> dict:
        rows = line_dedup._with_pivots(nodes_df.where("line IS NOT NULL")).collect()
        return {row.node: (set(row.pivots), set(row.crowded_pivots)) for row in rows}

    baseline_df = line_dedup._with_shared_buckets(lines_df, [], LineSimilarity())
    hot_buckets = {
        entry.bucket
        for row in baseline_df.collect()
        for entry in row.shared or ()
        if entry.crowded
    }
    assert hot_buckets and "ReusedExchange" in get_executed_plan(baseline_df)
    assert collect_pivots(
        line_dedup._with_shared_buckets(lines_df, sorted(hot_buckets), LineSimilarity())
    ) == collect_pivots(baseline_df)


def test_common_prefix_and_suffix_are_hashed_once(spark):
    pivot = generate_text(9, 1000)
    line = replace_words(pivot, 400)
    pair_df = create_df(
        spark,
        f"{PAIR_COLUMNS}, line string, pivot_line string",
        [(1, 2, True, line, pivot)],
    )
    [row] = line_dedup._compute_pair_shingles(pair_df, LineSimilarity()).collect()
    hashes = [shingle for field in row if isinstance(field, list) for shingle in field]
    assert {shingle % 2**64 for shingle in hashes} == set(
        map(hash_of, shingles(line) | shingles(pivot))
    )
    assert len(hashes) < 0.6 * (len(line) + len(pivot))


def test_shingle_difference_is_exact_at_every_edit_position(spark):
    pivots = [
        "short",
        "ten chars.",
        "again " * 40,
        "日本語の行です😀 " * 3 + generate_text(10, 8),
        generate_text(11, 12) * 2,
    ]
    pairs = [
        (line, pivot)
        for pivot in pivots
        for i in range(1, len(pivot))
        for line in (
            pivot[:i],
            pivot[i:],
            pivot[:i] + pivot,
            f"{pivot[:i]}#{pivot[i + 1 :]}",
        )
    ]
    lines_df = create_df(
        spark,
        "node long, line string",
        enumerate(line for pair in pairs for line in pair),
    )
    pairs_df = create_df(
        spark, PAIR_COLUMNS, ((2 * i, 2 * i + 1, True) for i in range(len(pairs)))
    )
    comparisons = sorted(
        line_dedup._compare_with_pivots(pairs_df, lines_df, LineSimilarity()).collect()
    )
    for row, pair in zip(comparisons, pairs, strict=True):
        line_shingles, pivot_shingles = map(shingles, pair)
        assert (row.size, row.pivot_size, row.differing) == (
            len(line_shingles),
            len(pivot_shingles),
            len(line_shingles ^ pivot_shingles),
        )
        assert sorted(shingle % 2**64 for shingle in row.difference) == sorted(
            map(hash_of, line_shingles ^ pivot_shingles)
        )


def test_deduplicates_lines_at_high_line_numbers(spark):
    lines = [generate_text(500 + i) for i in range(128)]
    near_duplicates = [f"{line}s" for line in lines]
    rows = [
        (
            1,
            "\n".join(
                [
                    *lines,
                    *near_duplicates[:70],
                    "",
                    generate_text(700),
                    near_duplicates[70],
                ]
            ),
        ),
        (2, "\n".join(near_duplicates)),
    ]
    result_df = dedup_lines(create_corpus_df(spark, rows))
    assert collect_row_counts(
        result_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.8, 1.0])
def test_max_shingle_diff_is_a_tight_bound(spark, threshold):
    sizes_df = spark.range(2, 5000)
    for total_size, max_diff in sizes_df.select(
        "id", _max_shingle_diff(sizes_df["id"], LineSimilarity(threshold))
    ).collect():
        assert (
            (total_size - max_diff) / (total_size + max_diff)
            >= threshold
            > (total_size - max_diff - 1) / (total_size + max_diff + 1)
        )


def test_empty_corpus_produces_no_rows(spark):
    assert dedup_lines(create_corpus_df(spark, [])).collect() == []
