import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql import functions as F

from smeltery.llm import queries, suffixes
from smeltery.llm.suffix_dedup import remove_repeated_passages
from smeltery.llm.suffixes import SparseSuffixArray, multikey_ranks
from tests.llm.support import create_corpus_df, generate_text
from tests.support import collect_row_counts

PASSAGE = generate_text(1, 20)
LONG = generate_text(2, 45_000)
COIN = Random(0)
EDGE_CASE_ROWS = [
    (-5, f"<{PASSAGE}>"),
    (1, f"[{PASSAGE[:49]}]"),
    (2, f"({PASSAGE[:50]})"),
    (3, f"{generate_text(3)} {generate_text(3)}"),
    (4, None),
    (5, ""),
    (6, "a" * 500),
    (7, "b" + "a" * 60 + "\0" * 70),
    (8, "\0" * 50),
    (9, "é" * 30 + "è"),
    (10, "é" * 30 + "ê"),
    (11, f"{generate_text(4)} {PASSAGE}"),
    (11, f"{generate_text(4)} {PASSAGE}"),
    (11, f"{PASSAGE} {generate_text(4)}"),
    (None, f"{PASSAGE} {generate_text(5)}"),
    (1 << 40, generate_text(5)),
]
LONG_ROWS = [(20, LONG), (21, LONG[131_000:131_200]), (19, LONG[262_100:262_190])]
# Each text is mostly one shared passage, with a random prefix and suffix that often partially match by chance.
SKEWED_ROWS = [
    (
        1000 - number,
        "".join(COIN.choices("ab", k=12))
        + PASSAGE[: 45 + number % 30]
        + "".join(COIN.choices("ab", k=12)),
    )
    for number in range(600)
]


def brute_force_dedup(rows: list[tuple], length: int = 50) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)

    def deduplicate_document(doc_id: int | None, data: bytes) -> tuple:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        return (
            doc_id,
            len(data),
            sum(removal_mask),
            len(re.findall(b"\1+", removal_mask)),
            sha256(kept_bytes).hexdigest(),
        )

    return Counter(deduplicate_document(*row) for row in texts)


@pytest.mark.parametrize(
    "rows, length, bucket_bytes",
    [
        (EDGE_CASE_ROWS + LONG_ROWS, 50, 1 << 20),
        (EDGE_CASE_ROWS + SKEWED_ROWS, 50, 200),
        (EDGE_CASE_ROWS + SKEWED_ROWS, 9, 500),
        ([], 50, 99),
    ],
    ids=["long texts", "runs across buckets", "short passages", "no rows"],
)
def test_removed_bytes_match_brute_force(spark, rows, length, bucket_bytes):
    deduped_df = remove_repeated_passages(
        create_corpus_df(spark, rows), min_bytes=length, bucket_bytes=bucket_bytes
    )
    actual_df = deduped_df.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), F.sha2("kept_bytes", 256)
    )
    assert collect_row_counts(actual_df) == brute_force_dedup(rows, length)


def test_removes_duplicate_spans_from_text(spark):
    docs_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(
            create_corpus_df(spark, EDGE_CASE_ROWS), passes=1
        ).collect()
    }
    assert (docs_by_id[2].text, docs_by_id[2].spans, docs_by_id[2].node) == (
        "()",
        [(1, 51)],
        "mine",
    )
    assert (docs_by_id[10].text, docs_by_id[4].text) == ("�", "")


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_row_counts(
        queries.suffix_array_dedup(spark, small_dir)
    ) == brute_force_dedup(rows)


@settings(deadline=None, database=None)
@given(
    some.lists(some.sampled_from([0, 0, 0, 1, 255]), min_size=30, max_size=200),
    some.integers(8, 30),
)
def test_multikey_quicksort_ranks_match_builtin_sort(data, length):
    windows = [data[start : start + length] for start in range(len(data) - length + 1)]
    ranks = multikey_ranks(np.array(data, np.uint8), np.arange(len(windows)), length)
    assert ranks.tolist() == [sorted(windows).index(window) for window in windows]


@settings(deadline=None, database=None)
@given(
    some.lists(
        some.tuples(
            some.integers(0, 5),
            some.lists(some.sampled_from([0, 255]), min_size=11, max_size=11),
        )
    )
)
def test_multikey_quicksort_ranks_by_group_first(members):
    groups = np.array([group for group, _ in members], np.int64)
    data = np.array([key for _, key in members], np.uint8)
    ranks = multikey_ranks(data.ravel(), np.arange(len(members)) * 11, 11, groups)
    assert ranks.tolist() == [sorted(members).index(member) for member in members]


@pytest.mark.parametrize(
    "shared_bytes, limit",
    [(0, 0.1), (30, 8)],
    ids=["nothing shared", "short phrases shared"],
)
def test_sort_cost_is_low_without_duplicate_passages(monkeypatch, shared_bytes, limit):
    rng, sorted_byte_counts = Random(1), []
    phrases = [rng.randbytes(shared_bytes) for _ in range(100)]
    texts = [
        b"".join(phrase + rng.randbytes(30) for phrase in phrases) for _ in range(20)
    ]

    def multikey_ranks_spy(data, starts, length, groups=None):
        sorted_byte_counts.append(len(starts) * length)
        return multikey_ranks(data, starts, length, groups)

    monkeypatch.setattr(suffixes, "multikey_ranks", multikey_ranks_spy)
    entries = SparseSuffixArray(50).entries(
        [(doc_id, 0, 0, text) for doc_id, text in enumerate(texts)]
    )
    assert len(SparseSuffixArray(50).repeated(entries)) == 0
    assert sum(sorted_byte_counts) < limit * sum(map(len, texts))


@pytest.mark.parametrize("length", [8, 50, 700])
def test_adjacent_duplicate_documents_are_each_deduplicated(spark, length):
    text = generate_text(6, 12_000)
    rows = list(
        enumerate(
            [
                text,
                text,
                text,
                "",
                text[:-1],
                text[1:],
                text[:40_000] + "!" + text[40_001:],
            ]
        )
    )
    deduped_df = remove_repeated_passages(
        create_corpus_df(spark, rows), min_bytes=length, passes=3
    )
    actual_df = deduped_df.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), F.sha2("kept_bytes", 256)
    )
    assert collect_row_counts(actual_df) == brute_force_dedup(rows, length)
