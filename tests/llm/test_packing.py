from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from smeltery.llm import queries
from smeltery.llm.packing import find_optimal_boundaries, pack_documents
from smeltery.llm.tokens import Tokenizer
from tests.llm.support import create_corpus_df, generate_text

ROWS = [
    *((i, generate_text(i, i % 37)) for i in range(300)),
    (300, None),
    (301, generate_text(1, 9000)),
    (None, "no id <|end|>"),
]
DUPLICATE_ROWS = [(400, "twice")] * 2


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.read_vocabulary(spark)


@pytest.fixture(scope="module")
def packed(spark, vocabulary):
    docs_df = create_corpus_df(spark, ROWS + DUPLICATE_ROWS)
    return pack_documents(
        docs_df, vocabulary, max_length=100, buckets=5, token_budget=512
    ).collect()


def count_padded_tokens(histogram: dict[int, int], boundaries: list[int]) -> int:
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    some.dictionaries(
        some.integers(1, 60), some.integers(1, 10**9), min_size=1, max_size=9
    ),
    some.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(num_buckets, len(histogram)) - 1)
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )


def test_chunks_reassemble_into_document_tokens(packed, vocabulary):
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.piece):
        tokens_by_doc[row.doc_id] += np.frombuffer(
            row.tokens, vocabulary.id_type, row.n_tokens
        ).tolist()
    encode = vocabulary.encoding().encode_ordinary
    assert tokens_by_doc.pop(400) == [*encode("twice"), vocabulary.end_of_text] * 2
    assert tokens_by_doc == {
        doc_id: [*encode(text or ""), vocabulary.end_of_text] for doc_id, text in ROWS
    }


def test_batches_are_full_except_last_in_each_bucket(packed):
    boundaries = find_optimal_boundaries(Counter(row.n_tokens for row in packed), 5)
    batches = defaultdict(list)
    for row in packed:
        assert (
            row.padded_length
            == boundaries[row.bucket]
            == min(bound for bound in boundaries if bound >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 512
        assert len(slots) == 512 // length or (batch_id + 1, length) not in batches


def test_chunking_long_text_preserves_tokenization(vocabulary):
    tokenizer = Tokenizer(vocabulary)
    encode = vocabulary.encoding().encode_ordinary

    @settings(deadline=None, database=None, max_examples=200)
    @given(some.text(" \n\t\x1c\x85  'stle1.é日"))
    def assert_tokens_match(suffix):
        text = "word " * 1999 + suffix
        assert np.frombuffer(tokenizer.document(text), vocabulary.id_type)[
            :-1
        ].tolist() == encode(text)

    assert_tokens_match()
    for char_run in ("a" * 1_000_000, " " * 1_000_000):
        tokens = np.frombuffer(tokenizer.document(char_run), vocabulary.id_type)[:-1]
        assert vocabulary.encoding().decode(tokens.tolist()) == char_run


def test_empty_corpus_produces_no_batches(spark, vocabulary):
    assert pack_documents(create_corpus_df(spark, []), vocabulary).collect() == []
