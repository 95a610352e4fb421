"""Group tokenized documents into training batches, using length buckets chosen to minimize padding.

Sequence lengths are aggregated into one histogram of at most ``max_length`` rows. Dynamic programming
finds the bucket boundaries that minimize padding. Every sequence is padded to its bucket's boundary, and each
batch holds as many sequences as fit in the token budget, in a pseudorandom order determined by a hash.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import iter_text_chunks
from smeltery.llm.corpus import select_keyed_texts, stored
from smeltery.llm.tokens import Tokenizer, Vocabulary
from smeltery.operators.skew import get_salt_bucket_count, skew_join

_SEQUENCE_SCHEMA = "doc_id long, text_hash long, piece int, n_tokens int, tokens binary"
_SEQUENCE_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "piece": pa.int32(),
        "n_tokens": pa.int32(),
        "tokens": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Tokenize documents and return one row per sequence with its batch assignment.

    Each document's tokens, plus an end token, are split into chunks of up to ``max_length`` without truncation;
    null or empty text yields only the end token. Duplicate rows are kept. The output columns are ``doc_id``,
    ``piece``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id``, ``slot`` and ``tokens``, which holds
    the ids as ``vocabulary.id_type``. Batch ids are contiguous, and only a bucket's last batch may be partial.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "packing needs a bucket, and a token budget that holds the longest sequence"
        )
    sequences = stored(
        select_keyed_texts(docs).mapInArrow(
            partial(_tokenize_to_sequences, vocabulary, max_length), _SEQUENCE_SCHEMA
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, buckets)

    bucket_by_length = np.searchsorted(boundaries, np.arange(max_length + 1))
    bucket_sizes = np.bincount(
        bucket_by_length[list(histogram)], list(histogram.values()), len(boundaries)
    ).astype(np.int64)
    batch_sizes = token_budget // np.array(boundaries, np.int64)
    batch_counts = -(-bucket_sizes // batch_sizes)

    def lookup_by_bucket(values: np.ndarray | list[int]) -> Column:
        return F.get(F.lit(np.asarray(values, np.int64)), "bucket")

    bucket = sum(
        ((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    return _with_bucket_row_number(sequences.withColumn("bucket", bucket)).select(
        "doc_id",
        "piece",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (
            lookup_by_bucket(np.cumsum(batch_counts) - batch_counts)
            + F.floor(F.col("number") / lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (F.col("number") % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
        "tokens",
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending length boundaries that minimize total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    buckets = min(buckets, len(lengths))

    # min_cost[k, j]: the minimum token count, including padding, for the j shortest lengths in k buckets.
    min_cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    last_bucket_starts = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, start=1):
        costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        min_cost[1:, end], last_bucket_starts[1:, end] = costs.min(
            axis=1
        ), costs.argmin(axis=1)

    boundaries, end = [], len(lengths)
    for num_buckets in range(buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = last_bucket_starts[num_buckets, end]
    return boundaries[::-1]


def _tokenize_to_sequences(
    vocabulary: Vocabulary, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer(vocabulary)
    token_bytes = vocabulary.id_type.itemsize
    for batch in batches:
        doc_keys = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
        for texts in iter_text_chunks(batch["text"], 4 << 20):
            rows = []
            for tokens, doc_key in zip(
                map(tokenizer.document, texts.to_pylist()), doc_keys
            ):
                chunks = (
                    tokens[start : start + max_length * token_bytes]
                    for start in range(0, len(tokens), max_length * token_bytes)
                )
                rows += [
                    (*doc_key, i, len(chunk) // token_bytes, chunk)
                    for i, chunk in enumerate(chunks)
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _SEQUENCE_ARROW_TYPE))


def _with_bucket_row_number(sequences: DataFrame) -> DataFrame:
    """Add ``number``, a zero-based row number per bucket, computed per shard and offset by earlier shards' counts."""
    sequence_hash = F.xxhash64("doc_id", "text_hash", "piece")
    sharded = sequences.withColumn(
        "shard",
        F.pmod(sequence_hash, 8 * get_salt_bucket_count(sequences.sparkSession)),
    )
    preceding_shards = (
        Window.partitionBy("bucket")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = sharded.groupBy("shard", "bucket").count()
    offsets = stored(
        counts.select(
            "shard",
            "bucket",
            F.zeroifnull(F.sum("count").over(preceding_shards)).alias("offset"),
        )
    )
    shard_row_number = F.row_number().over(
        Window.partitionBy("shard", "bucket").orderBy(sequence_hash)
    )
    return skew_join(sharded, offsets, ["shard", "bucket"]).withColumn(
        "number", F.col("offset") + shard_row_number - 1
    )
