"""Exact substring deduplication across documents, using a distributed suffix array.

1. Sample windows evenly from the corpus to get splitters, which range-partition the suffixes into buckets.
2. Shuffle the suffixes to their buckets by prefix, in compressed blocks. Only suffixes that start at
   anchors are shuffled (about one in sixteen), which loses no matches: see ``SparseSuffixArray``.
3. Sort each bucket with multikey quicksort. Equal neighbours yield a duplicate span in the later document.
   Suffixes whose prefix is known to be unique cannot match and are skipped.
4. Pack the spans from all buckets, shuffle them by document and merge them.

A prefix frequent enough to fill a bucket is a hot key. Its entries are deduplicated before the shuffle,
and the remainder is partitioned further, by full window and then by id. A run of equal windows can then
cross a bucket boundary, so each bucket is also compared with the last suffix before it: the preceding splitter.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import UINT64_BYTES, sliding_uint64_view
from smeltery.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    stored,
    text_or_empty,
    join_document_results,
)
from smeltery.llm.suffixes import (
    HEADER_BYTES,
    SparseSuffixArray,
    concat_entries,
    stable_argsort,
    extract_substrings,
)
from smeltery.operators.frames import union_all
from smeltery.operators.skew import get_shuffle_partitions

# These limit the size of the collected sample and of the broadcast splitters.
MAX_BUCKETS = 1 << 18
SAMPLES_PER_BUCKET = 8

_CHUNK_BYTES = 1 << 17
_BLOCK_BYTES = 24 << 20
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "heads": pa.binary(), "contexts": pa.binary()}
)
_DUPLICATE_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "kept_bytes": pa.binary(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(_SPAN_ARROW_TYPE),
    }
)


def remove_repeated_passages(
    docs_df: DataFrame,
    *,
    min_bytes: int = 50,
    bucket_bytes: int = 2 << 20,
    passes: int = 2,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    All rows are returned. Matches are computed on the original input and never span documents. Adds ``n_bytes``
    (the original size), ``n_removed``, the maximal removed ``spans`` and ``kept_bytes``. A removal may split a
    character, whose remaining bytes become U+FFFD in ``text``. Null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from matching.

    Each task sorts the suffixes of ``bucket_bytes`` of text (more if needed to stay within ``MAX_BUCKETS``)
    and needs about thirty times that in memory. Buckets are processed in ``passes`` passes. Each pass scans
    the corpus and shuffles its share of a total of about 2.8 times the text size.
    """
    if not UINT64_BYTES <= min_bytes < 1 << 15:
        raise ValueError(
            f"passages must have {UINT64_BYTES} to 32767 bytes, not {min_bytes}"
        )
    spark = docs_df.sparkSession
    suffixes = SparseSuffixArray(min_bytes)
    num_partitions = get_shuffle_partitions(spark)
    texts_df = select_keyed_texts(docs_df.where(F.isnotnull("doc_id"))).withColumn(
        "text", F.col("text").cast("binary")
    )
    splitters = _sample_splitters(
        texts_df, suffixes, bucket_bytes, min_buckets=passes * num_partitions
    )
    splitters_bc = spark.sparkContext.broadcast(splitters)

    def find_bucket_spans(key: tuple, blocks: pa.Table) -> pa.Table:
        return _pack_spans_by_partition(
            _find_duplicate_spans(
                suffixes, splitters_bc.value[: key[0].as_py()][-1:], blocks
            ),
            num_partitions,
        )

    def run_pass(turn: int) -> DataFrame:
        build_blocks = partial(
            _build_shuffle_blocks, suffixes, splitters_bc, turn, passes
        )
        # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
        blocks_df = texts_df.sortWithinPartitions(DOCUMENT_KEY).mapInArrow(
            build_blocks, "bucket int, heads binary, contexts binary"
        )
        buckets = blocks_df.repartition(num_partitions, "bucket").groupBy("bucket")
        return stored(
            buckets.applyInArrow(find_bucket_spans, "part long, marks binary")
        )

    @F.arrow_udf(
        "kept_bytes binary, n_bytes long, n_removed long, spans array<struct<start long, end long>>"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text, *merged)
                for text, merged in zip(texts.to_pylist(), _merge_span_lists(spans))
            ],
            _REMOVAL_ARROW_TYPE,
        )

    packed_df = union_all(map(run_pass, range(passes))).repartition(
        num_partitions, "part"
    )
    spans_df = packed_df.mapInArrow(
        _merge_packed_spans, "doc_id long, text_hash long, start long, end long"
    )
    spans_df = spans_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    deduped_df = join_document_results(
        docs_df,
        spans_df,
        lambda result: remove_spans_udf(
            text_or_empty().cast("binary"), result["spans"]
        ),
    )
    return deduped_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _sample_splitters(
    texts_df: DataFrame,
    suffixes: SparseSuffixArray,
    bucket_bytes: int,
    min_buckets: int,
) -> np.ndarray:
    """Sample sorted single-window entries as range boundaries. Splitter ``b`` is the inclusive end of bucket ``b``."""
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = min(MAX_BUCKETS, max(min_buckets, total_bytes // bucket_bytes))
    stride = 1 + total_bytes // (num_buckets * SAMPLES_PER_BUCKET)
    ranges_df = texts_df.withColumns(
        {"from": F.floor(F.rand(0) * stride), "to": F.length("text") - suffixes.length}
    )
    starts = F.explode(F.sequence("from", "to", F.lit(stride)))
    sampled_df = ranges_df.where(F.col("from") <= F.col("to")).withColumn(
        "start", starts
    )
    window = F.substring("text", F.col("start").cast("int") + 1, suffixes.length)
    sample = sampled_df.select(*DOCUMENT_KEY, "start", window).collect()
    entries = concat_entries(
        [np.empty(0, suffixes.entry), *map(suffixes.entries, _batch_chunks(sample))]
    )
    return entries[
        np.argsort(suffixes.sort_keys(entries))[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]
    ]


def _iter_overlapping_chunks(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Split texts into bounded chunks that overlap so that each window lies in exactly one chunk."""
    for batch in batches:
        for doc_id, text_hash, text in zip(
            batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"]
        ):
            data = text.as_py()
            for start in range(0, len(data) - window_size + 1, _CHUNK_BYTES):
                yield doc_id, text_hash, start, data[
                    start : start + _CHUNK_BYTES + window_size - 1
                ]


def _batch_chunks(
    chunks: Iterable[tuple], target_bytes: int = _CHUNK_BYTES
) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        if (batch_bytes := batch_bytes + len(chunk[-1])) >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _build_shuffle_blocks(
    suffixes: SparseSuffixArray,
    splitters: Broadcast,
    turn: int,
    passes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield compressed blocks of a partition's suffix entries for the buckets processed in pass ``turn``."""
    prefixes = suffixes.leads(splitters.value)
    keys = suffixes.sort_keys(splitters.value)
    starts_hot_prefix = np.append(prefixes[:-1] == prefixes[1:], [False, False])
    splitter_words = np.append(
        sliding_uint64_view(prefixes.view(np.uint8), ">")[:: suffixes.lead],
        ~np.uint64(0),
    )
    bucket_mask = np.arange(len(keys) + 1) % passes == turn
    candidate_buffer = _ShuffleBuffer(bucket_mask, with_contexts=True)
    duplicate_buffer = _ShuffleBuffer(bucket_mask, with_contexts=False)
    for runs in map(
        suffixes.runs, _batch_chunks(_iter_overlapping_chunks(batches, suffixes.length))
    ):
        # The first 64-bit word determines the bucket unless it ties with a splitter. Sorting speeds up the search.
        starts = runs.suffix_starts
        suffix_words = sliding_uint64_view(runs.data, ">")[starts].astype(np.uint64)
        order = np.argsort(suffix_words)
        buckets = np.empty(len(starts), np.int64)
        buckets[order] = np.searchsorted(splitter_words, suffix_words[order])
        is_tied = splitter_words[buckets] == suffix_words
        buckets[is_tied] = np.searchsorted(
            prefixes, extract_substrings(runs.data, starts[is_tied], suffixes.lead)
        )
        is_hot = is_tied & starts_hot_prefix[buckets]
        is_hot[is_hot] = (
            extract_substrings(runs.data, starts[is_hot], suffixes.lead)
            == prefixes[buckets[is_hot]]
        )

        is_selected = bucket_mask[buckets] & ~is_hot
        yield from candidate_buffer.add(
            suffixes.with_contexts(runs.where(is_selected)),
            buckets.compress(is_selected),
        )
        if is_hot.any():
            hot_entries = suffixes.with_contexts(runs.where(is_hot))
            is_duplicate = suffixes.is_later_copy(hot_entries)
            yield from duplicate_buffer.add(
                hot_entries[is_duplicate],
                (
                    hot_entries["doc_id"][is_duplicate]
                    ^ hot_entries["start"][is_duplicate]
                )
                % (len(keys) + 1),
            )
            window_entries = suffixes.one_per_window(hot_entries[~is_duplicate])
            yield from candidate_buffer.add(
                window_entries,
                np.searchsorted(keys, suffixes.sort_keys(window_entries)),
            )
    yield from candidate_buffer.flush()
    yield from duplicate_buffer.flush()


class _ShuffleBuffer:
    """Buffers entries and flushes them as one block per bucket. Known duplicates are shuffled without context."""

    def __init__(self, bucket_mask: np.ndarray, with_contexts: bool):
        self._is_due = bucket_mask
        self._with_contexts = with_contexts
        self._waiting, self._size = [], 0

    def add(self, entries: np.ndarray, buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not (in_pass := self._is_due[buckets]).all():
            entries = entries.compress(in_pass)
            buckets = buckets.compress(in_pass)
        self._waiting.append((entries, buckets))
        self._size += entries.nbytes
        if self._size >= _BLOCK_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self._size:
            return
        entries, buckets = zip(*self._waiting)
        entries = concat_entries(entries)
        buckets = np.concatenate(buckets)
        self._waiting, self._size = [], 0
        # Store bytes column-major with the shortest entries first, so the padding forms long, compressible runs.
        order = stable_argsort(buckets << 8 | np.minimum(entries["windows"], 255))
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = []
        for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            columns = (
                entries.take(indices).view(np.uint8).reshape(len(indices), -1).T.copy()
            )
            headers = compress(columns[:HEADER_BYTES])
            contexts = compress(columns[HEADER_BYTES:]) if self._with_contexts else None
            blocks.append(
                {"bucket": buckets[indices[0]], "heads": headers, "contexts": contexts}
            )
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


def _unpack_blocks(
    suffixes: SparseSuffixArray, initial_entries: np.ndarray, blocks: list[dict]
) -> np.ndarray:
    """Return ``initial_entries`` followed by the entries decompressed from ``blocks``."""
    decompress = zstandard.ZstdDecompressor().decompress
    headers = [
        np.frombuffer(decompress(block["heads"]), np.uint8).reshape(HEADER_BYTES, -1).T
        for block in blocks
    ]
    raw = np.zeros(
        (len(initial_entries) + sum(map(len, headers)), initial_entries.itemsize),
        np.uint8,
    )
    start = len(initial_entries)
    raw[:start] = initial_entries.view(np.uint8).reshape(
        start, initial_entries.itemsize
    )
    for block_headers, block in zip(headers, blocks):
        rows = raw[start : start + len(block_headers)]
        start = start + len(block_headers)
        rows[:, :HEADER_BYTES] = block_headers
        if block["contexts"]:
            rows[:, HEADER_BYTES:] = (
                np.frombuffer(decompress(block["contexts"]), np.uint8)
                .reshape(-1, len(block_headers))
                .T
            )
    return raw.ravel().view(suffixes.entry)


def _find_duplicate_spans(
    suffixes: SparseSuffixArray, boundary: np.ndarray, bucket: pa.Table
) -> np.ndarray:
    """Return the duplicate byte spans found in one bucket."""
    blocks = bucket.to_pylist()
    duplicates = suffixes.repeated(
        _unpack_blocks(
            suffixes, boundary, [block for block in blocks if block["contexts"]]
        )
    )
    all_duplicates = _unpack_blocks(
        suffixes, duplicates, [block for block in blocks if not block["contexts"]]
    )
    spans = np.empty(len(all_duplicates), _DUPLICATE_SPAN_DTYPE)
    spans["doc_id"], spans["text_hash"], spans["start"] = (
        all_duplicates["doc_id"],
        all_duplicates["text_hash"],
        all_duplicates["start"],
    )
    spans["end"] = (
        all_duplicates["start"] + all_duplicates["windows"] + (suffixes.length - 1)
    )
    return spans


def _pack_spans_by_partition(spans: np.ndarray, num_partitions: int) -> pa.Table:
    """Hash-partition spans by document key and pack them into one binary row per partition."""
    partition_ids = (spans["doc_id"] ^ spans["text_hash"]) % num_partitions
    unique_ids, counts = np.unique(partition_ids, return_counts=True)
    raw = spans.take(stable_argsort(partition_ids)).tobytes()
    offsets = np.append(0, np.cumsum(counts)) * _DUPLICATE_SPAN_DTYPE.itemsize
    packed = [raw[start:end] for start, end in pairwise(offsets.tolist())]
    return pa.table({"part": unique_ids, "marks": pa.array(packed, pa.binary())})


def _merge_packed_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack and merge spans in bounded batches. A document's spans may still overlap across batches."""
    chunks = ((packed,) for batch in batches for packed in batch["marks"].to_pylist())
    for chunk_batch in _batch_chunks(chunks, _BLOCK_BYTES):
        spans = np.frombuffer(
            b"".join(packed for (packed,) in chunk_batch), _DUPLICATE_SPAN_DTYPE
        )
        spans = spans.take(np.argsort(spans["doc_id"] ^ spans["text_hash"]))
        is_first = np.append(
            True, (np.diff(spans["doc_id"]) | np.diff(spans["text_hash"])) != 0
        )
        doc_indices, starts, ends = _merge_intervals(
            np.cumsum(is_first) - 1, spans["start"], spans["end"]
        )
        doc_keys = {name: spans[name][is_first][doc_indices] for name in DOCUMENT_KEY}
        yield pa.record_batch({**doc_keys, "start": starts, "end": ends})


def _merge_span_lists(spans: pa.Array) -> Iterator[tuple[list[int], list[int]]]:
    """Merge each list of spans into maximal intervals and return their starts and ends."""
    row_ids = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    row_ids, starts, ends = _merge_intervals(
        row_ids, *(field.to_numpy() for field in spans.flatten().flatten())
    )
    offsets, starts, ends = (
        np.searchsorted(row_ids, np.arange(len(spans) + 1)).tolist(),
        starts.tolist(),
        ends.tolist(),
    )
    return ((starts[low:high], ends[low:high]) for low, high in pairwise(offsets))


def _merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group and return them sorted."""
    starts = np.sort(group_ids << 32 | starts)
    ends = np.sort(group_ids << 32 | ends)
    after_gap = starts > np.append(-1, ends)[:-1]
    starts = starts[after_gap]
    ends = ends[np.roll(after_gap, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _remove_spans(text: bytes, starts: list[int], ends: list[int]) -> tuple:
    kept_bytes = b"".join(
        [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]
    )
    return kept_bytes, len(text), len(text) - len(kept_bytes), list(zip(starts, ends))
