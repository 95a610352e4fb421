"""Detect documents that contain benchmark items so they can be excluded from training data.

A window of roughly an item's length slides over each document one word at a time. Each window is
fingerprinted with SimHash, and a multi-index hash table (Norouzi, Punjani and Fleet, 2012) returns every
item fingerprint within the Hamming radius. Candidates are then verified by exact weighted shingle overlap.

Window sizes grow in steps of about 25%, so a few sizes cover items of all lengths. Each item is indexed
from its first word to its last using the largest window size that fits. It is also indexed using smaller
windows that fit in the shortest text able to reach the threshold. These are positioned so that every
contiguous span of the item that reaches the threshold fully contains at least one of them.

A word's weight is its length in bytes, capped at ``MAX_WEIGHT``, because short words tend to be common.
Case and punctuation are ignored. Finding matches only scans the corpus and does not require a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import WordBatch, hash_words, ranges, iter_text_chunks
from smeltery.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    stored,
    join_document_results,
    exclude_documents,
)
from smeltery.operators.frames import union_all

MAX_WEIGHT = 15
MAX_WINDOW_WORDS = 1024
BLOCKS, BLOCK_VALUES = 4, 1 << 16

# Small batches keep the prefix sums in the CPU cache; large lookup batches amortize loading a table into it.
_SUMMED_AT_ONCE = 1 << 11
_SOUGHT_AT_ONCE = 1 << 17
_ENUMERATION_BATCH_SIZE = 1 << 14
_LANE_LOW_BITS = np.uint64(0x0001000100010001)
_LANE_BIAS = 1 << 15
_MATCH_SCHEMA = (
    "doc_id long, text_hash long, item_id long, first_word long, similarity double"
)
_MATCH_ARROW_SCHEMA = pa.schema(
    dict.fromkeys([*DOCUMENT_KEY, "item_id", "first_word"], pa.int64())
    | {"similarity": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the benchmark contamination search.

    ``threshold`` is the fraction of an item's shingle weight that a window of the item's length must contain.

    The benchmark is broadcast in shards of at most roughly ``shard_items`` items and ``shard_bytes`` bytes.
    Each shard requires one pass over the corpus. Sharding does not affect the matches.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    shard_items: int = 8192
    shard_bytes: int = 16 << 20


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per matching (document, item) pair, with the best window's ``first_word`` and ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Exact copies of an item are always found, as is any
    contiguous span of it that reaches the threshold. Null text never matches. Items shorter than one shingle
    are skipped because clean documents would contain them by chance.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where(F.isnotnull("text"))
        .distinct()
    )
    num_items, total_bytes = items.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    num_shards = 1 + max(
        num_items // config.shard_items, total_bytes // config.shard_bytes
    )

    def find_shard_matches(shard: int) -> DataFrame:
        shard_table = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        return stored(
            select_keyed_texts(docs)
            .mapInArrow(
                partial(_scan_batches, ItemIndex(shard_table, config)), _MATCH_SCHEMA
            )
            .distinct()
        )

    return union_all(map(find_shard_matches, range(num_shards)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted matching ``item_ids``, and the highest ``similarity`` (0 if no match)."""
    by_document = find_benchmark_matches(docs, benchmark, config).groupBy(*DOCUMENT_KEY)
    matches = by_document.agg(
        F.collect_set("item_id").alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return join_document_results(
        docs,
        stored(matches),
        lambda result: F.struct(
            F.isnotnull(result).alias("contaminated"),
            F.coalesce(F.sort_array(result["item_ids"]), F.array()).alias("item_ids"),
            F.zeroifnull(result["similarity"]).alias("similarity"),
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows that do not match any benchmark item."""
    return exclude_documents(docs, find_benchmark_matches(docs, benchmark, config))


class HammingIndex:
    """Multi-index hash table for finding all fingerprints within a Hamming radius.

    In any match, at least one of the four blocks must be within a quarter of the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._tables = [
            _BlockTable(fingerprints, block, radius) for block in range(BLOCKS)
        ]

    def near(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return (query index, fingerprint index) for every pair within the radius."""
        return {pair for table in self._tables for pair in table.near(queries)}


class _BlockTable:
    """Lookup table with one bucket per block value, listing the fingerprints whose block is close to that value.

    Each bucket's first fingerprint is also stored inline, so most probes take a single lookup. Empty buckets
    hold some other indexed fingerprint, which costs a redundant comparison but never causes a false match.
    """

    def __init__(self, fingerprints: np.ndarray, block: int, radius: int):
        self._fingerprints = fingerprints
        self._block = block
        self._radius = radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        buckets = (self._slots(fingerprints)[:, None] ^ flip_masks).ravel()
        counts = np.bincount(buckets, minlength=BLOCK_VALUES)
        self._entries = (np.argsort(buckets, kind="stable") // len(flip_masks)).astype(
            np.int32
        )
        self._starts = np.append(0, np.cumsum(counts)).astype(np.int32)
        self._has_more = counts > 1
        self._firsts = fingerprints.take(
            self._entries.take(self._starts[:-1], mode="clip")
        )

    def near(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        buckets = self._slots(queries).astype(np.intp)
        hits = self._within(self._firsts.take(buckets), queries)
        yield from self._compared(queries, hits, self._starts.take(buckets.take(hits)))

        query_indices = np.flatnonzero(self._has_more.take(buckets))
        collision_buckets = buckets.take(query_indices)
        starts = self._starts.take(collision_buckets)
        ends = self._starts[1:].take(collision_buckets)
        yield from self._compared(queries, query_indices, starts + 1)

        remaining = np.flatnonzero(ends - starts > 2)
        for batch_start in range(0, len(remaining), _ENUMERATION_BATCH_SIZE):
            batch = remaining[batch_start : batch_start + _ENUMERATION_BATCH_SIZE]
            tail_starts = starts.take(batch) + 2
            range_indices, offsets = ranges(ends.take(batch) - tail_starts)
            yield from self._compared(
                queries,
                query_indices.take(batch).take(range_indices),
                tail_starts.take(range_indices) + offsets,
            )

    def _compared(
        self, queries: np.ndarray, query_indices: np.ndarray, entry_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        entries = self._entries.take(entry_offsets, mode="clip")
        hits = self._within(
            self._fingerprints.take(entries), queries.take(query_indices)
        )
        return zip(query_indices.take(hits).tolist(), entries.take(hits).tolist())

    def _within(self, candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return the indices where a candidate is within the radius of its query. Overwrites ``candidates``."""
        return np.flatnonzero(
            np.bitwise_count(np.bitwise_xor(candidates, queries, out=candidates))
            <= self._radius
        )

    def _slots(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16)[self._block :: BLOCKS]


class SlidingSimHash:
    """Sliding-window SimHash computed from prefix sums of the words' weighted votes on each bit.

    A fingerprint bit is set if its sum increases across the window. Four 16-bit sums are packed into each
    machine word and biased to the middle of their range. On long inputs they may overflow into adjacent lanes.
    In that case they are subtracted before comparing, since the difference across a window still fits in a lane.
    """

    def __init__(self, hashes: np.ndarray, word_lengths: np.ndarray):
        weights = np.minimum(word_lengths, MAX_WEIGHT).astype(np.uint64)
        votes = hashes >> np.arange(16, dtype=np.uint64)[:, None]
        votes &= _LANE_LOW_BITS
        votes *= 2 * weights
        votes -= weights * _LANE_LOW_BITS
        votes[:, :1] += _LANE_BIAS * _LANE_LOW_BITS
        self._sums = np.full((len(hashes) + 1, 16), _LANE_BIAS * _LANE_LOW_BITS)
        np.cumsum(votes, axis=1, out=self._sums[1:].T)
        self._may_overflow = len(hashes) * MAX_WEIGHT >= _LANE_BIAS

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the fingerprint of every window of ``size`` words."""
        end_sums = self._sums[size:]
        start_sums = self._sums[:-size]
        if self._may_overflow:
            return np.packbits(
                (end_sums - start_sums + _LANE_BIAS * _LANE_LOW_BITS).view(np.uint16)
                > _LANE_BIAS
            ).view(np.uint64)
        return np.packbits(end_sums.view(np.uint16) > start_sums.view(np.uint16)).view(
            np.uint64
        )


class ItemIndex:
    """Index of one benchmark shard, with a Hamming index per window size and the item words for verification."""

    def __init__(self, items: pa.Table, config: SearchConfig):
        self._search = config
        self._item_ids = items["item_id"].to_pylist()
        self._words = hash_words(items["text"].combine_chunks())
        fingerprints = defaultdict(list)
        self._places = defaultdict(list)
        for item_idx, (start, end) in enumerate(
            zip(self._words.bounds, self._words.bounds[1:])
        ):
            if end - start < config.shingle_words:
                continue
            simhash = SlidingSimHash(
                self._words.hashes[start:end], self._words.lengths[start:end]
            )
            for size, offsets in _item_window_offsets(
                self._words.lengths[start:end], config
            ).items():
                fingerprints[size].append(simhash.fingerprints(size)[offsets])
                self._places[size] += [(item_idx, offset) for offset in offsets]
        self._fingerprints = {
            size: np.concatenate(arrays) for size, arrays in fingerprints.items()
        }

    @cached_property
    def _by_size(self) -> dict[int, HammingIndex]:
        """Hamming indexes by window size, built lazily in each task as they are far larger than the fingerprints."""
        return {
            size: HammingIndex(fingerprints, self._search.radius)
            for size, fingerprints in self._fingerprints.items()
        }

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int | None, int, float]]:
        """Yield (text index, item ID, first word offset, similarity) for the best window of each match."""
        words, best_matches = hash_words(texts), {}
        get_item_weights = lru_cache(partial(self._shingle_weights, self._words))
        for text_idx, item_idx, start in sorted(self._candidates(words)):
            if (
                best_similarity := best_matches.get((text_idx, item_idx), (0, 0.0))[1]
            ) == 1:
                continue
            item_start, item_end = self._words.bounds[item_idx : item_idx + 2]
            window_start, window_end = words.bounds[text_idx : text_idx + 2]
            if window_end - window_start > item_end - item_start:
                window_start, window_end = np.clip(
                    [start, start + item_end - item_start], window_start, window_end
                )
            item_weights, window_weights = get_item_weights(
                item_start, item_end
            ), self._shingle_weights(words, window_start, window_end)
            similarity = sum(
                min(item_weights[shingle], window_weights[shingle])
                for shingle in item_weights.keys() & window_weights
            ) / sum(item_weights.values())
            if similarity >= self._search.threshold and similarity > best_similarity:
                best_matches[text_idx, item_idx] = (
                    window_start - words.bounds[text_idx],
                    similarity,
                )
        return (
            (text_idx, self._item_ids[item_idx], *window)
            for (text_idx, item_idx), window in best_matches.items()
        )

    def _candidates(self, words: WordBatch) -> set[tuple[int, int, int]]:
        """Return candidate matches as (text index, item index, word offset where the item would start)."""
        candidates = set()
        for batch_start in range(0, len(words.hashes), _SOUGHT_AT_ONCE):
            for size, fingerprints in self._window_fingerprints(words, batch_start):
                for window_idx, entry in self._by_size[size].near(fingerprints):
                    text_idx = (
                        int(
                            words.bounds.searchsorted(
                                batch_start + window_idx, side="right"
                            )
                        )
                        - 1
                    )
                    item_idx, offset = self._places[size][entry]
                    if batch_start + window_idx + size <= words.bounds[text_idx + 1]:
                        candidates.add(
                            (text_idx, item_idx, batch_start + window_idx - offset)
                        )
        return candidates

    def _window_fingerprints(
        self, words: WordBatch, batch_start: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (window size, fingerprints) for the lookup batch that begins at word ``batch_start``."""
        chunks_by_size = defaultdict(list)
        max_size = max(self._fingerprints, default=0)
        for start in range(
            batch_start,
            min(batch_start + _SOUGHT_AT_ONCE, len(words.hashes)),
            _SUMMED_AT_ONCE,
        ):
            span = slice(start, start + _SUMMED_AT_ONCE + max_size)
            simhash = SlidingSimHash(words.hashes[span], words.lengths[span])
            for size in self._fingerprints:
                chunks_by_size[size].append(
                    simhash.fingerprints(size)[:_SUMMED_AT_ONCE]
                )
        return (
            (size, np.concatenate(chunks)) for size, chunks in chunks_by_size.items()
        )

    def _shingle_weights(
        self, words: WordBatch, start: int, end: int
    ) -> dict[tuple, int]:
        hashes = words.hashes[start:end].tolist()
        size = self._search.shingle_words
        weights = {}
        prefix_sums = [
            0,
            *np.minimum(words.lengths[start:end], MAX_WEIGHT).cumsum().tolist(),
        ]
        for shingle, start_sum, end_sum in zip(
            zip(*(hashes[offset:] for offset in range(size))),
            prefix_sums,
            prefix_sums[size:],
        ):
            weights[shingle] = weights.get(shingle, 0) + end_sum - start_sum
        return weights


def window_size(item_words: int, min_size: int) -> int:
    size = min_size
    while (next_size := size + max(1, size // 4)) <= min(item_words, MAX_WINDOW_WORDS):
        size = next_size
    return size


def _min_match_words(word_lengths: np.ndarray, config: SearchConfig) -> int:
    """Return a lower bound on the words needed to reach the threshold, using the item's highest-weight shingles."""
    weights = np.convolve(
        np.minimum(word_lengths, MAX_WEIGHT),
        np.ones(config.shingle_words, int),
        "valid",
    )
    cumulative_fractions = np.cumsum(np.sort(weights)[::-1]) / weights.sum()
    return (
        int(cumulative_fractions[:-1].searchsorted(config.threshold))
        + config.shingle_words
    )


def _item_window_offsets(
    word_lengths: np.ndarray, config: SearchConfig
) -> dict[int, list[int]]:
    """Return the window offsets to index for an item with the given ``word_lengths``, keyed by window size."""
    num_words = len(word_lengths)
    min_words = _min_match_words(word_lengths, config)
    offsets = defaultdict(set)
    large_size = window_size(num_words, config.shingle_words)
    offsets[large_size] |= {
        *range(0, num_words - large_size, large_size),
        num_words - large_size,
    }

    # A matching span may omit up to ``max_missing`` words at either end. One window between those margins, if it
    # fits, covers all such spans. The first and last windows catch copies with words missing from the middle.
    max_missing = num_words - min_words
    small_size = window_size(
        max(min_words - max_missing, min_words // 2), config.shingle_words
    )
    offsets[small_size] |= {
        0,
        *range(max_missing, -1, small_size - min_words - 1),
        num_words - small_size,
    }
    return {size: sorted(starts) for size, starts in offsets.items()}


def _scan_batches(
    index: ItemIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_keys, row_offset, matches = batch.select(DOCUMENT_KEY).to_pylist(), 0, []
        for texts in iter_text_chunks(batch["text"]):
            matches += [
                (*doc_keys[row_offset + text_idx].values(), *match)
                for text_idx, *match in index.matches(texts)
            ]
            row_offset += len(texts)
        yield pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct(_MATCH_ARROW_SCHEMA))
        )
