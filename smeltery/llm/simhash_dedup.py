"""Near-duplicate document detection using exact, tiled comparison of SimHash fingerprints.

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single row. The distinct
fingerprints are split into tiles by popcount. The Hamming distance between two fingerprints is at least
the difference of their popcounts, so tile pairs further apart than the radius are skipped; the rest are
compared using XOR and popcount.

To avoid a cost quadratic in the corpus size, tiles are formed within LSH buckets. Fingerprints within
the radius match on at least one of radius + 1 bands of bits, and each bucket holds the candidates for
a match on one band. Bucketing therefore introduces no false negatives.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.corpus import (
    DOCUMENT_KEY,
    corpus_sort_key,
    select_keyed_texts,
    select_distinct_documents,
    stored,
    exclude_documents,
)
from smeltery.llm.groups import with_earliest_in_component
from smeltery.llm.tiles import UnionFind, compare_tiles
from smeltery.operators.skew import skew_join

SHINGLE_SEED = 42
FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 256


def find_simhash_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 3, tile_rows: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words
    is a single shingle. Null or blank text has fingerprint zero and is matched like any other.
    Documents are linked if the Hamming distance between their fingerprints is at most ``radius``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null,
    and ``kept`` flags one document with that id.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = stored(
        select_keyed_texts(docs).select(
            *DOCUMENT_KEY,
            compute_fingerprints(F.col("text").cast("binary")).alias("node"),
        )
    )
    nodes = stored(
        fingerprints.groupBy("node").agg(F.min(corpus_sort_key()).alias("first"))
    )
    bucketed_nodes = nodes.select(
        "node",
        F.explode(_lsh_buckets(radius + 1, 1 + nodes.count() // (4 * tile_rows))).alias(
            "cell"
        ),
    )
    links = compare_tiles(
        bucketed_nodes,
        ["cell"],
        partial(_find_links_within_radius, radius),
        "node long, root long",
        tile_rows=tile_rows,
        level=F.bit_count("node"),
        reach=radius,
    )
    return skew_join(
        fingerprints, with_earliest_in_component(nodes, links), "node"
    ).select(
        *DOCUMENT_KEY,
        F.col("node").alias("fingerprint"),
        F.col("earliest.doc_id").alias("component_id"),
        (F.col("earliest") == corpus_sort_key()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each group found by ``find_simhash_duplicates``."""
    key_counts = (
        find_simhash_duplicates(docs, shingle_words=shingle_words, radius=radius)
        .groupBy(*DOCUMENT_KEY, "kept")
        .count()
    )
    duplicate_keys = stored(key_counts.where(~F.col("kept") | (F.col("count") > 1)))
    retained_keys = stored(duplicate_keys.where("kept"))
    return exclude_documents(docs, duplicate_keys).union(
        select_distinct_documents(docs, retained_keys)
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. Each bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _lsh_buckets(num_bands: int, buckets_per_band: int) -> Column:
    """Return the LSH bucket id for each band of bits in ``node``."""
    band_width = min(FINGERPRINT_BITS // num_bands, 32)
    band_values = (
        F.shiftrightunsigned("node", band * band_width).bitwiseAND(
            (1 << band_width) - 1
        )
        for band in range(num_bands)
    )
    return F.array(
        *(
            F.pmod(F.xxhash64(value), buckets_per_band) * num_bands + band
            for band, value in enumerate(band_values)
        )
    )


def _find_links_within_radius(radius: int, left: pa.Table, right: pa.Table) -> pa.Table:
    """Return node-to-root links that form the same connected components as all pairs within ``radius``."""
    union_find = UnionFind(left, right)
    left_fingerprints, right_fingerprints = (
        tile["node"].to_numpy().view(np.uint64) for tile in (left, right)
    )
    left_popcounts = left["level"].to_numpy()
    right_popcounts = right["level"].to_numpy()
    for popcount in np.unique(left_popcounts):
        left_rows = np.flatnonzero(left_popcounts == popcount)
        right_rows = np.flatnonzero(abs(right_popcounts - popcount) <= radius)
        for start in range(0, len(left_rows), _ROW_BATCH_SIZE):
            batch_rows = left_rows[start : start + _ROW_BATCH_SIZE]
            within_radius = (
                np.bitwise_count(
                    left_fingerprints[batch_rows, None] ^ right_fingerprints[right_rows]
                )
                <= radius
            )
            batch_indices, right_indices = np.divmod(
                np.flatnonzero(within_radius), len(right_rows)
            )
            union_find.link(batch_rows[batch_indices], right_rows[right_indices])
    return pa.table({"node": union_find.nodes, "root": union_find.roots()})
