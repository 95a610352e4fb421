"""Find near-duplicate embeddings using binary quantization of randomly rotated vectors.

Based on Gao and Long, "RaBitQ" (2024). Each vector is rotated and encoded as its sign bits, along with a
correction factor: the cosine similarity between the code and the vector. The code's inner product with
another vector, divided by that factor, is an unbiased estimate of their cosine similarity with a known
error bound. With the other vector stochastically rounded to four bits per component, the estimate takes
four popcounts per 64 dimensions. Only pairs whose upper confidence bound reaches the threshold are
recomputed in double precision.

Identical vectors are deduplicated first and each label is compared in tiles, so memory is bounded and
links are counted without being materialized. When it reduces work, a label is first partitioned into
buckets (cells) by random hyperplane LSH (Charikar, 2002). Enough hash tables are used that a similar pair
is as likely to share a bucket as it is to pass the confidence bound. At a threshold of 0.93, the cost
for a label with n rows then scales as n^1.2 rather than n^2.
"""

from collections.abc import Iterator
from functools import cache, partial
from math import acos, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.corpus import stored
from smeltery.llm.groups import with_earliest_in_component
from smeltery.llm.tiles import UnionFind, compare_tiles
from smeltery.operators.skew import skew_join

QUANTIZATION_BITS = 4
CODE_SCHEMA = "code array<long>, factor double, planes array<long>, lowest double, step double, total double"
_GROUP_KEY = ["label", "dimensions"]
_ROW_BATCH_SIZE = 64


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float,
    *,
    confidence: float = 6.0,
    tile_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``vectors`` must have ``vec_id``, ``embedding`` and ``label`` columns. Two rows are linked if they have the
    same label and dimensionality and their cosine similarity is at least ``threshold``. There are no false
    positives, and the false negative probability is below 2 exp(-confidence^2 / 2). A row is never linked if
    its label is null, or if its vector is null, empty, all zeros or has a null or non-finite component.
    Exact duplicates are linked to each other. ``component_id`` is the smallest ID in the connected component,
    or null if all its IDs are null. ``kept`` is true when the row's ID equals ``component_id``.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    is_valid = (
        F.isnotnull("label")
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )
    node_id = F.when(is_valid, F.xxhash64("label", "embedding"))
    rows = vectors.select(
        "vec_id",
        "label",
        "embedding",
        F.size("embedding").alias("dimensions"),
        node_id.alias("node"),
    )
    valid_rows = rows.where(F.isnotnull("node"))
    min_id = F.min("vec_id").alias("first")
    copy_count = F.count("*").alias("copies")
    deduplicated = valid_rows.groupBy("node", "embedding", *_GROUP_KEY).agg(
        min_id, copy_count
    )
    with_lsh_params = skew_join(
        deduplicated,
        _plan_lsh_tables(valid_rows, threshold, confidence, tile_rows),
        _GROUP_KEY,
        profile=rows,
    )
    quantized_schema = (
        f"{with_lsh_params.schema.toDDL()}, {CODE_SCHEMA}, cells array<long>"
    )
    nodes = stored(
        with_lsh_params.mapInArrow(partial(_quantize_batches, seed), quantized_schema)
    )

    bucketed = nodes.select("*", F.posexplode("cells").alias("cut", "cell"))
    tile_results = compare_tiles(
        bucketed.withColumn("earlier_cells", F.slice("cells", 1, F.col("cut"))).drop(
            "cells"
        ),
        [*_GROUP_KEY, "cut", "cell"],
        partial(_count_links, threshold, confidence),
        "node long, root long, links long",
        tile_rows=tile_rows,
    )
    tile_results = stored(tile_results)
    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_earliest_in_component(
        nodes.select("node", "first", "copies"), tile_results.select("node", "root")
    )
    component_id = F.coalesce("earliest", "vec_id").cast("long")
    return skew_join(
        rows.select("vec_id", "node"),
        components.join(degrees, "node", "left"),
        "node",
        "left",
    ).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random rotation matrix, with the output dimension rounded up to a multiple of 64."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(-(-dimensions // 64) * 64, dimensions))
    )
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray, dither: np.ndarray) -> pa.RecordBatch:
    """Quantize rotated unit vectors to ``CODE_SCHEMA``. ``dither`` is uniform in [0, 1) and makes rounding unbiased."""
    min_values = rotated.min(axis=1)
    step = np.ptp(rotated, axis=1) / (2**QUANTIZATION_BITS - 1)
    levels = ((rotated - min_values[:, None]) / step[:, None] + dither).astype(np.uint8)
    return pa.record_batch(
        {
            "code": _pack_bits(rotated > 0),
            "factor": abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1]),
            "planes": _pack_bits(
                np.hstack([levels >> bit & 1 for bit in range(QUANTIZATION_BITS)])
            ),
            "lowest": min_values,
            "step": step,
            "total": min_values * rotated.shape[1] + step * levels.sum(axis=1),
        }
    )


class CosineEstimator:
    """Estimates pairwise cosine similarity between two tables that have the ``CODE_SCHEMA`` columns."""

    def __init__(self, left: pa.Table, right: pa.Table):
        self._codes = _to_matrix(left["code"]).view(np.uint64)
        self._factor = left["factor"].to_numpy()[:, None]
        self._planes = (
            _to_matrix(right["planes"])
            .view(np.uint64)
            .T.reshape(QUANTIZATION_BITS, -1, len(right))
            .copy()
        )
        self._lowest, self._step, self._total = (
            right[name].to_numpy() for name in ("lowest", "step", "total")
        )
        self._bits = 64 * self._codes.shape[1]

    def estimate(self, rows: slice) -> np.ndarray:
        """Estimate the cosine similarity between the selected left rows and every right row."""
        codes = self._codes[rows]
        quantized_dot = sum(
            np.bitwise_count(codes[:, word, None] & plane[word]).astype(np.int32) << bit
            for bit, plane in enumerate(self._planes)
            for word in range(len(plane))
        )
        dequantized_dot = (
            self._step * quantized_dot
            + self._lowest * np.bitwise_count(codes).sum(axis=1)[:, None]
        )
        return (2 * dequantized_dot - self._total) / (
            np.sqrt(self._bits) * self._factor[rows]
        )

    def deviation(self, rows: slice, min_cosine: float) -> np.ndarray:
        """Return an upper bound on the estimate's standard deviation for pairs with similarity >= ``min_cosine``."""
        factor = self._factor[rows]
        sign_variance = (1 - factor**2) * (1 - min_cosine**2) / (self._bits - 1)
        return np.sqrt(sign_variance + self._step**2 / 4) / factor


def _plan_lsh_tables(
    rows: DataFrame, threshold: float, confidence: float, tile_rows: int
) -> DataFrame:
    """Choose the number of LSH tables (``cuts``) and ``hyperplanes`` per table for each group."""
    collision_prob = 1 - acos(threshold) / pi
    num_tiles = F.greatest(F.lit(1), F.approx_count_distinct("node") / tile_rows)
    num_hyperplanes = F.ceil(F.log2(num_tiles))
    num_tables = F.ceil(confidence**2 / 2 / F.pow(collision_prob, num_hyperplanes))
    param_options = {"hyperplanes": (num_hyperplanes, 0), "cuts": (num_tables, 1)}
    agg_exprs = (
        F.when(num_tables < num_tiles, lsh_value).otherwise(fallback).alias(name)
        for name, (lsh_value, fallback) in param_options.items()
    )
    return stored(rows.groupBy(_GROUP_KEY).agg(*agg_exprs))


def _quantize_batches(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_rotation = cache(partial(rotation, seed=seed))
    for batch in batches:
        row_params = np.column_stack(
            [batch[name].to_numpy() for name in ("dimensions", "hyperplanes", "cuts")]
        )
        for params in np.unique(row_params, axis=0):
            (dimensions, num_hyperplanes, num_tables), rows = params, batch.filter(
                (row_params == params).all(axis=1)
            )
            rng = np.random.default_rng([seed, dimensions])
            rotated = _normalize_embeddings(rows["embedding"]) @ get_rotation(
                dimensions
            )
            codes = encode(rotated, rng.random(rotated.shape[1]))
            signatures = (
                rotated @ rng.normal(size=(rotated.shape[1], num_hyperplanes)) > 0
                for _ in range(num_tables)
            )
            buckets = np.column_stack(
                [
                    signature @ (1 << np.arange(num_hyperplanes))
                    for signature in signatures
                ]
            )
            codes = codes.append_column("cells", _to_list_array(buckets))
            yield pa.record_batch(
                rows.columns + codes.columns, rows.schema.names + codes.schema.names
            )


def _count_links(
    threshold: float, confidence: float, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Return the union-find root and number of linked rows for each node with links between the two tiles."""
    union_find = UnionFind(left, right)
    link_counts = np.zeros(len(union_find.nodes), np.int64)
    left_copies = left["copies"].to_numpy()
    right_copies = right["copies"].to_numpy()
    for left_indices, right_indices in _find_similar_pairs(
        threshold, confidence, left, right
    ):
        union_find.link(left_indices, right_indices)
        np.add.at(link_counts, left_indices, right_copies[right_indices])
        np.add.at(
            link_counts,
            right_indices + union_find.right_start,
            left_copies[left_indices],
        )
    return pa.table(
        {"node": union_find.nodes, "root": union_find.roots(), "links": link_counts}
    ).filter(link_counts > 0)


def _find_similar_pairs(
    threshold: float, confidence: float, left: pa.Table, right: pa.Table
) -> Iterator[tuple]:
    """Yield (left indices, right indices) of similar pairs, skipping those that collided in an earlier LSH table."""
    if not len(left) or not len(right):
        return
    estimator = CosineEstimator(left, right)
    left_vectors = _normalize_embeddings(left["embedding"])
    right_vectors = _normalize_embeddings(right["embedding"])
    left_buckets = _to_matrix(left["earlier_cells"])
    right_buckets = _to_matrix(right["earlier_cells"])
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        candidate_mask = (
            estimator.estimate(rows) + confidence * estimator.deviation(rows, threshold)
            >= threshold
        )
        if left is right:
            candidate_mask = np.triu(candidate_mask, start + 1)
        for row in np.flatnonzero(candidate_mask.any(axis=1)):
            candidates = np.flatnonzero(candidate_mask[row])
            candidates = candidates[
                (right_buckets[candidates] != left_buckets[start + row]).all(axis=1)
            ]
            matches = candidates[
                right_vectors[candidates] @ left_vectors[start + row] >= threshold
            ]
            yield np.full(len(matches), start + row), matches


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring.
    vectors /= abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack_bits(bits: np.ndarray) -> pa.ListArray:
    return _to_list_array(np.packbits(bits, axis=1).view(np.int64))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
