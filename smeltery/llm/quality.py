"""Document quality grading using ordinal regression on hashed text features.

Uses the cumulative-link model (McCullagh, 1980): a single weight vector scores each text, and the
probability of a given grade or higher is the logistic of the score minus that grade's threshold. The
thresholds are ordered, so the probabilities are monotonic across grades.

The model is fitted on a bounded sample of the rated documents. Scoring is one pass without a shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import flatten_to_bytes, hash_words, iter_text_chunks
from smeltery.llm.corpus import (
    repartition_if_small,
    stored,
    text_or_empty,
    with_struct_fields,
)
from smeltery.llm.descent import Adam, logistic

NUM_WORD_FEATURES = 1 << 20
STEM_BYTES = 6

# Uppercase letters, lowercase letters, digits and non-ASCII bytes each form one class; every other byte has its own.
_BYTE_CLASSES = bytes(
    (
        128
        if byte > 127
        else ord(
            "A"
            if char.isupper()
            else "a" if char.islower() else "0" if char.isdigit() else char
        )
    )
    for byte, char in enumerate(map(chr, range(256)))
)
_NUM_BYTE_CLASS_FEATURES = 129
NUM_FEATURES = NUM_WORD_FEATURES + _NUM_BYTE_CLASS_FEATURES + 1
_INITIAL_LEARNING_RATE = 0.3


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, num_texts: int) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.columns] * self.values, minlength=num_texts
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal model. ``grades`` and ``thresholds`` are ascending; every grade but the lowest has a threshold."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text and grade, the probability of that grade or higher."""
        scores = np.concatenate(
            [
                extract_features(chunk).scores(self.weights, len(chunk))
                for chunk in iter_text_chunks(texts)
            ]
        )
        return logistic(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_grader(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_ratings: int = 8000,
    penalty: float = 2.0
) -> OrdinalModel:
    """Fit a model to ``ratings``, which has ``doc_id`` and an integer ``grade``; a document may have several ratings.

    At most ``max_ratings`` are sampled by hash, and only their features are collected to the driver. Ratings with
    a null or no matching document are ignored. If several texts share an id, the lexicographically largest is used.
    ``penalty`` is the L1 (lasso) regularization strength.
    """
    model = fit_ordinal(
        *_collect_training_examples(docs, ratings, max_ratings), penalty
    )
    pa.default_memory_pool().release_unused()
    return model


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or higher, and a ``kept`` flag to every row.

    Null or blank text gets the lowest grade with probability 1 and is never kept. A model fitted on no ratings
    returns null predictions and keeps all non-blank texts.
    """
    return with_struct_fields(
        repartition_if_small(docs), _predict_grades(model, min_grade, min_probability)
    )


def drop_low_grades(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``grade_documents`` flags as ``kept``, without adding columns."""
    return repartition_if_small(docs).where(
        _predict_grades(model, min_grade, min_probability)["kept"]
    )


def extract_features(texts: pa.Array) -> SparseFeatures:
    """Extract hashed word and stem indicators, byte class frequencies, and the most common word's frequency."""
    words = hash_words(texts)
    word_counts = np.diff(words.bounds)
    feature_indices = (
        np.stack([words.hashes, words.stems(STEM_BYTES)]) % NUM_WORD_FEATURES
    ).astype(np.int64)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * NUM_WORD_FEATURES, word_counts)
        + feature_indices
    )
    flat_indices, term_counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, NUM_WORD_FEATURES)

    raw_bytes, offsets = flatten_to_bytes(texts)
    byte_classes = np.frombuffer(raw_bytes.translate(_BYTE_CLASSES), np.uint8)
    frequencies = np.zeros((len(texts), _NUM_BYTE_CLASS_FEATURES + 1))
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        frequencies[row, :-1] = np.bincount(
            byte_classes[start + 1 : end], minlength=_NUM_BYTE_CLASS_FEATURES
        ) / (end - start)
    np.maximum.at(frequencies[:, -1], rows, (term_counts - 1) / word_counts[rows])
    frequency_rows, frequency_columns = np.nonzero(frequencies)

    return SparseFeatures(
        np.concatenate([rows, frequency_rows]),
        np.concatenate([columns, NUM_WORD_FEATURES + frequency_columns]),
        np.concatenate(
            [
                np.ones(len(rows)),
                10 * np.sqrt(frequencies[frequency_rows, frequency_columns]),
            ]
        ),
    )


def fit_ordinal(
    features: SparseFeatures, ratings: np.ndarray, penalty: float, steps: int = 200
) -> OrdinalModel:
    """Maximize the L1-penalized log-likelihood using proximal gradient descent."""
    grades, ranks, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    weights = np.zeros(NUM_FEATURES)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), weights)

    # Parameterize the thresholds as the first threshold and the logs of the gaps to keep them ordered.
    cumulative_counts = np.cumsum(counts)[:-1]
    initial_thresholds = np.log(cumulative_counts / (len(ranks) - cumulative_counts))
    first_threshold = initial_thresholds[:1].copy()
    log_gaps = np.log(np.diff(initial_thresholds))
    selected_columns, features = _select_features(ranks, features)
    selected_weights = np.zeros(len(selected_columns))
    optimizer = Adam(
        [selected_weights, first_threshold, log_gaps], rate=_INITIAL_LEARNING_RATE
    )

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(first_threshold, np.exp(log_gaps)))

    for step in range(steps):
        optimizer.rate = _INITIAL_LEARNING_RATE * (1 - step / steps)
        scores = features.scores(selected_weights, len(ranks))
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        p_at_least = logistic(scores - cutpoints[ranks])
        p_above = logistic(scores - cutpoints[ranks + 1])
        # A grade's probability is p_at_least * (1 - p_above) * (1 - exp(-gap)), so its log splits into three terms.
        gap_grad = counts / np.expm1(np.diff(cutpoints))
        threshold_grad = (np.bincount(ranks, 1 - p_at_least) + gap_grad)[1:] - (
            np.bincount(ranks, p_above) + gap_grad
        )[:-1]
        cumulative_grad = np.cumsum(threshold_grad[::-1])[::-1]
        weight_grad = np.bincount(
            features.columns,
            (p_at_least + p_above - 1)[features.rows] * features.values,
            len(selected_weights),
        )
        optimizer.step(
            [weight_grad, cumulative_grad[:1], cumulative_grad[1:] * np.exp(log_gaps)],
            lasso=[penalty, 0, 0],
        )
    weights[selected_columns] = selected_weights
    return OrdinalModel(grades, compute_thresholds(), weights)


def _collect_training_examples(
    docs: DataFrame, ratings: DataFrame, max_ratings: int
) -> tuple[SparseFeatures, np.ndarray]:
    """Sample the ratings and collect their features and grades to the driver."""
    valid_ratings = ratings.select("doc_id", F.col("grade").cast("int")).dropna()
    matched_ratings = valid_ratings.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = stored(
        matched_ratings.orderBy(F.xxhash64("doc_id"), "grade").limit(max_ratings)
    )

    @F.arrow_udf("columns array<int>, values array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_arrow_lists(extract_features(chunk), len(chunk))
                for chunk in iter_text_chunks(texts)
            ]
        )

    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sample), "doc_id", "left_semi"
    )
    labeled_docs = (
        sampled_docs.groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .join(F.broadcast(sample), "doc_id")
    )
    examples = (
        with_struct_fields(labeled_docs, featurize(text_or_empty()))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_arrays = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseFeatures(
        pc.list_parent_indices(examples["columns"].combine_chunks()).to_numpy(),
        *feature_arrays
    )
    return features, examples["grade"].to_numpy()


def _predict_grades(
    model: OrdinalModel, min_grade: int, min_probability: float
) -> Column:
    @F.arrow_udf("expected_grade double, tail_probability double, kept boolean")
    def predict(texts: pa.Array) -> pa.Array:
        grades = model.grades
        has_text = pc.match_substring_regex(texts, r"\S").to_numpy(zero_copy_only=False)
        if len(grades):
            tail_probs = np.pad(model.tail_probabilities(texts), [(0, 0), (0, 1)])
            tail_probs[~has_text, 1:] = 0
            min_grade_prob = tail_probs[:, np.searchsorted(grades, min_grade)].copy()
            fields = [
                tail_probs[:, :-1] @ np.diff(grades, prepend=0),
                min_grade_prob,
                has_text & (min_grade_prob >= min_probability),
            ]
        else:
            fields = [pa.nulls(len(texts), pa.float64())] * 2 + [has_text]
        return pa.StructArray.from_arrays(
            fields, ["expected_grade", "tail_probability", "kept"]
        )

    # Mark the UDF as nondeterministic to prevent filter pushdown, which would score each text twice.
    return predict.asNondeterministic()(text_or_empty())


def _select_features(
    ranks: np.ndarray, features: SparseFeatures, min_z_score: float = 4.0
) -> tuple[np.ndarray, SparseFeatures]:
    """Select all frequency features, plus the word features whose occurrence rate depends on the grade.

    Return the selected column indices and the matrix reduced to those columns.
    """
    doc_counts = np.bincount(features.columns, minlength=NUM_FEATURES)
    is_selected = np.arange(NUM_FEATURES) >= NUM_WORD_FEATURES
    for rank, prior in enumerate(np.bincount(ranks) / len(ranks)):
        residual = (
            np.bincount(
                features.columns[(ranks == rank)[features.rows]], minlength=NUM_FEATURES
            )
            - prior * doc_counts
        )
        variance = prior * (1 - prior) * doc_counts * (1 - doc_counts / len(ranks))
        is_selected |= abs(residual) - 1 > min_z_score * np.sqrt(variance)
    rows, columns, values = (array[is_selected[features.columns]] for array in features)
    return np.flatnonzero(is_selected), SparseFeatures(
        rows, (np.cumsum(is_selected) - 1)[columns], values
    )


def _to_arrow_lists(features: SparseFeatures, num_texts: int) -> pa.StructArray:
    order = np.argsort(features.rows, kind="stable")
    offsets = np.searchsorted(features.rows[order], np.arange(num_texts + 1)).astype(
        np.int32
    )
    feature_arrays = [
        features.columns[order].astype(np.int32),
        features.values[order].astype(np.float32),
    ]
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, array) for array in feature_arrays],
        ["columns", "values"],
    )
