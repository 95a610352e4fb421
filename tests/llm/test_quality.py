import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smeltery.llm import queries
from smeltery.llm.arrays import hash_words
from smeltery.llm.quality import (
    NUM_WORD_FEATURES,
    SparseFeatures,
    drop_low_grades,
    fit_grader,
    fit_ordinal,
    grade_documents,
)
from tests.llm.support import create_corpus_df, generate_text
from tests.support import create_df, get_executed_plan

RATING_COLUMNS = "doc_id long, grade int"
GRADE_KEYWORDS = {1: "awful", 2: "middling", 5: "superb"}


@pytest.fixture(scope="module")
def model(spark):
    grades = [1, 2, 5] * 60
    docs_df = create_corpus_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id)} {GRADE_KEYWORDS[grade]}")
            for doc_id, grade in enumerate(grades)
        ]
        + [(900, None)],
    )
    edge_case_ratings = [(None, 1), (1, None), (999, 3), (900, 1), (0, 1)]
    return fit_grader(
        docs_df,
        create_df(spark, RATING_COLUMNS, [*enumerate(grades), *edge_case_ratings]),
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.normal(size=(20_000, 3))
    ratings = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    row_indices, col_indices = np.indices(features.shape).reshape(2, -1)
    fitted_model = fit_ordinal(
        SparseFeatures(row_indices, NUM_WORD_FEATURES + col_indices, features.ravel()),
        ratings,
        penalty=1,
    )
    assert fitted_model.weights[NUM_WORD_FEATURES:][:3] == pytest.approx(
        weights, abs=0.06
    )
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.06)


def test_grades_unseen_texts_and_handles_edge_cases(spark, model):
    texts = [f"{generate_text(999)} {word}" for word in GRADE_KEYWORDS.values()]
    rows = [
        *enumerate([*texts, None, " \n"]),
        (None, texts[2]),
        (None, texts[2]),
        (9, generate_text(5, 200_000)),
    ]
    graded = grade_documents(
        create_corpus_df(spark, rows), model, min_grade=3
    ).collect()
    by_id = {row.doc_id: row for row in graded}
    assert (
        len(graded) == len(rows)
        and by_id[None].expected_grade == by_id[2].expected_grade
    )
    assert [by_id[doc_id].expected_grade for doc_id in range(5)] == pytest.approx(
        [1, 2, 5, 1, 1], abs=0.4
    )
    assert [by_id[doc_id].kept for doc_id in range(5)] == [
        False,
        False,
        True,
        False,
        False,
    ]
    assert (np.diff(model.tail_probabilities(pa.array(texts))) <= 0).all()


def test_drop_low_grades_evaluates_udf_once_and_preserves_columns(spark, model):
    docs_df = create_corpus_df(
        spark, [(1, f"{generate_text(1)} awful"), (2, f"{generate_text(1)} superb")]
    )
    filtered_df = drop_low_grades(docs_df, model, min_grade=5)
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.collect() == docs_df.where("doc_id = 2").collect()


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, None, True)), ([(1, 1)], (1.0, 0.0, False))]
)
def test_grader_handles_empty_or_single_class_training_data(spark, ratings, expected):
    docs_df = create_corpus_df(spark, [(1, "a text")])
    fitted_model = fit_grader(docs_df, create_df(spark, RATING_COLUMNS, ratings))
    assert (
        grade_documents(docs_df, fitted_model, 2)
        .select("expected_grade", "tail_probability", "kept")
        .first()
        == expected
    )
    assert grade_documents(create_corpus_df(spark, []), fitted_model, 2).collect() == []


def test_filters_held_out_documents_by_grade(spark, large_dir):
    docs_df = queries.read_table(spark, large_dir, "documents")
    ratings_df = queries.read_ratings(spark, large_dir)
    fitted_model = fit_grader(docs_df, ratings_df.where("doc_id % 4 > 0"))
    held_out_df = grade_documents(
        docs_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id"),
        fitted_model,
        queries.GOOD,
    )
    retention_rates = dict(
        held_out_df.groupBy("grade").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert (
        retention_rates[queries.GOOD] > 0.98
        and retention_rates[queries.TOXIC] < 0.5
        and retention_rates[queries.JUNK] < 0.1
    )


def test_hash_words_ignores_case_and_punctuation_but_not_spelling():
    texts = [
        "Élan, “VITAL”—internationalisation 日本",
        "élan vital internationalisation 日 本",
        "internationalisatiox",
    ]
    words = hash_words(pa.array(texts))
    punctuated, normalized, misspelled = np.split(words.hashes, words.bounds[1:-1])
    assert (
        punctuated.tolist() == normalized.tolist()
        and len({*normalized, *misspelled}) == 6
    )
