"""Classify products into listing categories based on their names and descriptions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_text_or_null
from smeltery.functions.times import stamp
from smeltery.model import CREATED_AT
from smeltery.operators.skew import skew_join
from smeltery.session import materialize
from smeltery.sources.bronze import Bronze

WORD_PATTERN = r"[\p{L}\p{N}]+"


def predict_categories(
    bronze: Bronze, listings: DataFrame, train_before: datetime
) -> DataFrame:
    """Return the naive Bayes prediction and the listed category for each product outside the training set.

    The model is trained on listed products created before ``train_before``; if there are none, predictions
    are null. It is a DataFrame of counts per word and category, so neither the vocabulary nor the number of
    categories is limited. Each product gets the most likely category that shares a word with it, falling
    back to the majority class.
    """
    products = materialize(_label_products(bronze, listings, train_before))
    train_df = products.where("is_example").select(
        F.col("listed_category").alias("category"), "words"
    )
    scoring_df = products.where(~F.col("is_example"))

    train_words = train_df.select(F.explode("words").alias("word"), "category")
    word_counts = materialize(train_words.groupBy("word", "category").count())
    category_aggs = F.count("*").alias("examples"), F.sum(F.size("words")).alias(
        "all_words"
    )
    category_stats = materialize(train_df.groupBy("category").agg(*category_aggs))
    vocabulary = word_counts.select("word").distinct()
    majority_category = category_stats.agg(
        F.max_by("category", F.struct("examples", "category"))
    ).first()[0]

    scoring_words = scoring_df.select("product_id", F.explode("words").alias("word"))
    known_words = materialize(skew_join(scoring_words, vocabulary, "word", "left_semi"))
    doc_lengths = known_words.groupBy("product_id").agg(
        F.count("*").alias("known_words")
    )
    grouped_matches = skew_join(known_words, word_counts, "word").groupBy(
        "product_id", "category"
    )
    log_count_sums = grouped_matches.agg(
        F.sum(F.log1p("count")).alias("evidence")
    ).join(doc_lengths, "product_id")
    # With Laplace smoothing, a word unseen in a category adds nothing to ``evidence`` and only affects this term.
    log_normalizer = F.col("known_words") * F.log(
        F.col("all_words") + vocabulary.count()
    )
    log_score = F.round(F.log("examples") + F.col("evidence") - log_normalizer, 6)
    top_categories = (
        skew_join(log_count_sums, category_stats, "category", profile=word_counts)
        .groupBy("product_id")
        .agg(F.max_by("category", F.struct(log_score, "category")).alias("likeliest"))
    )
    prediction = F.coalesce("likeliest", F.lit(majority_category)).alias(
        "predicted_category"
    )
    return scoring_df.join(top_categories, "product_id", "left").select(
        "product_id", "listed_category", prediction
    )


def _label_products(
    bronze: Bronze, listings: DataFrame, train_before: datetime
) -> DataFrame:
    """Tokenize and label products and flag training examples. Labels require an exact string match on the id."""
    listed_id = F.col("product_id").try_cast("bigint")
    labels = (
        listings.where(listed_id.cast("string") == F.col("product_id"))
        .groupBy(listed_id.alias("product_id"))
        .agg(F.min(normalize_text_or_null("category")).alias("listed_category"))
    )
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "name", "description")), F.lit(WORD_PATTERN), 0
    )
    is_example = F.col("listed_category").isNotNull() & (
        F.col(CREATED_AT) < stamp(train_before)
    )
    labelled = bronze.current().products.join(labels, "product_id", "left")
    return labelled.select(
        "product_id",
        "listed_category",
        # Deduplicate words so that one very long description does not dominate the counts.
        F.array_distinct(words).alias("words"),
        F.coalesce(is_example, F.lit(False)).alias("is_example"),
    )
