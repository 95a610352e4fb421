"""Validation of the manually maintained listings, which have no keys or constraints, against the products table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import (
    normalize_text,
    normalize_text_or_null,
    true_condition_names,
    parse_number,
)
from smeltery.operators.skew import skew_join
from smeltery.sources.bronze import Bronze


def find_listing_mismatches(bronze: Bronze, listings: DataFrame) -> DataFrame:
    """Return the invalid listings, each with its ``problems`` and its product's current price."""
    products = bronze.current().products.select(
        F.col("product_id").alias("listed_id"),
        F.struct(normalize_text("name").alias("name"), "price").alias("product"),
    )
    joined_df = skew_join(
        listings.withColumn("listed_id", parse_number("product_id")),
        products,
        "listed_id",
        "left",
    )
    has_product = F.col("product").isNotNull()
    failure_conditions = {
        "category_missing": F.isnull(normalize_text_or_null("category")),
        "id_not_a_number": F.isnull("listed_id"),
        "name_differs": has_product
        & ~normalize_text("product_name").eqNullSafe(F.col("product.name")),
        "price_differs": has_product
        & ~F.col("price").eqNullSafe(F.col("product.price")),
        "product_unknown": F.col("listed_id").isNotNull() & ~has_product,
    }
    flagged_df = joined_df.select(
        *listings.columns,
        F.col("product.price").alias("current_price"),
        true_condition_names(failure_conditions).alias("problems")
    )
    return flagged_df.where(F.col("problems") != "")
