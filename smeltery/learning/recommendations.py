"""Recommend products using association rules mined from products frequently ordered together.

A product's score for a customer is the highest confidence among rules whose antecedent the customer has
bought. Every customer also gets the rules with an empty antecedent, which rank all products by sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.frames import union_all
from smeltery.operators.itemsets import find_frequent_itemsets
from smeltery.operators.ranking import with_rank_per_key, with_rank
from smeltery.operators.skew import skew_join
from smeltery.reports.baskets import build_basket_lines
from smeltery.reports.facts import get_priced_products
from smeltery.session import materialize
from smeltery.sources.bronze import Bronze

# Minimum support: the number of orders in which two products must co-occur to form a rule.
MIN_ORDERS = 3
FIRST_PAGE_RULES = 32
# Pseudo-count added to the antecedent's order count when estimating confidence, to discount rare antecedents.
PRIOR_ORDERS = 100


def recommend_products(bronze: Bronze, top_k: int = 10) -> DataFrame:
    """For each customer with an order, return the ``top_k`` available products they have not bought."""
    lines = build_basket_lines(bronze)
    buyers = (
        bronze.current()
        .orders.select(F.col("order_id").alias("basket"), "customer_id")
        .dropna()
    )
    purchases = materialize(
        skew_join(lines, buyers, "basket").select("customer_id", "item").distinct()
    )
    # An antecedent's rules beyond this rank can be pruned: at least top_k unpurchased products rank higher.
    max_rank = (F.count("item") + top_k).alias("depth")
    customers = materialize(
        union_all([purchases, buyers]).groupBy("customer_id").agg(max_rank)
    )

    priced_products = get_priced_products(bronze).select("product_id")
    antecedents = skew_join(purchases, customers, "customer_id")
    rule_candidates = _generate_candidates(
        antecedents,
        _rank_rules_by_item(lines, priced_products),
        ["item"],
        profile=purchases,
    )
    popular_candidates = _generate_candidates(
        customers, _rank_best_sellers(lines, priced_products), []
    )

    owned = purchases.select(
        "customer_id", F.col("item").alias("product_id"), F.lit(True).alias("is_owned")
    )
    scored = (
        union_all([rule_candidates, popular_candidates, owned])
        .groupBy("customer_id", "product_id")
        .agg(F.max("confidence").alias("score"), F.count("is_owned").alias("owned"))
        .where(F.col("owned") == 0)
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), F.desc("product_id")
    )
    ranked = scored.select(
        "customer_id",
        F.row_number().over(rank_window).alias("rank"),
        "product_id",
        "score",
    )
    return ranked.where(F.col("rank") <= top_k)


def _rank_rules_by_item(lines: DataFrame, priced_products: DataFrame) -> DataFrame:
    pairs = find_frequent_itemsets(lines, MIN_ORDERS, max_size=2)
    directed_pairs = pairs.select(
        "baskets", F.explode(F.array("members", F.reverse("members"))).alias("pair")
    )
    antecedent = F.col("pair")[0]
    consequent = F.col("pair")[1]
    rules = directed_pairs.select(
        antecedent["item"].alias("item"),
        consequent["item"].alias("product_id"),
        (F.col("baskets") / (antecedent["baskets"] + PRIOR_ORDERS)).alias("confidence"),
    )
    eligible_rules = skew_join(
        rules,
        priced_products,
        "product_id",
        "left_semi",
        profile=lines.toDF("basket", "product_id"),
    )
    return with_rank_per_key(
        materialize(eligible_rules), "item", _confidence_sort_order()
    )


def _rank_best_sellers(lines: DataFrame, priced_products: DataFrame) -> DataFrame:
    """Rank all priced products by sales, with unsold products last."""
    order_count = lines.agg(F.count_distinct("basket")).first()[0]
    counts = priced_products.join(
        lines.groupBy(F.col("item").alias("product_id")).count(), "product_id", "left"
    )
    confidence = (F.zeroifnull("count") / (order_count + PRIOR_ORDERS)).alias(
        "confidence"
    )
    return with_rank(counts.select("product_id", confidence), _confidence_sort_order())


def _generate_candidates(
    customers: DataFrame,
    rules: DataFrame,
    join_keys: list[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join customers to rules on ``join_keys``, keeping rules whose ``rank`` is at most the customer's ``depth``.

    Ranks are bucketed into pages that double in size, so each row joins to few pages and few surplus rules.
    """

    def rank_to_page(rank_col: str) -> Column:
        return F.floor(F.log2(1 + F.col(rank_col) / FIRST_PAGE_RULES))

    customer_pages = customers.withColumn(
        "page", F.explode(F.sequence(F.lit(0), rank_to_page("depth")))
    )
    paged_rules = materialize(rules.withColumn("page", rank_to_page("rank")))
    within_depth = F.col("rank") <= F.col("depth")
    candidates = skew_join(
        customer_pages,
        paged_rules,
        [*join_keys, "page"],
        condition=within_depth,
        profile=profile,
    )
    return candidates.select("customer_id", "product_id", "confidence")


def _confidence_sort_order() -> list[Column]:
    return [F.desc("confidence"), F.desc("product_id")]
