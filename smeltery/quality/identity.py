"""Identity resolution: grouping the customer accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import normalize_text
from smeltery.operators.components import find_connected_components
from smeltery.operators.skew import skew_join
from smeltery.plans.silver import is_valid_email
from smeltery.sources.bronze import Bronze


def resolve_customer_identities(bronze: Bronze) -> DataFrame:
    """Group customers that are connected, directly or transitively, by any current or past email.

    Customers sharing an email are linked to the lowest customer id rather than pairwise, so an address
    shared by millions of customers produces only one edge for each.
    """
    customer_emails = bronze.customers.select(
        "customer_id", normalize_text("email").alias("email")
    ).where(is_valid_email())
    id_ranges = customer_emails.groupBy("email").agg(
        F.min("customer_id").alias("first"), F.max("customer_id").alias("last")
    )
    shared_emails = id_ranges.where(F.col("first") < F.col("last"))
    edges = skew_join(customer_emails, shared_emails, "email").select(
        "customer_id", "first"
    )

    members = find_connected_components(edges).select(
        F.col("node").alias("customer_id"), F.col("root").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    customer_groups = skew_join(members, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("customer_id", F.col("group_id"))
    )
    return (
        bronze.ids("customers")
        .join(customer_groups, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
