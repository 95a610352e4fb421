"""Operators for append-only tables, where each update is appended as a new version of its key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.model import INGESTED_AT, UPDATED_AT
from smeltery.operators.frames import union_with_label
from smeltery.operators.lookup import prefilter_by_keys

VERSION_ORDER = (UPDATED_AT, INGESTED_AT)
SIGN_COLUMN = "sign"


def get_latest_versions(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest row per key by ``order_by``, treating nulls as oldest. Tied rows should be duplicates.

    Spark applies the rank filter in each input partition before the shuffle (a partial
    ``WindowGroupLimit``), so even a key with billions of rows shuffles one row per partition. Unlike
    ``max_by`` over a struct, this form lets unused columns be pruned from the scan.
    """
    latest_first = Window.partitionBy(key).orderBy(*map(F.desc_nulls_last, order_by))
    ranked = df.withColumn("_rank", F.row_number().over(latest_first))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def compute_version_changes(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the changelog produced by applying ``incoming_df`` to the latest versions in ``existing_df``.

    A key's new latest version has ``SIGN_COLUMN`` 1, and the version it supersedes, if any, has -1.
    Stale versions and duplicates produce no rows. The other columns are those of ``incoming_df``.
    """
    version = F.struct(*VERSION_ORDER, *incoming_df.drop(key, *VERSION_ORDER).columns)
    latest_df = (
        union_with_label(
            "_is_known",
            {
                True: prefilter_by_keys(existing_df, incoming_df, key),
                False: incoming_df,
            },
        )
        .groupBy(key)
        .agg(
            F.max(F.when(F.col("_is_known"), version)).alias("_before"),
            F.max(version).alias("_after"),
        )
    )
    signed_versions = F.array(
        F.struct(F.col("_before").alias("_version"), F.lit(-1).alias(SIGN_COLUMN)),
        F.struct(F.col("_after").alias("_version"), F.lit(1).alias(SIGN_COLUMN)),
    )
    return (
        latest_df.where(~F.col("_after").eqNullSafe(F.col("_before")))
        .select(key, F.inline(signed_versions))
        .where(F.col("_version").isNotNull())
        .select(key, "_version.*", SIGN_COLUMN)
        .select(*incoming_df.columns, SIGN_COLUMN)
    )
