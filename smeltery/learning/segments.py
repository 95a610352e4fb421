"""Customer segmentation by recency, order count and lifetime spend (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.reports.customers import compute_rfm_metrics
from smeltery.session import materialize
from smeltery.sources.bronze import Bronze

RFM_COLUMNS = ("recency_days", "total_orders", "total_spent")


def segment_customers(
    bronze: Bronze, report_date: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a k-means ``segment`` to each customer with a purchase.

    Features are log-transformed and standardized so that neither their scale nor a few
    outliers dominate the clustering.
    """
    rfm_df = materialize(compute_rfm_metrics(bronze, report_date))
    log_cols = [F.log1p(name) for name in RFM_COLUMNS]
    customer_count, *moments = rfm_df.agg(
        F.count("*"), *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_cols)
    ).first()
    if not customer_count:
        return rfm_df.withColumn("segment", F.lit(0))

    scaled_features = F.array(
        *((x - mean) / (stddev or 1.0) for x, (mean, stddev) in zip(log_cols, moments))
    )
    features_df = rfm_df.withColumn("point", array_to_vector(scaled_features))
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=40,
        tol=0.01,
        featuresCol="point",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("point")
