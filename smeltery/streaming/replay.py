"""Replay stored tables through a streaming job, to backfill it or to test checkpoint recovery."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.files import Files
from smeltery.functions.times import stamp
from smeltery.model import INGESTED_AT
from smeltery.session import new_scratch_path
from smeltery.streaming.sink import read_landing

NUM_DELIVERIES = 3


class ReplayFeed:
    """A file stream that replays ``df`` unchanged, as a sequence of deliveries to a landing folder.

    ``delivery_col`` gives each row's zero-based delivery index. By default rows are hash-partitioned,
    so the versions of a key arrive out of order.
    """

    def __init__(self, df: DataFrame, delivery_col: Column | None = None):
        spark = df.sparkSession
        scratch_path = new_scratch_path(df.sparkSession)
        self._files = Files(spark)
        self._waiting = f"{scratch_path}/waiting"
        self._landing = f"{scratch_path}/landing"
        if delivery_col is None:
            delivery_col = F.pmod(F.xxhash64(*df.columns), F.lit(NUM_DELIVERIES))
        df.withColumn("delivery", delivery_col).write.parquet(
            self._waiting, partitionBy="delivery"
        )
        self._no_rows = df.limit(0)
        self._files.make_folder(self._landing)
        self.stream = read_landing(spark, self._landing, df.schema)

    def deliver(self, index: int) -> None:
        partition_path = f"{self._waiting}/delivery={index}"
        if not self._files.exists(partition_path):
            self._no_rows.write.parquet(partition_path)
        self._files.move(partition_path, f"{self._landing}/{index}")


def assign_delivery_by_load_time(df: DataFrame) -> Column:
    """Return a delivery index column that splits the ingestion time range of ``df`` into equal intervals."""
    min_ts, max_ts = df.agg(F.min(INGESTED_AT), F.max(INGESTED_AT)).first()
    boundaries = (
        [
            min_ts + (max_ts - min_ts) * n / NUM_DELIVERIES
            for n in range(1, NUM_DELIVERIES)
        ]
        if min_ts
        else []
    )
    return sum(
        ((F.col(INGESTED_AT) > stamp(boundary)).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def replay(
    feeds: Sequence[ReplayFeed], start_query: Callable[[], StreamingQuery]
) -> None:
    """Run the query to completion after each delivery, so every restart resumes from the checkpoint."""
    for index in range(NUM_DELIVERIES):
        for feed in feeds:
            feed.deliver(index)
        start_query().awaitTermination()
