"""Read a landing folder as a stream, and publish each micro-batch to the warehouse exactly once."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltery.lake.releases import PublishConflict, TableSnapshot
from smeltery.lake.upkeep import compact
from smeltery.lake.warehouse import Warehouse
from smeltery.session import freeing_materialized

MAX_BATCH_BYTES = 1 << 40
COMPACT_EVERY = 64
# By default Spark ignores files over a week older than the newest one, even if they have only just arrived.
MAX_FILE_AGE = "36500d"


def read_landing(
    spark: SparkSession, folder: str, columns: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` and its subfolders.

    A backlog is split into micro-batches of ``MAX_BATCH_BYTES``. No job's result depends on batch boundaries.
    """
    reader = spark.readStream.schema(columns).options(
        maxFileAge=MAX_FILE_AGE, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    return reader.parquet(folder, recursiveFileLookup=True)


@dataclass(frozen=True)
class Sink:
    """The target warehouse and trigger for the stream called ``name``.

    ``every`` is a trigger interval such as "1 minute". Without it, the query processes the available
    data and stops. A restart under the same name resumes from the checkpoint.
    """

    warehouse: Warehouse
    name: str
    every: str | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse.root}/_checkpoints/{self.warehouse.branch}/{self.name}"

    def start(
        self,
        stream_df: DataFrame,
        stage_batch: Callable[[DataFrame], list[TableSnapshot]],
    ) -> StreamingQuery:
        """Start a query that publishes the snapshots from ``stage_batch`` together with each micro-batch's id.

        After a crash Spark replays the last batch. The stored batch id shows whether it was already
        published, so each table receives it exactly once. Every ``COMPACT_EVERY`` batches the
        tables are compacted to keep small folders from accumulating.
        """
        spark_context = self.warehouse.spark.sparkContext

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_id_key = f"stream.{self.name}.{spark_context.getLocalProperty('sql.streaming.queryId')}"
            if any(
                int(table.notes.get(batch_id_key, -1)) >= batch_id
                for table in self.warehouse.tables().values()
            ):
                return
            with freeing_materialized(self.warehouse.spark):
                staged = stage_batch(batch_df)
            self.warehouse.publish(*staged, notes={batch_id_key: str(batch_id)})
            if (batch_id + 1) % COMPACT_EVERY == 0:
                for table in staged:
                    # On a conflict with a concurrent writer, defer compaction to the next cycle.
                    with suppress(PublishConflict):
                        compact(self.warehouse, table.name)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(publish_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()
