"""Monitor a bronze table's daily ingestion volume to detect duplicate or missing loads early."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.lake.releases import TableSnapshot
from smeltery.model import INGESTED_AT, UPDATED_AT
from smeltery.operators.frames import union_all
from smeltery.streaming.sink import Sink


def intake_table_name(table: str) -> str:
    return f"gold.{table}_intake"


def start_intake_monitor(
    stream_df: DataFrame, table: str, sink: Sink
) -> StreamingQuery:
    """Track the daily row count, null ``updated_at`` count and last load time in ``intake_table_name(table)``.

    Each micro-batch is added to the stored totals, so late-arriving rows are always counted. Dates with
    no load between the first and last load date get zero counts.
    """
    warehouse = sink.warehouse
    target_table = intake_table_name(table)

    def stage_batch(batch_df: DataFrame) -> list[TableSnapshot]:
        snapshot = warehouse.table(target_table)
        counts_df = batch_df.select(
            F.col(INGESTED_AT).cast("date").alias("load_date"),
            F.lit(1).alias("row_count"),
            F.isnull(UPDATED_AT).cast("int").alias("unstamped_rows"),
            F.col(INGESTED_AT).alias("last_load"),
        )
        daily_df = _aggregate_by_load_date(
            counts_df.unionByName(warehouse.read(snapshot)) if snapshot else counts_df
        )
        calendar_df = daily_df.select(
            F.explode(F.sequence(F.min("load_date"), F.max("load_date"))).alias(
                "load_date"
            )
        )
        return [
            warehouse.stage(
                snapshot or target_table,
                _aggregate_by_load_date(union_all([daily_df, calendar_df])),
            )
        ]

    return sink.start(stream_df, stage_batch)


def _aggregate_by_load_date(counts_df: DataFrame) -> DataFrame:
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("row_count", "unstamped_rows")
    )
    return counts_df.groupBy("load_date").agg(
        *sums, F.max("last_load").alias("last_load")
    )
