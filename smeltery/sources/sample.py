"""A source of synthetic shop data, for trying out the warehouse or sizing a cluster without a database."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.times import stamp
from smeltery.model import CREATED_AT, PRIMARY_KEYS, SOURCE_SCHEMAS, TABLES, UPDATED_AT
from smeltery.sources.base import Source, filter_changed_rows

# Rows per table at scale 1.
TABLE_ROWS = {"customers": 400, "orders": 800, "products": 200, "order_items": 2000}
# Inclusive ranges for the generated values.
PRICE_RANGE_CENTS = (1_000, 10_000)
AMOUNT_RANGE_CENTS = (2_000, 50_000)
QUANTITY_RANGE = (1, 10)

START_DATE = datetime(2024, 1, 1)
HISTORY_DURATION = timedelta(days=365)
MAX_UPDATE_DELAY = timedelta(days=30)


@dataclass(frozen=True)
class SampleSource(Source):
    """A source that generates the shop's four tables with unique keys, unique emails and referential integrity.

    Values are derived deterministically from the row id and ``seed``, so repeated reads and task
    retries produce the same rows.
    """

    spark: SparkSession
    scale: float = 1
    seed: int = 0

    def tables(self) -> list[str]:
        return list(TABLES)

    def read(self, table: str, changed_after: datetime | None = None) -> DataFrame:
        one_second = F.lit(timedelta(seconds=1))
        num_rows = self._size(table)
        created_at = stamp(START_DATE) + one_second * F.floor(
            F.col("id") / num_rows * HISTORY_DURATION.total_seconds()
        )
        update_delay = one_second * self._drawn(
            UPDATED_AT, 0, int(MAX_UPDATE_DELAY.total_seconds())
        )
        column_exprs = {
            **{
                key: self._drawn(key, 1, self._size(parent))
                for parent, key in PRIMARY_KEYS.items()
            },
            PRIMARY_KEYS[table]: F.col("id"),
            "name": F.format_string(f"Sample {table.removesuffix('s')} %d", "id"),
            "email": F.format_string("customer%d@shop.example", "id"),
            "description": F.format_string(
                "A made-up article from shelf %d", self._drawn("shelf", 1, 50)
            ),
            "price": self._drawn("price", *PRICE_RANGE_CENTS) / 100,
            "order_date": created_at,
            "amount": self._drawn("amount", *AMOUNT_RANGE_CENTS) / 100,
            "quantity": self._drawn("quantity", *QUANTITY_RANGE),
            CREATED_AT: created_at,
            UPDATED_AT: created_at + update_delay,
        }
        schema = StructType.fromDDL(SOURCE_SCHEMAS[table])
        columns = (
            column_exprs[field.name].cast(field.dataType).alias(field.name)
            for field in schema
        )
        return filter_changed_rows(
            self.spark.range(1, num_rows + 1).select(*columns), table, changed_after
        )

    def _size(self, table: str) -> int:
        return max(1, round(TABLE_ROWS[table] * self.scale))

    def _drawn(self, salt: str, min_value: int, max_value: int) -> Column:
        return min_value + F.pmod(
            F.xxhash64(F.lit(self.seed), F.lit(salt), "id"),
            F.lit(max_value - min_value + 1),
        )
