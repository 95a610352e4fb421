"""The source interface used by the loader, and helpers for incremental reads."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.times import stamp
from smeltery.model import UPDATED_AT


class Source(Protocol):
    def tables(self) -> list[str]:
        """List the table names in the source schema."""

    def read(self, table: str, changed_after: datetime | None = None) -> DataFrame:
        """Read rows with ``updated_at`` strictly after ``changed_after``, or all rows if it is None."""

    def batch(
        self, table: str, changed_after: datetime | None = None
    ) -> DataFrame | None:
        """Return the result of ``read``, or None if it is empty."""
        return none_if_empty(self.read(table, changed_after))


def none_if_empty(df: DataFrame) -> DataFrame | None:
    return None if df.isEmpty() else df


def resolve_updated_at_column(df: DataFrame, table: str) -> str:
    """Return the name of the table's ``updated_at`` column, matched case-insensitively."""
    for name in df.columns:
        if name.lower() == UPDATED_AT:
            return name
    raise ValueError(
        f"{table} has no column {UPDATED_AT}, so its changes cannot be found"
    )


def filter_changed_rows(
    df: DataFrame, table: str, watermark: datetime | None
) -> DataFrame:
    """Keep rows updated after ``watermark``, if given. Comparing against a literal allows predicate pushdown."""
    return (
        df
        if watermark is None
        else df.where(F.col(resolve_updated_at_column(df, table)) > stamp(watermark))
    )
