"""Fault injection: crash a job mid-write to test reader isolation and recovery on restart."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.lake.releases import TableSnapshot
from smeltery.lake.warehouse import Warehouse
from smeltery.plans.load import load_schema
from smeltery.sources.base import Source


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers."""


class _FaultInjectingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, crash_table: str):
        super().__init__(warehouse.spark, **warehouse.settings)
        self._stop_in = crash_table

    def stage(
        self, table: str | TableSnapshot, df: DataFrame, **options
    ) -> TableSnapshot:
        if (table if isinstance(table, str) else table.name) != self._stop_in:
            return super().stage(table, df, **options)
        super().stage(table, df.sample(0.5, seed=0), **options)
        raise SimulatedCrash(self._stop_in)


def simulate_crash_during_write(
    warehouse: Warehouse, crash_table: str, job: Callable[[Warehouse], object]
) -> bool:
    """Run ``job`` and crash it after a partial write to the directory of ``crash_table``.

    The job gets its own warehouse instance, so only persisted state survives. Returns True if the
    crash was triggered, or False if the job never writes that table.
    """
    try:
        job(_FaultInjectingWarehouse(warehouse, crash_table))
    except SimulatedCrash:
        return True
    return False


def simulate_crash_during_load(
    source: Source, warehouse: Warehouse, run_timestamp: datetime
) -> bool:
    """Crash a load with customers and orders committed, order items partially written and products not started."""

    def load_sequentially(target: Warehouse) -> None:
        load_schema(
            source,
            target,
            run_timestamp,
            tables=["customers", "orders", "order_items", "products"],
            at_once=1,
        )

    return simulate_crash_during_write(
        warehouse, "bronze.order_items", load_sequentially
    )
