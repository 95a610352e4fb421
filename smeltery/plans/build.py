"""Silver and gold layer builds, and the end-to-end pipeline from source to gold."""

import logging
from collections.abc import Callable, Collection
from datetime import datetime, timedelta
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame

from smeltery.functions.times import format_timestamp
from smeltery.lake.releases import TableSnapshot
from smeltery.lake.warehouse import Warehouse
from smeltery.plans import gold, silver
from smeltery.plans.load import LoadResult, load_schema
from smeltery.quality import gate
from smeltery.session import run_concurrently
from smeltery.sources.base import Source
from smeltery.sources.bronze import Bronze

log = logging.getLogger(__name__)


class GoldTable(NamedTuple):
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


SILVER_TABLES = {
    "silver.silver_order_items": silver.order_items,
    "silver.silver_orders": silver.orders,
    "silver.silver_customers": silver.customers,
    "silver.silver_products": silver.products,
}
GOLD_TABLES = {
    "gold.gold_product_sales": GoldTable(
        gold.product_sales, ("silver.silver_products", "silver.silver_order_items")
    ),
    "gold.gold_customer_ltv": GoldTable(
        gold.customer_ltv, ("silver.silver_customers", "silver.silver_orders")
    ),
    "gold.gold_daily_sales_summary": GoldTable(
        gold.daily_sales_summary, ("silver.silver_orders",)
    ),
}
ALL_TABLES = (*SILVER_TABLES, *GOLD_TABLES)


def build_warehouse(
    warehouse: Warehouse,
    bronze: Bronze,
    *,
    tables: Collection[str] = ALL_TABLES,
    run_id: str | None = None,
    audit: bool = False,
) -> list[str]:
    """Build the silver tables from ``bronze``, then the gold tables from the published silver tables.

    Each table is replaced atomically, so readers never see a partial write. Rerunning an interrupted
    build with the same ``run_id`` skips the tables it already completed. With ``audit``, a table with
    duplicate keys fails the build and is not published. Returns the names of the tables written.
    """
    if unknown_tables := set(tables) - set(ALL_TABLES):
        raise ValueError(
            f"cannot build {sorted(unknown_tables)}; the tables are {list(ALL_TABLES)}"
        )
    run_id = run_id or uuid4().hex

    def build_table(name: str) -> str:
        if name in SILVER_TABLES:
            df = SILVER_TABLES[name](bronze)
        else:
            df = GOLD_TABLES[name].build(*map(warehouse.read, GOLD_TABLES[name].inputs))
        staged = warehouse.stage(name, df)
        if audit:
            _require_unique_key(warehouse, staged)
        warehouse.publish(staged, notes={"run_id": run_id})
        log.info("%s: built", name)
        return name

    warehouse.create_schemas("silver", "gold")
    completed = {
        name
        for name, table in warehouse.tables().items()
        if table.notes.get("run_id") == run_id
    }
    written = []
    for layer in (SILVER_TABLES, GOLD_TABLES):
        written += run_concurrently(
            warehouse.spark,
            build_table,
            [name for name in layer if name in set(tables) - completed],
        )
    return written


def run_source_to_gold(
    source: Source,
    warehouse: Warehouse,
    run_timestamp: datetime,
    *,
    look_back: timedelta | None = None,
    newest_versions: bool = False,
    audit: bool = False,
) -> list[LoadResult]:
    """Load all source tables, then build silver and gold only if every load succeeded.

    With ``newest_versions``, only the latest version of each id is used. An interrupted run resumes when
    rerun with the same ``run_timestamp``, and skips completed tables unless bronze has changed since.
    """
    results = load_schema(source, warehouse, run_timestamp, look_back=look_back)
    bronze_folders = sorted(
        folder
        for table in warehouse.layer("bronze").values()
        for folder in table.folders
    )
    run_id = uuid5(
        NAMESPACE_URL,
        f"{format_timestamp(run_timestamp)} {newest_versions} {bronze_folders}",
    ).hex
    bronze = Bronze.in_warehouse(warehouse)
    build_warehouse(
        warehouse,
        bronze.current() if newest_versions else bronze,
        run_id=run_id,
        audit=audit,
    )
    return results


def _require_unique_key(warehouse: Warehouse, staged: TableSnapshot) -> None:
    key = staged.schema.names[0]
    result = gate.audit(warehouse.read(staged), {"repeated": gate.unique(key)})
    if not result.passed:
        raise gate.AuditFailed(
            f"{staged.name} holds {result.violations['repeated']} values of {key} more than once"
        )
