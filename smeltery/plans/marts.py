"""Incremental maintenance of the latest-version gold tables. Cost scales with the changes, not the full history.

Each mart stores the latest version of every fact and a ledger of net aggregates. When an order or item
changes, its old version is retracted and its new version is added. Only the gold rows for the affected
keys are then recomputed from the ledger.

A fact whose parent has not been loaded yet is recorded as a pending entry and excluded from the totals.
When the parent arrives, the entry moves to the ledger without rereading the fact.

All of these tables are range-partitioned by key, and an update reads only the affected partitions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.money import TOTAL_TYPE, total
from smeltery.lake.keyed import KeyedTable
from smeltery.lake.releases import TableSnapshot
from smeltery.lake.warehouse import STATE_LAYER, Warehouse
from smeltery.model import ITEM_ORDER, ORDER_CUSTOMER, PRIMARY_KEYS, ForeignKey
from smeltery.operators.lookup import prefilter_by_keys, semi_join
from smeltery.operators.skew import estimated_bytes
from smeltery.operators.versions import (
    SIGN_COLUMN,
    VERSION_ORDER,
    compute_version_changes,
)
from smeltery.plans import silver
from smeltery.plans.gold import with_avg_order_value
from smeltery.session import run_concurrently, materialize
from smeltery.sources.bronze import Bronze

# Entry columns that follow the mart's grain: the missing parent's ID (or null), the fact
# count, and the sum of the measure. The count and sum are negative for retractions.
WAITING_FOR = "waiting_for"
FACT_COUNT = "fact_count"
FACT_SUM = "fact_sum"


@dataclass(frozen=True)
class Mart:
    """Definition of how ``gold.<name>`` is derived from bronze.

    Rows of the ``facts`` table with a positive ``measure`` are counted and summed by ``grain``, whose
    first column is the gold table's key. If ``parent`` is set, a fact is included only once its parent
    has been loaded. ``summarise`` builds gold rows from ledger entries and the current rows of
    ``dimension``, the table that the key references.
    """

    name: str
    facts: str
    measure: str
    sum_type: str
    grain: tuple[str, ...]
    summarise: Callable[[DataFrame, Bronze], DataFrame]
    parent: ForeignKey | None = None
    dimension: str | None = None

    @property
    def table(self) -> str:
        return f"gold.{self.name}"

    @property
    def ledger(self) -> str:
        return f"{STATE_LAYER}.{self.name}_ledger"

    @property
    def versions(self) -> str:
        return f"{STATE_LAYER}.{self.name}_versions"

    @property
    def waiting(self) -> str:
        return f"{STATE_LAYER}.{self.name}_waiting"

    @property
    def key(self) -> str:
        return self.grain[0]

    @property
    def fact_columns(self) -> list[str]:
        """The columns of ``facts`` that the mart depends on."""
        foreign_key_columns = [self.parent.column] if self.parent else []
        return [
            PRIMARY_KEYS[self.facts],
            *foreign_key_columns,
            *self.grain,
            self.measure,
            *VERSION_ORDER,
        ]

    @property
    def lookups(self) -> list[str]:
        """The bronze tables that the mart reads besides ``facts``."""
        return [
            name
            for name in (self.parent and self.parent.parent, self.dimension)
            if name
        ]


def _aggregate_entries(entries: DataFrame, *grain: str) -> DataFrame:
    """Sum entries by ``grain``, dropping groups that net to zero."""
    totals = entries.groupBy(*grain).agg(
        *(F.sum(name).alias(name) for name in (FACT_COUNT, FACT_SUM))
    )
    return totals.where((F.col(FACT_COUNT) != 0) | (F.col(FACT_SUM) != 0))


def _summarise_daily_sales(entries: DataFrame, current: Bronze) -> DataFrame:
    daily_totals = _aggregate_entries(entries, "order_date")
    return with_avg_order_value(
        daily_totals.withColumnsRenamed(
            {FACT_COUNT: "total_orders", FACT_SUM: "total_sales"}
        )
    )


def _summarise_customer_ltv(entries: DataFrame, current: Bronze) -> DataFrame:
    """Compute lifetime value. The ledger is kept per customer and date because a min or max cannot be retracted."""
    customer_totals = (
        _aggregate_entries(entries, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            total(FACT_SUM).alias("total_spent"),
            F.sum(FACT_COUNT).alias("total_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("most_recent_order_date"),
        )
    )
    customer_names = silver.customers(current).select(
        "customer_id", F.col("cleaned_name").alias("customer_name")
    )
    return customer_names.join(customer_totals, "customer_id")


def _summarise_product_sales(entries: DataFrame, current: Bronze) -> DataFrame:
    """Compute product sales. The ledger stores quantity, not revenue, so repricing does not reread order items."""
    return (
        silver.products(current)
        .join(_aggregate_entries(entries, "product_id"), "product_id")
        .select(
            "product_id",
            F.col("cleaned_name").alias("product_name"),
            F.col(FACT_SUM).alias("total_quantity_sold"),
            (F.col(FACT_SUM) * F.col("price")).cast(TOTAL_TYPE).alias("total_revenue"),
        )
    )


DAILY_SALES = Mart(
    name="daily_sales",
    facts="orders",
    measure="amount",
    sum_type=TOTAL_TYPE,
    grain=("order_date",),
    summarise=_summarise_daily_sales,
    parent=ORDER_CUSTOMER,
)
CUSTOMER_LTV = Mart(
    name="customer_ltv",
    facts="orders",
    measure="amount",
    sum_type=TOTAL_TYPE,
    grain=("customer_id", "order_date"),
    summarise=_summarise_customer_ltv,
    dimension="customers",
)
PRODUCT_SALES = Mart(
    name="product_sales",
    facts="order_items",
    measure="quantity",
    sum_type="bigint",
    grain=("product_id",),
    summarise=_summarise_product_sales,
    parent=ITEM_ORDER,
    dimension="products",
)
MARTS = (DAILY_SALES, CUSTOMER_LTV, PRODUCT_SALES)


def stage_build(
    warehouse: Warehouse, mart: Mart, bronze: Bronze
) -> list[TableSnapshot]:
    """Stage a full build of the mart's tables. The caller must publish the returned snapshots together."""
    versions_table, ledger_table, pending_table, gold_table = _get_keyed_tables(
        warehouse, mart, warehouse.tables()
    )
    current = bronze.current()
    staged_versions = versions_table.stage_whole(
        current.table(mart.facts).select(mart.fact_columns)
    )
    facts = warehouse.read(staged_versions).withColumn(SIGN_COLUMN, F.lit(1))
    entries = materialize(
        _compute_net_entries(
            mart, _entries(mart, facts, bronze.with_tables(**{mart.facts: facts}))
        )
    )
    active_entries = _filter_active_entries(entries)
    writes = [
        partial(ledger_table.stage_whole, active_entries),
        partial(gold_table.stage_whole, mart.summarise(active_entries, current)),
    ]
    if mart.parent:
        writes.append(
            partial(pending_table.stage_whole, entries.dropna(subset=WAITING_FOR))
        )
    return [staged_versions, *run_concurrently(warehouse.spark, call, writes)]


def stage_update(
    warehouse: Warehouse,
    mart: Mart,
    snapshots: Mapping[str, TableSnapshot],
    new_facts: DataFrame,
    lookups: Bronze,
    new_lookup_rows: Mapping[str, DataFrame],
) -> list[TableSnapshot]:
    """Stage an incremental update that applies ``new_facts`` to the mart's tables in ``snapshots``.

    ``lookups`` holds the current state of the mart's other bronze tables, and ``new_lookup_rows`` holds
    their unprocessed rows. The caller must publish the returned snapshots together.
    """
    versions_table, ledger_table, pending_table, gold_table = _get_keyed_tables(
        warehouse, mart, snapshots
    )
    new_facts = new_facts.select(mart.fact_columns)
    foreign_key = mart.parent
    changes = materialize(
        compute_version_changes(
            versions_table.ranges_of(new_facts), new_facts, versions_table.key
        )
    )

    input_dfs = {mart.facts: changes}
    if foreign_key:
        input_dfs[foreign_key.parent] = prefilter_by_keys(
            lookups.table(foreign_key.parent), changes, foreign_key.column
        )
    entries = _entries(mart, changes, Bronze.of(**input_dfs))
    if foreign_key and foreign_key.parent in new_lookup_rows:
        parent_ids = new_lookup_rows[foreign_key.parent].select(
            F.col(foreign_key.column).alias(WAITING_FOR)
        )
        entries = entries.unionByName(
            _release_pending_entries(
                semi_join(pending_table.ranges_of(parent_ids), parent_ids, WAITING_FOR)
            )
        )
    entries = materialize(_compute_net_entries(mart, entries))

    active_entries = _filter_active_entries(entries)
    affected_keys = active_entries.select(mart.key)
    if mart.dimension in new_lookup_rows:
        affected_keys = affected_keys.union(
            new_lookup_rows[mart.dimension].select(mart.key)
        )
    ledger_entries = semi_join(
        ledger_table.ranges_of(affected_keys), affected_keys, mart.key
    ).unionByName(active_entries)
    filtered_lookups = Bronze(
        lambda name: prefilter_by_keys(lookups.table(name), affected_keys, mart.key)
    )

    def stage_merge(table: KeyedTable, new_entries: DataFrame) -> TableSnapshot:
        return table.stage_ranges(
            new_entries,
            lambda existing: _compute_net_entries(
                mart, existing.unionByName(new_entries)
            ),
        )

    latest_versions = changes.where(F.col(SIGN_COLUMN) > 0).drop(SIGN_COLUMN)
    writes = [
        partial(
            gold_table.stage_replacement,
            affected_keys,
            mart.summarise(ledger_entries, filtered_lookups.current()),
        ),
        partial(
            versions_table.stage_replacement,
            changes,
            latest_versions,
            growth=estimated_bytes(changes),
        ),
        partial(stage_merge, ledger_table, active_entries),
    ]
    if foreign_key:
        writes.append(
            partial(stage_merge, pending_table, entries.dropna(subset=WAITING_FOR))
        )
    return run_concurrently(warehouse.spark, call, writes)


def _get_keyed_tables(
    warehouse: Warehouse, mart: Mart, snapshots: Mapping[str, TableSnapshot]
) -> list[KeyedTable]:
    names = (mart.versions, mart.ledger, mart.waiting, mart.table)
    keys = (PRIMARY_KEYS[mart.facts], mart.key, WAITING_FOR, mart.key)
    return [
        KeyedTable(warehouse, name, key, snapshots.get(name))
        for name, key in zip(names, keys)
    ]


def _entries(mart: Mart, signed_facts: DataFrame, bronze: Bronze) -> DataFrame:
    """Build one entry per valid signed fact, marked as pending if its parent is not yet in ``bronze``."""
    facts = signed_facts.where(silver.is_positive(mart.measure))
    missing_parent_id = F.lit(None)
    if mart.parent:
        facts, is_parent_missing = bronze.flag_parent(
            facts.dropna(subset=mart.parent.column), mart.parent
        )
        missing_parent_id = F.when(is_parent_missing, F.col(mart.parent.column))
    return facts.select(
        *mart.grain,
        missing_parent_id.cast("bigint").alias(WAITING_FOR),
        F.col(SIGN_COLUMN).alias(FACT_COUNT),
        F.when(F.col(SIGN_COLUMN) > 0, F.col(mart.measure))
        .otherwise(-F.col(mart.measure))
        .alias(FACT_SUM),
    )


def _release_pending_entries(pending_entries: DataFrame) -> DataFrame:
    """Retract pending entries and re-emit them as active entries."""
    retractions = pending_entries.withColumns(
        {name: -F.col(name) for name in (FACT_COUNT, FACT_SUM)}
    )
    return retractions.unionByName(
        pending_entries.withColumn(WAITING_FOR, F.lit(None).cast("bigint"))
    )


def _filter_active_entries(entries: DataFrame) -> DataFrame:
    return entries.where(F.isnull(WAITING_FOR)).drop(WAITING_FOR)


def _compute_net_entries(mart: Mart, entries: DataFrame) -> DataFrame:
    grain = entries.drop(FACT_COUNT, FACT_SUM).columns
    return _aggregate_entries(entries, *grain).withColumn(
        FACT_SUM, F.col(FACT_SUM).cast(mart.sum_type)
    )
