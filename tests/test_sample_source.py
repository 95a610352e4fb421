"""Test that the sample source satisfies the real source's constraints and is deterministic."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.model import FOREIGN_KEYS, PRIMARY_KEYS, SOURCE_SCHEMAS
from smeltery.plans.build import run_source_to_gold
from smeltery.quality import gate
from smeltery.sources.sample import TABLE_ROWS, SampleSource
from tests.support import day, collect_row_counts


def test_tables_match_source_schemas_and_key_constraints(spark):
    source = SampleSource(spark, scale=0.5)
    for name, key in PRIMARY_KEYS.items():
        df = source.read(name)
        checks = {"key": gate.unique(key)}
        for fk in (fk for fk in FOREIGN_KEYS if fk.child == name):
            checks[fk.name] = gate.references(
                fk.column, source.read(fk.parent).select(fk.column)
            )
        assert gate.audit(df, checks) == gate.AuditResult(
            TABLE_ROWS[name] // 2, dict.fromkeys(checks, 0)
        )
        assert df.schema.toNullable() == StructType.fromDDL(SOURCE_SCHEMAS[name])


def test_seed_determines_generated_rows(spark):
    first, same_seed, other_seed = (
        collect_row_counts(SampleSource(spark, seed=seed).read("orders"))
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed


def test_source_to_gold_run_is_idempotent_and_counts_each_order_once(spark, warehouse):
    source = SampleSource(spark)
    run_source_to_gold(source, warehouse, day(100))
    release = warehouse.releases.latest()
    run_source_to_gold(source, warehouse, day(100))

    totals_df = warehouse.read("gold.gold_daily_sales_summary").agg(
        F.sum("total_orders"), F.sum("total_sales")
    )
    assert collect_row_counts(totals_df) == collect_row_counts(
        source.read("orders").agg(F.count("*"), F.sum("amount"))
    )
    assert warehouse.releases.latest() == release
