"""Write-audit-publish: a table version is published only if the staged data passes its checks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.lake.warehouse import Warehouse
from smeltery.operators.frames import union_with_label

# A check aggregates a table to a single value: its violation count.
Check = Callable[[DataFrame], DataFrame]


class AuditFailed(RuntimeError):
    """Raised when a staged table fails its checks and is not published."""


def unique(key: str) -> Check:
    """Return a check that counts the ``key`` values appearing in more than one row."""
    return lambda df: _count_by_value(df, key).agg(F.count_if(F.col("count") > 1))


def not_null(column: str) -> Check:
    """Return a check that counts the rows where ``column`` is null."""
    return lambda df: df.agg(F.count_if(F.isnull(column)))


def references(column: str, parent_ids: DataFrame) -> Check:
    """Return a check that counts the rows whose non-null ``column`` is not in the distinct ``parent_ids``."""
    return (
        lambda df: _count_by_value(df, column)
        .join(parent_ids, column, "anti")
        .agg(F.zeroifnull(F.sum("count")))
    )


@dataclass(frozen=True)
class AuditResult:
    rows: int
    violations: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.violations.values())


def audit(df: DataFrame, checks: Mapping[str, Check]) -> AuditResult:
    """Count the rows and each check's violations in a single query."""
    metric_dfs = [df.agg(F.count("*")), *(check(df) for check in checks.values())]
    indexed_df = union_with_label(
        "position",
        {
            position: metric_df.toDF("value")
            for position, metric_df in enumerate(metric_dfs)
        },
    )
    row_count, *violations = (value for _, value in sorted(indexed_df.collect()))
    return AuditResult(row_count, dict(zip(checks, violations)))


def publish_if_valid(
    warehouse: Warehouse,
    name: str,
    candidate_df: DataFrame,
    checks: Mapping[str, Check],
) -> AuditResult:
    """Stage ``candidate_df`` and replace table ``name`` with it only if the staged files pass all checks."""
    staged = warehouse.stage(name, candidate_df)
    result = audit(warehouse.read(staged), checks)
    if result.passed:
        warehouse.publish(staged)
    return result


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.dropna(subset=column).groupBy(column).count()
