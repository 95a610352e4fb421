"""Warehouse branches for testing loads and builds on real tables without affecting readers of main."""

from dataclasses import replace

from smeltery.lake.warehouse import Warehouse


def create_branch(warehouse: Warehouse, name: str) -> Warehouse:
    """Create a zero-copy branch that shares the current tables' data files."""
    branch = warehouse.on_branch(name)
    if branch.releases.latest():
        raise FileExistsError(f"branch {name} exists already")
    branch.publish(*warehouse.tables().values())
    return branch


def merge_branch(branch: Warehouse, into: Warehouse) -> list[str]:
    """Atomically publish all tables changed on the branch and return their names.

    If any of them has also changed in ``into`` since the branch was created, nothing is merged.
    """
    if not branch.releases.latest():
        raise LookupError(f"there is no branch {branch.branch}")
    base_tables = branch.releases.tables(1)
    changed_tables = {
        name: table
        for name, table in branch.tables().items()
        if table != base_tables.get(name)
    }
    into.publish(
        *(
            replace(table, base=base_tables.get(name))
            for name, table in changed_tables.items()
        )
    )
    return sorted(changed_tables)
