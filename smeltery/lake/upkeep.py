"""Storage maintenance: compact small folders and find unreferenced ones."""

import re
from dataclasses import replace
from datetime import timedelta

from smeltery.functions.times import utc_now
from smeltery.lake.warehouse import Warehouse

SMALL_FOLDER_BYTES = 1 << 30
# Matches the names of folders written by ``Warehouse.stage``.
STAGED_FOLDER_PATTERN = re.compile(r"v[0-9a-f]{12}")
# Matches the ``/column=value`` suffix of a partition path. Jobs overwrite these partitions individually.
PARTITION_SUFFIX_PATTERN = re.compile(r"/\w+=[^/]*$")


def compact(
    warehouse: Warehouse, name: str, smaller_than: int = SMALL_FOLDER_BYTES
) -> int:
    """Compact a table's small appended folders into one and return how many were merged. Rows are unchanged.

    The latest load keeps its own folder, which a restarted run uses to detect that the load has completed.
    """
    table = warehouse.require(name)
    latest_label = max(table.folders.values()) or None
    small_folders = {
        folder: label
        for folder, label in table.folders.items()
        if label != latest_label
        and not PARTITION_SUFFIX_PATTERN.search(folder)
        and warehouse.files.size(folder) < smaller_than
    }
    if len(small_folders) < 2:
        return 0
    retained_folders = {
        folder: label
        for folder, label in table.folders.items()
        if folder not in small_folders
    }
    compacted_df = warehouse.read(replace(table, folders=small_folders)).hint(
        "rebalance"
    )
    warehouse.publish(
        warehouse.stage(
            table, compacted_df, keep=replace(table, folders=retained_folders)
        )
    )
    return len(small_folders)


def find_unused_folders(
    warehouse: Warehouse,
    keep_releases: int = 100,
    min_age: timedelta = timedelta(days=7),
) -> list[str]:
    """List orphaned folders from replaced tables and interrupted jobs for an operator to remove. Deletes nothing.

    A folder is in use while any of a branch's last ``keep_releases`` releases references it. Folders
    newer than ``min_age`` are excluded because they may belong to a job that has not published yet.
    """
    if keep_releases < 1:
        raise ValueError("the live release is always kept")
    referenced_folders = set()
    for branch in map(warehouse.on_branch, warehouse.branches()):
        for release in branch.releases.recent(keep_releases):
            for table in branch.releases.tables(release).values():
                referenced_folders.update(
                    PARTITION_SUFFIX_PATTERN.sub("", folder) for folder in table.folders
                )

    files = warehouse.files
    retention_cutoff = utc_now() - min_age
    staged_folders = {
        f"{layer_path}/{table}/{folder}"
        for layer_path in warehouse.locations.values()
        for table in files.subfolders(layer_path)
        for folder in files.subfolders(f"{layer_path}/{table}")
        if STAGED_FOLDER_PATTERN.fullmatch(folder)
    }
    return sorted(
        folder
        for folder in staged_folders - referenced_folders
        if files.last_write(folder) <= retention_cutoff
    )
