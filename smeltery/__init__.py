"""A bronze, silver and gold warehouse for retail transaction data, built with PySpark."""

from smeltery.lake.sql_session import SqlSession
from smeltery.lake.warehouse import Warehouse
from smeltery.plans.build import build_warehouse, run_source_to_gold
from smeltery.plans.catalog_layers import CatalogLayers
from smeltery.plans.load import load_schema, load_table
from smeltery.session import build_session
from smeltery.sources.bronze import Bronze
from smeltery.sources.folder import FolderSource
from smeltery.sources.sample import SampleSource

__all__ = [
    "Bronze",
    "CatalogLayers",
    "FolderSource",
    "SampleSource",
    "SqlSession",
    "Warehouse",
    "build_session",
    "build_warehouse",
    "load_schema",
    "load_table",
    "run_source_to_gold",
]
