"""TOML settings for the warehouse location, the data source and extra Spark configuration."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from smeltery.lake.warehouse import MAIN_BRANCH, Warehouse
from smeltery.plans.catalog_layers import CatalogLayers
from smeltery.sources.base import Source
from smeltery.sources.bronze import Bronze
from smeltery.sources.folder import FolderSource
from smeltery.sources.jdbc import JdbcSource
from smeltery.sources.sample import SampleSource


class SettingsError(ValueError):
    """Raised when a setting is missing, invalid or unknown."""


@dataclass(frozen=True)
class Settings:
    """The settings file's sections. Each one except ``spark`` holds keyword arguments for the object it configures."""

    warehouse: Mapping[str, Any]
    source: Mapping[str, Any] = field(default_factory=dict, repr=False)
    bronze: Mapping[str, Any] = field(default_factory=dict)
    catalog: Mapping[str, Any] = field(default_factory=dict)
    spark: Mapping[str, Any] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str | Path) -> Settings:
        try:
            sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except tomllib.TOMLDecodeError as error:
            raise SettingsError(f"{path}: {error}") from None
        if "root" not in sections.get("warehouse", {}):
            raise SettingsError(f"{path} needs a [warehouse] section with a root")
        if unknown := set(sections) - {section.name for section in fields(cls)}:
            raise SettingsError(
                f"{path} has unknown sections: {', '.join(sorted(unknown))}"
            )
        return cls(**sections | {"spark": _flatten_keys(sections.get("spark", {}))})

    def open_warehouse(
        self, spark: SparkSession, branch: str = MAIN_BRANCH
    ) -> Warehouse:
        return _open_from_section(
            "warehouse", Warehouse, spark, {**self.warehouse, "branch": branch}
        )

    def open_bronze(self, warehouse: Warehouse) -> Bronze:
        """Open the external bronze schema if configured, falling back to the catalog and then the warehouse."""
        if self.bronze:
            return _open_from_section(
                "bronze", Bronze.in_catalog, warehouse.spark, self.bronze
            )
        return (
            self.open_catalog(warehouse.spark).bronze()
            if self.catalog
            else Bronze.in_warehouse(warehouse)
        )

    def open_catalog(self, spark: SparkSession) -> CatalogLayers:
        return _open_from_section("catalog", CatalogLayers, spark, self.catalog)

    def open_source(self, spark: SparkSession) -> Source:
        """Open a JDBC, folder or sample source, depending on whether ``url``, ``folder`` or ``scale`` is set."""
        if "url" in self.source:
            return _open_from_section(
                "source", JdbcSource, spark, _resolve_secrets(self.source)
            )
        if "folder" in self.source:
            return _open_from_section("source", FolderSource, spark, self.source)
        if "scale" in self.source:
            return _open_from_section("source", SampleSource, spark, self.source)
        raise SettingsError("the [source] section needs a url, a folder or a scale")


def _open_from_section(
    section: str, factory: Callable, spark: SparkSession, kwargs: Mapping[str, Any]
) -> Any:
    try:
        return factory(spark, **kwargs)
    except (TypeError, ValueError) as error:
        raise SettingsError(f"in [{section}]: {error}") from None


def _resolve_secrets(source_config: Mapping[str, Any]) -> dict[str, Any]:
    """Resolve ``environment``, which maps JDBC options such as credentials to environment variable names."""
    kwargs = dict(source_config)
    env_vars = kwargs.pop("environment", {})
    if missing := [name for name in env_vars.values() if name not in os.environ]:
        raise SettingsError(f"set the environment variables {', '.join(missing)}")
    secrets = {option: os.environ[name] for option, name in env_vars.items()}
    return kwargs | {"options": {**kwargs.get("options", {}), **secrets}}


def _flatten_keys(config: Mapping[str, Any], prefix: str = "") -> dict[str, Any]:
    """Flatten nested dicts into dotted Spark config keys, since TOML parses ``a.b`` as nested tables."""
    flat = {}
    for key, value in config.items():
        flat |= (
            _flatten_keys(value, f"{prefix}{key}.")
            if isinstance(value, dict)
            else {prefix + key: value}
        )
    return flat
