"""Tests for the CLI and its settings file."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest

from smeltery.cli.analyses import ANALYSES, AnalysisInputs
from smeltery.cli.main import main
from smeltery.cli.streams import STREAMS
from smeltery.session import get_checkpoint_dir
from smeltery.settings import Settings, SettingsError
from smeltery.sources.bronze import copy_to_scratch_warehouse
from smeltery.sources.folder import read_listings
from tests.support import day, fetch_sql_rows, write_tables


@pytest.fixture
def smeltery(spark, small_dir, tmp_path, capsys):
    """Provide a CLI runner that returns stdout, using a new warehouse with the small dataset as its source."""
    settings_path = tmp_path / "smeltery.toml"
    settings_path.write_text(
        f'[warehouse]\nroot = "{tmp_path}/lake"\nprefix = "cli_{uuid4().hex}_"\n[source]\nfolder = "{small_dir}"\n'
    )

    def run(*args: str, status: int = 0) -> str:
        assert main(["--settings", str(settings_path), *args]) == status
        return capsys.readouterr().out

    return run


def test_end_to_end_from_source_to_sql_query(smeltery, small_dir):
    [(order_count, paid_order_count)] = fetch_sql_rows(
        "SELECT count(*), count(customer_id) FILTER (amount > 0) FROM src_orders",
        small_dir,
    )
    assert f"orders: loaded, {order_count} rows" in smeltery("run", "--newest-versions")
    assert f"|{paid_order_count} " in smeltery(
        "sql", "SELECT sum(total_orders) FROM gold_daily_sales_summary"
    )
    assert len(smeltery("tables").splitlines()) == 11
    assert "in_lifetime_value" in smeltery("analyse", "layer_totals")
    assert "rows rejected" in smeltery("quarantine")
    assert smeltery("refresh").count("built") == 3


def test_branch_load_can_be_merged_and_rolled_back(smeltery):
    smeltery("branch", "trial")
    smeltery(
        "--branch", "trial", "load", "--table", "products", "--stamp", "2025-07-01"
    )
    assert smeltery("tables") == ""
    assert smeltery("merge", "trial") == "bronze.products: merged\n"
    smeltery("remove-repeats", "products")
    assert smeltery("compact") == "bronze.products: 0 folders merged\n"
    smeltery("roll-back", "2025-07-01")
    assert smeltery("tables").endswith(": 0 rows\n")


def test_creates_and_populates_user_tables_and_rejects_existing_or_invalid_names(
    smeltery,
):
    smeltery("declare", "silver.notes", "id bigint, note string")
    smeltery(
        "sql", "SELECT * FROM range(3)", "--into", "silver.notes", "--mode", "append"
    )
    smeltery(
        "sql", "SELECT * FROM notes LIMIT 2", "--layer", "silver", "--into", "gold.test"
    )
    for rejected_name in ("gold.test", "gold.../elsewhere", "platinum.test"):
        with pytest.raises(SystemExit):
            smeltery("sql", "SELECT 1", "--into", rejected_name)
    assert [line.partition(" ")[2] for line in smeltery("tables").splitlines()] == [
        "(id,note): 2 rows",
        "(id,note): 3 rows",
    ]


def test_landed_files_are_ingested_once(smeltery, tmp_path_factory):
    landing_dir = write_tables(
        tmp_path_factory.mktemp("landing"),
        {"src_customers": [(1, None, None, None, None)]},
    )
    for _ in range(2):
        smeltery("ingest", "customers", landing_dir)
    assert smeltery("tables").endswith(": 1 rows\n")


def test_failed_table_load_sets_nonzero_exit_status(smeltery):
    output = smeltery("load", "--table", "missing", "--table", "products", status=1)
    assert "missing: failed" in output and "products: loaded" in output


def test_unknown_branch_is_rejected(smeltery):
    with pytest.raises(SystemExit):
        smeltery("--branch", "mian", "load")


def test_stream_updates_table_from_landing_dir(smeltery, tmp_path_factory):
    versions = [
        (1, name, None, None, None, day(load_day), day(load_day))
        for load_day, name in enumerate(["pot", "pan"])
    ]
    smeltery(
        "stream",
        "live_products",
        write_tables(tmp_path_factory.mktemp("landing"), {"bronze_products": versions}),
    )
    output = smeltery("sql", "--layer", "silver", "SELECT name FROM live_products")
    assert "pan" in output and "pot" not in output


@pytest.mark.parametrize("name", STREAMS)
def test_every_stream_starts_and_stops_on_empty_folders(
    smeltery, tmp_path_factory, name
):
    smeltery(
        "stream",
        name,
        *(str(tmp_path_factory.mktemp(table)) for table in STREAMS[name].tables),
    )


def test_adopt_preview_catch_up_and_restore_existing_data(smeltery, small_dir):
    smeltery("adopt", "products", f"{small_dir}/bronze_products.parquet")
    tables_before = smeltery("tables")
    assert smeltery("preview").count("last loaded never") == 3
    assert "products: loaded" in smeltery("load", "--catch-up", "--table", "products")
    assert smeltery("releases") == "1: bronze.products\n2: bronze.products\n"
    assert (
        smeltery("restore", "1") == "bronze.products: restored\n"
        and smeltery("tables") == tables_before
    )
    assert (
        len(smeltery("unused", "--keep-releases", "1", "--min-age", "0").splitlines())
        == 1
    )
    assert "rows deleted at the source" in smeltery("mark-deletes", "products")


@pytest.fixture(scope="module")
def empty_inputs(spark, empty_dir) -> AnalysisInputs:
    warehouse = copy_to_scratch_warehouse(spark, empty_dir, [])
    warehouse.replace("bronze.product_listings", read_listings(spark, empty_dir))
    return AnalysisInputs(
        warehouse,
        Settings({"root": warehouse.root}, {"folder": empty_dir}),
        date(2025, 6, 1),
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_every_analysis_can_be_planned_on_empty_warehouse(empty_inputs, name):
    assert ANALYSES[name](empty_inputs).columns


def test_example_settings_open_database_source(spark, monkeypatch):
    settings = Settings.load(Path(__file__).parents[1] / "smeltery.example.toml")
    for env_var in settings.source["environment"].values():
        # Dummy credentials.
        monkeypatch.setenv(env_var, "made-up")
    assert settings.open_source(spark).connections == 16


def test_spark_settings_accept_unquoted_keys(tmp_path):
    (tmp_path / "settings.toml").write_text(
        '[warehouse]\nroot = "lake"\n[spark]\nspark.sql.shuffle.partitions = 4\n'
    )
    assert Settings.load(tmp_path / "settings.toml").spark == {
        "spark.sql.shuffle.partitions": 4
    }


def test_unknown_setting_is_named_in_error(spark):
    with pytest.raises(SettingsError, match="conections"):
        Settings(
            {"root": "unused"},
            {"url": "jdbc:example", "schema": "shop", "conections": 2},
        ).open_source(spark)


def test_credentials_are_read_from_environment(spark, monkeypatch):
    source_config = {
        "url": "jdbc:example",
        "schema": "shop",
        "environment": {"password": "SHOP_DB_PASSWORD"},
    }
    settings = Settings({"root": "unused"}, source_config)
    with pytest.raises(SettingsError, match="SHOP_DB_PASSWORD"):
        settings.open_source(spark)
    # Dummy password.
    monkeypatch.setenv("SHOP_DB_PASSWORD", "made-up")
    assert settings.open_source(spark).options == {"password": "made-up"}


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
