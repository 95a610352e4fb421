"""Spark session setup, the cluster's shared scratch directory, and concurrent execution of independent jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from smeltery.files import Files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}

_MATERIALIZED_PATHS: ContextVar[list[str]] = ContextVar("materialized")


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults; ``conf`` adds jars, catalog and object-store settings."""
    return (
        SparkSession.builder.appName("smeltery")
        .config(map={**DEFAULT_CONF, **(conf or {})})
        .getOrCreate()
    )


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config as ``spark`` but its own in-memory catalog, as a new process would have."""
    sc = spark.sparkContext
    isolated_session = SparkSession(
        sc, spark._jvm.org.apache.spark.sql.classic.SparkSession(sc._jsc.sc(), {})
    )
    for key, value in spark.conf.getAll.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    return isolated_session


@contextmanager
def session_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor reaches and which outlives each of them.

    Only a single-machine session may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/smeltery/{uuid4().hex}"


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a scratch path as Parquet, with any writer ``options``, and read it back.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, it also gives
    the optimizer accurate size statistics, whereas estimates would grow with every loop iteration.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    _MATERIALIZED_PATHS.get([]).append(path)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_materialized(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the paths that ``materialize`` wrote within the block. Results must not read them afterwards."""
    paths, files = [], Files(spark)
    token = _MATERIALIZED_PATHS.set(paths)
    try:
        yield
    finally:
        _MATERIALIZED_PATHS.reset(token)
        for path in paths:
            files.remove_folder(path)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Run one Spark job per item, up to ``at_once`` concurrently, so that straggler tasks don't leave the cluster idle.

    Results preserve the order of ``items``. An exception is raised only after the running jobs have finished.
    """
    if at_once == 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(at_once) as pool:
        # Wrap the job per item, so that each thread gets its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
