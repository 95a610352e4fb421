"""Shared helpers for keying documents, joining results back to them, and materializing intermediate tables.

A corpus is a DataFrame with ``doc_id``, ``text`` and any other columns. IDs may be null or duplicated,
so the document key combines the ID with a hash of the text. Rows with the same key are treated as one
document and get the same results.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.skew import estimated_bytes
from smeltery.session import materialize, session_conf

DOCUMENT_KEY = ["doc_id", "text_hash"]

_SMALL_BYTES_PER_CORE = 4 << 20
_LOW_FOOTPRINT_CONF = {
    # Upstream shuffle files are no longer needed once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker retains the memory allocated for the largest batch it has received.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and the text, replacing null text with an empty string."""
    return repartition_if_small(
        docs.select(
            F.col("doc_id").cast("long"),
            text_hash().alias("text_hash"),
            text_or_empty().alias("text"),
        )
    )


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Return a sort key that orders documents by ID, nulls last."""
    return F.struct(F.isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, *tiebreakers)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame so it is not processed by a single task. Return larger ones unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimated_bytes(rows) < cores * _SMALL_BYTES_PER_CORE
        else rows
    )


def stored(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Call ``materialize`` with settings that reduce executor disk and memory usage."""
    with session_conf(rows.sparkSession, _LOW_FOOTPRINT_CONF):
        return materialize(rows, options)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_name = _unique_column_name(rows)
    with_struct = rows.withColumn(temp_name, struct_col)
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_fields: Callable[[Column], Column],
    how: str = "left",
) -> DataFrame:
    """Join ``results`` on the document key and add the struct fields returned by ``build_fields`` as columns.

    ``build_fields`` receives the matching result row as a struct, or null if there is no match.
    """
    temp_name = _unique_column_name(docs)
    joined = docs.join(
        results.select(F.struct("*").alias(temp_name)),
        _document_join_condition(F.col(temp_name)),
        how,
    )
    return with_struct_fields(joined, build_fields(F.col(temp_name))).drop(temp_name)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in ``excluded_keys``."""
    return _join_on_document_key(docs, excluded_keys, "left_anti")


def select_distinct_documents(docs: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return one row per document whose key is in ``included_keys``."""
    temp_name = _unique_column_name(docs)
    return (
        _join_on_document_key(docs, included_keys, "left_semi")
        .withColumn(temp_name, text_hash())
        .dropDuplicates(["doc_id", temp_name])
        .drop(temp_name)
    )


def _join_on_document_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    temp_name = _unique_column_name(docs)
    return docs.join(
        keys.select(F.struct(*DOCUMENT_KEY).alias(temp_name)),
        _document_join_condition(F.col(temp_name)),
        how,
    )


def _document_join_condition(other: Column) -> Column:
    return F.col("doc_id").eqNullSafe(other["doc_id"]) & (
        text_hash() == other["text_hash"]
    )


def _unique_column_name(rows: DataFrame) -> str:
    existing_names = {column.lower() for column in rows.columns}
    name = "_found"
    while name in existing_names:
        name += "_"
    return name
