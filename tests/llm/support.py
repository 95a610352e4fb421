"""Synthetic corpora and pure-Python reference implementations for testing the operators."""

from collections import Counter
from collections.abc import Hashable, Iterable
from random import Random
from string import ascii_lowercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "_found _FOUND_ text_hash node line kept spans kinds similarity bucket count level first".split()


def generate_text(seed: int, num_words: int = 40) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with an extra column for each conflicting name."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def query_duckdb_rows(query: str, data_dir: str, table: str) -> Counter:
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return Counter(connection.sql(query).fetchall())
