"""Fixed-size sketches for approximate distinct counts, which can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of about 0.8%.
SKETCH_LG_CONFIG_K = 14


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null values of an integer column into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, SKETCH_LG_CONFIG_K)
