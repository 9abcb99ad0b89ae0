"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^15 registers: at most 32 KiB per sketch, and a standard error of about 0.6%.
HLL_PRECISION = 15


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, HLL_PRECISION)
