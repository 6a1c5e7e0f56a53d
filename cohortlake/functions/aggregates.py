"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_agg, when

# 2**14 registers: at most 16 KiB, a standard error of 0.8%, and nearly exact at low cardinality.
SKETCH_PRECISION = 14


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's non-null values."""
    return hll_sketch_agg(column, SKETCH_PRECISION)
