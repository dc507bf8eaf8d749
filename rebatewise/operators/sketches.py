"""Approximate distinct counts of fixed size per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers: a standard error under 1%, and exact counts for groups of up to about a hundred values.
LOG_REGISTERS = 14


def approx_distinct(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per ``keys``: estimated number of distinct non-NULL values of ``value``.

    One HyperLogLog sketch per group, merged across tasks, so a group with
    billions of rows costs the same as a small one.  NULL keys form their own
    group; a group without values counts 0.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, LOG_REGISTERS))
    return df.groupBy(*keys).agg(F.coalesce(estimate, F.lit(0)).cast("long").alias(name))
