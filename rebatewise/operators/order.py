"""Ordering of small, bounded results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sort_small(df: DataFrame, *cols) -> DataFrame:
    """Sort a result whose size is bounded by design (status labels, roster members, forecast days).

    A global ``orderBy`` samples its input to plan range partitions, an extra
    job that buys nothing for a few dozen rows; moving them to one partition
    and sorting there gives the same order, and leaves the steps before parallel.  Use ``orderBy`` for results that grow with
    the data.
    """
    return df.repartition(1).sortWithinPartitions(*cols)
