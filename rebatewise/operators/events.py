"""Replayed events and nested attempt arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_replays(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one copy of rows that were delivered more than once.

    A replay repeats its event id and is identical in every column, so the
    exact duplicates are dropped with ``distinct()``.  Grouping on whole rows
    (the id included, so rows of different ids never merge) runs as a hash
    aggregate, where deduplicating on the id alone would need a sort-based
    ``first()`` over the nested columns.
    """
    if id_col not in df.columns:
        raise ValueError(f"{id_col} must be among the columns that are deduplicated")
    return df.distinct()


def flatten_attempts(
    df: DataFrame,
    array_col: str,
    keep: list[str],
    outer: bool = False,
    position: str | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    """One row per element of ``array_col`` with the ``keep`` columns of its row.

    ``outer=False`` drops rows whose array is NULL or empty; ``outer=True`` keeps
    them as one row of NULL fields.  ``position`` adds the 1-based position of
    the element.  ``fields`` limits the struct fields carried along, so the scan
    reads only those leaves of the nested column.
    """
    arr = F.col(array_col)
    if fields is not None:
        # Field arrays zipped back together: the scan can prune the other leaves.
        arr = F.arrays_zip(*[F.col(f"{array_col}.{f}").alias(f) for f in fields])
    if position is None:
        gen = F.explode_outer(arr) if outer else F.explode(arr)
        out = df.select(*keep, gen.alias("_attempt"))
    else:
        gen = F.posexplode_outer(arr) if outer else F.posexplode(arr)
        out = df.select(*keep, gen.alias("_pos", "_attempt"))
        out = out.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")
    return out.select("*", "_attempt.*").drop("_attempt")
