"""Row numbers and first rows within groups that may be very large.

A ranking window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends a
whole group to one task.  When one group holds a large share of all rows that
task becomes the job.  ``number_within`` instead range-partitions on
(group, order), so a hot group is spread over many tasks, numbers rows inside
each task, and adds the row counts of the group's earlier tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebatewise.functions.ordering import sort_struct
from rebatewise.sources.storage import checkpoint_root


def _sort_columns(order: list[tuple[str, str]]) -> list[Column]:
    cols = []
    for name, direction in order:
        c = F.col(name)
        if direction == "desc":
            cols.append(c.desc_nulls_last())
        elif direction == "asc_nulls_first":
            cols.append(c.asc_nulls_first())
        else:
            cols.append(c.asc_nulls_last())
    return cols


def number_within(
    df: DataFrame, group: str, order: list[tuple[str, str]], name: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``group`` under ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(group).asc_nulls_first()] + _sort_columns(order)
    placed = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # The placement is read twice below.  Range bounds come from sampling an
    # input whose order is not fixed, so a recomputation could place rows
    # differently; a reliable checkpoint pins one placement and cuts lineage.
    checkpoint_root(spark)
    placed = placed.checkpoint(eager=True)
    # Rows of one group are contiguous inside a task, so (first id, count) per
    # (group, task) locates them; the table has at most one row per task for
    # even the hottest group.
    spans = placed.groupBy(group, "_part").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        F.col(group).alias("_g"),
        F.col("_part").alias("_p"),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
    )
    joined = placed.join(spans, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
    seq = (F.col("_mid") - F.col("_first") + F.col("_before") + 1).cast("int")
    return joined.select(*df.columns, seq.alias(name))


def first_within(df: DataFrame, group: list[str], order: list[tuple[str, str]], carry: list[str]) -> DataFrame:
    """One row per group: the ``carry`` columns of its first row under ``order``.

    A map-side combined aggregate, so hot groups are reduced before the shuffle.
    """
    picked = F.min(F.struct(sort_struct(df, order).alias("_k"), F.struct(*carry).alias("_row")))
    return df.groupBy(*group).agg(picked.alias("_pick")).select(*group, "_pick._row.*")
