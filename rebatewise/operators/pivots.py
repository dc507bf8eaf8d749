"""Fixed-column cross tabs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_matrix(
    df: DataFrame,
    row: str | Column,
    col: str | Column,
    values: list,
    names: list[str] | None = None,
    total: str | None = "total",
    row_name: str | None = None,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Counts of ``df`` rows by ``row`` and by each listed value of ``col``.

    Every row value present in ``df`` gets a row, even when all its rows carry
    unlisted ``col`` values.  Cells are NULL when zero.  ``total`` sums the
    listed cells with NULL as 0, so unlisted values never enter it.

    ``extra`` adds further aggregates of the same grouping.

    One aggregation with conditional counts: no second pivot pass, no shuffle
    beyond the partial/final aggregate on the row key.
    """
    names = names or [str(v) for v in values]
    r = F.col(row) if isinstance(row, str) else row
    c = F.col(col) if isinstance(col, str) else col
    row_name = row_name or (row if isinstance(row, str) else "row")
    cells = [F.nullif(F.count_if(c == F.lit(v)), F.lit(0)).alias(n) for v, n in zip(values, names)]
    out = df.groupBy(r.alias(row_name)).agg(*cells, *(extra or []))
    if total:
        out = out.withColumn(total, sum((F.coalesce(F.col(n), F.lit(0)) for n in names), F.lit(0)).cast("bigint"))
    return out
