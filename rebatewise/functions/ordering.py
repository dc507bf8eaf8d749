"""Sort keys that let an aggregate pick a row by a mixed-direction order.

``min(struct(k1, k2, ...))`` is a two-phase (map-side combined) aggregate, so it
picks the first row of every group without gathering a hot group in one task.
These helpers build the struct fields for "ascending, NULLs last" and
"descending, NULLs last" on any orderable column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType


def since_epoch(c: Column) -> Column:
    """Interval from 1970-01-01 to a wall-clock timestamp, independent of the session zone."""
    return c - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one wall-clock timestamp to another.

    ``timestamp_diff`` would convert both through the session zone and be an hour off around a clock change.
    """
    gap = end - start
    day, hour, minute, second = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    minutes = (day.cast("long") * 24 + hour) * 60 + minute
    return minutes * 60_000_000 + (second * 1_000_000).cast("long")


def _numeric_for_desc(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, TimestampNTZType):
        return since_epoch(c)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, DateType):
        return F.unix_date(c)
    return c


def asc_nulls_last(name: str) -> list[Column]:
    """Struct fields that sort ``name`` ascending with NULLs last."""
    c = F.col(name)
    return [c.isNull(), c]


def asc_nulls_first(name: str) -> list[Column]:
    """Struct fields that sort ``name`` ascending with NULLs first."""
    c = F.col(name)
    return [c.isNotNull(), c]


def desc_nulls_last(name: str, dtype: DataType) -> list[Column]:
    """Struct fields that sort a numeric, date or timestamp column descending, NULLs last."""
    c = F.col(name)
    return [c.isNull(), -_numeric_for_desc(c, dtype)]


def sort_struct(df, spec: list[tuple[str, str]]) -> Column:
    """A struct whose natural order is ``spec``: (column, 'asc' | 'desc' | 'asc_nulls_first')."""
    fields: list[Column] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for name, direction in spec:
        if direction == "desc":
            parts = desc_nulls_last(name, types[name])
        elif direction == "asc_nulls_first":
            parts = asc_nulls_first(name)
        else:
            parts = asc_nulls_last(name)
        fields.extend(parts)
    return F.struct(*[f.alias(f"k{i}") for i, f in enumerate(fields)])
