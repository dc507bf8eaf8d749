"""Generated calendars: day spines, business days, zero-filled daily counts.

Calendars are bounded by their date range (a few thousand rows at most), so
they are the one side of a join that is always safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.labels import iso_weekday


def _date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value)).cast("date")


def date_spine(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when start > end."""
    s, e = _date(start), _date(end)
    days = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias(name))


def spine_between(bounds: DataFrame, start_col: str, end_col: str, name: str = "day") -> DataFrame:
    """Days between two date columns of every row of ``bounds`` (one calendar per row)."""
    s, e = F.col(start_col), F.col(end_col)
    return bounds.select("*", F.explode(F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).alias(name))


def month_days(month_start: Column) -> Column:
    """Number of days in the month starting at ``month_start``."""
    return F.dayofmonth(F.last_day(month_start)).cast("int")


def month_business_days(month_start: Column) -> Column:
    """Monday-to-Friday days of the month starting at ``month_start`` (holidays ignored).

    Closed form: four full weeks give 20 weekdays; each of the remaining 0-3
    days counts when it falls on Monday-Friday.
    """
    first_dow = F.weekday(month_start)  # Monday 0 .. Sunday 6
    extra = month_days(month_start) - 28
    counted = F.lit(0)
    for i in range(3):
        counted = counted + F.when((F.lit(i) < extra) & (((first_dow + i) % 7) < 5), 1).otherwise(0)
    return (F.lit(20) + counted).cast("int")


def with_iso_weekday(df: DataFrame, day_col: str, name: str = "iso_dow") -> DataFrame:
    """Add the ISO weekday (Monday 1 .. Sunday 7) of ``day_col``."""
    return df.withColumn(name, iso_weekday(day_col))


def zero_filled_counts(events: DataFrame, day_col: str, calendar: DataFrame, cal_col: str = "day", name: str = "n") -> DataFrame:
    """Count of ``events`` per calendar day, 0 on days without events.

    Events are counted per day first (a map-side combined aggregate), so the
    join to the calendar sees one row per day instead of every event.
    """
    counts = events.groupBy(F.col(day_col).alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    joined = F.broadcast(calendar).join(counts, F.col(cal_col) == F.col("_day"), "left")
    return joined.select(*[F.col(c) for c in calendar.columns], F.coalesce("_n", F.lit(0)).cast("bigint").alias(name))
