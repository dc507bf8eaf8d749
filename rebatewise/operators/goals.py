"""Throughput in a period and attainment against a goal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_throughput(df: DataFrame, actor: str, day_col: str, start: dt.date, end: dt.date, name: str = "items") -> DataFrame:
    """Rows per ``actor`` whose ``day_col`` lies in [start, end] (a combined count)."""
    in_period = df.where(F.col(day_col).between(F.lit(start), F.lit(end)))
    return in_period.groupBy(actor).agg(F.count(F.lit(1)).alias(name))


def percent_of_goal(items: Column, goal: Column) -> Column:
    """100 * items / goal rounded half up to 2 decimals as decimal(27,2); NULL for a zero goal.

    Integer arithmetic keeps the rounding exact: floor((20000 n + g) / 2g) is
    100 n / g in hundredths, rounded half up, for non-negative n and g.
    """
    hundredths = F.floor((F.lit(20000) * items + goal) / (F.lit(2) * goal))
    scaled = hundredths.cast("decimal(27,0)") / F.lit(100)
    return F.when(goal != 0, scaled.cast("decimal(27,2)")).otherwise(F.lit(None).cast("decimal(27,2)"))


def goal_attainment(
    members: DataFrame, counts: DataFrame, member_key: str, count_key: str, count_col: str, goal: Column
) -> DataFrame:
    """Every member with its count (0 when idle), the goal and the percent of goal.

    Adds ``total``, ``goal`` and ``percent`` to the member columns.
    """
    c = counts.select(F.col(count_key).alias("_ck"), F.col(count_col).alias("_n"))
    out = members.join(c, members[member_key] == F.col("_ck"), "left")
    total = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    goal = goal.cast("bigint")
    return out.select(
        *[members[m] for m in members.columns],
        total.alias("total"),
        goal.alias("goal"),
        percent_of_goal(total, goal).alias("percent"),
    )
