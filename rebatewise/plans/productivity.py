"""Analyst productivity against a monthly goal.

An analyst completes an item when they review a line item; each distinct
(line item, reviewer) pair counts once, on the day of its latest review.  The
monthly goal is the daily goal times the Monday-to-Friday days of the month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebatewise.functions.ordering import micros_between
from rebatewise.operators.calendars import month_business_days as business_days_in_month
from rebatewise.operators.calendars import month_days
from rebatewise.operators.goals import goal_attainment, percent_of_goal, period_throughput
from rebatewise.operators.order import sort_small
from rebatewise.plans.reviews import events, manual_attempts, pair_review_days
from rebatewise.sources.storage import checkpoint_root
from rebatewise.sources.tables import read_table

# The analytics team roster as (first name, last name); the last pair has no account.
TEAM_ROSTER = [
    ("Tamsel", "Quorrin"),
    ("Brivan", "Osterly"),
    ("Keldra", "Maunsey"),
    ("Odrin", "Palvecki"),
    ("Saphine", "Trelloway"),
    ("Jorvik", "Emberline"),
    ("Lunetta", "Gravosch"),
    ("Piers", "Wandelmo"),
    ("Caddy", "Rhoston"),
    ("Marro", "Fenwhistle"),
    ("Ysolde", "Brackwin"),
    ("Tobin", "Hallowmere"),
    ("Quill", "Nobody"),
]

DAILY_GOAL = 772


def resolve_roster(accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """Accounts whose first and last names equal a roster pair ignoring case (not trimmed).

    The roster is a short list of names, so it is broadcast; a pair without an
    account gives no row and two matching accounts give two rows.
    """
    cond = (F.lower(F.col("first_name")) == F.lower(F.col("roster_first"))) & (
        F.lower(F.col("last_name")) == F.lower(F.col("roster_last"))
    )
    return accounts.join(F.broadcast(roster), cond)


def roster_frame(spark: SparkSession, roster: list[tuple[str, str]]) -> DataFrame:
    """The roster as a two-column DataFrame of first and last names."""
    return spark.createDataFrame(roster, "roster_first string, roster_last string")


def roster_accounts(accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster pairs with their matching accounts, reviewer keys and display names."""
    matched = resolve_roster(accounts, roster)
    return matched.select(
        "roster_first",
        "roster_last",
        "user_id",
        F.col("user_id").cast("string").alias("reviewer_key"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("display_name"),
    )


def roster_account_resolution(
    spark: SparkSession, tables_dir: str, roster: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Map the analyst roster's names to system accounts, ignoring case."""
    return roster_accounts(read_table(spark, tables_dir, "user_accounts"), roster_frame(spark, roster or TEAM_ROSTER))


def productivity(
    review_events: DataFrame, accounts: DataFrame, roster: DataFrame, as_of: dt.date, daily_goal: int = DAILY_GOAL
) -> DataFrame:
    """Month-to-date items per rostered analyst against the monthly goal, sorted by analyst."""
    members = roster_accounts(accounts, roster)
    month_start = as_of.replace(day=1)
    # Only rostered reviewers matter: filter attempts to them (a broadcast semi
    # join on a roster-sized set) before the per-pair aggregate.
    member_ids = F.broadcast(members.select(F.col("user_id").alias("reviewer_id")).distinct())
    flat = review_events.select("line_item_id", "review_attempts")
    pairs = pair_review_days(flat, reviewers=member_ids)
    counts = period_throughput(pairs, "reviewer_id", "review_day", month_start, as_of, "_n")
    goal = F.lit(daily_goal) * business_days_in_month(F.lit(month_start))
    out = goal_attainment(members, counts, "user_id", "reviewer_id", "_n", goal)
    report = out.select(
        F.col("display_name").alias("analyst"),
        F.col("total").alias("mtd_total"),
        F.col("goal").alias("monthly_goal"),
        F.col("percent").alias("percent_to_goal"),
    )
    return sort_small(report, "analyst")


def analyst_productivity_mtd(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2025, 10, 20),
    daily_goal: int = DAILY_GOAL,
    roster: list[tuple[str, str]] | None = None,
) -> DataFrame:
    """Month-to-date reviewed items per rostered analyst against the monthly goal."""
    return productivity(
        read_table(spark, tables_dir, "review_events"),
        read_table(spark, tables_dir, "user_accounts"),
        roster_frame(spark, roster or TEAM_ROSTER),
        as_of,
        daily_goal,
    )


def monthly_attainment(review_events: DataFrame, accounts: DataFrame, daily_goal: int = DAILY_GOAL) -> DataFrame:
    """Items against goal for every account and every month with dated review pairs."""
    pairs = pair_review_days(review_events).withColumn("month", F.trunc("review_day", "month"))
    checkpoint_root(review_events.sparkSession)
    # Written once: the counts are read for the months and for the result.
    per_user = pairs.groupBy("reviewer_id", "month").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    # Months with activity: one per calendar month the data spans, so the list
    # is small; every account gets a row per month, idle accounts included.
    months = sorted(r["month"] for r in per_user.select("month").distinct().collect())
    grid = accounts.select("user_id", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>")).alias("month"))
    out = grid.join(per_user, (grid["user_id"] == per_user["reviewer_id"]) & (grid["month"] == per_user["month"]), "left")
    items = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    goal = (F.lit(daily_goal) * business_days_in_month(grid["month"])).cast("bigint")
    return out.select(
        "user_id",
        grid["month"].alias("month"),
        items.alias("items"),
        goal.alias("monthly_goal"),
        percent_of_goal(items, goal).alias("percent_to_goal"),
    )


def all_accounts_goal_attainment(spark: SparkSession, tables_dir: str, daily_goal: int = DAILY_GOAL) -> DataFrame:
    """Monthly reviewed items against goal for every account, for every month of activity."""
    return monthly_attainment(
        read_table(spark, tables_dir, "review_events"), read_table(spark, tables_dir, "user_accounts"), daily_goal
    )


def active_month_calendar(review_events: DataFrame) -> DataFrame:
    """Days and business days of every month with at least one review time."""
    times = review_events.select(F.explode(F.transform("review_attempts", lambda a: a["reviewed_at"])).alias("t"))
    months = times.where(F.col("t").isNotNull()).select(F.trunc(F.to_date("t"), "month").alias("month")).distinct()
    return months.select("month", month_days(F.col("month")).alias("days"), business_days_in_month(F.col("month")).alias("business_days"))


def month_business_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and Monday-to-Friday days of every month with review activity."""
    return active_month_calendar(read_table(spark, tables_dir, "review_events"))


# ---------------------------------------------------------------- working sessions


def work_sessions(review_events: DataFrame) -> DataFrame:
    """Sessions of manual reviews per reviewer; more than 30 minutes without a review end a session.

    Reviews in the same half hour always share a session.  So they are first counted per half hour, and only these counts
    are put in order: at most 48 rows a day, however many reviews a reviewer has.
    """
    reviews = manual_attempts(review_events).where(F.col("reviewer_id").isNotNull() & F.col("reviewed_at").isNotNull())
    items = reviews.groupBy("reviewer_id", F.window("reviewed_at", "30 minutes")["start"].alias("_slot"), "line_item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("reviewed_at").alias("_first"), F.max("reviewed_at").alias("_last")
    )
    slots = items.groupBy("reviewer_id", "_slot").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    in_order = Window.partitionBy("reviewer_id").orderBy("_slot")
    pause = micros_between(F.lag("_last").over(in_order), F.col("_first"))
    slots = slots.withColumn("_start", F.when(pause.isNull() | (pause > 30 * 60 * 1_000_000), F.col("_first")))
    slots = slots.select("reviewer_id", "_slot", F.last("_start", ignorenulls=True).over(in_order).alias("started_at"))
    sessions = items.join(slots, ["reviewer_id", "_slot"]).groupBy("reviewer_id", "started_at").agg(
        F.max("_last").alias("ended_at"), F.sum("_n").alias("reviews"), F.count_distinct("line_item_id").alias("line_items")
    )
    hours = micros_between(F.col("started_at"), F.col("ended_at")) / 3_600_000_000
    return sessions.withColumn("reviews_per_hour", F.when(hours > 0, (F.col("reviews") - 1) / hours))


def reviewer_work_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working sessions of each reviewer with reviews per active hour, to plan staffing on real pace."""
    return work_sessions(events(spark, tables_dir))
