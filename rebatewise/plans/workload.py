"""Incoming human-review workload: daily counts, weekday profiles and forecasts.

An incoming item is a review event (replays once) with a creation time that
was placed manually (``bucket_placement_method`` exactly 'Manual') or sits in
the review bucket (``bucket_name`` exactly 'Review').  Events are counted per
day before anything is joined to a calendar, so joins see one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebatewise.functions.labels import iso_weekday, weekday_name
from rebatewise.operators.calendars import date_spine, spine_between, zero_filled_counts
from rebatewise.operators.events import drop_replays
from rebatewise.operators.order import sort_small
from rebatewise.plans.reviews import pair_review_days
from rebatewise.sources.tables import read_table

LOOKBACK_DAYS = 21
HORIZON_DAYS = 30


def _midnight(day: dt.date):
    """Start of ``day`` as a wall-clock timestamp (a date cast, independent of any time zone)."""
    return F.lit(day).cast("timestamp_ntz")


def incoming_events(review_events: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """(event_id, day) of incoming human-review events, optionally created in [start, end].

    The date bounds are plain comparisons on ``created_at`` so they reach the
    Parquet scan; replays are dropped after the filter, on the smaller input.
    """
    ev = review_events.select("event_id", "created_at", "bucket_placement_method", "bucket_name")
    ev = ev.where(F.col("created_at").isNotNull())
    if start is not None:
        ev = ev.where(F.col("created_at") >= _midnight(start))
    if end is not None:
        ev = ev.where(F.col("created_at") < _midnight(end + dt.timedelta(days=1)))
    ev = ev.where((F.col("bucket_placement_method") == "Manual") | (F.col("bucket_name") == "Review"))
    return drop_replays(ev.select("event_id", "created_at"), "event_id").select(
        "event_id", F.to_date("created_at").alias("day")
    )


def daily_incoming(review_events: DataFrame) -> DataFrame:
    """Zero-filled daily incoming counts from the first to the last creation day."""
    created = review_events.where(F.col("created_at").isNotNull()).select(F.to_date("created_at").alias("d"))
    bounds = created.agg(F.min("d").alias("_start"), F.max("d").alias("_end")).where(F.col("_start").isNotNull())
    calendar = spine_between(bounds, "_start", "_end", "day").select("day")
    counts = zero_filled_counts(incoming_events(review_events), "day", calendar, "day", "incoming")
    return counts.select("day", "incoming", iso_weekday("day").alias("iso_dow"))


def daily_incoming_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled daily count of incoming human-review events over the whole span of the data."""
    return daily_incoming(read_table(spark, tables_dir, "review_events"))


def weekday_means(review_events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days and mean daily incoming count per ISO weekday over [start, end], empty days as 0."""
    spark = review_events.sparkSession
    calendar = date_spine(spark, start, end, "day")
    daily = zero_filled_counts(incoming_events(review_events, start, end), "day", calendar, "day", "n")
    prof = daily.groupBy(iso_weekday("day").alias("iso_dow")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("n").alias("mean_incoming")
    )
    return prof.select("iso_dow", weekday_name("iso_dow").alias("weekday"), "days", "mean_incoming")


def weekday_profile(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 9, 1), end: dt.date = dt.date(2025, 11, 30)
) -> DataFrame:
    """Mean daily incoming human-review events per ISO weekday over a date range."""
    return weekday_means(read_table(spark, tables_dir, "review_events"), start, end)


def forecast(review_events: DataFrame, as_of: dt.date, lookback: int = LOOKBACK_DAYS, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast of daily incoming items for ``horizon`` days from ``as_of``.

    Each future day gets the mean count of its weekday over the ``lookback``
    days before ``as_of`` (empty days count as 0), rounded half up.
    """
    if lookback < 1 or horizon < 1:
        raise ValueError("lookback and horizon must be at least one day")
    spark = review_events.sparkSession
    profile = weekday_means(review_events, as_of - dt.timedelta(days=lookback), as_of - dt.timedelta(days=1))
    return project_profile(spark, profile, as_of, horizon)


def project_profile(spark: SparkSession, profile: DataFrame, start: dt.date, horizon: int) -> DataFrame:
    """Repeat a weekday profile (iso_dow, mean_incoming) over ``horizon`` days from ``start``.

    Each day gets its weekday's mean rounded half up, or 0 when the profile
    has no value for that weekday.  The profile has at most seven rows.
    """
    future = date_spine(spark, start, start + dt.timedelta(days=horizon - 1), "date").withColumn(
        "iso_dow", iso_weekday("date")
    )
    joined = future.join(F.broadcast(profile.select("iso_dow", "mean_incoming")), "iso_dow", "left")
    value = F.round(F.coalesce("mean_incoming", F.lit(0.0)), 0).cast("int")
    days = joined.select("date", value.alias("forecast_value"), weekday_name("iso_dow").alias("weekday"), "iso_dow")
    return sort_small(days, "date")


def weekday_workload_forecast(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2025, 11, 15),
    lookback: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Thirty-day forecast of incoming human-review items from weekday means of the last 21 days."""
    return forecast(read_table(spark, tables_dir, "review_events"), as_of, lookback, horizon)


# ---------------------------------------------------------------- staffing and backlog


def staffing_need(
    review_events: DataFrame, accounts: DataFrame, as_of: dt.date, lookback: int = LOOKBACK_DAYS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Analysts needed per forecast day: forecast items over the items one analyst completes a day.

    The per-analyst rate is measured on reviewers with a system account (people,
    not the automatic matcher) over the same lookback window as the forecast.
    """
    people = accounts.select(F.col("user_id").alias("reviewer_id"))
    humans = review_events.select(
        "line_item_id",
        F.filter("review_attempts", lambda a: a["reviewer_id"].isNotNull()).alias("review_attempts"),
    )
    # The rate is one number: bring it back as a literal instead of joining a one-row table.
    rate = analyst_day_rate_for(humans, people, as_of, lookback).first()["items_per_analyst_day"]
    fc = forecast(review_events, as_of, lookback, horizon)
    joined = fc.withColumn("items_per_analyst_day", F.lit(rate).cast("double"))
    need = F.when(
        F.col("items_per_analyst_day") > 0, F.ceil(F.col("forecast_value") / F.col("items_per_analyst_day"))
    ).cast("int")
    days = joined.select("date", "weekday", "forecast_value", "items_per_analyst_day", need.alias("analysts_needed"))
    return sort_small(days, "date")


def analyst_day_rate_for(review_events: DataFrame, people: DataFrame, as_of: dt.date, lookback: int) -> DataFrame:
    """Mean items one of ``people`` completes per active day over the lookback window (one row)."""
    start, end = as_of - dt.timedelta(days=lookback), as_of - dt.timedelta(days=1)
    per_day = (
        pair_review_days(review_events, reviewers=people)
        .where(F.col("review_day").between(F.lit(start), F.lit(end)))
        .groupBy("reviewer_id", "review_day")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return per_day.agg(F.avg("items").alias("items_per_analyst_day"))


def staffing_need_forecast(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 11, 15), lookback: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Analysts needed per day from the workload forecast and per-analyst throughput."""
    return staffing_need(
        read_table(spark, tables_dir, "review_events"), read_table(spark, tables_dir, "user_accounts"), as_of, lookback, horizon
    )


def backlog_projection(
    review_events: DataFrame, as_of: dt.date, lookback: int = LOOKBACK_DAYS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Projected backlog of line items awaiting review over the forecast horizon.

    * opening backlog: line items with an incoming event in the lookback window
      and no attempt reviewed before ``as_of``;
    * inflow: the weekday forecast;
    * completions: mean distinct line items reviewed per weekday over the
      lookback window (each item counted once per day).
    The backlog follows b(t) = max(0, b(t-1) + inflow(t) - completions(t)),
    evaluated in closed form with running sums over the horizon rows.
    """
    start = as_of - dt.timedelta(days=lookback)
    cutoff = _midnight(as_of)
    spark = review_events.sparkSession
    window_events = review_events.where(
        F.col("created_at").isNotNull()
        & (F.col("created_at") >= _midnight(start))
        & (F.col("created_at") < cutoff)
        & ((F.col("bucket_placement_method") == "Manual") | (F.col("bucket_name") == "Review"))
    )
    reviewed = F.exists("review_attempts", lambda a: a["reviewed_at"] < cutoff)
    per_item = window_events.groupBy("line_item_id").agg(F.max(F.coalesce(reviewed, F.lit(False))).alias("_done"))
    opening = per_item.agg(F.count_if(~F.col("_done")).alias("opening_backlog")).first()["opening_backlog"]

    times = review_events.select(
        "line_item_id", F.explode(F.transform("review_attempts", lambda a: a["reviewed_at"])).alias("t")
    ).where((F.col("t") >= _midnight(start)) & (F.col("t") < cutoff))
    done_daily = times.select("line_item_id", F.to_date("t").alias("day")).distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("done")
    )
    calendar = date_spine(spark, start, as_of - dt.timedelta(days=1), "day")
    filled = F.broadcast(calendar).join(done_daily, "day", "left").select(
        iso_weekday("day").alias("iso_dow"), F.coalesce("done", F.lit(0)).alias("done")
    )
    completions = filled.groupBy("iso_dow").agg(F.avg("done").alias("completions"))

    fc = forecast(review_events, as_of, lookback, horizon)
    rows = fc.join(F.broadcast(completions), "iso_dow", "left").withColumn("opening_backlog", F.lit(opening).cast("bigint"))
    rows = rows.withColumn("completions", F.coalesce("completions", F.lit(0.0)))
    # The horizon has a fixed, small number of rows; a single ordered window
    # over them is bounded by ``horizon``.
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("forecast_value") - F.col("completions")
    rows = rows.withColumn("_s", F.sum(net).over(w))
    rows = rows.withColumn("_min", F.min("_s").over(w))
    backlog = F.col("_s") + F.greatest(F.col("opening_backlog").cast("double"), -F.col("_min"))
    days = rows.select(
        "date",
        "weekday",
        F.col("forecast_value").alias("inflow"),
        F.round("completions", 2).alias("completions"),
        F.col("opening_backlog"),
        F.round(F.greatest(backlog, F.lit(0.0)), 1).alias("projected_backlog"),
    )
    return sort_small(days, "date")


def review_backlog_forecast(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 11, 15), lookback: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Projected backlog of items awaiting review from forecast inflow and observed completions."""
    return backlog_projection(read_table(spark, tables_dir, "review_events"), as_of, lookback, horizon)


# ---------------------------------------------------------------- observed backlog and forecast error


def daily_backlog(review_events: DataFrame) -> DataFrame:
    """Incoming events that arrived, were finished and still waited at the end of each day.

    An event is finished on the day of its earliest non-automatic attempt with a time, or on its arrival day if that is
    later.  Arrivals and finishes are counted per day first, so the running sum sees one row per calendar day.
    """
    incoming = review_events.where(
        F.col("created_at").isNotNull() & ((F.col("bucket_placement_method") == "Manual") | (F.col("bucket_name") == "Review"))
    )
    by_people = F.filter("review_attempts", lambda a: a["match_type"] != "Automatic")
    reviewed = F.array_min(F.transform(by_people, lambda a: a["reviewed_at"]))
    days = drop_replays(incoming.select("event_id", "created_at", reviewed.alias("reviewed_at")), "event_id").select(
        F.to_date("created_at").alias("arrival"), F.to_date("reviewed_at").alias("review")
    )
    finish = F.when(F.col("review").isNotNull(), F.greatest("arrival", "review"))
    moves = days.select(F.explode(F.array(
        F.struct(F.col("arrival").alias("day"), F.lit(1).alias("arrived"), F.lit(0).alias("finished")),
        F.struct(finish.alias("day"), F.lit(0).alias("arrived"), F.lit(1).alias("finished")),
    )).alias("move")).select("move.*").where(F.col("day").isNotNull())
    counts = moves.groupBy("day").agg(F.sum("arrived").alias("arrived"), F.sum("finished").alias("finished"))
    bounds = counts.agg(F.min("day").alias("_start"), F.max("day").alias("_end")).where(F.col("_start").isNotNull())
    calendar = spine_between(bounds, "_start", "_end", "day").select("day")
    filled = F.broadcast(calendar).join(counts, "day", "left").fillna(0, ["arrived", "finished"])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("day", "arrived", "finished", F.sum(F.col("arrived") - F.col("finished")).over(so_far).alias("waiting"))


def review_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events waiting for human review at the end of each day, with the day's arrivals and finishes."""
    return daily_backlog(read_table(spark, tables_dir, "review_events"))


def forecast_errors(daily: DataFrame, lookback_weeks: int = LOOKBACK_DAYS // 7, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Error of the weekday forecast from every start day that has its whole lookback and horizon in ``daily``.

    A forecast for a day is the mean of its weekday over the ``lookback_weeks`` weeks before the start day.  That mean
    depends only on the last such weekday before the start, so one sliding average per weekday gives the forecasts of
    all start days.  ``daily`` has one row (day, incoming) per calendar day without gaps.
    """
    same_weekday = Window.partitionBy(F.weekday("day")).orderBy("day").rowsBetween(1 - lookback_weeks, Window.currentRow)
    means = daily.select("day", F.round(F.avg("incoming").over(same_weekday), 0).cast("int").alias("expected"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    starts = span.select(F.explode(F.when(
        F.datediff("last", "first") + 1 >= 7 * lookback_weeks + horizon,
        F.sequence(F.date_add("first", 7 * lookback_weeks), F.date_sub("last", horizon - 1)),
    )).alias("as_of"))
    ahead = starts.select("as_of", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("ahead"))
    ahead = ahead.select(
        "as_of",
        F.date_add("as_of", F.col("ahead")).alias("day"),
        F.date_add("as_of", F.col("ahead") % 7 - 7).alias("last_known"),
    )
    known = means.withColumnRenamed("day", "last_known")
    days = ahead.join(F.broadcast(known), "last_known").join(F.broadcast(daily.select("day", "incoming")), "day")
    error = F.col("expected") - F.col("incoming")
    errors = days.groupBy("as_of").agg(
        F.sum("expected").alias("forecast_total"),
        F.sum("incoming").alias("actual_total"),
        F.sum(F.abs(error)).alias("_off"),
        F.min(F.struct((-F.abs(error)).alias("rank"), "day")).alias("_worst"),
    )
    return errors.select(
        "as_of",
        "forecast_total",
        "actual_total",
        ((F.col("forecast_total") - F.col("actual_total")) / F.lit(horizon)).alias("mean_error"),
        (F.col("_off") / F.lit(horizon)).alias("mean_abs_error"),
        F.col("_worst.day").alias("worst_day"),
    )


def workload_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the thirty-day weekday forecast, replayed for every past start day."""
    return forecast_errors(daily_incoming(read_table(spark, tables_dir, "review_events")))
