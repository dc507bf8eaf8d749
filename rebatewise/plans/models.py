"""Learned models: a workload forecast and catalog suggestions for receipt line titles.

Both train on data that Spark first reduces with distributed aggregates: the
forecast on one row per day, the title model on one row per distinct title.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.labels import iso_weekday, weekday_name
from rebatewise.operators.calendars import date_spine
from rebatewise.operators.order import sort_small
from rebatewise.plans.workload import HORIZON_DAYS, LOOKBACK_DAYS, daily_incoming, forecast
from rebatewise.sources.storage import checkpoint_root
from rebatewise.sources.tables import read_table

# ---------------------------------------------------------------- workload forecast

_WEEKDAY_FEATURES = [f"dow_{d}" for d in range(2, 8)]


def _features(days: DataFrame, origin: dt.date) -> DataFrame:
    """Weekday indicators (Monday is the base level) and a trend in weeks since ``origin``."""
    dow = iso_weekday("day")
    cols = {f"dow_{d}": F.when(dow == d, 1.0).otherwise(0.0) for d in range(2, 8)}
    cols["trend"] = F.datediff("day", F.lit(origin)).cast("double") / 7.0
    return days.withColumns(cols)


def fit_daily_model(daily: DataFrame, origin: dt.date):
    """Poisson regression (log link) of daily counts on weekday and trend."""
    assembler = VectorAssembler(inputCols=_WEEKDAY_FEATURES + ["trend"], outputCol="features")
    train = assembler.transform(_features(daily, origin)).select("features", F.col("n").cast("double").alias("label"))
    glm = GeneralizedLinearRegression(family="poisson", link="log", maxIter=100, regParam=1e-4)
    return assembler, glm.fit(train)


def learned_forecast(review_events: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Daily incoming review items for ``horizon`` days from ``as_of``, from a model fit on all earlier days."""
    spark = review_events.sparkSession
    history = daily_incoming(review_events).where(F.col("day") < F.lit(as_of)).select("day", F.col("incoming").alias("n"))
    future = date_spine(spark, as_of, as_of + dt.timedelta(days=horizon - 1), "day")
    first = history.agg(F.min("day")).first()[0]
    if first is None:
        predicted = future.withColumn("prediction", F.lit(0.0))
    else:
        assembler, model = fit_daily_model(history, first)
        predicted = model.transform(assembler.transform(_features(future, first)))
    days = predicted.select(
        F.col("day").alias("date"),
        F.round("prediction", 0).cast("int").alias("forecast_value"),
        F.round("prediction", 2).alias("expected_items"),
        weekday_name(iso_weekday("day")).alias("weekday"),
        iso_weekday("day").alias("iso_dow"),
    )
    return sort_small(days, "date")


def learned_workload_forecast(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 11, 15), horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Thirty-day forecast of incoming review items from a trained Poisson model."""
    return learned_forecast(read_table(spark, tables_dir, "review_events"), as_of, horizon)


def forecast_holdout_errors(review_events: DataFrame, as_of: dt.date, holdout: int = 28) -> dict[str, float]:
    """Mean absolute error over the ``holdout`` days before ``as_of``: learned model vs weekday means.

    Both forecasters see only the days before the holdout window.
    """
    start = as_of - dt.timedelta(days=holdout)
    actual = daily_incoming(review_events).where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(as_of)))
    learned = learned_forecast(review_events, start, holdout)
    baseline = forecast(review_events, start, LOOKBACK_DAYS, holdout)
    out = {}
    for name, fc in (("learned", learned), ("weekday_means", baseline)):
        err = actual.join(fc, actual["day"] == fc["date"]).agg(
            F.avg(F.abs(F.col("incoming") - F.col("forecast_value"))).alias("mae")
        )
        out[name] = float(err.first()["mae"])
    return out


# ---------------------------------------------------------------- title -> catalog product


BANDS, BAND_HASHES = 20, 3
MARKS = 4  # words of 64 bits that outline a title's trigrams
NO_HALF = -1
ID_BITS = 43


def title_grams(title: str) -> Column:
    """The distinct character trigrams of a title's words; empty without letters or digits, NULL for NULL."""
    norm = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(title), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    grams = F.transform(F.sequence(F.lit(1), F.length(norm) - 2), lambda i: F.substring(norm, i, F.lit(3)))
    return F.when(F.length(norm) > 2, F.array_distinct(grams)).when(norm.isNotNull(), F.array().cast("array<string>"))


def _profiles(titles: DataFrame) -> DataFrame:
    """``n_grams``, ``bands`` and an outline of the trigrams (``mark0``, ...) of each distinct title; blank ones are left out.

    A band hashes the smallest trigram hashes under some seeds, which agree for similar titles.  Each trigram sets one bit
    of the outline.
    """
    gram = titles.distinct().select("title", F.explode(title_grams("title")).alias("gram"))
    gram = gram.withColumn("_bit", F.pmod(F.xxhash64("gram"), F.lit(64 * MARKS)).cast("int"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit") % 64)
    smallest = [F.min(F.xxhash64("gram", F.lit(seed))).alias(f"_min{seed}") for seed in range(BANDS * BAND_HASHES)]
    marks = [F.bit_or(F.when(F.floor(F.col("_bit") / 64) == i, bit).otherwise(0)).alias(f"mark{i}") for i in range(MARKS)]
    found = gram.groupBy("title").agg(F.count(F.lit(1)).cast("int").alias("n_grams"), *marks, *smallest)
    bands = [F.xxhash64(F.lit(b), *(f"_min{b * BAND_HASHES + k}" for k in range(BAND_HASHES))) for b in range(BANDS)]
    return found.select("title", "n_grams", *(f"mark{i}" for i in range(MARKS)), F.array(*bands).alias("bands"))


def _similarity(shared: Column) -> Column:
    return shared / (F.col("n_grams") + F.col("known_n_grams") - shared)


def _may_teach() -> Column:
    """Whether a title may learn from a known one: not within one half."""
    return (F.col("half") != F.col("known_half")) | (F.col("half") == NO_HALF)


def _met(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of titles that share a band, with ``most``: their similarity is at most that, by their outlines.

    A bit that only one title has set stands for at least one trigram that the other lacks.  The merge join keeps either
    side off the driver: exploded bands are much larger than Spark estimates.
    """

    def lacking(one: str, other: str) -> Column:
        bits = [F.bit_count(F.col(f"{one}mark{i}").bitwiseAND(F.bitwise_not(f"{other}mark{i}"))) for i in range(MARKS)]
        return sum(bits[1:], bits[0])

    columns = ["id", "half", "n_grams", *(f"mark{i}" for i in range(MARKS))]
    taught = known.select(F.explode("known_bands").alias("band"), *(f"known_{c}" for c in columns))
    asked = wanted.select(F.explode("bands").alias("band"), *columns, *(c for c in wanted.columns if c == "similarity"))
    shared = F.least(F.col("n_grams") - lacking("", "known_"), F.col("known_n_grams") - lacking("known_", ""))
    return asked.join(taught.hint("merge"), "band").where(_may_teach()).withColumn("most", _similarity(shared))


def _compared(pairs: DataFrame) -> DataFrame:
    """Adds the exact ``similarity`` to pairs of whole rows; those that share no band, met by equal ids only, are left out."""
    shared = F.size(F.array_intersect(title_grams("title"), title_grams("known_title")))
    met = pairs.where(_may_teach() & F.arrays_overlap("bands", "known_bands"))
    return met.withColumn("similarity", _similarity(shared))


def suggest_products(titles: DataFrame, confirmed: DataFrame) -> DataFrame:
    """(title, suggested_catalog_id, distance) for each distinct title of ``titles``.

    The suggestion is the product of the most similar title in ``confirmed``
    (title, product), by Jaccard distance of character trigrams.  Ties go to
    the product confirmed most often, then to the smallest id.  Similar titles
    meet in bands of MinHash values, so titles are not compared with all
    others, and every product can be suggested.  Titles like none before get NULL.
    """
    no_half = F.lit(None).cast("int")
    return suggest_from_other_half(titles.withColumn("half", no_half), confirmed.withColumn("half", no_half)).drop("half")


def suggest_from_other_half(titles: DataFrame, confirmed: DataFrame) -> DataFrame:
    """``suggest_products`` for (title, half), where a title in a half learns nothing from that half of ``confirmed``.

    Rows without a half learn from everything and teach everyone.

    Many titles can meet in a band, so pairs are first compared by short outlines of their trigrams.  The pair that looks
    best is compared exactly, and after it only those that could still be as similar.
    """
    checkpoint_root(titles.sparkSession)
    half = F.coalesce("half", F.lit(NO_HALF)).alias("half")
    asked = titles.select("title", half).distinct()
    votes = confirmed.groupBy("title", half, "product").agg(F.count(F.lit(1)).alias("n"))
    choice = F.min(F.struct((-F.col("n")).alias("votes"), F.col("product"))).alias("choice")
    profiles = _profiles(titles.select("title").union(confirmed.select("title"))).checkpoint()  # read by every step below
    row_id = F.xxhash64("title", "half")
    wanted = asked.join(profiles, "title").withColumn("id", row_id)
    known = votes.groupBy("title", "half").agg(choice).join(profiles, "title").withColumn("id", row_id)
    known = known.select(*(F.col(c).alias(f"known_{c}") for c in known.columns))

    short_id = F.col("known_id").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    rank = F.shiftleft(F.floor(F.col("most") * (1 << (62 - ID_BITS))), ID_BITS)
    likely = _met(wanted, known).groupBy("id").agg(F.max(rank.bitwiseOR(short_id)).alias("_likely"))
    likely = likely.withColumn("_short_id", F.col("_likely").bitwiseAND(F.lit((1 << ID_BITS) - 1)))
    first = _compared(wanted.join(likely, "id").join(known.withColumn("_short_id", short_id), "_short_id"))
    reached = first.groupBy("title", "half").agg(F.max("similarity").alias("similarity"))
    bounded = wanted.join(reached, ["title", "half"], "left")

    rivals = _met(bounded, known).where(F.col("most") >= F.coalesce("similarity", F.lit(0.0))).select("id", "known_id").distinct()
    pairs = _compared(rivals.join(wanted, "id").join(known, "known_id"))
    best = F.min(F.struct((1 - F.col("similarity")).alias("distance"), F.col("known_choice").alias("choice"))).alias("best")
    found = pairs.groupBy("title", "half").agg(best).select(
        F.col("title").alias("_title"),
        F.col("half").alias("_half"),
        F.col("best.choice.product").alias("suggested_catalog_id"),
        F.col("best.distance").alias("distance"),
    )
    joined = asked.join(found, (F.col("title") == F.col("_title")) & (F.col("half") == F.col("_half")), "left")
    return joined.select("title", F.nullif("half", F.lit(NO_HALF)).alias("half"), "suggested_catalog_id", "distance")


def title_catalog_match_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A catalog suggestion for every reviewed receipt line title, learned from the catalog and the other titles' products.

    Confirmed titles are never their own evidence: they are suggested a product from the catalog and the titles of the
    other half, so ``correct`` measures the model on titles it has not seen.  Titles without a product learn from all.
    """
    titles = read_table(spark, tables_dir, "reviewed_line_titles").select(
        "title_id", F.col("line_item_title").alias("title"), F.col("global_product_catalog_id").alias("actual_catalog_id")
    )
    catalog = read_table(spark, tables_dir, "product_catalog").select(
        F.col("manufacturer_product_name").alias("title"), F.col("product_uuid").alias("product")
    )
    half = F.when(F.col("actual_catalog_id").isNotNull(), F.pmod(F.xxhash64("title"), F.lit(2)).cast("int"))
    titles = titles.withColumn("half", half)
    confirmed = titles.where("actual_catalog_id is not null").select("title", F.col("actual_catalog_id").alias("product"), "half")
    suggested = suggest_from_other_half(titles, catalog.withColumn("half", F.lit(None).cast("int")).unionByName(confirmed))
    suggested = suggested.withColumnsRenamed({"title": "_title", "half": "_half"})
    same = F.col("title").eqNullSafe(F.col("_title")) & F.col("half").eqNullSafe(F.col("_half"))
    out = titles.join(suggested, same, "left").drop("half", "_title", "_half")
    return out.withColumn("correct", F.col("suggested_catalog_id") == F.col("actual_catalog_id"))
