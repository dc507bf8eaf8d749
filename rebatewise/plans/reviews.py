"""Review event jobs: flattening attempts, review sequences, corrections, throughput.

``review_events`` holds one row per event with a nested array of the review
or match attempts made on a receipt line item.  About one percent of rows are
replays of an earlier event (same ``event_id``, identical row) and one stuck
line item can hold a large share of all events, so:

* counts deduplicate on ``event_id`` first (a shuffle on a near-unique key);
* results that only need a maximum or a distinct set skip that step;
* per line item work uses map-side combined aggregates or the range-partitioned
  numbering of ``operators.ranking``, never a window over a whole line item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.ordering import micros_between
from rebatewise.operators.events import drop_replays, flatten_attempts
from rebatewise.operators.ranking import first_within, number_within
from rebatewise.operators.sketches import approx_distinct
from rebatewise.sources.tables import read_table

ATTEMPT_FIELDS = ["reviewer_id", "reviewed_at", "matched_product_id", "match_type"]

# Order of non-automatic attempts within a line item: oldest first (NULL time
# first), then reviewer, product, type and event ascending with NULLs last, then
# position in the array.
REVIEW_ORDER = [
    ("reviewed_at", "asc_nulls_first"),
    ("reviewer_id", "asc"),
    ("matched_product_id", "asc"),
    ("match_type", "asc"),
    ("event_id", "asc"),
    ("attempt_index", "asc"),
]

CORRECTION_COLUMNS = [
    "line_item_id",
    "original_reviewer_id",
    "correcting_reviewer_id",
    "original_reviewed_at",
    "corrected_at",
    "corrected_product_id",
]


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw review events table."""
    return read_table(spark, tables_dir, "review_events")


def attempts(review_events: DataFrame, dedupe: bool = True, keep: list[str] | None = None) -> DataFrame:
    """One row per attempt with its event's columns and 1-based ``attempt_index``."""
    keep = keep or ["event_id", "line_item_id", "created_at"]
    source = drop_replays(review_events.select(*keep, "review_attempts"), "event_id") if dedupe else review_events
    return flatten_attempts(source, "review_attempts", keep, position="attempt_index", fields=ATTEMPT_FIELDS)


def review_attempts_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested review attempts flattened to one row per attempt."""
    return attempts(events(spark, tables_dir)).select(
        "event_id", "line_item_id", "created_at", "attempt_index", *ATTEMPT_FIELDS
    )


# ---------------------------------------------------------------- latest review per pair


def latest_per_pair(review_events: DataFrame) -> DataFrame:
    """Latest review time and attempt count of every (line item, reviewer) pair."""
    flat = attempts(review_events).where(F.col("reviewer_id").isNotNull())
    return flat.groupBy("line_item_id", "reviewer_id").agg(
        F.max("reviewed_at").alias("last_reviewed_at"), F.count(F.lit(1)).alias("review_count")
    )


def latest_review_per_item_reviewer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest review time of every (line item, reviewer) pair, with its day and attempt count."""
    pairs = latest_per_pair(events(spark, tables_dir))
    return pairs.select(
        "line_item_id",
        "reviewer_id",
        "last_reviewed_at",
        F.to_date("last_reviewed_at").alias("last_review_day"),
        "review_count",
    )


def pair_review_days(review_events: DataFrame, reviewers: DataFrame | None = None) -> DataFrame:
    """(line_item_id, reviewer_id, review_day) of every pair with a review time.

    Replays cannot change a maximum, so no deduplication pass is needed.
    ``reviewers`` (a frame with a ``reviewer_id`` column) restricts the pairs
    before the aggregate.
    """
    flat = flatten_attempts(
        review_events, "review_attempts", ["line_item_id"], fields=["reviewer_id", "reviewed_at"]
    ).where(F.col("reviewer_id").isNotNull())
    if reviewers is not None:
        flat = flat.join(reviewers, "reviewer_id", "left_semi")
    latest = flat.groupBy("line_item_id", "reviewer_id").agg(F.max("reviewed_at").alias("_last"))
    return latest.where(F.col("_last").isNotNull()).select(
        "line_item_id", "reviewer_id", F.to_date("_last").alias("review_day")
    )


def daily_throughput(review_events: DataFrame) -> DataFrame:
    """Pairs per reviewer per day of the pair's latest review."""
    return pair_review_days(review_events).groupBy("reviewer_id", "review_day").agg(F.count(F.lit(1)).alias("items"))


def reviewer_daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items completed per reviewer per day, each pair counted on the day of its latest review."""
    return daily_throughput(events(spark, tables_dir))


# ---------------------------------------------------------------- manual review sequences


def manual_attempts(review_events: DataFrame) -> DataFrame:
    """Attempts with a type other than exactly 'Automatic' (NULL types left out).

    Replays repeat an attempt with its event and position, so they are dropped after the filter, on fewer and flat rows.
    """
    flat = attempts(review_events, dedupe=False, keep=["event_id", "line_item_id"])
    return drop_replays(flat.where(F.col("match_type") != "Automatic"), "event_id")


def manual_sequence(review_events: DataFrame) -> DataFrame:
    """Non-automatic attempts numbered per line item, oldest first, with the first marked."""
    numbered = number_within(manual_attempts(review_events), "line_item_id", REVIEW_ORDER, name="seq")
    return numbered.select(
        "line_item_id", "event_id", "seq", (F.col("seq") == 1).alias("is_first"), *ATTEMPT_FIELDS
    )


def review_waits(review_events: DataFrame) -> DataFrame:
    """Per line item: its manual attempts and the hours between consecutive ones.

    Consecutive attempts are paired by joining sequence number k to k + 1 of
    the same item; (item, seq) is unique, so even the busiest item spreads
    over many tasks.  Pairs where either time is NULL have no wait.
    """
    seqs = manual_sequence(review_events).select("line_item_id", "seq", "reviewed_at")
    nxt = seqs.select(
        F.col("line_item_id").alias("_li"), (F.col("seq") - 1).alias("_prev"), F.col("reviewed_at").alias("_next_at")
    )
    pairs = seqs.join(nxt, (F.col("line_item_id") == F.col("_li")) & (F.col("seq") == F.col("_prev")), "left")
    hours = micros_between(F.col("reviewed_at"), F.col("_next_at")) / F.lit(3.6e9)
    return pairs.groupBy("line_item_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(hours).alias("waits"),
        F.max(hours).alias("max_wait_hours"),
        # Rounded so the mean does not depend on the order the waits are summed in.
        F.round(F.avg(hours), 6).alias("mean_wait_hours"),
    )


def manual_review_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between consecutive manual review attempts of each line item."""
    return review_waits(events(spark, tables_dir))


def handoffs(review_events: DataFrame, min_reviewers: int = 3) -> DataFrame:
    """Line items reviewed by at least ``min_reviewers`` distinct reviewers, in hand-off order.

    Each reviewer is placed by their first review of the item (time NULL last,
    ties by reviewer id).  The order list has one entry per distinct reviewer, so
    its size is bounded by the number of reviewers, not by the item's events.
    """
    flat = flatten_attempts(
        review_events, "review_attempts", ["line_item_id"], fields=["reviewer_id", "reviewed_at"]
    ).where(F.col("reviewer_id").isNotNull())
    firsts = flat.groupBy("line_item_id", "reviewer_id").agg(F.min("reviewed_at").alias("_first"))
    per_item = firsts.groupBy("line_item_id").agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.array_sort(
            F.collect_list(F.struct(F.col("_first").isNull().alias("n"), F.col("_first").alias("t"), F.col("reviewer_id").alias("r")))
        ).alias("_order"),
    )
    return per_item.where(F.col("reviewers") >= min_reviewers).select(
        "line_item_id", "reviewers", F.transform("_order", lambda x: x["r"]).alias("reviewer_order")
    )


def reviewer_handoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items that passed through three or more reviewers, with the order of hand-offs."""
    return handoffs(events(spark, tables_dir))


def manual_attempt_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line item's non-automatic attempts numbered oldest first, the first marked."""
    return manual_sequence(events(spark, tables_dir))


def original_reviews(kept: DataFrame) -> DataFrame:
    """The first non-automatic attempt of every line item (a combined aggregate)."""
    return first_within(kept, ["line_item_id"], REVIEW_ORDER, ["reviewer_id", "reviewed_at", "matched_product_id"])


def corrections_from(
    kept: DataFrame, originals: DataFrame, original_reviewer: int | None = None, with_ids: bool = False
) -> DataFrame:
    """Corrections given the kept attempts and their originals (see ``corrections``)."""
    unmatched = originals.where(F.col("matched_product_id").isNull() & F.col("reviewer_id").isNotNull())
    if original_reviewer is not None:
        unmatched = unmatched.where(F.col("reviewer_id") == F.lit(original_reviewer))
    unmatched = unmatched.select(
        F.col("line_item_id").alias("_li"),
        F.col("reviewer_id").alias("original_reviewer_id"),
        F.col("reviewed_at").alias("original_reviewed_at"),
    )
    # The original has no product and a later one has one, so a later attempt
    # can never be the original itself.
    later = kept.where(F.col("matched_product_id").isNotNull() & F.col("reviewer_id").isNotNull())
    joined = later.join(
        unmatched,
        (F.col("line_item_id") == F.col("_li")) & (F.col("reviewer_id") != F.col("original_reviewer_id")),
    )
    cols = [
        F.col("line_item_id"),
        F.col("original_reviewer_id"),
        F.col("reviewer_id").alias("correcting_reviewer_id"),
        F.col("original_reviewed_at"),
        F.col("reviewed_at").alias("corrected_at"),
        F.col("matched_product_id").alias("corrected_product_id"),
    ]
    if with_ids:
        cols += [F.col("event_id"), F.col("attempt_index")]
    return joined.select(*cols)


def corrections(review_events: DataFrame, original_reviewer: int | None = None, with_ids: bool = False) -> DataFrame:
    """Later attempts that chose a product where the original reviewer chose none.

    One row per qualifying later attempt; identical attempts from different
    events stay separate.  ``with_ids`` keeps the later attempt's event_id and
    attempt_index, which identify each row.
    """
    kept = manual_attempts(review_events)
    return corrections_from(kept, original_reviews(kept), original_reviewer, with_ids)


def review_corrections_all_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every missed match: an original manual review without a product later matched by someone else."""
    return corrections(events(spark, tables_dir))


def labeling_accuracy_audit(spark: SparkSession, tables_dir: str, reviewer_id: int = 100103) -> DataFrame:
    """Items ``reviewer_id`` left unmatched on the first manual review and another reviewer
    later matched; newest correction first."""
    return corrections(events(spark, tables_dir), original_reviewer=reviewer_id).orderBy(F.col("corrected_at").desc())


def _outcomes(originals: DataFrame, corr: DataFrame) -> DataFrame:
    corrected_items = corr.select(F.col("line_item_id").alias("_li")).distinct().withColumn("_corrected", F.lit(1))
    flagged = originals.where(F.col("reviewer_id").isNotNull()).join(
        corrected_items, F.col("line_item_id") == F.col("_li"), "left"
    )
    return flagged.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("originals"),
        F.count_if(F.col("matched_product_id").isNull()).alias("unmatched"),
        F.count_if(F.col("matched_product_id").isNull() & F.col("_corrected").isNotNull()).alias("corrected"),
    )


def first_pass_outcomes(review_events: DataFrame) -> DataFrame:
    """Per reviewer: original manual reviews, those left unmatched, and those later corrected."""
    kept = manual_attempts(review_events)
    originals = original_reviews(kept)
    return _outcomes(originals, corrections_from(kept, originals))


def quality_trend(review_events: DataFrame) -> DataFrame:
    """Per reviewer and week of the original review: originals, those left unmatched, and missed matches.

    The week is the Monday of the original review's date; originals without a
    review time have no week and are left out.  missed_rate = missed / originals.
    """
    kept = manual_attempts(review_events)
    all_originals = original_reviews(kept)
    originals = all_originals.where(F.col("reviewer_id").isNotNull() & F.col("reviewed_at").isNotNull())
    corrected_items = (
        corrections_from(kept, all_originals)
        .select(F.col("line_item_id").alias("_li"))
        .distinct()
        .withColumn("_corrected", F.lit(1))
    )
    flagged = originals.join(corrected_items, F.col("line_item_id") == F.col("_li"), "left")
    week = F.date_trunc("week", F.to_date("reviewed_at")).cast("date")
    out = flagged.groupBy("reviewer_id", week.alias("week")).agg(
        F.count(F.lit(1)).alias("originals"),
        F.count_if(F.col("matched_product_id").isNull()).alias("unmatched"),
        F.count_if(F.col("matched_product_id").isNull() & F.col("_corrected").isNotNull()).alias("missed"),
    )
    return out.withColumn("missed_rate", F.col("missed") / F.col("originals"))


def reviewer_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly missed-match rate per reviewer, to see whether coaching changes accuracy."""
    return quality_trend(events(spark, tables_dir))


def reviewer_first_pass_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: original manual reviews, how many left the item unmatched, how many of those were corrected."""
    return first_pass_outcomes(events(spark, tables_dir))


def accuracy_kpi(review_events: DataFrame) -> DataFrame:
    """Coaching KPI per reviewer built on missed matches later corrected by others.

    accuracy = 1 - missed_matches / first_reviews, where a missed match is an
    original review left without a product that another reviewer later matched.
    corrections_made counts the reviewer's own corrections of others' misses.
    """
    kept = manual_attempts(review_events)
    originals = original_reviews(kept)
    corr = corrections_from(kept, originals)
    outcomes = _outcomes(originals, corr)
    made = corr.groupBy(F.col("correcting_reviewer_id").alias("reviewer_id")).agg(
        F.count(F.lit(1)).alias("corrections_made")
    )
    joined = outcomes.join(made, "reviewer_id", "full")
    first = F.coalesce("originals", F.lit(0))
    missed = F.coalesce("corrected", F.lit(0))
    return joined.select(
        "reviewer_id",
        first.alias("first_reviews"),
        F.coalesce("unmatched", F.lit(0)).alias("left_unmatched"),
        missed.alias("missed_matches"),
        F.coalesce("corrections_made", F.lit(0)).alias("corrections_made"),
        F.when(first > 0, F.lit(1.0) - missed / first).alias("accuracy"),
    )


def reviewer_accuracy_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy score per reviewer for coaching (see ``accuracy_kpi``)."""
    return accuracy_kpi(events(spark, tables_dir))


def sample_corrections(review_events: DataFrame, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """Reproducible Bernoulli sample of the corrections.

    Each row is kept when a seeded hash of its identity (including the later
    attempt's event and position) falls under ``fraction``; the decision does
    not depend on partitioning or row order, so reruns return the same sample.
    """
    rows = corrections(review_events, with_ids=True)
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return rows.where(u < F.lit(fraction)).select(*CORRECTION_COLUMNS)


def sample_audit_corrections(spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """A reproducible 5% random sample of all corrections for manual quality review."""
    return sample_corrections(events(spark, tables_dir), fraction, seed)


# ---------------------------------------------------------------- latency and load


def first_review_times(review_events: DataFrame) -> DataFrame:
    """Per distinct event: created_at and its earliest attempt review time."""
    first = F.array_min(F.transform("review_attempts", lambda a: a["reviewed_at"]))
    rows = review_events.select("event_id", "created_at", first.alias("first_reviewed_at"))
    rows = rows.where(F.col("created_at").isNotNull() & F.col("first_reviewed_at").isNotNull())
    return drop_replays(rows, "event_id")


def latencies(review_events: DataFrame) -> DataFrame:
    """Whole seconds from creation to first review per event, truncated toward zero."""
    times = first_review_times(review_events)
    micros = micros_between(F.col("created_at"), F.col("first_reviewed_at"))
    # Integer division truncates toward zero, so a review before creation gives a negative latency.
    seconds = F.expr("micros div 1000000")
    return times.withColumn("micros", micros).select(
        "event_id",
        F.to_date("created_at").alias("created_day"),
        "first_reviewed_at",
        seconds.cast("bigint").alias("latency_seconds"),
    )


def first_review_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each event's creation to its first review."""
    return latencies(events(spark, tables_dir))


def latency_quantiles(review_events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of first-review latency per creation week.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so a busy week never gathers its latencies in one place; the
    rank error is at most 1/accuracy of the week's events.
    """
    lat = latencies(review_events)
    q = F.percentile_approx("latency_seconds", [0.5, 0.95], accuracy)
    out = lat.groupBy(F.date_trunc("week", "created_day").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q")
    )
    return out.select("week", "events", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))


def approx_review_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile first-review latency per creation week."""
    return latency_quantiles(events(spark, tables_dir))


def review_load(review_events: DataFrame) -> DataFrame:
    """Per line item: events, attempts, distinct reviewers, creation range and whether any attempt matched."""
    distinct = drop_replays(review_events, "event_id")
    per_item = distinct.groupBy("line_item_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.greatest(F.coalesce(F.size("review_attempts"), F.lit(0)), F.lit(0)).cast("bigint")).alias("_attempts"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.max(F.coalesce(F.exists("review_attempts", lambda a: a["matched_product_id"].isNotNull()), F.lit(False))).alias(
            "matched"
        ),
    )
    reviewers = (
        flatten_attempts(review_events, "review_attempts", ["line_item_id"], fields=["reviewer_id"])
        .where(F.col("reviewer_id").isNotNull())
        .groupBy("line_item_id")
        .agg(F.count_distinct("reviewer_id").alias("reviewers"))
    )
    joined = per_item.join(reviewers, "line_item_id", "left")
    return joined.select(
        "line_item_id",
        "events",
        F.greatest(F.col("_attempts"), F.lit(0)).alias("attempts"),
        F.coalesce("reviewers", F.lit(0)).alias("reviewers"),
        "first_created_at",
        "last_created_at",
        "matched",
    )


def line_item_review_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, attempts and reviewers per line item, exposing stuck items."""
    return review_load(events(spark, tables_dir))


def match_type_share(review_events: DataFrame) -> DataFrame:
    """Per review day: attempts, automatic, manual, other and the automatic share."""
    flat = attempts(review_events, keep=["event_id"]).where(F.col("reviewed_at").isNotNull())
    t = F.col("match_type")
    daily = flat.groupBy(F.to_date("reviewed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(t == "Automatic").alias("automatic"),
        F.count_if(F.lower(t) == "manual").alias("manual"),
    )
    return daily.select(
        "day",
        "attempts",
        "automatic",
        "manual",
        (F.col("attempts") - F.col("automatic") - F.col("manual")).alias("other"),
        (F.col("automatic") / F.col("attempts")).alias("automatic_share"),
    )


def daily_match_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review day, the share of attempts that were automatic versus manual."""
    return match_type_share(events(spark, tables_dir))


# ---------------------------------------------------------------- replays


def replayed_ids(df: DataFrame, id_col: str, source: str) -> DataFrame:
    """Ids delivered more than once, with their copy count and whether all copies are equal.

    Only ids with several rows are compared column by column, so the costly
    whole-row distinct runs on the replays alone.
    """
    counts = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    dup_rows = df.join(counts.select(id_col), id_col, "left_semi")
    variants = dup_rows.groupBy(id_col).agg(F.count_distinct(F.struct(*df.columns)).alias("_variants"))
    out = counts.join(variants, id_col)
    return out.select(
        F.lit(source).alias("source"), F.col(id_col).alias("id"), "copies", (F.col("_variants") == 1).alias("identical")
    )


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review event ids and match document ids delivered more than once."""
    review = replayed_ids(events(spark, tables_dir), "event_id", "review")
    match = replayed_ids(read_table(spark, tables_dir, "product_match_events"), "document_id", "match")
    return review.unionByName(match)


# ---------------------------------------------------------------- approximate distinct counts


def monthly_distinct_items(review_events: DataFrame) -> DataFrame:
    """Approximate distinct line items per reviewer and month (exact for small counts)."""
    flat = flatten_attempts(
        review_events, "review_attempts", ["line_item_id"], fields=["reviewer_id", "reviewed_at"]
    ).where(F.col("reviewer_id").isNotNull() & F.col("reviewed_at").isNotNull())
    flat = flat.select("reviewer_id", F.trunc(F.to_date("reviewed_at"), "month").alias("month"), "line_item_id")
    return approx_distinct(flat, ["reviewer_id", "month"], "line_item_id", "approx_items")


def approx_reviewer_monthly_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct line items touched per reviewer per month."""
    return monthly_distinct_items(events(spark, tables_dir))


# ---------------------------------------------------------------- agreement between reviewers


def reviewer_choices(review_events: DataFrame) -> DataFrame:
    """Each reviewer's latest non-automatic choice for a line item; a NULL product means that none fits.

    Attempts without a time come first, and of attempts at the same time the lowest product counts.  The latest
    attempt does not depend on replays.
    """
    flat = flatten_attempts(review_events, "review_attempts", ["line_item_id"], fields=ATTEMPT_FIELDS)
    kept = flat.where(F.col("reviewer_id").isNotNull() & (F.col("match_type") != "Automatic"))
    order = [("reviewed_at", "desc"), ("matched_product_id", "asc")]
    return first_within(kept, ["line_item_id", "reviewer_id"], order, ["matched_product_id"])


def peer_agreement(choices: DataFrame) -> DataFrame:
    """How often each reviewer chose the same product as the others who reviewed the same line item.

    A reviewer meets all others of an item, and agrees with those counted under the same choice.  So totals per item and
    choice are enough, and no pair of reviewers is built.
    """
    per_choice = choices.groupBy("line_item_id", "matched_product_id").agg(F.count(F.lit(1)).alias("_same"))
    per_item = per_choice.groupBy("line_item_id").agg(F.sum("_same").alias("_all")).where(F.col("_all") > 1)
    same = per_choice.select(F.col("line_item_id").alias("_item"), F.col("matched_product_id").alias("_product"), "_same")
    met = choices.join(per_item, "line_item_id").join(
        same, (F.col("line_item_id") == F.col("_item")) & F.col("matched_product_id").eqNullSafe(F.col("_product"))
    )
    totals = met.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("shared_items"),
        F.sum(F.col("_all") - 1).alias("comparisons"),
        F.sum(F.col("_same") - 1).alias("agreements"),
    )
    return totals.withColumn("agreement_rate", F.col("agreements") / F.col("comparisons"))


def reviewer_peer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of comparisons with other reviewers of the same line item in which a reviewer chose the same product."""
    return peer_agreement(reviewer_choices(events(spark, tables_dir)))
