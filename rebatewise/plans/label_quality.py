"""How far product labels can be trusted: automatic matches against verdicts, agreed labels, and doubtful titles.

Matching learns from the products that people chose for receipt lines.  These jobs find the products that automatic
matching confuses, settle line items on which reviewers disagree, and list reviewed titles that should be looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebatewise.operators.events import flatten_attempts
from rebatewise.operators.ranking import first_within
from rebatewise.plans.models import suggest_products, title_grams
from rebatewise.plans.reviews import ATTEMPT_FIELDS, events, reviewer_choices
from rebatewise.sources.storage import checkpoint_root
from rebatewise.sources.tables import read_table

# ---------------------------------------------------------------- automatic matches against verdicts


def match_confusion(review_events: DataFrame) -> DataFrame:
    """Line items per product that automatic matching chose and product that people settled on afterwards.

    The latest attempt of a line item does not depend on replays, so events are not deduplicated.  Both choices are picked
    by combined aggregates, which reduce an item with very many events before the shuffle.
    """
    flat = flatten_attempts(review_events, "review_attempts", ["line_item_id"], fields=ATTEMPT_FIELDS)
    timed = flat.where(F.col("reviewed_at").isNotNull() & F.col("match_type").isNotNull())
    latest = [("reviewed_at", "desc"), ("matched_product_id", "asc")]
    automatic = F.col("match_type") == "Automatic"
    verdicts = first_within(timed.where(~automatic), ["line_item_id"], latest, ["reviewed_at", "matched_product_id"])
    verdicts = verdicts.withColumnsRenamed({"reviewed_at": "_settled_at", "matched_product_id": "final_product_id"})
    proposed = timed.where(automatic & F.col("matched_product_id").isNotNull())
    proposed = proposed.select("line_item_id", "reviewed_at", "matched_product_id").distinct()
    earlier = proposed.join(verdicts, "line_item_id").where(F.col("reviewed_at") < F.col("_settled_at"))
    settled = first_within(earlier, ["line_item_id"], latest, ["matched_product_id", "final_product_id"])
    pairs = settled.groupBy(F.col("matched_product_id").alias("auto_product_id"), "final_product_id").agg(
        F.count(F.lit(1)).alias("line_items")
    )
    total = F.sum("line_items").over(Window.partitionBy("auto_product_id"))
    return pairs.withColumn("auto_line_items", total).withColumn("share", F.col("line_items") / F.col("auto_line_items"))


def auto_match_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product automatic matching chose and which one people settled on afterwards."""
    return match_confusion(events(spark, tables_dir))


# ---------------------------------------------------------------- agreed labels

TRUST_ROUNDS = 10
SUPPORT_TIE = 1e-9


def _supports(choices: DataFrame, trust: DataFrame) -> DataFrame:
    """Adds ``support``: the trust of the item's reviewers who made the same choice, as a share of all its reviewers'.

    An item has at most one row per reviewer, however many events it has, so its rows fit a window.  Both windows use the
    same shuffle on the item.
    """
    item = Window.partitionBy("line_item_id")
    choice = Window.partitionBy("line_item_id", "matched_product_id")
    trusted = choices.join(trust, "reviewer_id").withColumn("_all", F.sum("trust").over(item))
    return trusted.withColumn("support", F.sum("trust").over(choice) / F.col("_all")).drop("_all", "trust")


def label_consensus(choices: DataFrame, rounds: int = TRUST_ROUNDS) -> DataFrame:
    """One agreed product per line item from its reviewers' ``choices``, trusting those more who agree with others.

    Every reviewer starts with trust 1.  In each round a reviewer's trust becomes the mean support of their own choices on
    items with several reviewers, drawn towards one half where these are few.  NULL, no product, is a choice too.
    """
    checkpoint_root(choices.sparkSession)
    sole = F.count(F.lit(1)).over(Window.partitionBy("line_item_id")) == 1
    choices = choices.withColumn("_sole", sole).checkpoint()  # read once per round
    shared = choices.where(~F.col("_sole")).drop("_sole")
    trust = shared.select("reviewer_id").distinct().withColumn("trust", F.lit(1.0))
    for _ in range(rounds):
        earned = (1 + F.sum("support")) / (2 + F.count(F.lit(1)))
        trust = _supports(shared, trust).groupBy("reviewer_id").agg(earned.alias("trust"))
    per_choice = _supports(shared, trust).groupBy("line_item_id", "matched_product_id").agg(
        F.max("support").alias("support"), F.count(F.lit(1)).alias("_reviewers")
    )
    item = Window.partitionBy("line_item_id")
    ranked = per_choice.withColumns({
        "_best": F.max("support").over(item),
        "reviewers": F.sum("_reviewers").over(item),
        "choices": F.count(F.lit(1)).over(item),
    })
    tied = ranked.where(F.col("_best") - F.col("support") < SUPPORT_TIE)
    agreed = first_within(tied, ["line_item_id"], [("matched_product_id", "asc")], ["matched_product_id", "support", "reviewers", "choices"])
    one = F.lit(1).cast("long")
    undisputed = choices.where("_sole").select(
        "line_item_id", "matched_product_id", F.lit(1.0).alias("support"), one.alias("reviewers"), one.alias("choices")
    )
    return agreed.unionByName(undisputed)


def reviewed_label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed product per line item from all its reviewers, as reliable labels for product matching."""
    return label_consensus(reviewer_choices(events(spark, tables_dir)))


# ---------------------------------------------------------------- doubtful titles

MIN_ADVANTAGE = 0.3


def _covered(title: str, name: str) -> Column:
    """Share of the title's letter trigrams that the product name holds; 0 without a name."""
    grams = title_grams(title)
    return F.coalesce(F.size(F.array_intersect(grams, title_grams(name))) / F.size(grams), F.lit(0.0))


def doubtful_titles(titles: DataFrame, catalog: DataFrame, min_advantage: float = MIN_ADVANTAGE) -> DataFrame:
    """Reviewed titles that another catalog product's name covers much better than the chosen product's name.

    Shops drop, cut and move words, but seldom add any, so the right name covers most of a title.  Only titles that the
    chosen name leaves uncovered by ``min_advantage`` or more can be beaten by it, and only these are searched for a
    better product.  Titles without letters or digits, or like no product, are not listed.
    """
    checkpoint_root(titles.sparkSession)
    names = catalog.select(F.col("product_uuid").alias("product"), F.col("manufacturer_product_name").alias("name"))
    chosen = names.withColumnsRenamed({"product": "global_product_catalog_id", "name": "chosen_name"})
    reviewed = titles.where(F.col("global_product_catalog_id").isNotNull() & (F.size(title_grams("line_item_title")) > 0))
    judged = reviewed.join(chosen, "global_product_catalog_id", "left").withColumn("chosen_cover", _covered("line_item_title", "chosen_name"))
    suspects = judged.where(F.col("chosen_cover") <= 1 - min_advantage).checkpoint()  # read by every step of the search
    better = suggest_products(suspects.select(F.col("line_item_title").alias("title")), names.withColumnRenamed("name", "title"))
    better = better.join(names, F.col("suggested_catalog_id") == F.col("product")).select(
        F.col("title").alias("_title"), "suggested_catalog_id", F.col("name").alias("suggested_name")
    )
    compared = suspects.join(better, F.col("line_item_title") == F.col("_title")).withColumn(
        "suggested_cover", _covered("line_item_title", "suggested_name")
    )
    return compared.where(F.col("suggested_cover") - F.col("chosen_cover") >= min_advantage).select(
        "title_id", "line_item_title", "reviewed_at", "global_product_catalog_id", "chosen_name", "chosen_cover",
        "suggested_catalog_id", "suggested_name", "suggested_cover",
    )


def title_label_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed receipt titles whose chosen catalog product is probably wrong, with the product that fits better."""
    return doubtful_titles(read_table(spark, tables_dir, "reviewed_line_titles"), read_table(spark, tables_dir, "product_catalog"))
