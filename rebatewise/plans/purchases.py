"""Receipt lines over all their uploads: what changed between them, what was bought, and where rebates got stuck.

A receipt line is all uploads with one ``line_item_guid``.  Captured quantities
and costs are raw text and count only where they are plain numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.keys import guid_key
from rebatewise.functions.numbers import is_number, is_zero_number
from rebatewise.functions.ordering import sort_struct
from rebatewise.operators.ranking import first_within
from rebatewise.operators.versions import latest_per_key
from rebatewise.plans.ocr import active_terms, confident_matches, zero_lines
from rebatewise.plans.rebates import PAID_CODE, claims, current_line_items, current_rebates
from rebatewise.sources.tables import read_table

# Latest upload of a line first.
UPLOAD_ORDER = [("uploaded_at", "desc"), ("purchased_at", "asc"), ("customer_id", "asc"), ("quantity", "asc"), ("unit_cost", "asc")]


def number(c: str) -> Column:
    """The captured text as a double where it is a plain number, else NULL."""
    return F.when(is_number(c), F.trim(F.col(c)).cast("double"))


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and further uploads of all receipt lines."""
    return read_table(spark, tables_dir, "purchase_line_items").unionByName(read_table(spark, tables_dir, "purchase_line_reuploads"))


# ---------------------------------------------------------------- changes between uploads


def reupload_drift(all_uploads: DataFrame) -> DataFrame:
    """Per customer, the lines uploaded at two or more times and those whose quantity or cost changed.

    A line has two different numbers when its smallest differs from its largest, so any number of uploads and
    copies is reduced by one combined aggregate.
    """
    quantity, cost = number("quantity"), number("unit_cost")
    lines = all_uploads.groupBy("line_item_guid").agg(
        (F.min("uploaded_at") < F.max("uploaded_at")).alias("again"),
        F.coalesce(F.min(quantity) < F.max(quantity), F.lit(False)).alias("quantity"),
        F.coalesce(F.min(cost) < F.max(cost), F.lit(False)).alias("cost"),
        F.collect_set("customer_id").alias("customers"),
    )
    owned = lines.where("again").select(F.explode_outer("customers").alias("customer_id"), "quantity", "cost")
    return owned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reuploaded_lines"),
        F.count_if("quantity").alias("quantity_changed"),
        F.count_if("cost").alias("cost_changed"),
        F.count_if(F.col("quantity") | F.col("cost")).alias("drifted_lines"),
    )


def purchase_reupload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-uploaded receipt lines whose captured quantity or cost changed between uploads, per customer."""
    return reupload_drift(uploads(spark, tables_dir))


# ---------------------------------------------------------------- purchases per product


def latest_uploads(all_uploads: DataFrame) -> DataFrame:
    """The latest upload of every receipt line."""
    columns = ["line_item_guid", *(name for name, _ in UPLOAD_ORDER)]
    return latest_per_key(all_uploads.select(*columns), ["line_item_guid"], UPLOAD_ORDER)


def with_product(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Receipt lines with the product of their most confident match, or NULL."""
    known = matches.where(F.col("global_product_catalog_id").isNotNull()).withColumn("_guid", guid_key("line_item_guid"))
    order = [("product_match_confidence_score", "desc"), ("global_product_catalog_id", "asc")]
    best = first_within(known, ["_guid"], order, ["global_product_catalog_id"])
    return lines.join(best, guid_key("line_item_guid") == F.col("_guid"), "left").drop("_guid")


def purchases_by_product(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines, customers, units and spend per product and month of purchase; NULL products and months are groups."""
    quantity, cost = number("quantity"), number("unit_cost")
    groups = lines.groupBy("global_product_catalog_id", F.trunc("purchased_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.round(F.coalesce(F.sum(quantity), F.lit(0.0)), 4).alias("units"),
        F.round(F.coalesce(F.sum(quantity * cost), F.lit(0.0)), 4).alias("spend"),
        F.count_if(quantity.isNull() | cost.isNull()).alias("unread_lines"),
    )
    names = catalog.select(F.col("product_uuid").alias("_uuid"), F.col("manufacturer_product_name").alias("product_name"))
    named = groups.join(names, F.col("global_product_catalog_id") == F.col("_uuid"), "left")
    return named.select(
        "global_product_catalog_id", "month", "product_name", "lines", "customers", "units", "spend", "unread_lines"
    )


def product_purchase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly purchases per catalog product from receipt lines, with customers, units and spend."""
    lines = with_product(latest_uploads(uploads(spark, tables_dir)), read_table(spark, tables_dir, "product_match_line_items"))
    return purchases_by_product(lines, read_table(spark, tables_dir, "product_catalog"))


# ---------------------------------------------------------------- lines captured as zero


def gap_suggestions(all_uploads: DataFrame, matches: DataFrame) -> DataFrame:
    """Quantity and unit cost for lines whose latest upload holds a zero, where another source gives them.

    A line's own uploads go first.  A cost that none of them has is the median cost of the line's product.  All uploads of
    a line are reduced by one combined aggregate.
    """
    newest = sort_struct(all_uploads, UPLOAD_ORDER)
    quantity, cost = number("quantity"), number("unit_cost")
    lines = all_uploads.groupBy("line_item_guid").agg(
        F.min(F.struct(newest.alias("_k"), "quantity", "unit_cost")).alias("_latest"),
        F.min(F.when(quantity > 0, F.struct(newest.alias("_k"), quantity.alias("value"))))["value"].alias("_quantity"),
        F.min(F.when(cost > 0, F.struct(newest.alias("_k"), cost.alias("value"))))["value"].alias("_cost"),
    )
    lines = with_product(lines.select("line_item_guid", "_latest.quantity", "_latest.unit_cost", "_quantity", "_cost"), matches)
    usual = lines.where(F.col("global_product_catalog_id").isNotNull() & (cost > 0))
    usual = usual.groupBy(F.col("global_product_catalog_id").alias("_product")).agg(F.median(cost).alias("_usual_cost"))
    gaps = zero_lines(lines).join(usual, F.col("global_product_catalog_id") == F.col("_product"), "left")
    source = F.when(F.col("_cost").isNotNull(), "upload").when(F.col("_usual_cost").isNotNull(), "product")
    return gaps.select(
        "line_item_guid",
        F.when(F.col("zero_quantity"), F.col("_quantity")).alias("suggested_quantity"),
        F.when(F.col("zero_cost"), F.coalesce("_cost", "_usual_cost")).alias("suggested_unit_cost"),
        F.when(F.col("zero_cost"), source).alias("cost_source"),
    )


def capture_gap_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested quantity and unit cost for receipt lines captured as zero, to unblock their rebates."""
    return gap_suggestions(uploads(spark, tables_dir), read_table(spark, tables_dir, "product_match_line_items"))


# ---------------------------------------------------------------- missing rebates


def rebate_stages(
    match_events: DataFrame, purchase_lines: DataFrame, rebate_products: DataFrame, line_items: DataFrame, rebates: DataFrame
) -> DataFrame:
    """Every rebate-eligible receipt line with the step at which its way to a paid rebate stops.

    ``line_items`` and ``rebates`` are current versions.  Eligibility is tested by semi joins and everything else is
    aggregated per line before it is joined, so repeats never multiply a line.
    """
    products = active_terms(rebate_products).select("global_product_catalog_id")
    documents = confident_matches(match_events).join(products, "global_product_catalog_id", "left_semi")
    gap = F.max(is_zero_number("quantity") | is_zero_number("unit_cost"))
    lines = purchase_lines.groupBy("line_item_guid").agg(gap.alias("capture_gap"))
    lines = lines.join(documents, F.col("line_item_guid") == F.col("origin_entity_id"), "left_semi")

    at_supplier = line_items.groupBy(guid_key("external_line_item_guid").alias("_guid")).agg(F.count(F.lit(1)).alias("supplier_lines"))
    claimed = claims(rebates, line_items).groupBy(F.col("guid_key").alias("_key")).agg(
        F.count(F.lit(1)).alias("rebates"), F.max(F.coalesce(F.col("status_enum") == PAID_CODE, F.lit(False))).alias("_paid")
    )
    found = lines.join(at_supplier, guid_key("line_item_guid") == F.col("_guid"), "left")
    found = found.join(claimed, guid_key("line_item_guid") == F.col("_key"), "left").fillna(0, ["supplier_lines", "rebates"])
    stage = (
        F.when(F.col("_paid"), "paid")
        .when(F.col("rebates") > 0, "claimed")
        .when(F.col("capture_gap"), "capture gap")
        .when(F.col("supplier_lines") == 0, "not at supplier")
        .otherwise("not claimed")
    )
    return found.select("line_item_guid", "capture_gap", "supplier_lines", "rebates", stage.alias("stage"))


def missing_rebate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rebate-eligible receipt line with the step at which its way to a paid rebate stops."""
    return rebate_stages(
        read_table(spark, tables_dir, "product_match_events"),
        read_table(spark, tables_dir, "purchase_line_items"),
        read_table(spark, tables_dir, "rebate_products"),
        current_line_items(read_table(spark, tables_dir, "rebate_supplier_line_items")),
        current_rebates(read_table(spark, tables_dir, "rebates")),
    )
