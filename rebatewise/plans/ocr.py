"""Receipt capture and product matching: confident matches, OCR gaps, capture quality.

Receipts are read by text capture (OCR) into purchase line items whose
quantity and unit cost are raw text.  An automatic matcher then proposes a
catalog product per parsed document.  A rebate can only be generated when the
line has a usable quantity and cost, so the gap report lists auto-matched,
rebate-eligible lines whose captured quantity or cost is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.keys import guid_key
from rebatewise.functions.links import line_item_url
from rebatewise.functions.numbers import is_number, is_zero_number
from rebatewise.operators.events import drop_replays, flatten_attempts
from rebatewise.operators.ranking import first_within
from rebatewise.operators.sketches import approx_distinct
from rebatewise.sources.tables import read_table

# Latest attempt first: newest match_date (NULL last), then type and score ascending.
LATEST_ATTEMPT = [("match_date", "desc"), ("match_type", "asc"), ("top_confidence_score", "asc")]

GAP_COLUMNS = [
    "line_item_guid",
    "line_item_url",
    "line_item_title",
    "uploaded_at",
    "purchased_at",
    "customer_id",
    "manufacturer_part_number",
    "manufacturer_product_name",
    "upc",
]


def latest_attempts(match_events: DataFrame) -> DataFrame:
    """The latest match attempt of every document, with its parsed document fields.

    Picked by a combined aggregate, so replayed documents need no separate
    deduplication: copies carry identical attempts.
    """
    flat = flatten_attempts(
        match_events.select(
            "document_id",
            F.col("parsed_document.origin_entity_id").alias("origin_entity_id"),
            F.col("parsed_document.global_product_catalog_id").alias("global_product_catalog_id"),
            F.col("parsed_document.ocr_vendor_name").alias("ocr_vendor_name"),
            "match_attempts",
        ),
        "match_attempts",
        ["document_id", "origin_entity_id", "global_product_catalog_id", "ocr_vendor_name"],
    )
    return first_within(
        flat,
        ["document_id"],
        LATEST_ATTEMPT,
        ["origin_entity_id", "global_product_catalog_id", "ocr_vendor_name", "match_date", "match_type", "top_confidence_score"],
    )


def confident_matches(match_events: DataFrame, match_type: str = "Automatic", confidence: int = 100) -> DataFrame:
    """Documents whose latest attempt has exactly this type and score."""
    latest = latest_attempts(match_events)
    return latest.where((F.col("match_type") == match_type) & (F.col("top_confidence_score") == confidence))


def confident_latest_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose latest match attempt is automatic with full confidence."""
    docs = confident_matches(read_table(spark, tables_dir, "product_match_events"))
    return docs.select("document_id", "origin_entity_id", "global_product_catalog_id", "match_date")


def confidence_histogram(match_events: DataFrame) -> DataFrame:
    """Match attempts per match type and confidence band of ten (replayed documents once)."""
    docs = drop_replays(match_events.select("document_id", "match_attempts"), "document_id")
    flat = flatten_attempts(docs, "match_attempts", ["document_id"], fields=["match_type", "top_confidence_score"])
    band = (F.floor(F.col("top_confidence_score") / 10) * 10).cast("int")
    return flat.groupBy("match_type", band.alias("band")).agg(F.count(F.lit(1)).alias("attempts"))


def match_confidence_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match attempts per match type and confidence band of ten."""
    return confidence_histogram(read_table(spark, tables_dir, "product_match_events"))


# ---------------------------------------------------------------- rebate terms


def active_terms(rebate_products: DataFrame, status: str = "Active") -> DataFrame:
    """One row per listed term with exactly this status (a term listed twice gives two rows)."""
    terms = flatten_attempts(rebate_products, "terms", ["product_id", "global_product_catalog_id"])
    return terms.where(F.col("term_status") == status).select("product_id", "global_product_catalog_id", "term_id")


def active_rebate_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active rebate term reachable from each rebate product."""
    return active_terms(read_table(spark, tables_dir, "rebate_products"))


def products_missing_from_catalog(rebate_products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rebate products whose catalog id matches no product exactly, with active terms and a case-only flag."""
    ids = catalog.select(F.col("product_uuid").alias("_id")).distinct()
    lowered = catalog.select(F.lower("product_uuid").alias("_lid")).distinct().withColumn("_case", F.lit(True))
    missing = rebate_products.join(ids, F.col("global_product_catalog_id") == F.col("_id"), "left_anti")
    flagged = missing.join(lowered, F.lower(F.col("global_product_catalog_id")) == F.col("_lid"), "left")
    n_active = F.coalesce(F.size(F.filter("terms", lambda t: t["term_status"] == "Active")), F.lit(0))
    return flagged.select(
        "product_id",
        "global_product_catalog_id",
        F.greatest(n_active, F.lit(0)).cast("int").alias("active_terms"),
        F.coalesce("_case", F.lit(False)).alias("case_only"),
    )


def rebate_products_missing_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebate products whose catalog id is absent from the catalog (exact match)."""
    return products_missing_from_catalog(
        read_table(spark, tables_dir, "rebate_products"), read_table(spark, tables_dir, "product_catalog")
    )


# ---------------------------------------------------------------- capture quality and gaps


def zero_lines(purchase_lines: DataFrame) -> DataFrame:
    """Purchase lines whose quantity or unit cost is a plain number equal to zero."""
    flagged = purchase_lines.select(
        "*", is_zero_number("quantity").alias("zero_quantity"), is_zero_number("unit_cost").alias("zero_cost")
    )
    return flagged.where(F.col("zero_quantity") | F.col("zero_cost"))


def zero_value_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase line items whose captured quantity or unit cost is numerically zero."""
    lines = zero_lines(read_table(spark, tables_dir, "purchase_line_items"))
    return lines.select("line_item_guid", "quantity", "unit_cost", "zero_quantity", "zero_cost")


def capture_quality(purchase_lines: DataFrame) -> DataFrame:
    """Per purchase day: lines, numeric, zero and missing quantities and costs."""
    q, c = F.col("quantity"), F.col("unit_cost")
    return purchase_lines.groupBy(F.to_date("purchased_at").alias("purchase_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_number(q)).alias("qty_numeric"),
        F.count_if(is_number(c)).alias("cost_numeric"),
        F.count_if(is_zero_number(q)).alias("qty_zero"),
        F.count_if(is_zero_number(c)).alias("cost_zero"),
        F.count_if(q.isNull()).alias("qty_missing"),
        F.count_if(c.isNull()).alias("cost_missing"),
    )


def purchase_capture_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase day, how often quantity and unit cost were captured as usable numbers."""
    return capture_quality(read_table(spark, tables_dir, "purchase_line_items"))


def gaps_from_latest(
    latest: DataFrame, purchase_lines: DataFrame, catalog: DataFrame, rebate_products: DataFrame
) -> DataFrame:
    """Gap rows for documents given their latest attempt (output of ``latest_attempts``).

    One row per (document, purchase line row, catalog row or none, rebate
    product, active term): repeats are kept.  The zero test is applied to the
    purchase lines before any join, and the optional catalog is joined last.
    Carries ``document_id`` and ``ocr_vendor_name`` for alerting and summaries.
    """
    docs = latest.where((F.col("match_type") == "Automatic") & (F.col("top_confidence_score") == 100)).select(
        "document_id",
        F.col("origin_entity_id").alias("_guid"),
        F.col("global_product_catalog_id").alias("_cat"),
        "ocr_vendor_name",
    )
    lines = zero_lines(purchase_lines).select(
        "line_item_guid", "line_item_title", "uploaded_at", "purchased_at", "customer_id"
    )
    terms = active_terms(rebate_products).select(F.col("global_product_catalog_id").alias("_rp_cat"), "term_id")
    with_lines = docs.join(lines, F.col("_guid") == F.col("line_item_guid"))
    eligible = with_lines.join(terms, F.col("_cat") == F.col("_rp_cat"))
    cat = catalog.select(
        F.col("product_uuid").alias("_uuid"), "manufacturer_part_number", "manufacturer_product_name", "upc"
    )
    # _cat is never NULL here (the rebate product join required it).
    out = eligible.join(cat, F.col("_cat") == F.col("_uuid"), "left")
    return out.select(
        "document_id",
        "line_item_guid",
        line_item_url("line_item_guid").alias("line_item_url"),
        "line_item_title",
        "uploaded_at",
        "purchased_at",
        "customer_id",
        "manufacturer_part_number",
        "manufacturer_product_name",
        "upc",
        "ocr_vendor_name",
    )


def gaps(match_events: DataFrame, purchase_lines: DataFrame, catalog: DataFrame, rebate_products: DataFrame) -> DataFrame:
    """Auto-matched (latest attempt, score 100), rebate-eligible lines with a zero quantity or cost."""
    return gaps_from_latest(latest_attempts(match_events), purchase_lines, catalog, rebate_products)


def _gap_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "product_match_events"),
        read_table(spark, tables_dir, "purchase_line_items"),
        read_table(spark, tables_dir, "product_catalog"),
        read_table(spark, tables_dir, "rebate_products"),
    )


def ocr_quantity_cost_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebate-eligible line items auto-matched at full confidence whose quantity or unit cost is zero."""
    return gaps(*_gap_inputs(spark, tables_dir)).select(*GAP_COLUMNS)


def gaps_by_store(gap_rows: DataFrame) -> DataFrame:
    """Gap rows, distinct gap lines and distinct customers per store name."""
    return gap_rows.groupBy("ocr_vendor_name").agg(
        F.count(F.lit(1)).alias("gap_rows"),
        F.count_distinct("line_item_guid").alias("gap_lines"),
        F.count_distinct("customer_id").alias("customers"),
    )


def ocr_gaps_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OCR quantity or cost gaps on eligible auto-matched lines, counted per store name."""
    return gaps_by_store(gaps(*_gap_inputs(spark, tables_dir)))


def gap_rate(match_events: DataFrame, purchase_lines: DataFrame, rebate_products: DataFrame) -> DataFrame:
    """Per store name: eligible auto-matched lines, those with a zero quantity or cost, and the share.

    A line is eligible when its document's latest attempt is Automatic at 100
    and its catalog id reaches an active rebate term (existence only, so the
    term list never multiplies rows).  A line counts as a gap line when any of
    its captured rows has a zero quantity or cost.  Lines are distinct guids.
    """
    docs = confident_matches(match_events).select(
        F.col("origin_entity_id").alias("_guid"), F.col("global_product_catalog_id").alias("_cat"), "ocr_vendor_name"
    )
    eligible_ids = active_terms(rebate_products).select(F.col("global_product_catalog_id").alias("_cat")).distinct()
    lines = purchase_lines.select(
        "line_item_guid", (is_zero_number("quantity") | is_zero_number("unit_cost")).alias("_zero")
    )
    eligible = docs.join(eligible_ids, "_cat", "left_semi").join(lines, F.col("_guid") == F.col("line_item_guid"))
    out = eligible.groupBy("ocr_vendor_name").agg(
        F.count_distinct("line_item_guid").alias("eligible_lines"),
        F.count_distinct(F.when(F.col("_zero"), F.col("line_item_guid"))).alias("gap_lines"),
    )
    return out.withColumn("gap_rate", F.col("gap_lines") / F.col("eligible_lines"))


def store_gap_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of auto-matched, rebate-eligible lines per store whose quantity or cost was captured as zero."""
    return gap_rate(
        read_table(spark, tables_dir, "product_match_events"),
        read_table(spark, tables_dir, "purchase_line_items"),
        read_table(spark, tables_dir, "rebate_products"),
    )


# ---------------------------------------------------------------- matched line items


def guid_conflicts(matches: DataFrame) -> DataFrame:
    """Guid keys matched to two or more catalog ids, with their sources."""
    grouped = matches.groupBy(guid_key("line_item_guid").alias("guid_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("global_product_catalog_id")).alias("catalog_ids"),
        F.array_sort(F.collect_set("source_system")).alias("sources"),
    )
    return grouped.where(F.size("catalog_ids") >= 2)


def match_line_guid_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line item guids matched to more than one catalog product across sources."""
    return guid_conflicts(read_table(spark, tables_dir, "product_match_line_items"))


def store_customer_reach(matches: DataFrame) -> DataFrame:
    """Rows and approximate distinct customers per store name."""
    rows = matches.groupBy("ocr_vendor_name").agg(F.count(F.lit(1)).alias("rows"))
    reach = approx_distinct(matches, ["ocr_vendor_name"], "customer_id", "approx_customers").select(
        F.col("ocr_vendor_name").alias("_v"), "approx_customers"
    )
    return rows.join(reach, F.col("ocr_vendor_name").eqNullSafe(F.col("_v"))).select(
        "ocr_vendor_name", "rows", "approx_customers"
    )


def approx_store_customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per store name among matched line items."""
    return store_customer_reach(read_table(spark, tables_dir, "product_match_line_items"))
