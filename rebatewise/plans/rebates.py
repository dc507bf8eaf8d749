"""Rebate reports and maintained rebate tables.

Rebates and supplier line items are re-synced from the rebate portal, so both
tables hold several versions per id plus exact copies.  Reports work on the
current version (newest ``synced_at``, remaining columns as tie-breakers);
the enrichment job keeps every stored rebate row, as the portal export does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.keys import guid_key
from rebatewise.functions.labels import SUPPLIER_COLUMNS, status_label, supplier_label
from rebatewise.functions.links import line_item_url, rebate_url
from rebatewise.operators.joins import join_normalized, left_join_spread
from rebatewise.operators.order import sort_small
from rebatewise.operators.pivots import count_matrix
from rebatewise.operators.ranking import number_within
from rebatewise.operators.versions import latest_per_key, newest_first
from rebatewise.sources.tables import read_table

REBATE_COLUMNS = [
    "rebate_id",
    "status_enum",
    "supplier_id",
    "tenant_id",
    "submission_date",
    "created_on",
    "synced_at",
    "rebate_amount",
    "currency",
    "supplier_line_item_ids",
]
_BASE_COLUMNS = [c for c in REBATE_COLUMNS if c != "supplier_line_item_ids"]
LINE_ITEM_COLUMNS = ["supplier_line_item_id", "external_line_item_guid", "external_line_item_id", "tenant_id", "synced_at"]


# ---------------------------------------------------------------- current versions


def current_rebates(rebates: DataFrame) -> DataFrame:
    """Newest version of every rebate: latest ``synced_at``, then the other columns
    ascending with NULLs last (the link list last, compared element-wise)."""
    return latest_per_key(rebates, ["rebate_id"], newest_first("synced_at", REBATE_COLUMNS, ["rebate_id"]))


def current_line_items(line_items: DataFrame) -> DataFrame:
    """Newest version of every supplier line item (NULL ``synced_at`` last)."""
    keys = ["supplier_line_item_id"]
    return latest_per_key(line_items.select(*LINE_ITEM_COLUMNS), keys, newest_first("synced_at", LINE_ITEM_COLUMNS, keys))


def rebates_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every rebate, from all synced rebate records."""
    return current_rebates(read_table(spark, tables_dir, "rebates"))


def supplier_line_items_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every supplier line item, from all sync rows."""
    return current_line_items(read_table(spark, tables_dir, "rebate_supplier_line_items"))


# ---------------------------------------------------------------- labels and cross tabs


def status_labels(current: DataFrame) -> DataFrame:
    """Status label of every rebate row given (unknown codes as digits, NULL stays NULL)."""
    return current.select("rebate_id", "status_enum", status_label("status_enum").alias("rebate_status_label"))


def rebate_status_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable status label for every current rebate (unknown codes as digits)."""
    return status_labels(current_rebates(read_table(spark, tables_dir, "rebates")))


def status_supplier_matrix(current: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Counts of rebates submitted in [start, end) by status label and supplier A-J."""
    in_period = current.where((F.col("submission_date") >= F.lit(start)) & (F.col("submission_date") < F.lit(end)))
    labelled = in_period.select(
        status_label("status_enum", "Unknown").alias("rebate_status"), supplier_label("supplier_id").alias("supplier")
    )
    return sort_small(count_matrix(labelled, "rebate_status", "supplier", SUPPLIER_COLUMNS, SUPPLIER_COLUMNS), "rebate_status")


def rebate_status_matrix(
    spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2025, 9, 1), end: dt.date = dt.date(2025, 10, 1)
) -> DataFrame:
    """Dashboard cross tab: current rebates submitted in the period by status and supplier."""
    return status_supplier_matrix(current_rebates(read_table(spark, tables_dir, "rebates")), start, end)


def status_tenant_matrix(current: DataFrame, tenants: list[int]) -> DataFrame:
    """Counts by status label and listed tenant (NULL when zero); total covers every tenant."""
    labelled = current.select(status_label("status_enum", "Unknown").alias("rebate_status"), "tenant_id")
    names = [f"tenant_{t}" for t in tenants]
    out = count_matrix(labelled, "rebate_status", "tenant_id", tenants, names, total=None, extra=[F.count(F.lit(1)).alias("total")])
    return sort_small(out, "rebate_status")


def rebate_status_tenant_matrix(spark: SparkSession, tables_dir: str, tenants: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Cross tab of current rebates by status label and tenant, with an all-tenant total."""
    return status_tenant_matrix(current_rebates(read_table(spark, tables_dir, "rebates")), list(tenants))


def monthly_status_trend(current: DataFrame) -> DataFrame:
    """Rebates and amounts per submission month and status label (NULL status as 'Unknown')."""
    dated = current.where(F.col("submission_date").isNotNull())
    return dated.groupBy(
        F.trunc("submission_date", "month").alias("month"),
        status_label("status_enum", "Unknown").alias("rebate_status"),
    ).agg(F.count(F.lit(1)).alias("rebates"), F.sum("rebate_amount").alias("amount"))


def rebate_monthly_status_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rebates and their amounts per submission month and status label."""
    return monthly_status_trend(current_rebates(read_table(spark, tables_dir, "rebates")))


# ---------------------------------------------------------------- supplier summaries


def supplier_names(suppliers: DataFrame) -> DataFrame:
    """One name per supplier id: the name, or several sorted and joined with ' / '."""
    names = suppliers.where(F.col("supplier_name").isNotNull()).groupBy("supplier_id").agg(
        F.array_sort(F.collect_set("supplier_name")).alias("_names")
    )
    return names.select("supplier_id", F.array_join("_names", " / ").alias("supplier_name"))


def supplier_summary(current: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rebates, paid rebates and amount per supplier id, with the supplier's name."""
    totals = current.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("rebates"),
        F.count_if(F.col("status_enum") == 10).alias("paid"),
        F.sum("rebate_amount").alias("amount"),
    )
    named = totals.join(supplier_names(suppliers), "supplier_id", "left")
    return named.select("supplier_id", "supplier_name", "rebates", "paid", "amount")


def supplier_rebate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: current rebates, paid rebates and total amount, with the supplier's name."""
    return supplier_summary(
        current_rebates(read_table(spark, tables_dir, "rebates")), read_table(spark, tables_dir, "rebate_suppliers")
    )


def submission_lag(current: DataFrame) -> DataFrame:
    """Creation-to-submission lag in days per supplier: counts, mean, min, max, negatives."""
    lag = F.datediff("submission_date", "created_on")
    return current.withColumn("_lag", lag).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("rebates"),
        F.count("_lag").alias("with_dates"),
        F.avg("_lag").alias("mean_lag_days"),
        F.min("_lag").alias("min_lag_days"),
        F.max("_lag").alias("max_lag_days"),
        F.count_if(F.col("_lag") < 0).alias("negative_lags"),
    )


def rebate_submission_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from creation to submission of current rebates, summarised per supplier."""
    return submission_lag(current_rebates(read_table(spark, tables_dir, "rebates")))


# ---------------------------------------------------------------- links


def rebate_links(rebates: DataFrame, keep: list[str]) -> DataFrame:
    """One row per rebate row and element of its link list; no links gives one NULL link."""
    return rebates.select(*keep, F.explode_outer("supplier_line_item_ids").alias("supplier_line_item_id"))


def orphan_links(current: DataFrame, line_items: DataFrame) -> DataFrame:
    """Rebates with no links, or with links to supplier line items never synced."""
    synced = line_items.select("supplier_line_item_id").distinct()
    links = current.select("rebate_id", F.explode("supplier_line_item_ids").alias("supplier_line_item_id"))
    unknown = (
        links.join(synced, "supplier_line_item_id", "left_anti")
        .groupBy("rebate_id")
        .agg(F.count(F.lit(1)).cast("int").alias("unknown_links"))
    )
    base = current.select(
        "rebate_id", "supplier_id", F.coalesce(F.size("supplier_line_item_ids"), F.lit(0)).cast("int").alias("links")
    )
    # size() of a NULL array is -1 in legacy mode and NULL otherwise; both mean no links.
    base = base.withColumn("links", F.greatest("links", F.lit(0)))
    out = base.join(unknown, "rebate_id", "left").withColumn("unknown_links", F.coalesce("unknown_links", F.lit(0)))
    return out.where((F.col("links") == 0) | (F.col("unknown_links") > 0))


def orphan_rebate_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rebates with no linked supplier line item, or links to items never synced."""
    return orphan_links(
        current_rebates(read_table(spark, tables_dir, "rebates")),
        read_table(spark, tables_dir, "rebate_supplier_line_items"),
    )


def deep_links(current: DataFrame, items_current: DataFrame) -> DataFrame:
    """Portal link per rebate and review-tool link per linked current line item."""
    links = rebate_links(current, ["rebate_id"])
    items = items_current.select(F.col("supplier_line_item_id").alias("_id"), "external_line_item_guid")
    joined = left_join_spread(links, items, "supplier_line_item_id", "_id", salt=["rebate_id"])
    return joined.select(
        "rebate_id",
        "supplier_line_item_id",
        rebate_url("rebate_id").alias("rebate_url"),
        line_item_url("external_line_item_guid").alias("line_item_url"),
    )


def rebate_deep_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portal link of every current rebate and review-tool links of its line items."""
    return deep_links(
        current_rebates(read_table(spark, tables_dir, "rebates")),
        current_line_items(read_table(spark, tables_dir, "rebate_supplier_line_items")),
    )


def line_match_links(items_current: DataFrame, matches: DataFrame) -> DataFrame:
    """Every current line item with each product match of its guid (case and outer spaces ignored)."""
    items = items_current.select("supplier_line_item_id", "external_line_item_guid")
    m = matches.select(
        F.col("line_item_guid").alias("_g"), "global_product_catalog_id", "source_system", "product_match_confidence_score"
    )
    joined = join_normalized(items, m, "external_line_item_guid", "_g", salt=["supplier_line_item_id"])
    return joined.select(
        "supplier_line_item_id",
        "external_line_item_guid",
        "global_product_catalog_id",
        "source_system",
        "product_match_confidence_score",
    )


def supplier_line_match_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current supplier line items linked to product-matched receipt lines by guid."""
    return line_match_links(
        current_line_items(read_table(spark, tables_dir, "rebate_supplier_line_items")),
        read_table(spark, tables_dir, "product_match_line_items"),
    )


def match_coverage(current: DataFrame, items_current: DataFrame, matches: DataFrame) -> DataFrame:
    """Per tenant: rebates, those with a linked line item that reached a product match, and the share."""
    matched_guids = (
        matches.where(F.col("global_product_catalog_id").isNotNull()).select(guid_key("line_item_guid").alias("_g")).distinct()
    )
    covered_items = (
        items_current.where(F.col("external_line_item_guid").isNotNull())
        .select("supplier_line_item_id", guid_key("external_line_item_guid").alias("_g"))
        .join(matched_guids, "_g", "left_semi")
        .select("supplier_line_item_id")
        .distinct()
    )
    covered = (
        current.select("rebate_id", F.explode("supplier_line_item_ids").alias("supplier_line_item_id"))
        .join(covered_items, "supplier_line_item_id", "left_semi")
        .select("rebate_id")
        .distinct()
        .withColumn("_covered", F.lit(1))
    )
    flagged = current.select("rebate_id", "tenant_id").join(covered, "rebate_id", "left")
    return flagged.groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("rebates"),
        F.count("_covered").alias("covered"),
        (F.count("_covered") / F.count(F.lit(1))).alias("coverage"),
    )


def rebate_match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, the share of current rebates with a linked line item that reached a product match."""
    return match_coverage(
        current_rebates(read_table(spark, tables_dir, "rebates")),
        current_line_items(read_table(spark, tables_dir, "rebate_supplier_line_items")),
        read_table(spark, tables_dir, "product_match_line_items"),
    )


def version_changes(line_items: DataFrame) -> DataFrame:
    """Supplier line items with two or more distinct synced versions, and how they differ."""
    rows = line_items.select(*LINE_ITEM_COLUMNS).dropDuplicates()
    per_time = rows.where(F.col("synced_at").isNotNull()).groupBy("supplier_line_item_id", "synced_at").agg(
        F.count(F.lit(1)).alias("_same_time")
    )
    latest_ties = per_time.groupBy("supplier_line_item_id").agg(F.max_by("_same_time", "synced_at").alias("_ties"))
    stats = rows.groupBy("supplier_line_item_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(guid_key("external_line_item_guid")).alias("guids"),
        F.count_distinct("tenant_id").alias("tenants"),
    )
    out = stats.where(F.col("versions") >= 2).join(latest_ties, "supplier_line_item_id", "left")
    return out.select(
        "supplier_line_item_id", "versions", "guids", "tenants", F.coalesce(F.col("_ties") >= 2, F.lit(False)).alias("tied_latest")
    )


def supplier_line_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier line items whose synced versions disagree, with guid and tenant drift counts."""
    return version_changes(read_table(spark, tables_dir, "rebate_supplier_line_items"))


# ---------------------------------------------------------------- enrichment


ENRICHMENT_COLUMNS = [
    "rebate_id",
    "status_enum",
    "supplier_id",
    "tenant_id",
    "submission_date",
    "created_on",
    "synced_at",
    "rebate_amount",
    "currency",
    "supplier_line_item_id",
    "external_line_item_guid",
    "external_line_item_id",
    "line_item_url",
    "rebate_url",
    "rebate_status_label",
    "supplier_name",
    "rebate_tenant_id",
    "rebate_synced_at",
    "line_item_synced_at",
    "global_product_catalog_id",
    "receipt_source",
    "customer_id",
    "line_item_title",
    "product_match_confidence_score",
    "sku",
    "ocr_vendor_name",
    "days_between_created_and_submitted",
]


def enrich(rebates: DataFrame, items_current: DataFrame, matches: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every rebate row per link element, with line item, product matches, supplier and labels.

    Nothing is deduplicated on purpose: several matches or supplier rows
    multiply a rebate row, and every stored version of a rebate is kept.
    """
    return enrich_links(stored_links(rebates), items_current, matches, suppliers)


def stored_links(rebates: DataFrame) -> DataFrame:
    """Every rebate row per element of its link list, or once when it has none."""
    return rebates.select(*_BASE_COLUMNS, F.posexplode_outer("supplier_line_item_ids").alias("_pos", "supplier_line_item_id"))


def enrich_links(links: DataFrame, items_current: DataFrame, matches: DataFrame, suppliers: DataFrame) -> DataFrame:
    """``enrich`` from the rows of ``stored_links``."""
    items = items_current.select(
        F.col("supplier_line_item_id").alias("_item_id"),
        "external_line_item_guid",
        "external_line_item_id",
        F.col("synced_at").alias("line_item_synced_at"),
    )
    salt = ["rebate_id", "synced_at", "_pos"]
    with_items = left_join_spread(links, items, "supplier_line_item_id", "_item_id", salt=salt)
    m = matches.select(
        F.col("line_item_guid").alias("_g"),
        "global_product_catalog_id",
        F.col("source_system").alias("receipt_source"),
        "customer_id",
        "line_item_title",
        "product_match_confidence_score",
        "sku",
        "ocr_vendor_name",
    )
    with_matches = join_normalized(with_items, m, "external_line_item_guid", "_g", salt=salt).drop("_g")
    s = suppliers.select(F.col("supplier_id").alias("_sid"), "supplier_name")
    with_supplier = left_join_spread(with_matches, s, "supplier_id", "_sid", salt=salt)
    return with_supplier.select(
        *_BASE_COLUMNS,
        "supplier_line_item_id",
        "external_line_item_guid",
        "external_line_item_id",
        line_item_url("external_line_item_guid").alias("line_item_url"),
        rebate_url("rebate_id").alias("rebate_url"),
        status_label("status_enum").alias("rebate_status_label"),
        "supplier_name",
        F.col("tenant_id").alias("rebate_tenant_id"),
        F.col("synced_at").alias("rebate_synced_at"),
        "line_item_synced_at",
        "global_product_catalog_id",
        "receipt_source",
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "line_item_title",
        "product_match_confidence_score",
        "sku",
        "ocr_vendor_name",
        F.datediff("submission_date", "created_on").alias("days_between_created_and_submitted"),
    )


def rebate_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored rebate row enriched with line item, product match, supplier, label, links and lag."""
    return enrich(
        read_table(spark, tables_dir, "rebates"),
        current_line_items(read_table(spark, tables_dir, "rebate_supplier_line_items")),
        read_table(spark, tables_dir, "product_match_line_items"),
        read_table(spark, tables_dir, "rebate_suppliers"),
    )


# ---------------------------------------------------------------- payment cycle

APPROVED_CODES = (6, 7, 8)
PAID_CODE = 10


def payment_cycle(rebates: DataFrame) -> DataFrame:
    """Days from a rebate's first approved version to its first paid version, per current supplier.

    Approved means Supplier Approved, Platform Approved or Auto Approved; the
    first version of a state is the one synced first.  Rebates never paid, or
    paid before any approval, are left out.  One combined aggregate per rebate
    reads every version; the supplier comes from the current version.
    """
    per_rebate = rebates.groupBy("rebate_id").agg(
        F.min(F.when(F.col("status_enum").isin(*APPROVED_CODES), F.col("synced_at"))).alias("_approved"),
        F.min(F.when(F.col("status_enum") == PAID_CODE, F.col("synced_at"))).alias("_paid"),
    )
    cycle = per_rebate.where(F.col("_paid") >= F.col("_approved")).select(
        "rebate_id", F.datediff(F.to_date("_paid"), F.to_date("_approved")).alias("_days")
    )
    supplier = current_rebates(rebates).select("rebate_id", "supplier_id")
    return cycle.join(supplier, "rebate_id").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("paid_rebates"),
        F.avg("_days").alias("mean_days"),
        F.min("_days").alias("min_days"),
        F.max("_days").alias("max_days"),
    )


def supplier_payment_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier, how many days rebates take from approval to payment."""
    return payment_cycle(read_table(spark, tables_dir, "rebates"))


# ---------------------------------------------------------------- approval backlog

WAITING_CODES = (2, 3)


def approval_backlog(rebates: DataFrame) -> DataFrame:
    """Current rebates waiting on approval (Pending or Supplier Disputed), per current supplier.

    A rebate's wait starts at the first synced version of its current status
    after the last version with another status.  Waits are counted in days up
    to the date of the latest sync in the table, so the report is repeatable.
    Two aggregates per rebate find the start; every version is read once.
    """
    current = current_rebates(rebates).select(
        "rebate_id", "supplier_id", F.col("status_enum").alias("_status"), F.col("synced_at").alias("_synced")
    )
    waiting = current.where(F.col("_status").isin(*WAITING_CODES))
    versions = rebates.select("rebate_id", "status_enum", "synced_at").join(
        waiting.select("rebate_id", "_status"), "rebate_id"
    )
    last_other = versions.groupBy("rebate_id").agg(
        F.max(F.when(~F.col("status_enum").eqNullSafe(F.col("_status")), F.col("synced_at"))).alias("_other")
    )
    starts = (
        versions.join(last_other, "rebate_id")
        .where(F.col("status_enum") == F.col("_status"))
        .where(F.col("_other").isNull() | (F.col("synced_at") >= F.col("_other")))
        .groupBy("rebate_id")
        .agg(F.min("synced_at").alias("_since"))
    )
    # The reference date is one value: bring it back as a literal.
    as_of = rebates.agg(F.max(F.to_date("synced_at"))).first()[0]
    days = F.datediff(F.lit(as_of), F.to_date("_since"))
    per = waiting.join(starts, "rebate_id").select(
        "supplier_id", status_label("_status").alias("rebate_status"), days.alias("_days")
    )
    return per.groupBy("supplier_id", "rebate_status").agg(
        F.count(F.lit(1)).alias("waiting"), F.avg("_days").alias("mean_days_waiting"), F.max("_days").alias("max_days_waiting")
    )


def rebate_approval_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebates waiting in Pending or Supplier Disputed per supplier, and how long their status has lasted."""
    return approval_backlog(read_table(spark, tables_dir, "rebates"))


def status_regressions(rebates: DataFrame) -> DataFrame:
    """Per current supplier: rebates ever approved, those later back in Pending or Supplier Disputed, and the share.

    A rebate regressed when a Pending or Supplier Disputed version is synced
    strictly after its first approved version (Supplier, Platform or Auto
    Approved).  Two per-rebate aggregates decide it, so no window runs over a
    rebate's versions.
    """
    per_rebate = rebates.groupBy("rebate_id").agg(
        F.min(F.when(F.col("status_enum").isin(*APPROVED_CODES), F.col("synced_at"))).alias("_approved"),
        F.max(F.when(F.col("status_enum").isin(*WAITING_CODES), F.col("synced_at"))).alias("_waiting"),
    ).where(F.col("_approved").isNotNull())
    supplier = current_rebates(rebates).select("rebate_id", "supplier_id")
    flagged = per_rebate.join(supplier, "rebate_id").withColumn(
        "_regressed", F.coalesce(F.col("_waiting") > F.col("_approved"), F.lit(False))
    )
    out = flagged.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("approved_rebates"), F.count_if("_regressed").alias("regressed_rebates")
    )
    return out.withColumn("regressed_share", F.col("regressed_rebates") / F.col("approved_rebates"))


def rebate_status_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebates sent back to Pending or Supplier Disputed after approval, per supplier."""
    return status_regressions(read_table(spark, tables_dir, "rebates"))


def value_by_currency(current: DataFrame) -> DataFrame:
    """Current rebates and their summed amounts per tenant, currency and submission month (currencies kept apart)."""
    dated = current.where(F.col("submission_date").isNotNull())
    return dated.groupBy("tenant_id", "currency", F.trunc("submission_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rebates"), F.sum("rebate_amount").alias("amount")
    )


def tenant_rebate_value_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rebate amounts per tenant and currency by submission month, for finance reconciliation."""
    return value_by_currency(current_rebates(read_table(spark, tables_dir, "rebates")))


# ---------------------------------------------------------------- claims on receipt lines

DECLINED_CODE = 5


def claims(rebates: DataFrame, line_items: DataFrame) -> DataFrame:
    """The rebates that claim each receipt line: one row per ``guid_key`` and rebate, however often they are linked.

    Both inputs are current versions.
    """
    links = rebates.select(
        "rebate_id", "supplier_id", "status_enum", "created_on", F.explode("supplier_line_item_ids").alias("supplier_line_item_id")
    )
    keys = line_items.select("supplier_line_item_id", guid_key("external_line_item_guid").alias("guid_key"))
    linked = links.join(keys.where(F.col("guid_key").isNotNull()), "supplier_line_item_id")
    return linked.select("guid_key", "rebate_id", "supplier_id", "status_enum", "created_on").distinct()


def competing_claims(rebates: DataFrame, line_items: DataFrame) -> DataFrame:
    """Claims on receipt lines that two or more rebates claim, numbered by creation; declined rebates claim nothing.

    Claims are numbered by range, so a line that very many rebates claim is spread over many tasks.
    """
    open_rebates = rebates.where(F.col("status_enum").isNull() | (F.col("status_enum") != DECLINED_CODE))
    all_claims = claims(open_rebates, line_items).where(F.col("guid_key") != "")
    totals = all_claims.groupBy(F.col("guid_key").alias("_guid")).agg(
        F.count(F.lit(1)).alias("claims"), F.count_if(F.col("status_enum") == PAID_CODE).alias("paid_claims")
    )
    competing = all_claims.join(totals.where(F.col("claims") > 1), F.col("guid_key") == F.col("_guid"))
    numbered = number_within(competing.drop("_guid"), "guid_key", [("created_on", "asc"), ("rebate_id", "asc")], name="claim_no")
    return numbered.select("guid_key", "rebate_id", "supplier_id", "status_enum", "claims", "claim_no", "paid_claims")


def duplicate_rebate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines claimed by more than one rebate, one row per claim."""
    return competing_claims(
        current_rebates(read_table(spark, tables_dir, "rebates")),
        current_line_items(read_table(spark, tables_dir, "rebate_supplier_line_items")),
    )
