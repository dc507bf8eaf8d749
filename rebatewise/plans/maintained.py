"""Tables maintained by merging batches: current versions, the enriched rebate table and upload builds.

Each table is a function of all rows seen, so the result does not depend on
how the input was split into batches or on their order, and a batch that is
already in the table changes nothing.  ``sources.versions`` keeps the tables, so
a run can stop at any point and be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.keys import guid_key
from rebatewise.operators.versions import merge_current, newest_first
from rebatewise.plans.catalog import DEFAULT_BRAND, UPLOAD_COLUMNS, build_catalog
from rebatewise.plans.rebates import LINE_ITEM_COLUMNS, REBATE_COLUMNS, enrich_links, stored_links
from rebatewise.sources.storage import work_dir
from rebatewise.sources.tables import SCHEMAS, read_table
from rebatewise.sources.versions import Version, VersionStore, buckets_with

# ---------------------------------------------------------------- current versions


def upsert_current(
    spark: SparkSession,
    root: str,
    batch_id: str,
    batch: DataFrame,
    keys: list[str],
    order: list[tuple[str, str]],
    table: str = "current",
) -> DataFrame:
    """Merge ``batch`` into the current-version table at ``root``; returns the current table."""
    store = VersionStore(spark, root)
    version = store.latest()
    if batch_id not in version.batches:
        bucket = version.bucket_of(keys[0])
        touched = buckets_with(batch.select(bucket))
        merged = merge_current(store.read(version, table, batch.schema, touched), batch, keys, order)
        version = store.commit(version, batch_id, {table: store.write_buckets(version, table, merged, bucket, touched)})
    return store.read(version, table, batch.schema)


def upsert_rebates(spark: SparkSession, root: str, batch_id: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of synced rebate records into the current rebate table."""
    return upsert_current(
        spark, root, batch_id, batch.select(*REBATE_COLUMNS), ["rebate_id"], newest_first("synced_at", REBATE_COLUMNS, ["rebate_id"])
    )


def upsert_line_items(spark: SparkSession, root: str, batch_id: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of supplier line item syncs into the current line item table."""
    keys = ["supplier_line_item_id"]
    return upsert_current(
        spark, root, batch_id, batch.select(*LINE_ITEM_COLUMNS), keys, newest_first("synced_at", LINE_ITEM_COLUMNS, keys)
    )


def maintain_rebates_current(spark: SparkSession, tables_dir: str, root: str | None = None, batch_id: str = "full") -> DataFrame:
    """Upsert the rebates table as one batch into a maintained current table."""
    root = root or work_dir(spark, "rebates_current")
    return upsert_rebates(spark, root, batch_id, read_table(spark, tables_dir, "rebates"))


def maintain_supplier_line_items_current(
    spark: SparkSession, tables_dir: str, root: str | None = None, batch_id: str = "full"
) -> DataFrame:
    """Upsert the supplier line item syncs as one batch into a maintained current table."""
    root = root or work_dir(spark, "supplier_line_items_current")
    return upsert_line_items(spark, root, batch_id, read_table(spark, tables_dir, "rebate_supplier_line_items"))


# ---------------------------------------------------------------- incremental enrichment

INCREMENTAL_COLUMNS = [
    "rebate_id",
    "supplier_line_item_id",
    "external_line_item_guid",
    "rebate_status_label",
    "supplier_name",
    "global_product_catalog_id",
    "line_item_synced_at",
    "days_between_created_and_submitted",
]

_LINKS, _ITEMS, _MATCHES, _SUPPLIERS, _ENRICHED = "links", "line_items", "matches", "suppliers", "enriched"
_ENRICHED_SCHEMA = (
    "rebate_id BIGINT, supplier_line_item_id BIGINT, external_line_item_guid STRING, rebate_status_label STRING, "
    "supplier_name STRING, global_product_catalog_id STRING, line_item_synced_at TIMESTAMP_NTZ, "
    "days_between_created_and_submitted INT"
)


def apply_enrichment_batch(
    spark: SparkSession,
    root: str,
    batch_id: str,
    rebates_batch: DataFrame,
    items_batch: DataFrame,
    matches_batch: DataFrame,
    suppliers_batch: DataFrame,
) -> DataFrame:
    """Fold new rebate rows, line item versions, product matches and supplier names into the enriched rebate table.

    Any of the four may be empty, and rows may arrive before or after those they belong to.  Rebate links, line items
    and enriched rows share buckets by line item.  A batch recomputes the buckets that hold its links or line items,
    line items that its product matches name, or links to its suppliers.  Every stored rebate row is kept
    (versions and copies), as in ``rebates.enrich``.
    """
    store = VersionStore(spark, root)
    old = store.latest()
    if batch_id in old.batches:
        return store.read(old, _ENRICHED, _ENRICHED_SCHEMA)

    # A link without a line item goes by its rebate.
    place = old.bucket_of(F.coalesce("supplier_line_item_id", "rebate_id"))
    by_match = old.bucket_of(guid_key("line_item_guid"))
    links, items = stored_links(rebates_batch), items_batch.select(*LINE_ITEM_COLUMNS)
    old_links = store.read(old, _LINKS, links.schema)
    old_items = store.read(old, _ITEMS, SCHEMAS["rebate_supplier_line_items"])
    matched = old_items.join(
        matches_batch.select(guid_key("line_item_guid").alias("_guid")), guid_key("external_line_item_guid") == F.col("_guid"), "left_semi"
    )
    renamed = old_links.join(suppliers_batch.select("supplier_id"), "supplier_id", "left_semi")
    item_place = old.bucket_of("supplier_line_item_id")
    touched = buckets_with(links.select(place), items.select(item_place), matched.select(item_place), renamed.select(place))

    # Product matches and supplier names only grow; their own buckets are rewritten where the batch adds to them.
    match_buckets = buckets_with(matches_batch.select(by_match))
    grown_matches = store.read(old, _MATCHES, SCHEMAS["product_match_line_items"], match_buckets).unionByName(matches_batch)
    names = store.read(old, _SUPPLIERS, SCHEMAS["rebate_suppliers"]).unionByName(suppliers_batch)
    grown_links = store.read(old, _LINKS, links.schema, touched).unionByName(links)
    keys = ["supplier_line_item_id"]
    merged = merge_current(
        store.read(old, _ITEMS, SCHEMAS["rebate_supplier_line_items"], touched), items, keys, newest_first("synced_at", LINE_ITEM_COLUMNS, keys)
    )
    written = {
        _LINKS: store.write_buckets(old, _LINKS, grown_links, place, touched),
        _ITEMS: store.write_buckets(old, _ITEMS, merged, item_place, touched),
        _MATCHES: store.write_buckets(old, _MATCHES, grown_matches, by_match, match_buckets),
        _SUPPLIERS: store.write(_SUPPLIERS, names),
    }
    now = Version(tables=written)
    enriched = enrich_links(
        store.read(now, _LINKS, links.schema, touched),
        store.read(now, _ITEMS, SCHEMAS["rebate_supplier_line_items"], touched),
        store.read(now, _MATCHES, SCHEMAS["product_match_line_items"]),
        store.read(now, _SUPPLIERS, SCHEMAS["rebate_suppliers"]),
    ).select(*INCREMENTAL_COLUMNS)
    written[_ENRICHED] = store.write_buckets(old, _ENRICHED, enriched, place, touched)
    return store.read(store.commit(old, batch_id, written), _ENRICHED, _ENRICHED_SCHEMA)


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The enriched rebate table of the latest committed version."""
    store = VersionStore(spark, root)
    return store.read(store.latest(), _ENRICHED, _ENRICHED_SCHEMA)


def rebate_enrichment_incremental(
    spark: SparkSession, tables_dir: str, root: str | None = None, batch_id: str = "full"
) -> DataFrame:
    """Fold the rebate, line item, match and supplier tables, as one batch, into the maintained enriched table."""
    root = root or work_dir(spark, "rebate_enrichment_incremental")
    return apply_enrichment_batch(
        spark,
        root,
        batch_id,
        read_table(spark, tables_dir, "rebates"),
        read_table(spark, tables_dir, "rebate_supplier_line_items"),
        read_table(spark, tables_dir, "product_match_line_items"),
        read_table(spark, tables_dir, "rebate_suppliers"),
    )


# ---------------------------------------------------------------- catalog upload changes

_UPLOAD = "upload"
_COMPARED = [c for c in UPLOAD_COLUMNS if c != "uuid"]


def upload_changes(current: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Products that are new, gone or changed between two upload builds, matched on uuid.

    Upload ids are derived from each record's lineage, so the same product gets
    the same id in every build.  ``changed_fields`` names the columns that
    differ (NULL-safe comparison); unchanged products are not listed.
    """
    cur = current.select(*UPLOAD_COLUMNS)
    if previous is None:
        previous = cur.limit(0)
    prev = previous.select(F.col("uuid").alias("_puuid"), *[F.col(c).alias(f"_p_{c}") for c in _COMPARED])
    joined = cur.join(prev, F.col("uuid") == F.col("_puuid"), "full")
    diffs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in _COMPARED]), lambda x: x.isNotNull()
    )
    change = (
        F.when(F.col("_puuid").isNull(), "new")
        .when(F.col("uuid").isNull(), "gone")
        .when(F.size(diffs) > 0, "changed")
    )
    out = joined.select(
        F.coalesce("uuid", "_puuid").alias("uuid"),
        change.alias("change"),
        F.coalesce("scraped_product_id", "_p_scraped_product_id").alias("scraped_product_id"),
        F.coalesce("vendor_external_id", "_p_vendor_external_id").alias("vendor_external_id"),
        F.coalesce("manufacturer_part_number", "_p_manufacturer_part_number").alias("manufacturer_part_number"),
        F.when(F.col("_puuid").isNotNull() & F.col("uuid").isNotNull(), diffs).alias("changed_fields"),
    )
    return out.where(F.col("change").isNotNull())


def catalog_upload_changes(
    spark: SparkSession, tables_dir: str, brand: str = DEFAULT_BRAND, root: str | None = None
) -> DataFrame:
    """Build the brand's upload, keep it as the next version under ``root`` and list changes since the last one."""
    root = root or work_dir(spark, "catalog_upload_changes")
    store = VersionStore(spark, root)
    old = store.latest()
    build = build_catalog(
        read_table(spark, tables_dir, "website_products_scrape"),
        read_table(spark, tables_dir, "vendor_products"),
        read_table(spark, tables_dir, "product_catalog"),
        brand,
    ).select(*UPLOAD_COLUMNS)
    previous = store.read(old, _UPLOAD, build.schema) if old.number else None
    new = store.commit(old, f"build-{old.number + 1}", {_UPLOAD: store.write(_UPLOAD, build)})
    return upload_changes(store.read(new, _UPLOAD, build.schema), previous)
