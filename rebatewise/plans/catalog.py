"""Product catalog building from brand web shops and a distributor feed.

The upload build links scraped brand products to the distributor's feed by
external id, scores completeness, keeps one record per identifier (UPC, model,
SKU, GTIN) and screens the survivors against the existing catalog: a known UPC
drops the product, a known model only raises a flag for review.

Identifier comparisons use the keys of ``functions.keys``.  Existence checks
against the catalog unpivot its identifier columns into one key column and
use hash joins, so no check becomes a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.ordering import since_epoch
from rebatewise.functions.keys import digit_key, digit_key_unpadded, non_blank, present, text_key
from rebatewise.operators.dedupe import first_on_every_key
from rebatewise.operators.events import drop_replays, flatten_attempts
from rebatewise.operators.graph import connected_components
from rebatewise.sources.tables import read_table

DEFAULT_BRAND = "norvik"

CATALOG_TEXT_FIELDS = [
    ("part_number", "manufacturer_part_number"),
    ("sku", "manufacturer_sku"),
    ("model_number", "manufacturer_model_number"),
]

# Best linked record first: most complete, longest description, lowest vendor then scrape id.
BEST_RECORD = [("quality_score", "desc"), ("desc_len", "desc"), ("vendor_product_id", "asc"), ("product_id", "asc")]

UPLOAD_COLUMNS = [
    "uuid",
    "family",
    "manufacturer_part_number",
    "manufacturer_sku",
    "manufacturer_model_number",
    "upc",
    "ean",
    "manufacturer_product_name",
    "product_url",
    "manufacturer_description",
    "brand",
    "brand_name",
    "publish_status",
    "model_matches_identifier_in_catalog",
    "duplicate_upc_in_catalog",
    "scraped_product_id",
    "vendor_external_id",
    "vendor_store_sku",
    "image_urls",
]

UPLOAD_ORDER = ["brand", "manufacturer_part_number"]

ALL_BRANDS_COLUMNS = [
    "brand_key",
    "uuid",
    "manufacturer_part_number",
    "upc",
    "manufacturer_product_name",
    "product_url",
    "brand",
    "model_matches_identifier_in_catalog",
    "scraped_product_id",
    "vendor_external_id",
    "vendor_store_sku",
    "image_urls",
]


def filled(c: str) -> Column:
    """1 when the text is non-NULL and not '' (a single space counts), else 0."""
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), 1).otherwise(0)


# ---------------------------------------------------------------- existing catalog


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Normalized match keys of every catalog product."""
    return catalog.select(
        "product_uuid",
        text_key("manufacturer_part_number").alias("part_number_key"),
        text_key("manufacturer_sku").alias("sku_key"),
        text_key("manufacturer_model_number").alias("model_number_key"),
        digit_key("upc").alias("upc_key"),
    )


def catalog_identifier_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized match keys for every product in the existing catalog."""
    return catalog_keys(read_table(spark, tables_dir, "product_catalog"))


def catalog_model_keys(catalog: DataFrame) -> DataFrame:
    """(product_uuid, field, priority, key) for the three text identifiers, non-empty keys only."""
    parts = [
        catalog.select(
            "product_uuid", F.lit(name).alias("field"), F.lit(i).alias("priority"), text_key(col).alias("key")
        )
        for i, (name, col) in enumerate(CATALOG_TEXT_FIELDS, start=1)
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(present("key"))


def identifier_index(catalog: DataFrame) -> DataFrame:
    """Distinct non-empty catalog identifier keys by kind, with the number of products carrying each."""
    models = catalog_model_keys(catalog).select(F.lit("model").alias("kind"), F.col("key").alias("identifier_key"), "product_uuid")
    upcs = catalog.select(F.lit("upc").alias("kind"), digit_key("upc").alias("identifier_key"), "product_uuid").where(
        present("identifier_key")
    )
    return (
        models.unionByName(upcs)
        .groupBy("kind", "identifier_key")
        .agg(F.count_distinct("product_uuid").alias("products"))
    )


def catalog_identifier_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct normalized identifiers of the existing catalog by kind, with product counts."""
    return identifier_index(read_table(spark, tables_dir, "product_catalog"))


def duplicate_upcs(catalog: DataFrame) -> DataFrame:
    """UPC keys shared by two or more catalog products, with their ids and raw UPC texts."""
    keyed = catalog.select("product_uuid", "upc", digit_key("upc").alias("upc_key")).where(present("upc_key"))
    grouped = keyed.groupBy("upc_key").agg(
        F.count_distinct("product_uuid").alias("products"),
        F.array_sort(F.collect_set("product_uuid")).alias("product_uuids"),
        F.array_sort(F.collect_set("upc")).alias("raw_upcs"),
    )
    return grouped.where(F.col("products") >= 2)


def catalog_duplicate_upcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of catalog products sharing one UPC once formatting is ignored."""
    return duplicate_upcs(read_table(spark, tables_dir, "product_catalog"))


# ---------------------------------------------------------------- scrape and vendor feed


def distinct_scrape(scrape: DataFrame) -> DataFrame:
    """Scrape rows with exact copies removed (copies share their product_id)."""
    return drop_replays(scrape, "product_id")


def fetched_ok(status: str = "Success") -> Column:
    """True when any fetch check of the page has exactly this status."""
    return F.coalesce(F.exists("fetch_checks", lambda c: c["status"] == status), F.lit(False))


def admitted_scrape(scrape: DataFrame, brand: str | None = None) -> DataFrame:
    """Distinct scrape rows fetched successfully with a non-blank model, keyed.

    ``brand`` keeps one brand (lowercase compare, spaces kept); ``brand_key``
    carries lower(brand) for builds over every brand.
    """
    rows = scrape.where(fetched_ok() & non_blank("model") & F.col("brand").isNotNull())
    if brand is not None:
        rows = rows.where(F.lower("brand") == F.lit(brand.lower()))
    rows = distinct_scrape(rows)
    return rows.select(
        "*",
        F.lower("brand").alias("brand_key"),
        text_key("model").alias("model_key"),
        text_key("store_sku").alias("sku_key"),
        digit_key("gtin").alias("gtin_key"),
    )


def brand_admission(scrape: DataFrame, brand: str) -> DataFrame:
    """Admitted scrape rows of one brand with their match keys."""
    rows = admitted_scrape(scrape, brand)
    return rows.select("product_id", "brand", "model", "product_url", "model_key", "sku_key", "gtin_key")


def brand_scrape_admission(spark: SparkSession, tables_dir: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Scraped products of one brand fetched successfully and carrying a model, with match keys."""
    return brand_admission(read_table(spark, tables_dir, "website_products_scrape"), brand)


def admitted_vendor(vendor: DataFrame, brand: str | None = None) -> DataFrame:
    """Vendor rows with a non-blank UPC and SKU, keyed; optionally one brand."""
    rows = vendor.where(non_blank("upc") & non_blank("store_sku") & F.col("brand_name").isNotNull())
    if brand is not None:
        rows = rows.where(F.lower("brand_name") == F.lit(brand.lower()))
    return rows.select("*", F.lower("brand_name").alias("brand_key"), digit_key("upc").alias("upc_key"))


def link_feeds(scrape_rows: DataFrame, vendor_rows: DataFrame, same_brand: bool) -> DataFrame:
    """Scrape x vendor rows linked on external id = product_id as text (exact), with score."""
    s = scrape_rows.select(
        "product_id",
        F.col("brand").alias("scrape_brand"),
        "model",
        "product_name",
        "product_url",
        "description",
        F.col("store_sku").alias("scrape_store_sku"),
        *[c for c in ("brand_key", "model_key", "sku_key", "gtin_key") if c in scrape_rows.columns],
        F.col("product_id").cast("string").alias("_pid_text"),
    )
    v = vendor_rows.select(
        "vendor_product_id",
        "external_product_id",
        "brand_name",
        "title",
        F.col("store_sku").alias("vendor_store_sku"),
        F.col("upc").alias("vendor_upc"),
        F.col("product_url").alias("vendor_product_url"),
        "image_urls",
        *[F.col(c).alias(f"v_{c}") for c in ("brand_key", "upc_key") if c in vendor_rows.columns],
    )
    cond = F.col("external_product_id") == F.col("_pid_text")
    if same_brand:
        cond = cond & (F.col("brand_key") == F.col("v_brand_key"))
    joined = s.join(v, cond).drop("_pid_text")
    score = filled("description") + filled("image_urls") + filled("vendor_product_url") + filled("title")
    return joined.withColumns(
        {"quality_score": score.cast("int"), "desc_len": F.length(F.coalesce("description", F.lit(""))).cast("int")}
    )


def vendor_links(scrape: DataFrame, vendor: DataFrame) -> DataFrame:
    """Scrape x vendor rows linked by external id, with completeness score and description length."""
    linked = link_feeds(distinct_scrape(scrape), vendor, same_brand=False)
    return linked.select(
        "product_id",
        "vendor_product_id",
        "scrape_brand",
        F.col("brand_name").alias("vendor_brand"),
        F.col("quality_score").alias("score"),
        "desc_len",
    )


def scrape_vendor_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped and vendor products linked by external id, with completeness score, all brands."""
    return vendor_links(read_table(spark, tables_dir, "website_products_scrape"), read_table(spark, tables_dir, "vendor_products"))


def link_coverage(vendor: DataFrame, scrape: DataFrame) -> DataFrame:
    """Vendor rows that link to no scraped product, with the reason."""
    ids = scrape.select(F.col("product_id").cast("string").alias("_pid")).distinct()
    unlinked = vendor.join(ids, F.col("external_product_id") == F.col("_pid"), "left_anti")
    loose = ids.select(F.col("_pid").alias("_loose"), F.lit(True).alias("_fmt"))
    normalized = F.regexp_replace(F.trim("external_product_id"), "^0+", "")
    flagged = unlinked.join(loose, normalized == F.col("_loose"), "left")
    reason = (
        F.when(F.col("external_product_id").isNull(), "missing id")
        .when(F.col("_fmt").isNotNull(), "format")
        .otherwise("unknown id")
    )
    return flagged.select("vendor_product_id", "external_product_id", reason.alias("reason"))


def vendor_link_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor feed rows that link to no scraped product, with the reason."""
    return link_coverage(read_table(spark, tables_dir, "vendor_products"), read_table(spark, tables_dir, "website_products_scrape"))


def fetch_health(scrape: DataFrame) -> DataFrame:
    """Per page url: checks, successes, latest status, and whether outcomes conflict."""
    rows = distinct_scrape(scrape.select("product_id", "product_url", "fetch_checks"))
    checks = flatten_attempts(rows, "fetch_checks", ["product_url"], outer=True, position="check_no")
    has = F.col("check_no").isNotNull()
    # Latest check: newest checked_at (NULL last), then status ascending (NULL last).
    latest_key = F.struct(
        F.col("checked_at").isNull(),
        -since_epoch(F.col("checked_at")),
        F.col("status").isNull(),
        F.col("status").alias("status"),
    )
    agg = checks.groupBy("product_url").agg(
        F.count("check_no").alias("checks"),
        F.count_if(F.col("status") == "Success").alias("successes"),
        F.min(F.when(has, latest_key)).alias("_latest"),
        F.count_distinct("status").alias("_statuses"),
    )
    return agg.select(
        "product_url",
        "checks",
        "successes",
        F.col("_latest.status").alias("last_status"),
        (F.col("successes") > 0).alias("admitted"),
        (F.col("_statuses") >= 2).alias("conflicting"),
    )


def scrape_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcome summary per scraped page, flagging no success or conflicting outcomes."""
    return fetch_health(read_table(spark, tables_dir, "website_products_scrape"))


def model_collisions(scrape: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scraped products whose model key equals a catalog identifier, with the first matching field."""
    rows = distinct_scrape(scrape.select("product_id", "model")).select(
        "product_id", "model", text_key("model").alias("_mk")
    ).where(present("_mk"))
    keys = catalog_model_keys(catalog)
    hits = rows.join(keys, F.col("_mk") == F.col("key"))
    first = hits.groupBy("product_id", "model", "product_uuid").agg(
        F.min(F.struct("priority", "field")).alias("_f")
    )
    return first.select("product_id", "model", "product_uuid", F.col("_f.field").alias("matched_field"))


def catalog_model_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped products whose model already appears as an identifier in the existing catalog."""
    return model_collisions(read_table(spark, tables_dir, "website_products_scrape"), read_table(spark, tables_dir, "product_catalog"))


# ---------------------------------------------------------------- upload build


def stable_uuid(*cols: str) -> Column:
    """A UUID-shaped id derived from the record's lineage, so reruns give the same ids."""
    h = F.md5(F.concat_ws("\u0001", F.lit("catalog-upload"), *[F.col(c).cast("string") for c in cols]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def best_records(scrape: DataFrame, vendor: DataFrame, brand: str | None = None) -> DataFrame:
    """Linked products of one brand, or of each, that rank first on all of their identifiers within the brand."""
    linked = link_feeds(admitted_scrape(scrape, brand), admitted_vendor(vendor, brand), same_brand=True)
    linked = linked.withColumnRenamed("v_upc_key", "upc_key").drop("v_brand_key")
    return first_on_every_key(
        linked,
        ["vendor_product_id", "product_id"],
        ["upc_key", "model_key", "sku_key", "gtin_key"],
        BEST_RECORD,
        scope=["brand_key"],
    )


def build_catalog(
    scrape: DataFrame, vendor: DataFrame, catalog: DataFrame, brand: str | None = None, random_ids: bool = False
) -> DataFrame:
    """Upload-ready products, deduplicated per brand and screened against the catalog.

    With ``brand`` only that brand is built; otherwise every brand is built at
    once, each competing only within itself (``brand_key``).
    """
    return catalog_export(screen_catalog(best_records(scrape, vendor, brand), catalog), random_ids)


def flag_existing(df: DataFrame, key: str, existing_keys: DataFrame, name: str) -> DataFrame:
    """Add ``name`` = the non-empty ``key`` appears among ``existing_keys`` (one column of keys).

    The existing keys are deduplicated first, so the check is a hash join that
    never multiplies rows.
    """
    known = existing_keys.select(F.col(existing_keys.columns[0]).alias("_known")).where(present("_known")).distinct()
    flagged = df.join(known.withColumn("_hit", F.lit(True)), F.col(key) == F.col("_known"), "left")
    return flagged.withColumn(name, F.coalesce(F.col("_hit") & present(key), F.lit(False))).drop("_known", "_hit")


def screen_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop rows whose UPC key is already a catalog UPC; flag models already used as catalog identifiers.

    Empty keys never match.  Both checks are hash joins against distinct keys.
    """
    catalog_upcs = catalog.select(digit_key("upc").alias("_cu")).where(present("_cu")).distinct()
    kept = df.join(catalog_upcs, F.col("upc_key") == F.col("_cu"), "left_anti")
    models = catalog_model_keys(catalog).select("key")
    return flag_existing(kept, "model_key", models, "model_matches_identifier_in_catalog")


def catalog_export(df: DataFrame, random_ids: bool = False) -> DataFrame:
    """Shape screened products into the upload table: model as the three manufacturer ids,
    scrape brand as both brand columns, constants, flags and lineage."""
    uuid = F.expr("uuid()") if random_ids else stable_uuid("brand_key", "product_id", "vendor_product_id")
    return df.select(
        "brand_key",
        uuid.alias("uuid"),
        F.lit("GenericProduct").alias("family"),
        F.col("model").alias("manufacturer_part_number"),
        F.col("model").alias("manufacturer_sku"),
        F.col("model").alias("manufacturer_model_number"),
        F.col("vendor_upc").alias("upc"),
        F.lit(None).cast("string").alias("ean"),
        F.col("product_name").alias("manufacturer_product_name"),
        "product_url",
        F.col("description").alias("manufacturer_description"),
        F.col("scrape_brand").alias("brand"),
        F.col("scrape_brand").alias("brand_name"),
        F.lit("disabled").alias("publish_status"),
        "model_matches_identifier_in_catalog",
        F.lit(False).alias("duplicate_upc_in_catalog"),
        F.col("product_id").cast("string").alias("scraped_product_id"),
        F.col("external_product_id").alias("vendor_external_id"),
        "vendor_store_sku",
        "image_urls",
    )


def product_catalog_upload(spark: SparkSession, tables_dir: str, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Upload file for one brand, sorted by brand then model."""
    built = build_catalog(
        read_table(spark, tables_dir, "website_products_scrape"),
        read_table(spark, tables_dir, "vendor_products"),
        read_table(spark, tables_dir, "product_catalog"),
        brand,
    )
    return built.select(*UPLOAD_COLUMNS).orderBy(*UPLOAD_ORDER)


def catalog_build_all_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload build for every brand at once, each brand deduplicated on its own."""
    built = build_catalog(
        read_table(spark, tables_dir, "website_products_scrape"),
        read_table(spark, tables_dir, "vendor_products"),
        read_table(spark, tables_dir, "product_catalog"),
    )
    return built.select(*ALL_BRANDS_COLUMNS)


# ---------------------------------------------------------------- identity clusters


def identity_clusters(scrape: DataFrame, vendor: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scrape, vendor and catalog products grouped by shared identifiers.

    Nodes are 's<product_id>', 'v<vendor_product_id>' and 'c<product_uuid>'.
    Two nodes are linked when they share a non-empty text key (model, SKU,
    part or model number) or a non-empty digit key without leading zeros (GTIN,
    UPC), or when a vendor row's external id is a scrape product id.  Each key
    becomes one vertex ('~T:' or '~D:' prefix, which sorts after every node id),
    so a key shared by n products adds n edges, not n^2.
    """
    s = distinct_scrape(scrape.select("product_id", "model", "store_sku", "gtin")).select(
        F.concat(F.lit("s"), F.col("product_id").cast("string")).alias("node"),
        "product_id",
        "model",
        "store_sku",
        "gtin",
    )
    v = vendor.select(
        F.concat(F.lit("v"), F.col("vendor_product_id").cast("string")).alias("node"), "external_product_id", "store_sku", "upc"
    )
    c = catalog.select(
        F.concat(F.lit("c"), F.col("product_uuid")).alias("node"),
        "manufacturer_part_number",
        "manufacturer_sku",
        "manufacturer_model_number",
        "upc",
    )
    nodes = s.select("node").unionByName(v.select("node")).unionByName(c.select("node"))

    def keyed(df: DataFrame, col: str, pool: str) -> DataFrame:
        key = text_key(col) if pool == "T" else digit_key_unpadded(col)
        return df.select(F.col("node").alias("src"), F.concat(F.lit(f"~{pool}:"), key).alias("dst")).where(
            present(key)
        )

    key_edges = [
        keyed(s, "model", "T"),
        keyed(s, "store_sku", "T"),
        keyed(v, "store_sku", "T"),
        keyed(c, "manufacturer_part_number", "T"),
        keyed(c, "manufacturer_sku", "T"),
        keyed(c, "manufacturer_model_number", "T"),
        keyed(s, "gtin", "D"),
        keyed(v, "upc", "D"),
        keyed(c, "upc", "D"),
    ]
    id_edges = v.join(
        s.select(F.col("node").alias("_s"), F.col("product_id").cast("string").alias("_pid")),
        F.col("external_product_id") == F.col("_pid"),
    ).select(F.col("node").alias("src"), F.col("_s").alias("dst"))
    edges = id_edges
    for part in key_edges:
        edges = edges.unionByName(part)
    components = connected_components(edges)
    labelled = nodes.join(components, nodes["node"] == components["vertex"], "left").select(
        F.col("node").alias("node_id"), F.coalesce("component", "node").alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("node_id", "cluster_id", "cluster_size")


def product_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped, vendor and catalog products grouped into identity clusters through shared identifiers."""
    return identity_clusters(
        read_table(spark, tables_dir, "website_products_scrape"),
        read_table(spark, tables_dir, "vendor_products"),
        read_table(spark, tables_dir, "product_catalog"),
    )


# ---------------------------------------------------------------- missing UPCs


def upc_backfill(catalog: DataFrame, scrape: DataFrame, vendor: DataFrame) -> DataFrame:
    """UPCs for catalog products that lack one, from vendor products linked to a scraped product of the same model.

    A UPC is proposed only where all candidates agree.  Candidates are reduced to one row per model and UPC before they
    meet the catalog, so repeated scrape rows change nothing.
    """
    upc = digit_key_unpadded("upc")
    linked = link_feeds(distinct_scrape(scrape), vendor, same_brand=False)
    offers = linked.select(text_key("model").alias("key"), digit_key_unpadded("vendor_upc").alias("offered"), "vendor_product_id")
    offers = offers.where(present("key") & present("offered")).groupBy("key", "offered").agg(F.min("vendor_product_id").alias("_vendor"))
    lacking = catalog_model_keys(catalog.where(upc == "")).select("product_uuid", "key").distinct()
    found = lacking.join(offers, "key").groupBy("product_uuid").agg(
        F.count_distinct("offered").alias("candidate_upcs"), F.min("offered").alias("_upc"), F.min("_vendor").alias("_vendor")
    )
    agreed = F.col("candidate_upcs") == 1
    found = found.select(
        "product_uuid", "candidate_upcs", F.when(agreed, F.col("_upc")).alias("upc_key"), F.when(agreed, F.col("_vendor")).alias("vendor_product_id")
    )
    known = catalog.select(upc.alias("_known")).distinct()
    checked = found.join(known, F.col("upc_key") == F.col("_known"), "left")
    taken = F.when(F.col("upc_key").isNotNull(), F.col("_known").isNotNull())
    return checked.select(*found.columns, taken.alias("already_in_catalog"))


def catalog_upc_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPCs for existing catalog products that lack one, taken from scraped and vendor products of the same model."""
    return upc_backfill(
        read_table(spark, tables_dir, "product_catalog"),
        read_table(spark, tables_dir, "website_products_scrape"),
        read_table(spark, tables_dir, "vendor_products"),
    )
