"""Products across the catalog, scraped web shops and the vendor feed: why some are left out, and one record for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.keys import digit_key, digit_key_unpadded, non_blank, present
from rebatewise.plans.catalog import best_records, fetched_ok, flag_existing, identity_clusters
from rebatewise.sources.tables import read_table


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "website_products_scrape"),
        read_table(spark, tables_dir, "vendor_products"),
        read_table(spark, tables_dir, "product_catalog"),
    )


# ---------------------------------------------------------------- steps of the catalog build


def build_outcomes(scrape: DataFrame, vendor: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every scraped product with the step at which it leaves the catalog build, or 'ready'.

    The vendor feed is reduced to one row per external id and brand before it meets the products, so an id that many
    vendor rows share does not multiply them.
    """
    products = scrape.select(
        "product_id", F.lower("brand").alias("brand_key"), fetched_ok().alias("_fetched"), non_blank("model").alias("_model")
    ).distinct()
    complete = non_blank("upc") & non_blank("store_sku")
    offers = vendor.groupBy("external_product_id", F.lower("brand_name").alias("_brand")).agg(F.max(complete).alias("_complete"))
    same_brand = F.col("_brand") == F.col("brand_key")
    linked = products.join(offers, F.col("product_id").cast("string") == F.col("external_product_id"), "left")
    linked = linked.groupBy(*products.columns).agg(
        F.count("external_product_id").alias("_offers"),
        F.count_if(same_brand).alias("_own"),
        F.count_if(same_brand & F.col("_complete")).alias("_usable"),
    )
    known_upcs = catalog.select(digit_key("upc").alias("upc_key"))
    best = flag_existing(best_records(scrape, vendor), "upc_key", known_upcs, "_listed")
    best = best.groupBy("product_id").agg(F.min("_listed").alias("_listed"))
    outcome = (
        F.when(F.col("brand_key").isNull(), "no brand")
        .when(~F.col("_fetched"), "not fetched")
        .when(~F.col("_model"), "no model")
        .when(F.col("_offers") == 0, "not in vendor feed")
        .when(F.col("_own") == 0, "other vendor brand")
        .when(F.col("_usable") == 0, "vendor incomplete")
        .when(F.col("_listed").isNull(), "duplicate")
        .when(F.col("_listed"), "already in catalog")
        .otherwise("ready")
    )
    return linked.join(best, "product_id", "left").select("product_id", "brand_key", outcome.alias("outcome"))


def catalog_build_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scraped product with the step at which it leaves the catalog build, to mend gaps at their source."""
    return build_outcomes(*_feeds(spark, tables_dir))


# ---------------------------------------------------------------- one record per product


def _first_filled(name: str, usable: Column | None = None) -> Column:
    """The value of the first member, in ``_order``, that has one."""
    usable = non_blank(name) if usable is None else usable
    return F.min(F.when(usable, F.struct("_order", F.col(name).alias("value"))))["value"].alias(name)


def merged_products(scrape: DataFrame, vendor: DataFrame, catalog: DataFrame) -> DataFrame:
    """One record per cluster of products that share identifiers; catalog values go first, then scraped, then vendor ones.

    ``merged_uuids`` lists the catalog products that the record replaces.  Values are picked by combined aggregates, so a
    cluster of very many products is reduced before the shuffle.
    """

    def member(prefix: str, source: int, row_id: str, **values: str):
        text_id = F.col(row_id).cast("string")
        number_id = F.lit(0).cast("long") if source == 0 else F.col(row_id)
        order = F.struct(F.lit(source).alias("source"), number_id.alias("number"), text_id.alias("text"))
        return [F.concat(F.lit(prefix), text_id).alias("node_id"), order.alias("_order"), *(F.col(c).alias(n) for n, c in values.items())]

    members = catalog.select(
        "product_uuid",
        *member("c", 0, "product_uuid", product_name="manufacturer_product_name", model="manufacturer_model_number", upc="upc"),
    )
    scraped = scrape.select(
        *member("s", 1, "product_id", product_name="product_name", model="model", upc="gtin", brand="brand", description="description")
    )
    offered = vendor.select(
        *member(
            "v", 2, "vendor_product_id", product_name="title", upc="upc", brand="brand_name", description="description", image_urls="image_urls"
        )
    )
    members = members.unionByName(scraped, allowMissingColumns=True).unionByName(offered, allowMissingColumns=True)
    members = members.withColumn("_digits", digit_key_unpadded("upc"))
    digits = F.when(present("_digits"), F.col("_digits"))
    clusters = identity_clusters(scrape, vendor, catalog).distinct()
    return members.join(clusters, "node_id").groupBy("cluster_id").agg(
        _first_filled("product_name"),
        _first_filled("model"),
        _first_filled("upc", present("_digits")),
        _first_filled("brand"),
        _first_filled("description"),
        _first_filled("image_urls"),
        F.array_sort(F.collect_set("product_uuid")).alias("merged_uuids"),
        F.max("cluster_size").alias("members"),
        F.coalesce(F.min(digits) < F.max(digits), F.lit(False)).alias("upc_conflict"),
    )


def unified_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged record per real product from the existing catalog, scraped and vendor products."""
    return merged_products(*_feeds(spark, tables_dir))
