"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps types stable
across files, lets Spark prune nested struct fields inside the attempt arrays,
and lets streaming readers start without listing the data first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEW_ATTEMPT = (
    "STRUCT<reviewer_id: BIGINT, reviewed_at: TIMESTAMP_NTZ, matched_product_id: BIGINT, match_type: STRING>"
)
MATCH_ATTEMPT = "STRUCT<match_date: TIMESTAMP_NTZ, match_type: STRING, top_confidence_score: INT>"
FETCH_CHECK = "STRUCT<status: STRING, http_code: INT, checked_at: TIMESTAMP_NTZ>"
REBATE_TERM = "STRUCT<term_id: BIGINT, term_status: STRING>"
PARSED_DOCUMENT = "STRUCT<origin_entity_id: STRING, global_product_catalog_id: STRING, ocr_vendor_name: STRING>"

SCHEMAS: dict[str, str] = {
    "review_events": (
        "event_id BIGINT, line_item_id BIGINT, created_at TIMESTAMP_NTZ, bucket_placement_method STRING, "
        f"bucket_name STRING, review_attempts ARRAY<{REVIEW_ATTEMPT}>"
    ),
    "user_accounts": (
        "user_id BIGINT, first_name STRING, last_name STRING, email STRING, is_active BOOLEAN, "
        "created_at TIMESTAMP_NTZ"
    ),
    "product_match_events": (
        f"document_id BIGINT, received_at TIMESTAMP_NTZ, parsed_document {PARSED_DOCUMENT}, "
        f"match_attempts ARRAY<{MATCH_ATTEMPT}>"
    ),
    "purchase_line_items": (
        "line_item_guid STRING, line_item_title STRING, uploaded_at TIMESTAMP_NTZ, purchased_at TIMESTAMP_NTZ, "
        "customer_id BIGINT, quantity STRING, unit_cost STRING"
    ),
    "product_catalog": (
        "product_uuid STRING, manufacturer_product_name STRING, manufacturer_part_number STRING, "
        "manufacturer_sku STRING, manufacturer_model_number STRING, upc STRING"
    ),
    "rebate_products": (
        f"product_id BIGINT, global_product_catalog_id STRING, product_name STRING, terms ARRAY<{REBATE_TERM}>"
    ),
    "rebates": (
        "rebate_id BIGINT, status_enum INT, supplier_id BIGINT, tenant_id BIGINT, submission_date DATE, "
        "created_on DATE, synced_at TIMESTAMP_NTZ, rebate_amount DECIMAL(12,2), currency STRING, "
        "supplier_line_item_ids ARRAY<BIGINT>"
    ),
    "rebate_supplier_line_items": (
        "supplier_line_item_id BIGINT, external_line_item_guid STRING, external_line_item_id BIGINT, "
        "tenant_id BIGINT, synced_at TIMESTAMP_NTZ"
    ),
    "product_match_line_items": (
        "line_item_guid STRING, global_product_catalog_id STRING, source_system STRING, customer_id BIGINT, "
        "line_item_title STRING, product_match_confidence_score INT, sku STRING, ocr_vendor_name STRING"
    ),
    "reviewed_line_titles": (
        "title_id BIGINT, line_item_title STRING, global_product_catalog_id STRING, reviewed_at TIMESTAMP_NTZ"
    ),
    "purchase_line_reuploads": (
        "line_item_guid STRING, line_item_title STRING, uploaded_at TIMESTAMP_NTZ, purchased_at TIMESTAMP_NTZ, "
        "customer_id BIGINT, quantity STRING, unit_cost STRING"
    ),
    "rebate_suppliers": "supplier_id BIGINT, supplier_name STRING",
    "website_products_scrape": (
        "product_id BIGINT, brand STRING, model STRING, product_name STRING, product_url STRING, "
        "description STRING, store_sku STRING, gtin STRING, scraped_at TIMESTAMP_NTZ, "
        f"fetch_checks ARRAY<{FETCH_CHECK}>"
    ),
    "vendor_products": (
        "vendor_product_id BIGINT, external_product_id STRING, brand_name STRING, title STRING, store_sku STRING, "
        "upc STRING, description STRING, product_url STRING, image_urls STRING"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a folder or a single Parquet file)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
