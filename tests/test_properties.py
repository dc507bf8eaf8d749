"""Results do not depend on partitioning; invariants between reports hold."""

import os
from collections import Counter

import pytest

from rebatewise.plans import catalog, rebates, reviews, workload
from tests.compare import canon


def rows(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


@pytest.mark.parametrize(
    "job",
    [
        reviews.manual_attempt_sequence,
        reviews.review_corrections_all_reviewers,
        catalog.product_catalog_upload,
        rebates.rebate_enrichment,
        workload.daily_incoming_counts,
    ],
    ids=lambda j: j.__name__,
)
def test_same_result_with_other_partition_counts(spark, data_root, job):
    tables = os.path.join(data_root, "odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows(job(spark, tables))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows(job(spark, tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_report_invariants(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    matrix = rebates.rebate_status_matrix(spark, tables).collect()
    for r in matrix:
        cells = [r[f"Supplier_{c}"] for c in "ABCDEFGHIJ"]
        assert r.total == sum(c or 0 for c in cells)
        assert all(c is None or c > 0 for c in cells)
    base = rebates.rebate_enrichment(spark, tables).select("rebate_id").distinct().count()
    stored = spark.read.parquet(os.path.join(tables, "rebates.parquet")).select("rebate_id").distinct().count()
    assert base == stored
    all_corr = rows(reviews.review_corrections_all_reviewers(spark, tables).where("original_reviewer_id = 100103"))
    assert all_corr == rows(reviews.labeling_accuracy_audit(spark, tables))
    upload = catalog.product_catalog_upload(spark, tables)
    assert upload.select("uuid").distinct().count() == upload.count()
    per_brand = rows(catalog.catalog_build_all_brands(spark, tables).where("brand_key = 'norvik'").drop("brand_key"))
    assert per_brand == rows(upload.select(*catalog.ALL_BRANDS_COLUMNS[1:]))
