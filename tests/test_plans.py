"""Physical plan shapes that matter at scale."""

import os

import pytest

from rebatewise.plans import catalog, ocr, productivity, rebates, reviews, workload


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOBS = [
    productivity.analyst_productivity_mtd,
    catalog.product_catalog_upload,
    catalog.catalog_build_all_brands,
    catalog.catalog_model_collisions,
    reviews.labeling_accuracy_audit,
    reviews.reviewer_first_pass_outcomes,
    reviews.latest_review_per_item_reviewer,
    workload.weekday_workload_forecast,
    ocr.ocr_quantity_cost_gaps,
    rebates.rebate_enrichment,
    rebates.rebate_status_matrix,
    rebates.rebates_current,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_or_nested_loops(spark, data_root, job):
    text = plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text


@pytest.mark.parametrize(
    "job",
    [reviews.labeling_accuracy_audit, rebates.rebates_current, ocr.confident_latest_matches, catalog.product_catalog_upload],
    ids=lambda j: j.__name__,
)
def test_first_rows_come_from_aggregates_not_windows(spark, data_root, job):
    text = plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" not in text


def test_forecast_pushes_the_date_window_into_the_scan(spark, data_root):
    text = plan(workload.weekday_workload_forecast(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text


def test_productivity_reads_only_needed_columns(spark, data_root):
    text = plan(productivity.analyst_productivity_mtd(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in text.splitlines() if "ReadSchema" in line and "review_attempts" in line]
    assert scan and all("bucket_name" not in line and "matched_product_id" not in line for line in scan)
