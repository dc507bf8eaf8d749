"""One run that rebuilds all reports and publishes them together.

Every report is written to a new folder and a single commit makes all of them
current, so readers see either the outputs of the last complete run or those of
the run before, never a mixture.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from rebatewise.plans import catalog, ocr, productivity, rebates, reviews, workload
from rebatewise.sources.files import fresh
from rebatewise.sources.storage import work_dir
from rebatewise.sources.versions import VersionStore

UPLOAD = "product_catalog_upload"
_UPLOAD_FILE = "product_catalog_upload_file"


def build_reports(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None, brand: str, reviewer_id: int | None, month: dt.date | None
) -> dict[str, DataFrame]:
    """The seven reports by name.  A value that is None leaves each report its own default."""
    date = {} if as_of is None else {"as_of": as_of}
    reviewer = {} if reviewer_id is None else {"reviewer_id": reviewer_id}
    first = (month or as_of) and (month or as_of).replace(day=1)
    period = {"start": first, "end": (first + dt.timedelta(days=31)).replace(day=1)} if first else {}
    return {
        "analyst_productivity_mtd": productivity.analyst_productivity_mtd(spark, tables_dir, **date),
        UPLOAD: catalog.product_catalog_upload(spark, tables_dir, brand=brand),
        "labeling_accuracy_audit": reviews.labeling_accuracy_audit(spark, tables_dir, **reviewer),
        "weekday_workload_forecast": workload.weekday_workload_forecast(spark, tables_dir, **date),
        "ocr_quantity_cost_gaps": ocr.ocr_quantity_cost_gaps(spark, tables_dir),
        "rebate_enrichment": rebates.rebate_enrichment(spark, tables_dir),
        "rebate_status_matrix": rebates.rebate_status_matrix(spark, tables_dir, **period),
    }


def publish_reports(spark: SparkSession, reports_dir: str, reports: dict[str, DataFrame]) -> DataFrame:
    """Write ``reports`` and the upload file under ``reports_dir``, make them current together and count their rows."""
    store = VersionStore(spark, reports_dir)
    old = store.latest()
    written = {name: store.write(name, report) for name, report in reports.items()}
    upload = spark.read.schema(reports[UPLOAD].schema).parquet(written[UPLOAD]["0"])
    path = os.path.join(reports_dir, _UPLOAD_FILE, fresh("v"))
    upload.orderBy(*catalog.UPLOAD_ORDER).write.option("header", True).csv(path)
    counts = [(name, spark.read.schema(reports[name].schema).parquet(folder["0"]).count()) for name, folder in written.items()]
    store.commit(old, f"refresh-{old.number + 1}", written | {_UPLOAD_FILE: {"0": path}})
    return spark.createDataFrame(counts, "report string, rows long")


def report_path(spark: SparkSession, reports_dir: str, report: str) -> str:
    """Folder of the current Parquet files of ``report``."""
    return VersionStore(spark, reports_dir).latest().tables[report]["0"]


def upload_file_path(spark: SparkSession, reports_dir: str) -> str:
    """Folder of the current upload file: CSV with a header, in parts that follow each other in order."""
    return report_path(spark, reports_dir, _UPLOAD_FILE)


def daily_report_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | None = None,
    brand: str = catalog.DEFAULT_BRAND,
    reviewer_id: int | None = None,
    month: dt.date | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Rebuild the seven reports and the upload file under ``reports_dir`` and list the rows of each.

    ``month`` is the month of the status matrix, by default that of ``as_of``.
    """
    reports_dir = reports_dir or work_dir(spark, "daily_report_refresh")
    return publish_reports(spark, reports_dir, build_reports(spark, tables_dir, as_of, brand, reviewer_id, month))
