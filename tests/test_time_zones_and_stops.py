"""Results that must not depend on the session zone, the storage, ANSI mode or the moment of a stop."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rebatewise.__main__ import run_values
from rebatewise.functions.numbers import is_zero_number
from rebatewise.operators.versions import latest_per_key
from rebatewise.plans import catalog, ingest, rebates, reviews
from rebatewise.sources.streams import read_stream
from rebatewise.sources.tables import SCHEMAS, read_table
from rebatewise.streaming import jobs as streaming


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_versions_in_the_skipped_hour_keep_their_order(spark, new_york):
    # 02:30 does not exist on that day in New York; read in the zone it would be later than 03:10.
    rows = [(1, dt.datetime(2025, 3, 9, 2, 30), "old"), (1, dt.datetime(2025, 3, 9, 3, 10), "new")]
    df = spark.createDataFrame(rows, "id int, at timestamp_ntz, v string")
    assert [r.v for r in latest_per_key(df, ["id"], [("at", "desc")]).collect()] == ["new"]


def test_latency_across_the_skipped_hour(spark, new_york):
    event = (1, 1, dt.datetime(2025, 3, 9, 2, 50), None, None, [(5, dt.datetime(2025, 3, 9, 3, 10), None, None)])
    got = reviews.latencies(spark.createDataFrame([event], SCHEMAS["review_events"])).first()
    assert got.latency_seconds == 1200


def test_zero_followed_by_a_line_end_is_no_number(spark):
    df = spark.createDataFrame([("0",), ("0\n",)], "q string")
    assert [r[0] for r in df.select(is_zero_number("q")).collect()] == [True, False]


def test_missing_attempts_count_zero_without_ansi(spark):
    events = spark.createDataFrame([(1, 7, None, None, None, None), (2, 7, None, None, None, [(1, None, None, None)])], SCHEMAS["review_events"])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert reviews.review_load(events).first().attempts == 1
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_folder_tables_are_streamed(spark, data_root, tmp_path):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "rebates")
    rows.repartition(3).write.parquet(str(tmp_path / "rebates.parquet"))
    for folder in (str(tmp_path), f"file://{tmp_path}"):
        read_stream(spark, folder, "rebates")
        counts = streaming.run_rebate_status_counts(spark, folder, str(tmp_path / f"state{len(folder)}"))
        expected = rebates.current_rebates(rows).count()
        assert counts.agg(F.sum(counts.columns[-1])).first()[0] == expected


def test_ingest_without_usable_rows(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMAS["review_events"])
    assert ingest.ingest(empty, str(tmp_path)).count() == 0


def test_waiting_rebate_tied_with_another_status_stays(spark):
    at = dt.datetime(2025, 9, 1, 12)
    rows = [(1, status, 3, 1, None, None, at, None, None, None) for status in (2, 6)]
    backlog = rebates.approval_backlog(spark.createDataFrame(rows, SCHEMAS["rebates"]))
    assert backlog.agg(F.sum("waiting")).first()[0] == 1


def test_catalog_upload_by_hand(spark, tmp_path):
    # Made-up products: 1 and 2 share a model and 2 has more text; 3 is in the catalog by UPC; 4 has an empty UPC key.
    at, ok = dt.datetime(2025, 9, 1), [("Success", 200, None)]
    scrape = [(i, "Norvik", model, f"name {i}", f"u{i}", text, f"s{i}", None, at, ok) for i, model, text in
              [(1, "A-1", ""), (2, "a1", "long text"), (3, "B", "t"), (4, "C", "t"), (5, " ", "t")]]
    vendor = [(10 + i, str(i), "norvik", f"t{i}", f"v{i}", upc, None, None, None) for i, upc in
              [(1, "11"), (2, "22"), (3, "0-33"), (4, "n/a"), (5, "55")]]
    known = [("p1", None, None, "c", None, "033"), ("p2", None, None, None, None, " ")]
    for name, rows in (("website_products_scrape", scrape), ("vendor_products", vendor), ("product_catalog", known)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = catalog.product_catalog_upload(spark, str(tmp_path)).collect()
    assert [(r.scraped_product_id, r.upc, r.model_matches_identifier_in_catalog) for r in got] == [("4", "n/a", True), ("2", "22", False)] or [
        (r.scraped_product_id, r.upc, r.model_matches_identifier_in_catalog) for r in got
    ] == [("2", "22", False), ("4", "n/a", True)]


def test_run_values_are_typed_and_dates_default_to_today():
    from rebatewise.plans.productivity import analyst_productivity_mtd

    assert run_values(analyst_productivity_mtd, ["daily_goal=7"]) == {"as_of": dt.date.today(), "daily_goal": 7}
    assert run_values(catalog.product_catalog_upload, ["brand=x"]) == {"brand": "x"}
    with pytest.raises(SystemExit):
        run_values(catalog.product_catalog_upload, ["color=x"])
