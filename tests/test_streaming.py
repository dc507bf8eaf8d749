"""Streaming jobs: many files, out-of-order batches, replays, restarts, withdrawn alerts."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from rebatewise.plans import ocr, rebates, reviews
from rebatewise.sources.tables import SCHEMAS, read_table
from rebatewise.streaming import jobs
from tests.compare import canon


def rows(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def _split_into_files(spark, src_dir, name, dst_dir, parts):
    """Copy table ``name`` into ``parts`` files of a folder table, rows spread at random."""
    df = read_table(spark, src_dir, name).withColumn("_p", F.pmod(F.monotonically_increasing_id() * 7919, F.lit(parts)))
    pieces = []
    for i in range(parts):
        pieces.append(df.where(F.col("_p") == i).drop("_p").collect())
    return [spark.createDataFrame(p, SCHEMAS[name]) for p in pieces]


def _land(df, dst_dir, name):
    df.coalesce(1).write.mode("append").parquet(os.path.join(dst_dir, f"{name}.parquet"))


def test_throughput_and_counts_survive_restart(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    tables = str(tmp_path / "tables")
    state_a, state_b = str(tmp_path / "a"), str(tmp_path / "b")
    files = _split_into_files(spark, src, "review_events", tables, 4)
    for f in files[:2]:
        _land(f, tables, "review_events")
    # Snapshots after every batch for one job, the default interval for the other.
    jobs.run_reviewer_daily_throughput(spark, tables, state_a, max_files_per_trigger=1, snapshot_every=1)
    jobs.run_daily_incoming_counts(spark, tables, state_b, max_files_per_trigger=1)
    for f in files[2:]:
        _land(f, tables, "review_events")
    # Restart from the checkpoints: only the new files are read.
    throughput = jobs.run_reviewer_daily_throughput(spark, tables, state_a, max_files_per_trigger=1, snapshot_every=1)
    counts = jobs.run_daily_incoming_counts(spark, tables, state_b, max_files_per_trigger=1)
    assert rows(throughput) == rows(reviews.reviewer_daily_throughput(spark, src))
    events = read_table(spark, src, "review_events")
    expected = (
        events.where(F.col("created_at").isNotNull() & ((F.col("bucket_placement_method") == "Manual") | (F.col("bucket_name") == "Review")))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count_distinct("event_id").alias("incoming"))
    )
    assert rows(counts) == rows(expected)


def test_current_versions_from_out_of_order_syncs(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    tables = str(tmp_path / "tables")
    files = _split_into_files(spark, src, "rebate_supplier_line_items", tables, 3)
    for f in reversed(files):
        _land(f, tables, "rebate_supplier_line_items")
    got = jobs.run_supplier_line_items_current(spark, tables, str(tmp_path / "s"), max_files_per_trigger=1)
    assert rows(got) == rows(rebates.supplier_line_items_current(spark, src))


def test_gap_alert_is_withdrawn_when_a_replay_changes_the_latest_attempt(spark, tmp_path):
    # Made-up receipt lines, products and match events for the test.
    tables = str(tmp_path / "tables")
    t0 = dt.datetime(2025, 9, 1, 10, 0)
    spark.createDataFrame(
        [("g1", "soap", t0, t0, 7, "0", "1.00"), ("g2", "milk", t0, t0, 8, "2", "0.00")], SCHEMAS["purchase_line_items"]
    ).write.parquet(os.path.join(tables, "purchase_line_items.parquet"))
    spark.createDataFrame([("p1", "Soap", "MPN1", "S1", "M1", "123")], SCHEMAS["product_catalog"]).write.parquet(
        os.path.join(tables, "product_catalog.parquet")
    )
    spark.createDataFrame([(1, "p1", "Soap", [(10, "Active")])], SCHEMAS["rebate_products"]).write.parquet(
        os.path.join(tables, "rebate_products.parquet")
    )

    def doc(i, guid, attempts):
        return (i, t0, (guid, "p1", "Store"), attempts)

    auto = (t0, "Automatic", 100)
    manual_later = (t0 + dt.timedelta(hours=1), "Manual", 40)
    first = spark.createDataFrame([doc(1, "g1", [auto])], SCHEMAS["product_match_events"])
    second = spark.createDataFrame([doc(1, "g1", [auto, manual_later]), doc(2, "g2", [auto])], SCHEMAS["product_match_events"])
    state = str(tmp_path / "state")
    _land(first, tables, "product_match_events")
    raised = jobs.run_ocr_gap_alerts(spark, tables, state, snapshot_every=1)
    assert [r.line_item_guid for r in raised.collect()] == ["g1"]
    _land(second, tables, "product_match_events")
    after = jobs.run_ocr_gap_alerts(spark, tables, state, snapshot_every=1)
    assert [r.line_item_guid for r in after.collect()] == ["g2"]
    # The final alerts equal the batch report over all rows seen.
    assert rows(after) == rows(ocr.ocr_quantity_cost_gaps(spark, tables))


def test_long_running_stream_then_read_back(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    state = str(tmp_path / "live")
    query = jobs.start_daily_incoming_counts(spark, src, state, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    # Reading through the same state resumes from the checkpoint: nothing is counted again.
    counts = jobs.run_daily_incoming_counts(spark, src, state)
    events = read_table(spark, src, "review_events")
    expected = (
        events.where(F.col("created_at").isNotNull() & ((F.col("bucket_placement_method") == "Manual") | (F.col("bucket_name") == "Review")))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count_distinct("event_id").alias("incoming"))
    )
    assert rows(counts) == rows(expected)
