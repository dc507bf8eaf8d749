"""Continuously maintained jobs on Structured Streaming.

Every job follows one pattern:

1. read the raw table as a file stream with its declared schema;
2. keep per-key state in a streaming aggregate (``update`` output mode), so a
   late or replayed row only changes the keys it touches and no row is ever
   dropped for lateness;
3. write each micro-batch's changed keys with ``foreachBatch`` into a new
   change-log folder and mark the batch done, so a batch replayed after a
   failure finds its marker and writes nothing twice (``streaming.changelog``);
4. read the current table as the latest change per key.

State and progress live in the checkpoint folder, so a stopped job restarts
where it left off without counting anything twice.  On a cluster the state
store should be RocksDB (``spark.sql.streaming.stateStore.providerClass``),
which keeps per-key state on local disk and in the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rebatewise.functions.labels import status_label
from rebatewise.operators.events import flatten_attempts
from rebatewise.operators.versions import latest_per_key, newest_first
from rebatewise.plans.ocr import GAP_COLUMNS, gaps_from_latest, latest_attempts
from rebatewise.plans.rebates import LINE_ITEM_COLUMNS, REBATE_COLUMNS
from rebatewise.sources.storage import checkpoint_root, work_dir
from rebatewise.sources.streams import read_stream
from rebatewise.sources.tables import read_table
from rebatewise.streaming.changelog import SNAPSHOT_EVERY, log_changes, read_latest


def _run(changes: DataFrame, state_dir: str, sink) -> None:
    """Run the streaming aggregate over everything available now, then stop."""
    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def start_stream(changes: DataFrame, state_dir: str, sink, processing_time: str = "1 minute"):
    """Start a long-running stream that processes new files every ``processing_time``."""
    return (
        changes.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(processingTime=processing_time)
        .start()
    )


def start_daily_incoming_counts(spark: SparkSession, tables_dir: str, state_dir: str, processing_time: str = "1 minute"):
    """Keep the daily incoming counts change log up to date; read it with ``run_daily_incoming_counts``."""
    stream = read_stream(spark, tables_dir, "review_events")
    sink = _log_sink(os.path.join(state_dir, "daily_counts"), ["day"])
    return start_stream(incoming_counts_changes(stream), state_dir, sink, processing_time)


def start_reviewer_daily_throughput(spark: SparkSession, tables_dir: str, state_dir: str, processing_time: str = "1 minute"):
    """Keep each (item, reviewer) pair's latest review time up to date from the event stream."""
    stream = read_stream(spark, tables_dir, "review_events")
    sink = _log_sink(os.path.join(state_dir, "pair_latest"), ["line_item_id", "reviewer_id"])
    return start_stream(pair_latest_changes(stream), state_dir, sink, processing_time)


def _log_sink(log_path: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY):
    def sink(batch: DataFrame, batch_id: int) -> None:
        log_changes(batch.sparkSession, batch, log_path, batch_id, keys, snapshot_every)

    return sink


# ---------------------------------------------------------------- daily incoming counts


def incoming_counts_changes(events: DataFrame) -> DataFrame:
    """Streaming count of distinct incoming events per creation day."""
    incoming = events.where(
        F.col("created_at").isNotNull()
        & ((F.col("bucket_placement_method") == "Manual") | (F.col("bucket_name") == "Review"))
    ).select("event_id", "created_at")
    distinct = incoming.dropDuplicates(["event_id"])
    return distinct.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("incoming"))


def run_daily_incoming_counts(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Process new review event files and return the running daily incoming counts."""
    log = os.path.join(state_dir, "daily_counts")
    stream = read_stream(spark, tables_dir, "review_events", max_files_per_trigger)
    _run(incoming_counts_changes(stream), state_dir, _log_sink(log, ["day"], snapshot_every))
    schema = StructType.fromDDL("day DATE, incoming BIGINT")
    return read_latest(spark, log, ["day"], schema).select("day", "incoming")


def stream_daily_incoming_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running daily count of incoming human-review events from the event stream."""
    return run_daily_incoming_counts(spark, tables_dir, work_dir(spark, "stream_daily_incoming_counts"))


# ---------------------------------------------------------------- reviewer daily throughput


def pair_latest_changes(events: DataFrame) -> DataFrame:
    """Streaming latest review time of every (line item, reviewer) pair."""
    flat = flatten_attempts(
        events, "review_attempts", ["line_item_id"], fields=["reviewer_id", "reviewed_at"]
    ).where(F.col("reviewer_id").isNotNull())
    return flat.groupBy("line_item_id", "reviewer_id").agg(F.max("reviewed_at").alias("last_reviewed_at"))


def run_reviewer_daily_throughput(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Process new review event files; return items per reviewer per day of each pair's latest review.

    The maintained table holds each pair's latest review time; a late attempt
    updates its pair and so moves it to another day.
    """
    log = os.path.join(state_dir, "pair_latest")
    stream = read_stream(spark, tables_dir, "review_events", max_files_per_trigger)
    _run(pair_latest_changes(stream), state_dir, _log_sink(log, ["line_item_id", "reviewer_id"], snapshot_every))
    schema = StructType.fromDDL("line_item_id BIGINT, reviewer_id BIGINT, last_reviewed_at TIMESTAMP_NTZ")
    pairs = read_latest(spark, log, ["line_item_id", "reviewer_id"], schema).where(F.col("last_reviewed_at").isNotNull())
    return pairs.groupBy("reviewer_id", F.to_date("last_reviewed_at").alias("review_day")).agg(
        F.count(F.lit(1)).alias("items")
    )


def stream_reviewer_daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per reviewer per day, maintained from the review event stream."""
    return run_reviewer_daily_throughput(spark, tables_dir, work_dir(spark, "stream_reviewer_daily_throughput"))


# ---------------------------------------------------------------- current versions


def run_current_versions(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str,
    name: str,
    keys: list[str],
    columns: list[str],
    max_files_per_trigger: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Keep the newest version of every key of table ``name`` (latest synced_at, then other columns)."""
    log = os.path.join(state_dir, "current")
    stream = read_stream(spark, tables_dir, name, max_files_per_trigger).select(*columns)
    _run(current_version_changes(stream, keys, columns), state_dir, _log_sink(log, keys, snapshot_every))
    return read_latest(spark, log, keys, stream.schema).select(*columns)


def current_version_changes(stream: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Streaming newest version per key (latest synced_at, then the other columns ascending)."""
    return latest_per_key(stream, keys, newest_first("synced_at", columns, keys))


def start_current_versions(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str,
    name: str,
    keys: list[str],
    columns: list[str],
    processing_time: str = "1 minute",
):
    """Keep the newest versions of table ``name`` up to date; read them with ``run_current_versions``."""
    stream = read_stream(spark, tables_dir, name).select(*columns)
    sink = _log_sink(os.path.join(state_dir, "current"), keys)
    return start_stream(current_version_changes(stream, keys, columns), state_dir, sink, processing_time)


def run_supplier_line_items_current(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Process new supplier line item sync files; return the current version of every line item."""
    return run_current_versions(
        spark, tables_dir, state_dir, "rebate_supplier_line_items", ["supplier_line_item_id"], LINE_ITEM_COLUMNS,
        max_files_per_trigger, snapshot_every,
    )


def stream_supplier_line_items_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each supplier line item, kept up to date from the sync stream."""
    return run_supplier_line_items_current(spark, tables_dir, work_dir(spark, "stream_supplier_line_items_current"))


def run_rebate_status_counts(
    spark: SparkSession, tables_dir: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current rebates per status label; a new version moves its rebate to the new label."""
    current = run_current_versions(
        spark, tables_dir, state_dir, "rebates", ["rebate_id"], REBATE_COLUMNS, max_files_per_trigger
    )
    return current.groupBy(status_label("status_enum", "Unknown").alias("rebate_status")).agg(
        F.count(F.lit(1)).alias("rebates")
    )


def stream_rebate_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live count of current rebates per status label as rebate versions stream in."""
    return run_rebate_status_counts(spark, tables_dir, work_dir(spark, "stream_rebate_status_counts"))


# ---------------------------------------------------------------- OCR gap alerts


def run_ocr_gap_alerts(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Raise gap alerts as match events arrive; withdraw them when a document's latest attempt changes.

    The streaming aggregate keeps each document's latest attempt.  For every
    document it changed, a micro-batch writes the document's current alerts,
    or a single withdrawal marker when it no longer qualifies.  The alert table
    is the latest batch's rows per document, markers excluded.
    """
    log = os.path.join(state_dir, "alerts")
    stream = read_stream(spark, tables_dir, "product_match_events", max_files_per_trigger)
    _run(latest_attempts(stream), state_dir, _alert_sink(spark, tables_dir, log, snapshot_every))
    schema = StructType.fromDDL(
        "document_id BIGINT, line_item_guid STRING, line_item_url STRING, line_item_title STRING, "
        "uploaded_at TIMESTAMP_NTZ, purchased_at TIMESTAMP_NTZ, customer_id BIGINT, manufacturer_part_number STRING, "
        "manufacturer_product_name STRING, upc STRING, ocr_vendor_name STRING, active BOOLEAN"
    )
    return read_latest(spark, log, ["document_id"], schema).where("active").select(*GAP_COLUMNS)


def _alert_sink(spark: SparkSession, tables_dir: str, log: str, snapshot_every: int = SNAPSHOT_EVERY):
    """Per micro-batch: current alerts of the documents it changed, or a withdrawal marker."""
    lines = read_table(spark, tables_dir, "purchase_line_items")
    catalog = read_table(spark, tables_dir, "product_catalog")
    products = read_table(spark, tables_dir, "rebate_products")

    def sink(changed: DataFrame, batch_id: int) -> None:
        # The changed documents are read several times; without this each read would run the streaming state again.
        checkpoint_root(spark)
        latest = changed.checkpoint()
        alerts = gaps_from_latest(latest, lines, catalog, products).withColumn("active", F.lit(True))
        quiet = latest.select("document_id").join(alerts.select("document_id"), "document_id", "left_anti")
        markers = quiet.select(
            "document_id",
            *[F.lit(None).cast(alerts.schema[c].dataType).alias(c) for c in alerts.columns if c not in ("document_id", "active")],
            F.lit(False).alias("active"),
        )
        log_changes(spark, alerts.unionByName(markers), log, batch_id, ["document_id"], snapshot_every)

    return sink


def start_ocr_gap_alerts(spark: SparkSession, tables_dir: str, state_dir: str, processing_time: str = "1 minute"):
    """Raise and withdraw gap alerts continuously; read them with ``run_ocr_gap_alerts``."""
    stream = read_stream(spark, tables_dir, "product_match_events")
    sink = _alert_sink(spark, tables_dir, os.path.join(state_dir, "alerts"))
    return start_stream(latest_attempts(stream), state_dir, sink, processing_time)


def stream_ocr_gap_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OCR quantity or cost gap alerts raised as match events arrive."""
    return run_ocr_gap_alerts(spark, tables_dir, work_dir(spark, "stream_ocr_gap_alerts"))
