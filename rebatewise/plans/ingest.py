"""Ingest raw review event files into a clean, deduplicated event table.

Files are read with the declared schema.  Rows that cannot be used (no line
item or no creation time) go to a quarantine table with the reason; usable
rows are deduplicated (replays are identical copies of an event) and written
partitioned by ``event_date``.

Every run writes a complete table into new folders and then leaves a marker;
the current table is the newest marked run.  Re-running over the same files,
or after a stop, therefore yields the same table with no duplicates, and no
earlier output is overwritten or deleted.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.operators.events import drop_replays
from rebatewise.sources.files import fresh, list_names, make_marker
from rebatewise.sources.storage import work_dir
from rebatewise.sources.tables import SCHEMAS, read_table

EVENT_COLUMNS = ["event_id", "line_item_id", "created_at", "bucket_placement_method", "bucket_name", "review_attempts"]


def quarantine_reason():
    """Why a row cannot be used, or NULL when it can."""
    return (
        F.when(F.col("line_item_id").isNull(), "missing line_item_id")
        .when(F.col("created_at").isNull(), "missing created_at")
    )


def split_usable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean events, quarantined rows with a reason)."""
    flagged = raw.withColumn("reason", quarantine_reason())
    quarantined = flagged.where(F.col("reason").isNotNull())
    usable = flagged.where(F.col("reason").isNull()).drop("reason")
    clean = drop_replays(usable, "event_id").select(
        *EVENT_COLUMNS,
        F.to_date("created_at").alias("event_date"),
        F.coalesce(F.size("review_attempts"), F.lit(0)).cast("int").alias("attempt_count"),
    )
    return clean, quarantined


def ingest(raw: DataFrame, target_root: str) -> DataFrame:
    """Write clean events (partitioned by event_date) and quarantine as a new run under ``target_root``."""
    spark = raw.sparkSession
    clean, quarantined = split_usable(raw)
    run = fresh("run")
    # A greater() keeps attempt_count at 0 also where size() of NULL is -1.
    clean = clean.withColumn("attempt_count", F.greatest("attempt_count", F.lit(0)))
    # Rebalance by date: adaptive execution merges small date partitions into
    # fewer files and splits a very busy date over several tasks.
    clean.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(os.path.join(target_root, "events", run))
    quarantined.write.parquet(os.path.join(target_root, "quarantine", run))
    make_marker(spark, os.path.join(target_root, "_runs", f"{time.time_ns():020d}-{run}"))
    return current_events(spark, target_root)


def _current_run(spark: SparkSession, target_root: str) -> str:
    runs = sorted(n for n in list_names(spark, os.path.join(target_root, "_runs")) if not n.startswith("."))
    if not runs:
        raise FileNotFoundError(f"no completed ingest run under {target_root}")
    return runs[-1].split("-", 1)[1]


def current_events(spark: SparkSession, target_root: str) -> DataFrame:
    """The clean event table of the newest completed run."""
    path = os.path.join(target_root, "events", _current_run(spark, target_root))
    schema = f"{SCHEMAS['review_events']}, attempt_count INT, event_date DATE"
    return spark.read.schema(schema).parquet(path).select(*EVENT_COLUMNS, "event_date", "attempt_count")


def current_quarantine(spark: SparkSession, target_root: str) -> DataFrame:
    """The quarantined rows, with their reason, of the newest completed run."""
    path = os.path.join(target_root, "quarantine", _current_run(spark, target_root))
    return spark.read.schema(f"{SCHEMAS['review_events']}, reason STRING").parquet(path)


def review_events_ingest(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Load review event files with the declared schema into the clean event table."""
    target_root = target_root or work_dir(spark, "review_events_ingest")
    return ingest(read_table(spark, tables_dir, "review_events"), target_root)
