"""A write-once change log: one folder per micro-batch, with periodic snapshots.

Each micro-batch writes the rows it changed into a new folder under
``batch_id=N`` and then records the batch with a marker.  A batch that Spark
replays after a failure finds its marker and writes nothing again, so nothing
is counted twice; a batch that failed before its marker simply writes a new
folder, and only the marked folder is ever read.  Nothing is overwritten or
deleted.

The current table is, for every key, the rows of the latest batch that touched
that key.  Every ``snapshot_every`` batches the current table is also written
as a snapshot; readers start from the newest snapshot and read only the
batches after it, so reading stays proportional to the recent changes plus the
current table, not to the whole history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rebatewise.sources.files import fresh, list_names, make_marker

SNAPSHOT_EVERY = 50


def _markers(log_path: str, kind: str) -> str:
    return log_path.rstrip("/") + f"_{kind}_done"


def _recorded(spark: SparkSession, log_path: str, kind: str) -> dict[int, str]:
    """Finished batches (or snapshots) as {id: data folder}."""
    out = {}
    for name in list_names(spark, _markers(log_path, kind)):
        if name.startswith("n"):
            number, folder = name[1:].split("-", 1)
            out[int(number)] = folder
    return out


def write_changes(changes: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows once; a replayed batch id writes nothing."""
    spark = changes.sparkSession
    if batch_id in _recorded(spark, log_path, "batch"):
        return
    folder = fresh("part")
    changes.write.parquet(os.path.join(log_path, f"batch_id={batch_id}", folder))
    make_marker(spark, os.path.join(_markers(log_path, "batch"), f"n{batch_id:012d}-{folder}"))


def read_latest(spark: SparkSession, log_path: str, keys: list[str], schema: StructType) -> DataFrame:
    """Rows of the latest batch for every key; empty (with ``schema``) before any batch.

    Only batches after the newest snapshot are read, at most ``snapshot_every``
    of them, each from its marked folder.
    """
    batches = _recorded(spark, log_path, "batch")
    snapshots = _recorded(spark, log_path, "snapshot")
    snap = max(snapshots) if snapshots else -1
    parts = []
    if snap >= 0:
        base = spark.read.parquet(os.path.join(log_path.rstrip("/") + "_snapshots", snapshots[snap]))
        parts.append(base.withColumn("batch_id", F.lit(snap)))
    for b, folder in sorted(batches.items()):
        if b > snap:
            rows = spark.read.schema(schema).parquet(os.path.join(log_path, f"batch_id={b}", folder))
            parts.append(rows.withColumn("batch_id", F.lit(b)))
    if not parts:
        return spark.createDataFrame([], schema)
    log = parts[0]
    for part in parts[1:]:
        log = log.unionByName(part)
    latest = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def log_changes(
    spark: SparkSession, changes: DataFrame, log_path: str, batch_id: int, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY
) -> None:
    """Write a micro-batch's changes and, every ``snapshot_every`` batches, a snapshot of the current table."""
    write_changes(changes, log_path, batch_id)
    if snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
        if batch_id in _recorded(spark, log_path, "snapshot"):
            return
        current = read_latest(spark, log_path, keys, changes.schema)
        folder = fresh(f"snapshot{batch_id}")
        current.write.parquet(os.path.join(log_path.rstrip("/") + "_snapshots", folder))
        make_marker(spark, os.path.join(_markers(log_path, "snapshot"), f"n{batch_id:012d}-{folder}"))
