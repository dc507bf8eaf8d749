"""Status history of rebates: one row per period in which a rebate kept its status.

The table is maintained by merging batches of synced rebate records.  A record
may arrive long after later ones, and then splits or joins periods.  So the
store keeps, besides the periods, the status of every sync; a batch adds to
these and rebuilds the periods in the buckets it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebatewise.functions.labels import status_label
from rebatewise.sources.storage import work_dir
from rebatewise.sources.tables import read_table
from rebatewise.sources.versions import VersionStore, buckets_with

_SYNCS, _PERIODS = "syncs", "periods"
_SYNCS_SCHEMA = "rebate_id BIGINT, synced_at TIMESTAMP_NTZ, status_enum INT"
_PERIODS_SCHEMA = (
    "rebate_id BIGINT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, status_enum INT, rebate_status_label STRING, "
    "is_current BOOLEAN"
)


def status_syncs(rebates: DataFrame) -> DataFrame:
    """The status of each rebate at each sync; of records synced at the same time the lowest status counts.

    The aggregate skips NULLs, so a NULL status stays only where no other was synced.
    """
    return rebates.groupBy("rebate_id", "synced_at").agg(F.min("status_enum").alias("status_enum"))


def status_periods(syncs: DataFrame) -> DataFrame:
    """Periods of equal status from ``status_syncs``, each lasting until the rebate's next one.

    Rows are ordered per rebate, whose syncs are few: copies are gone and a portal syncs a rebate at intervals.
    """
    in_order = Window.partitionBy("rebate_id").orderBy("synced_at")
    before = F.lag(F.struct("status_enum")).over(in_order)
    starts = syncs.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("_before.status_enum").eqNullSafe(F.col("status_enum"))
    )
    periods = starts.withColumn("valid_to", F.lead("synced_at").over(in_order))
    return periods.select(
        "rebate_id",
        F.col("synced_at").alias("valid_from"),
        "valid_to",
        "status_enum",
        status_label("status_enum").alias("rebate_status_label"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_status_history(spark: SparkSession, root: str, batch_id: str, batch: DataFrame) -> DataFrame:
    """Merge synced rebate records into the status history at ``root``; returns the history."""
    store = VersionStore(spark, root)
    version = store.latest()
    if batch_id not in version.batches:
        bucket = version.bucket_of("rebate_id")
        touched = buckets_with(batch.select(bucket))
        known = store.read(version, _SYNCS, _SYNCS_SCHEMA, touched)
        syncs = status_syncs(known.unionByName(batch.select(*known.columns)))
        written = {_SYNCS: store.write_buckets(version, _SYNCS, syncs, bucket, touched)}
        stored = spark.read.schema(_SYNCS_SCHEMA).parquet(*[written[_SYNCS][str(b)] for b in touched]) if touched else syncs
        written[_PERIODS] = store.write_buckets(version, _PERIODS, status_periods(stored), bucket, touched)
        version = store.commit(version, batch_id, written)
    return store.read(version, _PERIODS, _PERIODS_SCHEMA)


def status_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The status of every rebate at the end of a past day; rebates first synced later are left out."""
    end = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    return history.where((F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end)))


def rebate_status_history(spark: SparkSession, tables_dir: str, root: str | None = None, batch_id: str = "full") -> DataFrame:
    """Merge the rebates table, as one batch, into the maintained status history under ``root``."""
    root = root or work_dir(spark, "rebate_status_history")
    return merge_status_history(spark, root, batch_id, read_table(spark, tables_dir, "rebates"))
