"""Everything that happened to a receipt line, from its upload to the payment of its rebate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.functions.keys import guid_key, present
from rebatewise.operators.events import flatten_attempts
from rebatewise.operators.ranking import number_within
from rebatewise.plans.history import status_periods, status_syncs
from rebatewise.plans.purchases import uploads
from rebatewise.plans.rebates import claims, current_line_items, current_rebates
from rebatewise.sources.tables import read_table

# Events at the same time follow the order of the process.
STEPS = ["upload", "match", "supplier sync", "rebate status"]


def line_timeline(all_uploads: DataFrame, match_events: DataFrame, line_items: DataFrame, rebates: DataFrame) -> DataFrame:
    """The events of every uploaded receipt line, numbered by time.

    ``line_items`` and ``rebates`` hold all synced versions.  Lines are numbered by range, so one with very many events
    is spread over many tasks.
    """

    def events(df: DataFrame, step: str, at: str, record: Column | None = None, detail: Column | None = None) -> DataFrame:
        record = F.lit(None).cast("long") if record is None else record
        detail = F.lit(None).cast("string") if detail is None else detail
        columns = [F.col(at).alias("event_at"), F.lit(STEPS.index(step)).alias("_step"), record.alias("record_id"), detail.alias("detail")]
        return df.select("guid_key", *columns).where(F.col("event_at").isNotNull()).distinct()

    uploaded = all_uploads.select(guid_key("line_item_guid").alias("guid_key"), "uploaded_at").where(present("guid_key"))
    documents = match_events.select("document_id", guid_key("parsed_document.origin_entity_id").alias("guid_key"), "match_attempts")
    matched = flatten_attempts(documents, "match_attempts", ["document_id", "guid_key"], fields=["match_date", "match_type"])
    synced = line_items.withColumn("guid_key", guid_key("external_line_item_guid"))
    claimed = claims(current_rebates(rebates), current_line_items(line_items)).select("guid_key", "rebate_id")
    periods = claimed.join(status_periods(status_syncs(rebates)), "rebate_id")

    later = events(matched, "match", "match_date", F.col("document_id"), F.col("match_type"))
    later = later.unionByName(events(synced, "supplier sync", "synced_at", F.col("supplier_line_item_id")))
    later = later.unionByName(events(periods, "rebate status", "valid_from", F.col("rebate_id"), F.col("rebate_status_label")))
    known = later.join(uploaded.select("guid_key").distinct(), "guid_key", "left_semi")
    order = [(name, "asc") for name in ("event_at", "_step", "record_id", "detail")]
    numbered = number_within(events(uploaded, "upload", "uploaded_at").unionByName(known), "guid_key", order)
    step = F.element_at(F.array(*map(F.lit, STEPS)), F.col("_step") + 1)
    return numbered.select("guid_key", "seq", "event_at", step.alias("event"), "record_id", "detail")


def receipt_line_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that happened to each receipt line across systems, in order of time from upload to payment."""
    return line_timeline(
        uploads(spark, tables_dir),
        read_table(spark, tables_dir, "product_match_events"),
        read_table(spark, tables_dir, "rebate_supplier_line_items"),
        read_table(spark, tables_dir, "rebates"),
    )
