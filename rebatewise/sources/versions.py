"""Committed versions of tables that batches are merged into.

A table is kept in hash buckets, one folder each, so a batch rewrites only the
buckets it touches.  Every write goes to a new folder.  A commit first writes a
record that lists the folder of every bucket and the batches applied so far, and
then publishes it with one marker whose name holds the version and the record's
folder.  Readers follow the newest marker only, and nothing is overwritten or
deleted.  So a run may stop at any point: before the marker it leaves unused
folders behind and the batch is applied again, after it the batch is done.

All tables of a store change together.  One writer at a time may use a store.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rebatewise.sources.files import fresh, list_names, make_marker

BUCKETS = 16
_BUCKET = "_bucket"


@dataclass
class Version:
    """A committed state: the batches in it and, for every table, the folder of each bucket that has rows."""

    number: int = 0
    buckets: int = BUCKETS
    batches: list[str] = field(default_factory=list)
    tables: dict[str, dict[str, str]] = field(default_factory=dict)

    def bucket_of(self, key: str | Column) -> Column:
        """The bucket that rows with ``key`` belong to."""
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")


class VersionStore:
    """The versions of one or more tables under ``root``.

    ``buckets`` is fixed by the first commit; choose it so that a bucket holds a few gigabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root
        self.buckets = buckets

    def latest(self) -> Version:
        """The newest committed version; version 0, without tables, before any commit."""
        markers = [name for name in list_names(self.spark, os.path.join(self.root, "_commits")) if name.startswith("v=")]
        if not markers:
            return Version(buckets=self.buckets)
        record = os.path.join(self.root, "_records", max(markers).split("-", 1)[1])
        return Version(**json.loads(self.spark.read.text(record, wholetext=True).first()[0]))

    def read(self, version: Version, table: str, schema: StructType | str, buckets: list[int] | None = None) -> DataFrame:
        """Rows of ``table`` in the given buckets, or in all; empty when there are none."""
        folders = version.tables.get(table, {})
        paths = [path for bucket, path in folders.items() if buckets is None or int(bucket) in buckets]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, table: str, df: DataFrame) -> dict[str, str]:
        """Write a table that is replaced as a whole, in its order."""
        path = os.path.join(self.root, table, fresh("v"))
        df.write.parquet(path)
        return {"0": path}

    def write_buckets(self, old: Version, table: str, df: DataFrame, bucket: Column, touched: list[int]) -> dict[str, str]:
        """Replace the ``touched`` buckets of ``table`` by the rows of ``df``; returns the folder of every bucket with rows.

        Large buckets are written by several tasks.
        """
        path = os.path.join(self.root, table, fresh("v"))
        df.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        prefix = f"{_BUCKET}="
        kept = {b: folder for b, folder in old.tables.get(table, {}).items() if int(b) not in touched}
        names = [name for name in list_names(self.spark, path) if name.startswith(prefix)]
        return kept | {name.removeprefix(prefix): os.path.join(path, name) for name in names}

    def commit(self, old: Version, batch_id: str, written: dict[str, dict[str, str]]) -> Version:
        """Publish the next version: the old one with the folders of the ``written`` tables."""
        new = Version(old.number + 1, old.buckets, [*old.batches, batch_id], old.tables | written)
        record = fresh("record")
        text = self.spark.createDataFrame([(json.dumps(vars(new)),)], "value string")
        text.coalesce(1).write.text(os.path.join(self.root, "_records", record))
        make_marker(self.spark, os.path.join(self.root, "_commits", f"v={new.number:012d}-{record}"))
        return new


def buckets_with(*changed: DataFrame) -> list[int]:
    """The distinct buckets named in the only column of the given tables, at most as many as a store has."""
    touched = changed[0]
    for more in changed[1:]:
        touched = touched.union(more)
    return sorted(row[0] for row in touched.distinct().collect())
