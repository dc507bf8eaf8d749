"""Streaming readers for the raw tables (file sources with declared schemas)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rebatewise.sources.files import is_folder
from rebatewise.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``; new files are picked up as they land.

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder with a file name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
