"""Reading the corpus tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rebatewise.sources.storage import work_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The corpus table ``name`` (``documents``, ``pages``, ``benchmark``, ``conversations``)."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks.
    """
    path = os.path.join(work_dir(df.sparkSession, job), "data")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, path: str | None = None) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names.

    The file must lie at the same place on every node, like the tokenizer libraries.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
