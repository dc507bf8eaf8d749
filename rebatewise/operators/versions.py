"""Versioned rows: keep the newest version of every key, and merge new batches.

The newest row is chosen by an aggregate, ``min(struct(sort key, row))``, not
by a ranking window.  Aggregates combine on the map side, so a key with
millions of versions is reduced before the shuffle instead of landing whole in
one task.  The sort key covers every column, so the choice is deterministic
and exact copies collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.functions.ordering import sort_struct


def latest_per_key(df: DataFrame, keys: list[str], order: list[tuple[str, str]]) -> DataFrame:
    """One row per ``keys``: the first row under ``order``.

    ``order`` lists (column, direction) with direction 'desc' (NULLs last),
    'asc' (NULLs last) or 'asc_nulls_first'.
    """
    payload = [c for c in df.columns if c not in keys]
    picked = F.min(F.struct(sort_struct(df, order).alias("_k"), F.struct(*payload).alias("_row")))
    return df.groupBy(*keys).agg(picked.alias("_pick")).select(*keys, "_pick._row.*").select(*df.columns)


def newest_first(time_col: str, columns: list[str], keys: list[str]) -> list[tuple[str, str]]:
    """Order: ``time_col`` newest first, then every other column ascending, NULLs last."""
    rest = [c for c in columns if c not in keys and c != time_col]
    return [(time_col, "desc")] + [(c, "asc") for c in rest]


def merge_current(current: DataFrame | None, batch: DataFrame, keys: list[str], order: list[tuple[str, str]]) -> DataFrame:
    """Upsert ``batch`` into the ``current`` table of newest versions.

    Because the newest version is a pure function of all versions seen, the
    result does not depend on how the input was split into batches or in which
    order they came, and re-applying a batch changes nothing.
    """
    combined = batch if current is None else current.unionByName(batch)
    return latest_per_key(combined, keys, order)
