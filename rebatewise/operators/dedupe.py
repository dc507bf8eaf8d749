"""Deduplication on several keys at once.

A row survives when, for every one of its non-empty keys, it ranks first among
all rows sharing that key.  The ranks are independent: if A beats B on one
key and B beats C on another, only A survives (C loses to B even though B is
itself dropped).  That is neither chained ``dropDuplicates`` nor connected
components.

Each key's winner is found with a combined ``min`` aggregate instead of a
ranking window, so a key shared by a huge number of rows is reduced before the
shuffle, and blank keys never form a group at all.  All keys compete in the
same aggregate (grouped by key name and value).  Winners are then counted per
row id: a row survives when it won on as many keys as it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebatewise.functions.keys import present
from rebatewise.functions.ordering import sort_struct


def first_on_every_key(
    df: DataFrame, row_id: list[str], keys: list[str], order: list[tuple[str, str]], scope: list[str] | None = None
) -> DataFrame:
    """Rows of ``df`` that rank first under ``order`` on each of their non-empty ``keys``.

    ``row_id`` columns identify a row; ``order`` must be total on them.
    ``scope`` columns (for example a brand) partition the competition.
    """
    scope = scope or []
    rank_key = sort_struct(df, order)
    # One row per (row, non-empty key), so all keys compete in a single
    # aggregate: the input is read once and shuffled once for every key.
    key_items = F.array(*[F.struct(F.lit(i).alias("kid"), F.col(k).cast("string").alias("kv")) for i, k in enumerate(keys)])
    items = df.select(*scope, *row_id, rank_key.alias("_rank"), F.explode(key_items).alias("_key")).where(
        present(F.col("_key.kv"))
    )
    winners = items.groupBy(*scope, F.col("_key.kid").alias("_kid"), F.col("_key.kv").alias("_kv")).agg(
        F.min(F.struct(F.col("_rank"), F.struct(*row_id).alias("_id"))).alias("_w")
    )
    won = winners.select(*scope, *[F.col(f"_w._id.{c}").alias(c) for c in row_id]).groupBy(*scope, *row_id).agg(
        F.count(F.lit(1)).alias("_won")
    )
    needed = sum((F.when(present(k), 1).otherwise(0) for k in keys), F.lit(0))
    with_need = df.withColumn("_need", needed)
    joined = with_need.join(won, [*scope, *row_id], "left")
    return joined.where(F.coalesce("_won", F.lit(0)) == F.col("_need")).drop("_need", "_won")
