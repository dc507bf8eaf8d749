"""Tables of vectors: which rows can be compared, and searching all of them for a set of queries.

Queries are searched in blocks.  Spark ships one block of bounded size to the
tasks that scan the table, every task keeps the best rows of its part for each
query, and the block's result is written before the next block starts.  No
vector of the table moves for a search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000
TILE_CELLS = 1 << 22


def usable(df: DataFrame, id_col: str, vector_col: str, **more: str) -> DataFrame:
    """(id, vector as doubles, columns named in ``more``) of the rows that can be compared.

    Rows without an id or a vector, with a null, NaN or infinite component, or of another length than most rows
    take no part.  Of rows that share an id the smallest counts.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = df.where(df[id_col].isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.select(rows[id_col].cast("long").alias("id"), rows[vector_col].cast("array<double>").alias("vector"),
                       *(rows[column].alias(name) for name, column in more.items()))
    sizes = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count()
    usual = sizes.orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (usual.n if usual else -1))
    return rows.groupBy("id").agg(F.min(F.struct("vector", *more)).alias("row")).select("id", "row.*")


def matrix(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column as rows of one array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def query_blocks(queries: DataFrame, rows: int = BLOCK_ROWS) -> Iterator[pa.Table]:
    """The queries in blocks of about ``rows`` rows, dealt by a hash of their id and ordered by it."""
    blocks = math.ceil(queries.count() / rows)
    for block in range(blocks):
        yield queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().sort_by("id")


def first_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row with their ids, best first; equal scores by smaller id.

    ``ids`` holds one id per column, ascending.  ``scores`` is used up.
    """
    k = min(k, scores.shape[1])
    best = np.empty((len(scores), k), scores.dtype)
    at = np.empty((len(scores), k), np.int64)
    every = np.arange(len(scores))
    for j in range(k):
        at[:, j] = scores.argmax(1)
        best[:, j] = scores[every, at[:, j]]
        scores[every, at[:, j]] = -np.inf
    return best, ids[at]


def merged(best: np.ndarray, ids: np.ndarray, more: np.ndarray, more_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest of two sets of scores with ids along the last axis, as many as the first set has."""
    score, name = np.concatenate([best, more], -1), np.concatenate([ids, more_ids], -1)
    order = np.lexsort((name, -score))[..., : best.shape[-1]]
    return np.take_along_axis(score, order, -1), np.take_along_axis(name, order, -1)


def ranked(hits: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first k hits of every key by falling ``score``, then ``id``, with their ``rank``.

    Each scanning task sends k hits of a key at most.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
