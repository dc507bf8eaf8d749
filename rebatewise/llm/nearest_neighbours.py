"""Approximate nearest neighbours by cosine with learned partitions (Dong et al., "Learning Space Partitions", 2020).

A neighbour graph of a bounded sample is cut into partitions of equal size with
few edges between them.  A logistic regression learns from the cut which
partition a vector's neighbours lie in.  It places every row of the table in a
partition, and sends a query to its most probable partitions until they hold
the wanted share of its neighbours; their rows are then scored exactly.

How many partitions a query needs is measured on sample rows kept out of the
training, so vectors without any structure cost more but are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.llm import vectors
from rebatewise.llm.tables import read, stored

SAMPLE_ROWS = 8_192
MOST_PARTITIONS = 64
GRAPH_NEIGHBOURS = 10
RECALL = 0.95


@dataclass
class Router:
    """Weights of the classifier, and the summed probability at which a query has enough partitions."""

    weights: np.ndarray
    enough: float

    def probabilities(self, unit: np.ndarray) -> np.ndarray:
        """Share of a vector's neighbours expected in each partition."""
        logits = _with_constant(unit) @ self.weights
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def partition(self, unit: np.ndarray) -> np.ndarray:
        """The partition that a row is kept in."""
        return (_with_constant(unit) @ self.weights).argmax(1)

    def routes(self, unit: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """For every vector, which partitions to search: the probable ones, and at least ``least`` rows."""
        return _probed(self.probabilities(unit), self.enough, sizes, least)


def _with_constant(unit: np.ndarray) -> np.ndarray:
    return np.hstack([unit, np.ones((len(unit), 1))])


def _probed(odds: np.ndarray, enough: float, sizes: np.ndarray, least: int) -> np.ndarray:
    order = np.argsort(-odds, 1, kind="stable")
    before = np.cumsum(np.take_along_axis(odds, order, 1), 1) - np.take_along_axis(odds, order, 1)
    rows_before = np.cumsum(sizes[order], 1) - sizes[order]
    chosen = np.zeros(odds.shape, bool)
    np.put_along_axis(chosen, order, (before < enough) | (rows_before < least), 1)
    return chosen


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares of very large or small components stay finite
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def neighbour_graph(unit: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """The k nearest other rows of every row."""
    near = np.empty((len(unit), k), np.int64)
    for at in range(0, len(unit), 512):
        scores = unit[at : at + 512] @ unit.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        near[at : at + 512] = np.argpartition(-scores, k - 1, 1)[:, :k]
    return near


def _balanced(gain: np.ndarray) -> np.ndarray:
    """The partition of greatest gain for each row, at prices that keep the partitions about equally large."""
    parts = gain.shape[1]
    price = np.zeros(parts)
    for step in range(60):
        label = (gain - price).argmax(1)
        size = np.bincount(label, minlength=parts) * parts / len(gain)
        price += gain.std() * (size - 1) / (1 + step / 6)
    return label


def partition_graph(unit: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Partitions of about equal size that keep neighbours together.

    Starts from the closest of ``parts`` spread rows, then moves every row to where most of its neighbours are.
    """
    closeness = unit @ unit[np.linspace(0, len(unit) - 1, parts).astype(int)].T
    label = _balanced(closeness)
    rows = np.arange(len(unit))
    for _ in range(rounds):
        votes = np.zeros((len(unit), parts))
        for column in near.T:
            np.add.at(votes, (rows, label[column]), 1)
            np.add.at(votes, (column, label), 1)
        label = _balanced(votes + 0.1 * closeness)
    return label


def _shares(label: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """Share of each row's neighbours in every partition."""
    return np.stack([(label[near] == part).mean(1) for part in range(parts)], 1)


def _regression(unit: np.ndarray, share: np.ndarray, weights: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression on shares, by gradient steps with momentum."""
    x, speed = _with_constant(unit), np.zeros_like(weights)
    for _ in range(steps):
        error = Router(weights, 1.0).probabilities(unit) - share
        speed = 0.9 * speed - 2.0 * (x.T @ error / len(x) * unit.shape[1] ** 0.5 + 1e-5 * weights)
        weights = weights + speed
    return weights


def fit(sample: np.ndarray, parts: int, recall: float = RECALL) -> Router:
    """Learn partitions and routing from a sample of vectors (no zero vectors)."""
    unit = np.unique(_units(sample), axis=0)
    unit = np.random.default_rng(5).permutation(unit)
    k = min(GRAPH_NEIGHBOURS, len(unit) - 1)
    parts = min(parts, len(unit) // (2 * GRAPH_NEIGHBOURS))
    if parts < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1.0)
    near = neighbour_graph(unit, k)
    train = len(unit) * 3 // 4
    weights = np.zeros((unit.shape[1] + 1, parts))
    label = partition_graph(unit, near, parts)
    for _ in range(2):  # rows lie where the model puts them, so it learns once more from its own placement
        weights = _regression(unit[:train], _shares(label, near, parts)[:train], weights)
        label = Router(weights, 1.0).partition(unit)
    odds = Router(weights, 1.0).probabilities(unit[train:])
    share = _shares(label, near, parts)[train:]
    none = np.zeros(parts)
    for enough in np.arange(0.3, 1.0, 0.02):
        if (share * _probed(odds, enough, none, 0)).sum(1).mean() >= recall:
            return Router(weights, float(enough))
    return Router(weights, 1.1)


def build_index(rows: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[DataFrame, Router]:
    """(id, vector, partition) of all ``rows``, written in order of partition, and the router to it.

    The router is fitted on the ``sample_rows`` rows whose hashed ids are smallest.
    """
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").toArrow()
    count = rows.count()
    if not count:
        return rows.withColumn("partition", F.lit(0)), Router(np.zeros((1, 1)), 1.0)
    router = fit(vectors.matrix(sample["vector"]), min(MOST_PARTITIONS, max(4, int(count**0.5 / 8))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                part = router.partition(_units(vectors.matrix(batch["vector"])))
                yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(part.astype(np.int32))],
                                                 ["id", "vector", "partition"])

    placed = rows.select("id", "vector").mapInArrow(place, "id long, vector array<double>, partition int")
    return stored(placed.repartitionByRange("partition", "id"), "nearest_neighbours"), router


def _scan(block: pa.Table, routes: np.ndarray, k: int):
    """A task's search of its rows for the block's queries."""
    query_ids, queries = block["id"].to_numpy(), vectors.matrix(block["vector"])
    query_units = _units(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        for batch in batches:
            part, row_ids, rows = batch["partition"].to_numpy(), batch["id"].to_numpy(), vectors.matrix(batch["vector"])
            for p in np.unique(part):
                inside = np.flatnonzero(part == p)
                inside = inside[np.argsort(row_ids[inside])]
                here, units = row_ids[inside], _units(rows[inside])
                # Copies of a vector are scored once, so that they tie exactly.
                distinct, copy = np.unique(units, axis=0, return_inverse=True)
                asked = np.flatnonzero(routes[:, p])
                step = max(1, vectors.TILE_CELLS // len(inside))
                for q in (asked[i : i + step] for i in range(0, len(asked), step)):
                    scores = (query_units[q] @ distinct.T)[:, copy.ravel()]
                    own = np.minimum(np.searchsorted(here, query_ids[q]), len(here) - 1)
                    own_rows = np.flatnonzero(here[own] == query_ids[q])
                    scores[own_rows, own[own_rows]] = -np.inf
                    found, found_ids = vectors.first_of(scores, here, k)
                    at = np.searchsorted(here, found_ids)
                    exact = (query_units[q][:, None, :] * units[at]).sum(2)
                    found = np.where(np.isfinite(found), exact, -np.inf)
                    best[q], ids[q] = vectors.merged(best[q], ids[q], found, found_ids)
        row, column = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(ids[row, column]), pa.array(best[row, column])],
                                         ["query_id", "id", "score"])

    return search


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            sample_rows: int = SAMPLE_ROWS, block_rows: int = vectors.BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, id, score): the k rows of largest cosine found for every query, nearest first.

    A query never finds the row with its own id.  Equal scores are ordered by id.  Vectors that are null or zero, or
    hold null or non-finite components, take no part on either side, nor do vectors of another length than most rows.
    Of repeated ids one row counts.  With fewer than k candidates all are returned; empty tables give no rows.
    Other columns are ignored.
    """
    def comparable(df: DataFrame) -> DataFrame:
        return vectors.usable(df, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    spark = rows.sparkSession
    index, router = build_index(comparable(rows), sample_rows)
    sizes = np.zeros(router.weights.shape[1], np.int64)
    for part in index.groupBy("partition").count().collect():  # one row per partition
        sizes[part["partition"]] = part["count"]
    hits = spark.createDataFrame([], "query_id long, id long, score double")
    for block in vectors.query_blocks(comparable(queries), block_rows) if sizes.any() else ():
        if len(block) and len(block["vector"][0]) + 1 == len(router.weights):
            routes = router.routes(_units(vectors.matrix(block["vector"])), sizes, k + 1)
            found = index.mapInArrow(_scan(block, routes, k), hits.schema)
            hits = hits.unionByName(stored(vectors.ranked(found, ["query_id"], k).drop("rank"), "nearest_neighbours"))
    return vectors.ranked(hits, ["query_id"], k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every 50th embedding among all embeddings."""
    rows = read(spark, tables_dir, "embeddings")
    found = nearest(rows, rows.where(F.col("vec_id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
