"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Scores are integer inner products of components quantised to 1/256, so ranks and
score limits are exact.  Every row is stored with summaries: its vector is cut
into segments, and each segment keeps its mean and the length of what deviates
from the mean.  The means' products bound the score of two rows, plus or minus
the products of the deviations.  Tiles of rows and anchors are first compared by
their coarsest summaries; rows that no anchor of the tile can use are left out,
the others are compared by finer segments, and what remains is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebatewise.llm import vectors
from rebatewise.llm.tables import stored

SCALE = 256
SEGMENT_SIZES = (16, 4)
TILE_ROWS = 2_048
TILE_ANCHORS = 512
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95
_NO_ID = np.iinfo(np.int64).max


def summaries(x: np.ndarray, size: int) -> np.ndarray:
    """Means, then deviations, of each row's segments of ``size`` components, so that products of rows bound scores.

    Means are scaled by the root of the segment's length.
    """
    edges = np.arange(0, x.shape[1], size)
    length = np.diff(np.append(edges, x.shape[1]))
    mean = np.add.reduceat(x, edges, 1) / np.sqrt(length)
    spread = np.add.reduceat(x * x, edges, 1) - mean * mean
    return np.hstack([mean, np.sqrt(np.maximum(spread, 0))])


def score_bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of every row of ``a`` with every row of ``b``, from their summaries."""
    half = a.shape[1] // 2
    middle, around = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
    size = np.outer(np.sqrt((a * a).sum(1)), np.sqrt((b * b).sum(1)))
    slack = 1e-6 * size + 0.5  # summaries are stored in single precision
    return middle - around - slack, middle + around + slack


def _summary_names() -> list[str]:
    return [f"segments_{size}" for size in SEGMENT_SIZES]


def summarised(rows: DataFrame) -> DataFrame:
    """(id, label, vector of quantised components, one column of segment summaries per size), written once.

    Rows are kept in order of label and of their first segment's mean, so that a tile holds similar ones.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.floor(vectors.matrix(batch["vector"]) * SCALE)
            exact = np.flatnonzero((x * x).sum(1) < 2.0**53)  # then every score of two such rows is exact
            x = x[exact]
            levels = [summaries(x, size).astype(np.float32) for size in SEGMENT_SIZES]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(exact)), batch["label"].take(pa.array(exact)),
                 *(pa.array(list(level), pa.list_(pa.from_numpy_dtype(level.dtype))) for level in [x, *levels])],
                ["id", "label", "vector", *_summary_names()])

    columns = "".join(f", {name} array<float>" for name in _summary_names())
    found = rows.select("id", F.col("label").cast("string"), "vector").mapInArrow(summarise, f"id long, label string, vector array<double>{columns}")
    coarsest = F.col(_summary_names()[0])[0]
    return stored(found.repartitionByRange("label", coarsest, "id").sortWithinPartitions("label", coarsest, "id"), "hard_negatives")


class _Tiles:
    """The anchors of one block, ready to be compared with rows."""

    def __init__(self, block: pa.Table):
        self.ids = block["id"].to_numpy()
        self.labels = np.array(block["label"].to_pylist(), object)
        self.x = vectors.matrix(block["vector"])
        self.levels = [vectors.matrix(block[name]).astype(float) for name in _summary_names()]
        self.order = np.lexsort((self.levels[0][:, 0], self.labels))

    def scored(self, batch: pa.RecordBatch, same_label: bool, limits) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(anchors, row ids, scores) of all tiles that can hold a score within ``limits(anchors)``.

        Row ids ascend.  An anchor's own row scores minus infinity.
        """
        row_ids, labels = batch["id"].to_numpy(), np.array(batch["label"].to_pylist(), object)
        x = vectors.matrix(batch["vector"])
        levels = [vectors.matrix(batch[name]).astype(float) for name in _summary_names()]
        for label in dict.fromkeys(labels):
            alike = np.flatnonzero(labels == label)
            anchors = self.order[(self.labels[self.order] == label) == same_label]
            for i in range(0, len(alike), TILE_ROWS):
                for j in range(0, len(anchors), TILE_ANCHORS):
                    a, r = anchors[j : j + TILE_ANCHORS], alike[i : i + TILE_ROWS]
                    for own, level in zip(self.levels, levels):
                        low, high = limits(a)
                        least, most = score_bounds(own[a], level[r])
                        alive = (most >= low[:, None]) & (least <= high[:, None])
                        a, r = a[alive.any(1)], r[alive.any(0)]
                    if len(a):
                        r = r[np.argsort(row_ids[r])]
                        scores = self.x[a] @ x[r].T
                        scores[self.ids[a][:, None] == row_ids[r]] = -np.inf
                        yield a, row_ids[r], scores


def _positives(block: pa.Table, k: int):
    """A task's search for the highest rows of each anchor's own label."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = _Tiles(block)
        best, ids = np.full((len(block), k), -np.inf), np.full((len(block), k), _NO_ID)
        no_limit = np.full(len(block), np.inf)
        for batch in batches:
            for a, row_ids, scores in tiles.scored(batch, True, lambda a: (best[a, -1], no_limit[a])):
                best[a], ids[a] = vectors.merged(best[a], ids[a], *vectors.first_of(scores, row_ids, k))
        anchor, place = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays(
            [pa.array(tiles.ids[anchor]), pa.array(ids[anchor, place]), pa.array(best[anchor, place].astype(np.int64))],
            ["anchor_id", "id", "score"])

    return search


def _negatives(block: pa.Table, positive_scores: np.ndarray, positive_ids: np.ndarray, k: int):
    """A task's search for the highest rows of other labels within the limits that each positive sets."""
    known = positive_ids != _NO_ID
    lowest = np.where(known, -(-LOWEST_PERCENT * positive_scores // 100), np.inf)
    highest = np.where(known, HIGHEST_PERCENT * positive_scores // 100, -np.inf)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = _Tiles(block)
        best, ids = np.full((*known.shape, k), -np.inf), np.full((*known.shape, k), _NO_ID)

        def limits(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return np.maximum(lowest[a], best[a, :, -1]).min(1), highest[a].max(1)

        for batch in batches:
            for a, row_ids, scores in tiles.scored(batch, False, limits):
                for p in range(known.shape[1]):
                    fits = (scores >= lowest[a, p, None]) & (scores <= highest[a, p, None])
                    found = vectors.first_of(np.where(fits, scores, -np.inf), row_ids, k)
                    best[a, p], ids[a, p] = vectors.merged(best[a, p], ids[a, p], *found)
        at = np.nonzero(np.isfinite(best))
        pair = at[:2]
        yield pa.RecordBatch.from_arrays(
            [pa.array(tiles.ids[at[0]]), pa.array(positive_ids[pair]), pa.array(positive_scores[pair]),
             pa.array(ids[at]), pa.array(best[at].astype(np.int64))],
            ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return search


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label",
                   block_rows: int = vectors.BLOCK_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for training triplets.

    Anchors are the rows for which ``anchor``, a condition on ``id``, holds.  An anchor's positives are the
    ``positives`` highest rows of its label.  For each, the result has the ``negatives`` highest rows of other labels
    that score 50% to 95% of it.  Equal scores are ordered by id, and rows that qualify are never left out.

    Rows without an id, a label or a vector take no part, nor do vectors with a null or non-finite component, of
    another length than most, or so long (370,000 units) that scores would not be exact.  Of repeated ids one row
    counts.  Other columns are ignored, and empty tables give no rows.
    """
    spark = rows.sparkSession
    table = summarised(vectors.usable(rows.where(rows[label_col].isNotNull()), id_col, vector_col, label=label_col))
    hits = spark.createDataFrame([], "anchor_id long, positive_id long, positive_score long, id long, score long")
    for block in vectors.query_blocks(table.where(anchor), block_rows):
        if not len(block):
            continue
        found = table.mapInArrow(_positives(block, positives), "anchor_id long, id long, score long")
        near = vectors.ranked(found, ["anchor_id"], positives).toArrow()  # ``positives`` rows for an anchor of the block
        scores = np.zeros((len(block), positives), np.int64)
        ids = np.full((len(block), positives), _NO_ID)
        at = np.searchsorted(block["id"].to_numpy(), near["anchor_id"].to_numpy()), near["rank"].to_numpy() - 1
        scores[at], ids[at] = near["score"].to_numpy(), near["id"].to_numpy()
        found = table.mapInArrow(_negatives(block, scores, ids, negatives), hits.schema)
        hits = hits.unionByName(stored(_ranked_negatives(found, negatives).drop("rank"), "hard_negatives"))
    return _ranked_negatives(hits, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _ranked_negatives(hits: DataFrame, k: int) -> DataFrame:
    return vectors.ranked(hits, ["anchor_id", "positive_id"], k)
