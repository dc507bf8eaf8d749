"""Documents that hold passages of benchmark items, exact or edited.

A document holds an item when the best Smith-Waterman alignment of their words
reaches ``MIN_SCORE`` of a full copy's score, so replaced, dropped and inserted
words cost little.  It also has to reach the score of ``WHOLE_WORDS`` words in a
row, so items up to that length are only found as full copies: a few words of
a short question occur in any text.

Alignments are only computed where they can reach that score.  Of two matched
words that follow each other in an alignment, call them close if one word at
most lies between them on either side.  An alignment of score s has so few errors
that its close pairs, counted twice if nothing lies between, number s - 2 at
least.  Pairs that many items share are not looked up; what they could add is
taken off that number, so no passage is lost by it.

Items are searched in blocks of bounded size, each against all documents and
with its hits written before the next is built, so any number of items works.
 Items of fewer than three words cannot be told
from ordinary text and match nothing.  Null texts count as empty.  Rows that
repeat a document id count as one document.  Extra columns are ignored by
``contaminated`` and kept by ``without_benchmark``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.llm.hashing import SLICE_BYTES, mix, slices, words
from rebatewise.llm.tables import read, stored

LEAST_WORDS = 3
WHOLE_WORDS = 7
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
BLOCK_CHARS = 20_000_000


def pairs(word: np.ndarray, first: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the first word) of every two words of a row that stand ``step`` apart."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(rows[:-step] == rows[step:])
    return mix(mix(word[at]) + word[at + step]), at


class Items:
    """A block of benchmark items: their word hashes, and the close word pairs by which copies are found."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids = [item for item, _ in rows]
        self.words, seeds, owners, weights = [], [], [], []
        for k, (_, text) in enumerate(rows):
            (_, raw, ends), = slices(pa.array([text], pa.string()))
            word, first = words(raw, ends)
            self.words.append(word)
            for step in (1, 2) if len(word) >= LEAST_WORDS else ():
                hashes, _ = pairs(word, first, step)
                seeds.append(hashes)
                owners.append(np.full(len(hashes), k))
                weights.append(np.full(len(hashes), 3 - step))
        size = np.array([len(w) for w in self.words])
        least = np.maximum(np.ceil(MATCH * MIN_SCORE * size).astype(np.int64), MATCH * np.minimum(size, WHOLE_WORDS))
        # The least score as a share of a full copy's.
        self.least = least / np.maximum(MATCH * size, 1)
        # Words of text that an alignment of the least score can span.
        self.reach = np.maximum(3 * size - least, LEAST_WORDS)
        self.need = least - 2
        self._keep_rare(*(np.concatenate([np.zeros(0, t), *x]) for x, t in ((seeds, np.uint64), (owners, np.int64), (weights, np.int64))))

    def _keep_rare(self, seeds: np.ndarray, owners: np.ndarray, weights: np.ndarray) -> None:
        """Keep each item's pairs once, without the most shared ones, which make up half of ``need`` at most."""
        order = np.lexsort((seeds, owners))
        seeds, owners, weights = seeds[order], owners[order], weights[order]
        new = np.ones(len(seeds), bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (owners[1:] != owners[:-1])
        starts = np.flatnonzero(new)
        if len(starts):
            total, most = np.add.reduceat(weights, starts), np.maximum.reduceat(weights, starts)
            seeds, owners = seeds[starts], owners[starts]
            _, kind, shared = np.unique(seeds, return_inverse=True, return_counts=True)
            order = np.lexsort((seeds, -shared[kind], owners))
            running = np.cumsum(total[order])
            before = np.searchsorted(owners, owners)
            running -= np.concatenate([[0], running])[before]
            left_out = running <= self.need[owners] // 2
            self.need = self.need - np.bincount(owners, total[order] * left_out, len(self.ids)).astype(np.int64)
            kept = order[~left_out]
            kept = kept[np.argsort(seeds[kept], kind="stable")]
            seeds, owners, weights = seeds[kept], owners[kept], most[kept]
        self.seeds, self.owners, self.weights = seeds, owners, weights

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index into ``hashes``, index into ``seeds``) of every seed that occurs."""
        if not len(self.seeds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = np.searchsorted(self.seeds, hashes)
        found = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == hashes)
        low = low[found]
        many = np.searchsorted(self.seeds, hashes[found], "right") - low
        inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(found, many), np.repeat(low, many) + inside


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Best Smith-Waterman score of each passage against its item, as a share of the score of a full copy."""
    if not items:
        return np.zeros(0)
    n, m = max(map(len, passages)), max(map(len, items))
    text, item = np.zeros((len(items), n), np.uint64), np.ones((len(items), m), np.uint64)
    for k, (a, b) in enumerate(zip(passages, items)):
        text[k, : len(a)], item[k, : len(b)] = a, b
    score, best = np.zeros((len(items), m + 1), np.int32), np.zeros(len(items), np.int32)
    ramp = -GAP * np.arange(m + 1, dtype=np.int32)
    for i in range(n):
        step = np.where(text[:, i : i + 1] == item, MATCH, MISMATCH)
        new = np.maximum(score + GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], score[:, :-1] + step)
        # A gap in the passage: the best cell to the left, less one gap for every word between.
        score = np.maximum.accumulate(new + ramp, axis=1) - ramp
        best = np.maximum(best, score.max(1))
    return best / (MATCH * np.array([len(b) for b in items]))


def _passages(items: Items, word: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, item, start, end) of stretches of words that together hold every alignment of sufficient score."""
    owners, places, weights = [], [], []
    for step in (1, 2):
        hashes, at = pairs(word, first, step)
        place, seed = items.hits(hashes)
        owners.append(items.owners[seed])
        places.append(at[place])
        weights.append(np.minimum(items.weights[seed], 3 - step))
    owner, at, weight = map(np.concatenate, (owners, places, weights))
    key = owner * (len(word) + 1) + at
    order = np.argsort(key)
    key, owner, at = key[order], owner[order], at[order]
    total = np.concatenate([[0], np.cumsum(weight[order])])
    row, reach = np.searchsorted(first, at, "right") - 1, items.reach[owner]
    stop = np.searchsorted(key, key - at + np.minimum(at + reach, first[row + 1]))
    enough = total[stop] - total[:-1] >= items.need[owner]
    # An alignment starts and ends within reach of its first close pair, so in the pair's block or a neighbour.
    for r, k, block in np.unique(np.stack([row, owner, at // reach])[:, enough], axis=1).T.tolist():
        size = int(items.reach[k])
        yield r, k, max((block - 1) * size, int(first[r])), min((block + 2) * size, int(first[r + 1]))


def _scored(items: Items, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
    """(row, item, score) of every stretch that reaches the least score."""
    # The more items, the more pairs are found in a text: shorter slices bound the memory.
    for base, raw, ends in slices(texts, SLICE_BYTES // (1 + len(items.ids) // 1000)):
        word, first = words(raw, ends)
        found = sorted(_passages(items, word, first), key=lambda p: p[3] - p[2])
        while found:
            # Stretches of like length share a matrix of bounded size.
            count = max(1, 200_000 // (found[-1][3] - found[-1][2]))
            group, found = found[-count:], found[:-count]
            scores = align([word[p[2] : p[3]] for p in group], [items.words[p[1]] for p in group])
            yield from ((base + p[0], p[1], float(s)) for p, s in zip(group, scores) if s >= items.least[p[1]])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) of every document that holds a passage of an item; a full copy scores 1."""
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = math.ceil((items.agg(F.sum(F.length("text") + 50)).first()[0] or 1) / BLOCK_CHARS)
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        part = _search(docs, Items([tuple(r) for r in block.collect()] or [(None, "")]))
        part = stored(part, "contamination") if blocks > 1 else part
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def _search(docs: DataFrame, items: Items) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owners, scores = zip(*found) if (found := list(_scored(items, batch.column(1)))) else ((), (), ())
            ids = batch.column(0).take(pa.array(rows, pa.int64())).cast(pa.int64())
            matched = pa.array([items.ids[k] for k in owners], pa.int64())
            yield pa.RecordBatch.from_arrays([ids, matched, pa.array(scores, pa.float64())], ["doc_id", "item_id", "score"])

    return docs.mapInArrow(search, "doc_id long, item_id long, score double")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of an item, with their columns unchanged."""
    # Whether a row without an id is removed depends on its own text alone.
    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(F.coalesce(docs["text"], F.lit(""))))
    leaked = contaminated(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, key == leaked["leaked_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds, with their alignment scores."""
    return contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
