"""Nearest neighbours and hard negatives against brute force, on rows made here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebatewise.llm import hard_negatives, nearest_neighbours, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank int, score string"


def table(spark, rows):
    """Rows of (vec_id, vector, label), with further columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, v, label, "x", 7, "y") for i, v, label in rows], SCHEMA)


def clustered(n, groups, dim=16, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, dim))
    of = rng.integers(0, groups, n)
    x = (centres[of] + 0.3 * rng.normal(size=(n, dim))).astype(np.float32)
    return x, of


def by_cosine(x, ids, query, k):
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    scores = unit @ unit[query]
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [int(ids[i]) for i in order]


def test_clustered_vectors_are_found_in_few_partitions(spark):
    x, _ = clustered(4_000, 40)
    rows = table(spark, [(i, v.tolist(), 0) for i, v in enumerate(x)])
    index, router = nearest_neighbours.build_index(vectors.usable(rows, "vec_id", "embedding"), 2_000)
    sizes = np.zeros(router.weights.shape[1], int)
    for row in index.groupBy("partition").count().collect():
        sizes[row["partition"]] = row["count"]
    assert sizes.sum() == 4_000
    assert len(sizes) >= 7 and sizes.max() < 4_000 / 2
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    assert (router.routes(unit, sizes, 6) @ sizes).mean() < 4_000 * 0.6
    found = nearest_neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), sample_rows=2_000).collect()
    got = {}
    for row in found:
        got.setdefault(row.query_id, set()).add(row.id)
    assert len(found) == 200 * 5
    recall = np.mean([len(got[q] & set(by_cosine(x, np.arange(4_000), q, 5))) / 5 for q in range(0, 4_000, 20)])
    assert recall >= 0.9


def test_structureless_vectors_are_found_too(spark):
    x = np.random.default_rng(1).normal(size=(1_500, 24)).astype(np.float32)
    rows = table(spark, [(i, v.tolist(), 0) for i, v in enumerate(x)])
    got = {}
    for row in nearest_neighbours.nearest(rows, rows.where("vec_id % 15 = 0"), block_rows=40).collect():
        got.setdefault(row.query_id, []).append(row.id)
    assert np.mean([len({*got[q]} & {*by_cosine(x, np.arange(1_500), q, 5)}) / 5 for q in range(0, 1_500, 15)]) >= 0.9


def test_copies_tie_by_id_and_unusable_vectors_take_no_part(spark):
    copies = [(i, [0.3, 0.4, 0.1], 0) for i in range(300, 0, -1)]
    odd = [(1000, None, 0), (1001, [0.0, 0.0, 0.0], 0), (1002, [1.0, None, 0.0], 0), (1003, [math.nan, 1.0, 0.0], 0),
           (1004, [math.inf, 1.0, 0.0], 0), (1005, [1.0, 2.0], 0), (1006, [], 0), (None, [0.3, 0.4, 0.1], 0)]
    rows = table(spark, copies + odd + [(2000, [-0.3, -0.4, -0.1], None), (5, [0.3, 0.4, 0.1], 0)])
    found = nearest_neighbours.nearest(rows, rows.where("vec_id in (3, 250, 1001, 1002, 2000)"))
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row.id)
    assert got == {3: [1, 2, 4, 5, 6], 250: [1, 2, 3, 4, 5], 2000: [1, 2, 3, 4, 5]}


@pytest.mark.parametrize("rows", [[], [(50, [1.0, 2.0], 1)], [(1, None, None)]])
def test_tables_with_nothing_to_find(spark, rows):
    df = table(spark, rows)
    assert nearest_neighbours.nearest(df, df).collect() == []
    assert hard_negatives.hard_negatives(df, F.lit(True)).collect() == []


def test_fewer_candidates_than_asked_for_are_all_returned(spark):
    rows = table(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (3, [-3.0, 0.0], 0)])
    found = nearest_neighbours.nearest(rows, rows.where("vec_id = 1")).collect()
    assert [(r["rank"], r.id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 2, 0.0), (2, 3, -1.0)]


def plain_negatives(rows, anchors):
    """Hard negatives by comparing all rows, in Python integers."""
    kept = {i: ([math.floor(256 * float(np.float32(c))) for c in v], label) for i, v, label in rows}

    def score(a, b):
        return sum(p * q for p, q in zip(kept[a][0], kept[b][0]))

    out = set()
    for a in anchors:
        others = sorted((b for b in kept if b != a), key=lambda b: (-score(a, b), b))
        for p in [b for b in others if kept[b][1] == kept[a][1]][:5]:
            top = score(a, p)
            fits = [b for b in others if kept[b][1] != kept[a][1] and 50 * top <= 100 * score(a, b) <= 95 * top]
            out |= {(a, p, rank, b, top, score(a, b)) for rank, b in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("block_rows", [7, 50_000])
def test_hard_negatives_match_brute_force(spark, block_rows):
    x, of = clustered(600, 12, dim=18, seed=8)
    x[100:200] = x[100]  # copies tie in score
    rows = [(i, v.tolist(), int(k) % 4) for i, (v, k) in enumerate(zip(x, of))]
    found = hard_negatives.hard_negatives(table(spark, rows), F.col("id") % 20 == 0, block_rows=block_rows).collect()
    expected = plain_negatives(rows, range(0, 600, 20))
    assert len(expected) > 100
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_unusable_rows_are_no_anchors_positives_or_negatives(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.8, 0.0], 2), (3, [0.7, 0.0], 2)]
    odd = [(4, [0.8, 0.1], None), (5, None, 2), (6, [0.8, None], 2), (7, [math.nan, 0.1], 2), (8, [1e9, 1.0], 2), (2, [0.8, 0.0], 2)]
    found = hard_negatives.hard_negatives(table(spark, rows + odd), F.col("id") == 0).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows, [0])


def test_summaries_bound_every_score():
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(200, 21)) * 256)
    for size in (1, 4, 16, 40):
        low, high = hard_negatives.score_bounds(*2 * [hard_negatives.summaries(x, size)])
        assert (low <= x @ x.T).all() and (x @ x.T <= high).all()
