"""Operators against brute-force Python versions on small rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rebatewise.operators.dedupe import first_on_every_key
from rebatewise.operators.joins import left_join_spread
from rebatewise.operators.pivots import count_matrix
from rebatewise.operators.ranking import number_within
from rebatewise.operators.sketches import approx_distinct
from rebatewise.operators.versions import latest_per_key, merge_current, newest_first


def _sort_key(row, order):
    key = []
    for name, direction in order:
        v = row[name]
        if direction == "asc_nulls_first":
            key += [v is not None, v if v is not None else 0]
        elif direction == "desc":
            key += [v is None, -(v if v is not None else 0)]
        else:
            key += [v is None, v if v is not None else 0]
    return key


def test_number_within_matches_sorted_positions_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = 1 if i % 3 == 0 else rnd.randint(2, 60)  # group 1 holds a third of all rows
        t = rnd.choice([None, rnd.randint(0, 50)])
        rows.append((g, t, rnd.randint(0, 3), i))
    df = spark.createDataFrame(rows, "g bigint, t int, r int, id bigint")
    order = [("t", "asc_nulls_first"), ("r", "asc"), ("id", "asc")]
    got = {row.id: row.seq for row in number_within(df, "g", order, partitions=7).collect()}
    expected = {}
    by_group = {}
    for g, t, r, i in rows:
        by_group.setdefault(g, []).append({"t": t, "r": r, "id": i})
    for items in by_group.values():
        for pos, item in enumerate(sorted(items, key=lambda x: _sort_key(x, order)), start=1):
            expected[item["id"]] = pos
    assert got == expected


def test_latest_per_key_and_merge_in_any_split(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = [
        (rnd.randint(1, 40), rnd.choice([None, base + dt.timedelta(hours=rnd.randint(0, 5))]), rnd.choice([None, "a", "b"]))
        for _ in range(400)
    ]
    rows += rows[:50]  # exact copies
    df = spark.createDataFrame(rows, "k bigint, synced_at timestamp_ntz, v string")
    order = newest_first("synced_at", df.columns, ["k"])
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], order).collect())
    best = {}
    for k, t, v in rows:
        key = (t is None, -(t - base).total_seconds() if t else 0, v is None, v or "")
        if k not in best or key < best[k][0]:
            best[k] = (key, (k, t, v))
    assert got == sorted(b[1] for b in best.values())
    parts = [df.where(F.pmod(F.xxhash64("k", "v"), F.lit(3)) == i) for i in (2, 0, 1)]
    current = None
    for p in parts + parts[:1]:  # a replayed batch changes nothing
        current = merge_current(current, p, ["k"], order)
    assert sorted(tuple(r) for r in current.collect()) == got


def test_first_on_every_key_is_independent_per_key(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        rows.append((i, rnd.choice(["", "u1", "u2", "u3", None]), rnd.choice(["", "m1", "m2", "m3", "m4"]), rnd.randint(0, 3)))
    df = spark.createDataFrame(rows, "id bigint, k1 string, k2 string, score int")
    order = [("score", "desc"), ("id", "asc")]
    got = sorted(r.id for r in first_on_every_key(df, ["id"], ["k1", "k2"], order).collect())

    def rank(r):
        return (-r[3], r[0])

    expected = []
    for r in rows:
        ok = True
        for idx in (1, 2):
            if r[idx]:
                best = min((x for x in rows if x[idx] == r[idx]), key=rank)
                ok = ok and best[0] == r[0]
        if ok:
            expected.append(r[0])
    assert got == sorted(expected)


def test_count_matrix_cells_null_when_zero_and_total_of_listed_only(spark):
    rows = [("x", "A"), ("x", "A"), ("x", "B"), ("y", "Z"), ("z", "B")]
    df = spark.createDataFrame(rows, "r string, c string")
    got = {r.r: tuple(r)[1:] for r in count_matrix(df, "r", "c", ["A", "B"]).collect()}
    assert got == {"x": (2, 1, 3), "y": (None, None, 0), "z": (None, 1, 1)}


def test_left_join_spread_equals_left_join(spark):
    left = spark.createDataFrame([(i, None if i % 2 else f"k{i % 5}") for i in range(40)], "id bigint, key string")
    right = spark.createDataFrame([(f"k{i}", i) for i in range(4)] + [("k1", 99)], "rkey string, val int")
    got = sorted(tuple(r) for r in left_join_spread(left, right, "key", "rkey", salt=["id"]).collect())
    plain = sorted(tuple(r) for r in left.join(right, F.col("key") == F.col("rkey"), "left").collect())
    assert got == plain


def test_approx_distinct_exact_for_small_groups(spark):
    rows = [(g, i % (g * 40)) for g in range(1, 6) for i in range(g * 300)]
    rows += [(None, i) for i in range(10)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.n for r in approx_distinct(df, ["g"], "v", "n").collect()}
    assert got == {g: g * 40 for g in range(1, 6)} | {None: 10}
