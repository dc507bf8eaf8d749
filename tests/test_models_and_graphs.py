"""Connected components, identity clusters, learned models and the projections built on forecasts."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from rebatewise.operators.graph import connected_components
from rebatewise.plans import catalog, models, reviews, workload
from rebatewise.sources.tables import SCHEMAS, read_table


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    vertices = [f"n{i:03d}" for i in range(300)]
    edges = [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(220)]
    edges += [("n000", v) for v in vertices[250:]]  # one hub vertex with many neighbours
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    touched = {v for e in edges for v in e if e[0] != e[1]}
    expected = _union_find([e for e in edges if e[0] != e[1]], sorted(touched))
    assert got == expected


def test_identity_clusters_partition_every_node(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = catalog.product_identity_clusters(spark, d).collect()
    nodes = {r.node_id for r in out}
    scrape = read_table(spark, d, "website_products_scrape").select("product_id").distinct().count()
    vendor = read_table(spark, d, "vendor_products").count()
    products = read_table(spark, d, "product_catalog").count()
    assert len(out) == len(nodes) == scrape + vendor + products
    sizes = {}
    for r in out:
        sizes[r.cluster_id] = sizes.get(r.cluster_id, 0) + 1
        assert r.cluster_id <= r.node_id
    assert all(sizes[r.cluster_id] == r.cluster_size for r in out)
    assert all(cid in nodes for cid in sizes)


def test_title_model_suggests_the_right_product_for_held_out_titles(spark, data_root):
    out = models.title_catalog_match_model(spark, os.path.join(data_root, "sf0.01"))
    counts = out.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.count_if(F.col("actual_catalog_id").isNull() & F.col("suggested_catalog_id").isNotNull()).alias("helped"),
    ).first()
    assert counts.n == read_table(spark, os.path.join(data_root, "sf0.01"), "reviewed_line_titles").count()
    assert counts.accuracy > 0.85  # a guess would be right for about one title in a hundred
    assert counts.helped > 100


def test_title_model_can_suggest_a_product_that_is_first_for_no_word(spark):
    # Made-up titles: "red" and "cup" each occur more often with other products.
    rows = [("red", "p1")] * 9 + [("cup", "p2")] * 9 + [("red cup", "p3")] * 4
    confirmed = spark.createDataFrame(rows, "title string, product string")
    titles = spark.createDataFrame([("RED  cup",), (None,), ("",), ("zzz qqq",)], "title string")
    got = {r.title: r.suggested_catalog_id for r in models.suggest_products(titles, confirmed).collect()}
    assert got == {"RED  cup": "p3", None: None, "": None, "zzz qqq": None}


def test_titles_meet_in_bands_without_a_broadcast(spark, tmp_path):
    reviewed = [(1, "red cup", "p1", None), (2, "blue cup", None, None)]
    spark.createDataFrame(reviewed, SCHEMAS["reviewed_line_titles"]).write.parquet(str(tmp_path / "reviewed_line_titles.parquet"))
    catalog_rows = [("p1", "red cups", None, None, None, None), ("p2", "blue cups", None, None, None, None)]
    spark.createDataFrame(catalog_rows, SCHEMAS["product_catalog"]).write.parquet(str(tmp_path / "product_catalog.parquet"))
    plan = models.title_catalog_match_model(spark, str(tmp_path))._jdf.queryExecution().sparkPlan().toString()
    on_bands = [line for line in plan.splitlines() if "Join [band#" in line]
    assert on_bands and all("SortMergeJoin" in line for line in on_bands)


def test_the_suggestion_is_the_most_similar_title_that_shares_a_band(spark):
    """Made-up titles of few syllables, so that many meet in each band."""
    rnd = random.Random(8)
    names = sorted({" ".join("".join(rnd.choices(["ka", "lo", "mi", "ter", "qu"], k=3)) for _ in range(4)) for _ in range(150)})
    asked = sorted({name[: rnd.randrange(8, len(name))].upper() for name in names})

    def grams(title):
        text = f" {' '.join(title.lower().split())} "
        return {text[i : i + 3] for i in range(len(text) - 2)}

    titles = spark.createDataFrame([(t,) for t in asked], "title string")
    known = spark.createDataFrame([(t, t) for t in names], "title string, product string")
    bands = {r.title: set(r.bands) for r in models._profiles(titles.union(known.select("title"))).collect()}
    expected = {}
    for title in asked:
        near = [(1 - len(grams(title) & grams(n)) / len(grams(title) | grams(n)), n) for n in names if bands[title] & bands[n]]
        expected[title] = min(near, default=(None, None))
    got = {r.title: (r.distance, r.suggested_catalog_id) for r in models.suggest_products(titles, known).collect()}
    assert got == expected


def test_learned_forecast_shape_and_holdout_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    events = read_table(spark, d, "review_events")
    fc = models.learned_forecast(events, dt.date(2025, 11, 15), 30).collect()
    assert [r.date for r in fc] == [dt.date(2025, 11, 15) + dt.timedelta(days=i) for i in range(30)]
    assert all(r.forecast_value >= 0 for r in fc)
    errors = models.forecast_holdout_errors(events, dt.date(2025, 11, 15))
    assert all(math.isfinite(v) for v in errors.values())
    assert errors["learned"] <= 2 * errors["weekday_means"] + 1


def test_backlog_follows_the_clipped_recursion(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = workload.review_backlog_forecast(spark, d).collect()
    assert len(out) == 30
    backlog = float(out[0].opening_backlog)
    for r in out:
        backlog = max(0.0, backlog + r.inflow - r.completions)
        assert abs(backlog - r.projected_backlog) < 0.2


def test_staffing_need_is_forecast_over_rate(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = workload.staffing_need_forecast(spark, d).collect()
    assert len(out) == 30
    for r in out:
        assert r.analysts_needed == math.ceil(r.forecast_value / r.items_per_analyst_day)


def test_sample_is_reproducible_subset_of_plausible_size(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    events = read_table(spark, d, "review_events")
    full = [tuple(r) for r in reviews.corrections(events).collect()]
    s1 = [tuple(r) for r in reviews.sample_corrections(events).collect()]
    s2 = [tuple(r) for r in reviews.sample_corrections(events.repartition(5)).collect()]
    assert sorted(s1, key=str) == sorted(s2, key=str)
    pool = {}
    for r in full:
        pool[r] = pool.get(r, 0) + 1
    for r in s1:
        assert pool.get(r, 0) > 0
        pool[r] -= 1
    n, p = len(full), 0.05
    assert abs(len(s1) - n * p) <= 3 * math.sqrt(n * p * (1 - p))


def test_approximate_counts_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    events = read_table(spark, d, "review_events")
    approx = {(r.reviewer_id, r.month): r.approx_items for r in reviews.monthly_distinct_items(events).collect()}
    flat = events.select("line_item_id", F.explode("review_attempts").alias("a")).where(
        F.col("a.reviewer_id").isNotNull() & F.col("a.reviewed_at").isNotNull()
    )
    exact = flat.groupBy(F.col("a.reviewer_id").alias("r"), F.trunc(F.to_date("a.reviewed_at"), "month").alias("m")).agg(
        F.count_distinct("line_item_id").alias("n")
    )
    exact = {(r.r, r.m): r.n for r in exact.collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_latency_quantiles_rank_within_one_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    events = read_table(spark, d, "review_events")
    lat = {}
    for r in reviews.latencies(events).collect():
        week = r.created_day - dt.timedelta(days=r.created_day.weekday())
        lat.setdefault(week, []).append(r.latency_seconds)
    for r in reviews.latency_quantiles(events).collect():
        values = sorted(lat[r.week])
        n = len(values)
        assert r.events == n
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_titles_without_a_product_learn_from_all_confirmed_titles(spark, tmp_path):
    # Made-up titles: half of them end up in either half of the confirmed ones.
    confirmed = [(i, f"pump model {chr(97 + i) * 5}", f"p{i}", None) for i in range(20)]
    asked = [(100 + i, title, None, None) for i, title, _, _ in confirmed]
    spark.createDataFrame(confirmed + asked, SCHEMAS["reviewed_line_titles"]).write.parquet(str(tmp_path / "reviewed_line_titles.parquet"))
    spark.createDataFrame([], SCHEMAS["product_catalog"]).write.parquet(str(tmp_path / "product_catalog.parquet"))
    got = {r.title_id: r for r in models.title_catalog_match_model(spark, str(tmp_path)).collect()}
    assert len(got) == 40
    assert all(got[100 + i].suggested_catalog_id == f"p{i}" and got[100 + i].distance == 0 for i in range(20))
    assert not any(got[i].correct for i in range(20))
