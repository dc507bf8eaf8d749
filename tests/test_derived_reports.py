"""Reports without SQL, checked against brute-force versions computed from collected small tables."""

import os
import re
from collections import Counter

import duckdb

from rebatewise.plans import catalog, ocr, reviews
from rebatewise.sources.tables import read_table


def test_accuracy_kpi_from_outcomes_and_corrections(spark, data_root):
    events = read_table(spark, os.path.join(data_root, "sf0.01"), "review_events")
    outcomes = {r.reviewer_id: r for r in reviews.first_pass_outcomes(events).collect()}
    made = Counter(r.correcting_reviewer_id for r in reviews.corrections(events).collect())
    kpi = {r.reviewer_id: r for r in reviews.accuracy_kpi(events).collect()}
    assert set(kpi) == set(outcomes) | set(made)
    for reviewer, row in kpi.items():
        o = outcomes.get(reviewer)
        first = o.originals if o else 0
        missed = o.corrected if o else 0
        assert (row.first_reviews, row.missed_matches, row.corrections_made) == (first, missed, made.get(reviewer, 0))
        assert row.accuracy == (None if first == 0 else 1.0 - missed / first)


def test_store_customer_reach_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    got = {r.ocr_vendor_name: (r.rows, r.approx_customers) for r in ocr.approx_store_customer_reach(spark, tables).collect()}
    path = os.path.join(tables, "product_match_line_items.parquet")
    exact = duckdb.sql(
        f"SELECT ocr_vendor_name, count(*), count(DISTINCT customer_id) FROM read_parquet('{path}') GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for name, rows, customers in exact:
        assert got[name][0] == rows
        if customers < 100:
            assert got[name][1] == customers
        else:
            assert abs(got[name][1] - customers) <= 0.05 * customers


def _text_key(x):
    return None if x is None else re.sub(r"[^a-z0-9]", "", x.strip(" ").lower())


def _digit_key(x):
    return re.sub(r"^0+", "", re.sub(r"[^0-9]", "", x.strip(" ") if x is not None else ""))


def test_identity_clusters_match_union_find(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {r.node_id: (r.cluster_id, r.cluster_size) for r in catalog.product_identity_clusters(spark, d).collect()}
    con = duckdb.connect()
    scrape = con.execute(
        f"SELECT DISTINCT product_id, model, store_sku, gtin FROM read_parquet('{d}/website_products_scrape.parquet')"
    ).fetchall()
    vendor = con.execute(
        f"SELECT vendor_product_id, external_product_id, store_sku, upc FROM read_parquet('{d}/vendor_products.parquet')"
    ).fetchall()
    products = con.execute(
        "SELECT product_uuid, manufacturer_part_number, manufacturer_sku, manufacturer_model_number, upc "
        f"FROM read_parquet('{d}/product_catalog.parquet')"
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    members, nodes = {}, []
    for pid, model, sku, gtin in scrape:
        n = f"s{pid}"
        nodes.append(n)
        for key in (("T", _text_key(model)), ("T", _text_key(sku)), ("D", _digit_key(gtin))):
            if key[1]:
                members.setdefault(key, []).append(n)
    ids = {str(r[0]) for r in scrape}
    for vid, ext, sku, upc in vendor:
        n = f"v{vid}"
        nodes.append(n)
        if ext in ids:
            union(n, f"s{ext}")
        for key in (("T", _text_key(sku)), ("D", _digit_key(upc))):
            if key[1]:
                members.setdefault(key, []).append(n)
    for uuid, part, sku, model, upc in products:
        n = f"c{uuid}"
        nodes.append(n)
        for key in (("T", _text_key(part)), ("T", _text_key(sku)), ("T", _text_key(model)), ("D", _digit_key(upc))):
            if key[1]:
                members.setdefault(key, []).append(n)
    for group in members.values():
        for n in group[1:]:
            union(group[0], n)
    roots = {n: find(n) for n in nodes}
    sizes = Counter(roots.values())
    assert got == {n: (roots[n], sizes[roots[n]]) for n in nodes}
