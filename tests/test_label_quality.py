"""Agreed labels, doubtful titles and merged products on rows written by hand or generated by the test."""

import datetime as dt
import os
import random
from collections import defaultdict

from rebatewise.plans import catalog, label_quality, productivity, products
from rebatewise.sources.tables import SCHEMAS

NOON = dt.datetime(2025, 9, 1, 12)
CHOICES = "line_item_id BIGINT, reviewer_id BIGINT, matched_product_id BIGINT"


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def consensus_by_hand(choices, rounds=10):
    """The agreed product per item: {item: (product, support, reviewers, choices)}."""
    items = defaultdict(dict)
    for item, reviewer, product in choices:
        items[item][reviewer] = product
    trust = {reviewer: 1.0 for _, reviewer, _ in choices}

    def supports(of):
        total, each = sum(trust[r] for r in of), defaultdict(float)
        for reviewer, product in of.items():
            each[product] += trust[reviewer] / total
        return each

    for _ in range(rounds):
        earned = defaultdict(list)
        for of in items.values():
            if len(of) > 1:
                each = supports(of)
                for reviewer, product in of.items():
                    earned[reviewer].append(each[product])
        trust = {r: (1 + sum(earned[r])) / (2 + len(earned[r])) for r in trust}
    found = {}
    for item, of in items.items():
        each = supports(of)
        tied = [p for p, s in each.items() if max(each.values()) - s < 1e-9]
        best = min(tied, key=lambda p: (p is None, p or 0))
        found[item] = (best, round(each[best], 9), len(of), len(each))
    return found


def test_consensus_equals_the_rounds_worked_out_by_hand(spark):
    rng = random.Random(5)
    rows = []
    for item in range(60):
        for reviewer in rng.sample(range(9), rng.choice([1, 2, 2, 3, 5, 9])):
            rows.append((item, reviewer, 100 + item if rng.random() < reviewer / 8 else rng.choice([None, 1, 2])))
    rows.append((99, 77, None))  # a reviewer who shares no item
    agreed = label_quality.label_consensus(spark.createDataFrame(rows, CHOICES)).collect()
    got = {r["line_item_id"]: (r["matched_product_id"], round(r["support"], 9), r["reviewers"], r["choices"]) for r in agreed}
    assert len(agreed) == len(got) and got == consensus_by_hand(rows)


def test_trusted_reviewers_outweigh_a_larger_number(spark):
    # Reviewers 1 and 2 agree on ten items, 3 to 5 never do; on item 50 these three face the other two.
    rows = [(i, r, i if r < 3 else 1000 + 10 * i + r) for i in range(10) for r in range(1, 6)]
    rows += [(50, 1, 7), (50, 2, 7), (50, 3, 8), (50, 4, 8), (50, 5, 9), (51, 3, None), (51, 4, 5)]
    agreed = {r[0]: r[1] for r in label_quality.label_consensus(spark.createDataFrame(rows, CHOICES)).collect()}
    assert agreed[50] == 7
    assert label_quality.label_consensus(spark.createDataFrame([], CHOICES)).count() == 0


def test_verdict_counts_against_the_automatic_choice_before_it(spark):
    def event(event_id, item, *attempts):
        return (event_id, item, NOON, "m", "b", [(r, NOON + dt.timedelta(minutes=m), p, t) for r, m, p, t in attempts])

    auto = "Automatic"
    rows = [
        event(1, 1, (None, 0, 5, auto), (None, 1, 6, auto), (1, 2, 7, "Manual")), event(2, 1, (None, 3, 8, auto)),  # 8 came too late
        event(3, 2, (None, 0, 6, auto)), event(4, 2, (1, 1, 6, "Manual")),  # over two events
        event(5, 3, (None, 0, 6, auto), (2, 5, None, "Manual")), event(6, 4, (None, 0, 6, auto)), event(7, 5, (1, 0, 6, "Manual")),
        event(8, 6, (None, 4, 6, auto), (1, 4, 6, "Manual")),  # at the same time
    ]
    rows.append(rows[0])
    got = {tuple(r)[:4] for r in label_quality.match_confusion(table(spark, "review_events", rows)).collect()}
    assert got == {(6, 7, 1, 3), (6, 6, 1, 3), (6, None, 1, 3)}


def test_a_session_ends_after_more_than_thirty_minutes(spark):
    def review(event_id, item, minutes, seconds=0):
        return (event_id, item, NOON, "m", "b", [(1, NOON + dt.timedelta(minutes=minutes, seconds=seconds), 5, "Manual")])

    rows = [review(1, 1, 0), review(2, 1, 0), review(3, 2, 30), review(4, 3, 59), review(5, 3, 89, 1), review(5, 3, 89, 1)]
    got = [tuple(r) for r in productivity.work_sessions(table(spark, "review_events", rows)).orderBy("started_at").collect()]
    hour = dt.timedelta(minutes=59)
    late = NOON + dt.timedelta(minutes=89, seconds=1)
    assert got == [(1, NOON, NOON + hour, 4, 3, 3 / (59 / 60)), (1, late, late, 1, 1, None)]


def test_doubtful_titles_are_those_with_a_wrong_product(spark):
    """Titles are made up from product names with a word dropped; some get another product on purpose."""
    rng = random.Random(3)
    words = ["".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)) for _ in range(300)]
    names = {f"p{i}": " ".join(rng.sample(words, 6)) for i in range(200)}
    titles, wrong = [], set()
    for i in range(600):
        product = f"p{rng.randrange(200)}"
        kept = names[product].split()
        kept.pop(rng.randrange(6))
        if i % 20 == 0:
            wrong.add(i)
            product = f"p{(int(product[1:]) + 1) % 200}"
        titles.append((i, " ".join(kept).upper() + " x6", product, NOON))
    titles += [(1000, None, "p1", NOON), (1001, "#?!", "p1", NOON), (1002, "QQQ WWW", "p1", NOON), (1003, names["p1"], None, NOON)]
    products_table = table(spark, "product_catalog", [(p, n, None, None, None, None) for p, n in names.items()])
    found = {r["title_id"] for r in label_quality.doubtful_titles(table(spark, "reviewed_line_titles", titles), products_table).collect()}
    assert found <= wrong and len(found) >= 0.9 * len(wrong)


def test_the_catalog_is_not_broadcast_to_find_better_products(spark, tmp_path):
    catalog_rows = [("p1", "blue pan", None, None, None, None), ("p2", "red cup", None, None, None, None)]
    table(spark, "product_catalog", catalog_rows).write.parquet(str(tmp_path / "product_catalog.parquet"))
    table(spark, "reviewed_line_titles", [(1, "RED CUP", "p1", NOON)]).write.parquet(str(tmp_path / "reviewed_line_titles.parquet"))
    doubtful = label_quality.title_label_errors(spark, str(tmp_path))
    on_bands = [line for line in doubtful._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join [band#" in line]
    assert on_bands and all("SortMergeJoin" in line for line in on_bands)
    assert [(r["title_id"], r["suggested_catalog_id"]) for r in doubtful.collect()] == [(1, "p2")]


def test_reviewed_titles_are_judged_once(spark, tmp_path):
    table(spark, "product_catalog", [("p1", "blue pan", None, None, None, None)]).write.parquet(str(tmp_path / "product_catalog.parquet"))
    table(spark, "reviewed_line_titles", [(1, "RED CUP", "p1", NOON)]).write.parquet(str(tmp_path / "reviewed_line_titles.parquet"))
    doubtful = label_quality.title_label_errors(spark, str(tmp_path))
    plan = doubtful._jdf.queryExecution().sparkPlan().toString()
    assert "FileScan" in plan and "reviewed_line_titles" not in plan
    assert not any("FileScan" in line and "line_item_title" in line for line in plan.splitlines())


def test_products_with_shared_identifiers_become_one_record(spark):
    scraped = (7, "Norvik", "AB-1", "Scraped", "u", " ", "S1", "0012", NOON, None)
    scrape = table(spark, "website_products_scrape", [scraped, scraped, (8, None, "Z9", "Alone", "u", "d", None, "--", NOON, None)])
    vendor = table(spark, "vendor_products", [(3, "7", "N", "Offer", "V1", "99", "From the vendor", "u", "i.png"), (2, "x", "M", "Other", "V1", " ", None, "u", None)])
    known = table(spark, "product_catalog", [("b", None, "ab1", None, "  ", None), ("a", " ", "AB 1", None, None, "n/a")])
    records = {r["cluster_id"]: tuple(r)[1:] for r in products.merged_products(scrape, vendor, known).collect()}
    assert records == {
        "ca": ("Scraped", "AB-1", "0012", "Norvik", "From the vendor", "i.png", ["a", "b"], 5, True),
        "s8": ("Alone", "Z9", None, None, "d", None, [], 1, False),
    }


def test_every_catalog_product_is_merged_once_and_ready_products_are_built(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        uuids = [u for r in products.unified_product_catalog(spark, tables).collect() for u in r["merged_uuids"]]
        stored = [r[0] for r in spark.read.parquet(os.path.join(tables, "product_catalog.parquet")).select("product_uuid").distinct().collect()]
        assert sorted(uuids) == sorted(stored)
        ready = products.catalog_build_rejections(spark, tables).where("outcome = 'ready'").selectExpr("cast(product_id as string)")
        built = catalog.catalog_build_all_brands(spark, tables).select("scraped_product_id").distinct()
        assert sorted(ready.collect()) == sorted(built.collect())
