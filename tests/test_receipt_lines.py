"""Receipt line, claim and backfill reports on rows written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rebatewise.plans import catalog, purchases, rebates
from rebatewise.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 9, 1)


def at(days, hours=0):
    return DAY + dt.timedelta(days=days, hours=hours)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def uploads(spark, rows):
    """Uploads from (guid, day, customer, quantity, cost)."""
    return table(spark, "purchase_line_items", [(g, "t", at(d) if d is not None else None, DAY, c, q, u) for g, d, c, q, u in rows])


def test_drift_counts_lines_once_per_customer(spark):
    rows = [
        ("a", 0, 1, "2", "1.50"), ("a", 1, 2, "2.0", "1.5"), ("a", 1, 2, "2.0", "1.5"),  # written differently, two customers
        ("b", 0, 1, "0", "$1"), ("b", 1, 1, "-0.00", "1"), ("b", 2, None, "3", None),  # the quantity changed
        ("c", 0, None, "1", "1"), ("c", 1, None, "1", "2"),  # the cost changed, nobody's line
        ("d", 0, 1, "1", "1"), ("d", 0, 1, "2", "2"), ("d", None, 1, "3", "3"),  # uploaded at one known time
        ("A", 0, 1, "1", "1"),  # guids are compared exactly
    ]
    got = {tuple(r) for r in purchases.reupload_drift(uploads(spark, rows)).collect()}
    assert got == {(1, 2, 1, 0, 1), (2, 1, 0, 0, 0), (None, 1, 0, 1, 1)}


def test_purchases_use_the_latest_upload_and_the_best_match(spark):
    lines = uploads(spark, [
        ("G1", 0, 1, "9", "9"), ("G1", 2, 1, " 2", "1.25"), ("g2 ", 1, 2, "n/a", "3"), ("g3", None, 2, "4", None), ("g4", 0, None, "1", "1"),
    ])
    matches = table(spark, "product_match_line_items", [
        (" g1", "p2", "s", 1, "t", 90, "k", "v"), ("g1", "p1", "s", 1, "t", 90, "k", "v"), ("g1", "p0", "s", 1, "t", None, "k", "v"),
        ("g1", None, "s", 1, "t", 99, "k", "v"), ("G2", "p1", "s", 1, "t", None, "k", "v"), ("g3", "p9", "s", 1, "t", 1, "k", "v"),
    ])
    products = table(spark, "product_catalog", [("p1", "Drill", None, None, None, None)])
    report = purchases.purchases_by_product(purchases.with_product(purchases.latest_uploads(lines), matches), products)
    month = DAY.date()
    assert {tuple(r) for r in report.collect()} == {
        ("p1", month, "Drill", 2, 2, 2.0, 2.5, 1), ("p9", month, None, 1, 1, 4.0, 0.0, 1), (None, month, None, 1, 0, 1.0, 1.0, 0),
    }
    assert report.agg(F.sum("lines")).first()[0] == lines.select("line_item_guid").distinct().count()


def test_each_line_stops_at_its_first_stage(spark):
    guids = ["paid", "claimed", "gap", "absent", "idle", "unmatched"]
    attempt = [(DAY, "Automatic", 100)]
    documents = [(i, DAY, (g, "p1" if g != "unmatched" else "p2", "v"), attempt) for i, g in enumerate(guids)]
    documents += documents[:3] + [(90, DAY, ("paid", "p1", "v"), attempt)]
    lines = uploads(spark, [(g, d, 1, "0.0" if g in ("gap", "paid") and d else "1", "1") for g in guids for d in (0, 1)])
    products = [(1, "p1", "n", [(1, "Active"), (2, "Active")]), (2, "p1", "n", [(3, "Active")]), (3, "p2", "n", [(4, "active")])]
    items = [(1, "PAID ", 1, 1, DAY), (2, "paid", 1, 1, DAY), (3, "claimed", 1, 1, DAY), (4, "idle", 1, 1, DAY), (5, "idle\t", 1, 1, DAY)]
    synced = [(1, 10, 1, 1, None, None, DAY, None, None, [1, 1, 2]), (2, None, 1, 1, None, None, DAY, None, None, [2, 3, 77])]
    stages = purchases.rebate_stages(
        table(spark, "product_match_events", documents), lines, table(spark, "rebate_products", products),
        table(spark, "rebate_supplier_line_items", items), table(spark, "rebates", synced))
    assert {tuple(r) for r in stages.collect()} == {
        ("paid", True, 2, 2, "paid"), ("claimed", False, 1, 1, "claimed"), ("gap", True, 0, 0, "capture gap"),
        ("absent", False, 0, 0, "not at supplier"), ("idle", False, 1, 0, "not claimed"),
    }


def test_claims_compete_for_a_line_over_several_supplier_items(spark):
    items = [(1, "Line", 1, 1, DAY), (2, " line", 1, 1, DAY), (3, "alone", 1, 1, DAY), (4, " ", 1, 1, DAY), (5, None, 1, 1, DAY)]
    day = DAY.date()
    rows = [
        (10, 10, 3, 1, None, None, DAY, None, None, [1, 2, 2]),  # created last because the day is unknown
        (11, None, 4, 1, None, day, DAY, None, None, [2, 4, 5]),
        (12, 5, 3, 1, None, day, DAY, None, None, [1, 3]),  # declined
        (13, 2, 3, 1, None, day, DAY, None, None, [1, 3, 4, 5]),
        (14, 2, 3, 1, None, day, DAY, None, None, None),
    ]
    got = rebates.competing_claims(table(spark, "rebates", rows), table(spark, "rebate_supplier_line_items", items))
    assert {tuple(r) for r in got.collect()} == {
        ("line", 11, 4, None, 3, 1, 1), ("line", 13, 3, 2, 3, 2, 1), ("line", 10, 3, 10, 3, 3, 1),
    }


def test_many_claims_on_one_line_are_dealt_to_many_tasks(spark):
    from rebatewise.operators.ranking import number_within

    claims = spark.range(4_000).select(F.lit("g").alias("guid_key"), "id")
    numbered = number_within(claims, "guid_key", [("id", "asc")])
    assert numbered.where("seq = id + 1").count() == 4_000
    placed = claims.repartitionByRange(8, "guid_key", "id").groupBy(F.spark_partition_id()).count()
    assert placed.agg(F.max("count")).first()[0] < 2_000


@pytest.mark.parametrize("repeat", [1, 3])
def test_upcs_are_filled_only_where_all_sources_agree(spark, repeat):
    products = table(spark, "product_catalog", [
        ("agreed", None, "X-1", None, None, None), ("split", None, None, "y 2", None, "n/a"), ("has one", None, "x1", None, None, "5"),
        ("both", None, "x1", "X1", "z3", "000"), ("none", None, "--", None, "q", ""),
    ])
    scrape = [(i, "b", m, "n", "u", None, None, None, DAY, None) for i, m in [(1, "x1"), (2, "Y2"), (3, "y-2"), (4, "Z3"), (5, "--")]]
    vendor = [(10 + i, str(i), "b", "t", None, upc, None, None, None) for i, upc in [(1, "0-05"), (2, "6"), (3, "7"), (4, "8"), (5, "9")]]
    vendor += [(9, "1", "b", "t", None, "5.", None, None, None), (8, "01", "b", "t", None, "4", None, None, None), (7, "1", "b", "t", None, "none", None, None, None)]
    found = catalog.upc_backfill(products, table(spark, "website_products_scrape", scrape * repeat), table(spark, "vendor_products", vendor))
    assert {tuple(r) for r in found.collect()} == {("agreed", 1, "5", 9, True), ("split", 2, None, None, None), ("both", 2, None, None, None)}
