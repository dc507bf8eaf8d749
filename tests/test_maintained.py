"""Maintained tables: any split into batches, any order, replays and the ingest job."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rebatewise.plans import ingest, maintained, rebates
from rebatewise.sources import versions
from rebatewise.sources.tables import SCHEMAS, read_table
from rebatewise.sources.versions import VersionStore
from tests.compare import canon


def rows(df):
    return Counter(tuple(canon(v) for v in r) for r in df.collect())


def _batches(df, cols, n=3):
    tagged = df.withColumn("_b", F.pmod(F.xxhash64(*cols), F.lit(n)))
    return [tagged.where(F.col("_b") == i).drop("_b") for i in range(n)]


def test_current_tables_do_not_depend_on_batches(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    rb = _batches(read_table(spark, d, "rebates"), ["rebate_id", "synced_at"])
    for i in (2, 0, 1, 0):
        cur = maintained.upsert_rebates(spark, str(tmp_path / "r"), f"b{i}", rb[i])
    assert rows(cur) == rows(rebates.rebates_current(spark, d))
    li = _batches(read_table(spark, d, "rebate_supplier_line_items"), ["supplier_line_item_id", "tenant_id"])
    for i in (1, 2, 0, 2):
        cur = maintained.upsert_line_items(spark, str(tmp_path / "l"), f"b{i}", li[i])
    assert rows(cur) == rows(rebates.supplier_line_items_current(spark, d))


def test_incremental_enrichment_equals_a_full_build(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    expected = rows(rebates.rebate_enrichment(spark, d).select(*maintained.INCREMENTAL_COLUMNS))
    rb = _batches(read_table(spark, d, "rebates"), ["rebate_id", "synced_at"])
    li = _batches(read_table(spark, d, "rebate_supplier_line_items"), ["supplier_line_item_id", "synced_at", "tenant_id"])
    pm = _batches(read_table(spark, d, "product_match_line_items"), ["line_item_guid", "source_system", "sku"])
    sp = _batches(read_table(spark, d, "rebate_suppliers"), ["supplier_id", "supplier_name"])
    # Line items, matches and supplier names arrive before, with and after the rebates they belong to.
    for name, order in (("e", [(0, 1, 2, 0), (1, 0, 1, 2), (2, 2, 0, 1)]), ("f", [(2, 0, 0, 1), (0, 2, 1, 0), (1, 1, 2, 2)])):
        root = str(tmp_path / name)
        for r, i, m, s in order + order[:1]:
            out = maintained.apply_enrichment_batch(spark, root, f"b{r}", rb[r], li[i], pm[m], sp[s])
        assert rows(out) == expected
        assert rows(maintained.read_enriched(spark, root)) == expected


def test_late_matches_rewrite_only_their_buckets(spark, tmp_path):
    at = dt.datetime(2025, 9, 1)
    none = {name: spark.createDataFrame([], SCHEMAS[name]) for name in
            ("rebates", "rebate_supplier_line_items", "product_match_line_items", "rebate_suppliers")}
    rebate_rows = [(i, 2, 3, 1, None, None, at, None, None, [i]) for i in range(200)]
    items = [(i, f"g{i}", i, 1, at) for i in range(200)]

    def apply(batch, **parts):
        given = none | {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in parts.items()}
        return maintained.apply_enrichment_batch(spark, str(tmp_path), batch, *given.values())

    apply("rebates", rebates=rebate_rows, rebate_supplier_line_items=items)
    store = VersionStore(spark, str(tmp_path))
    before = store.latest().tables["enriched"]
    out = apply("matches", product_match_line_items=[(" G7", "p7", "s", None, None, None, None, None)])
    assert {r.rebate_id: r.global_product_catalog_id for r in out.collect()} == {i: "p7" if i == 7 else None for i in range(200)}
    after = store.latest().tables["enriched"]
    assert len(before) == 16 and sum(before[b] != after[b] for b in before) == 1
    out = apply("names", rebate_suppliers=[(3, "Acme")])
    assert {r.supplier_name for r in out.collect()} == {"Acme"}


@pytest.mark.parametrize("step", ["write", "publish"])
def test_a_stop_during_the_commit_blocks_nothing(spark, tmp_path, monkeypatch, step):
    at = dt.datetime(2025, 9, 1)
    batches = [spark.createDataFrame([(i, s, 3, 1, None, None, at, None, None, []) for i in range(5)], SCHEMAS["rebates"]) for s in (2, 1)]
    root = str(tmp_path)
    maintained.upsert_rebates(spark, root, "first", batches[0])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(versions, "make_marker" if step == "publish" else "fresh", stop)
        maintained.upsert_rebates(spark, root, "second", batches[1])
    store = VersionStore(spark, root)
    assert store.latest().batches == ["first"]
    assert {r.status_enum for r in store.read(store.latest(), "current", SCHEMAS["rebates"]).collect()} == {2}
    assert {r.status_enum for r in maintained.upsert_rebates(spark, root, "second", batches[1]).collect()} == {1}
    assert store.latest().batches == ["first", "second"]


def test_ingest_quarantines_and_is_idempotent(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    raw = read_table(spark, d, "review_events")
    target = str(tmp_path / "t")
    first = rows(ingest.ingest(raw, target))
    again = rows(ingest.ingest(raw, target))
    assert first == again
    usable = raw.where(F.col("line_item_id").isNotNull() & F.col("created_at").isNotNull())
    assert sum(first.values()) == usable.select("event_id").distinct().count()
    quarantine = ingest.current_quarantine(spark, target)
    assert quarantine.count() == raw.count() - usable.count()
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"missing line_item_id", "missing created_at"}


def test_upload_changes_between_builds(spark, data_root, tmp_path):
    from rebatewise.plans import catalog

    d = os.path.join(data_root, "sf0.01")
    scrape = read_table(spark, d, "website_products_scrape")
    vendor = read_table(spark, d, "vendor_products")
    products = read_table(spark, d, "product_catalog")
    first = catalog.build_catalog(scrape, vendor, products, "norvik").select(*catalog.UPLOAD_COLUMNS)
    ids = sorted(r.vendor_product_id for r in vendor.join(
        first.select(F.col("vendor_external_id").alias("external_product_id")), "external_product_id", "left_semi"
    ).select("vendor_product_id").collect())
    assert len(ids) >= 2
    dropped, edited = ids[0], ids[1]
    # Second build: one linked vendor row disappears and another changes its title and image list.
    vendor2 = vendor.where(F.col("vendor_product_id") != dropped).withColumn(
        "image_urls", F.when(F.col("vendor_product_id") == edited, F.lit("changed.jpg")).otherwise(F.col("image_urls"))
    )
    second = catalog.build_catalog(scrape, vendor2, products, "norvik").select(*catalog.UPLOAD_COLUMNS)
    changes = maintained.upload_changes(second, first).collect()
    by_kind = Counter(r.change for r in changes)
    assert by_kind["gone"] >= 1
    assert any(r.change == "changed" and r.changed_fields == ["image_urls"] for r in changes)
    new_first = maintained.upload_changes(first, None).collect()
    assert len(new_first) == first.count() and all(r.change == "new" for r in new_first)
    assert maintained.upload_changes(first, first).count() == 0
    # The maintained job: a second run over the same tables reports nothing.
    root = str(tmp_path / "u")
    assert maintained.catalog_upload_changes(spark, d, root=root).count() == first.count()
    assert maintained.catalog_upload_changes(spark, d, root=root).count() == 0
