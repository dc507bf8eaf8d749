"""Status history, backlog, forecast errors, agreement and the report refresh, by hand and through their laws."""

import datetime as dt
import os
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from rebatewise.__main__ import run_values
from rebatewise.plans import history, refresh, reviews, workload
from rebatewise.sources import versions
from rebatewise.sources.tables import SCHEMAS

DAY = dt.date(2025, 9, 1)


def time(day, hour=0):
    return dt.datetime(2025, 9, 1, hour) + dt.timedelta(days=day)


def synced(spark, rows):
    """Rebate records from (rebate, day, status)."""
    return spark.createDataFrame([(r, s, 1, 1, None, None, time(d), None, None, None) for r, d, s in rows], SCHEMAS["rebates"])


def test_late_records_split_and_join_periods(spark, tmp_path):
    parts = [[(1, 0, 2), (1, 9, 2), (2, 0, None)], [(1, 4, 6), (2, 3, 6), (1, 0, 2)], [(1, 6, 2), (2, 0, 1), (1, 9, 10), (2, 5, None)]]
    expected = {
        (1, time(0), time(4), 2, "Pending", False), (1, time(4), time(6), 6, "Supplier Approved", False), (1, time(6), None, 2, "Pending", True),
        (2, time(0), time(3), 1, "Draft", False), (2, time(3), time(5), 6, "Supplier Approved", False), (2, time(5), None, None, None, True),
    }
    for n, order in enumerate(permutations(range(3))):
        for batch in (*order, order[0]):
            found = history.merge_status_history(spark, str(tmp_path / str(n)), f"b{batch}", synced(spark, parts[batch]))
        assert {tuple(r) for r in found.collect()} == expected
    past = history.status_as_of(found, DAY + dt.timedelta(days=4)).collect()
    assert {(r.rebate_id, r.status_enum) for r in past} == {(1, 6), (2, 6)}
    assert history.merge_status_history(spark, str(tmp_path / "none"), "b", synced(spark, [])).collect() == []


def event(i, created, *attempts, method="Manual", bucket=None, item=1):
    return (i, item, time(created) if created is not None else None, method, bucket, [(r, time(t) if t is not None else None, p, k) for r, t, p, k in attempts])


def test_backlog_by_hand(spark):
    rows = [
        event(1, 0, (5, 2, None, "Manual"), (5, 1, None, "Automatic")),  # finished on day 2
        event(2, 0, (5, -3, None, "manual")),  # reviewed before it arrived
        event(3, 1, (5, None, None, "Manual"), (5, 3, None, None)),  # stays open
        event(4, 1, (5, 4, None, "Assisted"), method=None, bucket="Review"),
        event(5, 1, (5, 6, None, "Manual"), method="manual", bucket="review"),  # not for people
        event(6, None, (5, 1, None, "Manual")),
    ]
    got = workload.daily_backlog(spark.createDataFrame(rows + rows[:2], SCHEMAS["review_events"])).orderBy("day").collect()
    assert [(r.day - DAY).days for r in got] == [0, 1, 2, 3, 4]
    assert [(r.arrived, r.finished, r.waiting) for r in got] == [(2, 1, 1), (2, 0, 3), (0, 1, 2), (0, 0, 2), (0, 1, 1)]
    assert workload.daily_backlog(spark.createDataFrame([], SCHEMAS["review_events"])).collect() == []


def test_errors_of_every_start_day(spark):
    counts = [(DAY + dt.timedelta(days=i), 10 + (i % 7) + (8 if i == 30 else 0)) for i in range(52)]
    daily = spark.createDataFrame(counts, "day date, incoming long")
    first, second = workload.forecast_errors(daily).orderBy("as_of").collect()
    assert (first.as_of, second.as_of) == (DAY + dt.timedelta(days=21), DAY + dt.timedelta(days=22))
    for row in (first, second):
        assert row.actual_total - row.forecast_total == 8 and row.worst_day == DAY + dt.timedelta(days=30)
        assert row.mean_error * 30 == pytest.approx(-8) and row.mean_abs_error * 30 == pytest.approx(8)
    assert workload.forecast_errors(daily.where(F.col("day") < DAY + dt.timedelta(days=50))).collect() == []
    assert workload.forecast_errors(daily.limit(0)).collect() == []


def test_backtest_equals_the_forecast_of_one_day(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    events = reviews.events(spark, tables)
    as_of = dt.date(2025, 9, 10)
    total = workload.forecast(events, as_of).agg(F.sum("forecast_value")).first()[0]
    assert workload.workload_forecast_backtest(spark, tables).where(F.col("as_of") == as_of).first().forecast_total == total


def test_agreement_by_hand(spark):
    rows = [
        event(1, 0, (1, 0, 7, "Manual"), (1, 2, 8, "Manual"), (2, 1, 8, "Manual"), (3, 1, None, "Manual"), (4, 1, None, "manual")),
        event(2, 0, (9, 3, 8, "Automatic"), (1, 9, 7, None), (None, 9, 8, "Manual")),
        event(3, 0, (1, None, 5, "Manual"), (1, None, 4, "Manual"), (2, None, 4, "Manual"), item=2),
        event(4, 0, (6, 1, 1, "Manual"), item=3),
    ]
    found = reviews.peer_agreement(reviews.reviewer_choices(spark.createDataFrame(rows + rows, SCHEMAS["review_events"]))).collect()
    assert {tuple(r) for r in found} == {(1, 2, 4, 2, 0.5), (2, 2, 4, 2, 0.5), (3, 1, 3, 1, 1 / 3), (4, 1, 3, 1, 1 / 3)}


def test_refresh_publishes_all_reports_together(spark, data_root, tmp_path, monkeypatch):
    tables, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    rows = {r.report: r.rows for r in refresh.daily_report_refresh(spark, tables, reports_dir=out).collect()}
    paths = {name: refresh.report_path(spark, out, name) for name in rows}
    assert len(rows) == 7 and {name: spark.read.parquet(path).count() for name, path in paths.items()} == rows
    upload = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(refresh.upload_file_path(spark, out)).collect()
    assert len(upload) == rows["product_catalog_upload"]
    assert [r.manufacturer_part_number for r in upload] == sorted(r.manufacturer_part_number for r in upload)

    def stop(*args):
        raise KeyboardInterrupt

    values = {"as_of": dt.date(2025, 7, 15), "brand": "no such brand"}
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(versions, "make_marker", stop)
        refresh.daily_report_refresh(spark, tables, **values, reports_dir=out)
    assert {name: refresh.report_path(spark, out, name) for name in rows} == paths
    again = {r.report: r.rows for r in refresh.daily_report_refresh(spark, tables, **values, reports_dir=out).collect()}
    assert again["product_catalog_upload"] == 0 and len(again) == 7
    assert spark.read.parquet(refresh.report_path(spark, out, "product_catalog_upload")).count() == 0
    forecast = spark.read.parquet(refresh.report_path(spark, out, "weekday_workload_forecast"))
    assert forecast.agg(F.min("date")).first()[0] == dt.date(2025, 7, 15)


def test_refresh_takes_its_values_from_the_command_line():
    given = run_values(refresh.daily_report_refresh, ["month=2025-08-01", "reviewer_id=7", "reports_dir=/x"])
    assert given == {"as_of": dt.date.today(), "month": dt.date(2025, 8, 1), "reviewer_id": 7, "reports_dir": "/x"}
