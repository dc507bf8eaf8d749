"""Hand-built cases for the rules that decide the reports' results.

All events, accounts and rebates below are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from rebatewise.plans import productivity, rebates, reviews, workload
from rebatewise.sources.tables import SCHEMAS

T = dt.datetime(2025, 10, 10, 9, 0)


def _events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["review_events"])


def _attempt(reviewer, at, product, kind="Manual"):
    return (reviewer, at, product, kind)


def test_audit_rules(spark):
    h = dt.timedelta(hours=1)
    rows = [
        # Item 1: the NULL-time attempt sorts first and is the original; the Automatic one never counts.
        (1, 1, T, "Manual", "Review", [_attempt(7, None, None), _attempt(8, T, 500), _attempt(9, T - h, 501, "Automatic")]),
        # Item 2: equal times still make the second attempt "later"; identical later attempts in two events stay separate.
        (2, 2, T, "Manual", "Review", [_attempt(7, T, None), _attempt(8, T, 600)]),
        (3, 2, T, "Manual", "Review", [_attempt(8, T, 600)]),
        # Item 3: same reviewer corrects themself, and a NULL reviewer corrects: no rows.
        (4, 3, T, "Manual", "Review", [_attempt(7, T, None), _attempt(7, T + h, 700), _attempt(None, T + h, 701)]),
        # Item 4: original chose a product: no rows.
        (5, 4, T, "Manual", "Review", [_attempt(7, T, 800), _attempt(8, T + h, 801)]),
        # Item 5: a replayed event counts once.
        (6, 5, T, "Manual", "Review", [_attempt(7, T, None), _attempt(9, T + h, 900)]),
        (6, 5, T, "Manual", "Review", [_attempt(7, T, None), _attempt(9, T + h, 900)]),
    ]
    got = sorted(tuple(r) for r in reviews.corrections(_events(spark, rows), original_reviewer=7).collect())
    assert got == [
        (1, 7, 8, None, T, 500),
        (2, 7, 8, T, T, 600),
        (2, 7, 8, T, T, 600),
        (5, 7, 9, T, T + h, 900),
    ]
    outcomes = {r.reviewer_id: tuple(r)[1:] for r in reviews.first_pass_outcomes(_events(spark, rows)).collect()}
    assert outcomes[7] == (5, 4, 3)


def test_productivity_rules(spark):
    accounts = spark.createDataFrame(
        [
            (1, "Tamsel", "Quorrin", None, True, T),
            (2, "TAMSEL", "quorrin", None, True, T),  # same name, other case: both rows appear
            (3, "Brivan", "Osterly ", None, True, T),  # trailing space: no match
            (4, "Keldra", "Maunsey", None, True, T),  # idle member
        ],
        SCHEMAS["user_accounts"],
    )
    rows = [
        # Pair (10, 1): latest review after as_of, so not counted although reviewed in the month.
        (1, 10, T, "Manual", "Review", [_attempt(1, dt.datetime(2025, 10, 5), 1), _attempt(1, dt.datetime(2025, 10, 25), 1)]),
        # Pair (11, 1) counted once although reviewed twice; pair (11, 2) counts for account 2.
        (2, 11, T, "Manual", "Review", [_attempt(1, dt.datetime(2025, 10, 2), 1), _attempt(1, dt.datetime(2025, 10, 3), None)]),
        (3, 11, T, "Manual", "Review", [_attempt(2, dt.datetime(2025, 10, 20, 23, 59), 1)]),
        # Reviewed last month: not counted.
        (4, 12, T, "Manual", "Review", [_attempt(2, dt.datetime(2025, 9, 30), 1)]),
    ]
    roster = productivity.roster_frame(spark, [("Tamsel", "Quorrin"), ("Brivan", "Osterly"), ("Keldra", "Maunsey")])
    out = productivity.productivity(_events(spark, rows), accounts, roster, dt.date(2025, 10, 20)).collect()
    assert [(r.analyst, r.mtd_total, r.monthly_goal, str(r.percent_to_goal)) for r in out] == [
        ("Keldra Maunsey", 0, 17756, "0.00"),
        ("TAMSEL quorrin", 1, 17756, "0.01"),
        ("Tamsel Quorrin", 1, 17756, "0.01"),
    ]


def test_forecast_rules(spark):
    as_of = dt.date(2025, 11, 15)
    rows = []
    # One incoming event per day for the 21 history days, plus non-incoming and out-of-window events.
    for i in range(1, 22):
        day = dt.datetime.combine(as_of - dt.timedelta(days=i), dt.time(12))
        rows.append((i, i, day, "Manual", None, None))
        rows.append((100 + i, i, day, "manual", "review", None))  # case matters: not incoming
    rows.append((500, 1, dt.datetime.combine(as_of, dt.time(1)), "Manual", None, None))  # on as_of: not history
    rows.append((1, 1, dt.datetime.combine(as_of - dt.timedelta(days=1), dt.time(12)), "Manual", None, None))  # replay
    out = workload.forecast(_events(spark, rows), as_of).collect()
    assert len(out) == 30 and all(r.forecast_value == 1 for r in out)
    assert [r.weekday for r in out[:3]] == ["Sat", "Sun", "Mon"]
    assert workload.forecast(_events(spark, []), as_of).where(F.col("forecast_value") == 0).count() == 30


def test_status_matrix_rules(spark):
    d = dt.date(2025, 9, 10)
    s = dt.datetime(2025, 9, 12)
    rows = [
        (1, 1, 1, 1, d, d, s, None, "USD", None),
        (1, 10, 1, 1, d, d, s + dt.timedelta(days=1), None, "USD", None),  # newer version wins: Paid
        (2, 4, 2, 1, d, d, s, None, "USD", None),  # code 4 prints as digits
        (3, None, 11, 1, d, d, s, None, "USD", None),  # unlisted supplier: row with total 0
        (4, 2, None, 1, dt.date(2025, 10, 1), d, s, None, "USD", None),  # outside the month
    ]
    df = spark.createDataFrame(rows, SCHEMAS["rebates"])
    out = rebates.status_supplier_matrix(rebates.current_rebates(df), dt.date(2025, 9, 1), dt.date(2025, 10, 1)).collect()
    assert [(r.rebate_status, r.Supplier_A, r.Supplier_B, r.Supplier_C, r.total) for r in out] == [
        ("4", None, 1, None, 1),
        ("Paid", 1, None, None, 1),
        ("Unknown", None, None, None, 0),
    ]


def test_day_boundaries_do_not_depend_on_the_session_zone(spark, data_root):
    import os

    tables = os.path.join(data_root, "sf0.01")
    utc = [tuple(r) for r in workload.weekday_workload_forecast(spark, tables).collect()]
    backlog_utc = [tuple(r) for r in workload.review_backlog_forecast(spark, tables).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert [tuple(r) for r in workload.weekday_workload_forecast(spark, tables).collect()] == utc
        assert [tuple(r) for r in workload.review_backlog_forecast(spark, tables).collect()] == backlog_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
