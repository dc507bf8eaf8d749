"""Column functions: numeric text, identifier keys, labels, goal rounding, calendars."""

import calendar
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rebatewise.functions.keys import digit_key, digit_key_unpadded, guid_key, text_key
from rebatewise.functions.labels import status_label, supplier_label, weekday_name
from rebatewise.functions.numbers import is_number, is_zero_number
from rebatewise.operators.calendars import date_spine, month_business_days
from rebatewise.operators.goals import percent_of_goal

# Captured quantity/cost texts as a receipt reader might produce them (made up for the test).
CAPTURED = [
    ("2", True, False),
    ("0", True, True),
    ("0.000", True, True),
    ("-0.00", True, True),
    (" 0", True, True),
    (" 3", True, False),
    ("1e0", True, False),
    ("0e5", True, True),
    ("+0.0", True, True),
    ("", False, False),
    ("n/a", False, False),
    ("$4.50", False, False),
    ("1,299.00", False, False),
    ("０", False, False),  # full-width zero
    ("0\t", False, False),
    (None, False, False),
]


def test_numeric_text(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in CAPTURED], "v string")
    got = df.select("v", is_number("v").alias("n"), is_zero_number("v").alias("z")).collect()
    assert [(r.v, r.n, r.z) for r in got] == CAPTURED


def test_identifier_keys(spark):
    rows = [(" AB-12/x ",), ("Ärger 7",), ("---",), (None,), ("  ",), ("00123 ",), ("N/A",), ("12.0",)]
    df = spark.createDataFrame(rows, "v string")
    got = df.select(text_key("v"), digit_key("v"), digit_key_unpadded("v"), guid_key("v")).collect()
    assert [tuple(r) for r in got] == [
        ("ab12x", "12", "12", "ab-12/x"),
        ("rger7", "7", "7", "ärger 7"),
        ("", "", "", "---"),
        (None, "", "", None),
        ("", "", "", ""),
        ("00123", "00123", "123", "00123"),
        ("na", "", "", "n/a"),
        ("120", "120", "120", "12.0"),
    ]


def test_labels(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 10, 11, None]], "c int")
    got = df.select(status_label("c"), status_label("c", "Unknown"), supplier_label("c")).collect()
    assert [tuple(r) for r in got] == [
        ("Draft", "Draft", "Supplier_A"),
        ("Pending", "Pending", "Supplier_B"),
        ("Supplier Disputed", "Supplier Disputed", "Supplier_C"),
        ("4", "4", "Supplier_D"),
        ("Platform Declined", "Platform Declined", "Supplier_E"),
        ("Paid", "Paid", "Supplier_J"),
        ("11", "11", "11"),
        (None, "Unknown", "Other"),
    ]
    names = spark.range(1, 8).select(weekday_name(F.col("id").cast("int"))).collect()
    assert [r[0] for r in names] == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def test_percent_of_goal_rounds_half_up(spark):
    cases = [(1, 8), (1, 800), (1, 3), (2, 3), (0, 17756), (17756, 17756), (5, 0), (12345, 17756)]
    df = spark.createDataFrame(cases, "n bigint, g bigint")
    got = [r[0] for r in df.select(percent_of_goal(F.col("n"), F.col("g"))).collect()]
    assert got == [
        Decimal("12.50"),
        Decimal("0.13"),
        Decimal("33.33"),
        Decimal("66.67"),
        Decimal("0.00"),
        Decimal("100.00"),
        None,
        Decimal("69.53"),
    ]
    assert df.select(percent_of_goal(F.col("n"), F.col("g"))).schema[0].dataType.simpleString() == "decimal(27,2)"


def test_business_days_match_calendar(spark):
    months = [dt.date(y, m, 1) for y in (2024, 2025, 2026) for m in range(1, 13)]
    df = spark.createDataFrame([(m,) for m in months], "m date")
    got = [r[0] for r in df.select(month_business_days(F.col("m"))).collect()]
    expected = [
        sum(1 for d in range(1, calendar.monthrange(m.year, m.month)[1] + 1) if dt.date(m.year, m.month, d).weekday() < 5)
        for m in months
    ]
    assert got == expected


def test_date_spine_inclusive_and_empty(spark):
    days = [r.day for r in date_spine(spark, dt.date(2025, 2, 27), dt.date(2025, 3, 2)).collect()]
    assert days == [dt.date(2025, 2, 27), dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2025, 3, 2)]
    assert date_spine(spark, dt.date(2025, 3, 2), dt.date(2025, 3, 1)).count() == 0
