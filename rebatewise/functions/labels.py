"""Readable labels for codes used across the rebate reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rebate status codes of the rebate portal and their labels (code 4 has none).
STATUS_LABELS = {
    1: "Draft",
    2: "Pending",
    3: "Supplier Disputed",
    5: "Platform Declined",
    6: "Supplier Approved",
    7: "Platform Approved",
    8: "Auto Approved",
    9: "Payment Pending",
    10: "Paid",
}

# Supplier ids 1-10 are shown as Supplier_A .. Supplier_J in the status matrix.
SUPPLIER_LETTERS = "ABCDEFGHIJ"
SUPPLIER_COLUMNS = [f"Supplier_{letter}" for letter in SUPPLIER_LETTERS]

# Weekday names by ISO weekday, Monday 1 .. Sunday 7.
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def code_label(c: str | Column, labels: dict[int, str], null_label: str | None = None) -> Column:
    """Label of a code; unknown codes print as their digits, NULL as ``null_label``."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in labels.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    fallback = c.cast("string")
    if null_label is not None:
        fallback = F.coalesce(fallback, F.lit(null_label))
    return expr.otherwise(fallback)


def status_label(c: str | Column = "status_enum", null_label: str | None = None) -> Column:
    """Rebate status label; NULL stays NULL unless ``null_label`` is given."""
    return code_label(c, STATUS_LABELS, null_label)


def supplier_label(c: str | Column = "supplier_id") -> Column:
    """Supplier_A .. Supplier_J for ids 1-10, other ids as digits, NULL as 'Other'."""
    labels = {i + 1: name for i, name in enumerate(SUPPLIER_COLUMNS)}
    return code_label(c, labels, "Other")


def iso_weekday(d: str | Column) -> Column:
    """ISO weekday of a date: Monday 1 .. Sunday 7."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.weekday(d) + 1).cast("int")


def weekday_name(iso_dow: str | Column) -> Column:
    """Short English weekday name of an ISO weekday number."""
    iso_dow = F.col(iso_dow) if isinstance(iso_dow, str) else iso_dow
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), iso_dow)
