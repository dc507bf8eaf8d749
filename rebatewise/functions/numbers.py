"""Numeric text captured from receipts.

A captured value counts as a number when, after trimming spaces, it is plain
ASCII digits with an optional sign, decimal point and exponent.  Currency
signs, thousands separators, full-width digits and empty text do not count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def is_number(c: str | Column) -> Column:
    """True when the text is a plain number; False for NULL and anything else."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.trim(c).rlike(NUMBER_PATTERN), F.lit(False))


def is_zero_number(c: str | Column) -> Column:
    """True when the text is a plain number equal to zero ('0', '0.000', '-0.00', ' 0')."""
    c = F.col(c) if isinstance(c, str) else c
    # A plain number is zero exactly when its mantissa has no digit other than 0.
    mantissa = F.regexp_replace(F.trim(c), "[eE].*$", "")
    return is_number(c) & ~mantissa.rlike("[1-9]")
