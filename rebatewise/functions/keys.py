"""Match keys for product identifiers and line item guids.

Identifiers arrive in many spellings (case, spaces, dashes, slashes, accents).
Two kinds of key make them comparable:

* text key  - lowercase, trim spaces, drop every character outside a-z and 0-9;
              NULL stays NULL (model numbers, SKUs, part numbers)
* digit key - trim spaces, NULL becomes '', keep only 0-9 (UPC, GTIN); leading
              zeros count and there is no padding or check-digit test
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """Lowercase, trimmed, letters a-z and digits only; NULL stays NULL."""
    return F.regexp_replace(F.lower(F.trim(_col(c).cast("string"))), "[^a-z0-9]", "")


def digit_key(c: str | Column) -> Column:
    """Digits of the trimmed text; NULL becomes ''."""
    return F.regexp_replace(F.coalesce(F.trim(_col(c).cast("string")), F.lit("")), "[^0-9]", "")


def digit_key_unpadded(c: str | Column) -> Column:
    """Digit key without leading zeros, so '0012' and '12' meet."""
    return F.regexp_replace(digit_key(c), "^0+", "")


def guid_key(c: str | Column) -> Column:
    """Line item guid compared ignoring case and outer spaces (tabs are kept)."""
    return F.lower(F.trim(_col(c)))


def present(c: str | Column) -> Column:
    """True for a non-NULL, non-empty key."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def non_blank(c: str | Column) -> Column:
    """True when the text is non-NULL and not empty after trimming spaces."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != "")
