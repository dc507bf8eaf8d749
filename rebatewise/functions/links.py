"""Deep links into the review tool and the rebate portal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_ITEM_URL_PREFIX = "https://internal-tools/line-item/"
REBATE_URL_PREFIX = "https://internal-portal/rebates/"


def deep_link(prefix: str, c: str | Column) -> Column:
    """prefix + id as text; a NULL id gives a NULL link."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit(prefix), c.cast("string"))


def line_item_url(c: str | Column) -> Column:
    """Review-tool link of a receipt line item guid."""
    return deep_link(LINE_ITEM_URL_PREFIX, c)


def rebate_url(c: str | Column) -> Column:
    """Rebate portal link of a rebate id."""
    return deep_link(REBATE_URL_PREFIX, c)
