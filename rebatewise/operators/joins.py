"""Joins that stay balanced when many rows carry a NULL join key.

In a shuffled outer join every row with a NULL key hashes to the same
partition, although none of them can match.  ``left_join_spread`` replaces a
NULL key by a per-row value derived from other columns before the shuffle,
and keeps a NOT NULL test in the join condition, so those rows spread over all
tasks and still never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _spread_key(key: Column, dtype, salt: list[str]) -> Column:
    h = F.xxhash64(*salt) if salt else F.xxhash64(F.lit(0))
    if isinstance(dtype, StringType):
        return F.coalesce(key, F.concat(F.lit("\u0000"), h.cast("string")))
    # Numeric keys: a NULL key maps to a hashed value; the NOT NULL test below
    # stops it from matching a real key that happens to be equal.
    return F.coalesce(key.cast("bigint"), h)


def left_join_spread(
    left: DataFrame,
    right: DataFrame,
    left_key: str | Column,
    right_key: str | Column,
    salt: list[str],
    how: str = "left",
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, balanced for NULL left keys.

    ``salt`` names left columns that vary between rows sharing a NULL key.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    rk = F.col(right_key) if isinstance(right_key, str) else right_key
    l2 = left.withColumn("_lk_raw", lk)
    dtype = l2.schema["_lk_raw"].dataType
    l2 = l2.withColumn("_lk", _spread_key(F.col("_lk_raw"), dtype, salt))
    r2 = right.withColumn("_rk", rk.cast(dtype) if not isinstance(dtype, StringType) else rk)
    if not isinstance(dtype, StringType):
        r2 = r2.withColumn("_rk", F.col("_rk").cast("bigint"))
    cond = (F.col("_lk") == F.col("_rk")) & F.col("_lk_raw").isNotNull()
    return l2.join(r2, cond, how).drop("_lk", "_lk_raw", "_rk")


def join_normalized(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, salt: list[str], how: str = "left"
) -> DataFrame:
    """Join on text compared ignoring case and outer spaces (tabs kept), balanced for NULL keys."""
    r = right.withColumn("_norm_key", F.lower(F.trim(F.col(right_col))))
    return left_join_spread(left, r, F.lower(F.trim(F.col(left_col))), "_norm_key", salt, how).drop("_norm_key")

