"""Compare a Spark result with the same report computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from importlib import resources

import duckdb

TABLES = [
    "review_events",
    "user_accounts",
    "product_match_events",
    "purchase_line_items",
    "product_catalog",
    "rebate_products",
    "rebates",
    "rebate_supplier_line_items",
    "product_match_line_items",
    "rebate_suppliers",
    "website_products_scrape",
    "vendor_products",
    "purchase_line_reuploads",
]


def oracle_sql(name: str) -> str:
    return resources.files("rebatewise.plans").joinpath("sql", f"{name}.sql").read_text()


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if hasattr(v, "asDict"):
        return tuple(sorted((k, canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> str | None:
    """None when both give the same columns and the same multiset (or sequence) of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    s = [tuple(canon(v) for v in r) for r in s_rows]
    d = [tuple(canon(v) for v in r) for r in d_rows]
    if ordered:
        if s != d:
            return f"order or rows differ: first spark={s[:3]} duckdb={d[:3]}"
        return None
    cs, cd = Counter(s), Counter(d)
    if cs != cd:
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        return f"rows differ ({len(s)} vs {len(d)}): spark only {only_s}; duckdb only {only_d}"
    return None
