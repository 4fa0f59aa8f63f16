"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

TABLES = ["actor_films", "web_events", "later_requests", "devices", "games", "game_details", "teams", "player_seasons", "players"]


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    return v


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against SQL over the tables in ``root``."""
    cols, drows = duck_rows(root, sql)
    srows = spark_df.collect()
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark={spark_df.columns} duckdb={cols}"
    a = Counter(norm(tuple(r)) for r in srows)
    b = Counter(norm(tuple(r)) for r in drows)
    if a == b:
        return True, f"{len(srows)} rows equal"
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, f"spark={len(srows)} duckdb={len(drows)}; only spark: {only_s}; only duckdb: {only_d}"


def same_rows(left, right) -> tuple[bool, str]:
    """(equal, message) for two Spark DataFrames as multisets of rows, by column name."""
    cols = list(left.columns)
    if sorted(cols) != sorted(right.columns):
        return False, f"columns differ: {left.columns} vs {right.columns}"
    a = Counter(norm(tuple(r)) for r in left.select(*cols).collect())
    b = Counter(norm(tuple(r)) for r in right.select(*cols).collect())
    if a == b:
        return True, "equal"
    return False, f"only left: {list((a - b).elements())[:3]}; only right: {list((b - a).elements())[:3]}"
