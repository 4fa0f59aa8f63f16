"""Data checks that stand in for primary keys, enums and interval invariants.

Each returns the offending rows, so an empty result means the table passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_key(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Groups of ``keys`` (null grouped with null) with a null part or two or more rows."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(any_null | (F.col(count_name) > 1))
    )


def check_domain(
    df: DataFrame, col: str, allowed: Sequence[str], keep: Sequence[str] = (), null_ok: bool = True
) -> DataFrame:
    """Rows whose ``col`` is outside ``allowed`` (exact match); nulls pass when ``null_ok``."""
    bad = ~F.col(col).isin(list(allowed))
    cond = F.coalesce(bad, F.lit(not null_ok))
    return df.where(cond).select(*keep, col)


def check_tiling(
    history: DataFrame,
    key: str,
    start: str = "start_date",
    end: str = "end_date",
    version: str = "current_year",
) -> DataFrame:
    """Entities whose intervals do not tile their periods.

    Reports the first applicable problem: 'reversed' (start after end),
    'overlap' (a row starts at or before the previous row's end), 'gap' (a row
    starts more than one period after the previous end) or 'open' (the last
    row does not end at the version).
    """
    w = Window.partitionBy(key).orderBy(start, end)
    prev_end = F.lag(end).over(w)
    is_last = F.lead(start).over(w).isNull()
    flagged = history.select(
        key,
        (F.col(start) > F.col(end)).alias("_rev"),
        (prev_end.isNotNull() & (F.col(start) <= prev_end)).alias("_ovl"),
        (prev_end.isNotNull() & (F.col(start) > prev_end + 1)).alias("_gap"),
        (is_last & ~F.col(end).eqNullSafe(F.col(version))).alias("_open"),
    )
    per_key = flagged.groupBy(key).agg(
        F.max(F.col("_rev").cast("int")).alias("_rev"),
        F.max(F.col("_ovl").cast("int")).alias("_ovl"),
        F.max(F.col("_gap").cast("int")).alias("_gap"),
        F.max(F.col("_open").cast("int")).alias("_open"),
    )
    problem = (
        F.when(F.col("_rev") == 1, F.lit("reversed"))
        .when(F.col("_ovl") == 1, F.lit("overlap"))
        .when(F.col("_gap") == 1, F.lit("gap"))
        .when(F.col("_open") == 1, F.lit("open"))
    )
    return per_key.select(key, problem.alias("problem")).where(F.col("problem").isNotNull())


def reconcile(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``left`` (projected to ``cols``) that ``right`` lacks; null equals null."""
    return left.select(*cols).subtract(right.select(*cols))


def reconcile_sides(
    left: DataFrame,
    right: DataFrame,
    cols: Sequence[str],
    left_name: str,
    right_name: str,
    side: str = "side",
) -> DataFrame:
    """Distinct rows found on one side only, tagged with that side's name.

    One grouping over the union of both sides replaces two anti joins; the
    grouping is null-safe and partially aggregated before its shuffle.
    """
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    g = tagged.groupBy(*cols).agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    return g.where(F.col("_l") + F.col("_r") == 1).select(
        *cols, F.when(F.col("_l") == 1, F.lit(left_name)).otherwise(F.lit(right_name)).alias(side)
    )


def first_problem(*conds: tuple[Column, str]) -> Column:
    """The label of the first true condition, else null."""
    expr = None
    for cond, label in conds:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
