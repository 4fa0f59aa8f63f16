"""Cumulative dimensions: one snapshot per entity and period, holding all history so far.

``period_rollup`` condenses the facts of each (entity, period); ``cumulate_step``
advances a stored snapshot by one period; ``cumulate_backfill`` produces every
snapshot at once with window functions and a generated period range, so the
plan does not grow with the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.functions.bands import QUALITY_BANDS, QUALITY_DEFAULT, band, round_half_up


def _sort_items_desc(items: Column, field: str) -> Column:
    """Sort an array of structs by ``field`` descending, nulls first; ties are broken by
    the whole struct ascending (nulls first), so the order is reproducible."""
    return F.array_sort(
        items,
        lambda a, b: F.when(a[field].isNull() & b[field].isNotNull(), -1)
        .when(a[field].isNotNull() & b[field].isNull(), 1)
        .when(a[field] > b[field], -1)
        .when(a[field] < b[field], 1)
        .when(a < b, -1)
        .when(a > b, 1)
        .otherwise(0),
    )


def period_rollup(
    facts: DataFrame,
    keys: Sequence[str],
    period: str,
    item_cols: Sequence[str],
    order_by: str,
    measure: str,
    items_name: str = "films",
    measure_name: str = "avg_rating",
    class_name: str = "quality_class",
    bands=QUALITY_BANDS,
    default: str = QUALITY_DEFAULT,
    label: str | None = None,
) -> DataFrame:
    """Per ``keys`` and ``period``: the items as structs sorted by ``order_by`` descending
    (nulls first, repeats kept), the mean measure rounded half away from zero to 2
    places (null when no measure), and its band.  ``label``, when given, is one of
    the group's values of that column (the greatest)."""
    extra = [F.max(label).alias(label)] if label else []
    grouped = facts.groupBy(*keys, period).agg(
        F.collect_list(F.struct(*[F.col(c) for c in item_cols])).alias(items_name),
        F.avg(F.col(measure).cast("double")).alias("_mean"),
        *extra,
    )
    rounded = round_half_up(F.col("_mean"), 2)
    return grouped.select(
        *keys,
        *([label] if label else []),
        period,
        _sort_items_desc(F.col(items_name), order_by).alias(items_name),
        rounded.alias(measure_name),
        band(rounded, bands, default).alias(class_name),
    )


def cumulate_backfill(
    rollup: DataFrame,
    key: str,
    period: str,
    through: Column | int | None = None,
    items: str = "films",
    label: str = "actor",
    klass: str = "quality_class",
    out_period: str = "current_year",
    first: Column | int | None = None,
    last: Column | int | None = None,
) -> DataFrame:
    """Every snapshot from each entity's first period through ``through``.

    ``rollup`` holds one row per (key, period) with ``items`` (already ordered
    within the period), ``klass`` (null when the period has no measure) and
    ``label``.  Class and label carry their latest non-null value forward, as
    repeated :func:`cumulate_step` calls would.  ``through`` defaults to the greatest period plus one, the
    period after the last in which nobody is active.  ``first`` limits the
    emitted periods to those at or after it (the history still counts) and
    ``last`` to those at or before it, so a backfill can be written in chunks.
    """
    if through is None:
        through = rollup.select(F.max(period) + 1).scalar()
    elif isinstance(through, int):
        through = F.lit(through)
    w = Window.partitionBy(key).orderBy(period)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = rollup.where(F.col(period) <= through).select(
        key,
        period,
        F.last(label, ignorenulls=True).over(running).alias(label),
        F.flatten(F.reverse(F.collect_list(items).over(running))).alias(items),
        F.last(klass, ignorenulls=True).over(running).alias(klass),
        F.coalesce(F.lead(period).over(w) - 1, through).alias("_until"),
    )
    out = hist.select(
        key,
        label,
        items,
        klass,
        F.explode(F.sequence(F.col(period), F.col("_until"))).alias(out_period),
        F.col(period).alias("_src"),
    )
    if first is not None:
        out = out.where(F.col(out_period) >= (F.lit(first) if isinstance(first, int) else first))
    if last is not None:
        out = out.where(F.col(out_period) <= (F.lit(last) if isinstance(last, int) else last))
    return out.select(
        key,
        label,
        items,
        klass,
        (F.col(out_period) == F.col("_src")).alias("is_active"),
        out_period,
    )


def cumulate_step(
    previous: DataFrame,
    current: DataFrame,
    key: str,
    period: str,
    new_period: int,
    items: str = "films",
    label: str = "actor",
    klass: str = "quality_class",
    out_period: str = "current_year",
) -> DataFrame:
    """Snapshot of ``new_period`` from the snapshot before it and that period's rollup.

    New items are prepended, absent entities are carried unchanged but
    inactive, the newest label wins and a period without a measure keeps the
    previous class.  One full outer join on the key.
    """
    p = previous.select(
        F.col(key).alias("_k"),
        F.col(label).alias("_pl"),
        F.col(items).alias("_pi"),
        F.col(klass).alias("_pc"),
    )
    c = current.select(
        F.col(key).alias("_k"),
        F.col(label).alias("_cl"),
        F.col(items).alias("_ci"),
        F.col(klass).alias("_cc"),
        F.lit(True).alias("_act"),
    )
    j = p.join(c, "_k", "full_outer")
    return j.select(
        F.col("_k").alias(key),
        F.coalesce("_cl", "_pl").alias(label),
        F.when(F.col("_pi").isNull(), F.col("_ci"))
        .when(F.col("_ci").isNull(), F.col("_pi"))
        .otherwise(F.concat("_ci", "_pi"))
        .alias(items),
        F.coalesce("_cc", "_pc").alias(klass),
        F.coalesce("_act", F.lit(False)).alias("is_active"),
        F.lit(new_period).cast("int").alias(out_period),
    )


def cumulate_as_of(
    rollup: DataFrame,
    key: str,
    period: str,
    as_of: int,
    items: str = "films",
    label: str = "actor",
    klass: str = "quality_class",
    out_period: str = "current_year",
) -> DataFrame:
    """The single snapshot of period ``as_of``, equal to that period's rows of
    :func:`cumulate_backfill`, computed with one grouping instead of a window and
    an explode."""
    upto = rollup.where(F.col(period) <= F.lit(as_of))
    g = upto.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(period).alias("p"), F.col(items).alias("i"))), asc=False).alias("_h"),
        F.max_by(label, F.when(F.col(label).isNotNull(), F.col(period))).alias(label),
        F.max_by(klass, F.when(F.col(klass).isNotNull(), F.col(period))).alias(klass),
        F.max(period).alias("_last"),
    )
    return g.select(
        key,
        label,
        F.flatten(F.transform("_h", lambda x: x["i"])).alias(items),
        klass,
        (F.col("_last") == F.lit(as_of)).alias("is_active"),
        F.lit(as_of).cast("int").alias(out_period),
    )
