"""Activity tracking: daily activity, cumulative date lists and activity bitmasks.

Date lists hold an entity's distinct active days, newest first.  The
backfill collects each key's distinct days once (a shuffle of at most one
row per key and day, after map-side de-duplication), then generates every
snapshot day with ``sequence`` and keeps the days up to it; no per-day join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.functions.bits import activity_bits, low_bits_string, popcount_low


def date_spine(days: DataFrame, day: str = "day", out: str = "day") -> DataFrame:
    """Every day from the day before the first through the last, inclusive."""
    bounds = days.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    return bounds.where(F.col("_hi").isNotNull()).select(
        F.explode(F.sequence(F.date_sub("_lo", 1), F.col("_hi"))).alias(out)
    )


def daily_activity(events: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """Distinct (keys, day) pairs with null keys and null days dropped."""
    cond = F.col(day).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return events.where(cond).select(*keys, day).distinct()


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def _key_days(activity: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """One row per key: its distinct days, newest first, and its first day."""
    return activity.groupBy(*keys).agg(
        F.sort_array(F.collect_set(day), asc=False).alias("_days"),
        F.min(day).alias("_first"),
    )


def datelist_backfill(
    activity: DataFrame,
    keys: Sequence[str],
    through,
    day: str = "day",
    list_name: str = "datelist",
    out_day: str = "today_date",
    first=None,
    last=None,
) -> DataFrame:
    """Every daily snapshot from each key's first active day through ``through``.

    ``activity`` holds (keys, day) rows.  Each key's distinct days are
    collected once; each active day then starts a run of snapshot days up to
    the next active day, and every snapshot of the run holds the same suffix
    of the newest-first list (a ``slice``, no per-element lambda).
    ``first``/``last`` bound the emitted snapshot days, so a backfill can be
    written in chunks.
    """
    through = _as_col(through)
    per_key = activity.where(F.col(day) <= through).groupBy(*keys).agg(
        F.sort_array(F.collect_set(day)).alias("_asc")
    )
    runs = per_key.select(
        *keys, "_asc", F.reverse("_asc").alias("_desc"), F.size("_asc").alias("_n"), F.posexplode("_asc").alias("_i", "_d")
    )
    runs = runs.select(
        *keys,
        F.slice("_desc", F.col("_n") - F.col("_i"), F.col("_i") + 1).alias(list_name),
        F.col("_d").alias("_lo"),
        F.coalesce(F.date_sub(F.get("_asc", F.col("_i") + 1), 1), through).alias("_hi"),
    )
    lo = F.col("_lo") if first is None else F.greatest(F.col("_lo"), _as_col(first))
    hi = F.col("_hi") if last is None else F.least(F.col("_hi"), _as_col(last))
    snap = runs.where(lo <= hi).select(*keys, list_name, F.explode(F.sequence(lo, hi)).alias(out_day))
    return snap.select(*keys, list_name, out_day)


def datelist_as_of(
    activity: DataFrame,
    keys: Sequence[str],
    as_of,
    day: str = "day",
    list_name: str = "datelist",
    out_day: str = "today_date",
) -> DataFrame:
    """The single snapshot of day ``as_of``: keys active on or before it, with their list."""
    as_of = _as_col(as_of)
    per_key = _key_days(activity.where(F.col(day) <= as_of), keys, day)
    return per_key.select(*keys, F.col("_days").alias(list_name), as_of.cast("date").alias(out_day))


def datelist_step(
    previous: DataFrame,
    activity_today: DataFrame,
    keys: Sequence[str],
    today,
    list_name: str = "datelist",
    out_day: str = "today_date",
) -> DataFrame:
    """Advance date lists by one day: prepend ``today`` for keys active today, start a
    list for new keys, carry the rest.  One full outer join on the keys."""
    today = _as_col(today).cast("date")
    p = previous.select(*keys, F.col(list_name).alias("_prev"))
    t = activity_today.select(*keys).distinct().withColumn("_act", F.lit(True))
    j = p.join(t, list(keys), "full_outer")
    lst = (
        F.when(F.col("_act").isNull(), F.col("_prev"))
        .when(F.col("_prev").isNull(), F.array(today))
        .otherwise(F.concat(F.array(today), F.col("_prev")))
    )
    return j.select(*keys, lst.alias(list_name), today.alias(out_day))


def datelist_bitmask(
    snapshots: DataFrame,
    list_name: str,
    as_of: str = "today_date",
    top_bit: int = 32,
) -> DataFrame:
    """Adds ``datelist_int`` (sum of ``2 ** (top_bit - age)`` over listed days aged 0 to
    ``top_bit``), ``datelist_int_binary`` (its low 32 bits as text) and
    ``cnt_active_dates`` (their popcount).  A per-row array fold: no join, no shuffle."""
    bits = activity_bits(F.col(list_name), F.col(as_of), top_bit)
    return (
        snapshots.withColumn("datelist_int", bits)
        .withColumn("datelist_int_binary", low_bits_string(F.col("datelist_int")))
        .withColumn("cnt_active_dates", popcount_low(F.col("datelist_int")))
    )


def _units_between(later: str, earlier: str, unit: str) -> Column:
    if unit == "week":
        return (F.datediff(later, earlier) / 7).cast("int")
    return F.months_between(later, earlier).cast("int")


def _units_on(start: str, count: str, unit: str) -> Column:
    if unit == "week":
        return F.date_add(start, F.col(count) * 7)
    return F.add_months(start, F.col(count))


def cohort_retention(
    activity: DataFrame, keys: Sequence[str], day: str = "day", unit: str = "week", through: Column | None = None
) -> DataFrame:
    """Cohorts of keys by the ``unit`` (``week``, Monday-starting, or ``month``) of their
    first active day; for each unit up to the last one with activity, or the one of ``through``,
    the cohort's size, its active keys and their share, 0 where none was active.

    One window per key finds its first day; counts per (cohort, offset) are
    partially aggregated.
    """
    first = F.min(day).over(Window.partitionBy(*keys))
    units = activity.select(*keys, F.trunc(first, unit).alias("cohort"), F.trunc(day, unit).alias("_u"))
    offset = _units_between("_u", "cohort", unit)
    marked = units.select(*keys, "cohort", offset.alias("offset")).distinct()
    counts = marked.groupBy("cohort", "offset").agg(F.count(F.lit(1)).alias("active"))
    # one row per cohort and offset by now, so one task can see the last unit of all
    last = F.max(_units_on("cohort", "offset", unit)).over(Window.partitionBy()) if through is None else F.trunc(through, unit)
    sizes = counts.withColumn("_last", last).where("offset = 0").select("cohort", F.col("active").alias("size"), "_last")
    offsets = F.sequence(F.lit(0), _units_between("_last", "cohort", unit))
    every = sizes.select("cohort", "size", F.explode(offsets).alias("offset"))
    active = F.coalesce("active", F.lit(0).cast("bigint"))
    return every.join(counts, ["cohort", "offset"], "left").select(
        "cohort", "offset", "size", active.alias("active"), (active / F.col("size")).alias("share")
    )
