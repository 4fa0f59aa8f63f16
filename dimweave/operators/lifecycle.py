"""Lifecycle (growth accounting) states per entity and period.

States: 'New' in the first active period; when active, 'Continued Playing'
if also active in the period before, else 'Returned from Retirement'; when
inactive, 'Retired' if active in the period before, else 'Stayed Retired'.
Periods are integers (years, seasons) or dates (days).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.functions.periods import next_period, previous_period

# The five lifecycle state labels.
NEW = "New"
CONTINUED = "Continued Playing"
RETURNED = "Returned from Retirement"
RETIRED = "Retired"
STAYED_RETIRED = "Stayed Retired"
STATES = (NEW, RETIRED, CONTINUED, RETURNED, STAYED_RETIRED)


def _as_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def lifecycle_backfill(
    activity: DataFrame,
    keys: Sequence[str],
    period: str,
    through=None,
    first_name: str = "first_active_season",
    last_name: str = "last_active_season",
    state_name: str = "season_state",
    out_period: str = "current_season",
) -> DataFrame:
    """All states from a sparse activity log, from each entity's first period through
    ``through`` (default: the greatest period plus one).  Null keys are dropped and
    each (keys, period) counts once.

    Closed form: over the distinct active periods, ``lag`` gives the previous
    active period and ``lead`` the next; each active period is exploded into
    itself plus the inactive periods up to the next one.
    """
    dtype = activity.schema[period].dataType
    cond = F.col(period).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    act = activity.where(cond).select(*keys, period).distinct()
    if through is None:
        through = next_period(act.select(F.max(period)).scalar(), dtype)
    through = _as_col(through)
    act = act.where(F.col(period) <= through)
    w = Window.partitionBy(*keys).orderBy(period)
    runs = act.select(
        *keys,
        period,
        F.lag(period).over(w).alias("_prev"),
        F.coalesce(previous_period(F.lead(period).over(w), dtype), through).alias("_until"),
        F.min(period).over(w).alias(first_name),
    )
    exploded = runs.select(
        *keys,
        first_name,
        F.col(period).alias(last_name),
        "_prev",
        F.explode(F.sequence(F.col(period), F.col("_until"))).alias(out_period),
    )
    state = (
        F.when(F.col(out_period) == F.col(last_name),
               F.when(F.col("_prev").isNull(), F.lit(NEW))
               .when(F.col("_prev") == previous_period(F.col(last_name), dtype), F.lit(CONTINUED))
               .otherwise(F.lit(RETURNED)))
        .when(F.col(out_period) == next_period(F.col(last_name), dtype), F.lit(RETIRED))
        .otherwise(F.lit(STAYED_RETIRED))
    )
    return exploded.select(*keys, first_name, last_name, state.alias(state_name), out_period)


def lifecycle_step(
    previous: DataFrame,
    active_now: DataFrame,
    keys: Sequence[str],
    new_period,
    first_name: str = "first_active_season",
    last_name: str = "last_active_season",
    state_name: str = "season_state",
    out_period: str = "current_season",
) -> DataFrame:
    """States of ``new_period`` from the states of the period before and the entities
    active in ``new_period``.  One full outer join on the keys."""
    new_period = _as_col(new_period)
    p = previous.select(*keys, F.col(first_name).alias("_f"), F.col(last_name).alias("_l"), F.lit(True).alias("_p"))
    a = active_now.select(*keys).distinct().withColumn("_a", F.lit(True))
    j = p.join(a, list(keys), "full_outer")
    dtype = previous.schema[last_name].dataType
    prev_p = previous_period(new_period, dtype)
    state = (
        F.when(F.col("_p").isNull(), F.lit(NEW))
        .when(F.col("_a").isNotNull() & (F.col("_l") == prev_p), F.lit(CONTINUED))
        .when(F.col("_a").isNotNull(), F.lit(RETURNED))
        .when(F.col("_l") == prev_p, F.lit(RETIRED))
        .otherwise(F.lit(STAYED_RETIRED))
    )
    return j.select(
        *keys,
        F.coalesce(F.col("_f"), new_period).cast(dtype).alias(first_name),
        F.when(F.col("_a").isNotNull(), new_period).otherwise(F.col("_l")).cast(dtype).alias(last_name),
        state.alias(state_name),
        new_period.cast(dtype).alias(out_period),
    )


def lifecycle_from_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    active: str,
    state_name: str = "season_state",
) -> DataFrame:
    """States from a dense table with an activity flag, lagging by row: 'New' when the
    previous flag is null and active now, 'Continued Playing' when active then and
    now, 'Returned from Retirement' when inactive then and active now, 'Retired' when
    active then and inactive now, 'Stayed Retired' otherwise (an inactive first row
    included).  Other columns pass through."""
    w = Window.partitionBy(*keys).orderBy(period)
    prev = F.lag(active).over(w)
    cur = F.col(active)
    state = (
        F.when(prev.isNull() & (cur == F.lit(True)), F.lit(NEW))
        .when((cur == F.lit(True)) & (prev == F.lit(True)), F.lit(CONTINUED))
        .when((cur == F.lit(True)) & (prev == F.lit(False)), F.lit(RETURNED))
        .when((cur == F.lit(False)) & (prev == F.lit(True)), F.lit(RETIRED))
        .otherwise(F.lit(STAYED_RETIRED))
    )
    return snapshots.withColumn(state_name, state)


def lifecycle_as_of(
    activity: DataFrame,
    keys: Sequence[str],
    period: str,
    as_of,
    first_name: str = "first_active_season",
    last_name: str = "last_active_season",
    state_name: str = "season_state",
    out_period: str = "current_season",
) -> DataFrame:
    """The states of the single period ``as_of``, equal to that period's rows of
    :func:`lifecycle_backfill`, from one grouping per entity."""
    dtype = activity.schema[period].dataType
    as_of = _as_col(as_of).cast(dtype)
    cond = F.col(period).isNotNull() & (F.col(period) <= as_of)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    before = previous_period(as_of, dtype)
    g = activity.where(cond).groupBy(*keys).agg(
        F.min(period).alias(first_name),
        F.max(period).alias(last_name),
        F.max(F.when(F.col(period) == before, 1)).alias("_b"),
        F.max(F.when(F.col(period) < before, F.col(period))).alias("_older"),
    )
    state = (
        F.when(F.col(last_name) == as_of,
               F.when(F.col(first_name) == as_of, F.lit(NEW))
               .when(F.col("_b") == 1, F.lit(CONTINUED))
               .otherwise(F.lit(RETURNED)))
        .when(F.col(last_name) == before, F.lit(RETIRED))
        .otherwise(F.lit(STAYED_RETIRED))
    )
    return g.select(*keys, first_name, last_name, state.alias(state_name), as_of.alias(out_period))
