"""Type-2 slowly changing dimensions over dense period snapshots.

A history row covers a run of consecutive periods with unchanged tracked
attributes; both ends are inclusive and the open row ends in the latest
period.  Changes are compared null-safely, so a change to or from null
starts a new row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _changed(cols: Sequence[str], left: str, right: str) -> Column:
    """True when any tracked column differs between two prefixes, null-safely."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def change_streaks(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Adds ``previous_<col>``, a 0/1 ``change_indicator`` (0 on an entity's first row)
    and its running sum ``streak_identifier``.  Lag, running sum and any later
    regrouping on the same keys share one shuffle."""
    w = Window.partitionBy(*keys).orderBy(period)
    prev = [F.lag(c).over(w).alias(f"previous_{c}") for c in tracked]
    with_prev = snapshots.select(
        *keys, *keep, period, *tracked, *prev, F.row_number().over(w).alias("_rn")
    )
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"previous_{c}"))
    flagged = with_prev.withColumn(
        "change_indicator", F.when((F.col("_rn") > 1) & differs, 1).otherwise(0)
    ).drop("_rn")
    return flagged.withColumn(
        "streak_identifier",
        F.sum("change_indicator")
        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("long"),
    )


def scd2_backfill(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked: Sequence[str],
    as_of: int,
    label: str | None = None,
    start: str = "start_date",
    end: str = "end_date",
    version: str = "current_year",
) -> DataFrame:
    """Collapse each streak of unchanged ``tracked`` values up to ``as_of`` into one row
    ``[start, end]``, stamped with ``version = as_of``.  ``label`` is carried as the
    latest non-null value it takes within the run."""
    upto = snapshots.where(F.col(period) <= F.lit(as_of))
    keep = [label] if label else []
    streaks = change_streaks(upto, keys, period, tracked, keep=keep)
    # the run's latest non-null label
    aggs = [F.max_by(label, F.when(F.col(label).isNotNull(), F.col(period))).alias(label)] if label else []
    out = streaks.groupBy(*keys, "streak_identifier", *tracked).agg(
        *aggs,
        F.min(period).alias(start),
        F.max(period).alias(end),
    )
    return out.select(
        *keys,
        *keep,
        *tracked,
        F.col(start).cast("int").alias(start),
        F.col(end).cast("int").alias(end),
        F.lit(as_of).cast("int").alias(version),
    )


def scd2_diff(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    last: int,
    end: str = "end_date",
) -> DataFrame:
    """Label each entity 'unchanged', 'changed', 'new' or 'absent' by comparing its open
    history row with its row in the next snapshot."""
    open_rows = history.where(F.col(end) == F.lit(last)).select(
        *keys, *[F.col(c).alias(f"o_{c}") for c in tracked], F.lit(True).alias("_o")
    )
    new_rows = snapshot.select(*keys, *[F.col(c).alias(f"n_{c}") for c in tracked], F.lit(True).alias("_n"))
    j = open_rows.join(new_rows, list(keys), "full_outer")
    kind = (
        F.when(F.col("_o").isNull(), F.lit("new"))
        .when(F.col("_n").isNull(), F.lit("absent"))
        .when(_changed(tracked, "o_", "n_"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(*keys, kind.alias("change_type"))


def scd2_increment(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    new_period: int,
    label: str | None = None,
    start: str = "start_date",
    end: str = "end_date",
    version: str = "current_year",
) -> DataFrame:
    """History as of ``new_period`` from the history as of the period before and the
    snapshot of ``new_period``.

    Closed rows pass through; an open row whose values recur is extended; a
    changed entity keeps its open row and gains a one-period row; an absent
    entity keeps its open row; a new entity opens a row.  The whole
    history meets the snapshot in a single full outer join, so it is computed
    once; each row then yields one or two versions through ``inline``.
    """
    carry = [label] if label else []
    before = history.select(
        *keys, *[F.col(c).alias(f"o_{c}") for c in [*carry, *tracked, start]], F.col(end).alias("_end"), F.lit(True).alias("_o")
    )
    # only open rows can meet the snapshot; closed ones find no match and stay as they are
    new = snapshot.select(
        *keys, *[F.col(c).alias(f"n_{c}") for c in [*carry, *tracked]], F.lit(new_period - 1).alias("_end"), F.lit(True).alias("_n")
    )
    j = before.join(new, [*keys, "_end"], "full_outer")
    changed = _changed(tracked, "o_", "n_")
    both = F.col("_o").isNotNull() & F.col("_n").isNotNull()
    fields = [*carry, *tracked]

    def version_struct(prefix: str, lo: Column, hi: Column, label_prefix: str | None = None) -> Column:
        parts = []
        for c in fields:
            src = label_prefix if (label and c == label and label_prefix) else prefix
            parts.append(F.col(f"{src}{c}").alias(c))
        return F.struct(*parts, lo.cast("int").alias(start), hi.cast("int").alias(end))

    old_kept = version_struct("o_", F.col(f"o_{start}"), F.col("_end"))
    extended = version_struct("o_", F.col(f"o_{start}"), F.lit(new_period), label_prefix="n_")
    fresh = version_struct("n_", F.lit(new_period), F.lit(new_period))
    versions = (
        F.when(F.col("_o").isNull(), F.array(fresh))
        .when(F.col("_n").isNull(), F.array(old_kept))
        .when(both & changed, F.array(old_kept, fresh))
        .otherwise(F.array(extended))
    )
    return j.select(*keys, F.inline(versions)).withColumn(version, F.lit(new_period).cast("int"))
