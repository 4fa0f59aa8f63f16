"""Generic DataFrame operators: each takes DataFrames and column names and returns a
DataFrame, built from Spark's own relational and array expressions."""

from dimweave.operators.activity import (
    cohort_retention,
    daily_activity,
    date_spine,
    datelist_as_of,
    datelist_backfill,
    datelist_bitmask,
    datelist_step,
)
from dimweave.operators.checks import check_domain, check_key, check_tiling, reconcile, reconcile_sides
from dimweave.operators.cumulative import cumulate_as_of, cumulate_backfill, cumulate_step, period_rollup
from dimweave.operators.dedupe import dedupe, distinct_rows, find_duplicates
from dimweave.operators.lifecycle import (
    STATES,
    lifecycle_as_of,
    lifecycle_backfill,
    lifecycle_from_snapshots,
    lifecycle_step,
)
from dimweave.operators.ranking import rank_desc
from dimweave.operators.scd import change_streaks, scd2_backfill, scd2_diff, scd2_increment
from dimweave.operators.summary import OVERALL, summarize

__all__ = [
    "OVERALL",
    "STATES",
    "change_streaks",
    "check_domain",
    "check_key",
    "check_tiling",
    "cohort_retention",
    "cumulate_as_of",
    "cumulate_backfill",
    "cumulate_step",
    "daily_activity",
    "date_spine",
    "datelist_as_of",
    "datelist_backfill",
    "datelist_bitmask",
    "datelist_step",
    "dedupe",
    "distinct_rows",
    "find_duplicates",
    "lifecycle_as_of",
    "lifecycle_backfill",
    "lifecycle_from_snapshots",
    "lifecycle_step",
    "period_rollup",
    "rank_desc",
    "reconcile",
    "reconcile_sides",
    "scd2_backfill",
    "scd2_diff",
    "scd2_increment",
    "summarize",
]
