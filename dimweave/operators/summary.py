"""Multi-grain summaries: several groupings in one pass, labelled by level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OVERALL = "(Overall)"


def summarize(
    df: DataFrame,
    levels: Sequence[tuple[str, Sequence[str]]],
    measures: Sequence[Column],
    columns: Sequence[str],
    total_label: str = OVERALL,
    level_name: str = "aggregation_level",
) -> DataFrame:
    """Aggregate ``measures`` over each ``(label, grouping columns)`` level at once.

    Uses ``GROUPING SETS``: the rows are expanded once per level and
    aggregated in one shuffle (plus one for distinct aggregates).  Output
    columns are ``columns`` as text, with columns outside a level's grouping
    and real nulls written as ``total_label``, then the measures and the level.
    The level is read from ``grouping_id()``, in which bit ``n-1-i`` is set
    when ``columns[i]`` is not grouped.
    """
    n = len(columns)
    label_of = None
    for label, cols in levels:
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in cols)
        cond = F.col("_gid") == F.lit(gid)
        label_of = F.when(cond, F.lit(label)) if label_of is None else label_of.when(cond, F.lit(label))
    grouped = df.groupingSets([list(cols) for _, cols in levels], *columns).agg(
        *measures, F.grouping_id().alias("_gid")
    )
    measure_names = [c for c in grouped.columns if c not in columns and c != "_gid"]
    return grouped.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit(total_label)).alias(c) for c in columns],
        *measure_names,
        label_of.alias(level_name),
    )
