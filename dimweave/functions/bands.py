"""Quality bands over a rounded mean rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict lower bounds of the quality classes, best first; below the last is 'bad'.
QUALITY_BANDS = ((8.0, "star"), (7.0, "good"), (6.0, "average"))
QUALITY_DEFAULT = "bad"
# The four quality class labels.
QUALITY_LABELS = ("star", "good", "average", "bad")


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round half away from zero, on the decimal form of the value."""
    return F.round(c, scale)


def band(measure: Column, bands=QUALITY_BANDS, default: str = QUALITY_DEFAULT) -> Column:
    """Label of the first band whose bound the measure strictly exceeds; null for null."""
    expr = None
    for bound, label in bands:
        cond = measure > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(measure.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(default)))
