"""Identifier formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(c: Column | str) -> Column:
    """Decimal digits of an integral id without leading zeros or fraction.

    Ids of up to 20 digits overflow a signed long, so they are carried as
    ``decimal(20,0)`` and written through a decimal cast, never a double.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(38,0)").cast("string")
