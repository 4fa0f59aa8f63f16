"""Period arithmetic that works on integer periods (years, seasons) and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType


def next_period(c: Column, dtype: DataType, n: int = 1) -> Column:
    return F.date_add(c, n) if isinstance(dtype, DateType) else c + F.lit(n)


def previous_period(c: Column, dtype: DataType, n: int = 1) -> Column:
    return F.date_sub(c, n) if isinstance(dtype, DateType) else c - F.lit(n)
