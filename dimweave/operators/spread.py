"""Deal rows to as many tasks as their number needs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows that a task sorts or groups in some hundred megabytes.
TASK_ROWS = 500_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Bring the rows of each key together, in tasks of about half a million rows however many ``rows`` there are.

    The session's number of shuffle partitions is fixed, so with it a task's
    memory grows with the table.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    return df.repartition(tasks, *keys)
