"""Period-partitioned tables: write one period, read one period, resume a backfill.

Snapshots are stored partitioned by their period column.  Writes use dynamic
partition overwrite, so rerunning a period replaces only that period's
folder and a repeated load never duplicates keys.  A backfill is written in
chunks of periods; a small ledger under ``_ledger`` records each committed
chunk, and a restarted backfill skips the periods already recorded.
Versioned tables (type-2 histories) store each version as its own partition,
so a new version is written beside, never over, the one being read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

LEDGER = "_ledger"


def write_periods(df: DataFrame, path: str, period: str, schema: StructType | None = None) -> None:
    """Store ``df`` partitioned by ``period``, replacing only the periods it holds.

    No shuffle is added before the write: each task writes one file per
    period it holds, which at scale gives files of about
    ``output size / (tasks x periods)``.
    """
    if schema is not None:
        df = df.to(schema)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(period)
        .parquet(path)
    )


def read_period(spark: SparkSession, path: str, period: str, value, schema: StructType | None = None) -> DataFrame:
    """Read one period of a partitioned table; the filter prunes to one folder.

    The period's folder itself is the input path (with the table root as the
    base path, so the period column is kept).  Reading it therefore never
    counts as reading the table root, which the same job may then write other
    periods of.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path.rstrip('/')}/{period}={value}").where(F.col(period) == F.lit(value))


def write_version(df: DataFrame, path: str, version_col: str) -> None:
    """Store a complete version of a history as its own partition."""
    write_periods(df, path, version_col)


def read_versions(spark: SparkSession, path: str, version_col: str, version) -> DataFrame:
    return read_period(spark, path, version_col, version)


def completed_periods(spark: SparkSession, path: str) -> list:
    """Periods recorded as committed in the table's ledger (empty for a new table)."""
    try:
        ledger = spark.read.parquet(f"{path.rstrip('/')}/{LEDGER}")
    except AnalysisException:
        return []
    return sorted(r[0] for r in ledger.select("period").distinct().collect())


def run_resumable_backfill(
    spark: SparkSession,
    build: Callable[[object, object], DataFrame],
    periods: Sequence,
    path: str,
    period: str,
    chunk: int = 8,
    schema: StructType | None = None,
    since=None,
) -> list:
    """Write ``build(first, last)`` for all ``periods`` in chunks, skipping committed ones.

    The last period follows the last facts, so it is never recorded as
    committed and the next run writes it again.  When facts arrive for older
    periods, ``since`` names the first one to write again.

    ``build(first, last)`` must return the rows of periods ``first..last``
    inclusive; the loop-free backfills in :mod:`dimweave.operators` take such
    bounds.  Returns the periods written by this call.
    """
    done = set(completed_periods(spark, path))
    todo = [p for p in sorted(periods) if p not in done or (since is not None and p >= since)]
    written = []
    for i in range(0, len(todo), chunk):
        part = todo[i : i + chunk]
        write_periods(build(part[0], part[-1]), path, period, schema)
        ledger_rows = spark.createDataFrame([(p,) for p in part if p != max(periods)], "period " + _sql_type(part[0]))
        ledger_rows.write.mode("append").parquet(f"{path.rstrip('/')}/{LEDGER}")
        written.extend(part)
    return written


def _sql_type(value) -> str:
    import datetime

    if isinstance(value, datetime.date):
        return "date"
    return "int"
