"""Duplicate screens and deduplication.

In all of these a key that holds a large share of the rows collapses within
each input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.operators.spread import spread


def find_duplicates(df: DataFrame, keys: Sequence[str], count_name: str = "count_dups") -> DataFrame:
    """Keys held by more than one row, null grouped with null, with their row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; null equals null, text compared exactly."""
    return df.distinct()


def distinct_log_rows(df: DataFrame) -> DataFrame:
    """:func:`distinct_rows` for long logs in files, most of whose rows are distinct.

    A partial aggregation would hold nearly all rows of an input partition in
    memory.  Here copies are dropped batch by batch before the shuffle, and
    what is left is dealt to as many tasks as its size needs.
    """

    def drop_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            yield from pa.Table.from_batches([batch]).group_by(names).aggregate([]).select(names).to_batches()

    return spread(df.mapInArrow(drop_copies, df.schema), df.count(), *df.columns).distinct()


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per key.

    Without ``order_by`` any row of the key survives, which is exact when the
    rows sharing a key are copies.  With ``order_by`` the first row in that
    order survives; Spark then applies the per-key limit on both sides of the
    shuffle.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
