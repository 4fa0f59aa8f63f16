"""Competition ranking ("1 plus the number of rows with a greater value") at scale.

A window over the whole table would put every row in one task.  Instead
the distinct values are counted (a partially aggregated shuffle) and cut into
value buckets at approximate quantiles.  A value's rank is the number of rows
in higher buckets (a prefix sum over one row per bucket) plus the rows of
greater values in its own bucket (a window per bucket).  The bucket bounds are
fixed literals, so every branch of the plan assigns the same bucket.

The rows to rank are written once as a table in the session's checkpoint
folder, so the (often expensive) plan that produced them runs once although
the quantile pass, the size check and the final join all read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimweave.sources.workspace import materialize


def rank_desc(df: DataFrame, value: str, rank_name: str = "rank", buckets: int | None = None) -> DataFrame:
    """Adds ``rank_name``: 1 plus the number of rows whose non-null ``value`` is greater;
    ties share a rank and null values rank last.  The result is sorted by ``value``
    descending (a range-partitioned sort)."""
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    df = materialize(df, "ranked-rows")
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(counts.approxQuantile(value, probs, 0.001))) if probs else []
    # bucket 0 holds the greatest values
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b >= F.col(value))) if bounds else F.lit(0)
    keyed = counts.withColumn("_b", bucket.cast("int"))
    per_bucket = keyed.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    offsets = per_bucket.select(
        "_b",
        F.coalesce(
            F.sum("_bn").over(Window.orderBy(F.col("_b")).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    within = keyed.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_b").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    value_rank = within.join(F.broadcast(offsets), "_b").select(
        value, (F.col("_off") + F.col("_before") + 1).cast("int").alias(rank_name)
    )
    total = per_bucket.select(F.coalesce(F.sum("_bn"), F.lit(0))).scalar()
    ranked = df.join(value_rank, value, "left").withColumn(
        rank_name, F.coalesce(F.col(rank_name), (total + 1).cast("int"))
    )
    return ranked.select(*df.columns, rank_name).orderBy(F.col(value).desc_nulls_last())
