"""Tasks of the long request log keep their size as the log grows."""

from decimal import Decimal

from pyspark.sql import functions as F

from dimweave.operators.dedupe import distinct_log_rows
from dimweave.operators.spread import TASK_ROWS, spread
from dimweave.plans.request_log import half_hours, join_visits


def test_tasks_grow_with_the_rows(spark):
    rows = spark.range(100)
    least = spark.sparkContext.defaultParallelism
    assert spread(rows, 100, "id").rdd.getNumPartitions() == least
    assert spread(rows, 40 * TASK_ROWS, "id").rdd.getNumPartitions() == max(least, 40)


def test_visits_are_sorted_in_as_many_tasks_as_the_log_needs(spark):
    at = F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz")
    parts = spark.range(20).select(
        (F.col("id") % 3).cast("decimal(20,0)").alias("user_id"), F.lit("a.example").alias("host"), at.alias("start"), at.alias("end"), F.lit(1).alias("n")
    )
    visits = join_visits(parts, 90 * TASK_ROWS)
    assert visits.count() == 20
    assert visits.rdd.getNumPartitions() == max(90, spark.sparkContext.defaultParallelism)


def test_requests_are_dealt_out_before_they_are_grouped(spark, capsys):
    at = F.timestamp_seconds(F.col("id") * 600).cast("timestamp_ntz")
    requests = spark.range(12).select(
        (F.col("id") % 1).cast("decimal(20,0)").alias("user_id"),
        (F.col("id") % 1).cast("string").alias("host"),
        at.cast("date").alias("day"),
        at.cast("string").alias("event_time"),
    )
    found = half_hours(requests, 90 * TASK_ROWS)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]
    assert found.rdd.getNumPartitions() == max(90, spark.sparkContext.defaultParallelism)
    assert sorted((r.half_hour, r.n) for r in found.collect()) == [(0, 3), (1, 3), (2, 3), (3, 3)]


def test_copies_of_log_rows_go_before_the_shuffle(spark, scratch, capsys):
    schema = "url string, user_id decimal(20,0)"
    one = Decimal(1)
    rows = [("/", one), ("/", one), ("/", None), ("/", None), (None, None), ("/ ", one)]
    spark.createDataFrame(rows * 50, schema).write.parquet(f"{scratch}/log")
    found = distinct_log_rows(spark.read.parquet(f"{scratch}/log"))
    found.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan[plan.index("Exchange") :] and "HashAggregate" not in plan[plan.index("Exchange") :]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(set(rows), key=repr)
