"""Jobs over the request log as it goes on: monthly host facts and cohorts, visits, and
host date lists that later requests bring up to date."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from dimweave.functions.ids import decimal_text
from dimweave.operators.activity import cohort_retention
from dimweave.operators.spread import spread
from dimweave.plans.web import event_days, events, host_days, store_datelists, valid_events, write_hosts
from dimweave.sources.periods import write_periods
from dimweave.sources.tables import read_table
from dimweave.sources.workspace import materialize, run_folder

HOST_LISTS = "host string, host_activity_datelist array<date>, today_date date"
HOST_DAYS = "host string, days array<date>, part int"
HOST_MONTHS = "host string, hits array<bigint>, unique_visitors array<bigint>, month_start date"


def _whole_log(spark: SparkSession, root: str) -> DataFrame:
    """Host and day of every valid request, those after the first log included."""
    later = valid_events(read_table(spark, root, "later_requests"))
    return valid_events(events(spark, root)).select("host", "day").union(later.select("host", "day"))


# ------------------------------------------------------- monthly host facts


def _day_counts(valid: DataFrame) -> DataFrame:
    """Requests and distinct visitors per host and day; repeated rows shrink before the shuffle."""
    per_user = valid.where("host is not null").groupBy("host", "day", "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy("host", "day").agg(F.sum("n").alias("hits"), F.count("user_id").alias("unique_visitors"))


def _month_list(name: str) -> Column:
    """One number for each day of the month, 0 where the month's rows have none."""
    counts = F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("day"), F.col(name))))
    days = F.sequence(F.lit(1), F.dayofmonth(F.last_day("month_start")))
    return F.transform(days, lambda d: F.coalesce(F.try_element_at(counts, d), F.lit(0).cast("bigint"))).alias(name)


def host_activity_reduced(spark: SparkSession, root: str) -> DataFrame:
    """Per host and month, the requests and the distinct visitors of each day of the month."""
    days = _day_counts(valid_events(events(spark, root))).withColumn("month_start", F.trunc("day", "month"))
    return days.groupBy("host", "month_start").agg(_month_list("hits"), _month_list("unique_visitors"))


def write_host_activity(spark: SparkSession, root: str, path: str) -> None:
    """Store the monthly host facts partitioned by month_start."""
    write_periods(host_activity_reduced(spark, root), path, "month_start")


def advance_host_activity(spark: SparkSession, stored_events: str, path: str, day: datetime.date) -> None:
    """Put ``day`` into its month of the stored facts, reading only that day's folder of the stored events.

    A day loaded again replaces its own numbers.
    """
    month = day.replace(day=1)
    today = _day_counts(event_days(spark, stored_events, day)).select(
        "host", F.col("hits").alias("_hits"), F.col("unique_visitors").alias("_unique_visitors")
    )
    stored = spark.read.schema(HOST_MONTHS).parquet(path).where(F.col("month_start") == F.lit(month))
    days = F.sequence(F.lit(1), F.dayofmonth(F.last_day(F.lit(month))))
    zero = F.lit(0).cast("bigint")

    def with_today(name: str) -> Column:
        before = lambda d: F.coalesce(F.get(F.col(name), d - 1), zero)
        number = lambda d: F.when(d == day.day, F.coalesce(f"_{name}", zero)).otherwise(before(d))
        return F.transform(days, number).alias(name)

    both = stored.drop("month_start").join(today, "host", "full_outer")
    merged = both.select("host", with_today("hits"), with_today("unique_visitors"), F.lit(month).alias("month_start"))
    # written apart first: the month's folder is both read and replaced
    write_periods(materialize(merged.where(F.exists("hits", lambda n: n > 0)), "host-month"), path, "month_start")


def host_monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the hosts first active in a month, how many were active in each month since, through the last of the log."""
    log = _whole_log(spark, root)
    found = cohort_retention(host_days(log), ["host"], "day", "month", through=log.select(F.max("day")).scalar())
    return found.select(
        F.col("cohort").alias("cohort_month"),
        F.add_months("cohort", F.col("offset")).alias("month"),
        F.col("offset").alias("months_since"),
        F.col("size").alias("cohort_hosts"),
        F.col("active").alias("active_hosts"),
        F.col("share").alias("retention"),
    )


# ------------------------------------------------------------------ visits


def half_hours(requests: DataFrame, rows: int | None = None) -> DataFrame:
    """Each user's requests as one row per clock half-hour and host; those of one half-hour always belong together.

    With ``rows``, about how many requests there are, they are dealt out before
    they are grouped.  Few share a half-hour, so a task that groups what it
    reads holds nearly all of its file's part in memory.
    """
    known = requests.where("user_id is not null")
    timed = known.select("user_id", "host", "day", F.col("event_time").cast("timestamp_ntz").alias("at"))
    timed = timed.withColumn("half_hour", F.hour("at") * 2 + F.floor(F.minute("at") / 30))
    keys = ["user_id", "host", "day", "half_hour"]
    return (timed if rows is None else spread(timed, rows, *keys)).groupBy(*keys).agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.count("*").alias("n")
    )


def join_visits(parts: DataFrame, rows: int) -> DataFrame:
    """The visits that these half-hours make up: a visit ends after 30 minutes without a request.

    ``rows`` is about how many half-hours there are, or an upper bound.
    """
    parts = spread(parts, rows, "user_id")
    in_order = Window.partitionBy("user_id").orderBy("start")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("start") >= F.max("end").over(before) + F.expr("interval 30 minutes")
    marked = parts.withColumn("opens", F.coalesce(opens.cast("int"), F.lit(1)))
    numbered = marked.withColumn("visit", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    visits = numbered.groupBy("user_id", "visit").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("n").alias("requests"),
        F.count_distinct("host").alias("hosts"),
    )
    return visits.select(decimal_text("user_id").alias("user_id"), "session_start", "session_end", "requests", "hosts")


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits: requests less than 30 minutes apart, with their number and hosts.

    Only half-hours are sorted by user, which keeps a crawler's share of the
    log out of a single task.
    """
    log = events(spark, root)
    rows = log.count()
    return join_visits(half_hours(valid_events(log), rows), rows)


# -------------------------------------------------- date lists, brought up to date


def catch_up_hosts(spark: SparkSession, root: str, path: str, chunk: int = 32) -> list:
    """Bring the stored host date lists up to date with the later requests; returns the days written.

    The hosts and days that the lists hold are kept beside them, in the folder
    ``_taken``.  So only the first run reads the first log again, and a run
    that finds no new host or day writes nothing.  Days before the earliest new
    activity stay as they are.  What a run took in counts once its name is in
    ``_taken_runs``, the last thing that it writes: a run that was stopped is
    done again from its earliest new activity on.
    """
    taken, finished = (f"{path.rstrip('/')}/{name}" for name in ("_taken", "_taken_runs"))
    try:
        runs = [r.run for r in spark.read.schema("run string").parquet(finished).collect()]
    except AnalysisException:
        runs = []
    if runs:
        known = spark.read.schema("host string, day date, run string").parquet(taken).where(F.col("run").isin(runs))
    else:
        known = valid_events(events(spark, root))
    known = known.select("host", "day")
    later = valid_events(read_table(spark, root, "later_requests")).select("host", "day")
    both = known.withColumn("new", F.lit(False)).union(later.withColumn("new", F.lit(True)))
    log = materialize(both.groupBy("host", "day").agg(F.min("new").alias("new")), "host-days")
    new = log.where("new")
    if runs and new.isEmpty():
        return []
    written = store_datelists(spark, log, path, chunk, since=host_days(new).agg(F.min("day")).first()[0])
    run = uuid.uuid4().hex
    (new if runs else log).select("host", "day", F.lit(run).alias("run")).write.mode("append").partitionBy("run").parquet(taken)
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(finished)
    return written


def hosts_cumulated_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Host date lists stored from the first log, then continued with the later requests."""
    path = run_folder(spark, "hosts-cumulated")
    stored = write_hosts(spark, root, path, chunk=32)
    if not catch_up_hosts(spark, root, path) and not stored:
        return spark.createDataFrame([], HOST_LISTS)
    return spark.read.schema(HOST_LISTS).parquet(path)


# ------------------------------------- date lists, each host's days stored once


def add_host_days(spark: SparkSession, requests: DataFrame, path: str, part: int) -> None:
    """Store the active days that the table at ``path`` lacks, for the hosts that gain some, as its next ``part``.

    Part 0 is the first; a part written again replaces only itself.
    """
    new = host_days(requests)
    if part:
        known = spark.read.schema(HOST_DAYS).parquet(path).where(F.col("part") < part)
        new = new.join(known.select("host", F.explode("days").alias("day")), ["host", "day"], "left_anti")
    lists = new.groupBy("host").agg(F.sort_array(F.collect_set("day"), asc=False).alias("days"))
    write_periods(lists.withColumn("part", F.lit(part)), path, "part")


def merge_host_days(spark: SparkSession, path: str, out: str) -> None:
    """Write all parts as the only part of a new table, with the same lists."""
    parts = spark.read.schema(HOST_DAYS).parquet(path)
    days = F.sort_array(F.flatten(F.collect_list("days")), asc=False)
    write_periods(parts.groupBy("host").agg(days.alias("days")).withColumn("part", F.lit(0)), out, "part")


def read_host_lists(spark: SparkSession, path: str, today: Column) -> DataFrame:
    """The date lists of ``today``, of the hosts active up to then."""
    parts = spark.read.schema(HOST_DAYS).parquet(path).withColumn("today_date", today)
    own = parts.withColumn("days", F.filter("days", lambda d: d <= F.col("today_date"))).where(F.size("days") > 0)
    lists = own.groupBy("host", "today_date").agg(F.sort_array(F.flatten(F.collect_list("days")), asc=False).alias("host_activity_datelist"))
    return lists.select("host", "host_activity_datelist", "today_date")


def hosts_cumulated_compact(spark: SparkSession, root: str) -> DataFrame:
    """Each host's date list after the last day of the log, stored once and brought up to date with the later requests."""
    path, merged = run_folder(spark, "host-days"), run_folder(spark, "host-days-merged")
    add_host_days(spark, valid_events(events(spark, root)), path, 0)
    add_host_days(spark, valid_events(read_table(spark, root, "later_requests")), path, 1)
    merge_host_days(spark, path, merged)
    return read_host_lists(spark, merged, F.date_add(_whole_log(spark, root).select(F.max("day")).scalar(), 1))
